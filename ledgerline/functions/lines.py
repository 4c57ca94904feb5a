"""The archive's change line and the column functions around it.

A line is ``es|type|table|v1|...|vn``: the event time in decimal, the
operation and the table name, then the row image's values in message key
order. A null becomes the text ``null``; nothing is quoted or escaped, so a
``|`` inside a value shifts later fields and readers must check field counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIMITER = "|"

# Characters deleted from every image value so that one change is one line.
CONTROL_CHARS = "\t\n\r"


def scrub_control_chars(value: Column) -> Column:
    """Delete tab, line feed and carriage return; everything else is kept.

    Replacing them one by one searches the bytes, while ``translate`` looks up every character.
    """
    for char in CONTROL_CHARS:
        value = F.replace(value, F.lit(char), F.lit(""))
    return value


def encode_line(es_text: Column, op: Column, table: Column, image: Column,
                delimiter: str = DELIMITER) -> Column:
    """Join the header fields and the scrubbed image values into one line.

    The values are joined first and scrubbed once: deleting characters one by
    one commutes with joining, as neither the delimiter nor ``null`` holds a
    control character. This keeps the expression free of lambda functions,
    so it compiles into the generated code of its stage.
    """
    head = F.array_join(F.array(es_text, op, table), delimiter, "null")
    values = F.map_values(image)
    body = scrub_control_chars(F.array_join(values, delimiter, "null"))
    return F.when(F.size(values) > 0, F.concat(head, F.lit(delimiter), body)).otherwise(head)


def delete_flag_op(op: Column) -> Column:
    """The operation as a delete flag: ``1`` for ``DELETE``, ``0`` for anything else."""
    return F.when(op == F.lit("DELETE"), F.lit("1")).otherwise(F.lit("0"))


def strip_braces(line: Column) -> Column:
    """Delete every ``{`` and ``}``."""
    return F.translate(line, "{}", "")


def split_fields(line: Column, delimiter: str = DELIMITER) -> Column:
    """All fields of a line, split on the literal delimiter (empty fields kept)."""
    return F.split(line, "\\Q" + delimiter + "\\E", -1)


def delimited_field(line: Column, n: int, delimiter: str = DELIMITER) -> Column:
    """Field ``n`` of a line counting from 0; null past the end."""
    return F.get(split_fields(line, delimiter), n)
