"""Decoding and classification of change envelopes.

A change record's ``value`` is one JSON object. Only a few header fields and
the row images in ``data`` are used. The envelope is parsed exactly once per
record with ``from_json``:

* ``isDdl``, ``es``, ``type``, ``table``, ``database`` and ``sql`` are read as
  strings, so a JSON ``false`` and the text ``"false"`` both read ``false``,
  and a number keeps its literal text;
* ``data`` is an ``array<map<string,string>>``: Spark keeps each object's keys
  in message order (the archive line layout depends on it), a string value
  as is, and any other value as its compact JSON text;
* a record whose ``data`` has the wrong shape is flagged in a corrupt-record
  column while its other fields are still read.

Spark's parser stops after the first JSON value and would ignore what follows. The
text is therefore parsed as the only element of an array, so trailing text or a
second object makes the record invalid instead of being lost.

Only rare records (a corrupt flag, no ``isDdl`` value, or a header field that is not a
string) pay for a second, lighter parse that tells "absent" from "null", "not an
object" from "object with a bad field", and ``5`` from ``"5"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEPT = "kept"
DDL = "ddl"
REJECTED = "rejected"

# Reasons a record is quarantined, checked in this order.
NOT_JSON = "not_json"
NO_ISDDL = "no_isddl"
BAD_DATA = "bad_data"
BAD_ES = "bad_es"

_CORRUPT = "_corrupt_record"

# Whole-string integer: optional minus and ASCII digits. \A and \z, since $
# would also accept a trailing line feed.
_INTEGER_TEXT = r"\A-?[0-9]+\z"


# Standard JSON only: Spark also accepts single quotes and NaN unless told not to.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A header field whose value starts like neither a string nor null.
_ODD_HEADER = r'"(?:type|table|database|sql)"\s*:\s*[^"n\s]'
# What such a value looks like once it was read as text.
_NO_STRING = r'\A(?:[-0-9{\["]|true\z|false\z)'


def _as_only_element(value: Column) -> Column:
    return F.concat(F.lit('{"r":['), value, F.lit("]}"))


def _json_kind(value: Column, field: str) -> Column:
    """The type of a top-level field, such as ``STRING`` or ``ARRAY<...>``; null when absent."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), f"$.{field}", "variant"))


def _as_sent(field: str) -> Column:
    """A header field's text as sent. Spark rewrites fractions and exponents (``1.50``, ``1e3``); their text is in ``_value``.

    A row image can have a number under the same name. Images come first in an envelope, so
    the last number of equal value is taken.
    """
    column, number = F.col(field), r"-?[0-9][0-9.eE+-]*"
    sent = F.regexp_extract_all("_value", F.lit(rf'"{field}"\s*:\s*({number})'), F.lit(1))
    equal = F.try_element_at(F.filter(sent, lambda n: n.try_cast("double") == column.try_cast("double")), F.lit(-1))
    # Nested, not joined by "and": Spark runs what several such conditions share ahead of them, here a second parse of every record.
    number_sent = F.when(_json_kind(F.col("_value"), field) != "STRING", F.coalesce(equal, column)).otherwise(column)
    return F.when(column.rlike(r"\A-?[0-9]+[.eE]"), number_sent).otherwise(column)


def envelope_schema(with_old: bool = False) -> str:
    fields = ["isDdl string", "es string", "type string", "`table` string",
              "database string", "sql string", "data array<map<string,string>>"]
    if with_old:
        fields.append("old string")
    inner = ", ".join(f.replace(" ", ": ", 1) for f in fields)
    return f"r array<struct<{inner}>>, {_CORRUPT} string"


def decode_envelopes(df: DataFrame, value_col: str = "value", with_old: bool = False,
                     keep: list[str] | None = None) -> DataFrame:
    """Parse each record's envelope once and add the header columns.

    Output columns: the ``keep`` columns of ``df`` (all by default), then
    ``env_ok`` (value is a JSON object), ``has_isddl``, ``is_ddl``, ``es``,
    ``type``, ``table_name``, ``database``, ``sql``, ``data`` and ``data_ok``
    (a non-empty array of objects); with ``with_old`` also ``old`` (raw JSON
    text of the before-images).

    The parse goes through ``inline(array(from_json(...)))`` so the optimizer
    keeps a single ``from_json`` however many fields are used later.
    """
    keep = list(df.columns) if keep is None else keep
    parsed = df.select(
        *keep,
        F.col(value_col).alias("_value"),
        F.inline(F.array(F.from_json(_as_only_element(F.col(value_col)), envelope_schema(with_old),
                                     {"columnNameOfCorruptRecord": _CORRUPT, **_STRICT}))),
    )
    one = F.when(F.size("r") == 1, F.get("r", F.lit(0)))
    parsed = parsed.select(*keep, "_value", _CORRUPT, *[one[f].alias(f) for f in (
        "isDdl", "es", "type", "table", "database", "sql", "data", *(["old"] if with_old else []))])
    # The lighter second parse: top-level keys with raw text values. Only
    # evaluated (CASE WHEN is lazy) for records that need it.
    tops = F.from_json(_as_only_element(F.col("_value")), "r array<map<string,string>>", _STRICT)["r"]
    top = F.when(F.size(tops) == 1, F.get(tops, F.lit(0)))
    corrupt = F.col(_CORRUPT).isNotNull()
    parsed_ok = F.col("isDdl").isNotNull() | F.col("data").isNotNull() | F.col("es").isNotNull() \
        | F.col("table").isNotNull() | F.col("type").isNotNull()
    env_ok = (F.when(F.col("_value").isNull(), F.lit(False))
              .when(~corrupt, parsed_ok | top.isNotNull())
              .otherwise(top.isNotNull()))
    has_isddl = F.when(F.col("isDdl").isNotNull(), F.lit(True)) \
        .otherwise(F.coalesce(F.map_contains_key(top, F.lit("isDdl")), F.lit(False)))
    data_ok = (~corrupt & F.col("data").isNotNull()
               & (F.size("data") > 0)
               & ~F.exists("data", lambda m: m.isNull()))
    odd = F.col("_value").rlike(_ODD_HEADER)

    def text(name: str) -> Column:
        string = F.when(~odd, F.col(name)).when(_json_kind(F.col("_value"), name) == "STRING", F.col(name))
        return F.when(~F.col(name).rlike(_NO_STRING), F.col(name)).otherwise(string)

    out = parsed.select(
        *keep,
        env_ok.alias("env_ok"),
        has_isddl.alias("has_isddl"),
        _as_sent("isDdl").alias("is_ddl"),
        _as_sent("es").alias("es"),
        text("type").alias("type"),
        text("table").alias("table_name"),
        text("database").alias("database"),
        text("sql").alias("sql"),
        F.when(~corrupt, F.col("data")).alias("data"),
        F.coalesce(data_ok, F.lit(False)).alias("data_ok"),
        # Element count of `data` when it is an array, whatever its elements.
        F.when(~corrupt, F.array_size("data"))
         .when(_json_kind(F.col("_value"), "data").startswith("ARRAY"),
               F.json_array_length(F.try_element_at(top, F.lit("data"))))
         .alias("data_len"),
        *([F.col("old")] if with_old else []),
    )
    return out


def data_elements(value: Column) -> Column:
    """The elements of ``data`` as JSON text, null for those that are no objects; null if it is no array."""
    texts = F.from_json(value, "data array<string>", _STRICT)["data"]
    # A string element that looks like an object is told apart by its type.
    kinds = F.transform(F.try_variant_get(F.try_parse_json(value), "$.data", "array<variant>"), F.schema_of_variant)
    return F.transform(texts, lambda text, i: F.when(
        text.startswith("{") & F.coalesce(F.get(kinds, i).startswith("OBJECT"), F.lit(True)), text))


def es_is_integer(es: Column) -> Column:
    """True when the event time is absent/null or an integer (number or digit string)."""
    return es.isNull() | es.rlike(_INTEGER_TEXT)


def es_millis(es: Column) -> Column:
    """Event time as epoch milliseconds; null when absent, not an integer or out of range."""
    return F.when(es.rlike(_INTEGER_TEXT), es.try_cast("bigint"))


def es_decimal(es: Column) -> Column:
    """Event time as written into a line: the integer in decimal, else the text."""
    return F.coalesce(es_millis(es).cast("string"), es)


def classify(decoded: DataFrame) -> DataFrame:
    """Add ``status`` (kept, ddl, rejected) and ``reason`` to decoded envelopes.

    Checks, first failure wins: not a JSON object; no ``isDdl`` field; then a
    record whose ``isDdl`` is not JSON false or the text ``false`` is DDL and
    is dropped without a reason; then ``data`` must be a non-empty array of
    objects and ``es`` absent, null or an integer.
    """
    reason = (F.when(~F.col("env_ok"), F.lit(NOT_JSON))
              .when(~F.col("has_isddl"), F.lit(NO_ISDDL))
              .when(F.col("is_ddl").isNull() | (F.col("is_ddl") != "false"), F.lit(None))
              .when(~F.col("data_ok"), F.lit(BAD_DATA))
              .when(~es_is_integer(F.col("es")), F.lit(BAD_ES)))
    ddl = F.col("env_ok") & F.col("has_isddl") & (F.col("is_ddl").isNull() | (F.col("is_ddl") != "false"))
    status = (F.when(reason.isNotNull(), F.lit(REJECTED))
              .when(ddl, F.lit(DDL))
              .otherwise(F.lit(KEPT)))
    return decoded.withColumn("reason", reason).withColumn("status", status)


def kept_messages(decoded: DataFrame) -> DataFrame:
    """Classified envelopes of the messages the archive keeps, with ``es_ms``."""
    return (classify(decoded).where(F.col("status") == KEPT)
            .withColumn("es_ms", es_millis(F.col("es"))))


def row_images(kept: DataFrame) -> DataFrame:
    """One row per element of ``data`` of kept messages, with ``pos`` from 0 and ``image``.

    Header columns of the message are carried along; ``data`` is dropped.
    """
    cols = [c for c in kept.columns if c != "data"]
    return kept.select(*cols, F.posexplode("data").alias("pos", "image")) \
        .withColumn("pos", F.col("pos").cast("int"))
