"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, kept string, score string, size int"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 7))) for _ in range(n))


def odd_documents(spark):
    """Nulls, empty, blank and long texts, ties, copies, a repeated row, and columns named like the results."""
    texts = [None, "", " \t\n", "a", "One two.", words(1, 300), words(1, 300), words(1, 299) + " x", words(2, 30_000),
             "zéro œuf 漢字 \U0001F600", words(3, 40).upper(), "x" * 900]
    rows = [(i, t, None if i % 4 == 0 else "en", None if i % 3 == 0 else "s1", "k", "s", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5]], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
