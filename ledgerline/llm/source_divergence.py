"""How much the sources of a corpus differ in their words, within each language.

Words are counted by sorting pointers, not by building a dictionary. The text column
of an Arrow batch is one byte buffer; a pointer is kept to every place where a word
starts. A multikey quicksort orders the pointers by slices of eight bytes, going on to
the next slice only among words that agree so far. Runs of equal words then give a
word's occurrences and documents in each source, and Spark adds these up.

Each source's word shares are smoothed and compared as whole numbers, so that a
result never depends on the order of an addition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table, stored

MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Bytes of text that are sorted at a time, and numbers held at a time when sources are compared.
SLICE_BYTES = 8 << 20
CELLS = 1 << 20
SHARES = 1_000_000_000

GROUP = ["lang", "source"]

# A-Z in lower case, and the bytes that words consist of: letters and everything outside ASCII.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = (_LOWER >= 97) & (_LOWER <= 122) | (_LOWER >= 128)


def word_pointers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text number of every word; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    inside = _IN_WORD[data]
    before = np.concatenate(([False], inside[:-1]))
    edge = offsets[:-1][offsets[:-1] < len(data)]
    before[edge] = False
    after = np.concatenate((inside[1:], [False]))
    after[edge[edge > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1 - starts, np.searchsorted(offsets, starts, side="right") - 1


def sort_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """A label for every word, equal for equal words only, and the number of labels in use.

    ``data`` ends with eight zero bytes. No word holds a zero byte, so a slice that
    reaches past a word's end is cut off by zeros.
    """
    slices = np.lib.stride_tricks.sliding_window_view(data, 8)
    keep = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], dtype=np.uint64)
    labels, used, at, active = np.zeros(len(starts), dtype=np.int64), 1, 0, np.arange(len(starts))
    while len(active):
        part = slices[starts[active] + at].view(">u8").ravel().astype(np.uint64)
        part &= keep[np.minimum(lengths[active] - at, 8)]
        order = np.lexsort((part, labels[active])) if at else np.argsort(part)
        group, part = labels[active[order]], part[order]
        new = np.concatenate(([True], (part[1:] != part[:-1]) | (group[1:] != group[:-1])))
        labels[active[order]] = used + np.cumsum(new) - 1
        used += int(new.sum())
        at += 8
        active = active[lengths[active] > at]
    return labels, used


def _count_slice(groups: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """Per group and word of some texts: group number, word, occurrences and documents."""
    data = np.concatenate((_LOWER[data], np.zeros(8, dtype=np.uint8)))
    starts, lengths, text = word_pointers(data[:-8], offsets)
    labels, used = sort_words(data, starts, lengths)
    where = np.zeros(used, dtype=np.int64)
    where[labels] = np.arange(len(labels))
    # Runs of one word in one text, then runs of one word in one group.
    runs, times = np.unique(labels * len(groups) + text, return_counts=True)
    word, group = np.divmod(runs, len(groups))
    width = int(groups.max()) + 1
    keys, place = np.unique(word * width + groups[group], return_inverse=True)
    word, group = np.divmod(keys, width)
    first, size, raw = starts[where[word]], lengths[where[word]], data.tobytes()
    terms = [raw[i:j] for i, j in zip(first.tolist(), (first + size).tolist(), strict=True)]
    return group, terms, np.bincount(place, times, len(keys)).astype(np.int64), np.bincount(place, minlength=len(keys))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.column("text").cast(pa.large_binary())
        ends = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset:text.offset + len(text) + 1]
        keys = list(zip(*(batch.column(c).to_pylist() for c in GROUP), strict=True))
        numbers = {key: i for i, key in enumerate(dict.fromkeys(keys))}
        groups, names = np.array([numbers[k] for k in keys], dtype=np.int64), list(numbers)
        at = 0
        while at < len(text):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, side="right")) - 1)
            data = np.frombuffer(text.buffers()[2] or b"", dtype=np.uint8)[ends[at]:ends[to]]
            if _IN_WORD[data].any():
                group, terms, times, docs = _count_slice(groups[at:to], data, ends[at:to + 1] - ends[at])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[g][0] for g in group]), pa.array([names[g][1] for g in group]),
                     pa.array(terms, pa.binary()).cast(pa.string()), pa.array(times), pa.array(docs)],
                    [*GROUP, "term", "times", "docs"])
            at = to


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, times, docs``: each word's occurrences and documents in each group."""
    counted = docs.mapInArrow(_word_counts, "lang string, source string, term string, times long, docs long")
    return counted.groupBy(*GROUP, "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))


def share(count: str, total: str, terms: str) -> str:
    """SQL for a word's smoothed share of a group's words, in billionths, from 1. Exact for counts of any size."""
    return f"1 + ({SHARES}BD * (CAST({count} AS DECIMAL(20,0)) + 2)) div (CAST({total} AS DECIMAL(20,0)) + 2 * {terms})"


def gap(p: str, q: str) -> Column:
    """How far two shares lie apart: their squared difference by their sum, rounded down."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of ``gap`` over the words of a batch, for every two sources of a language."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        shares = batch.column("shares")
        for lang in dict.fromkeys(langs):
            rows = np.flatnonzero(langs == lang)
            width = len(shares[int(rows[0])])
            left, right = np.triu_indices(width, 1)
            total = np.zeros((width, width), dtype=np.int64)
            for at in range(0, len(rows), max(1, CELLS // width)):
                some = shares.take(pa.array(rows[at:at + max(1, CELLS // width)]))
                p = some.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                for i in range(width - 1):
                    d, s = p[:, i + 1:] - p[:, i:i + 1], p[:, i + 1:] + p[:, i:i + 1]
                    total[i, i + 1:] += (d * d // s).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(left), pa.string()), pa.array(left), pa.array(right), pa.array(total[left, right])],
                                             ["lang", "i", "j", "value"])


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the word use of all sources of each language in ``docs`` (``lang``, ``source``, ``text``).

    A word is a run of letters, or of characters outside ASCII, with A-Z in lower case. A
    language keeps the words that occur in at least ``min_documents`` of its documents.
    Returns ``lang, source, part, item, value, rank``:

    * part ``pair``: how far the source lies from each other source of its language (``item``);
    * part ``term``: the ``top_terms`` words that it uses more than the language as a whole.

    A null text, language or source counts as an empty one. A repeated row counts as
    often as it is there. A source without words is compared like any other; a
    language without kept words gives pairs of value 0. An empty table gives no rows,
    and other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in (*GROUP, "text")])
    counts = stored(word_counts(docs), "word-counts")
    kept = stored(counts.groupBy("lang", "term").agg(
        F.sum("times").alias("all_times"), F.sum("docs").alias("docs"),
        F.map_from_entries(F.collect_list(F.struct("source", "times"))).alias("times"))
        .where(F.col("docs") >= min_documents), "kept-words")

    by_source = kept.select("lang", "term", "all_times", F.explode("times").alias("source", "times"))
    totals = by_source.groupBy(*GROUP).agg(F.sum("times").alias("total"))
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("all_times").alias("all_total"))
    groups = stored(docs.select(*GROUP).distinct().join(totals, GROUP, "left").join(terms, "lang", "left")
                    .select(*GROUP, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "all_total")]), "sources")

    ranked = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    top = (by_source.join(groups, GROUP)
           .withColumn("p", F.expr(share("times", "total", "terms"))).withColumn("q", F.expr(share("all_times", "all_total", "terms")))
           .where("p > q").select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), gap("p", "q").alias("value"))
           .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms))

    # Every kept word with its share in each source of the language, in the order of `members`.
    langs = groups.groupBy("lang", "terms").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("members"))
    shares = kept.join(langs, "lang").select("lang", "terms", F.transform("members", lambda m: F.struct(
        F.coalesce(F.element_at("times", m["source"]), F.lit(0)).alias("n"), m["total"].alias("total"))).alias("m"))
    shares = shares.select("lang", F.expr(f"transform(m, x -> {share("x.n", "x.total", "terms")})").alias("shares"))
    sums = shares.mapInArrow(_pair_sums, "lang string, i long, j long, value long").groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))
    both = sums.select("lang", F.explode(F.array(F.struct("i", "j"), F.struct(F.col("j").alias("i"), F.col("i").alias("j")))).alias("x"), "value")
    pairs = (langs.select("lang", F.posexplode("members").alias("i", "one"), "members")
             .select("lang", "i", F.col("one.source").alias("source"), F.posexplode("members").alias("j", "other")).where("i != j")
             .join(both.select("lang", "x.i", "x.j", "value"), ["lang", "i", "j"], "left")
             .select(*GROUP, F.lit("pair").alias("part"), F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))
             .withColumn("rank", F.row_number().over(ranked)))
    return pairs.unionByName(top)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sources of ``documents`` compared within each language."""
    return divergence(read_table(spark, tables_dir, "documents"))
