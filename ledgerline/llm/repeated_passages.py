"""Removing long repeated passages with run-compressed text indexes.

A byte is removed if it lies in a string of ``MATCH`` bytes that also starts anywhere
else in the corpus. Finding these strings takes three steps.

1. *Anchors.* Each ``MATCH``-byte window picks the ``ANCHOR``-byte string inside it whose
   hash is least. Equal windows pick equal anchors, so only neighbourhoods of anchors
   that occur more than once can hold a repeat. Neighbourhoods with the same content
   are counted, not kept.
2. *Index.* The distinct neighbourhoods meet by anchor. Each task indexes them in blocks:
   suffixes are sorted, the Burrows-Wheeler transform is cut into runs, and only the text
   positions at run ends are sampled, each with the length of its match with the suffix
   next to it.
3. *Matching statistics.* Between two samples the match length falls by one per byte, so
   one stream over the text gives the longest match of every position with any other.
   Positions with at least ``MATCH`` bytes are marked.

An anchor with more than ``MAX_CONTENTS`` different neighbourhoods, such as a licence text
that stands in a large share of all documents, would make one task's block too large. Its
windows become anchors themselves and are counted one by one, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table, stored, text_or_empty

MATCH = 200
ANCHOR = 64
SLICE_BYTES = 2 << 20
BLOCK_BYTES = 4 << 20
MAX_CONTENTS = 10_000
BASE = 0x9E3779B97F4A7C15 | 5
MIX = np.uint64(0xD6E8FEB86659FD93)
POSITION_BITS = np.uint64(24)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2**64."""
    n = 2 * SLICE_BYTES
    forward, back = np.full(n, BASE, dtype=np.uint64), np.full(n, pow(BASE, -1, 1 << 64), dtype=np.uint64)
    forward[0] = back[0] = 1
    return np.cumprod(forward), np.cumprod(back)


def anchored_runs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                  anchor_bytes: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor, in texts laid end to end in ``data``.

    Returns the anchor's hash, the first window's position, the number of windows
    and a hash of all the bytes these windows cover.
    """
    none = tuple(np.array([], dtype=t) for t in (np.uint64, np.int64, np.int64, np.uint64))
    if len(data) < MATCH:
        return none
    forward, back = _powers()
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * forward[:len(data)])))
    grams = (sums[anchor_bytes:] - sums[:-anchor_bytes]) * back[:len(data) - anchor_bytes + 1]
    grams ^= grams >> np.uint64(32)
    grams *= MIX
    # Hash and position in one number: the least one is the leftmost least hash.
    least = (grams >> POSITION_BITS << POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
    width, span = MATCH - anchor_bytes + 1, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < width:
        least = np.minimum(least[:span - width], least[width - span:])

    long = sizes >= MATCH
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[starts[long]] += 1
    edges[starts[long] + sizes[long] - MATCH + 1] -= 1
    inside = np.cumsum(edges[:len(least)], dtype=np.int8) > 0
    changes = np.concatenate(([True], least[1:] != least[:-1]))
    changes[1:] |= ~inside[:-1]
    first = np.flatnonzero(inside & changes)
    last = np.flatnonzero(inside & np.concatenate((changes[1:] | ~inside[1:], [True])))
    if not len(first):
        return none
    anchor = grams[(least[first] & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64)]
    content = (sums[last + MATCH] - sums[first]) * back[first]
    return anchor, first, last - first + 1, content


def _slices(ids: pd.Series, texts: pd.Series) -> Iterator[tuple[list, list[int], list[bytes]]]:
    """Texts as UTF-8 in batches of bounded size; a long text comes in overlapping slices."""
    docs, offsets, parts, total = [], [], [], 0
    for doc_id, text in zip(ids, texts, strict=True):
        data = (text or "").encode("utf-8", "replace")
        for at in range(0, max(1, len(data) - MATCH + 1), SLICE_BYTES - MATCH):
            part = data[at:at + SLICE_BYTES - 1]
            if total + len(part) > SLICE_BYTES and parts:
                yield docs, offsets, parts
                docs, offsets, parts, total = [], [], [], 0
            docs.append(doc_id)
            offsets.append(at)
            parts.append(part)
            total += len(part)
    if parts:
        yield docs, offsets, parts


def find_anchors(docs: DataFrame) -> DataFrame:
    """``anchor``, ``content``, ``windows``, ``doc_id``, ``start``: every run of windows that share an anchor."""
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for ids, offsets, parts in _slices(b["doc_id"], b["text"]):
                sizes = np.array([len(p) for p in parts])
                starts = np.cumsum(sizes) - sizes
                anchor, first, windows, content = anchored_runs(np.frombuffer(b"".join(parts), np.uint8), starts, sizes)
                part = np.searchsorted(starts, first, side="right") - 1
                yield pd.DataFrame({"anchor": anchor.view(np.int64), "content": content.view(np.int64), "windows": windows,
                                    "doc_id": np.array(ids)[part], "start": np.array(offsets)[part] + first - starts[part]})

    return docs.select("doc_id", "text").mapInPandas(
        anchors, "anchor long, content long, windows int, doc_id long, start long")


class RunIndex:
    """Run-compressed index of a block of short texts, with match lengths sampled at run ends."""

    def __init__(self, texts: list[bytes]):
        # Zero ends a text. Zero bytes inside a text would end it too, so bytes move up by one (UTF-8 has no 255).
        joined = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8) + np.uint8(1)
        self.text = joined
        n = len(joined)
        ends = np.flatnonzero(joined == 0)
        self.left = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)  # bytes before the text's end
        padded = np.concatenate((joined, np.zeros(8, np.uint8)))
        self.words = np.zeros(n, np.uint64)
        for i in range(8):
            byte = np.where(self.left > i, padded[i:n + i], 0).astype(np.uint64)
            self.words |= byte << np.uint64(56 - 8 * i)
        order = self._sorted_suffixes()
        before = np.where(order > 0, joined[order - 1], 0)
        same = (before[1:] == before[:-1]) & (before[1:] != 0)
        self.runs = n - int(same.sum())
        # At the border of two runs: the last suffix of one and the first of the next.
        border = np.flatnonzero(~same)
        upper, lower = order[border], order[border + 1]
        length = self._common(upper, lower)
        self.with_previous = (np.append(lower, order[0]), np.append(length, 0))
        self.with_next = (np.append(upper, order[-1]), np.append(length, 0))

    def _sorted_suffixes(self) -> np.ndarray:
        """Suffixes in order by prefix doubling; ends of texts differ from each other."""
        n = len(self.text)
        order = np.argsort(self.words, kind="stable")
        word = self.words[order]
        new = np.concatenate(([True], (word[1:] != word[:-1]) | (self.left[order[1:]] < 8)))
        rank, h = np.empty(n, np.int64), 8
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        while True:
            tied = np.flatnonzero(~new | np.append(~new[1:], False))
            if not len(tied):
                return order
            suffix = order[tied]
            key = (rank[suffix] << 32) | rank[np.minimum(suffix + h, n - 1)]
            by_key = np.argsort(key, kind="stable")
            order[tied], key = suffix[by_key], key[by_key]
            new[tied] = np.concatenate(([True], key[1:] != key[:-1]))
            rank[order[tied]] = np.maximum.accumulate(np.where(new[tied], tied, 0))
            h *= 2

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at ``a`` and ``b``."""
        length, active = np.zeros(len(a), np.int64), np.arange(len(a))
        while len(active):
            x, y = a[active] + length[active], b[active] + length[active]
            differ = self.words[x] ^ self.words[y]
            same = np.full(len(active), 8)
            some = differ != 0
            # Whole equal bytes before the highest set bit; the bit below it is cleared so that no float rounds up.
            top = (differ & ~(differ >> np.uint64(1)))[some].astype(np.float64)
            same[some] = (63 - np.floor(np.log2(top))).astype(np.int64) // 8
            step = np.minimum(same, np.minimum(self.left[x], self.left[y]))
            length[active] += step
            active = active[step == 8]
        return length

    def matching_statistics(self) -> np.ndarray:
        """For every byte, the length of the longest match with any other position."""
        position = np.arange(len(self.text))
        longest = np.zeros(len(self.text), np.int64)
        for samples, lengths in (self.with_previous, self.with_next):
            value, latest = np.zeros(len(position), np.int64), np.zeros(len(position), np.int64)
            value[samples], latest[samples] = lengths, samples
            latest = np.maximum.accumulate(latest)
            longest = np.maximum(longest, value[latest] - (position - latest))
        return longest


def repeated_windows(texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Runs of ``MATCH``-byte windows that occur elsewhere in ``texts``: text number, first window, windows."""
    long = np.concatenate((RunIndex(texts).matching_statistics() >= MATCH, [False]))
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    first = np.flatnonzero(long & ~np.concatenate(([False], long[:-1])))
    last = np.flatnonzero(long[:-1] & ~long[1:])
    part = np.searchsorted(starts, first, side="right") - 1
    return zip(part.tolist(), (first - starts[part]).tolist(), (last - first + 1).tolist(), strict=True)


def _index_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index neighbourhoods, sorted by anchor, in blocks that hold every anchor whole."""
    held: list[tuple] = []
    size = 0

    def marks() -> pd.DataFrame:
        found = repeated_windows([row[3] for row in held]) if held else ()
        return pd.DataFrame([(held[i][1], held[i][2] + first, n) for i, first, n in found if held[i][4] == 1],
                            columns=["doc_id", "start", "windows"])

    for b in batches:
        for row in zip(b["anchor"], b["doc_id"], b["start"], b["passage"], b["copies"], strict=True):
            if size > BLOCK_BYTES and row[0] != held[-1][0]:
                yield marks()
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    yield marks()


def _single_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every window of the given passages by two hashes of its bytes."""
    for b in batches:
        for at in range(0, len(b), 4096):
            rows = b.iloc[at:at + 4096]
            sizes = rows["passage"].str.len().to_numpy(np.int64)
            starts = np.cumsum(sizes) - sizes
            anchor, first, _, content = anchored_runs(np.frombuffer(b"".join(rows["passage"]), np.uint8), starts, sizes, MATCH)
            part = np.searchsorted(starts, first, side="right") - 1
            yield pd.DataFrame({"anchor": anchor.view(np.int64), "content": content.view(np.int64),
                                "doc_id": rows["doc_id"].to_numpy()[part], "copies": rows["copies"].to_numpy()[part],
                                "start": rows["start"].to_numpy()[part] + first - starts[part]})


def repeated_spans(docs: DataFrame, max_contents: int = MAX_CONTENTS) -> DataFrame:
    """``doc_id``, ``start``, ``windows``: every run of windows that also occur elsewhere."""
    runs = stored(find_anchors(docs), "anchors")
    repeated = stored(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    runs = stored(runs.join(repeated, "anchor", "left_semi"), "repeated-runs")
    content = ["anchor", "content", "windows"]
    distinct = stored(runs.groupBy(*content).agg(F.count(F.lit(1)).alias("copies"),
                                                 F.min(F.struct("doc_id", "start")).alias("at")), "neighbourhoods")
    whole = runs.join(distinct.where("copies > 1").select(*content), content, "left_semi")

    # Anchors with several contents: their texts have to be compared.
    mixed = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("copies").alias("fewest")) \
        .where("n > 1 and fewest = 1").select("anchor", (F.col("n") > max_contents).alias("crowded"))
    wanted = (distinct.join(mixed, "anchor")
              .groupBy(F.col("at.doc_id").alias("doc_id"))
              .agg(F.collect_list(F.struct("anchor", "crowded", F.col("at.start").alias("start"), "windows", "copies")).alias("parts")))
    passages = (docs.select("doc_id", F.encode(text_or_empty(), "UTF-8").alias("data")).join(wanted, "doc_id")
                .select("doc_id", "data", F.explode("parts").alias("p"))
                .select("p.anchor", "p.crowded", "doc_id", "p.start", "p.copies",
                        F.substring("data", (F.col("p.start") + 1).cast("int"), F.col("p.windows") + MATCH - 1).alias("passage")))
    passages = stored(passages, "passages")
    partial = (passages.where("not crowded").repartition("anchor").sortWithinPartitions("anchor")
               .mapInPandas(_index_blocks, "doc_id long, start long, windows int"))
    spans = whole.select("doc_id", "start", "windows").unionByName(partial)
    crowded = passages.where("crowded")
    if crowded.isEmpty():
        return spans
    single = stored(crowded.select("doc_id", "start", "copies", "passage").mapInPandas(
        _single_windows, "anchor long, content long, doc_id long, copies long, start long"), "single-windows")
    often = single.groupBy("anchor", "content").agg(F.sum("copies").alias("n")).where("n > 1")
    return spans.unionByName(single.where("copies = 1").join(often, ["anchor", "content"], "left_semi")
                             .select("doc_id", "start", F.lit(1).alias("windows")))


def merged(spans: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """Spans as maximal runs inside ``0..size``; those that touch become one."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], end))
        else:
            runs.append((start, end))
    return [(s, min(e, size)) for s, e in runs if s < size]


def remove_repeats(docs: DataFrame, max_contents: int = MAX_CONTENTS) -> DataFrame:
    """What is left of every text when all repeated passages are removed, the first occurrence too.

    Takes ``doc_id`` (unique) and ``text``. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans``, ``kept_sha256``, ``spans`` (byte offsets from and to) and
    ``kept`` (the remaining bytes). Matches never cross documents. Null texts count
    as empty; texts shorter than ``MATCH`` bytes stay whole. A repeated row is an
    occurrence of its own. An empty table gives no rows; other columns are ignored.
    """
    spans = (repeated_spans(docs, max_contents).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", (F.col("start") + F.col("windows") + MATCH - 1).alias("end"))).alias("spans")))
    spans = stored(spans, "repeated-spans")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc_id, text, found in zip(b["doc_id"], b["text"], b["spans"], strict=True):
                data = (text or "").encode("utf-8", "replace")
                runs = merged([(s["start"], s["end"]) for s in found], len(data)) if found is not None else []
                edges = [0, *(x for run in runs for x in run), len(data)]
                kept = b"".join(data[s:e] for s, e in zip(edges[::2], edges[1::2], strict=True))
                rows.append((doc_id, len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(),
                             [{"start": s, "end": e} for s, e in runs], kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans", "kept"])

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
             "spans array<struct<start:long,end:long>>, kept binary")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each text of ``documents`` is repeated, and the hash of what remains."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).drop("spans", "kept")
