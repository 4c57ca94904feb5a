"""Near-duplicate detection on 64-bit SimHash fingerprints with covering locality-sensitive hashing.

Every bit position gets a non-zero vector of ``radius + 1`` bits. For each
non-zero vector ``v`` of that length one mask keeps the positions whose vector
has an odd inner product with ``v``. Any ``radius`` differing positions are all
hidden by at least one mask, so two fingerprints within the radius always agree
on it: no pair is missed, whatever the data.

Equal fingerprints are merged before they are compared. A bucket with more than
``MAX_BUCKET`` fingerprints is covered again on the bits its mask hides, which
leaves so few free bits that every part is small. Each bucket reports a spanning
forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import attach_groups, read_table, stored
from ledgerline.llm.components import connected_components, local_roots

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
MAX_BUCKET = 4096
ALL_BITS = (1 << 64) - 1


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[i:j], SEED) for i, j in
                       zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist(), strict=True)])
    rows = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(rows), 1 << 16):
        ones += np.unpackbits(rows[at:at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(rows)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every whole text."""

    @F.pandas_udf("long")
    def signature(texts: pd.Series) -> pd.Series:
        found = np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return docs.select("doc_id", signature("text").alias("fingerprint"))


def covering_masks(radius: int, bits: int = ALL_BITS) -> list[int]:
    """Masks over the set positions of ``bits``: any ``radius`` of these positions are all hidden by some mask."""
    positions = [i for i in range(64) if bits >> i & 1]
    vectors = {p: n % ((1 << radius + 1) - 1) + 1 for n, p in enumerate(positions)}
    return [sum(1 << p for p, x in vectors.items() if (x & v).bit_count() % 2) for v in range(1, 1 << radius + 1)]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def _keys(fingerprint: Column, masks: list[int]) -> Column:
    return F.array(*[F.struct(F.lit(i).alias("no"), fingerprint.bitwiseAND(_signed(m)).alias("key"))
                     for i, m in enumerate(masks)])


def _bucketed(points: DataFrame, radius: int, max_bucket: int) -> DataFrame:
    """Every fingerprint once per bucket it falls into: ``table_no``, ``key``, ``part_no``, ``part_key``, ``fingerprint``."""
    masks = covering_masks(radius)
    keyed = (points.select("fingerprint", F.explode(_keys(F.col("fingerprint"), masks)).alias("b"))
             .select("fingerprint", F.col("b.no").alias("table_no"), F.col("b.key").alias("key")))
    large = (keyed.groupBy("table_no", "key").count().where(F.col("count") > max_bucket)
             .select("table_no", "key", F.lit(True).alias("large")))
    whole = F.array(F.struct(F.lit(-1).alias("no"), F.lit(0).cast("long").alias("key")))
    parts = whole
    for i, mask in enumerate(masks):
        finer = _keys(F.col("fingerprint"), covering_masks(radius, ALL_BITS & ~mask))
        parts = F.when(F.col("large") & (F.col("table_no") == i), finer).otherwise(parts)
    return (keyed.join(large, ["table_no", "key"], "left")
            .select("table_no", "key", "fingerprint", F.explode(parts).alias("p"))
            .select("table_no", "key", F.col("p.no").alias("part_no"), F.col("p.key").alias("part_key"), "fingerprint"))


def _forest(bucket: np.ndarray, points: np.ndarray, radius: int) -> pd.DataFrame:
    """Spanning links of the fingerprints of whole buckets, given in bucket order."""
    left, right = [], []
    ends = np.searchsorted(bucket, bucket, side="right")
    active, step = np.arange(len(points)), 1
    while len(active := active[active + step < ends[active]]):
        near = np.bitwise_count(points[active] ^ points[active + step]) <= radius
        left.append(active[near])
        right.append(active[near] + step)
        step += 1
    if not left:
        return pd.DataFrame({"a": np.array([], np.int64), "b": np.array([], np.int64)})
    root = local_roots(len(points), np.concatenate(left), np.concatenate(right))
    joined = root != np.arange(len(points))
    signed = points.view(np.int64)
    return pd.DataFrame({"a": signed[joined], "b": signed[root[joined]]})


def near_links(points: DataFrame, radius: int = MAX_DISTANCE, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links between the distinct ``fingerprint`` values of ``points`` that join all those within ``radius`` bits.

    Returns ``a``, ``b``: a set of links with the same connected components as
    the set of all pairs within the radius.
    """
    key = ["table_no", "key", "part_no", "part_key"]
    rows = _bucketed(points, radius, max_bucket).repartition(*key).sortWithinPartitions(*key)

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for b in batches:
            b = b if rest is None else pd.concat([rest, b], ignore_index=True)
            change = (b[key].to_numpy()[1:] != b[key].to_numpy()[:-1]).any(axis=1)
            bucket = np.concatenate(([0], np.cumsum(change))) if len(b) else np.array([], np.int64)
            full = int(np.searchsorted(bucket, bucket[-1])) if len(b) else 0
            yield _forest(bucket[:full], b["fingerprint"].to_numpy()[:full].view(np.uint64), radius)
            rest = b.iloc[full:]
        if rest is not None and len(rest):
            yield _forest(np.zeros(len(rest), np.int64), rest["fingerprint"].to_numpy().view(np.uint64), radius)

    return rows.mapInPandas(links, "a long, b long")


def group_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its fingerprint and its group of near copies.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``: the least ``doc_id`` reachable over pairs of documents whose
    fingerprints differ in at most ``radius`` bits. Null, empty and blank texts
    have fingerprint zero and are linked like any other. Repeated rows get equal
    rows. An empty table gives no rows; other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    points = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"),
                                                      F.count(F.lit(1)).alias("copies")), "distinct-fingerprints")
    roots = stored(connected_components(near_links(points, radius)), "near-components")
    placed = stored(points.join(roots, points["fingerprint"] == roots["node"], "left")
                    .select("fingerprint", "first_doc", "copies", F.coalesce("root", "fingerprint").alias("root")), "placed")
    named = placed.groupBy("root").agg(F.min("first_doc").alias("component_id"), F.count(F.lit(1)).alias("members"))
    groups = stored(attach_groups(placed, stored(named, "named"), "root", "members")
                    .select("fingerprint", "copies", "component_id"), "near-groups")
    return (attach_groups(marked, groups, "fingerprint", "copies")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the least ``doc_id``; columns unchanged."""
    groups = group_near_copies(docs, shingle_words, radius)
    dropped = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(stored(dropped, "near-copies"), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all texts of ``documents``."""
    return group_near_copies(read_table(spark, tables_dir, "documents"))
