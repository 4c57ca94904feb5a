"""Near-duplicate detection on word shingles: MinHash signatures and a multi-index Hamming join.

A signature holds ``CHUNKS * CHUNK_HASHES`` hashes of 16 bits. Two texts agree at a
position with a probability equal to the Jaccard similarity of their shingle sets. If two
signatures differ at no more than ``MAX_DISTANCE`` positions, then by the pigeonhole principle
some chunk holds at most ``CHUNK_ERRORS`` of the differences. Each chunk is therefore filed once for every way of
leaving out that many of its hashes, and every such pair shares a key. At a similarity of
0.85 about two pairs in a million lie beyond the distance.

Texts with one shingle set are merged first. Keys give no pairs: each key belongs to its
hub, the text that shares most keys with others, which is mostly the one that the others were copied
from. All texts of a hub's keys are compared on their full shingle sets, in blocks of bounded
size. A block counts the common shingles of all its texts with one matrix product
and reports a spanning forest of its links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import attach_groups, likely_matches, read_table, stored
from ledgerline.llm.components import connected_components, local_roots

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
CHUNKS = 12
CHUNK_HASHES = 5
CHUNK_ERRORS = 1
MAX_DISTANCE = CHUNKS * (CHUNK_ERRORS + 1) - 1

# Texts in a block, and rows and numbers of a comparison that are worked on at a time.
BLOCK = 2048
ROWS = 256
CELLS = 1 << 22

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 63, CHUNKS * CHUNK_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _rng.integers(0, 1 << 63, CHUNKS * CHUNK_HASHES, dtype=np.uint64)


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct word shingles of a text as sorted 64-bit hashes.

    A-Z are lower-cased and words are split at ASCII white space. A text with fewer
    words than a shingle is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.array([], dtype=np.uint64)
    k = min(shingle_words, len(words))
    joined, ends, at = b" ".join(words), [], -1
    for w in words:
        at += len(w) + 1
        ends.append(at)
    starts = [0, *[e + 1 for e in ends[:len(words) - k]]]
    digest = xxhash.xxh3_64_digest
    hashes = b"".join([digest(joined[i:j]) for i, j in zip(starts, ends[k - 1:], strict=True)])
    return np.unique(np.frombuffer(hashes, dtype=np.uint64))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The signature of a non-empty shingle set, as numbers of 16 bits."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at:at + 4096, None] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    return (least & np.uint64(0xFFFF)).astype(np.int32)


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (a hash of the shingle set) and ``signature``; the last two null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([minhash(s) if len(s) else None for s in sets], pa.list_(pa.int32()))],
                ["doc_id", "n_shingles", "content", "signature"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, content binary, signature array<int>")


def _keys(signature: Column) -> Column:
    """One key per chunk and way of leaving out ``CHUNK_ERRORS`` of its hashes."""
    kept = [(c, rest) for c in range(CHUNKS) for rest in combinations(range(CHUNK_HASHES), CHUNK_HASHES - CHUNK_ERRORS)]
    return F.array(*[F.xxhash64(F.lit(n), *[signature[c * CHUNK_HASHES + i] for i in rest]) for n, (c, rest) in enumerate(kept)])


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of every two sets, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # An element of one set only is common to none.
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    found, width = np.zeros((len(sets), len(sets)), dtype=np.int32), max(1, CELLS // len(sets))
    for at in range(0, int(times[times > 1].size), width):
        lo, hi = np.searchsorted(column, (at, at + width))
        held = np.zeros((len(sets), width), dtype=np.float32)
        held[owner[lo:hi], column[lo:hi] - at] = 1
        for row in range(0, len(sets), ROWS):
            found[row:row + ROWS] += (held[row:row + ROWS] @ held.T).astype(np.int32)
    return found


def _links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all similar texts among ``nodes``, at most one per text."""
    sizes, common, left, right = np.array([len(s) for s in sets]), common_shingles(sets), [], []
    for row in range(0, len(sets), ROWS):
        some = common[row:row + ROWS].astype(np.int64)
        a, b = np.nonzero(100 * some >= percent * (sizes[row:row + ROWS, None] + sizes - some))
        left.append((a + row)[a + row < b])
        right.append(b[a + row < b])
    root = local_roots(len(nodes), np.concatenate(left), np.concatenate(right))
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _hub_groups(members: DataFrame) -> DataFrame:
    """``hub``, ``node``: every text with the hubs of its keys; ``members`` has ``key``, ``node`` and the key's ``size``."""
    shared = members.groupBy("node").agg(F.sum("size").alias("shared"))
    hubs = (members.join(shared, "node").groupBy("key").agg(F.max(F.struct("shared", (-F.col("node")).alias("n"))).alias("hub"),
                                                           F.count(F.lit(1)).alias("size")))
    hubs = stored(hubs.select("key", (-F.col("hub.n")).alias("hub"), "size"), "hubs")
    return attach_groups(members.select("key", "node"), hubs, "key", "size").select("hub", "node").distinct()


def _similar_pairs(groups: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join all similar texts of each hub."""
    groups = stored(groups, "hub-groups")
    sizes = stored(groups.groupBy("hub").agg(F.count(F.lit(1)).alias("size")), "hub-sizes")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    # A large group is dealt out to blocks, and every two blocks meet in one place.
    own, other = F.pmod(F.xxhash64("node"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    placed = (attach_groups(groups, sizes, "hub", "size").select("hub", "node", own.alias("own"), other.alias("other"))
              .select("hub", "node", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))

    @F.pandas_udf("binary")
    def shingles(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingle_set(t, shingle_words).tobytes())

    # Most texts share no key with another; they are left out before anything is shuffled.
    texts = likely_matches(docs.select(F.col("doc_id").cast("long").alias("node"), "text"), groups, "node")
    sets = stored(texts.dropDuplicates(["node"]).select("node", shingles("text").alias("shingles")), "shingle-sets")
    place = ["hub", "one", "two"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> pa.RecordBatch:
            a, b = _links(np.array(nodes, dtype=np.int64), held, percent)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        here, nodes, held = None, [], []
        for batch in batches:
            for *at, node, found in zip(*(batch.column(c).to_pylist() for c in (*place, "node", "shingles")), strict=True):
                if at != here:
                    if len(nodes) > 1:
                        yield links()
                    here, nodes, held = at, [], []
                nodes.append(node)
                held.append(np.frombuffer(found, dtype=np.uint64))
        if len(nodes) > 1:
            yield links()

    return placed.join(sets, "node").repartition(*place).sortWithinPartitions(*place).mapInArrow(compare, "a long, b long")


def group_similar(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): the size of its shingle set and its group of similar texts.

    Two texts are linked if their shingle sets have a Jaccard similarity of ``percent`` or
    more. Returns ``doc_id, n_shingles, component_id, kept``: ``component_id`` is the least ``doc_id``
    reachable over links, and ``kept`` marks the row that bears it. Null, empty and blank texts
    have no shingles and are linked with nothing. Repeated rows get equal rows. A
    row without ``doc_id`` is ignored by the others and never kept. An empty table
    gives no rows; other columns are ignored.
    """
    marked = stored(signatures(docs, shingle_words), "signatures")
    texts = marked.where("content IS NOT NULL AND doc_id IS NOT NULL")
    contents = stored(texts.groupBy("content").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies")), "contents")
    points = stored(texts.join(contents.select("content", F.col("node").alias("doc_id")), ["content", "doc_id"], "left_semi")
                    .select(F.col("doc_id").alias("node"), "signature").dropDuplicates(["node"]), "points")
    keys = points.select("node", F.explode(_keys(F.col("signature"))).alias("key"))
    shared = stored(keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "shared-keys")
    members = stored(attach_groups(likely_matches(keys, shared, "key"), shared, "key", "size"), "members")

    roots = connected_components(_similar_pairs(_hub_groups(members), docs, shingle_words, percent))
    groups = stored(contents.join(roots, "node", "left").select("content", "copies", F.coalesce("root", "node").alias("component_id")), "similar-groups")
    found = attach_groups(texts.select("content", "doc_id", "n_shingles"), groups, "content", "copies")
    alone = marked.where("content IS NULL OR doc_id IS NULL").withColumn("component_id", F.col("doc_id"))
    return (found.select("doc_id", "n_shingles", "component_id").unionByName(alone.select("doc_id", "n_shingles", "component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")) & F.col("doc_id").isNotNull()))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar texts among all ``documents``."""
    return group_similar(read_table(spark, tables_dir, "documents"))
