"""Exact ranked search: the best documents for each query, found with a ball tree over sparse vectors.

A document is a point with one coordinate per query word, the word's contribution to
its score, so that a query's score is the sum over the query's words. Each task
arranges its documents as a tree of balls, each with a centre and a radius. By the
Cauchy-Schwarz inequality no document in a ball scores more than the centre's score
plus the radius times the query's length. The search opens the most promising ball first and
stops when no ball left can reach the current ten best. Bounds are rounded up and
scores are whole numbers, so the answer is that of scoring every document.

Queries are taken in blocks, and only words of the block's queries become coordinates.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table, stored

TOP = 10
# Queries searched in one pass over the documents.
QUERY_BLOCK = 1000
# Numbers held at a time by a task, and documents in a ball that is not split.
CELLS = 1 << 22
LEAF = 128

# How much a word's repeats count against a document's length, in hundredths and thousandths.
LENGTH_SHARE = 90
SATURATION = 8
SCALE = 1_000_000_000

# Every byte that is in a word, with A-Z in lower case; a space for any other.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of characters outside ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """What a word is worth, in thousandths, that ``holding`` of all ``documents`` with words hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def contributions(times: np.ndarray, length: np.ndarray, weight: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What words add to the scores of documents of ``length`` words that hold them so many ``times``."""
    damping = 100 - LENGTH_SHARE + LENGTH_SHARE * length * documents // total
    return weight * (SCALE * times // (1000 * times + SATURATION * damping))


class BallTree:
    """Documents (rows of ``points``, one column per word) arranged as nested balls. Reorders ``points``."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        ids, squares = ids.copy(), np.einsum("ij,ij->i", points, points)
        self.centres, self.radii, self.spans, self.children = [], [], [], []
        # Balls are numbered in the order of this list; `children` holds the number of the first of two, or 0.
        open_spans = [(0, len(ids))]
        for lo, hi in open_spans:
            block, norms = points[lo:hi], squares[lo:hi]
            centre = block.mean(axis=0)
            away = norms - 2 * (block @ centre) + centre @ centre
            # The slack covers the rounding of the three sums.
            self.radii.append(math.sqrt(max(away.max(), 0.0) + 1e-10 * (norms.max() + centre @ centre)))
            self.centres.append(centre)
            self.spans.append((lo, hi))
            if hi - lo <= LEAF:
                self.children.append(0)
                continue
            far = block[away.argmax()]
            other = block[(norms - 2 * (block @ far)).argmax()]
            middle = (hi - lo) // 2
            order = np.argpartition(block @ (other - far), middle)
            points[lo:hi], squares[lo:hi], ids[lo:hi] = block[order], norms[order], ids[lo:hi][order]
            self.children.append(len(open_spans))
            open_spans += [(lo, lo + middle), (lo + middle, hi)]
        self.points, self.ids = np.ascontiguousarray(points.T), ids

    def _bound(self, ball: int, query: np.ndarray) -> float:
        return (self.centres[ball][query].sum() + math.sqrt(len(query)) * self.radii[ball]) * (1 + 1e-9) + 1

    def search(self, query: np.ndarray, best: list[tuple[int, int]], top: int) -> None:
        """Merge this tree's documents into ``best``, a heap of (score, -id) with the worst in front."""
        queue = [(-self._bound(0, query), 0)]
        while queue:
            bound, ball = heapq.heappop(queue)
            if len(best) == top and -bound < best[0][0]:
                return
            if first := self.children[ball]:
                for child in (first, first + 1):
                    heapq.heappush(queue, (-self._bound(child, query), child))
                continue
            lo, hi = self.spans[ball]
            scores = self.points[query, lo:hi].sum(axis=0, dtype=np.int64)
            least = best[0][0] if len(best) == top else 1
            for i in np.flatnonzero(scores >= least).tolist():
                entry = (int(scores[i]), -int(self.ids[lo + i]))
                if len(best) < top:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)


def _search_block(vectors: DataFrame, names: DataFrame, queries: list[np.ndarray], width: int, documents: int, total: int,
                  top: int) -> DataFrame:
    """The best ``top`` documents of every task for each query: ``query, doc_id, score``."""
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([term_weight(documents, holding.get(t, 0)) for t in range(width)], dtype=np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in queries]
        step = max(LEAF, CELLS // width)
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                terms, times = part.column("terms"), part.column("times").flatten().to_numpy()
                rows = np.repeat(np.arange(len(part)), terms.value_lengths().to_numpy())
                terms = terms.flatten().to_numpy()
                points = np.zeros((len(part), width))
                points[rows, terms] = contributions(times, part.column("n").to_numpy()[rows], weights[terms], documents, total)
                tree = BallTree(points, part.column("doc_id").to_numpy())
                for query, found in zip(queries, best, strict=True):
                    tree.search(query, found, top)
        rows = [(q, -i, s) for q, found in enumerate(best) for s, i in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else ((), (), ()))],
                                         ["query", "doc_id", "score"])

    found = vectors.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(names), "query")


def _vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number ``n`` of words, and the query words among them (``terms``) with their ``times``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, sizes, terms, times = [], [0], [], []
            for text in batch.column("text"):
                found = words(text.as_py())
                known = [t for t in map(numbers.get, found) if t is not None]
                t, c = np.unique(np.array(known, dtype=np.int64), return_counts=True)
                n.append(len(found))
                terms.append(t)
                times.append(c)
                sizes.append(sizes[-1] + len(t))
            lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate(x) if x else np.array([], np.int64), pa.int64()))
                     for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<long>, times array<long>")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``top`` best documents of ``docs`` (``doc_id``, ``text``) for each item of ``items`` (``item_id``, ``text``).

    Returns ``item_id, rank, doc_id, score``: rank 1 is the highest score, equal scores are
    ranked by ascending ``doc_id``, and only scores above 0 count. An item's words
    count once each. Rows of ``items`` with one ``item_id`` are one item; an item without
    words, or whose words no document holds, gives no rows. Null texts have no words. A
    row without ``doc_id`` counts in the statistics but is never returned, and a
    repeated row is ranked as often as it is there. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = iter(items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text")).toLocalIterator())
    results = []
    while block := list(islice(texts, query_block)):
        numbers: dict[bytes, int] = {}
        queries = [np.array(sorted({numbers.setdefault(w, len(numbers)) for w in words(row["text"])}), dtype=np.int64) for row in block]
        asked = [i for i, q in enumerate(queries) if len(q)]
        if not asked:
            continue
        vectors = stored(_vectors(docs, numbers), "query-words")
        documents, total = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not documents:
            break
        names = spark.createDataFrame([(q, block[i]["item_id"]) for q, i in enumerate(asked)],
                                      f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        results.append(_search_block(vectors, names, [queries[i] for i in asked], len(numbers), documents, total, top))
    if not results:
        return items.where("false").select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best ``documents`` for every ``benchmark`` item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
