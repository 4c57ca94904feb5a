"""Document fingerprints by consistent weighted sampling.

A text is a bag of word shingles, weighted by how often each occurs. For every
place of the signature each shingle draws two gamma variates and a uniform one
from its hash; with its weight they give a score, and the shingle with the least
score is the sample. Two texts agree in a place with a probability equal to the
generalised Jaccard similarity of their bags (sum of the lesser weights over sum
of the greater ones).

The variates come from one table of ``TABLE_SIZE`` draws, which every shingle reads
at its own pseudo-random position for every place, so nothing is kept per shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table

SHINGLE_WORDS = 5
PLACES = 64
TABLE_BITS = 20
TABLE_SIZE = 1 << TABLE_BITS
BLOCK = 4096
PARTS_PER_TASK = 4


@lru_cache(maxsize=1)
def _variates() -> tuple[np.ndarray, ...]:
    """Odd multipliers for the places; log c, r and b with c, r ~ Gamma(2, 1) and b uniform; scores of weight 1."""
    rng = np.random.default_rng(20240229)
    odd = rng.integers(0, 1 << 63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    log_c = np.log(rng.gamma(2.0, 1.0, TABLE_SIZE)).astype(np.float32)
    r, b = rng.gamma(2.0, 1.0, TABLE_SIZE).astype(np.float32), rng.random(TABLE_SIZE, dtype=np.float32)
    return odd, log_c, r, b, log_c - r * (1 - b)


def weighted_shingles(text: str | None, shingle_words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingle hashes and their counts; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "replace").split()
    k = max(1, min(shingle_words, len(words)))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)) if words else np.array([0])
    spans = zip(starts[:max(1, len(words) - k + 1)].tolist(), ends[k - 1:].tolist() or [0], strict=True)
    digest = xxhash.xxh3_64_digest
    hashes = np.frombuffer(b"".join([digest(joined[i:j]) for i, j in spans]), dtype="<u8")
    return np.unique(hashes, return_counts=True)


def signature(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The samples of a non-empty weighted set: 16 bits per place, from the sampled shingle and its level."""
    odd, log_c, r, b, single = _variates()
    places, best = np.arange(PLACES), np.full(PLACES, np.inf, dtype=np.float32)
    sample = np.zeros(PLACES, dtype=np.uint64)
    for at in range(0, len(hashes), BLOCK):
        mixed = odd[:, None] * hashes[at:at + BLOCK]
        draw = (mixed >> np.uint64(64 - TABLE_BITS)).view(np.int64)
        score = single.take(draw)
        # A shingle that occurs once has level 0; only repeated ones need the logarithm.
        weight = weights[at:at + BLOCK]
        often = np.flatnonzero(weight > 1)
        column, level = np.full(len(weight), -1), np.zeros((PLACES, len(often) + 1), dtype=np.float32)
        if len(often):
            d = draw[:, often]
            column[often] = np.arange(len(often))
            level[:, :-1] = np.floor(np.log(weight[often].astype(np.float32)) / r[d] + b[d])
            score[:, often] = log_c[d] - r[d] * (level[:, :-1] - b[d] + 1)
        least = np.argmin(score, axis=1)
        value = score[places, least]
        better = value < best
        best[better] = value[better]
        steps = level[places, column[least]].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        sample[better] = (mixed[places, least] ^ steps)[better]
    return ((sample * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)).astype("<u2")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The signature of a whole text; equal texts have equal signatures."""
    return signature(*weighted_shingles(text, shingle_words))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of agreeing places: an estimate of the generalised Jaccard similarity."""
    return float(np.mean(a == b))


def in_id_order(docs: DataFrame) -> DataFrame:
    """``docs`` in descending ``doc_id``, dealt so that each document is followed by its successor.

    Documents are cut into ranges of ``doc_id`` (``part``), sorted inside. The last
    document of a range needs the first one of the next range, and the very last
    one the first of all; these documents, one per range, are sent twice, the
    second time marked ``echo`` and sorted last.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = tasks * PARTS_PER_TASK
    cuts = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 1 / (4 * parts))
    part = F.lit(0)
    if cuts := sorted(set(cuts), reverse=True):
        part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: F.col("doc_id") < cut))
    heads = (docs.select("doc_id", part.alias("part")).groupBy("part").agg(F.max("doc_id").alias("head"))
             .orderBy("part").collect())
    rows = docs.select("doc_id", "text", part.alias("part"), F.lit(False).alias("echo"))
    if heads:
        goes_to = F.create_map(*[F.lit(x) for i, h in enumerate(heads) for x in (h["head"], heads[i - 1]["part"])])
        rows = rows.unionByName(docs.where(F.col("doc_id").isin([h["head"] for h in heads]))
                                .select("doc_id", "text", goes_to[F.col("doc_id")].alias("part"), F.lit(True).alias("echo")))
    return rows.repartition(tasks, "part").sortWithinPartitions("part", "echo", F.desc("doc_id"), "text")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and an edited text that ends like the next document begins.

    The last third of a text's characters is replaced by as many from the start of
    the next document in descending ``doc_id`` (after the last comes the first).
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``: the likeness of a
    text's fingerprint to that of its edited text and of the next document.

    Null texts count as empty, and empty texts are alike. Repeated rows follow
    each other. An empty table gives no rows; other columns are ignored.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for b in batches:
            rows = []
            for doc_id, text, part, echo in zip(b["doc_id"], b["text"], b["part"], b["echo"], strict=True):
                text = text or ""
                own = fingerprint(text)
                if pending and pending[0] == part:
                    _, before, old, old_print = pending
                    cut = len(old) // 3
                    edited = old[:len(old) - cut] + text[:cut]
                    new_print = fingerprint(edited)
                    rows.append((before, len(old), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                                 old_print.tobytes().hex(), new_print.tobytes().hex(),
                                 likeness(old_print, new_print), likeness(old_print, own)))
                pending = None if echo else (part, doc_id, text, own)
            yield pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint",
                                              "edited_fingerprint", "near_edited", "near_next"])

    return in_id_order(docs.select("doc_id", "text")).mapInPandas(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all texts of ``documents``, of their edited texts, and how alike they are."""
    return compare_edited(read_table(spark, tables_dir, "documents"))
