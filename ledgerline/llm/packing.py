"""Packing tokenised documents into fixed windows with non-negative least squares.

A document longer than a window fills whole windows and leaves one rest. Rest
lengths are counted in a histogram, rounded up to one of ``BINS`` steps; lengths up to
``EXACT_STEPS`` steps are counted as they are, so short pieces waste no space. All shallow
combinations (up to ``DEPTH`` pieces) of steps that fill a window are the columns of a least-squares
problem whose non-negative solution says how often to use each one. The solution
is rounded down to what the histogram holds, and the residual pieces are packed
greedily, largest first. All this works on the histogram alone.

The plan is a short list of ranges: pieces ``lo`` to ``hi`` of a bin go to place
``slot`` of the sequences from ``first`` on. Each piece finds its sequence from its
running number in its bin, so no piece passes through the driver.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.common import read_table, stored

WINDOW = 4096
END_OF_TEXT = 2
BINS = 256
EXACT_STEPS = 16
DEPTH = 3
CACHED_WORDS = 600_000
PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "shard int, bin int, bin_rank long")


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes() if array("I").itemsize == 4 else np.array(ids, dtype="<u4").tobytes()


class _Words(dict):
    """Ids of white-space-separated words, worked out when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({"": b""})
        self._normalise = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._encode = tokenizer.encode
        self._special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._parts: dict[str, bytes] = {}
        # Whether the tokenizer makes one lower-case part of ASCII letters and another of the stops after them.
        self._plain = self._split_word("Ab.,") == ["ab", ".,"] and self._split_word("Xyz") == ["xyz"]

    def _split_word(self, word: str) -> list[str]:
        return [part for part, _ in self._split(self._normalise(word))]

    def __missing__(self, word: str) -> bytes:
        stem, ids = word.rstrip(".,"), b""
        if self._plain and stem.isascii() and stem.isalpha():
            parts = [stem.lower(), word[len(stem):]] if len(stem) < len(word) else [stem.lower()]
        elif any(special in word for special in self._special):
            self[word] = ids = _packed(self._encode(word, add_special_tokens=False).ids)
            return ids
        else:
            parts = self._split_word(word)
        for part in parts:
            known = self._parts.get(part)
            if known is None:
                known = _packed([t.id for t in self._merge(part)])
                self._parts[part] = known
            ids += known
        self[word] = ids
        return ids


class WordEncoder:
    """Token ids of a text as little-endian 32-bit integers, with a bounded cache of encoded words.

    The tokenizer drops white space and never merges across it, so words can be
    encoded one by one. A special token's string in a text is that token.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._words = _Words(self._tokenizer)

    def encode(self, text: str | None) -> bytes:
        if len(self._words) > CACHED_WORDS:
            self._words = _Words(self._tokenizer)
        return b"".join(map(self._words.__getitem__, (text or "").replace("\n", " ").replace("\t", " ").split(" ")))


def reserved(length: int, step: int) -> int:
    """The tokens set aside for a piece: its length, rounded up to whole steps if it is long."""
    return length if length <= EXACT_STEPS * step else -(-length // step) * step


def cut_pieces(docs: DataFrame, tokenizer_json: str, window: int = WINDOW, end_id: int = END_OF_TEXT,
               bins: int = BINS) -> DataFrame:
    """Tokenise ``docs`` and cut each document into pieces of at most ``window`` ids.

    ``bin`` is the number of tokens that :func:`reserved` sets aside, with steps of
    ``window / bins``; ``bin_rank`` counts the pieces of a bin within one ``shard``.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    step = window // bins

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard = WordEncoder(tokenizer_json), TaskContext.get().partitionId()
        seen = np.zeros(window + 1, dtype=np.int64)
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"], b["text"], strict=True):
                ids = encoder.encode(text) + end
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at:at + 4 * window]
                    size = reserved(len(piece) // 4, step)
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4,
                                 shard, size, seen[size]))
                    seen[size] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                              "shard", "bin", "bin_rank"])

    return docs.select("doc_id", "text").mapInPandas(tokenise, PIECE_SCHEMA)


def combinations_filling(total: int, depth: int) -> list[tuple[int, ...]]:
    """All ways to write ``total`` as a sum of at most ``depth`` positive numbers, largest first."""
    def extend(left: int, most: int, places: int) -> Iterator[tuple[int, ...]]:
        if left == 0:
            yield ()
        elif places:
            for part in range(min(left, most), -(-left // places) - 1, -1):
                for rest in extend(left - part, part, places - 1):
                    yield (part, *rest)

    return list(extend(total, total, depth))


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 1000) -> np.ndarray:
    """The ``x >= 0`` with the least ``|a x - b|``, by the active-set method of Lawson and Hanson."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    tolerance = 1e-9 * max(1.0, np.abs(b).max(initial=0.0)) * a.shape[0]
    for _ in range(rounds):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max(initial=-np.inf) <= tolerance:
            break
        used[np.argmax(gain)] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            below = used & (best <= tolerance)
            if not below.any():
                break
            move = np.min(x[below] / np.maximum(x[below] - best[below], 1e-300))
            x = x + min(1.0, move) * (best - x)
            used &= x > tolerance
            x[~used] = 0.0
        x = best
    return x


def plan_sequences(histogram: np.ndarray, depth: int = DEPTH, step: int = 1) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of bins and how many sequences use each, covering ``histogram`` (counts of bins 0..n) exactly.

    The least-squares problem is about the bins that are multiples of ``step``.
    """
    left, full = histogram.astype(np.int64).copy(), len(histogram) - 1
    steps = left[::step]  # a view
    shapes = [s for s in combinations_filling(full // step, depth) if all(steps[p] for p in s)]
    plan = []
    if shapes:
        use = np.zeros((len(steps), len(shapes)))
        for i, shape in enumerate(shapes):
            np.add.at(use[:, i], list(shape), 1)
        for i in np.argsort(-(x := non_negative_least_squares(use, steps.astype(float))), kind="stable"):
            parts, times = np.unique(shapes[i], return_counts=True)
            if n := int(min(np.floor(x[i]), (steps[parts] // times).min())):
                steps[parts] -= n * times
                plan.append((tuple(step * p for p in shapes[i]), n))
    while left.any():
        shape, spare, rest = [], full, left.copy()
        while spare and len(fits := np.flatnonzero(rest[:spare + 1])):
            part = int(fits[-1])
            again = min(int(rest[part]), spare // part)
            shape += [part] * again
            spare, rest[part] = spare - part * again, rest[part] - again
        parts, times = np.unique(shape, return_counts=True)
        n = int((left[parts] // times).min())
        left[parts] -= n * times
        plan.append((tuple(shape), n))
    return plan


def place_ranges(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """The plan by bin: piece number ``lo`` and on of ``bin`` go to ``slot`` of sequence ``first`` and on."""
    used: dict[int, int] = {}
    rows, first = [], 0
    for shape, n in plan:
        for slot, part in enumerate(shape):
            rows.append((part, used.get(part, 0), first, slot))
            used[part] = used.get(part, 0) + n
        first += n
    return pd.DataFrame(rows, columns=["bin", "lo", "first", "slot"]).sort_values(["bin", "lo"])


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_OF_TEXT) -> DataFrame:
    """Every token of ``docs`` (``doc_id``, ``text``) at a place in a sequence of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset``. A document's ids end with
    ``end_id``; a null or empty text is that id alone. Repeated rows are packed
    as separate documents. An empty table gives no rows; other columns are
    ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        pieces = stored(cut_pieces(docs, f.read(), window, end_id), "pieces")
    counts = stored(pieces.groupBy("shard", "bin").agg(F.count(F.lit(1)).alias("pieces")), "piece-counts")
    histogram = np.zeros(window + 1, dtype=np.int64)
    for row in counts.groupBy("bin").agg(F.sum("pieces").alias("n")).collect():
        histogram[row["bin"]] = row["n"]
    ranges = place_ranges(plan_sequences(histogram, step=window // BINS))
    # One sorted key per range, so that a piece's range is found by bisection.
    keys = (ranges["bin"].to_numpy(np.int64) << 48) + ranges["lo"].to_numpy(np.int64)
    lows, firsts, slots = (ranges[c].to_numpy(np.int64) for c in ("lo", "first", "slot"))

    @F.pandas_udf("sequence_id long, slot long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (size.to_numpy(np.int64) << 48) + number.to_numpy(np.int64), side="right") - 1
        return pd.DataFrame({"sequence_id": firsts[at] + number.to_numpy(np.int64) - lows[at], "slot": slots[at]})

    before = Window.partitionBy("bin").orderBy("shard")
    offsets = counts.select("shard", "bin", (F.sum("pieces").over(before) - F.col("pieces")).alias("bin_offset"))
    in_sequence = Window.partitionBy("sequence_id").orderBy("slot")
    return (pieces.join(offsets, ["shard", "bin"])
            .withColumn("place", place("bin", F.col("bin_rank") + F.col("bin_offset")))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.slot")
            .withColumn("offset", F.sum("length").over(in_sequence) - F.col("length"))
            .drop("slot"))


def tokenizer_file(folder: str | None = None) -> str:
    """The word-level BPE vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of ``documents`` packed into training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
