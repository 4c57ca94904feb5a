"""Document quality: a regularised quadratic discriminant over transformed text statistics.

Each text becomes a short vector of statistics (length, word shapes, symbols,
repetition, lines), transformed so that each class is roughly Gaussian. For
each label the mean and a shrunken covariance are fitted; the Cholesky factors
are computed once and kept in the model. A text's score is the probability of
label 1, from the difference of the two Gaussian log densities.

The fit uses at most ``MAX_TRAINING_ROWS`` labelled documents, chosen by a hash of
their id; scoring reads every text in full.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import fresh_name, read_table

MAX_TRAINING_ROWS = 50_000
STEADY_WORDS = 30
SHRINK_TO_POOLED = 0.3
SHRINK_TO_DIAGONAL = 0.1
ACCEPT_SCORE = 0.3
FOLDS = 5

LOWER, UPPER, DIGIT, SPACE, SENTENCE, SYMBOL = range(6)


def _character_kinds() -> np.ndarray:
    """Kind of every character in the basic plane; the rest counts as lower-case letters."""
    kinds = np.full(1 << 16, LOWER, dtype=np.uint8)
    for code in range(1 << 16):
        category = unicodedata.category(chr(code))
        if category in ("Lu", "Lt"):
            kinds[code] = UPPER
        elif category[0] == "N":
            kinds[code] = DIGIT
        elif category[0] in "ZC" and category != "Cs":
            kinds[code] = SPACE
        elif category[0] in "PS":
            kinds[code] = SYMBOL
    for c in ".,;:?'\"-()":
        kinds[ord(c)] = SENTENCE
    return kinds


_KINDS: list[np.ndarray] = []


def text_statistics(text: str | None) -> list[float]:
    """The word count of one text and its transformed statistics; a null text counts as empty."""
    if not _KINDS:
        _KINDS.append(_character_kinds())
    text = text or ""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    counts = np.bincount(_KINDS[0][np.minimum(codes, 0xFFFF)], minlength=6)
    words = text.split()
    n = max(1, len(words))
    shown = max(1, len(codes) - int(counts[SPACE]))
    letters = max(1, int(counts[LOWER] + counts[UPPER]))
    often = Counter(words)
    top = often.most_common(1)[0][1] if words else 0
    stutter = sum(map(str.__eq__, words, words[1:]))
    lines = [line for line in text.split("\n") if line.strip()]
    repeated_lines = len(lines) - len(set(lines))
    return [
        len(words),
        np.log(shown / n),
        np.sqrt(counts[UPPER] / letters),
        np.sqrt(counts[DIGIT] / shown),
        np.sqrt(counts[SYMBOL] / shown),
        np.sqrt(counts[SENTENCE] / shown),
        np.log1p(len(often)) - np.log1p(len(words)),
        np.sqrt(top / n),
        np.sqrt(stutter / n),
        np.log(n / max(1, len(lines))),
        np.sqrt(repeated_lines / max(1, len(lines))),
        np.sqrt(sum(c for w, c in often.items() if len(w) <= 3) / n),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Class means, inverse Cholesky factors of the class covariances, and the constants of the log densities.

    Rates over a few words say little, so a text's statistics are first pulled
    towards ``typical``, those of an average good text, as if it had
    ``STEADY_WORDS`` more words of that kind.
    """

    typical: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of :func:`text_statistics`."""
        stats = steadied(stats, self.typical)
        density = np.stack([
            self.offsets[k] - 0.5 * np.square((stats - self.means[k]) @ self.whiteners[k].T).sum(axis=1)
            for k in (0, 1)])
        return 1.0 / (1.0 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def steadied(stats: np.ndarray, typical: np.ndarray) -> np.ndarray:
    """Statistics without the word count, pulled towards ``typical`` for short texts."""
    words = stats[:, :1]
    return typical + (stats[:, 1:] - typical) * (words / (words + STEADY_WORDS))


def fit_discriminant(stats: np.ndarray, label: np.ndarray) -> QualityModel:
    """Fit both classes; a class without rows takes the other's shape, so the score is then near the prior."""
    d = len(text_statistics("")) - 1
    stats = stats.reshape(-1, d + 1)
    good = stats[label == 1] if (label == 1).any() else stats
    typical = np.median(good[:, 1:], axis=0) if len(good) else np.zeros(d)
    stats = steadied(stats, typical)
    overall = stats.mean(axis=0) if len(stats) else np.zeros(d)
    groups = [stats[label == k] for k in (0, 1)]
    means = [g.mean(axis=0) if len(g) else overall for g in groups]
    scatter = [(g - m).T @ (g - m) for g, m in zip(groups, means, strict=True)]
    pooled = sum(scatter) / max(1, len(stats) - 2)
    whiteners, offsets = [], []
    for g, s in zip(groups, scatter, strict=True):
        own = s / (len(g) - 1) if len(g) > d else pooled
        cov = (1 - SHRINK_TO_POOLED) * own + SHRINK_TO_POOLED * pooled
        cov = (1 - SHRINK_TO_DIAGONAL) * cov + SHRINK_TO_DIAGONAL * np.diag(np.diag(cov)) + 1e-4 * np.eye(d)
        factor = np.linalg.cholesky(cov)
        whiteners.append(np.linalg.inv(factor))
        offsets.append(np.log((len(g) + 1) / (len(stats) + 2)) - np.log(np.diag(factor)).sum())
    return QualityModel(typical, np.array(means), np.array(whiteners), np.array(offsets))


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id``, ``quality`` 0 or 1) names.

    Rows with a null or other label are ignored. Of more than ``max_rows``
    labels, those with the smallest hash of their id are used.
    """
    chosen = F.broadcast(labels.where("doc_id is not null and quality in (0, 1)")
                         .select("doc_id", F.col("quality").cast("int").alias("quality"))
                         .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id")

    def statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"quality": b["quality"], "stats": [text_statistics(t) for t in b["text"]]})

    found = rows.mapInPandas(statistics, "quality int, stats array<double>").toPandas()
    return fit_discriminant(np.array(found["stats"].tolist(), dtype=float), found["quality"].to_numpy())


def with_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 of each whole text; null and empty texts are scored as no words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_statistics(t) for t in texts], dtype=float).reshape(len(texts), -1)))

    return docs.withColumn(column, score("text"))


def keep_good(docs: DataFrame, model: QualityModel, accept: float = ACCEPT_SCORE) -> DataFrame:
    """The rows of ``docs`` that score at least ``accept``, with their columns unchanged."""
    score = fresh_name(docs, "_quality_score")
    return with_quality(docs, model, score).where(F.col(score) >= accept).drop(score)


def _fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored labels outside the fold that is held out for measuring."""
    return read_table(spark, tables_dir, "labels").where(_fold() != 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every text of ``documents``, learned from the stored labels of four folds in five."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, training_labels(spark, tables_dir))
    return (with_quality(docs, model)
            .select("doc_id", (_fold() == 0).alias("held_out"), "score",
                    (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted")))
