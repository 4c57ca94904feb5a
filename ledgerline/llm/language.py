"""Language identification by words first, and by ever shorter character n-grams for unseen words.

A known word adds its log frequency in each language. A word that the model has
not seen is scored by its longest character n-grams that any language knows:
five letters first, then four, and so on down to single letters. Word edges
count as characters.

The model is learned from about ``MAX_TRAINING_DOCS`` documents of each language, chosen by
a hash of their id, so a rare language is learned as well as a frequent one. It knows the
``MAX_WORDS`` most frequent words of each language; n-grams are counted over all words of the
sample. Every text is scored in full.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table, stored

MAX_TRAINING_DOCS = 5_000
MAX_WORDS = 50_000
LONGEST_GRAM = 5
CACHED_WORDS = 300_000
WORD = r"\p{L}[\p{L}\p{M}]*"
UNKNOWN = "und"
FOLDS, HELD_OUT_FOLD = 4, 2


def _grams(word: str, n: int) -> list[str]:
    edged = f"^{word}$"
    return [edged[i:i + n] for i in range(len(edged) - n + 1)]


def _gram_column(n: int) -> Column:
    """The n-grams of the column ``word``, as ``_grams`` gives them."""
    edged = F.concat(F.lit("^"), "word", F.lit("$"))
    starts = F.filter(F.sequence(F.lit(1), F.length(edged)), lambda at: at + n - 1 <= F.length(edged))
    return F.transform(starts, lambda at: F.substring(edged, at, n))


def _log_shares(counts: dict[str, np.ndarray], languages: int) -> dict[str, np.ndarray]:
    """Smoothed log frequency of every key in each language."""
    totals = sum(counts.values(), np.zeros(languages)) + len(counts) + 1
    return {key: np.log((n + 0.5) / totals) for key, n in counts.items()}


@dataclass
class LanguageModel:
    """Log frequencies per language of words and of character n-grams, by length."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: list[dict[str, np.ndarray]]
    _rows: dict[str, int] = field(default_factory=dict, repr=False)
    _table: np.ndarray | None = field(default=None, repr=False)

    def word_scores(self, word: str) -> np.ndarray:
        """Log evidence of one lower-case word for each language."""
        if (known := self.words.get(word)) is not None:
            return known
        for n in range(LONGEST_GRAM, 0, -1):
            found = [self.grams[n][g] for g in _grams(word, n) if g in self.grams[n]]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))

    def _row(self, word: str) -> int:
        row = self._rows.get(word)
        if row is None:
            row = self._rows[word] = len(self._rows)
            if row >= len(self._table):
                self._table = np.concatenate([self._table, np.empty_like(self._table)])
            self._table[row] = self.word_scores(word)
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of a whole text and its probability; ``und`` and 0 without a letter."""
        words = regex.findall(WORD, (text or "").lower())
        if not words or not self.languages:
            return UNKNOWN, 0.0
        if self._table is None or len(self._rows) > CACHED_WORDS:
            self._rows, self._table = {}, np.empty((1024, len(self.languages)))
        rows = np.fromiter(map(self._row, words), dtype=np.int64, count=len(words))
        total = self._table[rows].sum(axis=0)
        chance = np.exp(total - total.max())
        best = int(np.argmax(total))
        return self.languages[best], float(1.0 / chance.sum())


def build_model(words: pd.DataFrame, grams: pd.DataFrame) -> LanguageModel:
    """A model from counts ``n`` per ``lang`` of each ``word`` and each ``gram``; no rows give a model that answers ``und``."""
    languages = sorted(words["lang"].unique())
    place = {lang: i for i, lang in enumerate(languages)}

    def table() -> dict[str, np.ndarray]:
        return defaultdict(lambda: np.zeros(len(languages)))

    known, by_length = table(), [table() for _ in range(LONGEST_GRAM + 1)]
    for lang, word, n in zip(words["lang"], words["word"], words["n"], strict=True):
        known[word][place[lang]] += n
    for lang, gram, n in zip(grams["lang"], grams["gram"], grams["n"], strict=True):
        by_length[len(gram)][gram][place[lang]] += n
    return LanguageModel(languages, _log_shares(known, len(languages)), [_log_shares(g, len(languages)) for g in by_length])


def sample_by_language(labelled: DataFrame, max_docs: int) -> DataFrame:
    """About ``max_docs`` documents of each language, or all where there are fewer."""
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / float(1 << 52)
    return labelled.join(sizes, "lang").where(place * F.col("docs") < max_docs).drop("docs")


def train_language_model(docs: DataFrame, max_docs: int = MAX_TRAINING_DOCS, max_words: int = MAX_WORDS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``; rows where either is null teach nothing."""
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(f"({WORD})")))
    counts = stored(sample_by_language(labelled, max_docs).select("lang", words.alias("word"))
                    .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    grams = counts.select("lang", "n", F.explode(F.flatten(F.array(*[_gram_column(n) for n in range(1, LONGEST_GRAM + 1)]))).alias("gram")).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    return build_model(counts.withColumn("rank", rank).where(F.col("rank") <= max_words).drop("rank").toPandas(), grams.toPandas())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` for every row of ``docs`` (``doc_id``, ``text``).

    A text that is null, or has no letter, is ``und`` with score 0. Repeated rows
    get equal answers, an empty table gives no rows, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select("doc_id", predict("text").alias("p")).select("doc_id", "p.lang_pred", "p.score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every text of ``documents``, learned from three folds in four."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    found = identify_languages(docs, train_language_model(docs.where(fold != HELD_OUT_FOLD)))
    return found.select("doc_id", (fold == HELD_OUT_FOLD).alias("held_out"), "lang_pred", "score")
