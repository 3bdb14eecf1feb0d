"""Language identification by words first, then by ever shorter character grams.

A word seen in training scores by its log frequency in each language. An unseen
word falls back to its four-letter grams, then to three, two and one letters:
the longest grams that training has seen decide. The language with the highest
sum over all words wins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.llm.batches import stored, text_slices

WORD = re.compile(r"[^\W\d_]+")
ORDERS = (4, 3, 2, 1)
SAMPLE = 500
LANES = 64
CACHED = 1 << 18
UNKNOWN = "und"


def grams(word: str, order: int) -> list[str]:
    padded = f"<{word}>" if order > 1 else word
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


class LanguageModel:
    """Log frequencies of words and character grams by language."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        self.languages = sorted(counts)
        words: dict[str, np.ndarray] = {}
        for i, language in enumerate(self.languages):
            for word, n in counts[language].items():
                words.setdefault(word, np.zeros(len(self.languages)))[i] += n
        self.rows: dict[str, int] = {w: i for i, w in enumerate(words)}
        self.known = len(self.rows)
        self.scores = self._logs(np.array([*words.values()]).reshape(len(words), len(self.languages)))
        self.grams = {}
        for order in ORDERS:
            sums: dict[str, np.ndarray] = {}
            for word, n in words.items():
                for gram in grams(word, order):
                    if gram in sums:
                        sums[gram] = sums[gram] + n
                    else:
                        sums[gram] = n
            self.grams[order] = dict(zip(sums, self._logs(np.array([*sums.values()]).reshape(len(sums), len(self.languages)))))

    @staticmethod
    def _logs(counts: np.ndarray) -> np.ndarray:
        return np.log(counts + 0.1) - np.log(counts.sum(axis=0) + 0.1 * (len(counts) + 1))

    def _unseen(self, word: str) -> np.ndarray:
        for order in ORDERS:
            found = [s for g in grams(word, order) if (s := self.grams[order].get(g)) is not None]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, its share of the likelihood); ``und`` and 0 where a text has no letter."""
        words = WORD.findall((text or "").lower())
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        if len(self.rows) > self.known + CACHED:
            self.rows = dict(list(self.rows.items())[: self.known])
            self.scores = self.scores[: self.known]
        new = [w for w in set(words) if w not in self.rows]
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            if len(self.rows) > len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros((max(len(new), 1 << 15), len(self.languages)))])
            self.scores[[self.rows[w] for w in new]] = [self._unseen(w) for w in new]
        total = self.scores[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(axis=0)
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        counts: dict[str, Counter] = {}
        for text, language in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
            counts.setdefault(language, Counter()).update(WORD.findall((text or "").lower()))
        rows = [(language, word, n) for language, own in counts.items() for word, n in own.items()]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else ((), (), ()), (pa.string(), pa.string(), pa.int64()))], ["lang", "word", "n"])


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Learns from at most ``sample`` documents of each language, chosen by a hash of their ids.

    Rows without a text or language teach nothing.
    """
    named = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = named.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.pmod(F.xxhash64(id_col), F.lit(LANES)).alias("lane"))
    for group in (["lang", "lane"], ["lang"]):  # first in lanes, so that a common language is not ranked in one task
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("id"), "id"))
        rows = rows.withColumn("place", place).where(F.col("place") <= sample).drop("place")
    chosen = stored(rows.select("lang", "id").distinct(), "language_sample")
    texts = named.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, ["lang", "id"])
    counted = texts.select("text", "lang").mapInArrow(_count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts: dict[str, dict[str, int]] = {}
    for row in counted.orderBy("lang", "word").toLocalIterator():
        counts.setdefault(row["lang"], {})[row["word"]] = row["n"]
    return LanguageModel(counts)


def _predict(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    known = model.value
    for part in text_slices(batches, "text"):
        found = [known.predict(t) for t in part.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], ["id", "lang_pred", "score"])


def languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Returns (id, lang_pred, score) for each document, judged by its whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = rows.select("id", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(partial(_predict, model=shared), schema)


def held_out(id_col: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a row is kept from learning, by the CRC-32 of its id as text; rows without id always are."""
    return F.coalesce(F.crc32(id_col.cast("string")) % folds == fold, F.lit(True))
