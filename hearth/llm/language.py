"""Language identification by words first, backing off to ever shorter character n-grams for unseen words.

Each known word scores the logarithm of its relative frequency in each
language.  An unseen word is scored by its longest n-grams of which any is
known.  A text gets the language with the best mean over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from hearth.llm.exchange import stored

UNKNOWN = "und"
LONGEST_GRAM = 6
#: Stands for the logarithm of the frequency of what a language lacks.
MISSING = -7.0
_WORD = re.compile(r"[^\W\d_]+")
_RECENT = 100_000


def grams(word: str, size: int) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + size] for i in range(len(padded) - size + 1)]


class Model(dict):
    """Maps a word to its row of scores; unseen words are scored on first sight and kept for a while."""

    def __init__(self, languages: list[str], words: list[str], word_scores: np.ndarray, ngrams: list[str], ngram_scores: np.ndarray):
        super().__init__()
        self.parts = languages, words, word_scores, ngrams, ngram_scores
        self.languages, self.words, self.ngram_scores = languages, words, ngram_scores
        self.ngrams = dict(zip(ngrams, range(len(ngrams))))
        self.scores = np.concatenate((word_scores, np.full((_RECENT, len(languages)), MISSING, np.float32)))
        self.restart()

    def __reduce__(self):
        return Model, self.parts

    def restart(self) -> None:
        self.clear()
        self.update(zip(self.words, range(len(self.words))))

    def __missing__(self, word: str) -> int:
        row = len(self)
        padded, number = f" {word} ", self.ngrams.get
        self.scores[row] = MISSING
        for size in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            if known := [k for i in range(len(padded) - size + 1) if (k := number(padded[i : i + size])) is not None]:
                self.scores[row] = np.add.reduce(self.ngram_scores.take(known, 0), 0) / len(known)
                break
        self[word] = row
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of belief (0 to 1); ties go to the first name.  `und`, 0 without letters."""
        words = _WORD.findall((text or "").lower())
        if not self.languages or not any(map(str.isalpha, chain.from_iterable(words))):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.languages))
        for begin in range(0, len(words), _RECENT // 2):
            if len(self) > len(self.words) + _RECENT // 2:
                self.restart()
            total += self.scores[list(map(self.__getitem__, words[begin : begin + _RECENT // 2]))].sum(0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(np.maximum((total - total[best]) * np.log(10), -700)).sum())


def _frequencies(counts: DataFrame, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """All terms of (lang, term, n) with their log frequency in each language."""
    by_language = [F.sum(F.when(F.col("lang") == name, F.col("n")).otherwise(0)).alias(f"n{i}") for i, name in enumerate(languages)]
    total = np.maximum(1, np.array(counts.agg(*by_language).first(), float))
    table = counts.groupBy("term").agg(*by_language).toArrow()
    share = np.stack([table.column(f"n{i}").to_numpy() for i in range(len(languages))], 1) / total
    return table.column("term").to_pylist(), np.where(share > 0, np.log10(np.maximum(share, 1e-300)), MISSING).astype(np.float32)


def fit(labelled: DataFrame, rows_per_language: int = 2000) -> Model:
    """Learn from the `text` and `lang` of labelled rows.

    About `rows_per_language` whole texts of each language are used, chosen by a
    hash of the text, and every word and n-gram of them is kept, so the cost of
    fitting and the size of the model stay the same for any corpus.  Rows without text or language are left out.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    rows = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(rows)
    if not languages:
        return Model([], [], np.empty((0, 0), np.float32), [], np.empty((0, 0), np.float32))
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, rows_per_language / rows[name])])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30) < share[F.col("lang")])

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text, name in zip(batch.column("text"), batch.column("lang").to_pylist()):
                counts.update((name, w) for w in _WORD.findall(text.as_py().lower()))
            yield _counted(counts)

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for name, word, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "term", "n"))):
                for size in range(1, min(LONGEST_GRAM, len(word) + 2) + 1):
                    for gram in grams(word, size):
                        counts[name, gram] += n
            yield _counted(counts)

    def gathered(counts: DataFrame) -> DataFrame:
        return counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))

    words = stored(gathered(sample.mapInArrow(count_words, "lang string, term string, n long")), "words")
    ngrams = stored(gathered(words.mapInArrow(count_grams, "lang string, term string, n long")), "grams")
    return Model(languages, *_frequencies(words, languages), *_frequencies(ngrams, languages))


def _counted(counts: Counter) -> pa.RecordBatch:
    keys = list(counts)
    return pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()), pa.array(counts.values(), pa.int64())], ["lang", "term", "n"]
    )


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """All rows and columns of `docs`, followed by `lang_pred` and `lang_score` (which replace columns of these names)."""
    docs = docs.drop("lang_pred", "lang_score")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.predict(text.as_py()) for text in batch.column("text")]
            names = pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, *names], [*batch.schema.names, "lang_pred", "lang_score"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]))


def fold(column: str, folds: int) -> Column:
    """A fixed fold of an id: the CRC-32 of its decimal text modulo `folds`."""
    return F.crc32(F.col(column).cast("string")) % folds
