"""Tell a text's language by its words, and unknown words by their letters.

A known word votes with its log frequency in each language. For an unseen word the
longest character n-grams that the model knows vote instead, so names, typos and
compounds still count.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Python counts characters such as "²" and "½" as part of a word, but they are no letters.
NUMBERS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha())
LETTERS = re.compile(rf"[^\W\d_{NUMBERS}]+")
MOSTLY_LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
CACHED_WORDS = 500_000
CHARS_AT_ONCE = 1 << 20


def word_counts(docs: DataFrame, language: str, text: str, key: str, docs_each: int, words_each: int) -> DataFrame:
    """The ``words_each`` most frequent words of each language with their counts, from
    about ``docs_each`` documents of it, chosen by a hash of ``key``."""
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)
    labelled = docs.select(F.col(language).alias("language"), F.col(text).alias("text"), draw.alias("draw"))
    labelled = labelled.filter("language IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy("language").agg(F.count("*").alias("n"))
    sample = labelled.join(F.broadcast(sizes), "language").filter(F.col("draw") * F.col("n") < docs_each)
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word")
    counts = sample.select("language", words).groupBy("language", "word").agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "word"))
    return counts.withColumn("rank", rank).filter(F.col("rank") <= words_each).drop("rank")


def letter_words(text: str) -> list[str]:
    """The runs of letters in a text. Looking out for all those numbers is slow, so that is
    only done where there are some."""
    words = MOSTLY_LETTERS.findall(text)
    return words if "".join(words).isalpha() else LETTERS.findall(text)


def _grams(word: str, n: int) -> list[str]:
    edged = f"<{word}>"
    return [edged[i : i + n] for i in range(len(edged) - n + 1)]


class LanguageModel:
    """Log frequencies of words and of character n-grams in each language."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.languages = sorted({language for language, _, _ in counts})
        place = {language: i for i, language in enumerate(self.languages)}
        language = np.array([place[x] for x, _, _ in counts], int)
        words = [word for _, word, _ in counts]
        n = np.array([n for _, _, n in counts], float)
        self.words = self._log_frequencies(words, language, n)
        self.grams = {}
        for size in range(1, LONGEST_GRAM + 1):
            split = [_grams(word, size) for word in words]
            times = [len(grams) for grams in split]
            flat = [gram for grams in split for gram in grams]
            self.grams[size] = self._log_frequencies(flat, np.repeat(language, times), np.repeat(n, times))

    def _log_frequencies(
        self, names: list[str], language: np.ndarray, n: np.ndarray
    ) -> tuple[dict[str, int], np.ndarray]:
        """Each name's row in a table with a column for each language."""
        rows: dict[str, int] = {}
        at = np.array([rows.setdefault(name, len(rows)) for name in names], int)
        width = max(len(self.languages), 1)
        table = np.bincount(at * width + language, weights=n, minlength=len(rows) * width).reshape(-1, width) + 0.5
        return rows, np.log(table / table.sum(axis=0)).astype(np.float32)

    def votes(self, words: list[str]) -> np.ndarray:
        """A row for each word: its log frequency per language, or for an unseen word the
        mean of its longest known n-grams' (zeros if it has none)."""
        rows, table = self.words
        at = np.fromiter(map(rows.get, words, repeat(-1)), int, len(words))
        votes = np.where(at[:, None] >= 0, table[at], 0)
        open_ = np.flatnonzero(at < 0)
        for size in range(LONGEST_GRAM, 0, -1):
            rows, table = self.grams[size]
            split = [_grams(words[i], size) for i in open_]
            owner = np.repeat(np.arange(len(open_)), [len(grams) for grams in split])
            at = np.fromiter(map(rows.get, chain.from_iterable(split), repeat(-1)), int, len(owner))
            owner, at = owner[at >= 0], at[at >= 0]
            known = np.bincount(owner, minlength=len(open_))
            for k in range(len(self.languages)):
                total = np.bincount(owner, weights=table[at, k], minlength=len(open_))
                votes[open_, k] = total / np.maximum(known, 1)
            open_ = open_[known == 0]
        return votes


class WordVotes:
    """The votes of the words met so far in one task."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, {}
        self.table = np.empty((0, len(model.languages)), np.float32)

    def totals(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The summed votes of each text, and its number of words."""
        found = [letter_words(text.lower()) if text else [] for text in texts]
        words = list(chain.from_iterable(found))
        if len(self.rows) > CACHED_WORDS:
            self.rows, self.table = {}, self.table[:0]
        unseen = list(dict.fromkeys(word for word in words if word not in self.rows))
        self.rows.update(zip(unseen, range(len(self.rows), len(self.rows) + len(unseen))))
        self.table = np.concatenate([self.table, self.model.votes(unseen)])
        at = np.fromiter(map(self.rows.__getitem__, words), int, len(words))
        sizes = np.array([len(x) for x in found])
        filled = np.flatnonzero(sizes)
        totals = np.zeros((len(texts), len(self.model.languages)))
        if len(filled):
            begin = (np.cumsum(sizes) - sizes)[filled]
            totals[filled] = np.add.reduceat(self.table[at].astype(float), begin)
        return totals, sizes


def train(
    docs: DataFrame,
    language: str = "lang",
    text: str = "text",
    key: str = "doc_id",
    docs_each: int = 4000,
    words_each: int = 10_000,
) -> LanguageModel:
    """Fit a model on labelled rows. ``docs_each`` bounds the sample of each language and
    ``words_each`` the words kept of it, so the model's size depends on neither the
    corpus nor its longest language. Rows without a label or text teach nothing."""
    counts = word_counts(docs, language, text, key, docs_each, words_each)
    return LanguageModel([(r["language"], r["word"], r["n"]) for r in counts.toLocalIterator()])


def detect_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the model's certainty from 0 to 1.

    Only the text is looked at, all of it. A NULL text, one without letters, and any
    text when the model has learned nothing get ``und`` and 0. Columns with the added
    names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    if not model.languages:
        return docs.select(*kept, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        votes = WordVotes(model)
        for texts in batches:
            found = []
            for _, part in texts.groupby(texts.str.len().fillna(0).cumsum() // CHARS_AT_ONCE):
                totals, n_words = votes.totals(part.tolist())
                best = np.where(n_words > 0, totals.argmax(axis=1), -1)
                odds = np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
                found.append(pd.DataFrame({"lang_pred": names[best], "score": np.where(n_words > 0, 1 / odds, 0.0)}))
            yield pd.concat(found) if found else pd.DataFrame({"lang_pred": [], "score": []})

    rows = docs.select(F.struct(*kept).alias("doc"), detect(text).alias("out"))
    return rows.select(*[F.col("doc")[c].alias(c) for c in kept], "out.lang_pred", "out.score")
