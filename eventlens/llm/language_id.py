"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its most frequent n-grams.  The filters
are stored sliced by bit position: row r of the table holds bit r of every
filter, so the AND of the rows an n-gram hashes to is the bitmask of all
languages that contain it.  A text is decided by how many of its n-grams each
language contains, after taking off what the filter's false positives add.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.sampling import unit_hash
from eventlens.llm.textscan import Block, blocks, letter_table, mix

UNKNOWN = "und"


@dataclass
class LanguageFilters:
    """`rows[r, w]` holds bit r of the filters of languages 64w to 64w+63."""

    languages: list[str]
    rows: np.ndarray
    probes: int
    false_rate: np.ndarray

    def contained(self, grams: np.ndarray, word: int) -> np.ndarray:
        """The bitmask of languages containing each n-gram, false positives included."""
        found = self.rows[_slot(grams, 0, len(self.rows)), word]
        for k in range(1, self.probes):
            found &= self.rows[_slot(grams, k, len(self.rows)), word]
        return found


def _slot(grams: np.ndarray, k: int, size: int) -> np.ndarray:
    """The k-th row of an n-gram: a different part of its hash each time."""
    return ((grams >> np.uint64(20 * k)) & np.uint64(size - 1)).astype(np.int64)


def ngrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character 4-grams, and where those of each text begin.

    There is one per letter: the code point before it, itself and the two
    after it, where whatever is no letter counts as a word end.
    """
    letter = letter_table()[block.points]
    points = np.full(len(letter) + 3, 32, dtype=np.uint64)
    points[1:-2][letter] = block.points[letter]
    at = np.flatnonzero(letter)
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(4):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += points[at + k]
    return mix(out), np.searchsorted(at, block.starts)


def fit_languages(texts: DataFrame, text: str = "text", language: str = "lang",
                  ngrams_per_language: int = 8000, slots: int = 1 << 18, probes: int = 3) -> LanguageFilters:
    """Learn the filters from labelled texts.

    The n-grams of all texts with a language are counted.  Only the chosen ones reach
    the driver: `ngrams_per_language` for each language, however many there are.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = batch["language"].to_numpy()
            for block in blocks(batch["text"], lower=True):
                grams, bounds = ngrams(block)
                own = np.repeat(names[block.first:block.first + len(block)], np.diff(bounds))
                for name in pd.unique(own):
                    gram, n = np.unique(grams[own == name], return_counts=True)
                    yield pd.DataFrame({"language": name, "gram": gram.view(np.int64), "n": n})

    counts = (texts.where(F.col(language).isNotNull()).select(F.col(language).cast("string").alias("language"), F.col(text).alias("text"))
              .mapInPandas(count, "language string, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    top = (counts.withColumn("place", F.row_number().over(order))
           .where(F.col("place") <= ngrams_per_language)
           .groupBy("language").agg(F.collect_list("gram").alias("grams")).toPandas())
    known = dict(zip(top["language"], top["grams"]))
    languages = sorted(known)
    rows = np.zeros((slots, max(1, -(-len(languages) // 64))), dtype=np.uint64)
    false_rate = np.zeros(len(languages))
    for i, name in enumerate(languages):
        grams = np.asarray(known[name], dtype=np.int64).view(np.uint64)
        bit = np.uint64(1 << (i % 64))
        for k in range(probes):
            rows[_slot(grams, k, slots), i // 64] |= bit
        false_rate[i] = np.mean((rows[:, i // 64] & bit) != 0) ** probes
    return LanguageFilters(languages, rows, probes, false_rate)


def usual_scores(texts: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``(language, usual)``: the score that 19 of 20 labelled texts of a language reach.

    Filters learned from one half of the texts judge all of the other half.
    Languages without a text found there have no row.
    """
    learned = unit_hash(F.lit("learned"), F.col(text)) < 0.5
    filters = fit_languages(texts.where(learned), text, language)
    others = texts.where(~learned & F.col(language).isNotNull())
    return (others.select(F.col(language).cast("string").alias("language"), identify(F.col(text), filters).alias("found"))
            .where(F.col("found.language") == F.col("language"))
            .groupBy("language").agg(F.percentile_approx("found.score", 0.05).alias("usual")))


def identify(text: Column, filters: LanguageFilters) -> Column:
    """A struct of the predicted `language` and a `score` from 0 to 1.

    The score is the share of the text's n-grams that the language contains,
    false positives taken off.  A text that is null or has no letter gives
    `und` and 0.  Equal shares go to the language first by name; so does a
    text that has letters but no known n-gram.
    """
    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names = np.array([*filters.languages, UNKNOWN], dtype=object)
        chosen = np.full(len(texts), len(filters.languages))
        score = np.zeros(len(texts))
        if not filters.languages:
            return pd.DataFrame({"language": names[chosen], "score": score})
        for block in blocks(texts, lower=True):
            grams, bounds = ngrams(block)
            n = np.diff(bounds)
            shares = np.zeros((len(filters.languages), len(block)))
            for word in range(filters.rows.shape[1]):
                found = filters.contained(grams, word)
                for i in range(64 * word, min(len(filters.languages), 64 * word + 64)):
                    hits = np.zeros(len(grams) + 1, dtype=np.int64)
                    np.cumsum((found >> np.uint64(i % 64)) & np.uint64(1), out=hits[1:], dtype=np.int64)
                    rate = filters.false_rate[i]
                    shares[i] = (np.diff(hits[bounds]) / np.maximum(n, 1) - rate) / (1 - rate)
            here = slice(block.first, block.first + len(block))
            chosen[here] = np.where(n > 0, shares.argmax(axis=0), len(filters.languages))
            score[here] = np.where(n > 0, shares.max(axis=0).clip(0, 1), 0)
        return pd.DataFrame({"language": names[chosen], "score": score})

    # Otherwise Spark runs the function once more for each condition on its result.
    return predict.asNondeterministic()(text)
