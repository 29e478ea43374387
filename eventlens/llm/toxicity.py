"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weight of each term.  The factorization machine
also learns a weight for each pair of terms, through a short vector per term,
so an insult next to the mention of a group can count for more than the two
apart.  Terms are 64-bit hashes of lower-case runs of letters, so marks stuck to
a word do not hide it, and of their first letters, so that one inflected form
tells about the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.sampling import log_odds, sample_per_class
from eventlens.llm.textscan import Block, blocks, letter_table, words

#: Words also count by so many of their first letters.
STEMS = (4, 6)


@dataclass
class TermPairs:
    """Weights of the model: `terms` is sorted, the other arrays follow its order."""

    terms: np.ndarray
    linear: np.ndarray
    factors: np.ndarray
    intercept: float


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes of the block, and the text each belongs to."""
    gap = ~letter_table()[block.points]
    hashes = []
    for letters in (None, *STEMS):
        found = words(block, gap, letters)
        hashes.append(found.hashes + np.uint64(letters or 0))
    own = np.repeat(np.arange(len(block)), np.diff(found.bounds))
    return np.stack(hashes, axis=1).ravel(), np.repeat(own, len(hashes))


def fit_toxicity(texts: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic",
                 key: str = "doc_id", rows_per_class: int = 5000, terms: int = 1000, least_terms: int = 20,
                 factors: int = 4, iterations: int = 60, penalty: float = 1e-3) -> TermPairs:
    """Learn from about `rows_per_class` labelled texts of each class.

    `labels` holds `key` and a 0/1 `label`; the rows chosen from it by hash
    are small enough to send to every task, so the texts are not shuffled.
    The model keeps at most `terms` hashed terms, those whose presence differs most between
    the classes by a likelihood ratio test.  Chance alone would bring in fewer than one of
    all terms seen, however few or many labels there are.  The `least_terms` that speak most
    for toxic texts stay in any case, so that a handful of labels teaches something.  Without labelled texts of both
    classes, or without a term, every text gets the same score.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in blocks(batch["text"], lower=True):
                hashes, own = _terms(block)
                cuts = np.searchsorted(own, np.arange(1, len(block)))
                yield pd.DataFrame({
                    "label": batch["label"].to_numpy()[block.first:block.first + len(block)],
                    "terms": [np.unique(t).view(np.int64) for t in np.split(hashes, cuts)]})

    chosen = sample_per_class(labels.select(key, label), label, key, rows_per_class, 2)
    sample = (texts.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)
              .select(F.col(label).cast("double").alias("label"), "text")
              .mapInPandas(extract, "label double, terms array<long>").persist())
    size = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    positive, negative = size.get(1.0, 0), size.get(0.0, 0)
    vocabulary = []
    if positive and negative:
        seen = (sample.select("label", F.explode("terms").alias("term")).groupBy("term")
                .agg(F.sum("label").alias("hits"), F.sum(1 - F.col("label")).alias("others")))
        cells = [(F.col("hits"), positive), (F.col("others"), negative)]
        present = F.col("hits") + F.col("others")

        def part(n: Column, expected: Column) -> Column:
            return F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)

        total = positive + negative
        ratio = 2 * sum(part(n, present * size / total) + part(size - n, (total - present) * size / total) for n, size in cells)
        toxic = F.col("hits") * negative > F.col("others") * positive
        tested = seen.select("term", ratio.alias("ratio"), toxic.alias("toxic")).persist()
        least = 2 * math.log(max(2, tested.count()))
        ranked = (tested.where(F.col("toxic") | (F.col("ratio") >= least))
                  .orderBy(F.desc("ratio"), "term").limit(terms).collect())
        vocabulary = [str(row["term"]) for i, row in enumerate(ranked) if row["ratio"] >= least or i < least_terms]
        tested.unpersist()
    prior = log_odds(labels, label)
    if not vocabulary:
        sample.unpersist()
        return TermPairs(np.zeros(0, np.uint64), np.zeros(0), np.zeros((0, factors)), prior or 0.0)
    rows = (CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features").setBinary(True)
            .transform(sample.withColumn("terms", F.col("terms").cast("array<string>"))))
    model = FMClassifier(factorSize=factors, maxIter=iterations, stepSize=0.1, regParam=penalty,
                         seed=7).fit(rows.select("label", "features"))
    sample.unpersist()
    hashes = np.array(vocabulary, dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return TermPairs(hashes[order], model.linear.toArray()[order],
                     model.factors.toArray()[order],
                     float(model.intercept) + prior - math.log(positive / negative))


def toxicity(text: Column, model: TermPairs) -> Column:
    """The probability that a text is toxic, from 0 to 1.

    The whole text counts.  Null, empty and unknown texts get the score of a
    text without any term of the model.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = np.full(len(texts), model.intercept)
        near = np.zeros(1 << 16, dtype=bool)  # most terms are told apart by their low bits
        near[(model.terms & np.uint64(0xFFFF)).astype(np.int64)] = True
        for block in blocks(texts, lower=True):
            hashes, own = _terms(block)
            maybe = near[(hashes & np.uint64(0xFFFF)).astype(np.int64)]
            hashes, own = hashes[maybe], own[maybe]
            at = np.searchsorted(model.terms, hashes)
            known = at < len(model.terms)
            known[known] = model.terms[at[known]] == hashes[known]
            pairs = np.unique(own[known] * np.int64(len(model.terms) + 1) + at[known])
            own, at = np.divmod(pairs, len(model.terms) + 1)
            total = np.zeros(len(block))
            total += np.bincount(own, model.linear[at], len(block))
            for factor in model.factors.T:
                v = factor[at]
                total += (np.bincount(own, v, len(block)) ** 2 - np.bincount(own, v * v, len(block))) / 2
            out[block.first:block.first + len(block)] += total
        return pd.Series(1 / (1 + np.exp(-out.clip(-500, 500))))

    return score(text)
