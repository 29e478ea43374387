"""Bounded samples of labelled rows, for fitting models."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash values are compared on this many steps between 0 and 1.
STEPS = 1 << 30


def sample_per_class(rows: DataFrame, label: str, key: str, size: int, classes: int | None = None) -> DataFrame:
    """About `size` rows of each of the `classes` most frequent labels, or of every label.

    Rows are chosen by a hash of `key`, so a rerun takes the same rows.  Rows
    without a label are left out.
    """
    counts = (rows.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("sampled_label"))
              .agg(F.count(F.lit(1)).alias("sampled_count")))
    if classes is not None:
        counts = counts.orderBy(F.desc("sampled_count"), "sampled_label").limit(classes)
    return rows.join(F.broadcast(counts), (F.col(label) == F.col("sampled_label"))
                     & (unit_hash(F.col(key)) < size / F.col("sampled_count")), "left_semi")


def unit_hash(*columns: Column) -> Column:
    """A value from 0 up to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(F.lit("sample"), *columns), F.lit(STEPS)) / F.lit(float(STEPS))


def log_odds(rows: DataFrame, label: str) -> float | None:
    """The log odds of label 1 against 0, or None where one of them is missing.

    The difference between the log odds of all rows and those of a sample is
    what a model fitted on the sample must add to its intercept.
    """
    counts = {int(value): n for value, n in
              rows.where(F.col(label).isin(0, 1)).groupBy(label).count().collect()}
    return math.log(counts[1] / counts[0]) if len(counts) == 2 else None
