"""Bounded-memory summaries: distinct counts and heavy hitters.

* `approx_distinct` is a theta sketch (a k-minimum-values sketch, built into
  Spark).  It stays exact while a group has at most 2^lg_k distinct values and
  beyond that has a relative standard error of about 1/sqrt(2^lg_k); with the
  default lg_k=12 that is 1.6%.  Sketches merge map-side like any aggregate.

* `approx_top_k` finds the heaviest items per group (a window or a day).
  Every task summarises its rows into at most `capacity` items per group --
  the locally largest counts -- and only these summaries are shuffled and
  summed.  An item cut from a task's summary had a local count no larger than
  that task's rows / (capacity + 1), so a summed estimate is low by at most
  group rows / (capacity + 1) and never high.  This is the mergeable
  frequent-items summary of Agarwal et al., "Mergeable Summaries" (PODS 2012),
  in its truncation form.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.time import floor_to
from eventlens.operators.windows import sliding_counts, top_n


def approx_distinct(c: str | Column, lg_k: int = 12) -> Column:
    """Estimated number of distinct non-null values (exact up to 2^lg_k)."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_k)).cast("long")


#: A task trims its summaries when it holds more counts than this, and gives them out if it still holds over half.
HELD_COUNTS = 500_000


def _trim(counts: pd.Series, group_col: str, capacity: int) -> pd.Series:
    """Leave at most `capacity` items per group.

    All counts of a group fall by its next largest one.  As that takes the
    same from `capacity` + 1 items at least, the counts stay low by no more than the
    group's rows / (capacity + 1), however often a task trims.  Among equal counts the
    first `capacity` items stay, with a count of 0.
    """
    groups, n = counts.index.get_level_values(group_col).to_numpy(), counts.to_numpy()
    order = np.lexsort((-n, groups))
    starts = np.flatnonzero(np.r_[True, np.diff(groups[order]) != 0])
    sizes = np.diff(np.r_[starts, len(order)])
    place = np.arange(len(order)) - np.repeat(starts, sizes)
    cut = np.where(sizes > capacity, n[order][np.minimum(starts + capacity, len(order) - 1)], 0)
    left = pd.Series(n[order] - np.repeat(cut, sizes), index=counts.index[order])
    return left[place < capacity]


def _summed(parts: list[pa.Table], keys: list[str]) -> pa.Table:
    total = pa.concat_tables(parts).group_by(keys, use_threads=False).aggregate([("_n", "sum")])
    return total.select([*keys, "_n_sum"]).rename_columns([*keys, "_n"])


def _trimmed(counts: pa.Table, group_col: str, capacity: int) -> pa.Table:
    """`_trim` for a table of counts, whose rows stand for the items."""
    names, codes = np.unique(counts[group_col].to_numpy(), return_inverse=True)
    index = pd.MultiIndex(levels=[names, pd.RangeIndex(len(counts))], codes=[codes, np.arange(len(counts))],
                          names=[group_col, "row"], verify_integrity=False)
    left = _trim(pd.Series(counts["_n"].to_numpy(), index=index), group_col, capacity)
    kept = counts.take(pa.array(left.index.get_level_values("row").to_numpy()))
    return kept.set_column(kept.schema.get_field_index("_n"), "_n", pa.array(left.to_numpy()))


def _heaviest(counts: pa.Table, group_col: str, item_cols: list[str], capacity: int) -> pa.Table:
    """The `capacity` largest counts of each group as they are, equal ones by item."""
    counts = counts.sort_by([(group_col, "ascending"), ("_n", "descending"), *((c, "ascending") for c in item_cols)])
    groups = counts[group_col].to_numpy()
    starts = np.flatnonzero(np.r_[True, np.diff(groups) != 0])
    place = np.arange(len(groups)) - np.repeat(starts, np.diff(np.r_[starts, len(groups)]))
    return counts.filter(pa.array(place < capacity))


def _local_summary(group_col: str, item_cols: list[str], capacity: int, out_schema: pa.Schema):
    """Per-task summariser for mapInArrow: at most `capacity` items per group."""
    keys = [group_col, *item_cols]

    def given(partial: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        found = _heaviest(_summed(partial, keys), group_col, item_cols, capacity)
        yield from found.cast(out_schema).to_batches(max_chunksize=100_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial: list[pa.Table] = []
        held = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = pa.Table.from_batches([batch]).append_column("_n", pa.array(np.ones(batch.num_rows, dtype=np.int64)))
            partial.append(_summed([rows], keys))
            held += len(partial[-1])
            if held > HELD_COUNTS:
                partial = [_trimmed(_summed(partial, keys), group_col, capacity)]
                held = len(partial[0])
                if held > HELD_COUNTS // 2:  # many groups: the rows to come get summaries of their own
                    yield from given(partial)
                    partial, held = [], 0
        if partial:
            yield from given(partial)

    return run


def approx_top_k(df: DataFrame, item_cols: Sequence[str], n: int, capacity: int = 1000,
                 est_col: str = "est_count", group_col: str = "window_end",
                 group: Column | None = None, time_ms: Column | None = None,
                 size_ms: int | None = None, slide_ms: int | None = None) -> DataFrame:
    """Approximate top-`n` items per group, ranked by estimate then item.

    Give either `group` (an integer expression naming each row's group, e.g.
    its day number) or `time_ms` with `size_ms`/`slide_ms` for sliding windows, whose group is
    the window end in milliseconds.
    """
    item_cols = list(item_cols)
    group = group if time_ms is None else floor_to(time_ms, slide_ms)
    rows = df.select(group.alias(group_col), *item_cols)
    rows = rows.select(F.col(group_col).cast("long").alias(group_col), *item_cols)
    rows = rows.where(F.col(group_col).isNotNull())
    out_schema = pa.schema([pa.field(group_col, pa.int64())]
                           + [pa.field(c, pa.int64()) for c in item_cols]
                           + [pa.field("_n", pa.int64())])
    spark_schema = T.StructType(
        [T.StructField(group_col, T.LongType())]
        + [T.StructField(c, T.LongType()) for c in item_cols]
        + [T.StructField("_n", T.LongType())])
    summaries = rows.mapInArrow(
        _local_summary(group_col, item_cols, capacity, out_schema), spark_schema)
    if time_ms is None:
        estimates = summaries.groupBy(group_col, *item_cols).agg(F.sum("_n").alias(est_col))
    else:  # a summary for each slide, whose errors add up to no more than a window's
        panes = summaries.withColumnRenamed(group_col, "pane_ms")
        estimates = sliding_counts(panes, item_cols, "pane_ms", size_ms, slide_ms, "panes", est_col, F.col("_n"),
                                   rows=df.count()).withColumnRenamed("window_end", group_col)
    order = [F.col(est_col).desc()] + [F.col(c).asc_nulls_last() for c in item_cols]
    ranked = top_n(estimates, [group_col], order, n)
    return ranked.select(group_col, F.col("rank").cast("int").alias("rank"), *item_cols, est_col)
