"""Event-time window counts and per-group rankings.

Sliding windows are half-open ``[end - size, end)`` with ends on multiples of
``slide`` since the epoch; size must be a multiple of slide.  A key with no
events in a window gives no row.

Two plans give the same rows:

* ``panes``: count events per (keys, pane) where a pane is one slide wide,
  then spread every pane count over the size/slide windows that contain it
  and sum again.  The events and then the panes are dealt out by key and time, into
  more tasks the more events there are, so that a task's memory does not grow with the
  input; a hot key is in as many tasks as it has panes.  Good up to a few dozen windows
  per event.
* ``running``: for heavy overlap (a 1-day window sliding every 5 s puts one
  event in 17,280 windows) each pane contributes ``+n`` where its first window
  ends and ``-n`` after its last one; a running sum over those boundaries per
  key gives the count of every window, and each constant stretch is expanded
  into its window ends.  The sort per key touches at most two rows per
  non-empty pane, independent of event volume (panes as in Li et al., "No
  Pane, No Gain", SIGMOD Record 2005).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_to
from eventlens.operators.dealing import deal

# Above this many windows per event the running-sum plan is used.
RUNNING_SUM_OVERLAP = 48

#: About so many events' windows are summed by one task.
EVENTS_PER_TASK = 100_000


def _keys(keys: Sequence[str] | str) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def pane_counts(df: DataFrame, keys: Sequence[str], time_ms: Column | str,
                slide_ms: int, weight: Column | None = None, rows: int | None = None) -> DataFrame:
    """Events (or summed weights) per key and pane of width `slide_ms`.

    With `rows`, their number, events are dealt out before they are counted.
    """
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    agg = F.count(F.lit(1)) if weight is None else F.sum("_weight")
    events = df.where(t.isNotNull()).select(
        *keys, floor_to(t, slide_ms).alias("_pane"), *([] if weight is None else [weight.alias("_weight")]))
    if rows is not None:
        events = deal(events, rows, *keys, "_pane")
    return events.groupBy(*keys, "_pane").agg(agg.alias("_n"))


def sliding_counts(df: DataFrame, keys: Sequence[str] | str, time_ms: Column | str,
                   size_ms: int, slide_ms: int, method: str = "auto",
                   count_col: str = "count", weight: Column | None = None,
                   rows: int | None = None, near: Sequence[str] | None = None) -> DataFrame:
    """Rows ``(*keys, window_end, count)`` for every non-empty sliding window.

    `time_ms` is the event time in epoch milliseconds; rows where it is null
    are ignored.  `window_end` is epoch milliseconds.  With `weight`, a positive
    number per row, the rows' weights are summed instead of the rows counted.

    `rows` is the number of events, if known; otherwise ``panes`` counts them.  With `near`, some
    of the keys, ``panes`` adds a column ``block``, a stretch of time: what is then grouped by
    `near`, ``block`` and ``window_end`` already lies together.
    """
    keys = _keys(keys)
    if size_ms <= 0 or slide_ms <= 0 or size_ms % slide_ms:
        raise ValueError("window size must be a positive multiple of the slide")
    overlap = size_ms // slide_ms
    if method == "auto":
        method = "running" if overlap > RUNNING_SUM_OVERLAP else "panes"
    if method == "panes":
        rows = df.count() if rows is None else rows
        parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // EVENTS_PER_TASK)
        panes = pane_counts(df, keys, time_ms, slide_ms, weight, rows)
        counts = _spread_panes(panes, keys, size_ms, slide_ms, count_col, parts, near or keys)
        return counts if near else counts.drop("block")
    if method == "running":
        return _running_sum(pane_counts(df, keys, time_ms, slide_ms, weight), keys, size_ms, slide_ms, count_col)
    raise ValueError(f"unknown method {method!r}")


def _spread_panes(panes: DataFrame, keys: list[str], size_ms: int, slide_ms: int,
                  count_col: str, parts: int, near: Sequence[str]) -> DataFrame:
    size, slide = (F.lit(ms).cast("long") for ms in (size_ms, slide_ms))
    first_end, last_end = F.col("_pane") + slide, F.col("_pane") + size
    blocks = F.sequence(floor_to(first_end, size_ms), floor_to(last_end, size_ms), size)
    ends = F.sequence(F.greatest(first_end, "block"), F.least(last_end, F.col("block") + size - slide), slide)
    return (panes
            .select(*keys, "_pane", "_n", F.explode(blocks).alias("block"))
            .repartition(parts, *near, "block")
            .select(*keys, "block", F.explode(ends).alias("window_end"), "_n")
            .groupBy(*keys, "block", "window_end")
            .agg(F.sum("_n").alias(count_col)))


def _running_sum(panes: DataFrame, keys: list[str], size_ms: int, slide_ms: int,
                 count_col: str) -> DataFrame:
    slide = F.lit(slide_ms).cast("long")
    changes = (panes
               .select(*keys, F.explode(F.array(
                   F.struct((F.col("_pane") + slide).alias("b"), F.col("_n").alias("d")),
                   F.struct((F.col("_pane") + F.lit(size_ms) + slide).alias("b"),
                            (-F.col("_n")).alias("d")))).alias("_c"))
               .groupBy(*keys, F.col("_c.b").alias("b"))
               .agg(F.sum("_c.d").alias("d")))
    w = Window.partitionBy(*keys).orderBy("b")
    runs = (changes
            .select(*keys, "b",
                    F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"),
                    F.lead("b").over(w).alias("_next"))
            .where(F.col("_run") > 0))
    # Few keys would leave the expansion to a handful of tasks; spreading the
    # compact stretches over a fixed number of partitions (which adaptive
    # execution does not coalesce) parallelises the output generation.
    parts = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = runs.repartition(parts, *keys, "b")
    return runs.select(
        *keys,
        F.explode(F.sequence(F.col("b"), F.col("_next") - slide, slide)).alias("window_end"),
        F.col("_run").alias(count_col))


def tumbling_starts(time_ms: Column | str, size_ms: int) -> Column:
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    return floor_to(t, size_ms)


def top_n(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first `n` rows of each group by `order`, numbered 1..n.

    Ranks are distinct (ties broken by the later order columns).  Spark plans
    this as a partial top-n before the shuffle (WindowGroupLimit), so at most
    `n` rows per group leave each map task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))
