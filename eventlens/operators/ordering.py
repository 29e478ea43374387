"""Running values along an order, computed without a single task.

`prior_max` gives every row the largest value among rows strictly earlier
in a numeric order (the ingest offset): the event time "already seen" when
the row arrived.  The order is cut into ranges of `range_width`; each range
gets the maximum of all earlier ranges from a small per-range table (itself
carried per block of ranges, then across blocks), and the rows inside a
range take a running maximum partitioned by range.  Work spreads over
ranges instead of sorting the whole table in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_to


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str = "prior_max",
              range_width: int = 1 << 16, block_ranges: int = 1 << 12) -> DataFrame:
    """Add `out_col`: max of `value_col` over rows with a smaller `order_col`."""
    with_range = df.withColumn("_range", floor_to(order_col, range_width))
    per_range = (with_range.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
                 .withColumn("_block", floor_to("_range", range_width * block_ranges)))
    # blocks of ranges are scanned in parallel; only the per-block table
    # (rows / (range_width * block_ranges) entries) is scanned in one window
    per_block = per_range.groupBy("_block").agg(F.max("_range_max").alias("_block_max"))
    block_carry = per_block.select("_block", F.max("_block_max").over(
        Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_bcarry"))
    in_block = F.max("_range_max").over(
        Window.partitionBy("_block").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    carried = (per_range.select("_range", "_block", in_block.alias("_rcarry"))
               .join(block_carry, "_block")
               .select("_range", F.greatest("_bcarry", "_rcarry").alias("_carry")))
    inside = F.max(value_col).over(
        Window.partitionBy("_range").orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1))
    return (with_range.join(carried, "_range")
            .withColumn(out_col, F.greatest(F.col("_carry"), inside))
            .drop("_range", "_carry"))


# ------------------------------------------------- ordered scans per key, skew-safe
#
# A window partitioned by key sorts each key in one task, so one key holding
# a third of the log would be sorted by a single executor.  The scans below
# split keys with more than `hot_rows` rows into ranges of the first order
# column (`range_width` values wide).  Each (key, range) is scanned on its
# own; what a range needs from earlier ranges (the last k rows for lags, the
# sum of earlier rows for prefix sums) comes from a small per-range table
# with one row per non-empty range.  Ordinary keys keep one partition each.
# Several scans over one table split it once: rows that already carry the
# ``_hot`` and ``_range`` columns of `split_hot_keys` are not checked again.

HOT_ROWS = 1_000_000
RANGE_WIDTH = 1 << 20
TIME_RANGE_WIDTH = 3600  # for orders that begin with the event time in seconds
BROADCAST_HOT_KEYS = 100_000


def _on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def split_hot_keys(df: DataFrame, keys: Sequence[str], range_col: str,
                   hot_rows: int | None = None,
                   range_width: int | None = None) -> DataFrame | None:
    """`df` with ``_hot`` and ``_range`` added, or None when no key is hot.

    ``_range`` is 0 for ordinary keys and ``floor(range_col / range_width)``
    for hot ones.  The hot-key table has at most rows / `hot_rows` entries;
    it is broadcast when it holds at most `BROADCAST_HOT_KEYS` keys and
    joined by a shuffle otherwise.  Unset thresholds take the module's
    `HOT_ROWS` and `RANGE_WIDTH`, or `TIME_RANGE_WIDTH` where `range_col` is ``ts``.
    """
    hot_rows = HOT_ROWS if hot_rows is None else hot_rows
    if range_width is None:
        range_width = min(RANGE_WIDTH, TIME_RANGE_WIDTH) if range_col == "ts" else RANGE_WIDTH
    keys = list(keys)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.where(F.col("_n") > hot_rows).select(*keys, F.lit(True).alias("_hot"))
    n_hot = hot.count()
    if n_hot == 0:
        return None
    if n_hot <= BROADCAST_HOT_KEYS:
        hot = F.broadcast(hot)
    d, h = df.alias("_d"), hot.alias("_h")
    flagged = d.join(h, _on(d, h, keys), "left").select(
        "_d.*", F.coalesce(F.col("_h._hot"), F.lit(False)).alias("_hot"))
    return flagged.withColumn("_range", F.when(
        F.col("_hot"), floor_to(range_col, range_width) / F.lit(range_width)).otherwise(0)
        .cast("long"))


def number_copies(df: DataFrame, out: str = "_copy") -> DataFrame:
    """Number rows that are equal in every column 1..n, making all rows distinct.

    Several scans over one order only agree on ties when the tied rows can
    be told apart; equal rows numbered by a count (not by position) give the
    same rows on every execution, whichever copy a task sees first.
    """
    cols = df.columns
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
            .select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))
                    .alias(out)))


def _ranged(df: DataFrame, keys, order, hot_rows, range_width, split) -> DataFrame | None:
    """Reuse a split made by `split_hot_keys` upstream, else make one now.

    `split` False means the caller already found no hot key.
    """
    if split is False:
        return None
    if "_range" in df.columns:
        return df
    return split_hot_keys(df, keys, order[0], hot_rows, range_width)


def _sort(order: Sequence[Column | str], reverse: bool) -> list[Column]:
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    return [c.desc() for c in cols] if reverse else cols


def ordered_lags(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 cols: Sequence[str], k: int = 1, reverse: bool = False,
                 names: Callable[[int, str], str] = lambda j, c: f"_lag{j}_{c}",
                 hot_rows: int | None = None, range_width: int | None = None,
                 split: bool | None = None) -> DataFrame:
    """Add, per key in `order`, the values of `cols` 1..k rows earlier.

    With `reverse` the rows 1..k *later* are taken (a lead).  Column
    ``names(j, c)`` holds `c` of the row j steps away; null where there is
    none.  `order[0]` must be a numeric column name; it cuts hot keys into
    ranges.  `split` False skips the hot-key check (the caller made it).
    """
    keys, cols = list(keys), list(cols)
    ranged = _ranged(df, keys, order, hot_rows, range_width, split)
    if ranged is None:
        # one ascending spec for lags and leads, so scans stacked on it share a sort
        w = Window.partitionBy(*keys).orderBy(*_sort(order, False))
        shift = F.lead if reverse else F.lag
        return df.select("*", *[shift(c, j).over(w).alias(names(j, c))
                                for j in range(1, k + 1) for c in cols])
    w = Window.partitionBy(*keys, "_range").orderBy(*_sort(order, reverse))
    back = Window.partitionBy(*keys, "_range").orderBy(*_sort(order, not reverse))
    payload = F.struct(*[F.col(c) for c in cols])
    inside = ranged.select(
        "*", F.row_number().over(w).alias("_pos"), F.row_number().over(back).alias("_rpos"),
        *[F.lag(payload, j).over(w).alias(f"_in{j}") for j in range(1, k + 1)])
    # last k rows of each hot range, in scan order (position from the end)
    tails = (inside.where(F.col("_hot") & (F.col("_rpos") <= k))
             .groupBy(*keys, "_range")
             .agg(F.sort_array(F.collect_list(F.struct(F.col("_rpos").alias("p"),
                                                       payload.alias("v"))),
                               asc=False).alias("_tail")))
    per_range = Window.partitionBy(*keys).orderBy(
        F.col("_range").desc() if reverse else F.col("_range")).rowsBetween(-k, -1)
    halos = tails.select(*keys, "_range", F.flatten(F.collect_list("_tail").over(per_range))
                         .alias("_halo"))
    # _halo lists earlier rows oldest first; its last entry is the row just
    # before the range, so lag j >= p of the row at _pos p is entry
    # size - 1 - (j - p)
    edge = inside.where(F.col("_hot") & (F.col("_pos") <= k))
    rest = inside.where(~(F.col("_hot") & (F.col("_pos") <= k)))
    e, hl = edge.alias("_e"), halos.alias("_hl")
    edge = e.join(hl, _on(e, hl, [*keys, "_range"]), "left").select("_e.*", "_hl._halo")
    fixed = []
    for j in range(1, k + 1):
        idx = F.size("_halo") - F.lit(1) - (F.lit(j) - F.col("_pos"))
        from_halo = F.when((F.lit(j) >= F.col("_pos")) & (idx >= 0), F.get("_halo", idx)["v"])
        fixed.append(F.coalesce(F.col(f"_in{j}"), from_halo).alias(f"_in{j}"))
    edge = edge.select(*[c for c in inside.columns if not c.startswith("_in")], *fixed)
    both = rest.unionByName(edge)
    return both.select(*df.columns, *[F.col(f"_in{j}")[c].alias(names(j, c))
                                      for j in range(1, k + 1) for c in cols])


def ordered_prefix_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                       value: Column, out: str, inclusive: bool = False,
                       hot_rows: int | None = None, range_width: int | None = None,
                 split: bool | None = None) -> DataFrame:
    """Add `out`: the sum of `value` over the key's earlier rows in `order`
    (and the row itself when `inclusive`); 0 on a key's first row."""
    keys = list(keys)
    upto = 0 if inclusive else -1
    ranged = _ranged(df, keys, order, hot_rows, range_width, split)
    if ranged is None:
        w = Window.partitionBy(*keys).orderBy(*_sort(order, False)).rowsBetween(
            Window.unboundedPreceding, upto)
        return df.withColumn(out, F.coalesce(F.sum(value).over(w), F.lit(0)))
    ranged = ranged.withColumn("_v", value)
    w = Window.partitionBy(*keys, "_range").orderBy(*_sort(order, False)).rowsBetween(
        Window.unboundedPreceding, upto)
    sums = ranged.where("_hot").groupBy(*keys, "_range").agg(F.sum("_v").alias("_s"))
    offsets = sums.select(*keys, "_range", F.coalesce(F.sum("_s").over(
        Window.partitionBy(*keys).orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    r, o = ranged.alias("_r"), offsets.alias("_o")
    joined = r.join(o, _on(r, o, [*keys, "_range"]), "left").select("_r.*", "_o._off")
    running = F.coalesce(F.sum("_v").over(w), F.lit(0)) + F.coalesce(F.col("_off"), F.lit(0))
    return joined.select(*df.columns, running.alias(out))
