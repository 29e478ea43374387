"""Item popularity: sliding-window view counts, leaderboards and daily reports.

All jobs here read ``user_behavior`` (one row per user action on an item).
A page view is a row whose behaviour is exactly ``pv``; other spellings are
dirty values and do not count.  Repeated deliveries of a row count each time,
as the live job would have seen them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import (
    HOUR_MS, day_from_seconds, duration_ms, plausible_seconds, seconds_to_ms, timestamp_text)
from eventlens.operators.forecast import fit_and_forecast, series_features, step_counts
from eventlens.operators.sketches import approx_distinct, approx_top_k
from eventlens.operators.windows import sliding_counts, top_n, tumbling_starts
from eventlens.sources.tables import read_table

TABLE = "user_behavior"


def page_views(df: DataFrame, behavior: str = "pv", need=("item_id",)) -> DataFrame:
    """Rows of the given behaviour with a time and the listed columns present."""
    cond = (F.col("behavior") == F.lit(behavior)) & F.col("ts").isNotNull()
    for c in need:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def view_counts(events: DataFrame, keys=("item_id",), size="1 hour", slide="5 minutes",
                behavior: str = "pv", method: str = "auto", near=None) -> DataFrame:
    """Views per key and sliding window: ``(*keys, window_end, count)``, for `near` see `sliding_counts`."""
    views = page_views(events, behavior, need=keys)
    return sliding_counts(views, list(keys), seconds_to_ms("ts"),
                          duration_ms(size), duration_ms(slide), method=method, near=near)


def rank_per_window(counts: DataFrame, item_col: str, n: int,
                    group_cols=("window_end",)) -> DataFrame:
    ranked = top_n(counts, list(group_cols),
                   [F.col("count").desc(), F.col(item_col).asc()], n)
    return ranked.select(*group_cols, F.col("rank").cast("int").alias("rank"),
                         item_col, "count")


def top_items(events: DataFrame, n: int = 5, size="1 hour", slide="5 minutes",
              behavior: str = "pv") -> DataFrame:
    """The `n` most viewed items per window end, ties by ascending item id."""
    counts = view_counts(events, ("item_id",), size, slide, behavior)
    return rank_per_window(counts, "item_id", n)


def leaderboard_text(ranked: DataFrame) -> DataFrame:
    """One printable report per window from ranked ``(window_end, rank, item_id, count)``."""
    return (ranked
            .groupBy("window_end")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "item_id", "count"))).alias("rs"))
            .select("window_end", F.concat(
                F.lit("window end: "), timestamp_text("window_end"), F.lit("\n"),
                F.array_join(F.transform("rs", lambda r: F.format_string(
                    "NO%d: \titem id =%d\tpopularity = %d\n",
                    r["rank"], r["item_id"], r["count"])), ""),
                F.lit("=" * 35 + "\n")).alias("report")))


# ---------------------------------------------------------------- queries


def item_view_counts(spark: SparkSession, base_dir: str, size="1 hour",
                     slide="5 minutes") -> DataFrame:
    """Page views per item in sliding one-hour windows advancing every five minutes."""
    events = read_table(spark, base_dir, TABLE, ["item_id", "behavior", "ts"])
    return view_counts(events, ("item_id",), size, slide).select(
        "item_id", "window_end", "count")


def hot_items_top5(spark: SparkSession, base_dir: str, n: int = 5, size="1 hour",
                   slide="5 minutes") -> DataFrame:
    """The five most viewed items per sliding window (the hot-items leaderboard)."""
    events = read_table(spark, base_dir, TABLE, ["item_id", "behavior", "ts"])
    return top_items(events, n, size, slide)


def hot_items_report(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The leaderboard as one printable text per window end."""
    return leaderboard_text(hot_items_top5(spark, base_dir, n))


def hot_items_per_category(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Top items within each category for every sliding one-hour window."""
    events = read_table(spark, base_dir, TABLE, ["item_id", "category_id", "behavior", "ts"])
    counts = view_counts(events, ("category_id", "item_id"), near=["category_id"])
    return rank_per_window(counts, "item_id", n, group_cols=("category_id", "block", "window_end")).drop("block")


def top_categories_per_window(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The categories with most page views in each sliding one-hour window."""
    events = read_table(spark, base_dir, TABLE, ["category_id", "behavior", "ts"])
    counts = view_counts(events, ("category_id",))
    return rank_per_window(counts, "category_id", n).select(
        "window_end", "rank", "category_id", "count")


def behavior_counts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per raw behaviour value (dirty spellings kept apart) per tumbling hour."""
    events = read_table(spark, base_dir, TABLE, ["behavior", "ts"])
    return (events.where(F.col("ts").isNotNull())
            .groupBy("behavior", tumbling_starts(seconds_to_ms("ts"), HOUR_MS).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("count")))


def _dated(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    events = read_table(spark, base_dir, TABLE, columns)
    return (events.where(plausible_seconds("ts"))
            .withColumn("day", day_from_seconds("ts")))


def item_daily_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item and UTC day: views, cart adds, favourites and purchases."""
    events = _dated(spark, base_dir, ["item_id", "behavior", "ts"])
    b = F.col("behavior")
    return (events.where(F.col("item_id").isNotNull() & b.isin("pv", "cart", "fav", "buy"))
            .groupBy("item_id", "day")
            .agg(F.count_if(b == "pv").alias("views"),
                 F.count_if(b == "cart").alias("carts"),
                 F.count_if(b == "fav").alias("favs"),
                 F.count_if(b == "buy").alias("buys")))


def daily_active_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: distinct users who viewed anything, and total views."""
    events = _dated(spark, base_dir, ["user_id", "behavior", "ts"])
    return (events.where(F.col("behavior") == "pv")
            .groupBy("day")
            .agg(F.count_distinct("user_id").alias("viewers"),
                 F.count(F.lit(1)).alias("views")))


def category_conversion_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and UTC day: page views, purchases and purchases per view."""
    events = _dated(spark, base_dir, ["category_id", "behavior", "ts"])
    b = F.col("behavior")
    return (events.where(F.col("category_id").isNotNull() & b.isin("pv", "buy"))
            .groupBy("category_id", "day")
            .agg(F.count_if(b == "pv").alias("views"), F.count_if(b == "buy").alias("buys"))
            .where(F.col("views") > 0)
            .withColumn("buy_rate", F.col("buys").cast("double") / F.col("views")))


def hot_items_daily_top10(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The most viewed items per UTC day with their distinct viewers."""
    events = _dated(spark, base_dir, ["user_id", "item_id", "behavior", "ts"])
    per_item = (page_views(events)
                .groupBy("day", "item_id")
                .agg(F.count(F.lit(1)).alias("views"),
                     F.count_distinct("user_id").alias("viewers")))
    ranked = top_n(per_item, ["day"], [F.col("views").desc(), F.col("item_id").asc()], n)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"),
                         "item_id", "views", "viewers")


def item_distinct_viewers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct viewers per item and day, in bounded memory per group."""
    events = _dated(spark, base_dir, ["user_id", "item_id", "behavior", "ts"])
    return (page_views(events)
            .groupBy("item_id", "day")
            .agg(approx_distinct("user_id").alias("viewers_est")))


def hot_items_approx(spark: SparkSession, base_dir: str, n: int = 5, size="1 hour",
                     slide="5 minutes", capacity: int = 1000) -> DataFrame:
    """Approximate top items per sliding window from bounded per-task summaries.

    Each task keeps at most `capacity` items per window, so the count error is
    below 1/(capacity+1) of the window's views.
    """
    events = read_table(spark, base_dir, TABLE, ["item_id", "behavior", "ts"])
    views = page_views(events)
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    return approx_top_k(views, item_cols=["item_id"], time_ms=seconds_to_ms("ts"),
                        size_ms=size_ms, slide_ms=slide_ms, group_col="window_end",
                        n=n, capacity=capacity, est_col="est_count")


VIEW_LAGS = (1, 2, 23)
VIEW_WINDOW = 24


def popular_items(hourly: DataFrame, n: int) -> DataFrame:
    """The `n` items with most views (ties by item id): a bounded top-n."""
    totals = hourly.groupBy("item_id").agg(F.sum("y").alias("total_views"))
    return totals.orderBy(F.col("total_views").desc(), F.col("item_id").asc()).limit(n)


def item_view_features(events: DataFrame, n: int = 50) -> DataFrame:
    """Hourly view series of the `n` most viewed items, with lag features.

    Views are counted per item and hour over the whole table first; the top
    items (at most `n` rows, so safe to broadcast) then select their series.
    Lags are 1, 2 and 23 hours before the current hour (23 is the same hour
    of day as the forecast hour, one day earlier) plus the mean of the last
    24 hours.
    """
    views = page_views(events).where(plausible_seconds("ts"))
    hourly = step_counts(views, ["item_id"], seconds_to_ms("ts"), HOUR_MS)
    top = popular_items(hourly, n)
    chosen = hourly.join(F.broadcast(top.select("item_id")), "item_id")
    features = series_features(chosen, ["item_id"], HOUR_MS, VIEW_LAGS, VIEW_WINDOW)
    return features.join(F.broadcast(top), "item_id")


def item_view_forecast(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """Next-hour page views of the `n` most viewed items.

    One linear model over all chosen items, fitted on log-scaled counts so a
    very hot item does not drown the others, predicts the next hour from
    the current hour, its lags and the day's mean; rows are the hour after
    the last hour in the table.
    """
    events = read_table(spark, base_dir, TABLE, ["item_id", "behavior", "ts"])
    features = item_view_features(events, n)
    scored, _, _ = fit_and_forecast(features, VIEW_LAGS, VIEW_WINDOW, log_scale=True)
    return (scored.where(F.col("target").isNull())
            .select("item_id", (F.col("t") + F.lit(HOUR_MS)).alias("window_start"),
                    "forecast", F.col("y").alias("last_hour_views"),
                    F.col(f"mean_{VIEW_WINDOW}").alias("mean_24h"), "total_views"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the queries above return, over views named after
# the tables.  Tests compare each query with its statement.

ITEM_VIEW_COUNTS_SQL = """
WITH v AS (
  SELECT item_id, ts * 1000 AS t FROM user_behavior
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL),
e AS (
  SELECT item_id, (t - ((t % 300000) + 300000) % 300000) + 300000 * k AS window_end
  FROM v, range(1, 13) AS r(k))
SELECT item_id, window_end, count(*)::BIGINT AS count FROM e GROUP BY item_id, window_end
"""

HOT_ITEMS_TOP5_SQL = f"""
WITH c AS ({ITEM_VIEW_COUNTS_SQL}),
r AS (SELECT window_end, row_number() OVER (PARTITION BY window_end
        ORDER BY count DESC, item_id) AS rank, item_id, count FROM c)
SELECT window_end, rank::INT AS rank, item_id, count FROM r WHERE rank <= 5
"""

DAILY_ACTIVE_VIEWERS_SQL = """
SELECT (TIMESTAMP '1970-01-01' + to_seconds(ts))::DATE AS day,
       count(DISTINCT user_id)::BIGINT AS viewers, count(*)::BIGINT AS views
FROM user_behavior
WHERE behavior = 'pv' AND ts >= 946684800 AND ts < 4102444800
GROUP BY 1
"""

ITEM_DAILY_FUNNEL_SQL = """
SELECT item_id, (TIMESTAMP '1970-01-01' + to_seconds(ts))::DATE AS day,
       count(*) FILTER (WHERE behavior = 'pv')::BIGINT AS views,
       count(*) FILTER (WHERE behavior = 'cart')::BIGINT AS carts,
       count(*) FILTER (WHERE behavior = 'fav')::BIGINT AS favs,
       count(*) FILTER (WHERE behavior = 'buy')::BIGINT AS buys
FROM user_behavior
WHERE item_id IS NOT NULL AND ts >= 946684800 AND ts < 4102444800
  AND behavior IN ('pv', 'cart', 'fav', 'buy')
GROUP BY 1, 2
"""

BEHAVIOR_COUNTS_HOURLY_SQL = """
SELECT behavior, (ts * 1000 - (((ts * 1000) % 3600000) + 3600000) % 3600000) AS window_start,
       count(*)::BIGINT AS count
FROM user_behavior WHERE ts IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_CONVERSION_DAILY_SQL = """
SELECT category_id, (TIMESTAMP '1970-01-01' + to_seconds(ts))::DATE AS day,
       count(*) FILTER (WHERE behavior = 'pv')::BIGINT AS views,
       count(*) FILTER (WHERE behavior = 'buy')::BIGINT AS buys,
       (count(*) FILTER (WHERE behavior = 'buy'))::DOUBLE
         / count(*) FILTER (WHERE behavior = 'pv') AS buy_rate
FROM user_behavior
WHERE category_id IS NOT NULL AND ts >= 946684800 AND ts < 4102444800
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE behavior = 'pv') > 0
"""

HOT_ITEMS_DAILY_TOP10_SQL = """
WITH c AS (
  SELECT (TIMESTAMP '1970-01-01' + to_seconds(ts))::DATE AS day, item_id,
         count(*)::BIGINT AS views, count(DISTINCT user_id)::BIGINT AS viewers
  FROM user_behavior
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts >= 946684800 AND ts < 4102444800
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, item_id) AS rank FROM c)
SELECT day, rank::INT AS rank, item_id, views, viewers FROM r WHERE rank <= 10
"""

HOT_ITEMS_PER_CATEGORY_SQL = """
WITH v AS (
  SELECT category_id, item_id, ts * 1000 AS t FROM user_behavior
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL),
c AS (
  SELECT category_id, item_id,
         (t - ((t % 300000) + 300000) % 300000) + 300000 * k AS window_end, count(*)::BIGINT AS count
  FROM v, range(1, 13) AS r(k) GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY category_id, window_end
        ORDER BY count DESC, item_id) AS rank FROM c)
SELECT category_id, window_end, rank::INT AS rank, item_id, count FROM r WHERE rank <= 5
"""

TOP_CATEGORIES_PER_WINDOW_SQL = """
WITH v AS (
  SELECT category_id, ts * 1000 AS t FROM user_behavior
  WHERE behavior = 'pv' AND category_id IS NOT NULL AND ts IS NOT NULL),
c AS (
  SELECT category_id, (t - ((t % 300000) + 300000) % 300000) + 300000 * k AS window_end,
         count(*)::BIGINT AS count
  FROM v, range(1, 13) AS r(k) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end
        ORDER BY count DESC, category_id) AS rank FROM c)
SELECT window_end, rank::INT AS rank, category_id, count FROM r WHERE rank <= 5
"""

HOT_ITEMS_REPORT_SQL = f"""
WITH r AS ({HOT_ITEMS_TOP5_SQL})
SELECT window_end,
       'window end: ' || strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('NO' || rank || ': ' || chr(9) || 'item id =' || item_id || chr(9)
                     || 'popularity = ' || count || chr(10), '' ORDER BY rank)
       || repeat('=', 35) || chr(10) AS report
FROM r GROUP BY window_end
"""
