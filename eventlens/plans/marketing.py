"""App-marketing events per acquisition channel.

``market_events`` times are epoch milliseconds.  Channel and behaviour are
grouped exactly as stored (dirty spellings stay apart, null is a group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import (
    DAY_MS, dated_ms, day_from_ms, duration_ms, plausible_ms, timestamp_text)
from eventlens.operators.forecast import fit_and_forecast, series_features, step_counts
from eventlens.operators.sketches import approx_distinct
from eventlens.operators.windows import sliding_counts
from eventlens.sources.tables import read_table

TABLE = "market_events"


def channel_window_counts(events: DataFrame, size="1 day", slide="5 seconds",
                          exclude=("uninstall",), method: str = "auto") -> DataFrame:
    """Events per channel and behaviour in sliding windows, `exclude` dropped.

    Returns ``(window_start, window_end, channel, behavior, count)`` with the
    bounds as UTC text.  Only exact matches are excluded; null passes.  Times beyond
    what a date can hold are left out.
    """
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    kept = events.where(dated_ms("ts"))
    if exclude:
        kept = kept.where(~F.coalesce(F.col("behavior").isin(*exclude), F.lit(False)))
    counts = sliding_counts(kept, ["channel", "behavior"], F.col("ts"), size_ms, slide_ms,
                            method=method)
    return counts.select(timestamp_text(F.col("window_end") - F.lit(size_ms)).alias("window_start"),
                         timestamp_text("window_end").alias("window_end"),
                         "channel", "behavior", "count")


def _dated(spark, base_dir, columns):
    return (read_table(spark, base_dir, TABLE, columns)
            .where(dated_ms("ts")).withColumn("day", day_from_ms("ts")))


def channel_stats(spark: SparkSession, base_dir: str, size="1 day",
                  slide="5 seconds") -> DataFrame:
    """Events per channel and behaviour in one-day windows sliding every 5 s."""
    events = read_table(spark, base_dir, TABLE, ["behavior", "channel", "ts"])
    return channel_window_counts(events, size, slide)


def channel_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and distinct users per channel, behaviour and UTC day."""
    events = _dated(spark, base_dir, ["user_id", "behavior", "channel", "ts"])
    return (events.groupBy("day", "channel", "behavior")
            .agg(F.count(F.lit(1)).alias("count"), F.count_distinct("user_id").alias("users")))


def channel_net_installs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Installs, uninstalls and net installs per channel and UTC day."""
    events = _dated(spark, base_dir, ["behavior", "channel", "ts"]).where(
        F.col("behavior").isin("install", "uninstall"))
    b = F.col("behavior")
    return (events.groupBy("day", "channel")
            .agg(F.count_if(b == "install").alias("installs"),
                 F.count_if(b == "uninstall").alias("uninstalls"))
            .withColumn("net", F.col("installs") - F.col("uninstalls")))


def channel_distinct_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per channel and UTC day (theta sketch)."""
    events = _dated(spark, base_dir, ["user_id", "channel", "ts"])
    return events.groupBy("day", "channel").agg(approx_distinct("user_id").alias("users_est"))


CHANNEL_LAGS = (1,)
CHANNEL_WINDOW = 7


def channel_volume_features(events: DataFrame) -> DataFrame:
    """Daily series per channel and behaviour (as stored) with a week of lags.

    Features at each day are its count, the count the day before and the
    mean of the last seven days (of the days there are, at the start).
    """
    daily = step_counts(events.where(plausible_ms("ts")), ["channel", "behavior"],
                        F.col("ts"), DAY_MS)
    return series_features(daily, ["channel", "behavior"], DAY_MS, CHANNEL_LAGS, CHANNEL_WINDOW)


def channel_volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-day events per channel and behaviour, forecast from the past week.

    A linear model pooled over all series is fitted on every day whose next
    day is known; where a series is younger than a week its missing days
    count as zero in the forecast.  Rows are the day after the table's last.
    """
    events = read_table(spark, base_dir, TABLE, ["behavior", "channel", "ts"])
    features = channel_volume_features(events)
    scored, _, _ = fit_and_forecast(features, CHANNEL_LAGS, CHANNEL_WINDOW)
    return (scored.where(F.col("target").isNull())
            .select("channel", "behavior", day_from_ms(F.col("t") + F.lit(DAY_MS)).alias("day"),
                    "forecast", F.col("y").alias("last_day_count"),
                    F.col(f"mean_{CHANNEL_WINDOW}").alias("mean_7d")))


# ---------------------------------------------------------------- reference SQL

_DAY_MS = "(TIMESTAMP '1970-01-01' + to_milliseconds(ts))::DATE"

CHANNEL_STATS_SQL = """
WITH e AS (
  SELECT channel, behavior, (ts - ((ts % 5000) + 5000) % 5000) + 5000 * k AS we
  FROM market_events, range(1, 17281) AS r(k)
  WHERE ts IS NOT NULL AND behavior IS DISTINCT FROM 'uninstall')
SELECT strftime(make_timestamp((we - 86400000) * 1000), '%Y-%m-%d %H:%M:%S') || '.0' AS window_start,
       strftime(make_timestamp(we * 1000), '%Y-%m-%d %H:%M:%S') || '.0' AS window_end,
       channel, behavior, count(*)::BIGINT AS count
FROM e GROUP BY we, channel, behavior
"""

CHANNEL_DAILY_TOTALS_SQL = f"""
SELECT {_DAY_MS} AS day, channel, behavior, count(*)::BIGINT AS count,
       count(DISTINCT user_id)::BIGINT AS users
FROM market_events WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

CHANNEL_NET_INSTALLS_SQL = f"""
SELECT {_DAY_MS} AS day, channel,
       count(*) FILTER (WHERE behavior = 'install')::BIGINT AS installs,
       count(*) FILTER (WHERE behavior = 'uninstall')::BIGINT AS uninstalls,
       (count(*) FILTER (WHERE behavior = 'install')
        - count(*) FILTER (WHERE behavior = 'uninstall'))::BIGINT AS net
FROM market_events WHERE ts IS NOT NULL AND behavior IN ('install', 'uninstall') GROUP BY 1, 2
"""
