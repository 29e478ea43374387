"""Data-quality reports over the four event tables.

Redelivered copies (rows sharing an ingest offset), rows that arrive behind
the event time already seen, missing or implausible times, and categorical
values outside the sets the jobs act on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import SECOND_MS, day_from_ms, plausible_ms, plausible_seconds
from eventlens.operators.ordering import prior_max
from eventlens.sources.tables import MILLISECOND_TABLES, read_table

EVENT_TABLES = ("user_behavior", "ad_clicks", "login_events", "market_events")

# Values each job acts on, compared exactly.
ALLOWED_VALUES = {
    ("user_behavior", "behavior"): ("pv", "buy", "cart", "fav"),
    ("login_events", "event"): ("success", "fail"),
    ("market_events", "behavior"): ("view", "download", "install", "uninstall"),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def time_ms(table: str):
    """The event time of `table` in epoch milliseconds."""
    ts = F.col("ts")
    return ts if table in MILLISECOND_TABLES else ts * F.lit(SECOND_MS)


def plausible(table: str):
    return plausible_ms("ts") if table in MILLISECOND_TABLES else plausible_seconds("ts")


def split_by_time(rows: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """The rows of `table` with a plausible time, and the others with a ``reason``."""
    reason = F.when(F.col("ts").isNull(), F.lit("null")).otherwise(F.lit("out_of_range"))
    return rows.where(plausible(table)), rows.where(~plausible(table)).withColumn("reason", reason)


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table: rows, distinct ingest offsets, extra copies, most copies of one."""
    frames = []
    for t in EVENT_TABLES:
        copies = read_table(spark, base_dir, t, ["seq"]).groupBy("seq").agg(
            F.count(F.lit(1)).alias("n"))
        frames.append(copies.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_seq"),
                                 F.max("n").alias("max_copies"))
                      .select(F.lit(t).alias("table_name"), "rows", "distinct_seq",
                              (F.col("rows") - F.col("distinct_seq")).alias("extra_copies"),
                              "max_copies"))
    return _union(frames)


def late_arrival_report(spark: SparkSession, base_dir: str, tolerance_ms: int = 5000) -> DataFrame:
    """Per table and day: rows, rows arriving over 5 s behind the time already seen."""
    frames = []
    for t in EVENT_TABLES:
        rows = (read_table(spark, base_dir, t, ["ts", "seq"])
                .where(F.col("ts").isNotNull() & plausible(t))
                .select("seq", time_ms(t).alias("t")))
        seen = prior_max(rows, "seq", "t", "m")
        lateness = F.col("m") - F.col("t")
        is_late = F.coalesce(lateness > F.lit(tolerance_ms), F.lit(False))
        frames.append(seen.groupBy(day_from_ms("t").alias("day"))
                      .agg(F.count(F.lit(1)).alias("rows"),
                           F.count_if(is_late).alias("late_rows"),
                           F.max(F.when(is_late, lateness)).alias("max_late_ms"))
                      .select(F.lit(t).alias("table_name"), "day", "rows", "late_rows",
                              "max_late_ms"))
    return _union(frames)


def timestamp_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose time is missing or outside 2000-2100 for the table's unit."""
    frames = []
    for t in EVENT_TABLES:
        _, bad = split_by_time(read_table(spark, base_dir, t, ["seq", "ts"]), t)
        frames.append(bad.select(F.lit(t).alias("table_name"), "seq", "ts", "reason"))
    return _union(frames)


def event_value_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per categorical value outside the set the jobs act on (null included)."""
    frames = []
    for (t, c), allowed in ALLOWED_VALUES.items():
        col = F.col(c)
        outside = read_table(spark, base_dir, t, [c]).where(
            col.isNull() | ~col.isin(*allowed))
        frames.append(outside.groupBy(col.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                              "value", "rows"))
    return _union(frames)


# ---------------------------------------------------------------- reference SQL

def _ms(t: str) -> str:
    return "ts" if t in MILLISECOND_TABLES else "ts * 1000"


REDELIVERY_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_seq,
       (sum(n) - count(*))::BIGINT AS extra_copies, max(n)::BIGINT AS max_copies
FROM (SELECT seq, count(*) AS n FROM {t} GROUP BY seq)""" for t in EVENT_TABLES)

LATE_ARRIVAL_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, (TIMESTAMP '1970-01-01' + to_milliseconds(t))::DATE AS day,
       count(*)::BIGINT AS rows, count(*) FILTER (WHERE m - t > 5000)::BIGINT AS late_rows,
       max(m - t) FILTER (WHERE m - t > 5000) AS max_late_ms
FROM (SELECT t, max(t) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM (SELECT seq, {_ms(t)} AS t FROM {t}
            WHERE ts IS NOT NULL AND {_ms(t)} >= 946684800000 AND {_ms(t)} < 4102444800000))
GROUP BY 2""" for t in EVENT_TABLES)

TIMESTAMP_VALIDATION_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, seq, ts,
       CASE WHEN ts IS NULL THEN 'null' ELSE 'out_of_range' END AS reason
FROM {t} WHERE ts IS NULL OR {_ms(t)} < 946684800000 OR {_ms(t)} >= 4102444800000"""
                                       for t in EVENT_TABLES)

EVENT_VALUE_VALIDATION_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS rows
FROM {t} WHERE {c} IS NULL OR {c} NOT IN ({', '.join(repr(v) for v in vals)})
GROUP BY {c}""" for (t, c), vals in ALLOWED_VALUES.items())
