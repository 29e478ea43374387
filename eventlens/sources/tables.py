"""Typed event tables and how to read them.

Each event table is one Parquet dataset named after the table inside a base
directory.  Schemas are fixed and declared, never inferred, so a scan needs
no schema discovery and a reader can prune to the columns it uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_BEHAVIOR = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
])

AD_CLICKS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
])

LOGIN_EVENTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
])

# Marketing events carry ts in epoch milliseconds; all others in seconds.
MARKET_EVENTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
])

LOG_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "user_behavior": USER_BEHAVIOR,
    "ad_clicks": AD_CLICKS,
    "login_events": LOGIN_EVENTS,
    "market_events": MARKET_EVENTS,
    "log_lines": LOG_LINES,
}

# Tables whose ts is in milliseconds rather than seconds.
MILLISECOND_TABLES = frozenset({"market_events"})


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one event table with its declared schema, pruned to `columns`."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df
