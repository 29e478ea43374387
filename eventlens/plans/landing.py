"""Land the event tables into day-partitioned tables keyed by ingest offset.

Each query merges its table into a fresh landed table under the shared
checkpoint folder and returns the landed rows: one per distinct ``seq``,
all columns unchanged, plus ``day`` (the UTC date of the event time, null
when the time is missing or, for seconds tables, implausible).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.time import day_from_ms, day_from_seconds, plausible_seconds
from eventlens.session import scratch_path
from eventlens.sources.landing import merge_batch, read_landed
from eventlens.sources.tables import SCHEMAS, read_table


def event_day(table: str):
    """The landing partition of a row of `table`."""
    if table == "market_events":
        return F.when(F.col("ts").isNotNull(), day_from_ms("ts"))
    if table == "login_events":
        return F.when(F.col("ts").isNotNull(), day_from_seconds("ts"))
    return F.when(plausible_seconds("ts"), day_from_seconds("ts"))


def landed_schema(table: str) -> T.StructType:
    fields = [f for f in SCHEMAS[table].fields]
    seq = [f for f in fields if f.name == "seq"]
    rest = [f for f in fields if f.name != "seq"]
    return T.StructType(seq + rest + [T.StructField("day", T.DateType())])


def land(spark: SparkSession, batch: DataFrame, table: str, table_path: str) -> None:
    """Merge one batch of `table` rows into the landed table at `table_path`."""
    merge_batch(batch, table_path, event_day(table))


def _land_whole(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    path = scratch_path(spark, f"landed-{table}")
    land(spark, read_table(spark, base_dir, table), table, path)
    schema = landed_schema(table)
    return read_landed(spark, path, schema).select(*[f.name for f in schema.fields])


def merge_behavior_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour events landed by day, one row per ingest offset."""
    return _land_whole(spark, base_dir, "user_behavior")


def merge_click_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad clicks landed by day, one row per ingest offset."""
    return _land_whole(spark, base_dir, "ad_clicks")


def merge_login_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login attempts landed by day, one row per ingest offset."""
    return _land_whole(spark, base_dir, "login_events")


def merge_market_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketing events landed by day, one row per ingest offset."""
    return _land_whole(spark, base_dir, "market_events")


def _landed_sql(table: str, cols: list[str], day: str) -> str:
    return (f"SELECT DISTINCT seq, {', '.join(cols)}, {day} AS day FROM {table}")


_SEC_DAY = ("CASE WHEN ts >= 946684800 AND ts < 4102444800 "
            "THEN (TIMESTAMP '1970-01-01' + to_seconds(ts))::DATE END")
MERGE_BEHAVIOR_EVENTS_SQL = _landed_sql(
    "user_behavior", ["user_id", "item_id", "category_id", "behavior", "ts"], _SEC_DAY)
MERGE_CLICK_EVENTS_SQL = _landed_sql(
    "ad_clicks", ["user_id", "ad_id", "province", "city", "ts"], _SEC_DAY)
MERGE_LOGIN_EVENTS_SQL = _landed_sql(
    "login_events", ["user_id", "ip", "event", "ts"],
    "(TIMESTAMP '1970-01-01' + to_seconds(ts))::DATE")
MERGE_MARKET_EVENTS_SQL = _landed_sql(
    "market_events", ["user_id", "behavior", "channel", "ts"],
    "(TIMESTAMP '1970-01-01' + to_milliseconds(ts))::DATE")
