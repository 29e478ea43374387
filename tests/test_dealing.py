"""Rows go to more tasks the more there are, before they are combined."""

import re

from pyspark.sql import functions as F

from eventlens.operators import dealing, windows
from eventlens.plans import hot_items, view_store
from eventlens.sources.landing import path_exists


def combined_where_read(df) -> list[str]:
    """The steps of the plan that combine rows before any shuffle."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    found, below = [], False
    for line in reversed(lines):  # inputs stand below what reads them
        if "FileScan" in line or "Scan ExistingRDD" in line:
            below = True
        elif "Exchange" in line:
            below = False
        elif below and re.search("Aggregate", line):
            found.append(line.strip())
    return found


def test_rows_are_dealt_by_number(spark):
    rows = spark.range(1000)
    assert dealing.deal(rows, 1000, "id", per_task=50).rdd.getNumPartitions() == 20
    assert dealing.deal(rows, 1000, "id").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_views_are_not_combined_where_they_are_read(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/user_behavior.parquet")
    counts = windows.sliding_counts(events, ["item_id"], F.col("ts") * 1000, 3_600_000, 300_000)
    assert combined_where_read(counts) == []


def test_the_leaderboard_does_not_combine_views_where_they_are_read(spark, small_dir):
    first = combined_where_read(hot_items.hot_items_top5(spark, small_dir))
    assert first == []


def test_stored_views_are_not_combined_where_they_are_read(spark, tmp_path):
    views = spark.range(100).selectExpr("id AS item_id", "'pv' AS behavior", "1791158400L + id AS ts", "id AS seq")
    view_store.add_views(views, f"{tmp_path}/views")
    assert path_exists(spark, f"{tmp_path}/views")
    assert combined_where_read(view_store.stored_views(spark, f"{tmp_path}/views")) == []
