"""Stored view counts are the same however the log was cut into batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.functions.time import plausible_seconds
from eventlens.plans import hot_items, view_store
from eventlens.session import scratch_path
from eventlens.sources.tables import read_table

from conftest import assert_same_rows

COUNTS_SQL = """
SELECT item_id, ts // 300 * 300 AS span_start, count(DISTINCT seq) AS views FROM user_behavior
WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts >= 946684800 AND ts < 4102444800 GROUP BY ALL
"""


@pytest.mark.parametrize("which", ["small", "odd"])
def test_overlapping_batches_in_any_order_count_each_view_once(spark, monkeypatch, small_dir, odd_dir, which):
    monkeypatch.setattr(view_store, "OFFSETS_PER_ROW", 50)
    base = small_dir if which == "small" else odd_dir
    events = read_table(spark, base, "user_behavior")
    store = scratch_path(spark, "view-store-test")
    half_done = events.where("seq % 3 = 0")  # what a merge had stored when it was stopped
    for batch in (half_done, events.where("seq % 5 > 1"), events.limit(0), events.where("seq % 5 < 3"), events):
        view_store.add_views(batch, store)
    stored = view_store.stored_views(spark, store)
    assert_same_rows(stored.select("item_id", "span_start", "views"), COUNTS_SQL, base)

    once = events.where(plausible_seconds("ts")).dropDuplicates(["seq"])
    want = hot_items.top_items(once, 3, "2 hours", "10 minutes")
    got = view_store.stored_top_items(stored, 3, "2 hours", "10 minutes")
    assert sorted(got.collect()) == sorted(want.collect())


def test_merge_reads_only_the_days_of_the_batch(spark):
    store = scratch_path(spark, "view-store-test")
    day = 86_400
    views = spark.range(10).select(F.lit(1).cast("long").alias("item_id"), F.lit("pv").alias("behavior"),
                                   (1_790_000_000 + F.col("id") * day).alias("ts"), F.col("id").alias("seq"))
    view_store.add_views(views.where("seq < 9"), store)
    # files of another day that cannot be read do not disturb a merge
    broken = view_store.stored_views(spark, store).agg(F.min("day")).first()[0]
    with open(f"{store}/day={broken}/part-broken.parquet", "w") as f:
        f.write("not a table")
    view_store.add_views(views.where("seq > 7"), store)
    later = view_store.stored_views(spark, store).where(F.col("day") > F.lit(broken))
    assert later.agg(F.sum("views")).first()[0] == 9
