"""Landing keeps every row once, whatever part of a merge had landed before."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.session import scratch_path
from eventlens.sources.landing import merge_batch, read_landed


def test_stopped_and_overlapping_merges_land_each_row_once(spark):
    path = scratch_path(spark, "landing-test")
    events = spark.range(500).select(F.col("id").alias("seq"), (F.col("id") % 7).alias("ts"))
    day = F.when(F.col("ts") < 6, F.date_from_unix_date(F.col("ts").cast("int")))
    half_landed = events.where("seq % 3 = 0")  # what a merge had written when it was stopped
    for batch in (half_landed, events.where("seq < 300"), events.union(events), events):
        merge_batch(batch, path, day)
    landed = read_landed(spark, path, events.withColumn("day", day).schema)
    assert sorted(landed.collect()) == sorted(events.withColumn("day", day).collect())
