"""A stored table of views per item and five minutes, which each new batch of events extends.

Rankings over months read this table and not the event log.  It is partitioned by UTC
day and only ever added to.  A stored row holds some views of one item in one span
together with their ingest offsets, so a view that is delivered again, in the same or a
later batch, is recognised and not counted twice.  The same holds after a merge that was
stopped halfway: run again, it adds what is missing.  Readers of the counts do not read
the offsets.  One merge runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import day_from_seconds, duration_ms, floor_to, plausible_seconds, seconds_to_ms
from eventlens.operators.dealing import deal
from eventlens.operators.windows import sliding_counts
from eventlens.plans.hot_items import page_views, rank_per_window
from eventlens.sources.landing import path_exists

SPAN_S = 300
OFFSETS_PER_ROW = 1 << 16  # a stored row holds offsets of one range of this width
STORED = "item_id bigint, span_start bigint, first_seq bigint, views bigint, seqs array<bigint>, day date"


def add_views(batch: DataFrame, store: str) -> None:
    """Add the page views of `batch` that the table at `store` does not hold yet.

    Of the stored table, only the days and the ranges of offsets that the batch touches
    are read.  The batch is read twice: for these, and to be counted.
    """
    spark, rows = batch.sparkSession, batch.count()
    views = (page_views(batch).where(plausible_seconds("ts") & F.col("seq").isNotNull())
             .select("item_id", "seq", floor_to("ts", SPAN_S).alias("span_start"), day_from_seconds("ts").alias("day")))
    if path_exists(spark, store):
        # at most one row per calendar day between the years 2000 and 2100
        touched = views.groupBy("day").agg(F.min("seq").alias("low"), F.max("seq").alias("high")).collect()
        if not touched:
            return
        low, high = min(t.low for t in touched), max(t.high for t in touched)
        known = (spark.read.schema(STORED).parquet(store)
                 .where(F.col("day").isin([t.day for t in touched])
                        & F.col("first_seq").between(low - OFFSETS_PER_ROW, high))
                 .select(F.explode("seqs").alias("seq")))
        views = views.join(known, "seq", "left_anti")
    (deal(views, rows, "seq").dropDuplicates(["seq"])
     .groupBy("day", "item_id", "span_start", floor_to("seq", OFFSETS_PER_ROW).alias("first_seq"))
     .agg(F.count(F.lit(1)).alias("views"), F.collect_list("seq").alias("seqs"))
     .write.mode("append").partitionBy("day").parquet(store))


def stored_views(spark: SparkSession, store: str) -> DataFrame:
    """``(item_id, span_start, day, views)``, one row per item and span with a view.

    A filter on ``day`` limits what is read to these days.
    """
    return (spark.read.schema(STORED).parquet(store).select("item_id", "span_start", "day", "views")
            .repartition("item_id", "span_start", "day")  # few rows are equal in these where they are read
            .groupBy("item_id", "span_start", "day").agg(F.sum("views").alias("views"))
            .select("item_id", "span_start", "day", "views"))


def stored_top_items(views: DataFrame, n: int = 5, size="1 hour", slide="5 minutes") -> DataFrame:
    """The `n` most viewed items per sliding window, from stored counts; `slide` is a multiple of five minutes."""
    if duration_ms(slide) % (SPAN_S * 1000):
        raise ValueError("views are stored per five minutes; slide must be a multiple of that")
    counts = sliding_counts(views, ["item_id"], seconds_to_ms("span_start"), duration_ms(size), duration_ms(slide),
                            weight=F.col("views"))
    return rank_per_window(counts, "item_id", n)
