"""Idempotent landing of event batches into day-partitioned Parquet tables.

Collectors redeliver rows and batches overlap, so a landed table is keyed by
the ingest offset ``seq``: merging a batch appends the rows whose offset the table
does not hold yet.  Landed files are never changed or deleted.  A merge that was
stopped is simply run again: whatever part of it had landed is found by its
offsets, so nothing is lost and nothing lands twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def merge_batch(batch: DataFrame, table_path: str, day: Column, key: str = "seq") -> None:
    """Add the rows of `batch` whose `key` the table at `table_path` does not hold yet.

    The table is partitioned by `day`.  Only the keys of the days in the batch
    are read.  Each day is written by many tasks.
    """
    spark = batch.sparkSession
    new = batch.withColumn("day", day).dropDuplicates([key])
    if path_exists(spark, table_path):
        landed = spark.read.schema(new.select(key, "day").schema).parquet(table_path)
        days = new.select("day").distinct()
        known = landed.join(days.withColumnRenamed("day", "d"), F.col("day").eqNullSafe(F.col("d")), "left_semi")
        new = new.join(known.select(key), key, "left_anti")
    new.write.mode("append").partitionBy("day").parquet(table_path)


def read_landed(spark: SparkSession, table_path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path)
