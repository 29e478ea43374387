"""Session settings the jobs rely on, and where jobs may write scratch data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job assumes.

    Text output of times is built from integers and never depends on the
    zone, but UTC keeps `show()` output and any user SQL on the results
    consistent with the dates the jobs compute.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that cut lineage or keep "
            "streaming state need a shared folder for it")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/eventlens/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the configured checkpoint folder with the SparkContext."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table under the checkpoint root and read it back.

    This cuts the lineage: what reads the result does not compute it again, also
    when an executor is lost.  The files stay until the folder is cleaned.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
