"""Inputs that once stopped a job: long attacks, long chains and times far off the calendar."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventlens.functions.time import day_from_ms, day_from_seconds, seconds_to_ms
from eventlens.operators.graph import connected_components


def test_chain_of_accounts_is_one_group(spark):
    links = spark.range(1000).select(F.explode(F.array("id", F.col("id") + 1)).alias("account"),
                                     F.col("id").cast("string").alias("address"))
    pairs = links.union(spark.createDataFrame([(5000, "x"), (5001, None), (None, "x")], "account long, address string"))
    groups = {r.account: r.group_id for r in connected_components(pairs, "account", "address").collect()}
    assert groups == {**dict.fromkeys(range(1001), 0), 5000: 5000}


def test_any_integer_is_a_time(spark):
    values = [-2**63, -2**62, -1, 0, 1_790_000_000_000_000, 10**14, 2**63 - 1, None]
    rows = spark.createDataFrame([(v,) for v in values], "t long").select(
        seconds_to_ms("t").alias("ms"), F.unix_date(day_from_seconds("t")).alias("d"),
        F.unix_date(day_from_ms("t")).alias("dm")).collect()
    assert [r.ms for r in rows] == [None, None, -1000, 0, None, 10**17, None, None]
    assert [r.d for r in rows] == [None, None, -1, 0, None, 10**14 // 86400, None, None]
    assert [r.dm for r in rows] == [None, None, -1, 0, 1_790_000_000_000_000 // 86_400_000, 10**14 // 86_400_000, None, None]
