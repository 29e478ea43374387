"""Skew-safe ordered scans give the same rows as plain per-key windows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators import ordering
from eventlens.operators.ordering import ordered_lags, ordered_prefix_sum
from eventlens.plans import logins as lg

from conftest import assert_same_rows


def _logins(spark, base):
    return spark.read.parquet(f"{base}/login_events.parquet").where("ts IS NOT NULL")


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("reverse", [False, True])
@pytest.mark.parametrize("order,width", [(["seq"], 40), (["ts", "seq"], 7)])
def test_split_lags_equal_window_lags(spark, small_dir, odd_dir, which, reverse, order, width):
    df = _logins(spark, small_dir if which == "small" else odd_dir)
    w = Window.partitionBy("user_id").orderBy(*[F.col(o).desc() if reverse else F.col(o)
                                                for o in order])
    want = df.select("*", *[F.lag(c, j).over(w).alias(f"_lag{j}_{c}")
                            for j in (1, 2, 3) for c in ("event", "ts")])
    got = ordered_lags(df, ["user_id"], order, ["event", "ts"], 3, reverse=reverse,
                       hot_rows=5, range_width=width)
    _same(got, want)


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("inclusive", [False, True])
def test_split_prefix_sums_equal_window_sums(spark, small_dir, odd_dir, which, inclusive):
    df = _logins(spark, small_dir if which == "small" else odd_dir)
    v = F.coalesce((F.col("event") != "fail").cast("int"), F.lit(1))
    w = Window.partitionBy("user_id").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    want = df.withColumn("g", F.coalesce(F.sum(v).over(w), F.lit(0)))
    got = ordered_prefix_sum(df, ["user_id"], ["seq"], v, "g", inclusive,
                             hot_rows=5, range_width=40)
    _same(got, want)


def test_one_hot_key_spread_over_ranges(spark):
    # made-up log: one account with most of the rows, a few quiet ones, gaps between ranges
    rows = [(1, "fail" if i % 3 else "success", 1_000 + i, i * 7) for i in range(500)]
    rows += [(u, "fail", 2_000 + u, 10_000 + u) for u in range(2, 6)]
    df = spark.createDataFrame(rows, "user_id long, event string, ts long, seq long")
    got = ordered_lags(df, ["user_id"], ["seq"], ["seq"], 2, hot_rows=100, range_width=64)
    prev = {r.seq: (r._lag1_seq, r._lag2_seq) for r in got.collect()}
    assert prev[0] == (None, None) and prev[7] == (0, None)
    assert all(prev[i * 7] == ((i - 1) * 7, (i - 2) * 7) for i in range(2, 500))
    assert prev[10_002] == (None, None)


@pytest.fixture
def forced_split(monkeypatch):
    monkeypatch.setattr(ordering, "HOT_ROWS", 10)
    monkeypatch.setattr(ordering, "RANGE_WIDTH", 50)


SQL_CASES = [
    (lg.consecutive_login_fails, lg.CONSECUTIVE_LOGIN_FAILS_SQL),
    (lg.login_fail_pattern, lg.LOGIN_FAIL_PATTERN_SQL),
    (lg.login_fail_pattern_3, lg.LOGIN_FAIL_PATTERN_3_SQL),
    (lg.login_failure_runs, lg.LOGIN_FAILURE_RUNS_SQL),
    (lg.login_with_previous, lg.LOGIN_WITH_PREVIOUS_SQL),
    (lg.fail_then_success_takeover, lg.FAIL_THEN_SUCCESS_TAKEOVER_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_detectors_with_split_keys_match_sql(spark, odd_dir, forced_split, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("query", [lg.login_fail_bursts, lg.login_fail_bursts_per_failure,
                                   lg.burst_source_addresses])
def test_bursts_with_split_keys_unchanged(spark, small_dir, monkeypatch, query):
    plain = query(spark, small_dir).toPandas()
    monkeypatch.setattr(ordering, "HOT_ROWS", 10)
    monkeypatch.setattr(ordering, "RANGE_WIDTH", 50)
    split = query(spark, small_dir).toPandas()
    cols = list(plain.columns)
    assert list(split.columns) == cols and len(plain) > 0
    key = lambda df: df.sort_values(cols).reset_index(drop=True).astype(str)
    assert key(plain).equals(key(split))
