"""Marketing, data-quality and landing jobs against their DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from eventlens.operators.ordering import prior_max
from eventlens.plans import landing as ld
from eventlens.plans import marketing as mk
from eventlens.plans import quality as qa
from eventlens.session import scratch_path
from eventlens.sources.tables import read_table

from conftest import assert_same_rows, duck

CASES = [
    (mk.channel_daily_totals, mk.CHANNEL_DAILY_TOTALS_SQL),
    (mk.channel_net_installs, mk.CHANNEL_NET_INSTALLS_SQL),
    (qa.redelivery_report, qa.REDELIVERY_REPORT_SQL),
    (qa.late_arrival_report, qa.LATE_ARRIVAL_REPORT_SQL),
    (qa.timestamp_validation, qa.TIMESTAMP_VALIDATION_SQL),
    (qa.event_value_validation, qa.EVENT_VALUE_VALIDATION_SQL),
    (ld.merge_behavior_events, ld.MERGE_BEHAVIOR_EVENTS_SQL),
    (ld.merge_click_events, ld.MERGE_CLICK_EVENTS_SQL),
    (ld.merge_login_events, ld.MERGE_LOGIN_EVENTS_SQL),
    (ld.merge_market_events, ld.MERGE_MARKET_EVENTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, query, sql, which):
    base = small_dir if which == "small" else odd_dir
    assert_same_rows(query(spark, base), sql, base)


def test_channel_stats_matches_sql(spark, small_dir):
    n = assert_same_rows(mk.channel_stats(spark, small_dir), mk.CHANNEL_STATS_SQL, small_dir)
    assert n > 0


def test_times_beyond_any_date_are_left_out(spark):
    # The times are made up for the test: the two ends of BIGINT.
    rows = [("a", "view", t) for t in (1_791_000_000_000, 2**63 - 1, -2**63, None)]
    events = spark.createDataFrame(rows, "channel string, behavior string, ts long")
    got = mk.channel_window_counts(events, "1 minute", "30 seconds").collect()
    assert [r["count"] for r in got] == [1, 1]


@pytest.mark.parametrize("method", ["panes", "running"])
def test_sliding_plans_agree(spark, odd_dir, method):
    from eventlens.operators.windows import sliding_counts
    events = read_table(spark, odd_dir, "market_events").where(F.col("ts").isNotNull())
    got = sliding_counts(events, ["channel"], F.col("ts"), 3_600_000, 300_000, method=method)
    want = sliding_counts(events, ["channel"], F.col("ts"), 3_600_000, 300_000, method="panes")
    cols = ["channel", "window_end", "count"]
    assert sorted(got.select(*cols).collect(), key=str) == sorted(want.select(*cols).collect(), key=str)
    total = got.agg(F.sum("count")).first()[0]
    assert total == 12 * events.count()


def test_prior_max_small_ranges(spark):
    rows = [(s, v) for s, v in [(0, 5), (1, 3), (1, 3), (2, 9), (5, 1), (9, 4), (10, 2)]]
    df = spark.createDataFrame(rows, "seq long, v long")
    got = sorted((r.seq, r.v, r.prior_max) for r in prior_max(df, "seq", "v", range_width=2).collect())
    want = []
    for s, v in rows:
        earlier = [x for t, x in rows if t < s]
        want.append((s, v, max(earlier) if earlier else None))
    assert got == sorted(want)


def test_landing_overlapping_batches_and_rerun(spark, odd_dir):
    clicks = read_table(spark, odd_dir, "ad_clicks")
    path = scratch_path(spark, "landing-test")
    first = clicks.where(F.col("seq") % 3 != 0)
    second = clicks.where(F.col("seq") % 2 == 0)
    ld.land(spark, first, "ad_clicks", path)
    ld.land(spark, second, "ad_clicks", path)
    ld.land(spark, clicks, "ad_clicks", path)
    ld.land(spark, second, "ad_clicks", path)
    landed = spark.read.parquet(path).select(*[f.name for f in ld.landed_schema("ad_clicks").fields])
    assert_same_rows(landed, ld.MERGE_CLICK_EVENTS_SQL, odd_dir)
    days = {r.day for r in landed.select("day").distinct().collect()}
    assert None in days or landed.where(F.col("day").isNull()).count() == 0


@pytest.mark.parametrize("width,blocks", [(1, 1), (2, 2), (3, 2), (4, 3)])
def test_prior_max_across_blocks(spark, width, blocks):
    rows = [(s, (s * 37) % 23) for s in range(0, 60, 2)] + [(7, 40), (7, 40), (31, 0), (59, 50)]
    df = spark.createDataFrame(rows, "seq long, v long")
    got = sorted((r.seq, r.v, r.prior_max) for r in
                 prior_max(df, "seq", "v", range_width=width, block_ranges=blocks).collect())
    want = []
    for s, v in rows:
        earlier = [x for t, x in rows if t < s]
        want.append((s, v, max(earlier) if earlier else None))
    assert got == sorted(want)
