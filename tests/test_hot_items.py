"""Item popularity jobs against their DuckDB statements and hand-built cases."""

import pytest

from eventlens.operators import windows
from eventlens.plans import hot_items as hi
from eventlens.sources.tables import read_table

from conftest import assert_same_rows

CASES = [
    (hi.item_view_counts, hi.ITEM_VIEW_COUNTS_SQL, ()),
    (hi.hot_items_top5, hi.HOT_ITEMS_TOP5_SQL, ()),
    (hi.hot_items_per_category, hi.HOT_ITEMS_PER_CATEGORY_SQL, ()),
    (hi.top_categories_per_window, hi.TOP_CATEGORIES_PER_WINDOW_SQL, ()),
    (hi.behavior_counts_hourly, hi.BEHAVIOR_COUNTS_HOURLY_SQL, ()),
    (hi.item_daily_funnel, hi.ITEM_DAILY_FUNNEL_SQL, ()),
    (hi.daily_active_viewers, hi.DAILY_ACTIVE_VIEWERS_SQL, ()),
    (hi.category_conversion_daily, hi.CATEGORY_CONVERSION_DAILY_SQL, ("buy_rate",)),
    (hi.hot_items_daily_top10, hi.HOT_ITEMS_DAILY_TOP10_SQL, ()),
    (hi.hot_items_report, hi.HOT_ITEMS_REPORT_SQL, ()),
]


@pytest.mark.parametrize("query,sql,floats", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, query, sql, floats, which):
    base = small_dir if which == "small" else odd_dir
    n = assert_same_rows(query(spark, base), sql, base, floats)
    assert n > 0


def _tasks(df) -> int:
    """Among how many tasks the windows of the rows are dealt out."""
    return df.rdd.getNumPartitions()


def test_more_views_are_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(windows, "EVENTS_PER_TASK", 10)
    views = spark.range(1000).selectExpr("id % 7 AS item_id", "1 AS category_id", "'pv' AS behavior", "id * 60 AS ts")
    assert _tasks(hi.view_counts(views)) == 100


def test_category_leaders_are_ranked_where_their_views_are_counted(spark, monkeypatch, small_dir):
    """The counts of all windows are not moved once more to be ranked."""
    monkeypatch.setattr(windows, "EVENTS_PER_TASK", 100)
    ranked = hi.hot_items_per_category(spark, small_dir)
    counts = hi.view_counts(read_table(spark, small_dir, "user_behavior"), ("category_id", "item_id"))
    assert _tasks(ranked) == _tasks(counts) > 8
    assert_same_rows(ranked, hi.HOT_ITEMS_PER_CATEGORY_SQL, small_dir)
