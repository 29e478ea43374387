"""Approximate queries stay within their stated error against exact answers."""

import pandas as pd
import pyarrow as pa
import pytest

from eventlens.operators import sketches
from eventlens.plans import ad_clicks, hot_items, marketing

from conftest import duck

EXACT_DISTINCT = {
    "item": ("""SELECT item_id AS k1, (TIMESTAMP '1970-01-01' + to_seconds(ts))::DATE::VARCHAR AS k2,
                count(DISTINCT user_id) AS n FROM user_behavior
                WHERE behavior = 'pv' AND item_id IS NOT NULL
                  AND ts >= 946684800 AND ts < 4102444800 GROUP BY 1, 2""",
             hot_items.item_distinct_viewers_approx, ("item_id", "day", "viewers_est")),
    "ad": ("""SELECT ad_id AS k1, (TIMESTAMP '1970-01-01' + to_seconds(ts))::DATE::VARCHAR AS k2,
              count(DISTINCT user_id) AS n FROM ad_clicks
              WHERE ad_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2""",
           ad_clicks.ad_distinct_clickers_approx, ("ad_id", "day", "users_est")),
    "channel": ("""SELECT channel AS k1,
                   (TIMESTAMP '1970-01-01' + to_milliseconds(ts))::DATE::VARCHAR AS k2,
                   count(DISTINCT user_id) AS n FROM market_events WHERE ts IS NOT NULL
                   GROUP BY 1, 2""",
                marketing.channel_distinct_users_approx, ("channel", "day", "users_est")),
}


@pytest.mark.parametrize("case", list(EXACT_DISTINCT))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_distinct_estimates(spark, small_dir, odd_dir, case, which):
    base = small_dir if which == "small" else odd_dir
    sql, query, (k1, k2, est) = EXACT_DISTINCT[case]
    exact = {(r[0], r[1]): r[2] for r in duck(base).execute(sql).fetchall()}
    got = {(r[k1], str(r[k2])): r[est] for r in query(spark, base).collect()}
    assert set(got) == set(exact)
    close = 0
    for key, n in exact.items():
        e = got[key]
        if n <= 100:
            assert e == n, key
        assert abs(e - n) <= 0.10 * n, key
        close += abs(e - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def _check_heavy(got, exact, n_out, tol_key):
    """got: group -> [(rank, item, est)]; exact: group -> {item: count}."""
    assert set(got) == set(exact)
    for g, rows in got.items():
        counts = exact[g]
        total = sum(counts.values())
        assert len(rows) == min(n_out, len(counts)), g
        ranked = sorted(counts.values(), reverse=True)
        c_last = ranked[min(n_out, len(ranked)) - 1]
        for rank, item, est in rows:
            c = counts[item]
            assert abs(est - c) <= 0.001 * total + 1e-9, (g, item)
            assert c >= c_last - 0.002 * total, (g, item)
        assert [r[0] for r in sorted(rows)] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_hot_items_approx_bounds(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    exact = {}
    for item, we, c in duck(base).execute(hot_items.ITEM_VIEW_COUNTS_SQL).fetchall():
        exact.setdefault(we, {})[item] = c
    got = {}
    for r in hot_items.hot_items_approx(spark, base).collect():
        got.setdefault(r.window_end, []).append((r.rank, r.item_id, r.est_count))
    _check_heavy(got, exact, 5, "item")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_top_clickers_approx_bounds(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    exact = {}
    rows = duck(base).execute(
        "SELECT (TIMESTAMP '1970-01-01' + to_seconds(ts))::DATE::VARCHAR, user_id, ad_id, count(*) "
        "FROM ad_clicks WHERE ts IS NOT NULL GROUP BY 1, 2, 3").fetchall()
    for day, u, a, c in rows:
        exact.setdefault(day, {})[(u, a)] = c
    got = {}
    for r in ad_clicks.top_clickers_approx(spark, base).collect():
        got.setdefault(str(r.day), []).append((r.rank, (r.user_id, r.ad_id), r.est_clicks))
    _check_heavy(got, exact, 20, "pair")


def test_truncated_summaries_keep_bound(spark):
    """A tiny capacity forces truncation; estimates still stay within rows/(capacity+1)."""
    from pyspark.sql import functions as F
    from eventlens.operators.sketches import approx_top_k
    rows = [(0, i % 37 if i % 3 else 5, 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, item long, x long").repartition(6)
    got = approx_top_k(df, ["item"], 3, capacity=10, est_col="est", group_col="g",
                       group=F.col("g")).collect()
    counts = {}
    for _, item, _ in rows:
        counts[item] = counts.get(item, 0) + 1
    assert got[0].item == 5
    for r in got:
        assert 0 <= counts[r.item] - r.est <= 3000 / 11


def test_trimmed_counts_stay_within_the_bound():
    """Far more items than the capacity: memory is bounded and heavy items keep their counts."""
    items = [i for i in range(40) for _ in range(100 + i)] + list(range(1000, 6000))
    counts = pd.Series(1, index=pd.MultiIndex.from_arrays([[7] * len(items), items], names=["g", "item"]))
    counts = counts.groupby(level=["g", "item"]).sum()
    left = sketches._trim(counts, "g", 100)
    assert len(left) <= 100
    assert all(0 <= counts[7, i] - left.get((7, i), 0) <= len(items) / 101 for i in range(40))


def test_trimmed_equal_counts_leave_enough_items():
    index = pd.MultiIndex.from_product([[1], range(500)], names=["g", "item"])
    left = sketches._trim(pd.Series(3, index=index), "g", 100)
    assert len(left) == 100


def test_missing_items_among_many_are_counted(spark):
    """More than 127 pairs in a task, some without the second part."""
    df = spark.range(3000, numPartitions=1).selectExpr("id % 200 AS a", "if(id % 3 = 0, NULL, id % 150) AS b", "0L AS g")
    got = sketches.approx_top_k(df, ["a", "b"], 5000, capacity=5000, est_col="n", group_col="g", group=df.g)
    want = df.groupBy("a", "b").count().collect()
    assert {(r.a, r.b, r.n) for r in got.collect()} == {tuple(r) for r in want}


def test_summaries_hold_slides_not_windows():
    """A task gives each count once, not once for every window that contains it."""
    schema = pa.schema([("g", pa.int64()), ("item", pa.int64()), ("_n", pa.int64())])
    rows = pa.RecordBatch.from_pydict({"g": [0, 0, 300_000], "item": [1, 1, 1]}, schema=pa.schema(list(schema)[:2]))
    out = list(sketches._local_summary("g", ["item"], 10, schema)(iter([rows])))
    assert [r for batch in out for r in batch.to_pylist()] == [{"g": 0, "item": 1, "_n": 2}, {"g": 300_000, "item": 1, "_n": 1}]


def test_summaries_of_many_groups_are_given_out_in_parts(monkeypatch):
    """What a task holds doesn't grow with the number of groups."""
    monkeypatch.setattr(sketches, "HELD_COUNTS", 1000)
    held = []
    summed = sketches._summed
    monkeypatch.setattr(sketches, "_summed", lambda parts, keys: held.append(sum(map(len, parts))) or summed(parts, keys))
    schema = pa.schema([("g", pa.int64()), ("item", pa.int64()), ("_n", pa.int64())])
    batches = [pa.RecordBatch.from_pydict({"g": [100 * i + j for j in range(100)] * 2, "item": [1] * 200}, schema=pa.schema(list(schema)[:2]))
               for i in range(200)]
    out = [r for b in sketches._local_summary("g", ["item"], 10, schema)(iter(batches)) for r in b.to_pylist()]
    assert sorted(r["g"] for r in out) == list(range(20_000)) and {r["_n"] for r in out} == {2}
    assert max(held) <= 1200
