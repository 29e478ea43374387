"""Retention against SQL, install credit against a path-by-path model, purchases against held-out days."""

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from eventlens.plans import prospects as pr

from conftest import assert_same_rows, data_root


@pytest.mark.parametrize("which", ["small", "odd"])
def test_retention_matches_sql(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    assert assert_same_rows(pr.visitor_retention(spark, base), pr.VISITOR_RETENTION_SQL, base) > 0


def _chance(paths: list[tuple], lost=()) -> float:
    """Chance of an install when the moves to the channels in `lost` end without one."""
    states = sorted({s for p in paths for s in p}, key=repr)
    at = {s: i for i, s in enumerate(states)}
    counts = np.zeros((len(states), len(states)))
    for path in paths:
        for a, b in zip(path, path[1:]):
            counts[at[a], at["end: lost" if b in lost else b]] += 1
    share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    goal = np.zeros(len(states))
    goal[at["end: installed"]] = 1
    return float(np.linalg.solve(np.eye(len(states)) - share, goal)[at["start"]])


def _credit_by_hand(table: pd.DataFrame) -> dict:
    rows = table[(table.ts >= 946684800000) & (table.ts < 4102444800000)].drop_duplicates("seq").sort_values(["ts", "seq"])
    paths = []
    for _, events in rows.groupby("user_id"):
        path, end = ["start"], "end: lost"
        for channel, behavior in zip(events.channel, events.behavior):
            path.append(("channel", None if pd.isna(channel) else channel))
            if behavior == "install":
                end = "end: installed"
                break
        paths.append((*path, end))
    base = _chance(paths)
    channels = {s for p in paths for s in p if isinstance(s, tuple)}
    effects = {c[1]: 1 - _chance(paths, {c}) / base for c in channels}
    won = sum(p[-1] == "end: installed" for p in paths)
    return {c: (e, won * e / sum(effects.values())) for c, e in effects.items()}


@pytest.mark.parametrize("hot", [False, True])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_install_credit_matches_each_channel_taken_away(spark, small_dir, odd_dir, which, hot, monkeypatch):
    if hot:
        monkeypatch.setattr("eventlens.operators.ordering.HOT_ROWS", 3)
    base = small_dir if which == "small" else odd_dir
    want = _credit_by_hand(pd.read_parquet(f"{base}/market_events.parquet"))
    got = {r.channel: (r.removal_effect, r.installs) for r in pr.channel_install_credit(spark, base).collect()}
    assert got.keys() == want.keys()
    for channel, values in want.items():
        assert got[channel] == pytest.approx(values, abs=1e-9)


def test_no_credit_without_installs(spark):
    folder = tempfile.mkdtemp(prefix="eventlens-credit-")
    rows = [("u", "view", "a", 1_791_000_000_000, 1), ("u", "view", None, 1_791_000_000_001, 2)]
    (spark.createDataFrame(rows, "user_id string, behavior string, channel string, ts long, seq long")
     .write.parquet(f"{folder}/market_events.parquet"))
    assert pr.channel_install_credit(spark, folder).count() == 0


def _order_share(score: pd.Series, bought: pd.Series) -> float:
    """Of the pairs of a buyer and another user, how many the score puts in the right order."""
    ranks = score.rank()
    n = int(bought.sum())
    return (ranks[bought].sum() - n * (n + 1) / 2) / (n * (len(bought) - n))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_buyers_of_a_held_out_day_score_higher(spark, scale):
    source = f"{data_root()}/{scale}/user_behavior.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW b AS SELECT DISTINCT *, ts // 86400 AS day FROM '{source}' WHERE ts >= 946684800 AND ts < 4102444800")
    last = con.execute("WITH d AS (SELECT day, count(*) AS n FROM b GROUP BY 1) "
                       "SELECT max(day) FROM d WHERE n * 10 >= (SELECT avg(n) FROM d)").fetchone()[0]
    folder = tempfile.mkdtemp(prefix="eventlens-buyers-")
    con.execute(f"COPY (SELECT * EXCLUDE (day) FROM b WHERE day < {last}) TO '{os.path.join(folder, 'user_behavior.parquet')}'")
    scores = pr.purchase_likelihood(spark, folder).toPandas().set_index("user_id")
    assert set(pd.to_datetime(scores.day)) == {pd.Timestamp(last, unit="D")}
    facts = con.execute(f"SELECT user_id, count(*) FILTER (WHERE behavior = 'buy' AND day < {last}) AS before, "
                        f"count(*) FILTER (WHERE behavior = 'buy' AND day = {last}) > 0 AS bought "
                        f"FROM b GROUP BY 1 HAVING min(day) < {last}").fetchdf().set_index("user_id")
    assert set(scores.index) == set(facts.index)
    facts["likelihood"] = scores.likelihood
    ours, plain = (_order_share(facts[c], facts.bought) for c in ("likelihood", "before"))
    print(scale, ours, plain, facts.likelihood.sum(), facts.bought.sum())
    assert ours >= plain
    assert facts.bought.sum() / 2 <= facts.likelihood.sum() <= 2 * facts.bought.sum()


def test_one_day_gives_its_share_of_buyers(spark):
    folder = tempfile.mkdtemp(prefix="eventlens-one-day-")
    rows = [(1, 5, 1, "buy", 1_791_000_000, 1), (2, 5, 1, "pv", 1_791_000_000, 2)]
    (spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, ts long, seq long")
     .write.parquet(f"{folder}/user_behavior.parquet"))
    assert sorted((r.user_id, r.likelihood) for r in pr.purchase_likelihood(spark, folder).collect()) == [(1, 0.5), (2, 0.5)]
