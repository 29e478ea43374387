"""Model-based jobs: feature tables against brute force, and known separations."""

import math
import unicodedata

import pandas as pd
import pytest

from eventlens.plans import ad_clicks as ac
from eventlens.plans import logins as lg

from conftest import duck

DAY = 86_400
BASE = 1_791_158_400  # 2026-10-05 00:00:00 UTC


def _clicks(spark, rows):
    return spark.createDataFrame(
        rows, "user_id long, ad_id long, province string, city string, ts long, seq long")


def _features_by_hand(pdf: pd.DataFrame) -> dict:
    """Click features computed row by row in plain Python."""
    pdf = pdf[pdf.ts.notna() & (pdf.ts >= 946684800) & (pdf.ts < 4102444800)].copy()
    pdf["day"] = pdf.ts // DAY
    out = {}
    for user, g in pdf.groupby("user_id"):
        span = gaps = 0
        best_n, best_gap = 0, None
        for _, cell in g.groupby(["ad_id", "day"], dropna=False):
            n = len(cell)
            span += cell.ts.max() - cell.ts.min()
            gaps += n - 1
            if n > best_n:
                best_n = n
                best_gap = (cell.ts.max() - cell.ts.min()) / (n - 1) if n > 1 else None
        places = {unicodedata.normalize("NFC", p).strip().lower()
                  for p in g.province.dropna()}
        days = g.day.nunique()
        out[int(user)] = dict(
            clicks=len(g), active_days=days, clicks_per_day=len(g) / days, peak_ad_day=best_n,
            mean_gap_s=span / gaps if gaps else float(DAY),
            busiest_gap_s=best_gap if best_gap is not None else float(DAY),
            ads=g.ad_id.nunique(dropna=False), provinces=len(places))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_click_features_match_brute_force(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    got = ac.click_behaviour_features(ac._clicks(spark, base)).toPandas()
    want = _features_by_hand(duck(base).execute("SELECT * FROM ad_clicks").fetchdf())
    assert sorted(int(u) for u in got.user_id) == sorted(want)
    for row in got.itertuples():
        w = want[int(row.user_id)]
        for c in ("clicks", "active_days", "peak_ad_day", "ads"):
            assert getattr(row, c) == w[c], (row.user_id, c)
        for c in ("clicks_per_day", "mean_gap_s"):
            assert math.isclose(getattr(row, c), w[c], rel_tol=1e-9), (row.user_id, c)
        assert row.provinces == w["provinces"], row.user_id


def test_bots_separate_from_people(spark):
    rows, seq = [], 0
    # made-up traffic: two bots hammering one ad each second, people clicking now and then
    for bot in (1, 2):
        for i in range(300):
            rows.append((bot, 7, "north", "x", BASE + i, seq))
            seq += 1
    for person in range(10, 40):
        for d in range(3):
            for k in range(3):
                rows.append((person, 100 + (person + k) % 9, ["north", "south", "east"][k],
                             "y", BASE + d * DAY + 3_600 * (k + 1) + person, seq))
                seq += 1
    rows.append((50, None, None, None, None, seq))            # no time: dropped
    rows.append((51, 3, "North ", "z", BASE + 10, seq + 1))   # one click only
    out = ac.click_spam_clusters(ac.click_behaviour_features(_clicks(spark, rows)), k=8)
    flags = {r.user_id: r.is_bot for r in out.collect()}
    assert flags[1] and flags[2]
    assert not any(flags[p] for p in range(10, 40))
    assert not flags[51]
    assert 50 not in flags


def _same_scores(got: pd.DataFrame, want: pd.DataFrame, keys, exact, approx):
    assert list(got.columns) == list(want.columns)
    g = got.sort_values(keys).reset_index(drop=True)
    w = want.sort_values(keys).reset_index(drop=True)
    assert len(g) == len(w)
    for c in keys + exact:
        assert [int(v) for v in g[c]] == [int(v) for v in w[c]], c
    for c in approx:
        for a, b in zip(g[c], w[c]):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), c


@pytest.mark.parametrize("which", ["small", "odd"])
def test_login_anomaly_scores_match_sql(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    got = lg.login_anomaly_scores(spark, base).toPandas()
    want = duck(base).execute(lg.LOGIN_ANOMALY_SCORES_SQL).fetchdf()
    _same_scores(got, want, ["user_id", "window_start"],
                 ["attempts", "failures", "successes", "other", "ips"],
                 ["fail_share", "z_log_attempts", "z_log_failures", "z_log_ips", "z_fail_share",
                  "score"])


def test_attacked_account_hour_scores_highest(spark):
    # made-up log: quiet accounts logging in now and then, one account hammered from many addresses
    rows, seq = [], 0
    for user in range(1, 60):
        for h in range(0, 48, 6):
            rows.append((user, f"10.0.0.{user}", "success", BASE + h * 3_600 + user, seq))
            seq += 1
        rows.append((user, f"10.0.0.{user}", "fail", BASE + 7_000 + user, seq))
        seq += 1
    for i in range(200):
        rows.append((99, f"172.16.{i % 40}.1", "fail", BASE + 20 * 3_600 + i, seq))
        seq += 1
    rows.append((98, None, None, BASE + 5, seq))          # no event and no address
    rows.append((97, "10.9.9.9", "fail", None, seq + 1))  # no time: ignored
    logins = spark.createDataFrame(rows, "user_id long, ip string, event string, ts long, seq long")
    scored = lg.anomaly_scores(lg.account_hour_features(logins)).toPandas()
    top = scored.sort_values("score", ascending=False).iloc[0]
    assert top.user_id == 99 and top.failures == 200 and top.ips == 40
    assert 97 not in set(scored.user_id)
    assert scored.loc[scored.user_id == 98, "other"].tolist() == [1]
