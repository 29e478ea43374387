"""Login detectors: DuckDB statements, a brute-force replay and boundary cases."""

import pytest

from eventlens.plans import logins as lg

from conftest import assert_same_rows, duck

SQL_CASES = [
    (lg.consecutive_login_fails, lg.CONSECUTIVE_LOGIN_FAILS_SQL),
    (lg.login_fail_pattern, lg.LOGIN_FAIL_PATTERN_SQL),
    (lg.login_fail_pattern_3, lg.LOGIN_FAIL_PATTERN_3_SQL),
    (lg.login_fail_bursts_trailing, lg.LOGIN_FAIL_BURSTS_TRAILING_SQL),
    (lg.login_failure_runs, lg.LOGIN_FAILURE_RUNS_SQL),
    (lg.login_with_previous, lg.LOGIN_WITH_PREVIOUS_SQL),
    (lg.fail_then_success_takeover, lg.FAIL_THEN_SUCCESS_TAKEOVER_SQL),
    (lg.ip_failure_hourly, lg.IP_FAILURE_HOURLY_SQL),
    (lg.top_failing_ips_daily, lg.TOP_FAILING_IPS_DAILY_SQL),
    (lg.user_login_daily_summary, lg.USER_LOGIN_DAILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, query, sql, which):
    base = small_dir if which == "small" else odd_dir
    assert_same_rows(query(spark, base), sql, base)


# ------------------------------------------------------------- brute force

def replay_anchored(rows, within=2):
    """Event-by-event reading of the anchored burst rule, per user."""
    out = []
    by_user = {}
    for r in rows:
        if r["ts"] is not None:
            by_user.setdefault(r["user_id"], []).append(r)
    for user, evs in by_user.items():
        evs.sort(key=lambda r: (r["ts"], r["seq"]))
        anchor, buf = None, []
        for r in evs:
            fail = r["event"] == "fail"
            if anchor is not None and r["ts"] > anchor + within:
                if len(buf) >= 2:
                    out.append((user, min(b["ts"] for b in buf), max(b["ts"] for b in buf), len(buf),
                                len({b["ip"] for b in buf if b["ip"] is not None}),
                                sum(b["ip"] is None for b in buf)))
                anchor, buf = None, []
            if fail:
                if anchor is None:
                    anchor = r["ts"]
                buf.append(r)
            elif anchor is not None:
                anchor, buf = None, []
        if anchor is not None and len(buf) >= 2:
            out.append((user, min(b["ts"] for b in buf), max(b["ts"] for b in buf), len(buf),
                        len({b["ip"] for b in buf if b["ip"] is not None}),
                        sum(b["ip"] is None for b in buf)))
    return sorted(out)


def replay_per_failure(rows, within=2):
    """Each failure sets a deadline that flushes the buffer after its second."""
    out = []
    by_user = {}
    for r in rows:
        if r["ts"] is not None:
            by_user.setdefault(r["user_id"], []).append(r)
    for user, evs in by_user.items():
        evs.sort(key=lambda r: (r["ts"], r["seq"]))
        items = [(r["ts"], 0, r["seq"], r["event"] == "fail") for r in evs]
        deadlines = {r["ts"] + within for r in evs if r["event"] == "fail"}
        items += [(d, 1, 0, None) for d in deadlines]
        items.sort(key=lambda x: (x[0], x[1], x[2]))
        buf = []
        for ts, kind, _, fail in items:
            if kind == 1:
                if len(buf) >= 2:
                    out.append((user, buf[0], buf[-1], len(buf)))
                buf = []
            elif fail:
                buf.append(ts)
            else:
                buf = []
    return sorted(out)


def _rows(base):
    con = duck(base)
    df = con.execute("SELECT user_id, ip, event, ts, seq FROM login_events").fetchdf()
    return [{k: (None if v != v or v is None else v) for k, v in rec.items()}
            for rec in df.astype(object).to_dict("records")]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_anchored_bursts_match_replay(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    want = replay_anchored(_rows(base))
    got = sorted((r.user_id, r.first_fail_time, r.last_fail_time, r.fails, r.addresses,
                  r.null_addresses) for r in lg.burst_source_addresses(spark, base).collect())
    assert got == want
    alerts = sorted((r.user_id, r.first_fail_time, r.last_fail_time, r.warning_msg)
                    for r in lg.login_fail_bursts(spark, base).collect())
    assert alerts == sorted((u, a, b, f"login fail in 2s for {n} times.")
                            for u, a, b, n, _, _ in want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_per_failure_bursts_match_replay(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    want = replay_per_failure(_rows(base))
    got = sorted((r.user_id, r.first_fail_time, r.last_fail_time,
                  int(r.warning_msg.split()[5]))
                 for r in lg.login_fail_bursts_per_failure(spark, base).collect())
    assert got == want


# ------------------------------------------------------------- boundary cases

BASE = 1_791_200_000

# Arrival-ordered events of one user: (kind, second).  'f' fails, 's' succeeds.
BOUNDARY = {
    "f0 s3 f1 f2": {"anchored": [(0, 2, 3)], "per_failure": [(0, 2, 3)], "trailing": [(1, 2, 2)],
                    "consecutive": [(1, 2)], "pattern": [(0, 1), (1, 2)]},
    "f0 f2": {"anchored": [(0, 2, 2)], "per_failure": [(0, 2, 2)], "trailing": [(0, 2, 2)],
              "consecutive": [], "pattern": []},
    "f0 f0": {"anchored": [(0, 0, 2)], "per_failure": [(0, 0, 2)], "trailing": [(0, 0, 2)],
              "consecutive": [(0, 0)], "pattern": [(0, 0)]},
    "f0 f1 s2": {"anchored": [], "per_failure": [], "trailing": [],
                 "consecutive": [(0, 1)], "pattern": [(0, 1)]},
    "f0 s1 f2 f3": {"anchored": [(2, 3, 2)], "per_failure": [], "trailing": [(2, 3, 2)],
                    "consecutive": [(2, 3)], "pattern": [(2, 3)]},
    "f0 f100": {"anchored": [], "per_failure": [], "trailing": [(0, 100, 2)],
                "consecutive": [], "pattern": []},
    "f2 f0": {"anchored": [(0, 2, 2)], "per_failure": [(0, 2, 2)], "trailing": [(2, 0, 2)],
              "consecutive": [(2, 0)], "pattern": []},
    "f0 f1 f2 f3 f4": {"anchored": [(0, 2, 3), (3, 4, 2)], "per_failure": [(0, 2, 3)],
                       "trailing": [(0, 4, 5)],
                       "consecutive": [(0, 1), (1, 2), (2, 3), (3, 4)],
                       "pattern": [(0, 1), (1, 2), (2, 3), (3, 4)]},
}


def _login_df(spark, spec):
    rows = []
    for i, tok in enumerate(spec.split()):
        event = "fail" if tok[0] == "f" else "success"
        rows.append((7, "10.0.0.1", event, BASE + int(tok[1:]), i))
    return spark.createDataFrame(rows, "user_id long, ip string, event string, ts long, seq long")


@pytest.mark.parametrize("spec", list(BOUNDARY))
def test_boundary_cases(spark, spec):
    logins = _login_df(spark, spec)
    want = BOUNDARY[spec]

    def bursts(mode):
        return sorted((r.first_fail_time - BASE, r.last_fail_time - BASE,
                       int(r.warning_msg.split()[5]))
                      for r in lg.fail_bursts(logins, mode=mode).collect())

    for mode in ("anchored", "per_failure", "trailing"):
        assert bursts(mode) == sorted(want[mode]), mode
    pairs = sorted((r.first_fail_time - BASE, r.last_fail_time - BASE)
                   for r in lg.consecutive_fails(logins).collect())
    assert pairs == sorted(want["consecutive"])
    pat = sorted((r.first_fail_time - BASE, r.last_fail_time - BASE)
                 for r in lg.fail_pattern(logins).collect())
    assert pat == sorted(want["pattern"])


def test_success_breaks_sequence(spark):
    rows = [(1, "a", "fail", BASE, 0), (1, "a", "success", BASE + 2, 1),
            (1, "a", "fail", BASE + 4, 2), (1, "a", "FAIL", BASE + 5, 3),
            (1, "a", None, BASE + 6, 4), (1, "a", "fail", BASE + 6, 5)]
    logins = spark.createDataFrame(rows, "user_id long, ip string, event string, ts long, seq long")
    assert lg.fail_bursts(logins, within="5 seconds").count() == 0
    assert lg.consecutive_fails(logins, within="5 seconds").count() == 0


def test_shared_ip_groups(spark, odd_dir, small_dir):
    for base in (small_dir, odd_dir):
        got = {r.user_id: (r.group_id, r.size)
               for r in lg.shared_ip_account_groups(spark, base).collect()}
        con = duck(base)
        edges = con.execute("SELECT DISTINCT user_id, ip FROM login_events "
                            "WHERE event = 'fail' AND ip IS NOT NULL").fetchall()
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x
        by_ip = {}
        for u, ip in edges:
            find(u)
            if ip in by_ip:
                a, b = find(u), find(by_ip[ip])
                parent[max(a, b)] = min(a, b)
            else:
                by_ip[ip] = u
        comps = {}
        for u in parent:
            comps.setdefault(find(u), []).append(u)
        want = {u: (min(m), len(m)) for m in comps.values() if len(m) >= 2 for u in m}
        assert got == want


def test_fail_rate_quantiles(spark, small_dir):
    out = {r.p: r.value for r in lg.login_fail_rate_quantiles_approx(spark, small_dir).collect()}
    con = duck(small_dir)
    cs = sorted(v for (v,) in con.execute(
        "SELECT count(*) FROM login_events WHERE event = 'fail' AND ts IS NOT NULL "
        "GROUP BY user_id, (ts * 1000 - (((ts * 1000) % 3600000) + 3600000) % 3600000)").fetchall())
    m = len(cs)
    for p, v in out.items():
        ranks = [i + 1 for i, c in enumerate(cs) if c == v]
        assert ranks, (p, v)
        lo, hi = min(ranks), max(ranks)
        target = p * m
        assert lo - 0.001 * m - 1 <= target <= hi + 0.001 * m + 1, (p, v)
    assert sorted(out) == [0.5, 0.9, 0.99, 0.999]
