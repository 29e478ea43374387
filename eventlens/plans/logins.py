"""Login-failure detection and login reports over ``login_events``.

A failure is an attempt whose event is exactly ``fail``; every other value
(``FAIL``, ``fail ``, ``error``, null, ...) is a non-failure and breaks a
sequence.  Failures are never filtered out before detection: a success
between two failures must separate them.  Rows without a time are ignored.
Redelivered copies count as separate attempts.

Three detectors give different alerts on the same log:

* bursts: a failure opens a span of `within` seconds; a non-failure inside
  the span cancels it, otherwise at least `min_fails` failures alert once
  (`per_failure` and `trailing` variants reproduce timer behaviours);
* consecutive failures in arrival order (``seq``), alerted at once;
* strictly consecutive failures in event-time order (``(ts, seq)``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import HOUR_MS, day_from_seconds, duration_ms, seconds_to_ms
from eventlens.operators.dealing import deal
from eventlens.operators.graph import connected_components
from eventlens.operators.models import gaussian_scores
from eventlens.operators.ordering import split_hot_keys
from eventlens.operators.sequences import (
    anchored_bursts, deadline_bursts, match_sequence, run_groups, trailing_run, with_previous)
from eventlens.operators.windows import top_n, tumbling_starts
from eventlens.sources.tables import read_table

TABLE = "login_events"
ALERT_COLUMNS = ["user_id", "first_fail_time", "last_fail_time", "warning_msg"]


def _seconds(within) -> int:
    return duration_ms(within) // 1000


def attempts(logins: DataFrame) -> DataFrame:
    """Timed attempts with a null-safe failure flag."""
    return (logins.where(F.col("ts").isNotNull())
            .withColumn("is_fail", F.coalesce(F.col("event") == F.lit("fail"), F.lit(False))))


def burst_message(within_s: int) -> str:
    return f"login fail in {within_s}s for "


def _burst_alerts(bursts: DataFrame, within_s: int, min_fails: int) -> DataFrame:
    return (bursts.where(F.col("fails") >= min_fails)
            .select("user_id", F.col("first_ts").alias("first_fail_time"),
                    F.col("last_ts").alias("last_fail_time"),
                    F.concat(F.lit(burst_message(within_s)), F.col("fails").cast("string"),
                             F.lit(" times.")).alias("warning_msg")))


def fail_bursts(logins: DataFrame, min_fails: int = 2, within="2 seconds",
                mode: str = "anchored") -> DataFrame:
    """Failure-burst alerts: ``(user_id, first_fail_time, last_fail_time, warning_msg)``.

    mode ``anchored``: a burst spans `within` from its first failure and is
    cancelled by a non-failure inside the span.  ``per_failure``: every failure
    sets its own deadline, which reports whatever failures are buffered.
    ``trailing``: the failures after a user's last non-failure in arrival
    order, however far apart.
    """
    w = _seconds(within)
    events = attempts(logins)
    if mode == "anchored":
        bursts = anchored_bursts(events, w)
    elif mode == "per_failure":
        bursts = deadline_bursts(events, w)
    elif mode == "trailing":
        bursts = trailing_run(events)
    else:
        raise ValueError(f"unknown burst mode {mode!r}")
    return _burst_alerts(bursts, w, min_fails)


def consecutive_fails(logins: DataFrame, within="2 seconds") -> DataFrame:
    """A failure right after the user's previous attempt failed, in arrival order.

    The test is signed (``ts < previous ts + within``), so an older failure
    that arrives late always matches.
    """
    w = _seconds(within)
    prev = with_previous(attempts(logins), ["user_id"], ["seq"], ["is_fail", "ts"])
    hit = (F.col("is_fail") & F.coalesce(F.col("prev_is_fail"), F.lit(False))
           & (F.col("ts") < F.col("prev_ts") + F.lit(w)))
    return prev.where(hit).select(
        "user_id", F.col("prev_ts").alias("first_fail_time"), F.col("ts").alias("last_fail_time"),
        F.lit(f"login fail 2 times in {w}s").alias("warning_msg"))


def fail_pattern(logins: DataFrame, times: int = 2, within="2 seconds",
                 order=("ts", "seq")) -> DataFrame:
    """`times` strictly consecutive failures per user in event-time order."""
    events = attempts(logins)
    steps = [(f"step{i}", F.col("is_fail")) for i in range(times)]
    matches = match_sequence(events, ["user_id"], list(order), steps, "ts",
                             _seconds(within), ["ts"])
    return matches.select("user_id", F.col("step0.ts").alias("first_fail_time"),
                          F.col(f"step{times - 1}.ts").alias("last_fail_time"),
                          F.lit("login fail").alias("warning_msg"))


# ---------------------------------------------------------------- queries


def _logins(spark, base_dir, columns=None):
    return read_table(spark, base_dir, TABLE, columns)


_CORE = ["user_id", "event", "ts", "seq"]


def login_fail_bursts(spark: SparkSession, base_dir: str, min_fails: int = 2,
                      within="2 seconds") -> DataFrame:
    """Bursts of two or more failures within two seconds of the first one."""
    return fail_bursts(_logins(spark, base_dir, _CORE), min_fails, within, "anchored")


def login_fail_bursts_per_failure(spark: SparkSession, base_dir: str, min_fails: int = 2,
                                  within="2 seconds") -> DataFrame:
    """Bursts as a per-failure two-second timer flushes them."""
    return fail_bursts(_logins(spark, base_dir, _CORE), min_fails, within, "per_failure")


def login_fail_bursts_trailing(spark: SparkSession, base_dir: str,
                               min_fails: int = 2) -> DataFrame:
    """Failures after each user's last non-failure, as read before any timer fires."""
    return fail_bursts(_logins(spark, base_dir, _CORE), min_fails, "2 seconds", "trailing")


def consecutive_login_fails(spark: SparkSession, base_dir: str, within="2 seconds") -> DataFrame:
    """Two failed attempts in a row in arrival order, less than two seconds apart."""
    return consecutive_fails(_logins(spark, base_dir, _CORE), within)


def login_fail_pattern(spark: SparkSession, base_dir: str, within="2 seconds") -> DataFrame:
    """Two strictly consecutive failures in event-time order, under two seconds apart."""
    return fail_pattern(_logins(spark, base_dir, _CORE), 2, within)


def login_fail_pattern_3(spark: SparkSession, base_dir: str, within="2 seconds") -> DataFrame:
    """Three strictly consecutive failures in event-time order within two seconds."""
    return fail_pattern(_logins(spark, base_dir, _CORE), 3, within)


def login_alert_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """One feed of all three detectors' alerts, each tagged with its detector."""
    logins = _logins(spark, base_dir, _CORE)
    feeds = [("burst", fail_bursts(logins)), ("consecutive", consecutive_fails(logins)),
             ("pattern", fail_pattern(logins))]
    out = None
    for tag, df in feeds:
        tagged = df.select(F.lit(tag).alias("detector"), *ALERT_COLUMNS)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def burst_source_addresses(spark: SparkSession, base_dir: str, min_fails: int = 2,
                           within="2 seconds") -> DataFrame:
    """Distinct client addresses behind every failure-burst alert."""
    events = attempts(_logins(spark, base_dir, _CORE + ["ip"]))
    bursts = anchored_bursts(events, _seconds(within), addresses=True)
    return (bursts.where(F.col("fails") >= min_fails)
            .select("user_id", F.col("first_ts").alias("first_fail_time"),
                    F.col("last_ts").alias("last_fail_time"), "fails", "addresses",
                    "null_addresses"))


def login_failure_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every maximal run of consecutive failures per user in arrival order."""
    events = attempts(_logins(spark, base_dir, _CORE))
    grouped = run_groups(events, ["user_id"], ["seq"], ~F.col("is_fail"))
    return (grouped.where(F.col("is_fail"))
            .groupBy("user_id", "_grp")
            .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("fails"),
                 F.min_by("ts", "seq").alias("first_fail_time"),
                 F.max_by("ts", "seq").alias("last_fail_time"),
                 F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))
            .drop("_grp"))


def login_with_previous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each attempt with the same user's previous attempt in arrival order."""
    events = _logins(spark, base_dir, _CORE).where(F.col("ts").isNotNull())
    prev = with_previous(events, ["user_id"], ["seq"], ["event", "ts"])
    return prev.select("user_id", "seq", "event", "ts", "prev_event", "prev_ts",
                       (F.col("ts") - F.col("prev_ts")).alias("gap_s"))


def fail_then_success_takeover(spark: SparkSession, base_dir: str, min_fails: int = 3,
                               within="1 minute") -> DataFrame:
    """A success straight after a run of 3+ failures that began under a minute before."""
    w = _seconds(within)
    log = _logins(spark, base_dir, _CORE)
    events = attempts(log)
    split = split_hot_keys(events, ["user_id"], "ts")
    hot = split is not None
    grouped = run_groups(split if hot else deal(events, log.count(), "user_id"), ["user_id"], ["ts", "seq"],
                         ~F.col("is_fail"), split=hot)
    runs = (grouped.groupBy("user_id", "_grp")
            .agg(F.count_if("is_fail").alias("fails"),
                 F.min(F.when(F.col("is_fail"), F.struct("ts", "seq"))).alias("_first"),
                 F.max(F.when(~F.col("is_fail"), F.struct("ts", "seq", "event"))).alias("_end")))
    hit = ((F.col("_end.event") == "success") & (F.col("fails") >= min_fails)
           & (F.col("_end.ts") - F.col("_first.ts") < F.lit(w)))
    return runs.where(hit).select("user_id", F.col("_first.ts").alias("first_fail_time"),
                                  F.col("_end.ts").alias("success_time"),
                                  F.col("fails").cast("int").alias("fails"))


def ip_failure_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed logins and distinct targeted accounts per client address and hour."""
    fails = _logins(spark, base_dir, ["user_id", "ip", "event", "ts"]).where(
        (F.col("event") == "fail") & F.col("ip").isNotNull() & F.col("ts").isNotNull())
    return (fails.groupBy("ip", tumbling_starts(seconds_to_ms("ts"), HOUR_MS).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("fails"), F.count_distinct("user_id").alias("users")))


def top_failing_ips_daily(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The client addresses with most failed logins per UTC day."""
    fails = _logins(spark, base_dir, ["user_id", "ip", "event", "ts"]).where(
        (F.col("event") == "fail") & F.col("ip").isNotNull() & F.col("ts").isNotNull())
    per_ip = (fails.groupBy(day_from_seconds("ts").alias("day"), "ip")
              .agg(F.count(F.lit(1)).alias("fails"), F.count_distinct("user_id").alias("users")))
    ranked = top_n(per_ip, ["day"], [F.col("fails").desc(), F.col("ip").asc()], n)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "ip", "fails", "users")


def user_login_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and day: successes, failures, other events and distinct addresses."""
    logins = _logins(spark, base_dir, ["user_id", "ip", "event", "ts"]).where(
        F.col("ts").isNotNull())
    e = F.col("event")
    return (logins.groupBy("user_id", day_from_seconds("ts").alias("day"))
            .agg(F.count_if(e == "success").alias("successes"),
                 F.count_if(e == "fail").alias("failures"),
                 F.count_if(e.isNull() | ~e.isin("success", "fail")).alias("other"),
                 F.count_distinct("ip").alias("ips")))


def shared_ip_account_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts linked, directly or through others, by failures from one address."""
    fails = _logins(spark, base_dir, ["user_id", "ip", "event"]).where(
        (F.col("event") == "fail") & F.col("ip").isNotNull())
    groups = connected_components(fails.select("user_id", "ip"), "user_id", "ip")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return (groups.join(sizes, "group_id").where(F.col("size") >= 2)
            .select("user_id", "group_id", "size"))


def login_fail_rate_quantiles_approx(spark: SparkSession, base_dir: str,
                                     accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of failures per account-hour, for alert thresholds."""
    fails = _logins(spark, base_dir, ["user_id", "event", "ts"]).where(
        (F.col("event") == "fail") & F.col("ts").isNotNull())
    hourly = (fails.groupBy("user_id", tumbling_starts(seconds_to_ms("ts"), HOUR_MS))
              .agg(F.count(F.lit(1)).alias("c")))
    ps = [0.5, 0.9, 0.99, 0.999]
    q = hourly.agg(F.percentile_approx("c", ps, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("i") + 1).alias("p"),
        F.col("value").cast("long").alias("value"))


ANOMALY_FEATURES = ["log_attempts", "log_failures", "log_ips", "fail_share"]


def account_hour_features(logins: DataFrame) -> DataFrame:
    """Per account and UTC hour: attempts, failures, successes, other events,
    distinct client addresses and the share of failures.

    One aggregation keyed by (account, hour); partial aggregates are built
    map-side, so an account under attack sends one row per task and hour.
    """
    e = F.col("event")
    return (logins.where(F.col("ts").isNotNull())
            .groupBy("user_id", tumbling_starts(seconds_to_ms("ts"), HOUR_MS).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(e == "fail").alias("failures"),
                 F.count_if(e == "success").alias("successes"),
                 F.count_if(e.isNull() | ~e.isin("success", "fail")).alias("other"),
                 F.count_distinct("ip").alias("ips"))
            .withColumn("fail_share", F.col("failures") / F.col("attempts")))


def anomaly_scores(features: DataFrame) -> DataFrame:
    """Score account-hours by how far they lie above all account-hours.

    The model is one mean and deviation per feature (log-scaled counts and
    the failure share), fitted over the whole table without labels; the
    score is the length of the vector of positive z values, so only *more*
    activity than usual counts.  Adds ``z_<feature>`` columns and ``score``.
    """
    prepared = features.select(
        "*", F.log1p("attempts").alias("log_attempts"), F.log1p("failures").alias("log_failures"),
        F.log1p("ips").alias("log_ips"))
    scored, _ = gaussian_scores(prepared, ANOMALY_FEATURES, "score")
    return scored.drop("log_attempts", "log_failures", "log_ips")


def login_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account-hour scored for unusual login activity."""
    logins = _logins(spark, base_dir, ["user_id", "ip", "event", "ts"])
    out = anomaly_scores(account_hour_features(logins))
    return out.select("user_id", "window_start", "attempts", "failures", "successes", "other",
                      "ips", "fail_share", *[f"z_{c}" for c in ANOMALY_FEATURES], "score")


# ---------------------------------------------------------------- reference SQL

CONSECUTIVE_LOGIN_FAILS_SQL = """
WITH a AS (
  SELECT user_id, ts, coalesce(event = 'fail', false) AS f,
         lag(coalesce(event = 'fail', false)) OVER w AS pf, lag(ts) OVER w AS pt
  FROM login_events WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY seq))
SELECT user_id, pt AS first_fail_time, ts AS last_fail_time,
       'login fail 2 times in 2s' AS warning_msg
FROM a WHERE f AND pf AND ts < pt + 2
"""

LOGIN_FAIL_PATTERN_SQL = """
WITH a AS (
  SELECT user_id, ts, coalesce(event = 'fail', false) AS f,
         lead(coalesce(event = 'fail', false)) OVER w AS nf, lead(ts) OVER w AS nt
  FROM login_events WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, ts AS first_fail_time, nt AS last_fail_time, 'login fail' AS warning_msg
FROM a WHERE f AND nf AND nt - ts < 2
"""

LOGIN_FAIL_PATTERN_3_SQL = """
WITH a AS (
  SELECT user_id, ts, coalesce(event = 'fail', false) AS f,
         lead(coalesce(event = 'fail', false), 1) OVER w AS f1,
         lead(coalesce(event = 'fail', false), 2) OVER w AS f2, lead(ts, 2) OVER w AS t2
  FROM login_events WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, ts AS first_fail_time, t2 AS last_fail_time, 'login fail' AS warning_msg
FROM a WHERE f AND f1 AND f2 AND t2 - ts < 2
"""

LOGIN_FAIL_BURSTS_TRAILING_SQL = """
WITH a AS (SELECT *, coalesce(event = 'fail', false) AS f FROM login_events WHERE ts IS NOT NULL),
cut AS (SELECT user_id, max(seq) FILTER (WHERE NOT f) AS c FROM a GROUP BY user_id),
t AS (SELECT a.* FROM a JOIN cut USING (user_id) WHERE a.f AND (c IS NULL OR seq > c))
SELECT user_id, arg_min(ts, seq) AS first_fail_time, arg_max(ts, seq) AS last_fail_time,
       'login fail in 2s for ' || count(*) || ' times.' AS warning_msg
FROM t GROUP BY user_id HAVING count(*) >= 2
"""

LOGIN_FAILURE_RUNS_SQL = """
WITH a AS (
  SELECT user_id, ts, seq, coalesce(event = 'fail', false) AS f,
         coalesce(sum(CASE WHEN coalesce(event = 'fail', false) THEN 0 ELSE 1 END) OVER (
           PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS g
  FROM login_events WHERE ts IS NOT NULL)
SELECT user_id, min(seq) AS first_seq, count(*)::BIGINT AS fails,
       arg_min(ts, seq) AS first_fail_time, arg_max(ts, seq) AS last_fail_time,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM a WHERE f GROUP BY user_id, g
"""

LOGIN_WITH_PREVIOUS_SQL = """
SELECT user_id, seq, event, ts, lag(event) OVER w AS prev_event, lag(ts) OVER w AS prev_ts,
       ts - lag(ts) OVER w AS gap_s
FROM login_events WHERE ts IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY seq)
"""

FAIL_THEN_SUCCESS_TAKEOVER_SQL = """
WITH a AS (
  SELECT user_id, ts, seq, event, coalesce(event = 'fail', false) AS f,
         coalesce(sum(CASE WHEN coalesce(event = 'fail', false) THEN 0 ELSE 1 END) OVER (
           PARTITION BY user_id ORDER BY ts, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS g
  FROM login_events WHERE ts IS NOT NULL),
r AS (
  SELECT user_id, g, count(*) FILTER (WHERE f) AS fails,
         min(ts) FILTER (WHERE f) AS first_ts,
         max(ts) FILTER (WHERE NOT f) AS end_ts,
         max(event) FILTER (WHERE NOT f) AS end_event
  FROM a GROUP BY user_id, g)
SELECT user_id, first_ts AS first_fail_time, end_ts AS success_time, fails::INT AS fails
FROM r WHERE end_event = 'success' AND fails >= 3 AND end_ts - first_ts < 60
"""

IP_FAILURE_HOURLY_SQL = """
SELECT ip, ts * 1000 - (((ts * 1000) % 3600000) + 3600000) % 3600000 AS window_start,
       count(*)::BIGINT AS fails, count(DISTINCT user_id)::BIGINT AS users
FROM login_events WHERE event = 'fail' AND ip IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""

TOP_FAILING_IPS_DAILY_SQL = """
WITH c AS (
  SELECT (TIMESTAMP '1970-01-01' + to_seconds(ts))::DATE AS day, ip, count(*)::BIGINT AS fails,
         count(DISTINCT user_id)::BIGINT AS users
  FROM login_events WHERE event = 'fail' AND ip IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY fails DESC, ip) AS rank FROM c)
SELECT day, rank::INT AS rank, ip, fails, users FROM r WHERE rank <= 10
"""

USER_LOGIN_DAILY_SUMMARY_SQL = """
SELECT user_id, (TIMESTAMP '1970-01-01' + to_seconds(ts))::DATE AS day,
       count(*) FILTER (WHERE event = 'success')::BIGINT AS successes,
       count(*) FILTER (WHERE event = 'fail')::BIGINT AS failures,
       count(*) FILTER (WHERE event IS NULL OR event NOT IN ('success', 'fail'))::BIGINT AS other,
       count(DISTINCT ip)::BIGINT AS ips
FROM login_events WHERE ts IS NOT NULL GROUP BY 1, 2
"""


LOGIN_ANOMALY_SCORES_SQL = """
WITH f AS (
  SELECT user_id, ts * 1000 - (((ts * 1000) % 3600000) + 3600000) % 3600000 AS window_start,
         count(*) AS attempts, sum(CASE WHEN event = 'fail' THEN 1 ELSE 0 END) AS failures,
         sum(CASE WHEN event = 'success' THEN 1 ELSE 0 END) AS successes,
         sum(CASE WHEN event IN ('success', 'fail') THEN 0 ELSE 1 END) AS other,
         count(DISTINCT ip) AS ips,
         sum(CASE WHEN event = 'fail' THEN 1 ELSE 0 END) / count(*) AS fail_share
  FROM login_events WHERE ts IS NOT NULL GROUP BY ALL),
g AS (SELECT *, ln(1 + attempts) AS la, ln(1 + failures) AS lf, ln(1 + ips) AS li FROM f),
z AS (
  SELECT *,
    (la - avg(la) OVER ()) / coalesce(nullif(stddev_pop(la) OVER (), 0), 1) AS z_log_attempts,
    (lf - avg(lf) OVER ()) / coalesce(nullif(stddev_pop(lf) OVER (), 0), 1) AS z_log_failures,
    (li - avg(li) OVER ()) / coalesce(nullif(stddev_pop(li) OVER (), 0), 1) AS z_log_ips,
    (fail_share - avg(fail_share) OVER ())
      / coalesce(nullif(stddev_pop(fail_share) OVER (), 0), 1) AS z_fail_share
  FROM g)
SELECT user_id, window_start, attempts, failures, successes, other, ips, fail_share,
       z_log_attempts, z_log_failures, z_log_ips, z_fail_share,
       sqrt(greatest(z_log_attempts, 0) ^ 2 + greatest(z_log_failures, 0) ^ 2
            + greatest(z_log_ips, 0) ^ 2 + greatest(z_fail_share, 0) ^ 2) AS score
FROM z
"""
