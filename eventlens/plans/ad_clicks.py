"""Ad clicks: daily spam cap, province counts and click-quality reports.

A user who clicks one ad more than 100 times in a UTC day is a spammer for
that ad and day: the first 100 clicks in arrival order (``seq``) pass, the
101st raises one warning, later ones are removed.  Another ad of the same
user is unaffected.  A null ad id is a key value of its own.  Redelivered
copies of a row count as separate clicks, as the live job saw them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import canonical_name
from eventlens.functions.time import (
    HOUR_MS, day_from_seconds, duration_ms, plausible_seconds, seconds_to_ms,
    timestamp_text)
from eventlens.operators.caps import cap_status, number_in_order, over_cap, passed_events
from eventlens.operators.models import kmeans_clusters
from eventlens.operators.sketches import approx_distinct, approx_top_k
from eventlens.operators.windows import sliding_counts, top_n, tumbling_starts
from eventlens.sources.tables import read_table

TABLE = "ad_clicks"
CAP_KEYS = ["user_id", "ad_id", "day"]
WARNING_TEXT = "Click ad over 100 times today."


def dated_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks with a time, tagged with their UTC day."""
    return clicks.where(F.col("ts").isNotNull()).withColumn("day", day_from_seconds("ts"))


def capped_clicks(clicks: DataFrame, max_count: int = 100, order=("seq",)) -> DataFrame:
    """Clicks that pass the daily per-user, per-ad cap (with a `day` column)."""
    return passed_events(dated_clicks(clicks), CAP_KEYS, list(order), max_count)


def blacklist_warnings(clicks: DataFrame, max_count: int = 100,
                       message: str = WARNING_TEXT) -> DataFrame:
    """One warning per user, ad and day over the cap."""
    return (over_cap(dated_clicks(clicks), CAP_KEYS, max_count)
            .select("user_id", "ad_id", F.lit(message).alias("msg")))


def province_counts(passed: DataFrame, size="1 hour", slide="5 seconds") -> DataFrame:
    """Passed clicks per province (as stored) in sliding windows; text window end."""
    counts = sliding_counts(passed, ["province"], seconds_to_ms("ts"),
                            duration_ms(size), duration_ms(slide))
    return counts.select(timestamp_text("window_end").alias("window_end"), "province", "count")


# ---------------------------------------------------------------- queries


def _clicks(spark, base_dir, columns=None):
    return read_table(spark, base_dir, TABLE, columns)


def ad_clicks_capped(spark: SparkSession, base_dir: str, max_count: int = 100) -> DataFrame:
    """Each user's first 100 clicks per ad and UTC day in arrival order."""
    return capped_clicks(_clicks(spark, base_dir), max_count).select(
        "user_id", "ad_id", "province", "city", "ts", "seq")


def ad_click_status(spark: SparkSession, base_dir: str, max_count: int = 100) -> DataFrame:
    """Every click labelled pass, warn or drop by the daily cap, with its number."""
    clicks = dated_clicks(_clicks(spark, base_dir, ["user_id", "ad_id", "ts", "seq"]))
    numbered = number_in_order(clicks, CAP_KEYS, "seq", number_col="click_no")
    return numbered.select("user_id", "ad_id", "day", F.col("click_no").cast("int"),
                           "seq", "ts", cap_status(F.col("click_no"), max_count).alias("status"))


def ad_click_blacklist_warnings(spark: SparkSession, base_dir: str,
                                max_count: int = 100) -> DataFrame:
    """Spam warnings: one row per user, ad and day with more than 100 clicks."""
    return blacklist_warnings(_clicks(spark, base_dir, ["user_id", "ad_id", "ts"]), max_count)


def ad_click_province_counts(spark: SparkSession, base_dir: str, max_count: int = 100,
                             size="1 hour", slide="5 seconds") -> DataFrame:
    """Capped clicks per province in one-hour windows sliding every five seconds."""
    passed = capped_clicks(_clicks(spark, base_dir, ["user_id", "ad_id", "province", "ts", "seq"]),
                           max_count)
    return province_counts(passed, size, slide)


def ad_hourly_clicks(spark: SparkSession, base_dir: str, max_count: int = 100) -> DataFrame:
    """Passed clicks and distinct clicking users per ad and tumbling hour."""
    passed = capped_clicks(_clicks(spark, base_dir, ["user_id", "ad_id", "ts", "seq"]), max_count)
    return (passed
            .groupBy("ad_id", tumbling_starts(seconds_to_ms("ts"), HOUR_MS).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users")))


def click_spam_daily_summary(spark: SparkSession, base_dir: str,
                             max_count: int = 100) -> DataFrame:
    """Per user, ad and day over the cap: clicks, dropped clicks, time span, provinces."""
    clicks = dated_clicks(_clicks(spark, base_dir, ["user_id", "ad_id", "province", "ts"]))
    return (clicks.groupBy(*CAP_KEYS)
            .agg(F.count(F.lit(1)).alias("clicks"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"), F.count_distinct("province").alias("provinces"))
            .where(F.col("clicks") > max_count)
            .select(*CAP_KEYS, "clicks", (F.col("clicks") - max_count).alias("dropped"),
                    "first_ts", "last_ts", "provinces"))


def ad_click_cap_replay(spark: SparkSession, base_dir: str, max_count: int = 100) -> DataFrame:
    """Warnings when the whole log is one cap period (a replay within one day)."""
    clicks = _clicks(spark, base_dir, ["user_id", "ad_id"])
    return (over_cap(clicks, ["user_id", "ad_id"], max_count)
            .select("user_id", "ad_id", F.lit(WARNING_TEXT).alias("msg")))


def province_variant_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored province spellings that collapse to one name, with their clicks."""
    clicks = _clicks(spark, base_dir, ["province"]).where(F.col("province").isNotNull())
    spellings = clicks.groupBy("province").agg(F.count(F.lit(1)).alias("clicks"))
    named = spellings.withColumn("canonical", canonical_name("province"))
    variants = named.groupBy("canonical").agg(F.count(F.lit(1)).alias("variants"))
    return named.join(variants, "canonical").select("province", "canonical", "clicks", "variants")


def province_click_quality_hourly(spark: SparkSession, base_dir: str,
                                  max_count: int = 100) -> DataFrame:
    """Per province and hour: all clicks, clicks passed by the cap, clicks removed."""
    clicks = dated_clicks(_clicks(spark, base_dir, ["user_id", "ad_id", "province", "ts", "seq"]))
    hour = tumbling_starts(seconds_to_ms("ts"), HOUR_MS).alias("window_start")
    everything = clicks.groupBy("province", hour).agg(F.count(F.lit(1)).alias("clicks"))
    passed = (passed_events(clicks, CAP_KEYS, ["seq"], max_count)
              .groupBy("province", hour).agg(F.count(F.lit(1)).alias("passed")))
    on = (everything["province"].eqNullSafe(passed["province"])
          & (everything["window_start"] == passed["window_start"]))
    joined = everything.join(passed, on, "left").select(
        everything["province"], everything["window_start"], "clicks",
        F.coalesce(F.col("passed"), F.lit(0)).alias("passed"))
    return joined.withColumn("removed", F.col("clicks") - F.col("passed"))


def top_ads_per_province_daily(spark: SparkSession, base_dir: str, n: int = 3,
                               max_count: int = 100) -> DataFrame:
    """The most clicked ads per province and day, counting passed clicks only."""
    passed = capped_clicks(_clicks(spark, base_dir, ["user_id", "ad_id", "province", "ts", "seq"]),
                           max_count)
    per_ad = (passed.where(F.col("ad_id").isNotNull() & F.col("province").isNotNull())
              .groupBy("province", "day", "ad_id").agg(F.count(F.lit(1)).alias("clicks")))
    ranked = top_n(per_ad, ["province", "day"], [F.col("clicks").desc(), F.col("ad_id").asc()], n)
    return ranked.select("province", "day", F.col("rank").cast("int").alias("rank"),
                         "ad_id", "clicks")


def ad_distinct_clickers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct clicking users per ad and day, before any cap."""
    clicks = dated_clicks(_clicks(spark, base_dir, ["user_id", "ad_id", "ts"]))
    return (clicks.where(F.col("ad_id").isNotNull())
            .groupBy("ad_id", "day").agg(approx_distinct("user_id").alias("users_est")))


def top_clickers_approx(spark: SparkSession, base_dir: str, n: int = 20,
                        capacity: int = 1000) -> DataFrame:
    """Approximate heaviest (user, ad) pairs per day from bounded per-task summaries."""
    clicks = _clicks(spark, base_dir, ["user_id", "ad_id", "ts"]).where(F.col("ts").isNotNull())
    day_no = F.unix_date(day_from_seconds("ts"))
    ranked = approx_top_k(clicks, ["user_id", "ad_id"], n, capacity, est_col="est_clicks",
                          group_col="_day", group=day_no)
    return ranked.select(F.date_from_unix_date(F.col("_day").cast("int")).alias("day"),
                         "rank", "user_id", "ad_id", "est_clicks")


DAY_SECONDS = 86400


def click_behaviour_features(clicks: DataFrame) -> DataFrame:
    """Per user: click rate, gaps, ad spread and province spread.

    Built from two pre-aggregations, so a spamming user costs one partial
    aggregate per task, never a sort of their clicks:

    * per user, ad and day: clicks and the first and last click time; the
      mean gap between a user's repeat clicks on one ad in one day is the
      summed spans over the summed gaps (no ordering needed);
    * per user and province: distinct places, compared in canonical form.

    Columns: ``user_id, clicks, active_days, clicks_per_day, peak_ad_day,
    mean_gap_s, busiest_gap_s, ads, ad_spread, provinces``; ``busiest_gap_s``
    is the mean gap on the user's busiest ad and day.  A user with no repeat
    click gets gaps of one day.  A null ad id counts as one ad of its own.
    """
    dated = dated_clicks(clicks).where(plausible_seconds("ts"))
    per_ad_day = (dated.groupBy("user_id", "ad_id", "day")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("t0"),
                       F.max("ts").alias("t1")))
    per_user = (per_ad_day.groupBy("user_id")
                .agg(F.sum("n").alias("clicks"),
                     F.count_distinct("day").alias("active_days"),
                     F.max("n").alias("peak_ad_day"),
                     F.sum(F.col("t1") - F.col("t0")).alias("_span"),
                     F.sum(F.col("n") - F.lit(1)).alias("_gaps"),
                     F.max_by(F.when(F.col("n") > 1, (F.col("t1") - F.col("t0"))
                                     / (F.col("n") - F.lit(1))), F.col("n")).alias("_busy_gap"),
                     (F.count_distinct("ad_id")
                      + F.max(F.col("ad_id").isNull().cast("int"))).alias("ads")))
    places = (dated.groupBy("user_id", "province").agg(F.lit(1).alias("_one"))
              .withColumn("_place", canonical_name("province"))
              .groupBy("user_id").agg(F.count_distinct("_place").alias("provinces")))
    return (per_user.join(places, "user_id", "left")
            .select("user_id", "clicks", "active_days",
                    (F.col("clicks") / F.col("active_days")).alias("clicks_per_day"),
                    "peak_ad_day",
                    F.when(F.col("_gaps") > 0, F.col("_span") / F.col("_gaps"))
                    .otherwise(F.lit(float(DAY_SECONDS))).alias("mean_gap_s"),
                    F.coalesce(F.col("_busy_gap"), F.lit(float(DAY_SECONDS))).alias("busiest_gap_s"),
                    "ads", (F.col("ads") / F.col("clicks")).alias("ad_spread"),
                    F.coalesce(F.col("provinces"), F.lit(0)).cast("long").alias("provinces")))


CLUSTER_FEATURES = ["peak_ad_day", "log_busiest_gap", "ad_spread"]

# A cluster is bot-like if the logarithm of its centre's peak reaches this share
# of the largest one.
BOT_PEAK_SHARE = 0.6


def click_spam_clusters(features: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster users by click behaviour and mark the bot-like clusters.

    k-means over the standardised peak of clicks on one ad in one day, the
    log gap on that day and the ad spread.  Bots are few and differ among
    themselves, so several clusters are made and those whose centres have
    the highest peaks are labelled ``is_bot``.  Output adds ``cluster``,
    ``is_bot`` and ``distance`` (to the own centre, in standard units).
    """
    prepared = features.select("*", F.log1p("busiest_gap_s").alias("log_busiest_gap"))
    clustered, centres = kmeans_clusters(prepared, CLUSTER_FEATURES, k, seed)
    peaks = [math.log1p(max(0.0, centre[0])) for centre in centres]
    bots = [i for i, peak in enumerate(peaks) if peak >= BOT_PEAK_SHARE * max(peaks)]
    return clustered.withColumn("is_bot", F.col("cluster").isin(bots)).drop("log_busiest_gap")


def click_spam_user_clusters(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Users clustered by click behaviour, bots separated from people."""
    clicks = _clicks(spark, base_dir, ["user_id", "ad_id", "province", "ts"])
    out = click_spam_clusters(click_behaviour_features(clicks), k)
    return out.select("user_id", "clicks", "active_days", "clicks_per_day", "peak_ad_day",
                      "mean_gap_s", "busiest_gap_s", "ads", "ad_spread", "provinces",
                      F.col("cluster").cast("int").alias("cluster"), "is_bot", "distance")


# ---------------------------------------------------------------- reference SQL

_DAY = "(TIMESTAMP '1970-01-01' + to_seconds(ts))::DATE"

AD_CLICKS_CAPPED_SQL = f"""
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, {_DAY} ORDER BY seq) AS no
  FROM ad_clicks WHERE ts IS NOT NULL)
SELECT user_id, ad_id, province, city, ts, seq FROM n WHERE no <= 100
"""

AD_CLICK_STATUS_SQL = f"""
WITH n AS (
  SELECT user_id, ad_id, {_DAY} AS day,
         row_number() OVER (PARTITION BY user_id, ad_id, {_DAY} ORDER BY seq) AS no, seq, ts
  FROM ad_clicks WHERE ts IS NOT NULL)
SELECT user_id, ad_id, day, no::INT AS click_no, seq, ts,
       CASE WHEN no <= 100 THEN 'pass' WHEN no = 101 THEN 'warn' ELSE 'drop' END AS status
FROM n
"""

AD_CLICK_BLACKLIST_WARNINGS_SQL = f"""
SELECT user_id, ad_id, 'Click ad over 100 times today.' AS msg
FROM ad_clicks WHERE ts IS NOT NULL
GROUP BY user_id, ad_id, {_DAY} HAVING count(*) > 100
"""

AD_CLICK_CAP_REPLAY_SQL = """
SELECT user_id, ad_id, 'Click ad over 100 times today.' AS msg
FROM ad_clicks GROUP BY user_id, ad_id HAVING count(*) > 100
"""

AD_CLICK_PROVINCE_COUNTS_SQL = f"""
WITH p AS ({AD_CLICKS_CAPPED_SQL}),
e AS (
  SELECT province, (ts * 1000 - (((ts * 1000) % 5000) + 5000) % 5000) + 5000 * k AS window_end
  FROM p, range(1, 721) AS r(k))
SELECT strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S') || '.0' AS window_end,
       province, count(*)::BIGINT AS count
FROM e GROUP BY e.window_end, province
"""

AD_HOURLY_CLICKS_SQL = f"""
WITH p AS ({AD_CLICKS_CAPPED_SQL})
SELECT ad_id, ts * 1000 - (((ts * 1000) % 3600000) + 3600000) % 3600000 AS window_start,
       count(*)::BIGINT AS clicks, count(DISTINCT user_id)::BIGINT AS users
FROM p GROUP BY 1, 2
"""

CLICK_SPAM_DAILY_SUMMARY_SQL = f"""
SELECT user_id, ad_id, {_DAY} AS day, count(*)::BIGINT AS clicks,
       (count(*) - 100)::BIGINT AS dropped, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT province)::BIGINT AS provinces
FROM ad_clicks WHERE ts IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 100
"""

PROVINCE_CLICK_QUALITY_HOURLY_SQL = f"""
WITH n AS (
  SELECT province, ts * 1000 - (((ts * 1000) % 3600000) + 3600000) % 3600000 AS window_start,
         row_number() OVER (PARTITION BY user_id, ad_id, {_DAY} ORDER BY seq) AS no
  FROM ad_clicks WHERE ts IS NOT NULL)
SELECT province, window_start, count(*)::BIGINT AS clicks,
       count(*) FILTER (WHERE no <= 100)::BIGINT AS passed,
       count(*) FILTER (WHERE no > 100)::BIGINT AS removed
FROM n GROUP BY 1, 2
"""

TOP_ADS_PER_PROVINCE_DAILY_SQL = f"""
WITH p AS ({AD_CLICKS_CAPPED_SQL}),
c AS (
  SELECT province, {_DAY} AS day, ad_id, count(*)::BIGINT AS clicks FROM p
  WHERE ad_id IS NOT NULL AND province IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY province, day ORDER BY clicks DESC, ad_id) AS rank
      FROM c)
SELECT province, day, rank::INT AS rank, ad_id, clicks FROM r WHERE rank <= 3
"""
