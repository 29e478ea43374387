"""Who comes back, which channels bring installs, and who is likely to buy."""

from __future__ import annotations

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import HOUR_MS, day_from_seconds, plausible_ms, plausible_seconds
from eventlens.operators.markov import removal_effects
from eventlens.operators.ordering import ordered_lags, ordered_prefix_sum, split_hot_keys
from eventlens.session import materialize
from eventlens.sources.tables import read_table

#: So many of the latest dates serve as examples of who buys the next day.
EXAMPLE_DAYS = 7


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """By day of first visit, how many users came back so many days later.

    A user's rows shrink to a set of days before they are shuffled.
    """
    actions = read_table(spark, base_dir, "user_behavior", ["user_id", "ts"]).where(plausible_seconds("ts"))
    users = actions.groupBy("user_id").agg(F.collect_set(day_from_seconds("ts")).alias("days"))
    later = (users.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
             .groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
             .agg(F.count(F.lit(1)).alias("returned")))
    first = F.max(F.when(F.col("days_later") == 0, F.col("returned"))).over(Window.partitionBy("first_day"))
    return later.select("first_day", "days_later", first.alias("users"), "returned")


def channel_install_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """App installs shared among the channels that users met before, by what each one's loss would cost.

    A user's path holds the channels of all events up to the first install.  The paths'
    moves from channel to channel are counted in Spark; the model sees only those counts.
    """
    events = (read_table(spark, base_dir, "market_events").where(plausible_ms("ts")).dropDuplicates(["seq"])
              .select("user_id", "channel", "ts", "seq", F.when(F.col("behavior") == "install", 1).otherwise(0).alias("install")))
    split = split_hot_keys(events, ["user_id"], "ts", range_width=HOUR_MS)
    hot = split is not None
    order = ["ts", "seq"]
    steps = ordered_lags(split if hot else events, ["user_id"], order, ["seq", "channel"], split=hot,
                         names=lambda j, c: f"before_{c}")
    steps = ordered_prefix_sum(steps, ["user_id"], order, F.col("install"), "installed", split=hot)
    moves = (steps.where(F.col("installed") == 0)
             .groupBy(F.col("before_seq").isNull().alias("starts"), F.col("before_channel").alias("origin"), "channel")
             .agg(F.count(F.lit(1)).alias("moves"), F.sum("install").alias("reached")))
    effects = removal_effects(moves, "channel")
    everywhere = Window.partitionBy()  # a row for each channel
    return effects.select("channel", "removal_effect",
                          (F.col("reached") * F.col("removal_effect") / F.sum("removal_effect").over(everywhere)).alias("installs"))


HABITS = ("buys", "carts", "views", "actions", "active", "idle")


def _habits(days: DataFrame, dates: list, first) -> DataFrame:
    """What each user did before each of the `dates`, per day since the log's `first` one.

    `days` holds a row per user and day, so a date costs at most one row per user and day.
    """
    date = F.explode(F.array(*[F.lit(d) for d in dates])).alias("date")
    known = F.date_diff("date", F.lit(first))
    sums = (days.select("*", date).where(F.col("day") < F.col("date")).groupBy("user_id", "date")
            .agg(*[F.sum(c).alias(c) for c in HABITS[:4]], F.count(F.lit(1)).alias("active"), F.max("day").alias("last")))
    return sums.select("user_id", "date", *[F.log1p(F.col(c) / known).alias(c) for c in HABITS[:5]],
                       F.log(F.date_diff("date", "last")).alias("idle"))


def purchase_likelihood(spark: SparkSession, base_dir: str, examples: int = EXAMPLE_DAYS) -> DataFrame:
    """How likely each user is to buy something on the day after the log's last full one.

    A logistic regression learns from the latest `examples` dates who bought on a date, given
    what they had done before it.  Dates with less than a tenth of the usual actions, as
    stray times make them, don't count as the last one.  With a single date there is nothing
    to learn from, and every user gets that date's share of buyers.
    """
    actions = (read_table(spark, base_dir, "user_behavior", ["user_id", "behavior", "ts", "seq"])
               .where(plausible_seconds("ts")).dropDuplicates(["seq"]))
    did = {"buys": "buy", "carts": "cart", "views": "pv"}
    days = materialize(actions.groupBy("user_id", day_from_seconds("ts").alias("day"))
                       .agg(*[F.count_if(F.col("behavior") == b).alias(c) for c, b in did.items()],
                            F.count(F.lit(1)).alias("actions")), "user-days")
    dates = days.groupBy("day").agg(F.sum("actions").alias("n"))
    mean = dates.agg(F.mean("n")).first()[0]
    first, last = dates.where(F.col("n") * 10 >= F.lit(mean)).agg(F.min("day"), F.max("day")).first()
    if last is None:
        return spark.createDataFrame([], "user_id long, day date, likelihood double")
    day = (pd.Timestamp(last) + pd.Timedelta(days=1)).date()
    past = [(pd.Timestamp(day) - pd.Timedelta(days=i)).date() for i in range(1, examples + 1)]
    past = [d for d in past if d > first]
    days = days.where(F.col("day") < F.lit(day))
    buyers = days.where(F.col("buys") > 0).select("user_id", F.col("day").alias("date"), F.lit(1.0).alias("bought"))
    if past:
        known = (_habits(days, past, first).join(buyers, ["user_id", "date"], "left").fillna(0.0, ["bought"]))
        known = materialize(known, "buying-examples")
        rate = known.agg(F.mean("bought")).first()[0]
    else:
        rate = days.groupBy("user_id").agg(F.max(F.when(F.col("buys") > 0, 1.0).otherwise(0.0)).alias("b")).agg(F.mean("b")).first()[0]
    now = _habits(days, [day], first)
    if not past or rate in (None, 0.0, 1.0):
        return now.select("user_id", F.col("date").alias("day"), F.lit(float(rate or 0.0)).alias("likelihood"))
    vector = VectorAssembler(inputCols=list(HABITS), outputCol="habits")
    model = LogisticRegression(featuresCol="habits", labelCol="bought", regParam=1e-3).fit(vector.transform(known))
    return model.transform(vector.transform(now)).select(
        "user_id", F.col("date").alias("day"), vector_to_array("probability")[1].alias("likelihood"))


# ---------------------------------------------------------------- reference SQL

VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, (TIMESTAMP '1970-01-01' + to_seconds(ts))::DATE AS day FROM user_behavior
           WHERE ts >= 946684800 AND ts < 4102444800),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY 1),
n AS (SELECT first_day, count(*) AS users FROM f GROUP BY 1)
SELECT first_day, (day - first_day)::INT AS days_later, any_value(users) AS users, count(*) AS returned
FROM d JOIN f USING (user_id) JOIN n USING (first_day) GROUP BY 1, 2
"""
