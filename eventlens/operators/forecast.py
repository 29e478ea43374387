"""Next-step forecasts of event counts from their own history.

Counts per key and time step are turned into one dense series per key (an
array with a zero for every empty step between the first and last step of
the whole table), so its length follows the time span, never the number of
events.  Lag and trailing-mean features come from array indexing inside the
JVM, with no sort of events and no join against a key-by-time grid.  One
least-squares model pooled over all keys predicts the count one step after
each feature row; `backtest` scores it on held-out final steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.models import fit_linear


def step_counts(events: DataFrame, keys: Sequence[str], time: Column, step: int) -> DataFrame:
    """Events per key and step start (``t``); partial counts are built map-side."""
    t = (time - F.pmod(time, F.lit(step).cast("long"))).alias("t")
    return events.groupBy(*keys, t).agg(F.count(F.lit(1)).alias("y"))


def series_features(counts: DataFrame, keys: Sequence[str], step: int,
                    lags: Sequence[int], window: int) -> DataFrame:
    """One row per key and step: ``t``, ``y``, ``lag_<j>``, ``mean_<window>``, ``target``.

    `counts` holds ``(keys, t, y)``.  ``lag_j`` is the count j steps before
    ``t`` (null before the series starts); ``mean_<window>`` averages the last
    `window` steps up to ``t`` (fewer at the start); ``target`` is the count
    one step after ``t`` (null on the last step, the one to forecast).  The
    first and last step are those of the whole table, so every key's series
    ends on the same step.  Steps with less than a hundredth of the usual number
    of events, as stray times make them, are neither first nor last.
    """
    steps = counts.groupBy("t").agg(F.sum("y").alias("n"))
    usual = steps.agg(F.percentile_approx("n", 0.5)).first()[0] or 0
    lo, hi = steps.where(F.col("n") * 100 >= usual).agg(F.min("t"), F.max("t")).first()
    if lo is None:
        lo = hi = 0
    n = (hi - lo) // step + 1
    per_key = counts.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("t", "y"))).alias("_m"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                        lambda i: F.coalesce(F.col("_m")[F.lit(lo) + i * F.lit(step)],
                                             F.lit(0).cast("long")))
    s = F.col("_s")

    def at(i: Column) -> Column:
        return F.when((i >= 0) & (i < F.lit(n)), F.get(s, i))

    def row(i: Column) -> Column:
        start = F.greatest(i - F.lit(window - 1), F.lit(0))
        part = F.slice(s, start + 1, i - start + 1)
        mean = F.aggregate(part, F.lit(0.0), lambda acc, v: acc + v) / F.size(part)
        return F.struct(
            (F.lit(lo) + i * F.lit(step)).alias("t"), at(i).alias("y"),
            *[at(i - F.lit(j)).alias(f"lag_{j}") for j in lags],
            mean.alias(f"mean_{window}"), at(i + F.lit(1)).alias("target"))

    return (per_key.select(*keys, dense.alias("_s"))
            .select(*keys, F.inline(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), row))))


def feature_columns(lags: Sequence[int], window: int) -> list[str]:
    return ["y", *[f"lag_{j}" for j in lags], f"mean_{window}"]


def _complete(rows: DataFrame, cols: Sequence[str]) -> Column:
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull()
    return ok


def fit_and_forecast(features: DataFrame, lags: Sequence[int], window: int,
                     fit_until: int | None = None,
                     log_scale: bool = False) -> tuple[DataFrame, list[float], float]:
    """Fit on rows whose target is known (and, if given, whose ``t`` is before
    `fit_until`), then add ``forecast`` (clipped at zero) to every row.
    Missing lags count as zero when forecasting.  With `log_scale` the
    model is fitted on ``log(1 + count)`` of features and target, so keys of
    very different volume weigh alike and the forecast follows the typical
    rather than the mean level.

    Returns the rows with forecasts, the coefficients and the intercept.
    """
    cols = feature_columns(lags, window)
    scale = F.log1p if log_scale else (lambda c: c.cast("double"))
    data = features.persist(StorageLevel.MEMORY_AND_DISK)
    train = data.where(F.col("target").isNotNull() & _complete(data, cols))
    if fit_until is not None:
        train = train.where(F.col("t") < F.lit(fit_until))
    train = train.select(*[scale(F.col(c)).alias(c) for c in cols],
                         scale(F.col("target")).alias("target"))
    if train.limit(1).count():
        coef, intercept = fit_linear(train, cols, "target")
    else:  # history too short for any complete row: carry the trailing mean
        coef, intercept = [0.0] * (len(cols) - 1) + [1.0], 0.0
    pred = F.lit(float(intercept))
    for c, b in zip(cols, coef):
        pred = pred + scale(F.coalesce(F.col(c), F.lit(0))) * F.lit(float(b))
    if log_scale:
        pred = F.expm1(pred)
    return data.withColumn("forecast", F.greatest(pred, F.lit(0.0))), coef, intercept


def backtest(features: DataFrame, lags: Sequence[int], window: int, holdout: int,
             step: int, log_scale: bool = False) -> dict[str, float]:
    """Mean absolute errors on the last `holdout` known targets of every key.

    The model is fitted only on rows whose target lies before the held-out
    steps.  Compares the model with carrying the last count forward
    (``last``) and with the trailing mean (``mean``).
    """
    hi = features.agg(F.max("t")).first()[0]
    first_held = hi - holdout * step          # t whose target is the first held-out step
    scored, _, _ = fit_and_forecast(features, lags, window, fit_until=first_held,
                                    log_scale=log_scale)
    held = scored.where(F.col("target").isNotNull() & (F.col("t") >= F.lit(first_held)))
    m = held.agg(F.avg(F.abs(F.col("forecast") - F.col("target"))).alias("model"),
                 F.avg(F.abs(F.col("y") - F.col("target"))).alias("last"),
                 F.avg(F.abs(F.col(f"mean_{window}") - F.col("target"))).alias("mean"),
                 F.count(F.lit(1)).alias("rows")).first()
    return {"model": float(m["model"]), "last": float(m["last"]), "mean": float(m["mean"]),
            "rows": int(m["rows"])}
