"""Unsupervised scoring and simple forecasting on feature tables.

All fitting runs in Spark: clustering with Spark ML's k-means over
standardised features, Gaussian scores from one aggregation of means and
deviations, and least-squares regressions with Spark ML's linear regression.
The feature tables hold one row per entity (user, account-hour, series-step),
never the raw events, so models fit on pre-aggregated data whose size
follows the number of entities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kmeans_clusters(features: DataFrame, cols: Sequence[str], k: int, seed: int = 7,
                    max_iter: int = 40, cluster_col: str = "cluster",
                    distance_col: str = "distance") -> tuple[DataFrame, list[list[float]]]:
    """Cluster rows by standardised `cols` with k-means (k-means|| start).

    Returns the rows with `cluster_col` and `distance_col` (Euclidean, in
    standard units) added, and the centres in the original units of `cols`.
    Features are persisted while k-means iterates over them.
    """
    assembler = VectorAssembler(inputCols=list(cols), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="_x", predictionCol=cluster_col, k=k, seed=seed,
                    maxIter=max_iter, initMode="k-means||")
    data = features.persist(StorageLevel.MEMORY_AND_DISK)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(data)
    scaler_model, kmeans_model = model.stages[1], model.stages[2]
    mean, std = scaler_model.mean.toArray(), scaler_model.std.toArray()
    centres_z = [c.tolist() for c in kmeans_model.clusterCenters()]
    centres = [[m + z * (s if s > 0 else 1.0) for z, m, s in zip(c, mean, std)]
               for c in centres_z]
    out = model.transform(data)
    x = vector_to_array("_x")
    centre = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres_z])[
        F.col(cluster_col)]
    dist = F.sqrt(F.aggregate(
        F.zip_with(x, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v))
    out = out.withColumn(distance_col, dist).drop("_raw", "_x")
    return out, centres


def gaussian_scores(features: DataFrame, cols: Sequence[str], score_col: str = "score",
                    upper_only: bool = True) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """Score rows by how far `cols` lie above the population, in deviations.

    Fits one mean and standard deviation per column over all rows (a single
    aggregation), then adds ``z_<col>`` per column and `score_col`, the root
    of the summed squares of the z values (only positive ones when
    `upper_only`, so unusually *much* activity scores, not unusually little).
    Returns the scored rows and the fitted (mean, deviation) per column.
    """
    stats = features.agg(*[F.mean(c).alias(f"m_{c}") for c in cols],
                         *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    fitted = {c: (float(stats[f"m_{c}"] or 0.0), float(stats[f"s_{c}"] or 0.0)) for c in cols}
    zs = []
    for c in cols:
        m, s = fitted[c]
        z = (F.col(c) - F.lit(m)) / F.lit(s if s > 0 else 1.0)
        zs.append(z.alias(f"z_{c}"))
    scored = features.select("*", *zs)
    parts = [F.greatest(F.col(f"z_{c}"), F.lit(0.0)) if upper_only else F.col(f"z_{c}")
             for c in cols]
    total = parts[0] * parts[0]
    for p in parts[1:]:
        total = total + p * p
    return scored.withColumn(score_col, F.sqrt(total)), fitted


def fit_linear(train: DataFrame, cols: Sequence[str], label: str,
               reg: float = 0.0) -> tuple[list[float], float]:
    """Least-squares coefficients and intercept of `label` on `cols`.

    Uses Spark ML's normal-equation solver: one distributed pass builds the
    small Gram matrix, so the fit cost follows the rows, not their keys.
    """
    assembler = VectorAssembler(inputCols=list(cols), outputCol="_x", handleInvalid="skip")
    lr = LinearRegression(featuresCol="_x", labelCol=label, solver="normal", regParam=reg,
                          elasticNetParam=0.0, standardization=False)
    model = lr.fit(assembler.transform(train.where(F.col(label).isNotNull())))
    return [float(v) for v in model.coefficients.toArray()], float(model.intercept)

