"""K-means clustering of households, for comparison with the rule-based segments."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.analyses.activity import METRICS
from shopperlens.operators.execution import materialize

# K-means initialisation samples per partition, so partitioning must depend only on the data and not on the session.
_POINTS_PER_PARTITION = 100_000
# Summation order across partitions varies. Rounding to this many digits of a standard deviation removes that noise.
_DIGITS = 6


def with_cluster(metrics: DataFrame, num_clusters: int = 8, seed: int = 0) -> DataFrame:
    """Add a 1-based `cluster` column from k-means on the standardised logarithms of recency, frequency and spend.

    The model is fitted on all distinct points, weighted by household count. `metrics` is read three times, so
    pass a materialized DataFrame such as the segments.
    """
    feature_exprs = _standardised_feature_exprs(metrics)
    points = materialize(
        metrics.groupBy(F.expr(f"array({', '.join(feature_exprs)}) AS point")).count()
    )
    num_partitions = math.ceil(points.count() / _POINTS_PER_PARTITION)
    if not num_partitions:
        return metrics.withColumn("cluster", F.lit(1))
    partitioned = points.repartition(num_partitions, "point").sortWithinPartitions(
        "point"
    )
    # The default block solver fails when initialisation finds fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        weightCol="count",
        maxIter=200,
        tol=1e-6,
        solver="row",
    )
    model = k_means.fit(partitioned.withColumn("features", array_to_vector("point")))
    distances = ", ".join(
        " + ".join(f"pow({x} - {value}D, 2)" for x, value in zip(feature_exprs, centre))
        for centre in sorted(
            centre.round(2 * _DIGITS).tolist() for centre in model.clusterCenters()
        )
    )
    with_distances = metrics.selectExpr("*", f"array({distances}) AS _distances")
    return with_distances.selectExpr(
        *metrics.columns,
        "int(array_position(_distances, array_min(_distances))) AS cluster",
    )


def _standardised_feature_exprs(metrics: DataFrame) -> list[str]:
    """Return SQL for each log metric, scaled to mean 0 and variance 1. Null and negative metrics are treated as 0."""
    log_exprs = [f"log1p(greatest({metric}, 0))" for metric in METRICS]
    moments = metrics.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in log_exprs)
    ).first()
    return [
        _z_score_sql(expr, mean, stddev) if stddev else "0D"
        for expr, (mean, stddev) in zip(log_exprs, moments)
    ]


def _z_score_sql(expr: str, mean: float, stddev: float) -> str:
    decimal_places = _DIGITS - math.floor(math.log10(stddev))
    return f"(({expr} - {round(mean, decimal_places)}D) / {round(stddev, decimal_places)}D)"
