"""Reports on a scoring run: score and segment distributions, and pre-publication checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopperlens.analyses.activity import METRICS
from shopperlens.analyses.demographics import HAS_INCOME, with_demographics
from shopperlens.analyses.scoring import SCORES
from shopperlens.analyses.segments import UNCLASSIFIED
from shopperlens.functions.binning import QUINTILES, equal_width_bin
from shopperlens.functions.numeric import (
    ratio,
    report_row_number,
    report_share,
    round_half_even,
)
from shopperlens.operators.execution import materialize
from shopperlens.operators.frames import create_local_dataframe, combine_summaries


def segment_overview(segments: DataFrame) -> DataFrame:
    """Return each segment's size, household share and mean scores (2 decimal places), largest segment first."""
    means = {f"avg_{score[0]}": round_half_even(F.avg(score), 2) for score in SCORES}
    return (
        segments.groupBy("segment")
        .agg(
            F.expr("count(*) AS households"),
            *(mean.alias(name) for name, mean in means.items()),
        )
        .select(
            "segment",
            "households",
            report_share("households").alias("share"),
            *means,
            report_row_number("households", "segment").alias("sort_order"),
        )
        .orderBy("sort_order")
    )


def score_bucket_sizes(scores: DataFrame) -> DataFrame:
    """Count households per score in each RFM dimension. Only ties in spend can make the buckets uneven."""
    counts = (
        F.expr(f"count_if(dimension = '{score}') AS {score[0]}_count")
        for score in SCORES
    )
    return (
        scores.unpivot([], list(SCORES), "dimension", "score")
        .groupBy("score")
        .agg(*counts)
    )


def score_distribution(scores: DataFrame) -> DataFrame:
    """Count households per total RFM score, in ascending score order."""
    return (
        scores.groupBy("rfm_score")
        .agg(F.expr("count(*) AS households"))
        .orderBy("rfm_score")
    )


def segmentation_audit(segments: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return one row of pre-publication checks: null metrics, score range, unclassified and overlay counts."""
    null_count_expr = " + ".join(
        f"count_if({column} IS NULL)" for column in ("household_key", *METRICS)
    )
    score_summary = segments.selectExpr(
        "count(*) AS households",
        f"{null_count_expr} AS null_cells",
        "min(rfm_score) AS min_score",
        "max(rfm_score) AS max_score",
        "avg(rfm_score) AS mean_score",
        f"count_if(segment = '{UNCLASSIFIED}') AS unclassified",
    )
    overlay_summary = with_demographics(segments, demographics).selectExpr(
        "count(*) AS overlay_rows",
        f"count(*) - count_if({HAS_INCOME}) AS without_demographics",
    )
    return combine_summaries(score_summary, overlay_summary)


def binning_diagnostic(metrics: DataFrame, bins: int = QUINTILES) -> DataFrame:
    """Count households per equal-width bin of each metric. Skew concentrates them in one, so scoring uses quantiles."""
    values = (
        materialize(metrics)
        .unpivot([], list(METRICS), "metric", "value")
        .filter("value IS NOT NULL")
    )
    metric_ranges = values.groupBy("metric").agg(
        F.expr("min(value) AS low"), F.expr("max(value) AS high")
    )
    binned = values.join(F.broadcast(metric_ranges), "metric").select(
        "metric",
        equal_width_bin("value", "low", "high", bins).alias("bin"),
        F.lit(1).alias("households"),
    )
    empty_bins = [
        (metric, bin_number, 0)
        for metric in METRICS
        for bin_number in range(1, bins + 1)
    ]
    counts = (
        binned.unionByName(
            create_local_dataframe(
                metrics.sparkSession,
                empty_bins,
                "metric string, bin int, households int",
            )
        )
        .groupBy("metric", "bin")
        .agg(F.expr("sum(households) AS households"))
    )
    return counts.withColumn(
        "share",
        ratio("households", F.sum("households").over(Window.partitionBy("metric"))),
    )
