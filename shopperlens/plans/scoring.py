"""RFM metrics, scores and segments, and the reports that validate them."""

from pyspark.sql import DataFrame, SparkSession

from shopperlens.analyses import score_reports, segments
from shopperlens.analyses.activity import METRICS
from shopperlens.analyses.scoring import score_households
from shopperlens.operators.execution import materialize
from shopperlens.operators.quantiles import describe
from shopperlens.plans.common import Calendar, current_metrics, current_segments
from shopperlens.sources.orders import build_purchases_from_orders
from shopperlens.sources.tables import Tables


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value for each household with purchases."""
    return current_metrics(Tables(spark, data_dir))


def rfm_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for the three RFM metrics."""
    return describe(materialize(rfm_metrics(spark, data_dir)), METRICS)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's exact quintile scores and their sum."""
    return score_households(rfm_metrics(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's RFM metrics, scores and segment."""
    return current_segments(Tables(spark, data_dir))


def segment_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's size, share and mean scores, largest segment first."""
    return score_reports.segment_overview(rfm_segments(spark, data_dir))


def segmentation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audit metrics to review before publishing a scoring run."""
    tables = Tables(spark, data_dir)
    return score_reports.segmentation_audit(
        current_segments(tables), tables.demographics
    )


def score_bucket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count households per score in each RFM dimension."""
    return score_reports.score_bucket_sizes(rfm_scores(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count households per total RFM score."""
    return score_reports.score_distribution(rfm_scores(spark, data_dir))


def binning_diagnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how skewed the household counts would be with five equal-width bins."""
    return score_reports.binning_diagnostic(rfm_metrics(spark, data_dir))


def rule_set_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's segment under every analyst-defined rule set."""
    tables = Tables(spark, data_dir)
    return segments.apply_rule_sets(
        current_segments(tables), tables.read("segment_rules")
    )


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment households within each store."""
    lines = Tables(spark, data_dir).purchases("store_id")
    return segments.segment_households(
        lines, Calendar.of(spark).reference_day, within=["store_id"]
    )


def dated_order_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers from orders with calendar dates, as of the day after the latest order."""
    orders, order_lines = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("orders", "lineitem")
    )
    return segments.segment_households(build_purchases_from_orders(orders, order_lines))
