"""Household visit cadence, retention and segment migration."""

from pyspark.sql import DataFrame, SparkSession

from shopperlens.analyses import lifecycle, migration
from shopperlens.plans.common import Calendar, current_segments
from shopperlens.sources.tables import Tables


def visit_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the typical gap between visits with the mean campaign duration."""
    tables = Tables(spark, data_dir)
    return lifecycle.visit_cadence(tables.purchases(), tables.campaigns)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each first-purchase cohort over four-week periods."""
    return lifecycle.cohort_retention(Tables(spark, data_dir).purchases())


def rolling_active_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active households and revenue per segment and day over a trailing four-week window."""
    tables = Tables(spark, data_dir)
    return lifecycle.rolling_activity(
        tables.purchases(), current_segments(tables), 1, Calendar.of(spark).last_day
    )


def overdue_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each regular household's days since its last visit with its median gap between visits."""
    tables = Tables(spark, data_dir)
    return lifecycle.overdue_households(tables.purchases(), current_segments(tables))


def return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of days until a household's next visit, to help choose a churn threshold."""
    return lifecycle.absence_survival_curve(
        Tables(spark, data_dir).purchases(), Calendar.of(spark).last_day
    )


def winback_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the At Risk and Lost households never targeted by a campaign, with their top category to offer."""
    tables = Tables(spark, data_dir)
    return lifecycle.winback_audience(
        tables.purchases("product_id"),
        tables.targets,
        tables.products,
        current_segments(tables),
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report household counts and revenue for each segment transition over the last quarter."""
    return migration.segment_migration(
        Tables(spark, data_dir).purchases(), Calendar.of(spark).quarters_ago(1)
    )


def segment_mix_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast segment sizes for the next eight quarters, assuming last quarter's transition rates hold."""
    return migration.segment_mix_forecast(segment_migration(spark, data_dir))
