"""Streaming jobs run over a replay of the stored tables. Rerun with the same `output_dir`, they resume."""

from pyspark.sql import DataFrame, SparkSession

from shopperlens.plans.common import Calendar, resolve_output_folder
from shopperlens.sources.tables import Tables
from shopperlens.streaming.baskets import BasketAggregator
from shopperlens.streaming.campaigns import ResponseTracker
from shopperlens.streaming.lapse_alerts import LapseAlerts
from shopperlens.streaming.redemption_trips import RedemptionMatcher
from shopperlens.streaming.replay import ReplaySource, replay
from shopperlens.streaming.segments import SegmentRefresh
from shopperlens.streaming.weekly_revenue import WeeklyRevenue


def stream_segment_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the published segments as basket lines stream in."""
    job = SegmentRefresh(
        spark,
        resolve_output_folder(spark, output_dir),
        Calendar.of(spark).reference_day,
    )
    return replay(job, [ReplaySource(Tables(spark, data_dir).purchases("load_day"))])


def stream_weekly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate weekly revenue per store, reporting late-arriving lines separately."""
    return replay(
        WeeklyRevenue(spark, resolve_output_folder(spark, output_dir)),
        [ReplaySource(Tables(spark, data_dir).lines)],
    )


def stream_basket_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate streamed lines into basket totals, excluding re-sent duplicates."""
    return replay(
        BasketAggregator(spark, resolve_output_folder(spark, output_dir)),
        [ReplaySource(Tables(spark, data_dir).lines)],
    )


def stream_campaign_response(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track which targeted households have responded, with their first response day and spend."""
    tables = Tables(spark, data_dir)
    job = ResponseTracker(
        spark,
        resolve_output_folder(spark, output_dir),
        tables.targets,
        tables.campaigns,
    )
    return replay(job, [ReplaySource(tables.purchases("load_day"))])


def stream_redemption_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match streamed redemptions to the streamed trips in which a coupon was used."""
    tables = Tables(spark, data_dir)
    lines = tables.read(
        "basket_lines", ["household_key", "basket_id", "day", "coupon_disc", "load_day"]
    )
    job = RedemptionMatcher(spark, resolve_output_folder(spark, output_dir))
    return replay(
        job, [ReplaySource(lines), ReplaySource(tables.redemptions, arrival="day")]
    )


def stream_lapse_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a household has been inactive for sixty days, and record its next visit."""
    lines = Tables(spark, data_dir).read(
        "basket_lines", ["household_key", "day", "load_day"]
    )
    return replay(
        LapseAlerts(spark, resolve_output_folder(spark, output_dir)),
        [ReplaySource(lines)],
    )
