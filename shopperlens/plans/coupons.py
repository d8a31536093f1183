"""Coupon redemption and coupon value queries."""

from pyspark.sql import DataFrame, SparkSession

from shopperlens.analyses import coupons, promotions
from shopperlens.analyses.segments import labels, segment_households
from shopperlens.plans.common import Calendar, current_metrics, current_segments
from shopperlens.sources.tables import Tables


def household_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redemptions for each segmented household."""
    tables = Tables(spark, data_dir)
    return coupons.with_redemptions(
        labels(current_segments(tables)), tables.redemptions
    )


def coupon_redemption_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's redemption rate and average redemptions per household."""
    tables = Tables(spark, data_dir)
    return coupons.redemption_by_segment(current_segments(tables), tables.redemptions)


def redemption_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the Champions' share of redemptions with their share of households."""
    tables = Tables(spark, data_dir)
    return coupons.redemption_concentration(
        current_segments(tables), tables.redemptions
    )


def redemption_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate redemption counts with trip frequency and income band."""
    tables = Tables(spark, data_dir)
    return coupons.redemption_correlations(
        current_metrics(tables), tables.redemptions, tables.demographics
    )


def coupon_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's share of total coupon discount value."""
    return coupons.coupon_value_share(
        _segments_with_coupon_value(Tables(spark, data_dir))
    )


def coupon_loyalty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first purchases with and without a coupon and their repeat rates, per segment and department."""
    tables = Tables(spark, data_dir)
    lines = tables.purchases("product_id", "coupon_disc")
    return promotions.coupon_loyalty(
        lines, tables.products, current_segments(tables), Calendar.of(spark).last_day
    )


def promotion_waste_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's mailing and coupon costs with the incremental spend measured in randomised trials."""
    tables = Tables(spark, data_dir)
    costs = tables.read("campaign_costs")
    trials = tables.read("mailing_trials")
    return promotions.promotion_waste(
        _segments_with_coupon_value(tables), tables.targets, costs, trials
    )


def _segments_with_coupon_value(tables: Tables) -> DataFrame:
    lines = tables.purchases("coupon_disc", "coupon_match_disc")
    return segment_households(
        lines, Calendar.of(tables.spark).reference_day, extra=[coupons.coupon_value()]
    )
