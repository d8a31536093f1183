"""Coupon redemption analysis. Redeeming is deliberate, so it is a stronger signal than shopping during a campaign."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopperlens.analyses.demographics import income_bands
from shopperlens.functions.money import line_sum, total
from shopperlens.functions.numeric import (
    correlation,
    or_zero,
    ratio,
    report_row_number,
    report_share,
    report_total,
    round_half_even,
)


def with_redemptions(households: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Add each household's `redemption_count` (rows with a non-null `coupon_upc`) and `redeemed` flag (1 or 0)."""
    counts = redemptions.groupBy("household_key").agg(
        F.expr("count(coupon_upc) AS redemption_count")
    )
    joined = households.join(counts, "household_key", "left").fillna(
        {"redemption_count": 0}
    )
    return joined.selectExpr("*", "int(redemption_count > 0) AS redeemed")


def redemption_by_segment(segments: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Compute the redemption rate (3 decimals) and mean count (2 decimals) over all households in each segment."""
    return (
        with_redemptions(segments, redemptions)
        .groupBy("segment")
        .agg(
            F.expr("count(*) AS households"),
            F.expr("sum(redeemed) AS redeemers"),
            F.expr("sum(redemption_count) AS redemptions"),
        )
        .select(
            "segment",
            "households",
            round_half_even(ratio("redeemers", "households"), 3).alias(
                "redemption_rate"
            ),
            round_half_even(ratio("redemptions", "households"), 2).alias(
                "avg_redemptions"
            ),
            ratio(report_total("redeemers"), report_total("households")).alias(
                "overall_rate"
            ),
        )
        .select(
            "*",
            report_row_number("redemption_rate", "segment").alias("rate_order"),
            report_row_number("avg_redemptions", "segment").alias("avg_order"),
        )
        .orderBy("rate_order")
    )


def redemption_concentration(
    segments: DataFrame, redemptions: DataFrame, focus: str = "Champions"
) -> DataFrame:
    """Compare the `focus` segment's share of redemptions (by count, not value) with its share of households."""
    households = with_redemptions(segments, redemptions).withColumn(
        "in_focus", F.col("segment") == focus
    )
    focus_redemptions = F.expr("sum(IF(in_focus, redemption_count, 0))")
    return households.agg(
        or_zero(focus_redemptions).alias("focus_redemptions"),
        or_zero(F.sum("redemption_count") - focus_redemptions).alias(
            "other_redemptions"
        ),
        ratio(focus_redemptions, F.sum("redemption_count")).alias("redemption_share"),
        F.expr("avg(int(in_focus)) AS household_share"),
    )


def redemption_correlations(
    metrics: DataFrame, redemptions: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Return a single row with the correlations of household redemption count with frequency and income band."""
    households = with_redemptions(metrics, redemptions).join(
        income_bands(demographics), "household_key", "left"
    )
    return households.agg(
        F.expr("count(*) AS households"),
        correlation("redemption_count", "frequency").alias("corr_frequency"),
        F.expr("count(income_band) AS income_households"),
        correlation("redemption_count", "income_band").alias("corr_income"),
    )


def coupon_value() -> Column:
    """Sum coupon and coupon-match discounts over lines, negating them because they are stored as negative amounts."""
    return (
        -or_zero(line_sum("coupon_disc")) - or_zero(line_sum("coupon_match_disc"))
    ).alias("coupon_value")


def coupon_value_share(segments: DataFrame) -> DataFrame:
    """Compute each segment's coupon value and share. `segments` must include `coupon_value` as an extra aggregate."""
    by_segment = segments.groupBy("segment").agg(
        total("coupon_value").alias("coupon_value")
    )
    return by_segment.withColumn("share", report_share("coupon_value"))
