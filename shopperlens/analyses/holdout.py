"""Randomised holdout analysis: incremental spend of mailed households relative to the control group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.analyses.activity import visits
from shopperlens.analyses.campaign_effects import with_baseline
from shopperlens.analyses.campaigns import MAILING_KEYS
from shopperlens.functions.money import total_if
from shopperlens.operators.joins import lookup_join

# Minimum detectable effect in standard errors, for a two-sided test with 80% power at the 5% significance level.
_MDE_MULTIPLIER = 2.8


def holdout_readout(
    lines: DataFrame, assignments: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Estimate each campaign's `effect` on in-window spend per household, and its standard error.

    `assignments` is the output of `assign_control_group`. Spend is first regression-adjusted for baseline spend
    (CUPED, Deng, Xu, Kohavi and Walker 2013), which removes most of the between-household variance. For past
    campaigns, where the controls were also mailed (an A/A test), the effect should be near 0, and
    `detectable_effect` gives the minimum detectable effect.
    """
    daily_spend = visits(lines).selectExpr("household_key AS visitor", "day", "revenue")
    join_condition = F.expr(
        "visitor = household_key AND day >= baseline_day AND day <= end_day"
    )
    households = (
        lookup_join(
            assignments.select(*MAILING_KEYS, "is_control"),
            with_baseline(campaigns),
            ["campaign"],
        )
        .join(daily_spend, join_condition, "left")
        .groupBy(*MAILING_KEYS, "is_control")
        .agg(
            total_if("day < start_day", "revenue").cast("double").alias("earlier"),
            total_if("day >= start_day", "revenue").cast("double").alias("spend"),
        )
    )
    (mailed_mean, mailed_variance), (control_mean, control_variance) = map(
        _adjusted_mean_exprs, ["NOT is_control", "is_control"]
    )
    return (
        households.groupBy("campaign")
        .agg(
            F.expr("count_if(NOT is_control) AS mailed"),
            F.expr("count_if(is_control) AS controls"),
            F.expr(f"{mailed_mean} - {control_mean} AS effect"),
            F.expr(
                f"sqrt(abs({mailed_variance} + {control_variance})) AS standard_error"
            ),
        )
        .selectExpr("*", f"{_MDE_MULTIPLIER} * standard_error AS detectable_effect")
    )


def _adjusted_mean_exprs(group: str) -> tuple[str, str]:
    """Build single-pass SQL aggregates for a group's mean adjusted spend and the variance of that mean."""
    group_filter = f"FILTER (WHERE {group})"
    slope = "coalesce(regr_slope(spend, earlier), 0)"
    variance = (
        f"var_samp(spend) {group_filter} - 2 * {slope} * covar_samp(spend, earlier) {group_filter}"
        f" + pow({slope}, 2) * var_samp(earlier) {group_filter}"
    )
    return (
        f"(avg(spend) {group_filter} - {slope} * avg(earlier) {group_filter})",
        f"try_divide({variance}, count(*) {group_filter})",
    )
