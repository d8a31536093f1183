"""Incremental campaign response relative to baseline shopping.

A campaign's baseline is the period of equal length immediately before it. Mailing lists are not randomised, so
these comparisons are only directional; `assign_control_group` samples the holdout for a controlled experiment.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.analyses.activity import visits
from shopperlens.analyses.campaigns import MAILING_KEYS, mailed_pairs
from shopperlens.analyses.segments import labels
from shopperlens.functions.money import total, total_if
from shopperlens.functions.numeric import ratio
from shopperlens.operators.execution import materialize
from shopperlens.operators.frames import union_by_name
from shopperlens.operators.joins import lookup_join, range_join
from shopperlens.operators.nearest import nearest_match
from shopperlens.operators.ranking import with_position

_MIN_DAY = -(2**31)
_SPEND_CHANGE_EXPR = "IF(day >= start_day, revenue, -revenue)"


def with_baseline(campaigns: DataFrame) -> DataFrame:
    """Return campaigns lasting at least one day, with the start of their baseline period as `baseline_day`."""
    return campaigns.filter("start_day <= end_day").selectExpr(
        "campaign",
        "2L * start_day - end_day - 1 AS baseline_day",
        "start_day",
        "end_day",
    )


def baseline_response(
    lines: DataFrame, targets: DataFrame, campaigns: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute each segment's share of mailings with a visit in the campaign window, and likewise in the baseline."""
    mailings = _mailed_baselines(targets, campaigns)
    visit_days = visits(lines).selectExpr("household_key AS visitor", "day")
    join_condition = F.expr(
        "visitor = household_key AND day >= baseline_day AND day <= end_day"
    )
    flags = (
        mailings.join(labels(segments), "household_key")
        .join(visit_days, join_condition, "left")
        .groupBy(*MAILING_KEYS, "segment")
        .agg(
            F.expr("count_if(day >= start_day) > 0 AS during"),
            F.expr("count_if(day < start_day) > 0 AS before"),
        )
    )
    return flags.groupBy("segment").agg(
        F.expr("count(*) AS pairs"),
        F.expr("avg(int(during)) AS response_rate"),
        F.expr("avg(int(before)) AS baseline_rate"),
        F.expr("count_if(during AND NOT before) AS gained"),
        F.expr("count_if(before AND NOT during) AS dropped"),
    )


def baseline_and_window_spend(
    lines: DataFrame, targets: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return `baseline_spend`, `window_spend` and `mailed` per campaign and household with positive baseline spend."""
    daily_spend = visits(lines.filter("sales_value > 0")).select(
        "household_key", "day", "revenue"
    )
    return (
        lookup_join(daily_spend, _campaign_days(lines, campaigns), ["day"])
        .groupBy("campaign", "household_key")
        .agg(
            total_if("day < start_day", "revenue").alias("baseline_spend"),
            total_if("day >= start_day", "revenue").alias("window_spend"),
        )
        .filter("baseline_spend > 0")
        .join(
            mailed_pairs(targets).withColumn("mailed", F.lit(True)),
            MAILING_KEYS,
            "left",
        )
        .fillna({"mailed": False})
    )


def spend_lift(lines: DataFrame, targets: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compare the mean baseline-to-window spend change of mailed and unmailed households per campaign.

    Only households that shopped before the campaign are included. To avoid enumerating unmailed households per
    campaign, their totals are derived by subtracting the mailed totals from the overall daily aggregates.
    """
    first_day_expr = "min(day) OVER (PARTITION BY household_key) AS first_day"
    daily_spend = materialize(
        visits(lines).selectExpr("household_key", "day", "revenue", first_day_expr)
    )
    partial_totals = [
        with_baseline(campaigns).select("campaign"),
        _targeted_spend_change(daily_spend, targets, campaigns),
        _overall_spend_change(daily_spend, campaigns),
    ]
    n_targeted = F.sum("targeted")
    n_untargeted = F.expr("sum(households - targeted)")
    return (
        union_by_name(partial_totals)
        .fillna(0)
        .groupBy("campaign")
        .agg(
            n_targeted.alias("targeted"),
            n_untargeted.alias("untargeted"),
            ratio(F.sum("targeted_sum"), n_targeted).alias("targeted_change"),
            ratio(F.expr("sum(overall_sum - targeted_sum)"), n_untargeted).alias(
                "untargeted_change"
            ),
        )
        .selectExpr("*", "targeted_change - untargeted_change AS lift")
    )


def match_controls(
    lines: DataFrame, targets: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Match each mailed household to its nearest unmailed neighbour by baseline spend, breaking ties by key.

    Both must have positive baseline spend. Matching is with replacement, and the control columns are null
    if a campaign has no eligible controls.
    """
    spend = materialize(baseline_and_window_spend(lines, targets, campaigns))
    columns = ("campaign", "household_key", "baseline_spend", "window_spend")
    matched = nearest_match(
        spend.filter("mailed").select(*columns),
        spend.filter("NOT mailed").select(*columns),
        value="baseline_spend",
        key="household_key",
        within=["campaign"],
    )
    return matched.selectExpr(
        *columns,
        "nearest.household_key AS control_key",
        "nearest.baseline_spend AS control_baseline_spend",
        "nearest.window_spend AS control_window_spend",
    )


def assign_control_group(
    targets: DataFrame, segments: DataFrame, one_in_n: int = 10, seed: int = 0
) -> DataFrame:
    """Hold out exactly `stratum_size // one_in_n` households from each (campaign, segment) stratum.

    Households are sampled in seeded hash order, so the assignment is deterministic, does not depend on
    row order, and is independent across campaigns.
    """
    mailings = mailed_pairs(targets).join(labels(segments), "household_key")
    hashed = materialize(
        mailings.selectExpr("*", f"xxhash64({seed}L, campaign, household_key) AS lot")
    )
    return with_position(
        hashed, ["lot", "household_key"], within=["campaign", "segment"]
    ).selectExpr(
        *MAILING_KEYS,
        "segment",
        "population AS stratum_size",
        f"position <= population DIV {one_in_n} AS is_control",
    )


def _mailed_baselines(targets: DataFrame, campaigns: DataFrame) -> DataFrame:
    return lookup_join(mailed_pairs(targets), with_baseline(campaigns), ["campaign"])


def _targeted_spend_change(
    daily_spend: DataFrame, targets: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return the count (`targeted`) and total spend change (`targeted_sum`) of mailed prior shoppers per campaign.

    Each household is counted once, on its first visit.
    """
    return (
        daily_spend.join(_mailed_baselines(targets, campaigns), "household_key")
        .filter(
            "first_day < start_day AND (day = first_day OR day BETWEEN baseline_day AND end_day)"
        )
        .groupBy("campaign")
        .agg(
            F.expr("count_if(day = first_day) AS targeted"),
            total_if("day >= baseline_day", F.expr(_SPEND_CHANGE_EXPR)).alias(
                "targeted_sum"
            ),
        )
    )


def _overall_spend_change(daily_spend: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return per-campaign partial aggregates of all prior shoppers (`households`) and spend change (`overall_sum`)."""
    by_day = materialize(
        daily_spend.groupBy("first_day", "day").agg(
            F.expr("count(*) AS households"), total("revenue").alias("revenue")
        )
    )
    prior_periods = with_baseline(campaigns).selectExpr(
        "*", f"{_MIN_DAY}L AS since", "start_day - 1L AS until"
    )
    shoppers = range_join(
        by_day.filter("day = first_day"), prior_periods, "day", "since", "until"
    )
    spend = lookup_join(by_day, _campaign_days(by_day, campaigns), ["day"]).filter(
        "first_day < start_day"
    )
    return union_by_name(
        [
            shoppers.select("campaign", "households"),
            spend.selectExpr("campaign", f"{_SPEND_CHANGE_EXPR} overall_sum"),
        ]
    )


def _campaign_days(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Map each distinct `day` in `df` to every `campaign` (with `start_day`) whose baseline or window contains it."""
    days = range_join(
        df.select("day").distinct(),
        with_baseline(campaigns),
        "day",
        "baseline_day",
        "end_day",
    )
    return materialize(days.select("day", "campaign", "start_day"))
