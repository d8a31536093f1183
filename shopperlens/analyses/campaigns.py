"""Campaign reach and response analysis.

A household counts as a responder if it has any line, including a zero-value one, from the campaign's start day
through its end day. This mostly reflects normal shopping frequency: there is no control group, so rates are not
causal. See `campaign_effects` for comparisons that adjust for baseline shopping.

Mailings are joined to visits rather than lines to limit skew. Each household then contributes at most one row
per campaign and one per day to a join, regardless of how many lines or duplicate mailings it has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopperlens.analyses.activity import visits
from shopperlens.analyses.segments import labels
from shopperlens.functions.money import total, total_if
from shopperlens.functions.numeric import (
    ratio,
    report_row_number,
    report_total,
    round_half_even,
)
from shopperlens.operators.execution import materialize
from shopperlens.operators.frames import repeat_rows
from shopperlens.operators.joins import lookup_join

MAILING_KEYS = ["household_key", "campaign"]
IN_WINDOW = "day >= start_day AND day <= end_day"


def campaign_windows(targets: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add the campaign's `start_day` and `end_day` to each mailing; both are null for an unknown campaign."""
    windows = campaigns.select("campaign", "start_day", "end_day")
    return lookup_join(targets, windows, ["campaign"], "left").select(
        *targets.columns, "start_day", "end_day"
    )


def mailed_pairs(targets: DataFrame) -> DataFrame:
    """Deduplicate mailings to distinct (household, campaign) pairs, ignoring the description."""
    return targets.select(*MAILING_KEYS).distinct()


def mailed_windows(targets: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return `mailed_pairs` with their campaign windows, for known campaigns lasting at least one day."""
    return campaign_windows(mailed_pairs(targets), campaigns).filter(
        "start_day <= end_day"
    )


def in_window_lines(
    lines: DataFrame, targets: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Join each mailing to the household's lines in the campaign window. Duplicates on either side fan out."""
    mailing_counts = targets.groupBy(*targets.columns).agg(
        F.expr("count(*) AS mailings")
    )
    windows = materialize(
        campaign_windows(mailing_counts, campaigns).filter("start_day <= end_day")
    )
    purchases = lookup_join(
        lines.select("household_key", "basket_id", "day"), windows, ["household_key"]
    )
    matches = purchases.filter(IN_WINDOW).select(*windows.columns, "basket_id", "day")
    return repeat_rows(
        matches,
        "mailings",
        most=windows.selectExpr("coalesce(max(mailings), 0)").first()[0],
    )


def in_window_activity(lines: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute `n_lines`, `first_response_day` and `revenue` for each `mailed_windows` row with at least one line."""
    return (
        _in_window_visits(lines, windows)
        .groupBy(*MAILING_KEYS)
        .agg(
            F.expr("sum(n_lines) AS n_lines"),
            F.expr("min(day) AS first_response_day"),
            total("revenue").alias("revenue"),
        )
    )


def count_in_window_lines(
    lines: DataFrame, targets: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Count the `in_window_lines` rows per household and campaign without running the line-level join."""
    mailings = targets.groupBy(*MAILING_KEYS).agg(F.expr("count(*) AS mailings"))
    activity = in_window_activity(lines, mailed_windows(targets, campaigns))
    return activity.join(mailings, MAILING_KEYS).selectExpr(
        *MAILING_KEYS, "n_lines * mailings AS txn_count", "1 AS responded"
    )


def response_flags(
    lines: DataFrame, targets: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return `responded` (1 or 0) and `in_window_rows` for each distinct household, campaign and description.

    Unknown campaigns and households without lines are kept as non-responders.
    """
    mailings = targets.groupBy(*MAILING_KEYS, "description").agg(
        F.expr("count(*) AS mailings")
    )
    activity = in_window_activity(lines, mailed_windows(targets, campaigns))
    return mailings.join(activity, MAILING_KEYS, "left").selectExpr(
        *MAILING_KEYS,
        "description",
        "int(n_lines IS NOT NULL) AS responded",
        "coalesce(n_lines * mailings, 0) AS in_window_rows",
    )


def response_overall(flags: DataFrame) -> DataFrame:
    """Aggregate `response_flags` into a single row of overall response metrics."""
    return flags.selectExpr(
        "count(*) AS pairs",
        "count_if(responded = 1) AS responded",
        "count_if(responded = 0) AS not_responded",
        "avg(responded) AS response_rate",
        "coalesce(sum(in_window_rows), 0) AS in_window_rows",
        "count(DISTINCT IF(responded = 1, household_key, NULL)) AS responding_households",
    )


def response_by_segment(flags: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the response rate (3 decimal places) and targeting volume per segment, highest rate first.

    The accompanying `overall_rate` also includes mailed households with no purchases, and therefore no segment.
    """
    return (
        flags.groupBy("household_key")
        .agg(F.expr("count(*) AS pairs"), F.expr("sum(responded) AS responses"))
        .join(labels(segments), "household_key", "left")
        .groupBy("segment")
        .agg(
            F.expr("sum(pairs) AS pairs"),
            F.expr("sum(responses) AS responses"),
            F.expr("count(*) AS targeted_households"),
        )
        .select(
            "segment",
            "pairs",
            "targeted_households",
            round_half_even(ratio("responses", "pairs"), 3).alias("response_rate"),
            ratio(report_total("responses"), report_total("pairs")).alias(
                "overall_rate"
            ),
        )
        .filter("segment IS NOT NULL")
        .withColumn("sort_order", report_row_number("response_rate", "segment"))
        .orderBy("sort_order")
    )


def targeting_gap(segments: DataFrame, targets: DataFrame) -> DataFrame:
    """Count the households in each segment that were and were not reached by any mailing."""
    mailed = (
        targets.select("household_key").distinct().withColumn("mailed", F.lit(True))
    )
    return (
        labels(segments)
        .join(mailed, "household_key", "left")
        .groupBy("segment")
        .agg(F.expr("count(*) AS households"), F.expr("count(mailed) AS reached"))
        .selectExpr(
            "*",
            "households - reached AS unreached",
            "reached / households AS reach_rate",
        )
    )


def type_reach(targets: DataFrame) -> DataFrame:
    """Count distinct campaigns and households per campaign type, using the mailing list's raw `description`."""
    return targets.groupBy("description").agg(
        F.expr("count(DISTINCT campaign) AS campaigns"),
        F.expr("count(DISTINCT household_key) AS households"),
    )


def redeemed_pairs(redemptions: DataFrame) -> DataFrame:
    """Return distinct (household, campaign) pairs with a coupon redemption, with `redeemed` set to 1."""
    return (
        redemptions.filter("coupon_upc IS NOT NULL")
        .select(*MAILING_KEYS)
        .distinct()
        .withColumn("redeemed", F.lit(1))
    )


def funnel(
    lines: DataFrame, targets: DataFrame, campaigns: DataFrame, redemptions: DataFrame
) -> DataFrame:
    """Compute each campaign's revenue and household funnel: targeted, responded, and both responded and redeemed."""
    stages = (
        mailed_pairs(targets)
        .join(
            in_window_activity(lines, mailed_windows(targets, campaigns)),
            MAILING_KEYS,
            "left",
        )
        .join(redeemed_pairs(redemptions), MAILING_KEYS, "left")
        .groupBy("campaign")
        .agg(
            F.expr("count(*) AS targeted"),
            F.expr("count(n_lines) AS responded"),
            F.expr("count_if(n_lines > 0 AND redeemed = 1) AS redeemed"),
            total("revenue").alias("revenue"),
        )
    )
    return (
        campaigns.select("campaign", "description")
        .join(stages, "campaign", "left")
        .fillna(0)
    )


def revenue_attribution(
    lines: DataFrame, targets: DataFrame, campaigns: DataFrame, segments: DataFrame
) -> DataFrame:
    """Attribute in-window revenue to each campaign and segment.

    `touched_revenue` gives every campaign full credit, `sole_revenue` excludes visits with overlapping
    campaigns, and `attributed_revenue` splits revenue evenly between them (linear attribution).
    """
    exposed_visits = _in_window_visits(
        lines.filter("sales_value > 0"), mailed_windows(targets, campaigns)
    )
    by_overlap = (
        exposed_visits.selectExpr(
            "*", "count(*) OVER (PARTITION BY household_key, day) AS touches"
        )
        .join(labels(segments), "household_key")
        .groupBy("campaign", "segment", "touches")
        .agg(total("revenue").alias("revenue"))
    )
    return by_overlap.groupBy("campaign", "segment").agg(
        total("revenue").alias("touched_revenue"),
        total_if("touches = 1", "revenue").alias("sole_revenue"),
        F.sum(ratio("revenue", "touches")).alias("attributed_revenue"),
    )


def exposure_intervals(targets: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Merge each household's campaign windows into contiguous intervals, with the peak concurrent campaign count.

    Uses a sweep line over start and end events, so the cost is independent of window length.
    """
    events = mailed_windows(targets, campaigns).selectExpr(
        "household_key",
        "stack(2, bigint(start_day), 1, end_day + 1L, -1) AS (day, change)",
    )
    household_window = Window.partitionBy("household_key").orderBy("day")
    preceding_window = household_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        events.withColumn("running", F.sum("change").over(household_window))
        .withColumn("spell", F.count_if(F.col("running") == 0).over(preceding_window))
        .groupBy("household_key", "spell")
        .agg(
            F.expr("int(min(day)) AS spell_start"),
            F.expr("int(max(day) - 1) AS spell_end"),
            F.expr("count_if(change = 1) AS campaigns"),
            F.expr("max(running) AS peak_campaigns"),
        )
        .drop("spell")
    )


def _in_window_visits(lines: DataFrame, windows: DataFrame) -> DataFrame:
    return visits(lines).join(windows, "household_key").filter(IN_WINDOW)
