"""Revenue metrics for the dashboard. Revenue is the sum of positive sales, like a household's `monetary`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopperlens.analyses.segments import CHURN_SEGMENTS
from shopperlens.functions.calendar import month_of, period_of
from shopperlens.functions.money import TOTAL, revenue, total, total_if
from shopperlens.functions.numeric import or_zero, ratio, report_share
from shopperlens.operators.ranking import with_running_totals


def headline_kpis(
    segments: DataFrame, churn_segments: Sequence[str] = CHURN_SEGMENTS
) -> DataFrame:
    """Return one row with household, trip and revenue totals, their ratios, and the churn-risk count and share."""
    households = F.expr("count(*)")
    trips = or_zero(F.sum("frequency"))
    spend = total("monetary")
    churn_count = F.count_if(F.col("segment").isin(*churn_segments))
    return segments.agg(
        households.alias("households"),
        trips.alias("baskets"),
        spend.alias("revenue"),
        ratio(spend, trips).alias("spend_per_trip"),
        ratio(spend, households).alias("revenue_per_household"),
        churn_count.alias("churn_flagged"),
        ratio(churn_count, households).alias("churn_share"),
    )


def segment_revenue_share(segments: DataFrame) -> DataFrame:
    """Compute each segment's share of revenue and share of households."""
    totals = segments.groupBy("segment").agg(
        F.expr("count(*) AS households"), total("monetary").alias("revenue")
    )
    return totals.withColumns(
        {
            "household_share": report_share("households"),
            "revenue_share": report_share("revenue"),
        }
    )


def line_count() -> Column:
    """Return an aggregate expression that counts lines as `n_lines`."""
    return F.expr("count(*) AS n_lines")


def segment_basket_metrics(segments: DataFrame) -> DataFrame:
    """Compute trips per household, and spend and lines per trip, by segment. Requires the extra `line_count` aggregate."""
    return segments.groupBy("segment").agg(
        F.expr("sum(frequency) / count(*) AS avg_visits"),
        ratio(total("monetary"), F.sum("frequency")).alias("spend_per_trip"),
        F.expr("sum(n_lines) / sum(frequency) AS lines_per_trip"),
    )


def monthly_revenue(lines: DataFrame, first_date: date) -> DataFrame:
    """Compute revenue, baskets and buying households per calendar month. `first_date` is the date of day 1."""
    by_month = lines.groupBy(month_of("day", first_date).alias("month"))
    # Aggregate separately: two distinct counts in one aggregation would make Spark expand each line into three rows.
    baskets = by_month.agg(F.expr("count(DISTINCT basket_id) AS baskets"))
    households = by_month.agg(
        revenue(), F.expr("count(DISTINCT household_key) AS households")
    )
    return households.join(baskets, "month").select(
        "month", "revenue", "baskets", "households"
    )


def revenue_concentration(segments: DataFrame) -> DataFrame:
    """Rank all households by descending spend, with the running total and cumulative share of revenue."""
    households = segments.selectExpr(
        "household_key", "segment", "coalesce(monetary, 0) AS revenue", "1 AS heads"
    )
    return with_running_totals(
        households, ["heads", "revenue"], [F.desc("revenue"), "household_key"]
    ).select(
        "household_key",
        "segment",
        "revenue",
        F.col("running_heads").alias("spend_rank"),
        F.col("running_revenue").cast(TOTAL),
        ratio("running_revenue", "total_revenue").alias("running_share"),
    )


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """Decompose the revenue change between consecutive four-week periods, including empty periods.

    A period's revenue equals the previous period's, plus revenue from new and reactivated households, minus the prior
    spend of lapsed households, plus the change among retained households. That change is split into `frequency_effect`
    (change in trip count at the previous basket size) and `basket_effect` (change in basket size).
    """
    # Both windows have at most one row per period in each partition, so their size is bounded by the date range.
    household_window = "OVER (PARTITION BY household_key ORDER BY period)"
    period_window = "OVER (ORDER BY period)"
    is_retained = "before.period = period - 1"
    periods = (
        lines.groupBy("household_key", period_of("day").alias("period"))
        .agg(F.expr("count(DISTINCT basket_id) AS trips"), revenue())
        .selectExpr(
            "*", f"lag(struct(period, trips, revenue)) {household_window} AS before"
        )
        .groupBy("period")
        .agg(
            total("revenue").alias("revenue"),
            total_if("before IS NULL", "revenue").alias("new_revenue"),
            total_if("before.period < period - 1", "revenue").alias("returned_revenue"),
            total_if(is_retained, "before.revenue").alias("old_spend"),
            total_if(is_retained, "revenue").alias("spend"),
            F.expr(f"sum(before.trips) FILTER (WHERE {is_retained}) AS old_trips"),
            F.expr(f"sum(trips) FILTER (WHERE {is_retained}) AS trips"),
        )
    )
    gap_filled = (
        periods.selectExpr(
            "period AS active",
            "struct(* EXCEPT (period)) AS sums",
            f"lead(period) {period_window} AS next",
        )
        .selectExpr(
            "*", "explode(sequence(active, coalesce(next - 1, active))) AS period"
        )
        .selectExpr("period", "IF(period = active, sums, NULL) AS sums")
        .select("period", "sums.*")
        .fillna(0)
    )
    return gap_filled.select(
        *("period", "revenue", "new_revenue", "returned_revenue"),
        F.expr(f"coalesce(lag(revenue) {period_window}, 0) - old_spend")
        .cast(TOTAL)
        .alias("lapsed_revenue"),
        or_zero(ratio(F.expr("(trips - old_trips) * old_spend"), "old_trips")).alias(
            "frequency_effect"
        ),
        or_zero(
            ratio(F.expr("spend * old_trips - old_spend * trips"), "old_trips")
        ).alias("basket_effect"),
    )
