"""Household lifecycle analyses: visit cadence, retention, churn and win-back."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.analyses.activity import visits
from shopperlens.analyses.products import category_spend
from shopperlens.analyses.segments import CHURN_SEGMENTS, labels
from shopperlens.functions.calendar import PERIOD_DAYS, period_of
from shopperlens.functions.money import revenue, total
from shopperlens.operators.execution import materialize
from shopperlens.operators.frames import combine_summaries, union_by_name
from shopperlens.operators.quantiles import exact_quantiles
from shopperlens.operators.ranking import with_position


def visit_cadence(lines: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return one row with the median of households' mean gaps between visits, and the mean campaign length.

    If gaps are much shorter than campaigns, nearly every household appears to respond, whether mailed or not.
    """
    gaps = lines.groupBy("household_key").agg(
        F.expr(
            "try_divide(bigint(max(day)) - min(day), count(DISTINCT day) - 1) AS gap"
        )
    )
    median = exact_quantiles(
        gaps, "gap", {"median_gap_days": Fraction(1, 2)}
    ).withColumnRenamed("n", "households")
    return combine_summaries(
        median,
        campaigns.selectExpr(
            "count(*) AS campaigns", "avg(end_day + 1L - start_day) AS avg_days"
        ),
    )


def cohort_retention(lines: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Compute active households, retention and revenue by first-purchase cohort and cohort age in periods."""
    return (
        lines.groupBy("household_key", period_of("day", period_days).alias("period"))
        .agg(revenue())
        .selectExpr("*", "min(period) OVER (PARTITION BY household_key) AS cohort")
        .groupBy("cohort", F.expr("period - cohort AS age"))
        .agg(F.expr("count(*) AS active_households"), total("revenue").alias("revenue"))
        .selectExpr(
            "*", "max(active_households) OVER (PARTITION BY cohort) AS cohort_size"
        )
        .selectExpr("*", "active_households / cohort_size AS retention")
        .select(
            "cohort", "age", "cohort_size", "active_households", "retention", "revenue"
        )
    )


def rolling_activity(
    lines: DataFrame,
    segments: DataFrame,
    first_day: int,
    last_day: int,
    window_days: int = PERIOD_DAYS,
) -> DataFrame:
    """Compute exact distinct households and revenue over a trailing window, per segment and day in the range.

    Uses a running sum of deltas to avoid exploding each visit across the window. A visit adds its household on
    the visit day and subtracts it when the window expires or at the next visit, whichever comes first.
    """
    next_visit = "lead(day) OVER (PARTITION BY household_key ORDER BY day)"
    on_visit = "day, visitors, paid"
    on_handover = "handover, -visitors, NULL"
    on_expiry = "expiry, NULL, -paid"
    deltas = (
        visits(lines.filter(f"day > {first_day - window_days} AND day <= {last_day}"))
        .selectExpr(
            "*",
            f"day + {window_days} AS expiry",
            f"least(day + {window_days}, {next_visit}) AS handover",
        )
        .join(labels(segments), "household_key")
        .groupBy("segment", "day", "handover", "expiry")
        .agg(F.expr("count(*) AS visitors"), total("revenue").alias("paid"))
        .selectExpr(
            "segment",
            f"stack(3, {on_visit}, {on_handover}, {on_expiry}) AS (day, households, revenue)",
        )
        .withColumn("day", F.greatest("day", F.lit(first_day)))
    )
    day_range_expr = f"explode(sequence({first_day}, {last_day})) AS day"
    date_spine = (
        segments.select("segment").distinct().selectExpr("segment", day_range_expr)
    )
    running_window = "OVER (PARTITION BY segment ORDER BY day)"
    return (
        union_by_name([date_spine, deltas.filter(f"day <= {last_day}")])
        .groupBy("segment", "day")
        .agg(
            F.expr("coalesce(sum(households), 0) AS households"),
            total("revenue").alias("revenue"),
        )
        .selectExpr(
            "segment",
            "day",
            f"sum(households) {running_window} AS active_households",
            f"CAST(sum(revenue) {running_window} AS DECIMAL(28,2)) AS revenue",
        )
    )


def overdue_households(
    lines: DataFrame, segments: DataFrame, gap_multiplier: float = 3
) -> DataFrame:
    """Flag households inactive for over `gap_multiplier` times their median gap. Requires at least three visit days."""
    gaps_expr = (
        "transform(slice(days, 2, size(days)), (day, place) -> day - days[place])"
    )
    gap_stats = (
        visits(lines)
        .groupBy("household_key")
        .agg(F.sort_array(F.collect_list("day")).alias("days"))
        .filter("size(days) >= 3")
        .selectExpr("household_key", f"sort_array({gaps_expr}) AS gaps")
        .selectExpr(
            "household_key",
            "(double(gaps[(size(gaps) - 1) >> 1]) + gaps[size(gaps) >> 1]) / 2 AS median_gap_days",
            "element_at(gaps, -1) AS longest_gap_days",
        )
    )
    return gap_stats.join(segments, "household_key").selectExpr(
        *(
            "household_key",
            "segment",
            "recency_days",
            "median_gap_days",
            "longest_gap_days",
        ),
        f"recency_days > {gap_multiplier} * median_gap_days AS overdue",
    )


def absence_survival_curve(lines: DataFrame, last_day: int) -> DataFrame:
    """Compute the Kaplan-Meier probability that a household has not yet returned, for each absence duration.

    Every visit starts an absence. Absences still open on `last_day` are right-censored: they count for their
    observed duration, as neither a return nor a loss. Inactivity past the point where the curve flattens indicates churn.
    """
    next_visit = (
        "lead(day) OVER (PARTITION BY household_key ORDER BY day) AS next_visit"
    )
    # Unpartitioned windows are safe here: there is one row per duration, bounded by the date range.
    running_window = "OVER (ORDER BY days_away)"
    return (
        visits(lines.filter(f"day <= {last_day}"))
        .selectExpr("day", next_visit)
        .filter(f"day < {last_day}")
        .groupBy(F.expr(f"coalesce(next_visit, {last_day}) - day AS days_away"))
        .agg(F.expr("count(*) AS absences"), F.expr("count(next_visit) AS returned"))
        .selectExpr(
            "days_away",
            "sum(absences) OVER (ORDER BY days_away DESC) AS watched",
            "returned",
        )
        .selectExpr(
            "*",
            f"IF(returned = watched, 0, exp(sum(log1p(-returned / watched)) {running_window})) AS still_away",
        )
    )


def winback_audience(
    lines: DataFrame,
    targets: DataFrame,
    products: DataFrame,
    segments: DataFrame,
    churn_segments: Sequence[str] = CHURN_SEGMENTS,
) -> DataFrame:
    """Return never-mailed churning households, ranked by spend within each segment, with their top spend category."""
    audience = materialize(
        segments.filter(F.col("segment").isin(*churn_segments))
        .join(targets.select("household_key").distinct(), "household_key", "left_anti")
        .select("household_key", "segment", "recency_days", "monetary")
    )
    top_categories = (
        category_spend(lines, products)
        .filter("category IS NOT NULL")
        .groupBy("household_key")
        .agg(F.expr("min(struct(-revenue, category)).category AS top_category"))
    )
    ranked = with_position(
        audience, [F.desc_nulls_last("monetary"), "household_key"], within=["segment"]
    )
    return ranked.join(top_categories, "household_key", "left").selectExpr(
        *audience.columns, "position AS call_order", "top_category"
    )
