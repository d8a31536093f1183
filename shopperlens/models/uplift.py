"""Estimate the incremental spend caused by a mailing.

Heavy shoppers are mailed most, so comparing mailed with unmailed households would suffer from selection bias.
Instead, each household is its own control (a self-controlled case series, Farrington 1995). With no treatment
effect, its spend falls on campaign days in proportion to how much unmailed households spend on those days. A
logistic regression models the excess in each exposure interval from the household's coupon habits as of the
previous day, and its odds ratio gives the relative uplift. Scoring likewise uses the habits before the next mailing.

The estimate is observational. It controls for differences between households and chain-wide seasonality, but not
for a mailing that is timed to a change in the household itself.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.analyses.activity import visits
from shopperlens.analyses.campaigns import exposure_intervals
from shopperlens.functions.money import total
from shopperlens.models.coupon_habits import (
    COUPON_LINE_RATE,
    REDEMPTION_RATE,
    build_habit_events,
    with_habit_features,
)
from shopperlens.models.linear import fit, logistic_margin_error
from shopperlens.operators.execution import materialize, run_concurrently
from shopperlens.operators.frames import combine_summaries, union_by_name
from shopperlens.operators.joins import lookup_join

# Use rates rather than volumes: purchases before an exposure interval are also part of its control period.
_FEATURES = (REDEMPTION_RATE, COUPON_LINE_RATE)
_DEMAND_ITERATIONS = 2
_TRAINING_EXPRS = {
    "label": "double(spell_spend) / (spell_spend + free_spend)",
    # Normalise by the household's average spend per visit, so neither the currency nor an outlier drives the fit.
    "weight": "double(spell_spend + free_spend) / spend * visit_days",
    "offset": "ln(spell_demand / free_demand)",
}


def predict_uplift(
    lines: DataFrame, targets: DataFrame, campaigns: DataFrame, redemptions: DataFrame
) -> DataFrame:
    """Predict the uplift from one more campaign of average length for every household with purchases.

    `usual_spend` is the baseline spend over that period, `relative_uplift` the fraction that a mailing adds,
    and `extra_spend` their product. Households with little extra spend would buy anyway, or not at all.
    `uplift_error` is the standard error of `relative_uplift`: an uplift within two of them of zero may be noise.
    """
    daily_visits, exposures, events = run_concurrently(
        lambda: materialize(visits(lines)),
        lambda: materialize(exposure_intervals(targets, campaigns)),
        lambda: materialize(build_habit_events(lines, targets, campaigns, redemptions)),
    )
    first_day, last_day, avg_campaign_days = combine_summaries(
        daily_visits.selectExpr(
            "coalesce(min(day), 0) AS first_day", "coalesce(max(day), 0) AS last_day"
        ),
        campaigns.filter("start_day <= end_day").selectExpr(
            "coalesce(avg(end_day + 1L - start_day), 0) AS days"
        ),
    ).first()

    timelines = materialize(_build_timelines(daily_visits, exposures))
    calendar = _build_demand_calendar(timelines)
    training_df = materialize(
        with_habit_features(_build_training_examples(timelines, calendar), events)
    )
    model = fit(training_df, _FEATURES, family="binomial", **_TRAINING_EXPRS)
    std_error_sql = logistic_margin_error(
        training_df, model, unit="household_key", **_TRAINING_EXPRS
    )
    # Demand is also estimated. As in a two-sample test, this inflates the variance by 1 + mailed / unmailed.
    variance_inflation = calendar.selectExpr(
        "1 + coalesce(try_divide(sum(try_divide(pow(mailed, 2), free)), sum(mailed)), 0)"
    )
    std_error_sql = f"{std_error_sql} * sqrt({variance_inflation.first()[0]}D)"

    households = _spend_and_exposure(
        daily_visits, exposures, first_day, last_day
    ).withColumn("as_of", F.lit(last_day))
    # An exposed day is equivalent to 1 + uplift baseline days.
    baseline_days_sql = f"{last_day - first_day + 1} + relative_uplift * exposed_days"
    return (
        with_habit_features(households, events)
        .selectExpr("*", f"expm1({model.margin()}) AS relative_uplift")
        .selectExpr(
            "*",
            f"coalesce(try_divide({avg_campaign_days}D * spend, {baseline_days_sql}), 0) AS usual_spend",
        )
        .selectExpr(
            *("household_key", "campaigns_mailed", "usual_spend", "relative_uplift"),
            "usual_spend * relative_uplift AS extra_spend",
            f"(1 + relative_uplift) * {std_error_sql} AS uplift_error",
        )
    )


def _spend_and_exposure(
    daily_visits: DataFrame, exposures: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Return each purchasing household's `spend` and its campaign `exposed_days` from `first_day` to `last_day`."""
    exposed_days_sql = f"greatest(least(spell_end, {last_day}) + 1L - greatest(spell_start, {first_day}), 0) AS days"
    return (
        union_by_name(
            [daily_visits, exposures.selectExpr("household_key", exposed_days_sql)]
        )
        .groupBy("household_key")
        .agg(
            F.expr("sum(revenue) AS spend"),
            F.expr("coalesce(sum(days), 0) AS exposed_days"),
        )
        .filter("spend IS NOT NULL")
    )


def _build_training_examples(timelines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return exposed and unexposed household spend and chain demand per exposure interval, `as_of` the day before."""
    household_window = "OVER (PARTITION BY household_key)"
    # The row with a null `spell_start` holds the unexposed spend, but the demand of all observed days.
    return (
        lookup_join(timelines, calendar.select("day", "demand_before"), ["day"])
        .groupBy("household_key", "spell_start")
        .agg(
            F.expr("max(weight) AS visit_days"),
            total("revenue").alias("revenue"),
            F.expr("-sum((watched + exposed) * demand_before) AS demand"),
        )
        .selectExpr(
            "household_key",
            "spell_start - 1L AS as_of",
            "visit_days",
            "revenue AS spell_spend",
            "double(demand) AS spell_demand",
            f"sum(revenue) {household_window} AS spend",
            f"sum(IF(spell_start IS NULL, revenue, 0)) {household_window} AS free_spend",
            f"double(sum(IF(spell_start IS NULL, demand, -demand)) {household_window}) AS free_demand",
        )
        .filter(
            "as_of IS NOT NULL AND spell_spend + free_spend > 0 AND spell_demand > 0 AND free_demand > 0"
        )
    )


def _build_timelines(daily_visits: DataFrame, exposures: DataFrame) -> DataFrame:
    """Combine each household's visits with start (+1) and end (-1) events for its `watched` and `exposed` periods.

    The observation period (`watched`) lies between the first and last visit. Both endpoints are excluded because
    they are visits by definition. Each row's `weight` is the household's number of remaining visits.
    """
    visit_spans = daily_visits.groupBy("household_key").agg(
        F.expr("min(day) + 1L AS since"), F.expr("bigint(max(day)) AS until")
    )
    observed = materialize(visit_spans.filter("since < until"))
    exposed = (
        exposures.join(observed, "household_key")
        .withColumns(
            {
                "since": F.expr("greatest(since, spell_start)"),
                "until": F.expr("least(until, spell_end + 1L)"),
            }
        )
        .select(*observed.columns, "spell_start")
        .filter("since < until")
    )
    is_exposed = F.expr(
        "mailed = household_key AND day >= spell_start AND day <= spell_end"
    )
    observed_visits = (
        daily_visits.join(observed, "household_key")
        .filter("day >= since AND day < until")
        .join(
            exposures.withColumnRenamed("household_key", "mailed"), is_exposed, "left"
        )
        .selectExpr(
            "household_key",
            "day",
            "revenue",
            "spell_start",
            "mailed IS NOT NULL AS in_spell",
        )
    )
    boundary_events = (
        intervals.selectExpr(
            "* EXCEPT (since, until)", f"stack(2, since, 1, until, -1) AS (day, {name})"
        )
        for name, intervals in {"watched": observed, "exposed": exposed}.items()
    )
    events = union_by_name([observed_visits, *boundary_events]).fillna(
        0, ["watched", "exposed"]
    )
    return events.selectExpr(
        "*", "count(revenue) OVER (PARTITION BY household_key) AS weight"
    )


def _build_demand_calendar(timelines: DataFrame) -> DataFrame:
    """Return each day's cumulative prior demand and the weights of `mailed` and unexposed (`free`) households.

    Daily demand is the spend of unexposed households relative to their own baseline level; a simple mean would
    drop whenever heavy shoppers are mailed. The level is in turn spend per unit of demand, so the two are fitted
    alternately, starting from uniform demand. The unpartitioned running sums process only one row per day.
    """
    household_window = "OVER (PARTITION BY household_key)"
    running_window = "OVER (ORDER BY day)"
    control_spend_sql = f"sum(IF(in_spell, 0, revenue)) {household_window}"
    control_demand_sql = f"sum((exposed - watched) * demand_before) {household_window}"
    calendar = timelines.selectExpr("day", "day AS demand_before").distinct()
    for _ in range(_DEMAND_ITERATIONS):
        calendar = materialize(
            lookup_join(timelines, calendar.select("day", "demand_before"), ["day"])
            .selectExpr(
                "*",
                f"try_divide(double({control_spend_sql}), {control_demand_sql}) AS level",
            )
            .groupBy("day")
            .agg(
                F.expr("sum(weight * exposed) AS mailed"),
                F.expr(
                    "sum(weight * (watched - exposed)) FILTER (WHERE level > 0) AS free"
                ),
                F.expr(
                    "sum(try_divide(weight * revenue, level)) FILTER (WHERE NOT in_spell) AS spend"
                ),
            )
            .selectExpr(
                "day",
                "spend",
                f"sum(mailed) {running_window} AS mailed",
                f"sum(free) {running_window} AS free",
            )
            .selectExpr(
                "*",
                "CAST(coalesce(try_divide(spend, free), 0) AS DECIMAL(18,6)) AS demand",
            )
            .selectExpr(
                "day",
                "mailed",
                "free",
                f"sum(demand) {running_window} - demand AS demand_before",
            )
        )
    return calendar
