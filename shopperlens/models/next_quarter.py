"""Next-quarter churn and spend predictions per household.

Both models are trained on every quarter before the cutoff, with features as of its start and its outcomes as labels.
They are then scored on the features as of the cutoff.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.analyses.activity import visits
from shopperlens.functions.calendar import QUARTER_DAYS
from shopperlens.functions.money import spend
from shopperlens.models.linear import fit
from shopperlens.operators.execution import materialize, run_concurrently

# Exponential decay time constant: a visit's weight falls by a factor of e over this many days.
_DECAY_DAYS = 180
# Days added to a household's tenure as smoothing, so that a single recent visit does not imply a daily visit rate.
_SETTLING_DAYS = 14
# Fractions are summed in fixed point (millionths), so that features do not depend on row order.
_FIXED_POINT_SCALE = "1e6"

_KNOWN = "FILTER (WHERE age >= 0)"
_AHEAD = "FILTER (WHERE age < 0)"
_VISIT_AGGREGATES = (
    f"1 + min(age) {_KNOWN} AS days_silent",
    f"1 + max(age) {_KNOWN} AS tenure",
    f"count(*) {_KNOWN} AS visits",
    f"count_if(age < 28) {_KNOWN} AS visits_month",
    f"count_if(age < {QUARTER_DAYS}) {_KNOWN} AS visits_quarter",
    f"count_if(age < 182) {_KNOWN} AS visits_half_year",
    f"count(*) {_AHEAD} AS next_visits",
)
_SPEND_AGGREGATES = (
    f"sum(bigint({_FIXED_POINT_SCALE} * exp(-abs(age) / {_DECAY_DAYS})) + 1) {_KNOWN} / {_FIXED_POINT_SCALE} AS remembered_visits",
    f"count(log_bill) {_KNOWN} AS bills",
    f"percentile_disc(array(0.25, 0.5)) WITHIN GROUP (ORDER BY log_bill) {_KNOWN} AS lower_quartiles",
    f"count(log_bill) {_AHEAD} AS next_bills",
    f"sum(revenue) {_AHEAD} AS next_spend",
)

_CHURN_FEATURES = (
    "log1p(days_silent)",
    f"least(days_silent / {QUARTER_DAYS}, 2)",
    "log1p(tenure)",
    "log1p(visits)",
    "log1p(visits_month)",
    "log1p(visits_quarter)",
    "log1p(visits_half_year)",
    "log1p(missed_visits)",
    "visits = 1",
)
_BILL_COUNT_FEATURES = (
    "exp(-missed_visits / 6)",
    "log1p(missed_visits)",
    "log1p(days_silent)",
    "1 / visits",
    "(bills + 1) / (visits + 1)",
    f"ln((visits_month + 2) / (visits_half_year * 28 / least(tenure + {_SETTLING_DAYS}, 182) + 2))",
    f"ln((visits_quarter + 2) / (visits * {QUARTER_DAYS} / (tenure + {_SETTLING_DAYS}) + 2))",
)
# Shrink the median when there are few bills, so that a single outlier is not taken as the household's typical bill.
_BILL_SIZE_FEATURES = (
    "coalesce(lower_quartiles[1], 0) * bills / (bills + 2)",
    "coalesce(tanh(lower_quartiles[1] - lower_quartiles[0]), 0)",
    "1 / (bills + 1)",
)


def predict_churn(lines: DataFrame, cutoff_day: int) -> DataFrame:
    """Return each household's `days_silent` and `churn_probability`, where churn means no transactions next quarter."""
    daily_visits = materialize(
        visits(lines.filter(f"day <= {cutoff_day}")).select("household_key", "day")
    )
    train_df, scoring_df = build_quarterly_histories(daily_visits, cutoff_day)
    model = fit(train_df, _CHURN_FEATURES, "next_visits = 0", "binomial")
    return scoring_df.select(
        "household_key",
        F.col("days_silent").cast("int"),
        model.predict().alias("churn_probability"),
    )


def forecast_spend(lines: DataFrame, cutoff_day: int) -> DataFrame:
    """Forecast each household's `predicted_spend` for the next quarter as bill count times bill size.

    A bill is a household's spend on one day. The count is a Poisson regression. The size is fitted on a log scale and
    predicted from the household's median, so bulk orders and point-of-sale errors need no clipping. Amounts are
    normalised by the chain's typical bill, so the model is independent of currency.
    """
    daily_visits = materialize(visits(lines.filter(f"day <= {cutoff_day}")))
    mean_log_bill = daily_visits.selectExpr(
        "coalesce(avg(CAST(ln(revenue) AS DECIMAL(8,6))), 0)"
    ).first()[0]
    daily_visits = daily_visits.selectExpr(
        "*", f"ln(revenue) - {float(mean_log_bill)}D AS log_bill"
    )
    train_df, scoring_df = build_quarterly_histories(
        daily_visits, cutoff_day, *_SPEND_AGGREGATES
    )

    decayed_tenure = (
        f"{_DECAY_DAYS} * (1 - exp(-(tenure + {_SETTLING_DAYS}) / {_DECAY_DAYS}))"
    )
    baseline_visits = f"remembered_visits * {QUARTER_DAYS} / ({decayed_tenure})"
    size_label = f"ln(double(next_spend) / next_bills) - {float(mean_log_bill)}D"
    count_model, size_model = run_concurrently(
        lambda: fit(
            train_df,
            _BILL_COUNT_FEATURES,
            "next_bills",
            "poisson",
            offset=f"ln({baseline_visits})",
        ),
        lambda: fit(
            train_df.filter("next_bills > 0"),
            _BILL_SIZE_FEATURES,
            size_label,
            "gaussian",
            weight="next_bills",
        ),
    )
    forecast = F.expr(
        f"{baseline_visits} * exp({count_model.margin()} + {size_model.margin()} + {float(mean_log_bill)}D)"
    )
    return scoring_df.select("household_key", forecast.alias("predicted_spend"))


def with_outcome(
    predictions: DataFrame, lines: DataFrame, cutoff_day: int
) -> DataFrame:
    """Add the observed outcomes for the quarter after the cutoff: `churned` (1 or 0) and `actual_spend`."""
    outcome = (
        lines.filter(f"day > {cutoff_day} AND day <= {cutoff_day + QUARTER_DAYS}")
        .groupBy("household_key")
        .agg(F.lit(0).alias("churned"), spend().alias("actual_spend"))
    )
    return predictions.join(outcome, "household_key", "left").fillna(
        {"churned": 1, "actual_spend": 0}
    )


def build_quarterly_histories(
    daily_visits: DataFrame, cutoff_day: int, *extra_aggs: str
) -> tuple[DataFrame, DataFrame]:
    """Aggregate each household's history and next-quarter outcomes into (training, scoring) snapshots.

    Training snapshots are `as_of` the start of every quarter with a visit; scoring snapshots are `as_of` the cutoff.
    """
    quarter_offsets = (
        daily_visits.selectExpr(f"({cutoff_day}L - day) div {QUARTER_DAYS} + 1")
        .distinct()
        .collect()
    )
    as_of_days = [
        cutoff_day,
        *(cutoff_day - offset * QUARTER_DAYS for (offset,) in quarter_offsets),
    ]
    snapshots = materialize(
        daily_visits.withColumn(
            "as_of", F.explode(F.lit(as_of_days).cast("array<long>"))
        )
        .selectExpr("*", "as_of - day AS age")
        .filter(f"age >= -{QUARTER_DAYS}")
        .groupBy("as_of", "household_key")
        .agg(*map(F.expr, (*_VISIT_AGGREGATES, *extra_aggs)))
        .filter("visits > 0")
        .selectExpr(
            "*",
            f"days_silent * visits / (tenure - days_silent + {2 * _SETTLING_DAYS}) AS missed_visits",
        )
    )
    return snapshots.filter(f"as_of < {cutoff_day}"), snapshots.filter(
        f"as_of = {cutoff_day}"
    )
