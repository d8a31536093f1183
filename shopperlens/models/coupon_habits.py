"""Point-in-time features for a household's shopping and coupon use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.analyses.campaigns import MAILING_KEYS, mailed_windows
from shopperlens.functions.calendar import QUARTER_DAYS
from shopperlens.operators.frames import union_by_name

# The pseudo-counts smooth each rate towards a low prior when there are few observations.
REDEMPTION_RATE = "ln((campaigns_redeemed + 0.3D) / (campaigns_mailed + 2))"
COUPON_LINE_RATE = "ln((coupon_lines + 0.5D) / (n_lines + 40))"

_COUNT_COLUMNS = (
    "visits",
    "n_lines",
    "coupon_lines",
    "campaigns_mailed",
    "campaigns_redeemed",
)
_NEVER_SEEN_DAYS = 365


def build_habit_events(
    lines: DataFrame, targets: DataFrame, campaigns: DataFrame, redemptions: DataFrame
) -> DataFrame:
    """Build dated events per household: each visit, each campaign mailed, and the first redemption per campaign."""
    visits = lines.groupBy("household_key", "day").agg(
        F.expr("1 AS visits"),
        F.expr("count(*) AS n_lines"),
        F.expr("count_if(coupon_disc < 0) AS coupon_lines"),
    )
    mailings = mailed_windows(targets, campaigns).selectExpr(
        "household_key", "start_day AS day", "1 AS campaigns_mailed"
    )
    first_redemptions = (
        redemptions.dropna(subset=["coupon_upc", "day"])
        .groupBy(*MAILING_KEYS)
        .agg(F.expr("min(day) AS day"), F.expr("1 AS campaigns_redeemed"))
    )
    return union_by_name([visits, mailings, first_redemptions]).select(
        "household_key", "day", *_COUNT_COLUMNS
    )


def with_habit_features(observations: DataFrame, events: DataFrame) -> DataFrame:
    """Add event totals for each row's `household_key` up to and including its `as_of` day. Rows must be distinct."""
    join_condition = F.expr("actor = household_key AND day <= as_of")
    return (
        observations.join(
            events.withColumnRenamed("household_key", "actor"), join_condition, "left"
        )
        .groupBy(*observations.columns)
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS),
            F.expr(
                f"count_if(visits = 1 AND day > as_of - {QUARTER_DAYS}L) AS visits_quarter"
            ),
            F.expr(
                f"least(bigint(as_of) - max(day) FILTER (WHERE visits = 1), {_NEVER_SEEN_DAYS}) AS days_silent"
            ),
        )
    )
