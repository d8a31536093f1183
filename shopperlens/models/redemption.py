"""Predict which mailed households will redeem a coupon."""

from pyspark.sql import DataFrame

from shopperlens.analyses.campaigns import (
    MAILING_KEYS,
    campaign_windows,
    mailed_pairs,
    redeemed_pairs,
)
from shopperlens.models.coupon_habits import (
    COUPON_LINE_RATE,
    REDEMPTION_RATE,
    build_habit_events,
    with_habit_features,
)
from shopperlens.models.linear import fit
from shopperlens.operators.execution import materialize

_FEATURES = (
    REDEMPTION_RATE,
    COUPON_LINE_RATE,
    "log1p(campaigns_redeemed)",
    "log1p(visits)",
    "log1p(visits_quarter)",
    "log1p(days_silent)",
    "visits = 0",
    "log1p(greatest(end_day + 1L - start_day, 0))",
)


def predict_redemptions(
    lines: DataFrame,
    targets: DataFrame,
    campaigns: DataFrame,
    redemptions: DataFrame,
    cutoff_day: int,
) -> DataFrame:
    """Predict `redeem_probability` for every mailing of a campaign that starts after the cutoff.

    The model is trained on campaigns that ended by the cutoff, using habit features as of the day before each began.
    """
    known_lines, known_redemptions = (
        df.filter(f"day <= {cutoff_day}") for df in (lines, redemptions)
    )
    mailings_as_of = (
        campaign_windows(mailed_pairs(targets), campaigns)
        .filter(f"start_day > {cutoff_day} OR end_day <= {cutoff_day}")
        .selectExpr("*", f"least(start_day - 1L, {cutoff_day}) AS as_of")
    )
    mailings = materialize(
        with_habit_features(
            mailings_as_of,
            build_habit_events(known_lines, targets, campaigns, known_redemptions),
        )
    )
    training_df = with_redeemed(
        mailings.filter(f"start_day <= {cutoff_day}"), known_redemptions
    )
    model = fit(training_df, _FEATURES, "redeemed", "binomial")
    return mailings.filter(f"start_day > {cutoff_day}").select(
        *MAILING_KEYS, model.predict().alias("redeem_probability")
    )


def with_redeemed(mailings: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Add the `redeemed` label: 1 if the household redeemed a coupon from the campaign, otherwise 0."""
    return mailings.join(redeemed_pairs(redemptions), MAILING_KEYS, "left").fillna(
        {"redeemed": 0}
    )
