"""Reallocate mailings from households that would buy anyway to under-targeted households."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.operators.execution import materialize, run_concurrently
from shopperlens.operators.frames import union_by_name
from shopperlens.operators.ranking import with_position


def reallocate_mailings(
    segments: DataFrame,
    targets: DataFrame,
    cut_percent: int = 35,
    donor: str = "Champions",
    receivers: Sequence[str] = ("At Risk", "Potential Loyalists"),
) -> DataFrame:
    """Return current and planned mailing counts for households whose count changes. The total is preserved.

    Reallocates `cut_percent` of the donor segment's mailings, rounded down. Each mailing moves from the donor with the
    most remaining (lowest spend breaks ties) to the receiver with the fewest (highest spend breaks ties). A household
    may lose or gain several mailings. Nothing is reallocated if the receiving segments are empty.
    """
    if not 0 <= cut_percent <= 100 or donor in receivers:
        raise ValueError(
            "The cut lies between 0 and 100 percent, and the donor segment cannot also receive."
        )
    counts = targets.groupBy("household_key").agg(
        F.expr("count(DISTINCT campaign) AS mailings")
    )
    households = materialize(
        segments.select("household_key", "segment", "monetary")
        .join(counts, "household_key", "left")
        .fillna(0)
    )
    donor_df = households.filter(F.col("segment") == donor)
    receiver_df = households.filter(F.col("segment").isin(*receivers))
    num_available = (
        0
        if receiver_df.isEmpty()
        else donor_df.selectExpr("coalesce(sum(mailings), 0)").first()[0]
    )
    num_moves = num_available * cut_percent // 100
    return union_by_name(
        run_concurrently(
            lambda: _rebalance_counts(donor_df, -1, num_moves),
            lambda: _rebalance_counts(receiver_df, 1, num_moves),
        )
    )


def _rebalance_counts(households: DataFrame, step: int, num_moves: int) -> DataFrame:
    """Apply `num_moves` adjustments, each raising the lowest count (`step` = 1) or lowering the highest (`step` = -1).

    The target level is computed from the histogram of mailing counts, which has at most one row per campaign.
    """
    level, num_at_level = 0, 0
    for next_level, count in sorted(
        households.groupBy(step * F.col("mailings")).count().collect()
    ):
        if num_at_level * (next_level - level) > num_moves:
            break
        num_moves = num_moves - num_at_level * (next_level - level)
        level = next_level
        num_at_level = num_at_level + count
    full_rounds, remainder = divmod(num_moves, max(num_at_level, 1))
    eligible = households.filter(step * F.col("mailings") <= level)
    return (
        with_position(eligible, [-step * F.col("monetary"), "household_key"])
        .withColumn(
            "planned_mailings",
            step * F.expr(f"{level + full_rounds} + bigint(position <= {remainder})"),
        )
        .filter("planned_mailings != mailings")
        .select("household_key", "segment", "mailings", "planned_mailings")
    )
