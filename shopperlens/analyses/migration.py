"""Household transitions between segments, and forecasts of the resulting segment mix."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.analyses.activity import activity_as_of, with_recency
from shopperlens.analyses.scoring import score_households
from shopperlens.analyses.segments import SEGMENTS, with_segment
from shopperlens.functions.money import total
from shopperlens.operators.frames import create_local_dataframe

NOT_YET_SEEN = "Not yet seen"
_MAX_DAY = 2**31 - 1


def segment_migration(lines: DataFrame, since_day: int) -> DataFrame:
    """Count households by their segment at the end of `since_day` and their current segment, with spend since then."""
    # Scores depend only on recency order, so both snapshots can share any reference day.
    metrics = with_recency(activity_as_of(lines, [since_day, _MAX_DAY]), since_day)
    is_baseline = f"snapshot_day = {since_day}"
    return (
        with_segment(score_households(metrics, within=["snapshot_day"]))
        .groupBy("household_key")
        .agg(
            F.expr(
                f"coalesce(max(segment) FILTER (WHERE {is_baseline}), '{NOT_YET_SEEN}') AS from_segment"
            ),
            F.expr(f"max(segment) FILTER (WHERE NOT {is_baseline}) AS to_segment"),
            F.expr(f"sum(IF({is_baseline}, -monetary, monetary)) AS revenue"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(F.expr("count(*) AS households"), total("revenue").alias("revenue"))
        .selectExpr(
            *("from_segment", "to_segment", "households"),
            "households / sum(households) OVER (PARTITION BY from_segment) AS share",
            "revenue",
        )
    )


def segment_mix_forecast(migration: DataFrame, quarters: int = 8) -> DataFrame:
    """Forecast the standard segments' sizes, assuming the transitions in `segment_migration` repeat every quarter.

    Uses a Markov chain over the current households: none join or leave, and a segment with no observed transitions
    is an absorbing state. `migration` has one row per segment pair, so it is small enough to collect.
    """
    segment_index = {segment: i for i, segment in enumerate(SEGMENTS)}
    sizes, transition_matrix = np.zeros(len(segment_index)), np.zeros(
        (len(segment_index), len(segment_index))
    )
    for row in migration.select(
        "from_segment", "to_segment", "households", "share"
    ).collect():
        sizes[segment_index[row.to_segment]] += row.households
        if row.from_segment != NOT_YET_SEEN:
            transition_matrix[
                segment_index[row.from_segment], segment_index[row.to_segment]
            ] = row.share
    transition_matrix += np.diag(~transition_matrix.any(axis=1))
    rows = [
        (quarters_ahead, segment, expected_size)
        for quarters_ahead in range(quarters + 1)
        for segment, expected_size in zip(
            SEGMENTS, sizes @ np.linalg.matrix_power(transition_matrix, quarters_ahead)
        )
    ]
    return create_local_dataframe(
        migration.sparkSession,
        rows,
        "quarters_ahead int, segment string, expected_households double",
    )
