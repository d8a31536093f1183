"""Exact nearest-neighbour join on one numeric column, by sorting instead of comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.operators.frames import union_by_name
from shopperlens.operators.ranking import with_neighbours


def nearest_match(
    df: DataFrame,
    candidates: DataFrame,
    value: str,
    key: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a `nearest` struct with the candidate in the same group whose `value` is closest, or null if none exists.

    Ties in distance, in either direction, are broken by the smallest `key`. Both DataFrames must have non-null
    `within`, `value` and `key` columns, and `key` must be unique within a group.
    """
    payload_cols = [
        column for column in candidates.columns if column not in (*within, value)
    ]
    deduplicated_candidates = (
        candidates.groupBy(*within, value)
        .agg(*(F.min_by(column, key).alias(column) for column in payload_cols))
        .select(
            *within,
            value,
            F.struct(key, value, *(name for name in payload_cols if name != key)).alias(
                "candidate"
            ),
        )
    )
    combined = union_by_name([df, deduplicated_candidates])
    previous_sql = (
        f"struct({value} - previous.{value} AS distance, previous AS candidate)"
    )
    next_sql = f"struct(next.{value} - {value} AS distance, next AS candidate)"
    nearest_sql = f"IF(previous IS NULL OR next IS NULL, coalesce(previous, next), least({previous_sql}, {next_sql}).candidate)"
    return (
        with_neighbours(combined, "candidate", [value, key], within)
        .filter("candidate IS NULL")
        .selectExpr(*df.columns, f"{nearest_sql} AS nearest")
    )
