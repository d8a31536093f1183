"""Exact row numbers, running totals and lag/lead values without shuffling a table or group to a single task.

Rows are sorted into balanced partitions with Spark's range partitioning, which also splits skewed groups.
A row's position is its row number within its partition plus the row count of the preceding partitions.
Range bounds are sampled and differ between evaluations, so the partitions are checkpointed once.

`order_by` must be unique within a group: end it with a key as a tie-breaker.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shopperlens.functions.numeric import ColumnOrName
from shopperlens.operators.execution import materialize

_PARTITION_ID_EXPR = "spark_partition_id() AS _slice"
# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based `position` and its group's row count, `population`. Group keys must not be null."""
    sorted_df = _materialize_sorted_partitions(df, [*within, *order_by])
    group_window = Window.partitionBy(*within)
    rows_before = F.sum("_size").over(group_window.orderBy("_slice")) - F.col("_size")
    offsets = _partition_sizes(sorted_df, within).select(
        *within,
        "_slice",
        (rows_before - F.col("_first_row")).alias("_offset"),
        F.sum("_size").over(group_window).alias("population"),
    )
    joined_df = _join_partition_offsets(sorted_df, offsets, within)
    return joined_df.select(
        *df.columns, F.expr("_row + _offset + 1 AS position"), "population"
    )


def with_running_totals(
    df: DataFrame,
    amount_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum `running_<amount>`, including the current row, and the group's `total_<amount>`.

    Amounts and group keys must not be null.
    """
    sorted_df = _materialize_sorted_partitions(df, [*within, *order_by])
    group_window = Window.partitionBy(*within)
    partition_sums = sorted_df.groupBy(*within, "_slice").agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    offsets = partition_sums.select(
        *within,
        "_slice",
        *(
            (F.sum(name).over(group_window.orderBy("_slice")) - F.col(name)).alias(
                f"_{name}"
            )
            for name in amount_cols
        ),
        *(
            F.sum(name).over(group_window).alias(f"total_{name}")
            for name in amount_cols
        ),
    )
    running_window = (
        Window.partitionBy(*within, "_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _join_partition_offsets(sorted_df, offsets, within).select(
        *df.columns,
        *(
            (F.sum(name).over(running_window) + F.col(f"_{name}")).alias(
                f"running_{name}"
            )
            for name in amount_cols
        ),
        *(f"total_{name}" for name in amount_cols),
    )


def with_neighbours(
    df: DataFrame,
    column: str,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the `previous` and `next` non-null values of a column within each group."""
    sorted_df = _materialize_sorted_partitions(df, [*within, *order_by])

    def lag_non_null(
        value_col: str, partition_cols: Sequence[str], order: Column
    ) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(value_col, ignorenulls=True).over(preceding_window)

    boundary_values = sorted_df.groupBy(*within, "_slice").agg(
        F.expr(f"min_by({column}, _row) FILTER (WHERE {column} IS NOT NULL) AS _first"),
        F.expr(f"max_by({column}, _row) FILTER (WHERE {column} IS NOT NULL) AS _last"),
    )
    adjacent_values = boundary_values.select(
        *within,
        "_slice",
        lag_non_null("_last", within, F.asc("_slice")).alias("_before"),
        lag_non_null("_first", within, F.desc("_slice")).alias("_after"),
    )
    return _join_partition_offsets(sorted_df, adjacent_values, within).select(
        *df.columns,
        F.coalesce(
            lag_non_null(column, [*within, "_slice"], F.asc("_row")), "_before"
        ).alias("previous"),
        F.coalesce(
            lag_non_null(column, [*within, "_slice"], F.desc("_row")), "_after"
        ).alias("next"),
    )


def collect_rows_at(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    positions_fn: Callable[[int], Sequence[int]],
) -> list[Row]:
    """Collect the rows at a few exact positions, or return an empty list if the DataFrame is empty.

    `positions_fn` maps the row count to the 1-based target positions. Only partitions that contain a target
    are sorted, and only the target rows and one count per partition are collected.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).selectExpr("*", _PARTITION_ID_EXPR)
    )
    sizes = sorted(partitioned_df.groupBy("_slice").count().collect())
    if not sizes:
        return []
    locations = [
        _locate_position(position, sizes)
        for position in positions_fn(sum(size for _, size in sizes))
    ]
    selected_df = (
        partitioned_df.filter(
            f"_slice IN ({', '.join(str(partition_id) for partition_id, _ in locations)})"
        )
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*", f"monotonically_increasing_id() % {_ROWS_PER_PARTITION} AS _place"
        )
        .filter(
            " OR ".join(
                f"_slice = {partition_id} AND _place = {index}"
                for partition_id, index in locations
            )
        )
    )
    rows_by_location = {
        (row["_slice"], row["_place"]): row for row in selected_df.collect()
    }
    return [rows_by_location[location] for location in locations]


def _materialize_sorted_partitions(
    df: DataFrame, sort_keys: Sequence[ColumnOrName]
) -> DataFrame:
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize(
        sorted_df.selectExpr(
            "*", _PARTITION_ID_EXPR, "monotonically_increasing_id() AS _row"
        )
    )


def _partition_sizes(df: DataFrame, within: Sequence[str]) -> DataFrame:
    return df.groupBy(*within, "_slice").agg(
        F.expr("min(_row) AS _first_row"), F.expr("count(*) AS _size")
    )


def _join_partition_offsets(
    df: DataFrame, offsets: DataFrame, within: Sequence[str]
) -> DataFrame:
    # Broadcast only when ungrouped: there is then one offset per partition, whereas the group count is unbounded.
    return df.join(offsets if within else F.broadcast(offsets), [*within, "_slice"])


def _locate_position(position: int, sizes: Sequence[Row]) -> tuple[int, int]:
    """Map a position to its partition ID and 0-based row index within that partition."""
    for partition_id, size in sizes:
        if position <= size:
            return partition_id, position - 1
        position -= size
    raise IndexError("The position lies beyond the last row.")
