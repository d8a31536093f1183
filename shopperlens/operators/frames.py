"""Helpers for creating DataFrames from local data, combining DataFrames and replicating rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopperlens.operators.execution import get_shuffle_partitions

_COPIES_PER_RUN = 1000


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan with a known size and no Spark job."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Combine the columns of single-row summaries into one row, or do so for each group of the `per` columns.

    The DataFrames are computed in parallel and need no join.
    """
    combined = union_by_name(summaries)
    return combined.groupBy(*per).agg(
        *(
            F.expr(f"max({name}) AS {name}")
            for name in combined.columns
            if name not in per
        )
    )


def repeat_rows(df: DataFrame, count_col: str, most: int) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. Counts must be positive and must not exceed `most`.

    Large counts are split into runs and repartitioned first, so no single task has to emit all copies of a row.
    """
    output_cols = [column for column in df.columns if column != count_col]
    if most > _COPIES_PER_RUN:
        runs = df.selectExpr(
            "*", f"explode(sequence(0, {count_col} - 1, {_COPIES_PER_RUN})) AS _done"
        )
        # The runs are small, so Spark would coalesce their partitions without an explicit partition count.
        repartitioned = runs.repartition(
            get_shuffle_partitions(df.sparkSession), *runs.columns
        )
        df = repartitioned.withColumn(
            count_col, F.expr(f"least({count_col} - _done, {_COPIES_PER_RUN})")
        )
    return df.selectExpr(*output_cols, f"explode(sequence(1, {count_col}))").select(
        *output_cols
    )
