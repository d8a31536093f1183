"""Helpers for comparing results."""

import itertools
import math
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from shopperlens.operators.frames import create_local_dataframe
from shopperlens.sources.schemas import TABLE_SCHEMAS
from shopperlens.sources.stored import AppendOnlyTable
from tests.datasets import ARROW_SCHEMAS

# Disable automatic broadcast joins and partition coalescing so small inputs get the same plans as large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_during_write(number: int) -> Iterator[None]:
    """Simulate a crash in the `number`-th batch write, after the data files but before the _SUCCESS marker."""
    write_counter = itertools.count(1)
    original_rewrite = AppendOnlyTable.rewrite

    def failing_rewrite(self: AppendOnlyTable, batch_id: int, df: DataFrame) -> None:
        if next(write_counter) != number:
            return original_rewrite(self, batch_id, df)
        partial_writer = df.select(self.columns[0]).write
        partial_writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(self.folder_of(batch_id))
        raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(AppendOnlyTable, "rewrite", failing_rewrite), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def table(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows using the declared schema of an input table."""
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS[table_name])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in ARROW_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_as_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    """Return the result of `run_sql` as a pandas DataFrame."""
    return run_sql(data_dir, sql).to_pandas()


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(arrow_table: pa.Table) -> list[tuple]:
    types = (
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in arrow_table.schema.types
    )
    return list(zip(arrow_table.schema.names, types))


def _to_sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    sort_column_indices = sorted(
        range(arrow_table.num_columns),
        key=lambda i: pa.types.is_floating(arrow_table.schema[i].type),
    )
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(
        rows,
        key=lambda row: [(row[i] is not None, row[i]) for i in sort_column_indices],
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
