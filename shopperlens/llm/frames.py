"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopperlens.operators.execution import materialize
from shopperlens.sources.folders import scratch

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def checkpoint_and_release(frame: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of a DataFrame and delete its upstream shuffle files to free disk space."""
    with releasing_shuffles(frame.sparkSession):
        # A DataFrame reads this config on creation, so create a new one with `select`.
        return materialize(frame.select("*"))


def written(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet path and read it back. Unlike a checkpoint, this allows column pruning."""
    with releasing_shuffles(frame.sparkSession):
        frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary Parquet tables, which are deleted on exit.

    Spark only knows a table's compressed size, so joins need a hint to avoid broadcasting a large table.
    """
    with scratch(spark, label) as folder:
        table_ids = count()
        yield lambda frame: written(frame, f"{folder}/{next(table_ids)}")


def deduplicate_by_id(frame: DataFrame, id_column: str, *order_by: str) -> DataFrame:
    """Keep the first row per ID, sorted ascending by `order_by` with nulls last. Rows with a null ID are dropped."""
    row_num_col = unique_column_name(frame, "place")
    window = Window.partitionBy(id_column).orderBy(*map(F.asc_nulls_last, order_by))
    ranked = frame.filter(F.col(id_column).isNotNull()).withColumn(
        row_num_col, F.row_number().over(window)
    )
    return ranked.filter(F.col(row_num_col) == 1).drop(row_num_col)


def unique_column_name(frame: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in frame.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlining it in a lambda would re-evaluate it for every element."""
    return F.transform(F.array(value), lambda x: body(x))[0]
