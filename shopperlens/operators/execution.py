"""Helpers for checkpointing DataFrames, sizing shuffles and running independent Spark actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shopperlens.sources.folders import get_filesystem_and_path, get_shared_folder

_MAX_CONCURRENT_ACTIONS = 8
# About half a million purchase lines, which take many times their Parquet size in a task's hash tables.
_FILE_BYTES_PER_PARTITION = 4 * 2**20
# With more partitions than this, tiny shuffle blocks cost more than letting the tasks spill.
_MAX_PARTITIONS = 20_000


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(frame: DataFrame) -> int:
    """Estimate the partition count for a full shuffle from input file sizes, with the session setting as a minimum."""
    input_files = (
        get_filesystem_and_path(frame.sparkSession, unquote(uri))
        for uri in frame.inputFiles()
    )
    file_bytes = sum(fs.getFileStatus(path).getLen() for fs, path in input_files)
    return max(
        get_shuffle_partitions(frame.sparkSession),
        min(file_bytes // _FILE_BYTES_PER_PARTITION, _MAX_PARTITIONS),
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small stages do not leave the cluster idle.

    Actions inherit the caller's job group. Results are returned in argument order; the first failure is raised
    once all actions have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        # One wrapper per action: threads that share a wrapper would overwrite each other's local properties.
        futures = [
            pool.submit(inheritable_thread_target(SparkSession.active())(action))
            for action in actions
        ]
        return [future.result() for future in futures]
