"""Stream files from a landing directory, and replay stored tables through a streaming job."""

from collections.abc import Sequence
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopperlens.operators.execution import run_concurrently, setting
from shopperlens.sources import folders
from shopperlens.streaming.job import StreamingJob

# By default a task sorts its rows by output partition before writing. Below this many open files it skips the sort.
_MAX_OPEN_FILES = 8
# The limit is a session-wide setting. A write planned with it fails if a concurrent replay resets it.
_STAGING_LOCK = Lock()


class ReplaySource(NamedTuple):
    """A DataFrame to replay and the name of the integer column that defines its arrival order."""

    rows: DataFrame
    arrival: str = "load_day"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files under `path`, recursively, in micro-batches of about `batch_bytes`."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(path)


def replay(
    job: StreamingJob, sources: Sequence[ReplaySource], deliveries: int = 3
) -> DataFrame:
    """Replay stored tables through a job in their original arrival order, and return its result.

    Each table is partitioned into deliveries in one pass and staged in the job's directory. Deliveries are moved
    to the landing directory one at a time, and the job restarts from its checkpoint for each, as it would under a
    scheduler. An interrupted replay resumes with the pending deliveries; rerunning a completed one is a no-op.
    """
    spark = job.spark
    replay_dirs = [f"{job.folder}/replay/{i}" for i in range(len(sources))]
    with _STAGING_LOCK, setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
    ):
        streams = run_concurrently(
            *(
                partial(_stage_source, source, deliveries, path)
                for source, path in zip(sources, replay_dirs)
            )
        )
    for delivery in range(deliveries):
        for replay_dir in replay_dirs:
            if folders.exists(
                spark, staged_path := f"{replay_dir}/waiting/delivery={delivery}"
            ):
                folders.move(spark, staged_path, f"{replay_dir}/landed/{delivery}")
        job.start(*streams).awaitTermination()
    return job.result()


def _stage_source(feed: ReplaySource, deliveries: int, area: str) -> DataFrame:
    """Stage a source's deliveries unless already staged, and return a stream over its landing directory."""
    spark = feed.rows.sparkSession
    ready_marker = f"{area}/landed/_READY"
    if not folders.exists(spark, ready_marker):
        indexed_df = feed.rows.withColumn(
            "delivery", _assign_delivery_index(feed, deliveries)
        )
        indexed_df.write.mode("overwrite").partitionBy("delivery").parquet(
            f"{area}/waiting"
        )
        folders.touch(spark, ready_marker)
    return read_parquet_stream(spark, f"{area}/landed", feed.rows.schema)


def _assign_delivery_index(feed: ReplaySource, deliveries: int) -> Column:
    """Bin the arrival column into equal-width ranges numbered from 0. Nulls go into the first bin."""
    low, high = feed.rows.selectExpr(
        *(f"coalesce({agg}({feed.arrival}), 0)" for agg in ("min", "max"))
    ).first()
    return F.expr(
        f"coalesce(({feed.arrival} - {low}L) * {deliveries} DIV {high - low + 1}, 0)"
    )
