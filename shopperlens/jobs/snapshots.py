"""Point-in-time segment snapshots and per-household segment history."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopperlens.analyses.segments import (
    SEGMENT_COLUMNS,
    SEGMENT_DDL,
    segment_snapshots,
)
from shopperlens.operators.frames import create_local_dataframe
from shopperlens.sources import folders
from shopperlens.sources.stored import UpsertTable


class SnapshotTable:
    """Point-in-time segment snapshots, partitioned by `snapshot_day`.

    A partition is complete once it has a `_SUCCESS` marker, which is written after Spark commits it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._path = f"{base_dir}/snapshots"

    def days(self) -> list[int]:
        """Return the days that have a complete snapshot, in ascending order."""
        markers = folders.glob_paths(self._spark, f"{self._partition('*')}/_SUCCESS")
        return sorted(
            int(re.search(r"=(-?\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def backfill(self, lines: DataFrame, days: Sequence[int]) -> None:
        """Build any missing or incomplete snapshots for the given days."""
        if missing_days := sorted(set(days) - set(self.days())):
            self.rebuild(lines, missing_days)

    def rebuild(self, lines: DataFrame, days: Sequence[int]) -> None:
        """Build the snapshots for the given days together, overwriting only their partitions."""
        snapshots = segment_snapshots(lines, days)
        writer = snapshots.write.partitionBy("snapshot_day").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self._path)
        # Dynamic overwrite skips days with no rows, so a leftover marker identifies a stale partition to clear.
        for day in set(days) & set(self.days()):
            snapshots.drop("snapshot_day").filter("false").write.mode(
                "overwrite"
            ).parquet(self._partition(day))
        for day in days:
            folders.touch(self._spark, f"{self._partition(day)}/_SUCCESS")

    def read(self, days: Sequence[int] | None = None) -> DataFrame:
        """Read the snapshots for the given days, defaulting to all complete snapshots."""
        schema = f"snapshot_day int, {SEGMENT_DDL}"
        paths = [
            self._partition(day) for day in (self.days() if days is None else days)
        ]
        if not paths:
            return create_local_dataframe(self._spark, [], schema)
        snapshots = (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*paths)
        )
        return snapshots.select("snapshot_day", *SEGMENT_COLUMNS)

    def _partition(self, day: int | str) -> str:
        return f"{self._path}/snapshot_day={day}"


class SegmentHistory:
    """A type 2 slowly changing dimension (SCD2) with one row per household and continuous period in a segment."""

    def __init__(self, spark: SparkSession, base_dir: str):
        key_ddl = "household_key bigint, valid_from_day int"
        value_ddl = "valid_to_day int, segment string"
        self._table = UpsertTable(spark, f"{base_dir}/history", key_ddl, value_ddl)

    def apply(self, snapshot_day: int, segments: DataFrame) -> None:
        """Close the current row and insert a new one for each household whose segment has changed.

        Snapshots must be applied in ascending order; reapplying one is a no-op.
        """
        current = (
            self.read().filter("is_current").withColumnRenamed("segment", "old_segment")
        )
        new_row_sql = f"{snapshot_day}, NULL, segment"
        closed_row_sql = f"valid_from_day, {snapshot_day}, old_segment"
        changes = (
            segments.join(current, "household_key", "left")
            .filter("old_segment IS DISTINCT FROM segment")
            .selectExpr(
                "household_key",
                f"stack(2, {new_row_sql}, {closed_row_sql}) AS (valid_from_day, valid_to_day, segment)",
            )
            .filter("valid_from_day IS NOT NULL")
        )
        self._table.merge(snapshot_day, changes)

    def read(self) -> DataFrame:
        """Read the full history. `valid_to_day` is exclusive, and is null for the current row."""
        return self._table.read().selectExpr("*", "valid_to_day IS NULL AS is_current")
