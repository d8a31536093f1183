"""Plain Parquet tables updated in numbered batches, so that jobs can resume after an interruption.

Each batch has its own partition directory and is committed once Spark writes its `_SUCCESS` marker. A partial
batch is invisible to readers and is overwritten on retry; a committed batch is never written twice. Nothing is
updated in place, so concurrent readers are unaffected. Old directories are left to the storage retention policy.
"""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopperlens.operators.frames import create_local_dataframe
from shopperlens.sources import folders


class AppendOnlyTable:
    """An append-only table partitioned by batch ID, which reads expose as the `batch` column."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(f"{columns}, batch bigint")
        self.columns = self._schema.names[:-1]

    def folder_of(self, batch_id: int | str) -> str:
        """Return the partition directory of a batch."""
        return f"{self._path}/batch={batch_id}"

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        success_markers = folders.glob_paths(
            self._spark, f"{self.folder_of('*')}/_SUCCESS"
        )
        return sorted(
            int(re.search(r"batch=(-?\d+)/_SUCCESS$", marker)[1])
            for marker in success_markers
        )

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return folders.exists(self._spark, f"{self.folder_of(batch_id)}/_SUCCESS")

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        if not self.has(batch_id):
            self.rewrite(batch_id, df)

    def rewrite(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, overwriting any previous attempt."""
        cast_exprs = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self._schema[:-1]
        )
        writer = df.selectExpr(*cast_exprs).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(self.folder_of(batch_id))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            self.folder_of(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return create_local_dataframe(self._spark, [], self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*paths)
        )

    def newest(self) -> DataFrame:
        """Read only the latest batch, for tables in which each batch is a full snapshot."""
        return self.read(self.batches()[-1:]).drop("batch")


def latest(column: str) -> Column:
    """Return the value from the most recent batch. This is the default aggregate for `UpsertTable`."""
    return F.max_by(column, "batch")


class UpsertTable:
    """A merge-on-read table with one row per key, updated by upserting batches of changed rows.

    A merge writes only the changes, so its cost scales with the batch size rather than the table size. `combine`
    maps columns to the aggregate that merges new and stored values (`F.sum`, `F.max`, ...); the default keeps the
    latest value. Every `fold_every` batches the table is compacted into a snapshot, which bounds the read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        values: str,
        combine: Mapping[str, Callable[[str], Column]] | None = None,
        fold_every: int = 10,
    ):
        self.changes = AppendOnlyTable(spark, f"{path}/changes", f"{keys}, {values}")
        self._folded = AppendOnlyTable(spark, f"{path}/folded", f"{keys}, {values}")
        self._keys = StructType.fromDDL(keys).names
        self._combine = dict.fromkeys(
            self.changes.columns[len(self._keys) :], latest
        ) | dict(combine or {})
        self._fold_every = fold_every

    def needs(self, batch_id: int) -> bool:
        """Return whether a batch has yet to be merged. Raise `ValueError` if a new batch ID is out of order."""
        merged_ids = self.changes.batches()
        if batch_id not in merged_ids and merged_ids and batch_id < merged_ids[-1]:
            raise ValueError(
                f"Batch {batch_id} comes too late: batch {merged_ids[-1]} is already merged."
            )
        return batch_id not in merged_ids

    def merge(self, batch_id: int, changes_df: DataFrame) -> None:
        """Upsert a batch, which must have at most one row per key. Replaying a batch is a no-op."""
        if not self.needs(batch_id):
            return
        self.changes.rewrite(batch_id, changes_df)
        _, uncompacted_ids = self._parts()
        if len(uncompacted_ids) >= self._fold_every:
            self._folded.append(batch_id, self.read())

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current row for each key. `key_filter` restricts the keys that are shuffled and merged."""
        grouped = key_filter(self.versions()).groupBy(*self._keys)
        return grouped.agg(
            *(agg_func(name).alias(name) for name, agg_func in self._combine.items())
        )

    def versions(self) -> DataFrame:
        """Return the latest snapshot and subsequent changes unmerged, possibly with multiple rows per key."""
        snapshot_ids, uncompacted_ids = self._parts()
        changes_df = self.changes.read(uncompacted_ids)
        return (
            changes_df.unionByName(self._folded.read(snapshot_ids))
            if snapshot_ids
            else changes_df
        )

    def _parts(self) -> tuple[list[int], list[int]]:
        snapshot_ids = self._folded.batches()[-1:]
        return snapshot_ids, [
            b for b in self.changes.batches() if not snapshot_ids or b > snapshot_ids[0]
        ]
