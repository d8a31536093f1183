"""Refresh household segments from the line item stream."""

from pyspark.sql import DataFrame, SparkSession

from shopperlens.analyses.activity import METRICS
from shopperlens.analyses.scoring import score_households
from shopperlens.analyses.segments import SEGMENT_DDL, with_segment
from shopperlens.jobs.metrics_store import MetricsStore
from shopperlens.sources.stored import AppendOnlyTable
from shopperlens.streaming.job import StreamingJob


class SegmentRefresh(StreamingJob):
    """Merges each batch into the stored metrics, then publishes a full snapshot of the segments.

    Scores are relative, so every household is rescored, using its aggregated metrics rather than its line items.
    """

    def __init__(self, spark: SparkSession, folder: str, reference_day: int):
        super().__init__(spark, folder)
        self._reference_day = reference_day
        self._metrics = MetricsStore(spark, f"{folder}/metrics")
        self._editions = AppendOnlyTable(spark, f"{folder}/segments", SEGMENT_DDL)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._metrics.merge(batch_id, batch_df)
        if not self._editions.has(batch_id):
            metrics_df = self._metrics.metrics(self._reference_day).select(
                "household_key", *METRICS
            )
            self._editions.append(batch_id, with_segment(score_households(metrics_df)))

    def result(self) -> DataFrame:
        return self._editions.newest()
