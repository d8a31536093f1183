"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamingJob(ABC):
    """A job that merges micro-batches into the tables under `folder`. `inputs` lists its streaming source tables."""

    inputs: tuple[str, ...] = ("basket_lines",)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        By default it processes the available data and stops. Set `every` to a trigger interval, such as
        "5 minutes", to keep it running.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.merge)
            .trigger(**trigger)
            .start()
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to `merge`. Defaults to the single input stream."""
        (stream,) = streams
        return stream

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Must be idempotent when retried after a complete or partial attempt."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""
