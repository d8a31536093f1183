"""Track campaign responses from the purchase stream."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopperlens.analyses.campaigns import (
    MAILING_KEYS,
    in_window_activity,
    mailed_pairs,
    mailed_windows,
)
from shopperlens.functions.money import total
from shopperlens.operators.execution import materialize
from shopperlens.sources.stored import UpsertTable
from shopperlens.streaming.job import StreamingJob

_INITIAL_BATCH_ID = -1


class ResponseTracker(StreamingJob):
    """Tracks the first response day and revenue within the campaign window for each mailed household and campaign.

    The table is initialized with all mailings as non-responders; mailings and campaigns must not change afterwards.
    Each batch is pre-aggregated to visits before it is joined to the mailings, which a stream-static join could not do.
    """

    def __init__(
        self, spark: SparkSession, folder: str, targets: DataFrame, campaigns: DataFrame
    ):
        super().__init__(spark, folder)
        self._targets = targets
        self._campaigns = campaigns
        self._responses = UpsertTable(
            spark,
            f"{folder}/responses",
            keys="household_key bigint, campaign bigint",
            values="first_response_day int, revenue decimal(28,2)",
            combine={"first_response_day": F.min, "revenue": total},
        )

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        non_responders_df = mailed_pairs(self._targets).selectExpr(
            "*", "NULL AS first_response_day", "0 AS revenue"
        )
        self._responses.merge(_INITIAL_BATCH_ID, non_responders_df)
        return lines_df

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._responses.merge(batch_id, in_window_activity(batch_df, self._windows))

    def result(self) -> DataFrame:
        return self._responses.read().selectExpr(
            *MAILING_KEYS,
            "int(first_response_day IS NOT NULL) AS responded",
            "first_response_day",
            "revenue",
        )

    @cached_property
    def _windows(self) -> DataFrame:
        return materialize(mailed_windows(self._targets, self._campaigns))
