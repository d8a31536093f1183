"""Inactivity alerts for lapsed households."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopperlens.operators.execution import materialize
from shopperlens.operators.frames import combine_summaries, union_by_name
from shopperlens.operators.joins import fits_broadcast
from shopperlens.sources.stored import UpsertTable
from shopperlens.streaming.job import StreamingJob

_LAPSE_KEYS = ["household_key", "last_visit_day"]


class LapseAlerts(StreamingJob):
    """Raises an alert once event time advances `inactivity_days` past a household's visit without another visit.

    The state store holds each household's distinct visit days, so its size is bounded by the number of calendar
    days. The table holds inactivity periods. Each is "waiting" until the stream's latest day reaches the threshold
    and then "raised", even if the household has no new events. It is "withdrawn" when a line, however late it
    arrives, shows that the household had not lapsed.
    """

    def __init__(self, spark: SparkSession, folder: str, inactivity_days: int = 60):
        super().__init__(spark, folder)
        self._silent_days = inactivity_days
        keys_ddl = "household_key bigint, last_visit_day int"
        self._absences = UpsertTable(
            spark, f"{folder}/absences", keys_ddl, "return_day int, status string"
        )

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        """Emit all inactivity periods of the households in each batch, including the open one after the last visit."""
        gaps_sql = "transform(days, (day, place) -> struct(day AS last_visit_day, get(days, place + 1) AS return_day))"
        return (
            lines_df.groupBy("household_key")
            .agg(F.sort_array(F.collect_set("day")).alias("days"))
            .selectExpr("household_key", f"inline({gaps_sql})")
            .filter(
                f"return_day IS NULL OR return_day > last_visit_day + {self._silent_days}L"
            )
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Consuming the batch commits the state store, so materialize it exactly once, even on a replay.
        updates_df = materialize(batch_df)
        if not self._absences.needs(batch_id):
            return
        stored_max_day, batch_max_day = combine_summaries(
            self._absences.versions().selectExpr("max(last_visit_day) AS before"),
            updates_df.selectExpr("max(last_visit_day) AS now"),
        ).first()
        max_days = [
            day for day in (stored_max_day, batch_max_day) if day is not None
        ] or [0]
        was_due, is_due = (
            f"last_visit_day <= {day - self._silent_days}"
            for day in (max_days[0], max(max_days))
        )
        self._absences.merge(batch_id, self._changes(updates_df, was_due, is_due))

    def result(self) -> DataFrame:
        alerts_df = self._absences.read().filter("status = 'raised'")
        return alerts_df.selectExpr(
            *_LAPSE_KEYS,
            f"last_visit_day + {self._silent_days} AS alert_day",
            "return_day",
        )

    def changes(self) -> DataFrame:
        """Return the change feed of inactivity periods, with each row's `batch`, for sending or retracting alerts."""
        return self._absences.changes.read()

    def _changes(self, updates_df: DataFrame, was_due: str, is_due: str) -> DataFrame:
        """Compute the rows to upsert, merging only stored periods that are newly due or whose household was updated."""
        households_df = updates_df.filter("return_day IS NULL").select("household_key")
        if fits_broadcast(households_df):
            households_df = F.broadcast(households_df)
        existing_df = self._absences.read(
            lambda df: df.join(households_df, "household_key", "left_semi")
        )
        status_sql = f"CASE WHEN confirmed IS NULL THEN 'withdrawn' WHEN {is_due} THEN 'raised' ELSE 'waiting' END"
        changed_df = (
            existing_df.filter("status != 'withdrawn'")
            .selectExpr(*_LAPSE_KEYS, "struct(return_day, status) AS old")
            .join(updates_df.selectExpr("*", "true AS confirmed"), _LAPSE_KEYS, "full")
            .withColumn("status", F.expr(status_sql))
            .filter("old IS DISTINCT FROM struct(return_day, status)")
        )
        newly_due_df = self._absences.read(
            lambda df: df.filter(f"{is_due} AND NOT {was_due}")
        )
        raised_df = newly_due_df.filter("status = 'waiting'").join(
            households_df, "household_key", "left_anti"
        )
        return union_by_name(
            [changed_df, raised_df.withColumn("status", F.lit("raised"))]
        )
