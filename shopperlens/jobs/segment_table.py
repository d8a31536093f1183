"""The published segment table and its per-run change log for downstream systems."""

from pyspark.sql import DataFrame, SparkSession

from shopperlens.analyses.scoring import SCORES
from shopperlens.operators.execution import materialize
from shopperlens.sources.stored import UpsertTable

_PUBLISHED_COLUMNS = ("household_key", *SCORES, "segment")


class SegmentTable:
    """Scores and segment per household. Each upsert is also the run's change log, so the two stay consistent."""

    def __init__(self, spark: SparkSession, base_dir: str):
        value_ddl = "r_score int, f_score int, m_score int, segment string, previous_segment string, action string"
        self._table = UpsertTable(
            spark, f"{base_dir}/segments", "household_key bigint", value_ddl
        )

    def upsert(self, segments: DataFrame, record_unchanged: bool = False) -> None:
        """Insert new households and update those whose scores or segment changed, as a new run. Never deletes.

        If nothing changed, as in a replay, no run is recorded unless `record_unchanged` forces an empty one.
        """
        scores_struct = f"struct({', '.join(SCORES)}, segment)"
        published = self.read().selectExpr(
            "household_key", f"{scores_struct} AS published"
        )
        changes = materialize(
            segments.join(published, "household_key", "left")
            .filter(f"published IS NULL OR published != {scores_struct}")
            .selectExpr(
                *_PUBLISHED_COLUMNS,
                "published.segment AS previous_segment",
                "IF(published IS NULL, 'inserted', 'updated') AS action",
            )
        )
        if record_unchanged or not changes.isEmpty():
            self._table.merge(max(self.runs(), default=0) + 1, changes)

    def runs(self) -> list[int]:
        """Return the IDs of the applied runs in ascending order."""
        return self._table.changes.batches()

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._table.read().select(*_PUBLISHED_COLUMNS)

    def changes(self, run_id: int) -> DataFrame:
        """Return the households inserted or updated by a run, with their `previous_segment`."""
        return self._table.changes.read([run_id]).drop("batch")

    def with_last_changes(self) -> DataFrame:
        """Return all households with their `previous_segment` and `action` for the latest run."""
        latest_changes = self._table.changes.read(self.runs()[-1:])
        actions = latest_changes.select("household_key", "previous_segment", "action")
        households = self.read().join(actions, "household_key", "left")
        return households.selectExpr(
            *_PUBLISHED_COLUMNS,
            "IF(action IS NULL, segment, previous_segment) AS previous_segment",
            "coalesce(action, 'unchanged') AS action",
        )
