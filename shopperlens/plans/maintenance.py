"""Incremental table maintenance jobs. Rerun with the same `output_dir`, they resume and add only new data."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from shopperlens.analyses.activity import household_metrics
from shopperlens.analyses.segments import segment_households, with_segment
from shopperlens.jobs.frozen_edges import save_edges, score_with_saved_edges
from shopperlens.jobs.metrics_store import MetricsStore
from shopperlens.jobs.segment_table import SegmentTable
from shopperlens.jobs.snapshots import SegmentHistory, SnapshotTable
from shopperlens.operators.execution import run_concurrently
from shopperlens.plans.common import Calendar, current_metrics, resolve_output_folder
from shopperlens.sources.tables import Tables


def incremental_metrics_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge four batches, split by `load_day` at the last three quarter ends, into the stored household metrics."""
    lines = Tables(spark, data_dir).purchases("load_day")
    store = MetricsStore(spark, resolve_output_folder(spark, output_dir))
    cutoffs = Calendar.of(spark).quarter_ends(3)
    ranges = (
        f"load_day > {lower} AND load_day <= {upper}"
        for lower, upper in pairwise(cutoffs)
    )
    for batch_id, predicate in enumerate(
        [f"load_day <= {cutoffs[0]}", *ranges, f"load_day > {cutoffs[-1]}"]
    ):
        store.merge(batch_id, lines.filter(predicate), scope=predicate)
    return store.metrics(Calendar.of(spark).reference_day)


def segment_table_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the current segments into the published table and return it with the latest changes.

    An empty table is first initialized with segments computed from the lines loaded as of thirty days ago.
    """
    lines = Tables(spark, data_dir).purchases("load_day")
    calendar = Calendar.of(spark)
    table = SegmentTable(spark, resolve_output_folder(spark, output_dir))

    def initialize_if_empty(day: int) -> None:
        if not table.runs():
            loaded_lines = lines.filter(f"load_day <= {day}")
            table.upsert(
                segment_households(loaded_lines, calendar.reference_day),
                record_unchanged=True,
            )

    _, latest_segments = run_concurrently(
        lambda: initialize_if_empty(calendar.last_day - 30),
        lambda: segment_households(lines, calendar.reference_day),
    )
    # Always record the run after the initial load; otherwise every household would show as newly inserted.
    table.upsert(latest_segments, record_unchanged=len(table.runs()) == 1)
    return table.with_last_changes()


def segment_snapshot_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing segment snapshots for the last eight quarter ends."""
    return _backfill_snapshots(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    ).read()


def segment_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the eight quarterly snapshots into each household's segment history (SCD Type 2)."""
    folder = resolve_output_folder(spark, output_dir)
    snapshots = _backfill_snapshots(spark, data_dir, folder)
    history = SegmentHistory(spark, folder)
    for day in snapshots.days():
        history.apply(day, snapshots.read([day]))
    return history.read()


def frozen_edge_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save last quarter's quintile edges and use them to score and segment the current households."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    cutoff = Calendar.of(spark).quarters_ago(1)
    save_edges(
        household_metrics(tables.purchases().filter(f"day <= {cutoff}"), cutoff + 1),
        folder,
    )
    return with_segment(score_with_saved_edges(current_metrics(tables), folder))


def _backfill_snapshots(
    spark: SparkSession, data_dir: str, folder: str
) -> SnapshotTable:
    snapshots = SnapshotTable(spark, folder)
    snapshots.backfill(
        Tables(spark, data_dir).purchases(), Calendar.of(spark).quarter_ends(8)
    )
    return snapshots
