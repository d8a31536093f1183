"""Tests that streaming jobs match the batch result regardless of batch boundaries, arrival order and restarts."""

import random
import time
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopperlens.plans import streams_sql
from shopperlens.plans.streams import stream_weekly_revenue
from shopperlens.sources.schemas import TABLE_SCHEMAS
from shopperlens.sources.stored import AppendOnlyTable
from shopperlens.sources.tables import Tables
from shopperlens.streaming.baskets import BasketAggregator
from shopperlens.streaming.campaigns import ResponseTracker
from shopperlens.streaming.lapse_alerts import LapseAlerts
from shopperlens.streaming.redemption_trips import RedemptionMatcher
from shopperlens.streaming.replay import ReplaySource, read_parquet_stream, replay
from shopperlens.streaming.segments import SegmentRefresh
from shopperlens.streaming.weekly_revenue import WeeklyRevenue
from tests.datasets import ARROW_SCHEMAS, generate_edge_case_tables, line
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    stop_during_write,
    table,
)


class LandingZone:
    """An input directory for one table, read as a Parquet stream."""

    def __init__(self, spark, base_dir: Path, table_name: str = "basket_lines"):
        self.name = table_name
        self._folder = base_dir / table_name
        self._folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self._folder), TABLE_SCHEMAS[table_name]
        )

    def deliver(self, rows: list[tuple]) -> None:
        schema = ARROW_SCHEMAS[self.name]
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(
            arrow_table, self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )


JOBS = {
    "segments": (
        lambda spark, output_dir, _: SegmentRefresh(spark, output_dir, 712),
        streams_sql.STREAM_SEGMENT_REFRESH,
        3,
    ),
    "weekly": (
        lambda spark, output_dir, _: WeeklyRevenue(spark, output_dir),
        streams_sql.STREAM_WEEKLY_REVENUE,
        2,
    ),
    "baskets": (
        lambda spark, output_dir, _: BasketAggregator(spark, output_dir),
        streams_sql.STREAM_BASKET_TOTALS,
        2,
    ),
    "response": (
        lambda spark, output_dir, tables: ResponseTracker(
            spark, output_dir, tables.targets, tables.campaigns
        ),
        streams_sql.STREAM_CAMPAIGN_RESPONSE,
        1,
    ),
    "redemptions": (
        lambda spark, output_dir, _: RedemptionMatcher(spark, output_dir),
        streams_sql.STREAM_REDEMPTION_TRIPS,
        2,
    ),
    "lapses": (
        lambda spark, output_dir, _: LapseAlerts(spark, output_dir),
        streams_sql.STREAM_LAPSE_ALERTS,
        1,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_batch_result_with_out_of_order_input_and_interrupted_write(
    spark, awkward_dir, tmp_path, name
):
    create_job, reference_sql, writes_per_batch = JOBS[name]
    source_names = (
        ["basket_lines", "coupon_redemptions"]
        if name == "redemptions"
        else ["basket_lines"]
    )
    landing_zones = [LandingZone(spark, tmp_path, source) for source in source_names]
    tables = generate_edge_case_tables()
    for rows in tables.values():
        random.Random(5).shuffle(rows)

    def run_job():
        job = create_job(spark, str(tmp_path / "job"), Tables(spark, awkward_dir))
        job.start(
            *(landing_zone.stream for landing_zone in landing_zones)
        ).awaitTermination()
        return job

    for batch_id in range(3):
        for landing_zone in landing_zones:
            landing_zone.deliver(tables[landing_zone.name][batch_id::3])
        if batch_id == 1:
            with stop_during_write(writes_per_batch):
                run_job()
        job = run_job()
    assert_same_table(job.result(), run_sql(awkward_dir, reference_sql))


def test_replay_resumes_after_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    with stop_during_write(4):
        stream_weekly_revenue(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        totals_df = stream_weekly_revenue(spark, awkward_dir, str(tmp_path))
        assert_same_table(
            totals_df, run_sql(awkward_dir, streams_sql.STREAM_WEEKLY_REVENUE)
        )


def test_basket_aggregator_scans_input_and_stored_lines_once_per_batch(spark, tmp_path):
    input_rows_read = spark.sparkContext.accumulator(0)
    stored_rows_read = spark.sparkContext.accumulator(0)
    original_read = AppendOnlyTable.read

    def track_rows_read(df, accumulator):
        return df.filter(
            F.udf(lambda: accumulator.add(1) is None, "boolean").asNondeterministic()()
        )

    def read_with_tracking(stored_table: AppendOnlyTable, batches=None):
        df = original_read(stored_table, batches)
        return (
            track_rows_read(df, stored_rows_read)
            if batches and "load_day" in df.columns
            else df
        )

    job = BasketAggregator(spark, str(tmp_path))
    lines_df = table(spark, "basket_lines", [line(1, 7, 1, 2)])
    with mock.patch.object(AppendOnlyTable, "read", read_with_tracking):
        job.merge(track_rows_read(lines_df, input_rows_read), 0)
        assert (input_rows_read.value, stored_rows_read.value) == (1, 1)
        job.merge(track_rows_read(lines_df, input_rows_read), 1)
        assert (input_rows_read.value, stored_rows_read.value) == (2, 3)


@pytest.mark.parametrize("stopped_write", [None, 1, 2])
def test_basket_aggregator_handles_empty_batches_duplicates_and_edge_case_ids(
    spark, tmp_path, stopped_write
):
    landing_zone = LandingZone(spark, tmp_path)
    job = BasketAggregator(spark, str(tmp_path / "job"))
    min_long, max_long = -(2**63), 2**63 - 1
    batches = [
        [],
        [line(1, None, 1, 4)],
        [
            line(1, min_long, 1, 2),
            line(1, min_long, 1, 2),
            line(1, 5, 1, None),
            line(1, max_long, 1, 3),
        ],
        [],
        [line(1, min_long, 1, 2, load_day=9), line(1, max_long, 9, -3)],
    ]
    for rows in batches:
        landing_zone.deliver(rows)
        if stopped_write and rows is batches[-1]:
            with stop_during_write(stopped_write):
                job.start(landing_zone.stream).awaitTermination()
        job.start(landing_zone.stream).awaitTermination()
    assert collect_sorted_rows(job.result()) == [
        (None, 1, 0, 4, False),
        (min_long, 2, 1, 4, False),
        (5, 1, 0, 0, True),
        (max_long, 2, 0, 0, True),
    ]


def test_lapse_alerts_are_raised_for_inactive_households_then_updated_and_withdrawn(
    spark, tmp_path
):
    landing_zone = LandingZone(spark, tmp_path)
    job = LapseAlerts(spark, str(tmp_path / "job"))

    def ingest_and_collect_alerts(*visits: tuple[int, int]) -> list[tuple]:
        landing_zone.deliver([line(household, 0, day, 1) for household, day in visits])
        job.start(landing_zone.stream).awaitTermination()
        return collect_sorted_rows(job.result())

    assert ingest_and_collect_alerts((1, 10), (2, 69)) == []
    assert ingest_and_collect_alerts((2, 70)) == [(1, 10, 70, None)]
    assert ingest_and_collect_alerts((1, 100)) == [(1, 10, 70, 100)]
    assert ingest_and_collect_alerts((1, 71)) == [(1, 10, 70, 71)]
    assert ingest_and_collect_alerts((1, 70)) == []
    change_feed_df = job.changes().filter("last_visit_day = 10").orderBy("batch")
    assert [row.status for row in change_feed_df.collect()] == [
        "waiting",
        "raised",
        "raised",
        "raised",
        "withdrawn",
    ]


def test_late_lines_are_routed_to_side_output(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path)
    job = WeeklyRevenue(spark, str(tmp_path / "job"))
    on_time_line = line(1, 1, 1, 3, load_day=14)
    late_line = line(1, 2, 7, 4, load_day=15)
    landing_zone.deliver([on_time_line, late_line])
    query = job.start(landing_zone.stream, every="1 second")
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(job.result()) == [(1, None, 1, 3, 1, 4)]
    assert collect_sorted_rows(job.late_lines()) == [late_line]


def replay_with_incremental_write_check(spark, job, job_dir: Path):
    """Replay 100,000 lines from a single task, failing unless writing starts before the input is exhausted."""

    def yield_and_await_output(batches):
        yield from batches
        staging_dir = job_dir / "replay/0/waiting"
        deadline = time.monotonic() + 20
        while staging_dir.exists() and not any(staging_dir.rglob("part-*")):
            if time.monotonic() > deadline:
                raise TimeoutError("The task holds its rows back.")
            time.sleep(0.1)

    column_exprs = {
        "basket_id": "id div 10",
        "product_id": "id",
        "load_day": "1 + id div 10 % 3 * 10",
    }
    schema = TABLE_SCHEMAS["basket_lines"]
    select_exprs = (
        f"CAST({column_exprs.get(f.name, 1)} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in schema
    )
    lines_df = spark.range(100_000, numPartitions=1).selectExpr(*select_exprs)
    return replay(
        job,
        [ReplaySource(lines_df.mapInArrow(yield_and_await_output, lines_df.schema))],
    )


def test_basket_replay_batches_are_written_incrementally(spark, tmp_path):
    baskets_df = replay_with_incremental_write_check(
        spark, BasketAggregator(spark, str(tmp_path)), tmp_path
    )
    assert collect_sorted_rows(baskets_df) == [
        (basket_id, 10, 0, 10, False) for basket_id in range(10_000)
    ]


def test_weekly_revenue_replay_batches_are_written_incrementally(spark, tmp_path):
    weekly_revenue_df = replay_with_incremental_write_check(
        spark, WeeklyRevenue(spark, str(tmp_path)), tmp_path
    )
    assert collect_sorted_rows(weekly_revenue_df) == [
        (1, 1, 66_670, 66_670, 33_330, 33_330)
    ]
