"""Tests for batch job outputs, idempotency and recovery from interrupted runs."""

from pathlib import Path

import pandas as pd
import pytest

from shopperlens.analyses.activity import household_metrics
from shopperlens.analyses.segments import segment_households
from shopperlens.errors import DataCheckError
from shopperlens.jobs.export import (
    EXPORT_NAME,
    export_segments,
    read_export,
    verify_export,
)
from shopperlens.jobs.frozen_edges import save_edges, score_with_saved_edges
from shopperlens.jobs.full_analysis import REQUIRED_COLUMNS, read_report, run_analysis
from shopperlens.jobs.resent_lines import remove_resent_lines
from shopperlens.jobs.segment_table import SegmentTable
from shopperlens.jobs.snapshots import SegmentHistory, SnapshotTable
from shopperlens.jobs.till_uploads import TillStore
from shopperlens.operators.frames import create_local_dataframe
from shopperlens.plans import (
    campaigns_sql,
    coupons_sql,
    demographics_sql,
    loading,
    loading_sql,
    maintenance,
    maintenance_sql,
    quality_sql,
    scoring,
    scoring_sql,
)
from shopperlens.plans.common import LAST_DAY_SETTING, Calendar
from shopperlens.sources.tables import Tables
from tests import datasets
from tests.datasets import line
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    stop_during_write,
    table,
)


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_full_analysis_overwrites_stale_and_partial_outputs(
    spark, awkward_dir, tmp_path
):
    # Simulate partial output from an interrupted run.
    for stale_path in (
        f"{EXPORT_NAME}/part-9.csv",
        "reports/line_values/part-9",
        "reports/data_quality/_temporary/0",
    ):
        (tmp_path / stale_path).parent.mkdir(parents=True)
        (tmp_path / stale_path).write_text("half a row")

    summary_df = loading.full_analysis_run(spark, awkward_dir, str(tmp_path))

    assert_same_table(summary_df, run_sql(awkward_dir, loading_sql.FULL_ANALYSIS_RUN))
    assert_same_table(
        read_export(spark, str(tmp_path)),
        run_sql(awkward_dir, loading_sql.SEGMENTS_EXPORT),
    )
    report_queries = {
        "data_quality": quality_sql.DATA_QUALITY_REPORT,
        "line_values": quality_sql.LINE_VALUE_SUMMARY,
        "household_metrics": scoring_sql.RFM_METRIC_SUMMARY,
        "segmentation_audit": scoring_sql.SEGMENTATION_AUDIT,
        "score_bucket_sizes": scoring_sql.SCORE_BUCKET_SIZES,
        "score_distribution": scoring_sql.SCORE_DISTRIBUTION,
        "demographic_mix": demographics_sql.DEMOGRAPHIC_MIX_REPORT,
        "targeting_gap": campaigns_sql.SEGMENT_TARGETING_GAP,
        "redemption_concentration": coupons_sql.REDEMPTION_CONCENTRATION,
    }
    for name, sql in report_queries.items():
        assert_same_table(
            read_report(spark, str(tmp_path), name), run_sql(awkward_dir, sql)
        )


@pytest.mark.parametrize(
    "lines",
    [[], [line(1, 1, 5, 2)] * 2 + [line(2, None, 6, None), line(2, 3, None, 0)]],
)
def test_source_shapes_include_duplicates_incomplete_lines_and_empty_tables(
    spark, tmp_path, lines
):
    tables = {"basket_lines": lines, "campaign_targets": [(1, 1, None)] * 3}
    run_analysis(
        spark,
        datasets.write(tmp_path / "in", tables),
        str(tmp_path / "out"),
        reference_day=712,
    )
    shapes_df = read_report(spark, str(tmp_path / "out"), "source_shapes")
    assert shapes_df.dtypes == [
        ("table_name", "string"),
        ("n_rows", "bigint"),
        ("n_cols", "int"),
    ]
    assert collect_sorted_rows(shapes_df) == sorted(
        (name, len(tables.get(name, [])), len(columns))
        for name, columns in REQUIRED_COLUMNS.items()
    )


def test_export_writes_plain_csv_readable_by_pandas(spark, awkward_dir, tmp_path):
    segments_df = scoring.rfm_segments(spark, awkward_dir)
    demographics_df = Tables(spark, awkward_dir).demographics
    (tmp_path / "notes.txt").write_text("not ours")
    export_segments(segments_df.where("r_score = 1"), demographics_df, str(tmp_path))
    segment_counts = export_segments(
        segments_df, demographics_df, str(tmp_path), single_file=True
    )

    (csv_path,) = list_data_files(tmp_path)
    exported = pd.read_csv(csv_path, keep_default_na=False, dtype={"AGE_DESC": str})
    expected = (
        run_sql(awkward_dir, loading_sql.SEGMENTS_EXPORT)
        .sort_by("household_key")
        .to_pandas()
    )
    assert ",".join(exported.columns) == (
        "household_key,recency_days,frequency,monetary,R,F,M,RFM_Score,segment,INCOME_DESC,HOUSEHOLD_SIZE_DESC,"
        "AGE_DESC,MARITAL_STATUS_CODE,HH_COMP_DESC,KID_CATEGORY_DESC"
    )
    assert list(exported.household_key) == list(expected.household_key)
    assert list(exported.AGE_DESC) == list(expected.age_desc.fillna(""))
    assert segment_counts == expected.segment.value_counts().to_dict()
    assert (tmp_path / "notes.txt").exists()

    csv_path.with_name("part-again.csv").write_bytes(csv_path.read_bytes())
    with pytest.raises(
        DataCheckError, match=f"{2 * len(expected)} rows for {len(expected)} households"
    ):
        verify_export(spark, str(tmp_path), len(expected))


def test_upload_ingestion_is_idempotent_and_atomic(spark, tmp_path):
    # Synthetic uploads with one malformed line per quarantine reason.
    first_upload = (
        1,
        "a.csv",
        1,
        'DAY,household_key,basket_id,SALES_VALUE\r\n3,1,2," 4.5 "\n\n3,1\nx,1,2,y\n3,1,2,1e3\n',
    )
    second_upload = (2, "a.csv", 2, "household_key,basket_id,day\n7,8,9")
    store = TillStore(spark, str(tmp_path))
    store.load(table(spark, "till_files", [first_upload]))
    with stop_during_write(3):
        store.load(table(spark, "till_files", [first_upload, second_upload]))
    assert store.lines().count() == 1

    for _ in range(2):
        store.load(table(spark, "till_files", [first_upload, second_upload]))
    assert collect_sorted_rows(store.lines()) == [
        (1, 2, 1, 2, 3, 4.5, None, None, None),
        (2, 2, 7, 8, 9, None, None, None, None),
    ]
    assert collect_sorted_rows(store.quarantine()) == [
        (1, 4, "shape", "3,1"),
        (1, 5, "key", "x,1,2,y"),
        (1, 6, "money", "3,1,2,1e3"),
    ]


def test_deduplication_removes_resent_lines_and_keeps_double_scans(spark, tmp_path):
    rows = [line(1, 1, 5, None, load_day=day) for day in (9, 5, 5, 700)] + [
        line(1, 1, 5, 2, load_day=9)
    ]
    deduped_df, dropped_count = remove_resent_lines(
        table(spark, "basket_lines", rows), f"{tmp_path}/once"
    )
    assert (
        collect_sorted_rows(deduped_df, "sales_value", "load_day"),
        dropped_count,
    ) == ([(None, 5), (None, 5), (2, 9)], 2)
    rerun_df, dropped_count = remove_resent_lines(deduped_df, f"{tmp_path}/twice")
    assert (collect_sorted_rows(rerun_df), dropped_count) == (
        collect_sorted_rows(deduped_df),
        0,
    )


@pytest.mark.parametrize("write", [3, 4])
def test_metrics_merge_resumes_and_ignores_replays(spark, awkward_dir, tmp_path, write):
    with stop_during_write(write):
        maintenance.incremental_metrics_merge(spark, awkward_dir, str(tmp_path))
    maintenance.incremental_metrics_merge(spark, awkward_dir, str(tmp_path))
    written_files = list_data_files(tmp_path)
    replayed_df = maintenance.incremental_metrics_merge(
        spark, awkward_dir, str(tmp_path)
    )
    assert list_data_files(tmp_path) == written_files
    assert_same_table(
        replayed_df, run_sql(awkward_dir, maintenance_sql.INCREMENTAL_METRICS_MERGE)
    )


def test_upsert_resumes_and_change_file_excludes_unchanged_rows(
    spark, awkward_dir, tmp_path
):
    with stop_during_write(2):
        maintenance.segment_table_upsert(spark, awkward_dir, str(tmp_path))
    result_df = maintenance.segment_table_upsert(spark, awkward_dir, str(tmp_path))
    assert_same_table(
        result_df, run_sql(awkward_dir, maintenance_sql.SEGMENT_TABLE_UPSERT)
    )

    segment_table = SegmentTable(spark, str(tmp_path))
    assert collect_sorted_rows(segment_table.changes(2)) == collect_sorted_rows(
        result_df.where("action != 'unchanged'")
    )
    rows_before = collect_sorted_rows(segment_table.read())
    segment_table.upsert(
        scoring.rfm_segments(spark, awkward_dir).where("household_key > 0")
    )
    assert (
        segment_table.runs() == [1, 2]
        and collect_sorted_rows(segment_table.read()) == rows_before
    )


def test_upsert_rerun_applies_late_arriving_lines_and_is_idempotent(spark, tmp_path):
    def run_upsert(lines: list[tuple]) -> dict[int, str]:
        data_dir = datasets.write(tmp_path / "data", {"basket_lines": lines})
        result_df = maintenance.segment_table_upsert(
            spark, data_dir, str(tmp_path / "out")
        )
        return dict(
            collect_sorted_rows(
                result_df.where("action != 'unchanged'"), "household_key", "action"
            )
        )

    initial_lines = [line(key, key, 10 * key, key) for key in range(1, 11)]
    late_lines = [
        line(11, 11, 700, 50, load_day=720),
        line(1, 12, 701, 60, load_day=720),
    ]
    assert run_upsert(initial_lines) == {}
    changes = run_upsert(initial_lines + late_lines)
    assert (changes[11], changes[1]) == ("inserted", "updated")
    written_files = list_data_files(tmp_path / "out")
    assert (
        run_upsert(initial_lines + late_lines) == changes
        and list_data_files(tmp_path / "out") == written_files
    )


def test_metrics_merge_rejects_delivery_number_reused_for_different_days(
    spark, empty_dir, tmp_path
):
    maintenance.incremental_metrics_merge(spark, empty_dir, str(tmp_path))
    later_session = spark.newSession()
    later_session.conf.set(LAST_DAY_SETTING, "720")
    with pytest.raises(DataCheckError, match="Delivery 0 is already merged"):
        maintenance.incremental_metrics_merge(later_session, empty_dir, str(tmp_path))


def test_backfill_builds_only_missing_snapshots(spark, awkward_dir, tmp_path):
    lines_df = Tables(spark, awkward_dir).purchases()
    snapshots = SnapshotTable(spark, str(tmp_path))
    snapshots.backfill(lines_df, [-500, 74, 711])
    # Simulate an incomplete snapshot partition from an interrupted write.
    incomplete_partition = tmp_path / "snapshots" / "snapshot_day=165"
    incomplete_partition.mkdir()
    committed_files = list_data_files(tmp_path)
    (incomplete_partition / "part-0.parquet").write_text("half a file")
    assert snapshots.days() == [-500, 74, 711]

    snapshots.backfill(lines_df, Calendar.of(spark).quarter_ends(8))
    assert committed_files < list_data_files(tmp_path)
    other_partition_files = list_data_files(tmp_path) - list_data_files(
        incomplete_partition
    )
    snapshots.rebuild(lines_df, [165])
    assert other_partition_files == list_data_files(tmp_path) - list_data_files(
        incomplete_partition
    )
    assert_same_table(
        snapshots.read(),
        run_sql(awkward_dir, maintenance_sql.SEGMENT_SNAPSHOT_BACKFILL),
    )

    snapshots.rebuild(lines_df.where("day > 100"), [74])
    assert 74 in snapshots.days() and snapshots.read([74]).isEmpty()


def test_history_adds_scd2_row_per_change_and_ignores_replays(spark, tmp_path):
    history = SegmentHistory(spark, str(tmp_path))
    for day, labels in [
        (10, "A"),
        (20, "BA"),
        (30, "BA"),
        (40, "AA"),
        (40, "AA"),
        (20, "BA"),
    ]:
        history.apply(
            day,
            create_local_dataframe(
                spark, enumerate(labels), "household_key long, segment string"
            ),
        )
    assert collect_sorted_rows(history.read()) == [
        (0, 10, 20, "A", False),
        (0, 20, 40, "B", False),
        (0, 40, None, "A", True),
        (1, 20, None, "A", True),
    ]


def test_frozen_edges_detect_drift_hidden_by_relative_scores(spark, tmp_path):
    def make_lines(spend_factor: int):
        return table(
            spark,
            "basket_lines",
            [line(key, key, key, spend_factor * key) for key in range(1, 11)],
        )

    edges_df = save_edges(household_metrics(make_lines(10), 11), str(tmp_path))
    assert collect_sorted_rows(
        edges_df.where("metric = 'monetary'"), "edge", "value"
    ) == [(1, 20), (2, 40), (3, 60), (4, 80)]
    scores_df = score_with_saved_edges(
        household_metrics(make_lines(1), 11), str(tmp_path)
    )
    assert set(collect_sorted_rows(scores_df, "m_score")) == {(1,)}
    assert (
        len(set(collect_sorted_rows(segment_households(make_lines(1)), "m_score"))) == 5
    )
