"""Tests for the command-line interface."""

import shutil

import pytest

from shopperlens.cli import main
from shopperlens.jobs.export import read_export
from shopperlens.plans import common_sql, maintenance_sql, streams_sql
from shopperlens.plans.common import LAST_DAY_SETTING
from shopperlens.streaming.redemption_trips import RedemptionMatcher
from tests.support import assert_same_table, collect_sorted_rows, run_sql


def test_list_and_run(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert "rfm_segments" in capsys.readouterr().out
    try:
        main(["run", "rfm_metrics", awkward_dir, str(tmp_path), "--last-day", "800"])
    finally:
        spark.conf.unset(LAST_DAY_SETTING)
    output_df = spark.read.parquet(str(tmp_path / "rfm_metrics"))
    assert_same_table(
        output_df, run_sql(awkward_dir, common_sql.metrics_sql(reference_day=801))
    )


def test_analyse_reads_csv_files_with_only_required_columns(spark, tmp_path):
    sources = {
        "receipts": "household_key,BASKET_ID,DAY,WEEK_NO,SALES_VALUE,RETAIL_DISC,COUPON_DISC,COUPON_MATCH_DISC\n"
        "1,10,5,1,2.5,0,0,0\n2,11,9,2,4,-0.6,NA,0\n2,12,8,2,1,0,0,0\n",
        "demographics": "AGE_DESC,MARITAL_STATUS_CODE,INCOME_DESC,HH_COMP_DESC,HOUSEHOLD_SIZE_DESC,KID_CATEGORY_DESC,"
        "household_key\n65+,A,35-49K,Couple,2,NA,2\n",
        "campaigns": "CAMPAIGN,START_DAY,END_DAY\n1,1,8\n",
        "campaign_targets": "DESCRIPTION,household_key,CAMPAIGN\nMailer,2,1\n",
        "coupon_redemptions": "household_key,COUPON_UPC\n",
    }
    for name, text in sources.items():
        (tmp_path / f"{name}.csv").write_text(text)
    output_dir = str(tmp_path / "out put")
    main(
        [
            "analyse",
            str(tmp_path),
            output_dir,
            "--file-name",
            "basket_lines",
            "receipts",
            "--null-token",
            "NA",
        ]
    )
    assert collect_sorted_rows(read_export(spark, output_dir)) == [
        (1, 5, 1, 2.5, 1, 1, 1, 3, "Lost", None, None, None, None, None, None),
        (
            2,
            1,
            2,
            5,
            5,
            5,
            5,
            15,
            "Champions",
            "35-49K",
            "2",
            "65+",
            "A",
            "Couple",
            None,
        ),
    ]


def test_analyse_reports_missing_source(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["analyse", str(tmp_path), str(tmp_path / "out")])
    assert (
        exc_info.value.code == 1
        and "basket_lines is missing" in capsys.readouterr().err
    )


def test_merge_is_idempotent_per_delivery(spark, awkward_dir, tmp_path):
    for _ in range(2):
        main(["merge", awkward_dir, str(tmp_path), "--delivery", "7"])
    output_df = spark.read.parquet(str(tmp_path / "household_metrics"))
    assert_same_table(
        output_df, run_sql(awkward_dir, maintenance_sql.INCREMENTAL_METRICS_MERGE)
    )


def test_stream_processes_available_files(spark, awkward_dir, tmp_path):
    for name in RedemptionMatcher.inputs:
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copy(f"{awkward_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    main(
        [
            "stream",
            "redemption-trips",
            str(tmp_path),
            str(tmp_path / "job"),
            "--batch-bytes",
            "1000",
        ]
    )
    matches_df = RedemptionMatcher(spark, str(tmp_path / "job")).result()
    assert_same_table(
        matches_df, run_sql(awkward_dir, streams_sql.STREAM_REDEMPTION_TRIPS)
    )
