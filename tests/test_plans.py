"""Tests for the physical plan properties that the jobs rely on at scale."""

import os
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from shopperlens.analyses.activity import activity_as_of
from shopperlens.jobs import resent_lines
from shopperlens.jobs.full_analysis import run_analysis, segment_summary
from shopperlens.operators import execution, joins
from shopperlens.plans import coupons, dashboard, lifecycle, loading
from shopperlens.plans.campaigns import campaign_response_flags
from shopperlens.plans.quality import (
    clean_discounts,
    line_value_summary,
    quantile_by_value,
)
from shopperlens.plans.scoring import rfm_metrics, rfm_segments
from shopperlens.sources.folders import new_temp_path
from shopperlens.sources.tables import Tables
from tests.support import get_physical_plan


def get_shuffle_keys(df) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(
            r"hashpartitioning\((.*?)\), ENSURE", get_physical_plan(df)
        )
    ]


def get_scanned_columns(df) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (.*)", get_physical_plan(df))
    ]


def get_shuffle_partition_counts(df, key: str) -> list[int]:
    return [
        int(count)
        for count in re.findall(
            rf"hashpartitioning\([^)]*{key}#[^)]*, (\d+)\)", get_physical_plan(df)
        )
    ]


@pytest.fixture
def lines_for_twenty_partitions(awkward_dir, monkeypatch):
    file_size = os.path.getsize(f"{awkward_dir}/basket_lines.parquet")
    monkeypatch.setattr(
        execution, "_FILE_BYTES_PER_PARTITION", file_size // 20, raising=False
    )
    return awkward_dir


def test_purchase_history_shuffle_partitions_scale_with_input_size(
    spark, lines_for_twenty_partitions
):
    report_df = coupons.coupon_loyalty_report(spark, lines_for_twenty_partitions)
    assert get_shuffle_partition_counts(report_df, "product_id") == [20, 20]


def test_resent_line_removal_uses_one_shuffle_scaled_to_input_size(
    spark, lines_for_twenty_partitions
):
    with mock.patch.object(
        resent_lines, "materialize", wraps=execution.materialize
    ) as materialize_spy:
        loading.resent_line_removal(spark, lines_for_twenty_partitions)
    assert get_shuffle_partition_counts(
        materialize_spy.call_args.args[0].select("*"), "basket_id"
    ) == [20]


def test_metrics_scan_four_columns_once_and_preaggregate_by_basket(spark, sample_dir):
    metrics_df = rfm_metrics(spark, sample_dir)
    assert get_scanned_columns(metrics_df) == [
        ["household_key", "basket_id", "day", "sales_value"]
    ]
    assert get_shuffle_keys(metrics_df) == [
        ["household_key", "basket_id"],
        ["household_key"],
    ]


def test_reusing_segments_avoids_source_scan_and_shuffle(spark, sample_dir):
    plan = get_physical_plan(rfm_segments(spark, sample_dir))
    assert "parquet" not in plan and "Exchange" not in plan


def test_labelling_lines_avoids_shuffle(spark, sample_dir):
    for query in (quantile_by_value, clean_discounts):
        assert "Exchange" not in get_physical_plan(query(spark, sample_dir))


def test_lines_are_aggregated_to_visits_before_joining_mailings(cluster, sample_dir):
    flags_df = campaign_response_flags(cluster, sample_dir)
    assert ["household_key", "day"] in get_scanned_columns(flags_df)
    assert ["household_key", "day"] in get_shuffle_keys(flags_df)


def test_cutoff_and_key_range_filters_are_pushed_down(spark, sample_dir):
    lines_df = Tables(spark, sample_dir).purchases()
    assert (
        get_physical_plan(activity_as_of(lines_df, [100, 300])).count(
            "LessThanOrEqual(day,300)"
        )
        == 2
    )
    incoming_df = spark.range(40, 51).selectExpr("id AS basket_id")
    pruned_plan = get_physical_plan(
        joins.prune_by_key_ranges(lines_df, incoming_df, "basket_id")
    )
    assert (
        "GreaterThanOrEqual(basket_id,40), LessThanOrEqual(basket_id,50)" in pruned_plan
    )


def test_late_arriving_basket_does_not_widen_scanned_key_range(spark):
    incoming_df = spark.range(90_000, 100_000).union(spark.range(5, 6))
    assert (
        joins.prune_by_key_ranges(spark.range(100_000), incoming_df, "id").count()
        == 10_001
    )


def whole_analysis(spark, data_dir):
    output_dir = new_temp_path(spark, "output")
    run_analysis(spark, data_dir, output_dir, reference_day=712)
    return segment_summary(spark, output_dir)


@pytest.mark.parametrize(
    ("query", "passes"),
    [
        (dashboard.segment_product_mix, 2),
        (dashboard.segment_top_products, 2),
        (dashboard.segment_category_affinity, 2),
        (dashboard.segment_slicer_cube, 2),
        (dashboard.frequent_category_sets, 1),
        (dashboard.revenue_bridge, 1),
        (lifecycle.winback_audience, 2),
        (loading.resent_line_removal, 1),
        (line_value_summary, 1),
        (whole_analysis, 5),
    ],
)
def test_basket_lines_scan_count_when_only_catalogue_is_broadcastable(
    cluster, awkward_dir, query, passes
):
    rows_read = cluster.sparkContext.accumulator(0)
    original_read = Tables.read
    count_row_udf = F.udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()

    def read_and_count_rows(tables: Tables, name: str, columns=None):
        df = original_read(tables, name, columns)
        return df.filter(count_row_udf()) if name == "basket_lines" else df

    with (
        mock.patch.object(Tables, "read", read_and_count_rows),
        mock.patch.object(
            joins, "fits_broadcast", lambda lookup_df: "product_id" in lookup_df.columns
        ),
    ):
        query(cluster, awkward_dir).collect()
    assert rows_read.value == passes * Tables(cluster, awkward_dir).lines.count()
