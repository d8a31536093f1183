"""Tests comparing distributed operators with brute-force results on skewed, multi-partition data."""

import random
import threading
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations, combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopperlens.operators import cooccurrence
from shopperlens.operators.cooccurrence import count_co_occurrences
from shopperlens.operators.execution import run_concurrently
from shopperlens.operators.frames import create_local_dataframe, repeat_rows
from shopperlens.operators.itemsets import find_frequent_itemsets
from shopperlens.operators.joins import fits_broadcast, lookup_join, range_join
from shopperlens.operators.nearest import nearest_match
from shopperlens.operators.quantiles import bin_by_rank, bin_by_value, describe
from shopperlens.operators.ranking import (
    collect_rows_at,
    with_position,
    with_running_totals,
)
from tests.datasets import INT_MAX, INT_MIN
from tests.support import configured, get_physical_plan, collect_sorted_rows

SKEWED_SCHEMA = "team string, value int, id int"


def generate_skewed_rows(count: int = 500, seed: int = 0) -> list[tuple]:
    """Generate rows where most belong to one team and about a third share the same value."""
    rng = random.Random(seed)
    rows = [
        (rng.choice("aaaaaaaab"), rng.choice([7, rng.randrange(60), -key]), key)
        for key in range(count)
    ]
    return [*rows, ("alone", 1, count)]


def largest_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_with_position_assigns_global_row_numbers(cluster):
    rows = generate_skewed_rows()
    ranked_df = with_position(
        create_local_dataframe(cluster, rows, SKEWED_SCHEMA), [F.desc("value"), "id"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    assert collect_sorted_rows(ranked_df) == sorted(
        (*row, position, len(rows)) for position, row in enumerate(sorted_rows, 1)
    )
    assert largest_partition_share(ranked_df) < 0.4


def test_positions_and_running_totals_within_groups(cluster):
    rows = sorted(generate_skewed_rows())
    groups = [[row for row in rows if row[0] == team] for team in ("a", "alone", "b")]
    df = create_local_dataframe(cluster, rows, SKEWED_SCHEMA).repartition(3, "id")
    assert collect_sorted_rows(with_position(df, ["value", "id"], ["team"])) == [
        (*row, position, len(group))
        for group in groups
        for position, row in enumerate(group, 1)
    ]
    assert collect_sorted_rows(
        with_running_totals(df, ["id"], ["value", "id"], ["team"])
    ) == [
        (*row, running_total, sum(member[2] for member in group))
        for group in groups
        for row, running_total in zip(group, accumulate(member[2] for member in group))
    ]


def test_collects_rows_at_requested_positions(cluster):
    rows = generate_skewed_rows()
    positions = [1, 2, 2, 125, 126, 250, 251, 400, len(rows)]
    actual = collect_rows_at(
        create_local_dataframe(cluster, rows, SKEWED_SCHEMA),
        ["value", "id"],
        lambda _: positions,
    )
    sorted_rows = sorted(row[1:] for row in rows)
    assert [(row.value, row.id) for row in actual] == [
        sorted_rows[position - 1] for position in positions
    ]
    assert (
        collect_rows_at(
            create_local_dataframe(cluster, [], SKEWED_SCHEMA),
            ["id"],
            lambda count: [count],
        )
        == []
    )


@pytest.mark.parametrize("candidates", [3, 60])
def test_nearest_match_breaks_ties_by_smallest_key(cluster, candidates):
    rows = generate_skewed_rows(200)
    candidate_rows = [
        (team, 2 * (value // 2), 1000 - key)
        for team, value, key in generate_skewed_rows(candidates, seed=1)[:-1]
    ]
    matched_df = nearest_match(
        create_local_dataframe(cluster, rows, SKEWED_SCHEMA),
        create_local_dataframe(cluster, candidate_rows, SKEWED_SCHEMA),
        "value",
        "id",
        ["team"],
    )
    expected = [
        (
            key,
            min(
                (
                    (abs(row[1] - value), row[2])
                    for row in candidate_rows
                    if row[0] == team
                ),
                default=[None],
            )[-1],
        )
        for team, value, key in rows
    ]
    assert (
        collect_sorted_rows(matched_df.selectExpr("id", "nearest.id AS partner"))
        == expected
    )


@pytest.mark.parametrize("places", [None, 2])
def test_describe_matches_pandas(cluster, places):
    rows = [
        (value, None if key % 3 else key, 5 if key == 0 else None, None)
        for _, value, key in generate_skewed_rows(101)
    ]
    columns = ["tied", "gappy", "single", "absent"]
    summary_df = describe(
        create_local_dataframe(
            cluster, rows, ", ".join(f"{name} int" for name in columns)
        ),
        columns,
        places,
    )
    actual = summary_df.toArrow().to_pandas().set_index("column_name").loc[columns]
    expected = pd.DataFrame(rows, columns=columns, dtype=float).describe().T
    np.testing.assert_allclose(
        actual, expected if places is None else expected.round(places)
    )


def test_describe_separates_equal_values_across_column_types(cluster):
    rows = [
        (1, 1, Decimal("1.00")),
        (1, 2**40, Decimal("0.25")),
        (None, None, None),
    ] * 2
    df = create_local_dataframe(
        cluster, rows, "place int, copies bigint, value decimal(28,2)"
    )
    summary_columns = ("column_name", "n", "min", "p50", "max")
    assert collect_sorted_rows(describe(df, df.columns), *summary_columns) == [
        ("copies", 4, 1, 2**39 + 0.5, 2**40),
        ("place", 4, 1, 1, 1),
        ("value", 4, 0.25, 0.625, 1),
    ]
    empty_summary = [(name, 0, None, None, None) for name in sorted(df.columns)]
    assert (
        collect_sorted_rows(describe(df.limit(0), df.columns), *summary_columns)
        == empty_summary
    )


@pytest.mark.parametrize("count", [7, 8, 104])
def test_quantile_bins_match_pandas(cluster, count):
    values = pd.Series(random.Random(count).sample(range(1000), count - 2) + [500, 500])
    df = create_local_dataframe(cluster, enumerate(values), "id int, value int")
    rank_bins, value_bins = (
        pd.qcut(series, 5, labels=False) + 1
        for series in (values.rank(method="first"), values)
    )
    assert collect_sorted_rows(bin_by_rank(df, ["value", "id"]), "id", "bin") == list(
        enumerate(rank_bins)
    )
    assert collect_sorted_rows(bin_by_value(df, "value"), "id", "bin") == list(
        enumerate(value_bins)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join_and_distributes_identical_hot_key_rows(
    cluster, how
):
    facts_df = cluster.range(0, 6000, 1, 24).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 3 WHEN id > 9 THEN id % 700 END AS key"
    )
    lookup_df = create_local_dataframe(
        cluster,
        [(key, -key) for key in range(500)] + [(3, 1), (None, 2)],
        "key int, label int",
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert (
        largest_partition_share(joined_df)
        < 0.45
        < largest_partition_share(facts_df.join(lookup_df, "key", how))
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    small_df, large_df = (
        spark.range(10).selectExpr("id", f"repeat('x', {size}) AS text")
        for size in (1, 1000)
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "2KB"}):
        assert fits_broadcast(small_df) and not fits_broadcast(large_df)
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(spark.range(1000), small_df, ["id"])
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(spark.range(1000), large_df, ["id"])
        )


def test_repeat_rows_distributes_large_repeat_counts_across_partitions(cluster):
    df = create_local_dataframe(
        cluster,
        [("once", 1), ("even", 2000), ("hot", 100_001)],
        "name string, copies long",
    )
    repeated_df = repeat_rows(df, "copies", most=100_001)
    assert collect_sorted_rows(
        repeated_df.groupBy("name").count()
    ) == collect_sorted_rows(df)
    assert largest_partition_share(repeated_df) < 0.4


def test_range_join_avoids_nested_loop_even_for_very_wide_ranges(cluster):
    rng = random.Random(0)
    points = [INT_MIN, INT_MAX, *range(-70, 70)]
    ranges = [(start, start + rng.randrange(-2, 70)) for start in range(-80, 80, 3)]
    ranges += [
        (0, 0),
        (-1, 0),
        (INT_MIN, INT_MAX),
        (3 * INT_MIN, INT_MAX),
        (5, INT_MAX),
    ]
    joined_df = range_join(
        create_local_dataframe(cluster, [(point,) for point in points], "point int"),
        create_local_dataframe(cluster, ranges, "low long, high long"),
        *("point", "low", "high"),
    )
    expected = [
        (point, low, high)
        for point in points
        for low, high in ranges
        if low <= point <= high
    ]
    assert collect_sorted_rows(joined_df) == sorted(expected)
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "Cartesian" not in get_physical_plan(joined_df)


def generate_random_sets(count: int = 400) -> list[list[int]]:
    rng = random.Random(0)
    sets = [
        list({int(rng.expovariate(0.25)) for _ in range(rng.randrange(9))})
        for _ in range(count)
    ]
    return [*sets, list(range(150, -1, -1))]


def enumerate_pairs(items: list) -> list[tuple]:
    return list(combinations_with_replacement(sorted(items), 2))


def test_co_occurrences_are_exact_within_groups(cluster):
    rows = [
        ("ab"[index % 2], [f"é{item}" for item in items])
        for index, items in enumerate(generate_random_sets())
    ]
    expected = Counter(
        (team, *pair) for team, items in rows for pair in enumerate_pairs(items)
    )
    counts_df = count_co_occurrences(
        create_local_dataframe(cluster, rows, "team string, items array<string>"),
        "items",
        "team",
    )
    assert collect_sorted_rows(counts_df) == sorted(
        (*key, count) for key, count in expected.items()
    )


def test_slack_prunes_rare_pairs_within_error_bound(cluster):
    sets = generate_random_sets()
    slack = Fraction(1, 40)
    exact_counts = Counter(pair for items in sets for pair in enumerate_pairs(items))
    df = create_local_dataframe(
        cluster, [(items,) for items in sets], "items array<int>"
    ).repartition(3)
    approx_counts = {
        (a, b): count
        for a, b, count in collect_sorted_rows(
            count_co_occurrences(df, "items", slack=slack)
        )
    }
    assert len(approx_counts) < len(exact_counts) / 20
    assert all(
        0 <= count - approx_counts.get(pair, 0) <= slack * len(sets)
        for pair, count in exact_counts.items()
    )


def test_pair_counts_are_independent_of_batch_size(monkeypatch):
    sets = [sorted(items) for items in generate_random_sets()]
    monkeypatch.setattr(cooccurrence, "_STEP_PRODUCTS", 100)
    batches = list(
        cooccurrence._count_chunk_pairs(
            pa.table({"group": [0] * len(sets), "items": sets}), withheld=2
        )
    )
    actual = sorted(
        (row["item_a"], row["item_b"], row["sets"])
        for batch in batches
        for row in batch.to_pylist()
    )
    exact_counts = Counter(pair for items in sets for pair in enumerate_pairs(items))
    assert len(batches) > 10
    assert actual == sorted(
        (*pair, count) for pair, count in exact_counts.items() if count > 2
    )


def test_frequent_itemsets_match_brute_force_counts(cluster):
    *sets, all_items = generate_random_sets()
    exact_counts = Counter(
        subset
        for items in sets
        for size in range(1, 9)
        for subset in combinations(sorted(items), size)
    )
    expected = sorted(
        (list(subset), count + 1)
        for subset, count in exact_counts.items()
        if count + 1 >= 12
    )
    df = create_local_dataframe(
        cluster, [(items,) for items in [*sets, all_items]], "items array<int>"
    )
    assert max(len(subset) for subset, _ in expected) >= 4
    assert (
        collect_sorted_rows(
            find_frequent_itemsets(df, "items", 12, candidates_per_task=50)
        )
        == expected
    )


def test_frequent_itemsets_have_no_size_limit_and_stay_distributed(spark):
    itemsets_df = find_frequent_itemsets(
        create_local_dataframe(spark, [(list(range(18)),)] * 20, "items array<int>"),
        "items",
        20,
    )
    assert "LocalTableScan" not in get_physical_plan(itemsets_df)
    assert collect_sorted_rows(
        itemsets_df.selectExpr("count(DISTINCT items)", "max(size(items))", "sum(sets)")
    ) == [(2**18 - 1, 18, 20 * (2**18 - 1))]


def test_concurrent_actions_preserve_result_order_and_propagate_job_group_and_errors(
    spark,
):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            lambda: 1, lambda: sc.getLocalProperty("spark.jobGroup.id")
        ) == [1, "nightly"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1, lambda: 1 / 0)


def test_concurrent_actions_have_isolated_local_properties(spark):
    barrier = threading.Barrier(2, timeout=60)

    def set_and_read_label(label: str) -> str:
        spark.sparkContext.setLocalProperty("label", label)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("label")

    assert run_concurrently(
        lambda: set_and_read_label("a"), lambda: set_and_read_label("b")
    ) == ["a", "b"]
