"""Tests that approximate and randomized results stay within their documented bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from shopperlens.analyses.activity import household_metrics
from shopperlens.analyses.baskets import frequent_product_pairs
from shopperlens.analyses.campaign_effects import assign_control_group
from shopperlens.analyses.estimates import estimated_scores, value_quantiles
from shopperlens.analyses.holdout import holdout_readout
from shopperlens.analyses.scoring import score_households
from shopperlens.operators.frames import create_local_dataframe
from shopperlens.plans import estimates, quality_sql, scoring_sql
from shopperlens.plans.campaigns import control_group_draw, control_group_readout
from shopperlens.plans.common_sql import WITH_SEGMENTS
from tests.datasets import line
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    run_sql_as_pandas,
    table,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_input_values_within_rank_error(spark, data_dir):
    sources = {
        "sales_value": "basket_lines",
        "basket_total": f"({quality_sql.BASKET_TOTALS})",
        "monetary": f"({scoring_sql.RFM_METRICS})",
    }
    result = collect_sorted_rows(estimates.approx_value_quantiles(spark, data_dir))
    assert len(result) == 27
    for measure, source in sources.items():
        values = sorted(
            run_sql(data_dir, f"SELECT {measure} FROM {source}")[0]
            .drop_null()
            .to_pylist()
        )
        n = len(values)
        quantiles = [row[1:] for row in result if row[0] == measure]
        assert {count for _, count, _ in quantiles} == {n}
        if not values:
            assert {estimate for *_, estimate in quantiles} == {None}
            continue
        assert quantiles == sorted(quantiles, key=lambda row: row[2])
        for percentile, _, estimate in quantiles:
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.001 * n + 1)
                <= n * percentile / 100
                <= max_rank + (0.001 * n + 1)
            )


def test_quantiles_preserve_cents_and_rank_beyond_double_precision(spark):
    amounts = [
        Decimal("1234567890123456.78") + Decimal(cents) / 100 for cents in range(200)
    ]
    lines_df = table(
        spark,
        "basket_lines",
        [line(key, key, 1, amount) for key, amount in enumerate(amounts)],
    )
    for _, percentile, _, estimate in collect_sorted_rows(value_quantiles(lines_df)):
        assert abs(amounts.index(estimate) + 1 - 2 * percentile) <= 1


def test_tied_large_monetary_values_get_the_lowest_score(spark):
    lines_df = table(
        spark,
        "basket_lines",
        [line(key, key, 1, "1234567890123456.01") for key in range(100)],
    )
    assert set(
        collect_sorted_rows(estimated_scores(household_metrics(lines_df, 2)), "m_score")
    ) == {(1,)}


def assert_scores_near_exact(scores: pd.DataFrame, slack: float) -> None:
    n = len(scores)
    scores = scores.assign(
        monetary=scores.monetary.astype(float).fillna(0), r_score=6 - scores.r_score
    )
    for metric, score_column in [
        ("recency_days", "r_score"),
        ("frequency", "f_score"),
        ("monetary", "m_score"),
    ]:
        sorted_scores = scores.sort_values([metric, "household_key"])
        ranks = sorted_scores[metric].rank(
            method="min" if metric == "monetary" else "first"
        )
        min_score, max_score = (
            (-(-5 * ((ranks + shift).clip(1, n) - 1) // max(n - 1, 1))).clip(lower=1)
            for shift in (-slack, slack)
        )
        assert sorted_scores[score_column].is_monotonic_increasing
        assert sorted_scores[score_column].between(min_score, max_score).all()
    assert (scores.groupby("monetary").m_score.nunique() == 1).all()


def test_estimated_scores_keep_exact_metrics_and_differ_only_near_bin_edges(
    spark, data_dir
):
    scores_df = estimates.approx_rfm_scores(spark, data_dir)
    assert_same_table(
        scores_df.select(scores_df.columns[:4]),
        run_sql(data_dir, scoring_sql.RFM_METRICS),
    )
    assert_scores_near_exact(scores_df.toArrow().to_pandas(), slack=2)


@pytest.mark.parametrize("score", [estimated_scores, score_households])
def test_bin_edges_handle_many_ties_with_large_household_keys(cluster, score):
    metrics_df = cluster.range(0, 60_000, 1, 6).selectExpr(
        f"{2**62} + id AS household_key",
        "pmod(hash(id), 3) AS recency_days",
        "IF(id % 10 < 7, 1, id) AS frequency",
        "CAST(nullif(pmod(hash(id, 1), 400) DIV 90 * id, 0) AS DECIMAL(28,2)) AS monetary",
    )
    assert_scores_near_exact(
        score(metrics_df).toArrow().to_pandas(),
        slack=14 if score is estimated_scores else 0,
    )


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    exact_counts = run_sql_as_pandas(
        data_dir,
        """SELECT ['store_period', 'store', 'period', 'all'][grouping(store_id, period) + 1] AS grain, store_id, period,
                  count(*) AS n_lines, count(DISTINCT household_key) AS households, count(DISTINCT basket_id) AS baskets
           FROM (SELECT *, (floor((day - 1) / 28) + 1)::INTEGER AS period FROM basket_lines)
           GROUP BY CUBE (store_id, period) HAVING count(*) > 0""",
    )
    approx_counts = (
        estimates.approx_distinct_rollup(spark, data_dir).toArrow().to_pandas()
    )
    join_keys = ["grain", "store_id", "period", "n_lines"]
    joined = exact_counts.melt(join_keys, value_name="true").merge(
        approx_counts.melt(join_keys, value_name="estimate")
    )
    assert len(joined) == 2 * len(exact_counts) == 2 * len(approx_counts)
    error = (joined.estimate - joined.true).abs()
    assert (error <= (0.1 * joined.true).clip(lower=3)).all()
    assert (error > (0.03 * joined.true).clip(lower=1)).sum() <= 0.05 * len(joined)


def test_approx_product_pairs_include_all_frequent_and_no_rare_pairs(spark, data_dir):
    pairs = run_sql(
        data_dir,
        """WITH held AS (SELECT DISTINCT basket_id, product_id FROM basket_lines)
           SELECT a.product_id AS low, b.product_id AS high, count(*) AS n FROM held a JOIN held b USING (basket_id)
           WHERE a.product_id < b.product_id GROUP BY ALL""",
    )
    exact_counts = {(row["low"], row["high"]): row["n"] for row in pairs.to_pylist()}
    threshold = max(
        5,
        run_sql(data_dir, "SELECT DISTINCT basket_id FROM basket_lines").num_rows
        / 2000,
    )
    rows = collect_sorted_rows(estimates.approx_frequent_product_pairs(spark, data_dir))
    approx_counts = {(low, high): count for low, high, count in rows}
    assert len(approx_counts) == len(rows)
    assert {pair for pair, count in exact_counts.items() if count >= threshold} <= set(
        approx_counts
    )
    assert all(exact_counts[pair] >= 0.8 * threshold for pair in approx_counts)
    assert all(
        0 <= exact_counts[pair] - count <= 0.2 * threshold
        for pair, count in approx_counts.items()
    )


@pytest.mark.parametrize("giants", [1, 3, 4])
def test_pair_counts_are_exact_for_large_baskets(cluster, giants):
    baskets = [[*range(start, 40), *[0] * 400] for start in range(giants)]
    baskets += [[1, 2], [1, 2, 3], [2, 3, 50], [2, 50]] * 2
    lines = [
        line(1, basket_id, 1, 1, product_id)
        for basket_id, products in enumerate(baskets)
        for product_id in products
    ]
    exact_counts = Counter(
        pair for products in baskets for pair in combinations(sorted(set(products)), 2)
    )
    pairs_df = frequent_product_pairs(
        table(cluster, "basket_lines", lines), min_baskets=4, tolerance=0
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, count) for pair, count in exact_counts.items() if count >= 4
    )


def test_control_group_is_exactly_a_tenth_of_each_stratum(spark, data_dir):
    assignments_df = control_group_draw(spark, data_dir)
    strata_sql = f"""{WITH_SEGMENTS}
        SELECT household_key, campaign, segment, count(*) OVER (PARTITION BY campaign, segment) AS stratum_size
        FROM (SELECT DISTINCT household_key, campaign FROM campaign_targets) JOIN segments USING (household_key)"""
    assert_same_table(assignments_df.drop("is_control"), run_sql(data_dir, strata_sql))
    control_flags = (
        assignments_df.toArrow().to_pandas().groupby(["campaign", "segment"]).is_control
    )
    assert (control_flags.sum() == control_flags.size() // 10).all()


def test_control_assignment_is_deterministic_unbiased_and_independent_across_campaigns(
    cluster,
):
    segments_df = cluster.range(10_000).selectExpr(
        "id AS household_key", "'Loyal' AS segment"
    )
    targets_df = segments_df.selectExpr(
        "household_key", "explode(array(1L, 2L)) AS campaign"
    )

    def get_control_keys(mailings_df, seed: int = 0) -> list[set[int]]:
        control_rows = (
            assign_control_group(mailings_df, segments_df, seed=seed)
            .where("is_control")
            .collect()
        )
        return [
            {row.household_key for row in control_rows if row.campaign == campaign}
            for campaign in (1, 2)
        ]

    campaign_1_keys, campaign_2_keys = get_control_keys(targets_df)
    assert get_control_keys(targets_df.union(targets_df).repartition(7)) == [
        campaign_1_keys,
        campaign_2_keys,
    ]
    assert 60 < len(campaign_1_keys & campaign_2_keys) < 140
    assert 60 < len(campaign_1_keys & get_control_keys(targets_df, seed=1)[0]) < 140
    assert 440 < sum(key < 5000 for key in campaign_1_keys) < 560


def test_readout_recovers_simulated_effect_and_matches_reference(spark):
    rng = np.random.default_rng(0)
    is_control = np.arange(1000) % 10 == 0
    baseline_spend = rng.integers(0, 400, 1000)
    spend = baseline_spend + rng.integers(0, 30, 1000) + np.where(is_control, 0, 8)
    baseline_spend[:3] = spend[:3] = 0
    lines = [
        line(key, key, day, amounts[key])
        for key in range(3, 1000)
        for day, amounts in [(1, baseline_spend), (20, spend)]
    ]
    assignments = [
        (key, 1, bool(control_flag)) for key, control_flag in enumerate(is_control)
    ] + [(5, 2, False), (5, 99, False)]
    result, no_control_result = collect_sorted_rows(
        holdout_readout(
            table(
                spark,
                "basket_lines",
                [*lines, line(5, 0, 0, 999), line(5, 0, 21, 999), line(5, 0, 15, None)],
            ),
            create_local_dataframe(
                spark,
                assignments,
                "household_key long, campaign long, is_control boolean",
            ),
            table(spark, "campaigns", [(1, None, 11, 20), (2, None, 11, 20)]),
        )
    )
    adjusted_spend = pd.Series(
        spend - np.polyfit(baseline_spend, spend, 1)[0] * baseline_spend
    ).groupby(is_control)
    effect = adjusted_spend.mean()[False] - adjusted_spend.mean()[True]
    std_error = np.sqrt((adjusted_spend.sem() ** 2).sum())
    assert result == pytest.approx((1, 900, 100, effect, std_error, 2.8 * std_error))
    assert abs(effect - 8) < 3 * std_error < 4
    assert no_control_result == (2, 1, 0, None, None, None)


def test_readout_covers_all_assigned_households_of_known_campaigns(spark, data_dir):
    expected_sql = f"""{WITH_SEGMENTS}
        SELECT campaign, count(DISTINCT household_key) AS households
        FROM campaign_targets JOIN segments USING (household_key) JOIN campaigns USING (campaign)
        WHERE start_day <= end_day GROUP BY campaign"""
    readout_df = control_group_readout(spark, data_dir)
    assert_same_table(
        readout_df.selectExpr("campaign", "mailed + controls AS households"),
        run_sql(data_dir, expected_sql),
    )
