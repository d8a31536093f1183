"""Tests for model accuracy on held-out outcomes, data leakage and output validity on edge-case datasets."""

import random
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from shopperlens.analyses.activity import visits
from shopperlens.models.next_quarter import build_quarterly_histories
from shopperlens.models.recommendations import recommend_products
from shopperlens.models.uplift import predict_uplift
from shopperlens.plans import predictions, scoring_sql
from shopperlens.plans.common_sql import PAID_AMOUNT
from shopperlens.sources.tables import Tables
from tests import datasets
from tests.datasets import ARROW_SCHEMAS, line
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    run_sql_as_pandas,
    table,
)

PAST_BUYERS_SQL = "FROM basket_lines GROUP BY household_key HAVING min(day) <= 620"
PURCHASE_HISTORY_SQL = "SELECT DISTINCT household_key, product_id FROM basket_lines WHERE day <= 620 AND product_id IS NOT NULL"

# Maps each model to the reference SQL for its non-predicted columns and a predicate its predictions must satisfy.
REFERENCE_QUERIES = {
    predictions.churn_propensity: (
        f"""SELECT household_key, 621 - max(day) FILTER (day <= 620) AS days_silent,
                   (NOT bool_or(day BETWEEN 621 AND 711))::INTEGER AS churned {PAST_BUYERS_SQL}""",
        "churn_probability BETWEEN 0 AND 1",
    ),
    predictions.future_spend_forecast: (
        f"""SELECT household_key, coalesce(sum({PAID_AMOUNT}) FILTER (day BETWEEN 621 AND 711), 0)::DECIMAL(28,2)
                   AS actual_spend {PAST_BUYERS_SQL}""",
        "predicted_spend BETWEEN 0 AND 1e30",
    ),
    predictions.redemption_propensity: (
        """SELECT household_key, campaign, (count(coupon_upc) > 0)::INTEGER AS redeemed
           FROM campaign_targets JOIN campaigns USING (campaign)
           LEFT JOIN coupon_redemptions USING (household_key, campaign)
           WHERE start_day > 529 GROUP BY household_key, campaign""",
        "redeem_probability BETWEEN 0 AND 1",
    ),
    predictions.income_band_imputation: (
        "SELECT DISTINCT household_key FROM basket_lines",
        "predicted_band BETWEEN 1 AND 12",
    ),
    predictions.behaviour_clusters: (
        f"SELECT household_key, segment FROM ({scoring_sql.RFM_SEGMENTS})",
        "cluster BETWEEN 1 AND 8",
    ),
    predictions.campaign_uplift_scores: (
        "SELECT DISTINCT household_key FROM basket_lines",
        "usual_spend BETWEEN 0 AND 1e30 AND relative_uplift >= -1 AND abs(extra_spend) < 1e30",
    ),
}


@pytest.fixture(scope="module")
def lone_dir(tmp_path_factory):
    """Write a dataset with a single loyal household, so all features and labels are constant."""
    tables = {
        "basket_lines": [line(1, day, day, 5, product=1) for day in range(1, 712, 10)],
        "demographics": [(1, "250K+", None, None, None, None, None)],
        "campaigns": [(1, None, 300, 350), (2, None, 600, 650)],
        "campaign_targets": [(1, 1, None), (1, 2, None)],
    }
    return datasets.write(tmp_path_factory.mktemp("lone"), tables)


@pytest.fixture(scope="module")
def erratic_dir(tmp_path_factory):
    """Write a dataset with fewer households than clusters and spend that jumps by many orders of magnitude."""
    lines = [
        line(
            household,
            1000 * household + day,
            day,
            10**14 if day > 150 * household else 1,
            product=household,
        )
        for household in range(1, 6)
        for day in range(household, 712, 9 * household)
    ]
    return datasets.write(tmp_path_factory.mktemp("erratic"), {"basket_lines": lines})


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positive_count = labels.sum()
    return (scores.rank()[labels == 1].mean() - (positive_count + 1) / 2) / (
        len(labels) - positive_count
    )


def copy_tables_with_overrides(
    data_dir: str, output_dir: Path, **overrides: str
) -> str:
    """Copy all tables in a random row order, replacing each table in `overrides` with its SQL query's result."""
    for name in ARROW_SCHEMAS:
        rows = run_sql(data_dir, overrides.get(name, f"FROM {name}"))
        pq.write_table(
            rows.take(np.random.default_rng(0).permutation(rows.num_rows)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "tables", ["awkward_dir", "lone_dir", "erratic_dir", "empty_dir"]
)
@pytest.mark.parametrize("model", REFERENCE_QUERIES, ids=lambda model: model.__name__)
def test_every_row_has_valid_prediction(spark, request, model, tables):
    data_dir = request.getfixturevalue(tables)
    reference_sql, valid_condition = REFERENCE_QUERIES[model]
    expected = run_sql(data_dir, reference_sql)
    result_df = model(spark, data_dir)
    assert_same_table(
        result_df.where(valid_condition).select(*expected.column_names), expected
    )


def test_churn_model_beats_recency_and_constant_baselines(spark, sample_dir):
    result = to_pandas(predictions.churn_propensity(spark, sample_dir))
    assert area_under_roc(result.churn_probability, result.churned) > area_under_roc(
        result.days_silent, result.churned
    )
    assert (
        (result.churn_probability - result.churned) ** 2
    ).mean() < 0.6 * result.churned.var(ddof=0)


@pytest.mark.parametrize("one_off_purchase", [0, 5_000_000])
def test_spend_forecast_beats_median_baseline(
    spark, sample_dir, tmp_path, one_off_purchase
):
    outlier_sql = f"""FROM basket_lines UNION ALL (SELECT * REPLACE ({one_off_purchase} AS sales_value)
                 FROM basket_lines WHERE day = 600 ORDER BY household_key DESC LIMIT 1)"""
    result = to_pandas(
        predictions.future_spend_forecast(
            spark,
            copy_tables_with_overrides(sample_dir, tmp_path, basket_lines=outlier_sql),
        )
    )
    actual = result.actual_spend.astype(float)
    assert (result.predicted_spend - actual).abs().sum() < 0.7 * (
        actual.median() - actual
    ).abs().sum()


def test_training_data_includes_every_prior_quarter(spark, sample_dir):
    train_df, _ = build_quarterly_histories(
        visits(Tables(spark, sample_dir).purchases().where("day <= 620")), 620
    )
    assert collect_sorted_rows(train_df.select("as_of").distinct()) == [
        (day,) for day in range(74, 620, 91)
    ]


def test_spend_forecast_scales_with_currency_unit(spark, sample_dir, tmp_path):
    scaled_sql = (
        "SELECT * REPLACE (sales_value * 1000 AS sales_value) FROM basket_lines"
    )
    scaled_dir = copy_tables_with_overrides(
        sample_dir, tmp_path, basket_lines=scaled_sql
    )
    original_forecast, scaled_forecast = (
        np.array(
            collect_sorted_rows(
                predictions.future_spend_forecast(spark, data_dir),
                "household_key",
                "predicted_spend",
            )
        )[:, 1]
        for data_dir in (sample_dir, scaled_dir)
    )
    assert scaled_forecast == pytest.approx(1000 * original_forecast, rel=1e-4)


def test_redemption_model_has_high_auc_and_beats_constant_baseline(spark, sample_dir):
    result = to_pandas(predictions.redemption_propensity(spark, sample_dir))
    assert area_under_roc(result.redeem_probability, result.redeemed) > 0.8
    assert (
        (result.redeem_probability - result.redeemed) ** 2
    ).mean() < 0.9 * result.redeemed.var(ddof=0)


def test_income_imputation_beats_median_baseline(spark, sample_dir):
    labelled = to_pandas(predictions.income_band_imputation(spark, sample_dir)).dropna()
    baseline_mae = (labelled.known_band - labelled.known_band.median()).abs().mean()
    assert (
        len(labelled) > 200
        and (labelled.predicted_band - labelled.known_band).abs().mean()
        < 0.75 * baseline_mae
    )


def test_clusters_converge_with_lower_inertia_than_segments(spark, sample_dir):
    households = run_sql_as_pandas(sample_dir, scoring_sql.RFM_METRICS).merge(
        to_pandas(predictions.behaviour_clusters(spark, sample_dir))
    )
    log_metrics = np.log1p(
        households[["recency_days", "frequency", "monetary"]]
        .astype(float)
        .fillna(0)
        .clip(lower=0)
    )
    features = (log_metrics - log_metrics.mean()) / log_metrics.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(households.cluster).mean()
    nearest_cluster = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert list(centroids.index) == list(range(1, 9))
    assert (nearest_cluster == households.cluster).mean() > 0.99
    assert compute_inertia(households.cluster) < 0.7 * compute_inertia(
        households.segment
    )


def test_near_identical_points_leave_no_empty_clusters(spark, tmp_path):
    lines = [
        line(key, key, 700, f"{1000 + key / 100:.2f}" if key < 600 else 0)
        for key in range(605)
    ]
    clusters_df = predictions.behaviour_clusters(
        spark, datasets.write(tmp_path, {"basket_lines": lines})
    )
    assert clusters_df.select("cluster").distinct().count() == 8


@pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "lone_dir", "empty_dir"]
)
def test_recommends_ten_unpurchased_products_or_all_available(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    history = run_sql_as_pandas(data_dir, PURCHASE_HISTORY_SQL)
    recommended = {household: [] for household in history.household_key}
    for household, rank, product in collect_sorted_rows(
        predictions.product_recommendations(spark, data_dir)
    ):
        recommended[household].append(product)
        assert rank == len(recommended[household])
    catalogue = set(history.product_id)
    for household, purchased in history.groupby("household_key").product_id:
        candidates = catalogue - set(purchased)
        assert (
            len(recommended[household])
            == len(candidates.intersection(recommended[household]))
            == min(10, len(candidates))
        )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    history = run_sql_as_pandas(sample_dir, PURCHASE_HISTORY_SQL)
    holdout = run_sql_as_pandas(
        sample_dir,
        PURCHASE_HISTORY_SQL.replace("day <= 620", "day BETWEEN 621 AND 711"),
    )
    best_sellers = (
        history.groupby("product_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    purchased = history.groupby("household_key").product_id
    baseline = purchased.apply(
        lambda products: best_sellers.difference(products, sort=False)[:10]
    )
    hits = len(
        to_pandas(predictions.product_recommendations(spark, sample_dir)).merge(holdout)
    )
    assert hits > 1.2 * len(
        baseline.explode().astype("int64").reset_index().merge(holdout)
    )


def test_recommendations_are_independent_of_block_size(spark, awkward_dir):
    lines_df = Tables(spark, awkward_dir).lines
    assert collect_sorted_rows(
        recommend_products(lines_df, 620, products_per_block=12)
    ) == collect_sorted_rows(recommend_products(lines_df, 620))


@pytest.mark.parametrize(
    ("model", "cutoff", "columns"),
    [
        (predictions.churn_propensity, 620, ["household_key", "churn_probability"]),
        (predictions.future_spend_forecast, 620, ["household_key", "predicted_spend"]),
        (
            predictions.redemption_propensity,
            529,
            ["household_key", "campaign", "redeem_probability"],
        ),
        (predictions.product_recommendations, 620, []),
        (predictions.behaviour_clusters, 9999, []),
    ],
    ids=["churn", "spend", "redemption", "recommendations", "clusters"],
)
def test_predictions_are_independent_of_future_data_and_row_order(
    spark, sample_dir, tmp_path, model, cutoff, columns
):
    truncated_dir = copy_tables_with_overrides(
        sample_dir,
        tmp_path,
        basket_lines=f"FROM basket_lines WHERE day <= {cutoff}",
        coupon_redemptions=f"FROM coupon_redemptions WHERE day <= {cutoff}",
    )
    assert collect_sorted_rows(
        model(spark, truncated_dir), *columns
    ) == collect_sorted_rows(model(spark, sample_dir), *columns)


def test_household_income_does_not_leak_into_own_prediction(
    spark, awkward_dir, tmp_path
):
    bands_before = {
        key: bands
        for key, *bands in collect_sorted_rows(
            predictions.income_band_imputation(spark, awkward_dir)
        )
    }
    household = next(
        key for key, (known_band, _) in bands_before.items() if known_band == 1
    )
    income_expr = f"if(household_key = {household}, '250K+', income_desc)"
    override_sql = f"SELECT * REPLACE ({income_expr} AS income_desc) FROM demographics"
    result_df = predictions.income_band_imputation(
        spark,
        copy_tables_with_overrides(awkward_dir, tmp_path, demographics=override_sql),
    )
    bands_after = {key: bands for key, *bands in collect_sorted_rows(result_df)}
    assert bands_after[household] == [12, bands_before[household][1]]
    assert any(bands_after[key][1] != bands_before[key][1] for key in bands_before)


def score_synthetic_uplift(
    spark, effect_size: float, first_days: int = 600
) -> pd.DataFrame:
    """Return mean uplift scores for three synthetic cohorts: coupon users, heavy shoppers and other shoppers.

    Only coupon users respond, and only to campaigns that end within `first_days`. The data has two
    confounders: campaigns run during seasonal peaks, and heavy shoppers are targeted most often.
    """
    rng = random.Random(0)
    campaigns = [
        (campaign_id, None, start, start + 29)
        for campaign_id, start in enumerate(range(20, 580, 50))
    ]
    lines, targets, redemptions = [], [], []
    for household in range(600):
        is_coupon_user, is_heavy_shopper = household % 3 == 0, household % 3 == 1
        mailings = [
            campaign
            for campaign in campaigns
            if rng.random() < (0.7 if is_heavy_shopper else 0.35)
        ]
        targets += [(household, campaign_id, None) for campaign_id, *_ in mailings]
        redemptions += [
            (household, 1, campaign_id, start)
            for campaign_id, _, start, _ in mailings
            if is_coupon_user
        ]
        for day in range(1, 601):
            seasonal_factor = (
                1.5 if any(start <= day <= end for *_, start, end in campaigns) else 1
            )
            uplift_factor = 1 + effect_size * (
                is_coupon_user
                and any(
                    start <= day <= end <= first_days for *_, start, end in mailings
                )
            )
            if (
                rng.random()
                < (0.3 if is_heavy_shopper else 0.15) * seasonal_factor * uplift_factor
            ):
                lines.append(
                    line(
                        household,
                        len(lines),
                        day,
                        20,
                        coupon=-1 if is_coupon_user and rng.random() < 0.4 else 0,
                    )
                )

    inputs = dict(
        basket_lines=lines,
        campaign_targets=targets,
        campaigns=campaigns,
        coupon_redemptions=redemptions,
    )
    scores = to_pandas(
        predict_uplift(*(table(spark, name, rows) for name, rows in inputs.items()))
    )
    return scores.groupby(scores.household_key % 3).mean()


def test_uplift_recovers_known_effect_despite_selection_bias_and_seasonality(spark):
    cohort_scores = score_synthetic_uplift(spark, 0.6)
    assert list(cohort_scores.relative_uplift) == pytest.approx([0.6, 0, 0], abs=0.1)
    assert cohort_scores.extra_spend[0] == pytest.approx(
        0.6 * 30 * 0.15 * 1.3 * 20, rel=0.2
    )


def test_uplift_is_not_significant_without_treatment_effect(spark):
    cohort_scores = score_synthetic_uplift(spark, 0)
    assert (cohort_scores.relative_uplift.abs() < 2 * cohort_scores.uplift_error).all()
    assert cohort_scores.uplift_error.between(0.005, 0.03).all()


def test_uplift_includes_earliest_campaigns(spark):
    coupon_users = score_synthetic_uplift(spark, 1.0, first_days=200).iloc[0]
    assert abs(coupon_users.relative_uplift) > 3 * coupon_users.uplift_error
