"""Machine learning plans. Forecasting models are trained on historical data and backtested against actuals."""

from pyspark.sql import DataFrame, SparkSession

from shopperlens.models.clusters import with_cluster
from shopperlens.models.income import impute_income_bands
from shopperlens.models.next_quarter import predict_churn, forecast_spend, with_outcome
from shopperlens.models.recommendations import recommend_products
from shopperlens.models.redemption import predict_redemptions, with_redeemed
from shopperlens.models.uplift import predict_uplift
from shopperlens.plans.common import Calendar, current_segments
from shopperlens.sources.tables import Tables


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each household to one of eight clusters, alongside its rule-based segment."""
    return with_cluster(current_segments(Tables(spark, data_dir))).select(
        "household_key", "segment", "cluster"
    )


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's churn probability as of a quarter ago, with the actual outcome."""
    lines = Tables(spark, data_dir).purchases()
    cutoff = Calendar.of(spark).quarters_ago(1)
    backtest = with_outcome(predict_churn(lines, cutoff), lines, cutoff)
    return backtest.select(
        "household_key", "days_silent", "churned", "churn_probability"
    )


def future_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's spend forecast as of a quarter ago, with its actual spend in the last quarter."""
    lines = Tables(spark, data_dir).purchases()
    cutoff = Calendar.of(spark).quarters_ago(1)
    backtest = with_outcome(forecast_spend(lines, cutoff), lines, cutoff)
    return backtest.select("household_key", "actual_spend", "predicted_spend")


def redemption_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return redemption probabilities, as of two quarters ago, for subsequent mailings, with actual outcomes."""
    tables = Tables(spark, data_dir)
    cutoff = Calendar.of(spark).quarters_ago(2)
    predictions = predict_redemptions(
        tables.purchases("coupon_disc"),
        tables.targets,
        tables.campaigns,
        tables.redemptions,
        cutoff,
    )
    backtest = with_redeemed(predictions, tables.redemptions)
    return backtest.select(
        "household_key", "campaign", "redeemed", "redeem_probability"
    )


def income_band_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each household's income band from its purchases, alongside the actual band where known."""
    tables = Tables(spark, data_dir)
    return impute_income_bands(
        tables.purchases("product_id", "quantity"), tables.demographics, tables.products
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per household for coupon offers, excluding those it had bought as of a quarter ago."""
    return recommend_products(
        Tables(spark, data_dir).purchases("product_id"),
        Calendar.of(spark).quarters_ago(1),
    )


def campaign_uplift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each household's incremental spend from one additional mailing."""
    tables = Tables(spark, data_dir)
    return predict_uplift(
        tables.purchases("coupon_disc"),
        tables.targets,
        tables.campaigns,
        tables.redemptions,
    )
