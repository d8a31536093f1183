"""Data profiling, quality audits and exact ranking over the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shopperlens.analyses import activity, integrity, profiling
from shopperlens.operators.quantiles import bin_by_rank, bin_by_value, describe
from shopperlens.operators.ranking import with_position
from shopperlens.sources.schemas import MONEY_COLUMNS
from shopperlens.sources.tables import Tables


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts, day range, zero-value lines and baskets, and demographic coverage."""
    tables = Tables(spark, data_dir)
    return profiling.data_quality_report(tables.purchases(), tables.demographics)


def line_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for line sales and the three raw discount columns."""
    return describe(
        Tables(spark, data_dir).read("basket_lines", MONEY_COLUMNS), MONEY_COLUMNS
    )


def basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basket's net value, line count and zero-value line count."""
    return activity.aggregate_basket_totals(Tables(spark, data_dir).purchases())


def ordinal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basket's exact rank by value, breaking ties by `basket_id`."""
    baskets = basket_totals(spark, data_dir).select("basket_id", "basket_total")
    return with_position(baskets, ["basket_total", "basket_id"]).selectExpr(
        *baskets.columns, "position AS ordinal"
    )


def quantile_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign baskets to five equal-frequency bins by line count."""
    return bin_by_rank(
        basket_totals(spark, data_dir).select("basket_id", "n_lines"),
        ["n_lines", "basket_id"],
    )


def quantile_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line to a quintile by sales value."""
    return bin_by_value(Tables(spark, data_dir).purchases().drop("day"), "sales_value")


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned, duplicate and ambiguous keys across the source tables."""
    tables = Tables(spark, data_dir)
    return integrity.key_integrity_audit(
        tables.purchases("product_id"),
        tables.demographics,
        tables.campaigns,
        tables.targets,
        tables.redemptions,
        tables.products,
    )


def redemption_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each redemption against its campaign, the mailing list and the household's visits."""
    tables = Tables(spark, data_dir)
    return integrity.validate_redemptions(
        tables.redemptions, tables.campaigns, tables.targets, tables.purchases()
    )


def shared_card_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loyalty cards with more trips in a day than is plausible for a single household."""
    return integrity.find_shared_cards(Tables(spark, data_dir).purchases())


def clean_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket lines with positive retail discounts set to zero."""
    return integrity.clean_discounts(Tables(spark, data_dir).lines)
