"""Revenue, product and basket metrics for the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from shopperlens.analyses import baskets, products, revenue
from shopperlens.analyses.slicer import slicer_cube
from shopperlens.jobs.publish import publish
from shopperlens.plans.common import Calendar, current_segments, resolve_output_folder
from shopperlens.sources.tables import Tables


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total households, trips, revenue and the share of households with churn signals."""
    return revenue.headline_kpis(current_segments(Tables(spark, data_dir)))


def segment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's share of revenue with its share of households."""
    return revenue.segment_revenue_share(current_segments(Tables(spark, data_dir)))


def segment_basket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trips per household, spend per trip and line items per trip for each segment."""
    return revenue.segment_basket_metrics(
        current_segments(Tables(spark, data_dir), revenue.line_count())
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, baskets and active households by calendar month."""
    return revenue.monthly_revenue(
        Tables(spark, data_dir).purchases(), Calendar.of(spark).first_date
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all households by spend and compute their cumulative share of revenue."""
    return revenue.revenue_concentration(current_segments(Tables(spark, data_dir)))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each period's revenue change by new, returning and lapsed households, frequency and basket size."""
    return revenue.revenue_bridge(Tables(spark, data_dir).purchases())


def segment_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each segment's revenue by product category."""
    tables = Tables(spark, data_dir)
    return products.segment_product_mix(
        tables.purchases("product_id"), tables.products, current_segments(tables)
    )


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each segment."""
    tables = Tables(spark, data_dir)
    return products.segment_top_products(
        tables.purchases("product_id"), tables.products, current_segments(tables)
    )


def segment_slicer_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a metrics cube over segment, income band and department."""
    tables = Tables(spark, data_dir)
    segments = current_segments(tables, revenue.line_count())
    cube = slicer_cube(
        tables.purchases("product_id"), segments, tables.demographics, tables.products
    )
    return publish(cube, resolve_output_folder(spark, output_dir), "slicer_cube")


def segment_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for co-purchased category pairs in each segment."""
    tables = Tables(spark, data_dir)
    return baskets.category_affinity(
        tables.purchases("product_id"), tables.products, current_segments(tables)
    )


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent category itemsets that appear in at least 20 baskets and at least 1% of all baskets."""
    tables = Tables(spark, data_dir)
    return baskets.frequent_category_sets(
        tables.purchases("product_id"), tables.products
    )
