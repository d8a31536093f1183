"""Approximate queries with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from shopperlens.analyses import estimates
from shopperlens.analyses.baskets import frequent_product_pairs
from shopperlens.analyses.segments import with_segment
from shopperlens.plans.common import current_metrics
from shopperlens.sources.tables import Tables


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles, quintiles and tail quantiles of line, basket and household value within 0.05% rank error."""
    return estimates.value_quantiles(Tables(spark, data_dir).purchases())


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment households using exact metrics and quintile boundaries within 0.02% rank error."""
    return with_segment(
        estimates.estimated_scores(current_metrics(Tables(spark, data_dir)))
    )


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct households and baskets per store and four-week period and in total, with about 1% error."""
    return estimates.distinct_rollup(Tables(spark, data_dir).purchases("store_id"))


def approx_frequent_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with support of at least 5 baskets and 0.05%, with count error up to 20% of that threshold."""
    return frequent_product_pairs(Tables(spark, data_dir).purchases("product_id"))
