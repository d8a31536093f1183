"""Queries that combine segments with household demographics."""

from pyspark.sql import DataFrame, SparkSession

from shopperlens.analyses import demographics
from shopperlens.plans.common import current_segments
from shopperlens.sources.tables import Tables


def demographic_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each segmented household with its demographics, where available."""
    tables = Tables(spark, data_dir)
    return demographics.build_validated_overlay(
        current_segments(tables), tables.demographics
    )


def demographic_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the segment distribution within each income band and household size."""
    return demographics.segment_mix(demographic_overlay(spark, data_dir))


def segment_demographic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each segment's households by every demographic attribute."""
    tables = Tables(spark, data_dir)
    return demographics.segment_profile(current_segments(tables), tables.demographics)


def demographic_raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights so households with known demographics match the overall RFM score distributions."""
    tables = Tables(spark, data_dir)
    return demographics.raking_weights(current_segments(tables), tables.demographics)
