"""Household CSV export for the dashboard: metrics, scores, segment and demographics."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shopperlens.analyses.demographics import build_validated_overlay
from shopperlens.analyses.segments import SEGMENT_COLUMNS, SEGMENT_DDL
from shopperlens.errors import DataCheckError
from shopperlens.sources.csv_files import read_csv, read_header, write_csv
from shopperlens.sources.schemas import DEMOGRAPHIC_ATTRIBUTES, TEXT

log = logging.getLogger(__name__)

EXPORT_NAME = "rfm_segments.csv"
EXPORT_COLUMNS = (*SEGMENT_COLUMNS, *DEMOGRAPHIC_ATTRIBUTES)

# The header that the dashboard expects, in order.
EXPORT_HEADER = (
    "household_key",
    "recency_days",
    "frequency",
    "monetary",
    "R",
    "F",
    "M",
    "RFM_Score",
    "segment",
    "INCOME_DESC",
    "HOUSEHOLD_SIZE_DESC",
    "AGE_DESC",
    "MARITAL_STATUS_CODE",
    "HH_COMP_DESC",
    "KID_CATEGORY_DESC",
)


def export_segments(
    segments: DataFrame,
    demographics: DataFrame,
    output_dir: str,
    single_file: bool = False,
) -> dict[str, int]:
    """Overwrite the export in `output_dir`, validate it, and return the household count per segment.

    The export is a directory of CSV files written in parallel. `single_file` produces one file sorted by
    household key, for desktop tools. It is written by a single task, so use it for small datasets only.
    """
    return export_overlay(
        build_validated_overlay(segments, demographics), output_dir, single_file
    )


def export_overlay(
    overlay: DataFrame, output_dir: str, single_file: bool = False
) -> dict[str, int]:
    """Export segments that are already joined to demographics. See `export_segments`."""
    export_df = overlay.select(*EXPORT_COLUMNS)
    observation = Observation()
    if single_file:
        export_df = export_df.repartition(1).sortWithinPartitions("household_key")
    export_df = export_df.observe(observation, F.expr("count(*) AS count"))
    write_csv(export_df, f"{output_dir}/{EXPORT_NAME}", EXPORT_HEADER, mode="overwrite")
    counts = verify_export(overlay.sparkSession, output_dir, observation.get["count"])
    log.info("Exported %d households: %s", sum(counts.values()), counts)
    return counts


def read_export(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the export from `output_dir` using the library's column names and types."""
    types = [field.dataType for field in StructType.fromDDL(SEGMENT_DDL)] + [
        TEXT
    ] * len(DEMOGRAPHIC_ATTRIBUTES)
    schema = StructType(
        [
            StructField(name.lower(), data_type)
            for name, data_type in zip(EXPORT_HEADER, types)
        ]
    )
    return read_csv(
        spark, f"{output_dir}/{EXPORT_NAME}", schema, split_files=False
    ).toDF(*EXPORT_COLUMNS)


def verify_export(
    spark: SparkSession, output_dir: str, expected_households: int
) -> dict[str, int]:
    """Validate the export's header, row count and key uniqueness, and return the household count per segment."""
    header = tuple(read_header(spark, f"{output_dir}/{EXPORT_NAME}"))
    if header != EXPORT_HEADER:
        raise DataCheckError(
            f"The export has the columns {header} instead of {EXPORT_HEADER}."
        )
    counts = (
        read_export(spark, output_dir)
        .groupBy("household_key")
        .agg(F.expr("count(*) AS n_rows"), F.expr("min(segment) AS segment"))
        .groupBy("segment")
        .agg(F.expr("count(*) AS households"), F.expr("sum(n_rows) AS n_rows"))
        .collect()
    )
    n_rows = sum(row.n_rows for row in counts)
    n_households = sum(row.households for row in counts)
    if not n_rows == n_households == expected_households:
        raise DataCheckError(
            f"The export has {n_rows} rows for {n_households} households; expected {expected_households}."
        )
    return {
        row.segment: row.households
        for row in sorted(counts, key=lambda row: (-row.households, row.segment))
    }
