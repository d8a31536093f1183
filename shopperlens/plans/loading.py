"""Ingestion jobs for CSV sources and store uploads, and end-to-end pipelines that publish their results."""

from pyspark.sql import DataFrame, SparkSession

from shopperlens.analyses.profiling import profile_sources
from shopperlens.jobs.export import export_segments, read_export
from shopperlens.jobs.full_analysis import (
    REQUIRED_COLUMNS,
    run_analysis,
    segment_summary,
)
from shopperlens.jobs.resent_lines import remove_resent_lines
from shopperlens.jobs.till_uploads import TillStore
from shopperlens.operators.execution import materialize
from shopperlens.plans.common import Calendar, current_segments, resolve_output_folder
from shopperlens.sources.tables import Tables

SOURCES = tuple(REQUIRED_COLUMNS)


def source_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the five sources as CSV, read them with their declared schemas, and profile the result."""
    with Tables(spark, data_dir).delivered_as_csv(SOURCES) as csv_tables:
        return materialize(profile_sources(csv_tables.read_all(dict.fromkeys(SOURCES))))


def segments_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the dashboard's household CSV from the basket line and demographic CSVs, then read it back."""
    folder = resolve_output_folder(spark, output_dir)
    with Tables(spark, data_dir).delivered_as_csv(
        ["basket_lines", "demographics"]
    ) as csv_tables:
        export_segments(current_segments(csv_tables), csv_tables.demographics, folder)
    return read_export(spark, folder)


def full_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the export and all reports from the five CSV sources, and return a summary per segment."""
    folder = resolve_output_folder(spark, output_dir)
    with Tables(spark, data_dir).delivered_as_csv(SOURCES) as csv_tables:
        run_analysis(spark, csv_tables.folder, folder, Calendar.of(spark).reference_day)
    return segment_summary(spark, folder)


def till_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new store uploads and return the valid, typed lines."""
    return _ingest_uploads(spark, data_dir, output_dir).lines()


def till_file_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new store uploads and return the quarantined lines with their rejection reasons."""
    return _ingest_uploads(spark, data_dir, output_dir).quarantine()


def resent_line_removal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate lines re-sent by a store and publish the result. Double scans are preserved."""
    deduplicated, _ = remove_resent_lines(
        Tables(spark, data_dir).lines, resolve_output_folder(spark, output_dir)
    )
    return deduplicated


def _ingest_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> TillStore:
    store = TillStore(spark, resolve_output_folder(spark, output_dir))
    store.load(Tables(spark, data_dir).read("till_files"))
    return store
