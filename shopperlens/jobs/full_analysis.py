"""End-to-end pipeline that reads the five source tables and writes the household export and all reports."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopperlens.analyses import campaigns, coupons, profiling, revenue, score_reports
from shopperlens.analyses.activity import METRICS
from shopperlens.analyses.demographics import build_validated_overlay, segment_mix
from shopperlens.analyses.segments import SEGMENT_COLUMNS, segment_households
from shopperlens.jobs.export import export_overlay, read_export
from shopperlens.jobs.publish import publish
from shopperlens.operators.execution import materialize, run_concurrently
from shopperlens.operators.quantiles import describe
from shopperlens.sources import folders, schemas
from shopperlens.sources.tables import Tables

REPORTS_FOLDER = "reports"

Report = Callable[[], DataFrame]

# Columns the analysis reads from each source table. Extra columns are allowed.
REQUIRED_COLUMNS = {
    "basket_lines": ("household_key", "basket_id", "day", *schemas.MONEY_COLUMNS),
    "demographics": tuple(schemas.DEMOGRAPHICS_SCHEMA.names),
    "campaigns": ("campaign", "start_day", "end_day"),
    "campaign_targets": ("household_key", "campaign", "description"),
    "coupon_redemptions": ("household_key", "coupon_upc"),
}


def run_analysis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    reference_day: int | None = None,
    *,
    null_tokens: Sequence[str] = (),
    file_names: Mapping[str, str] | None = None,
    strict: bool = False,
    single_file: bool = False,
) -> dict[str, int]:
    """Write the household export and one Parquet table per report, and return the household count per segment.

    Households are segmented once and the result is shared across outputs. Each output is overwritten, so
    the job is idempotent, including after an interrupted run.
    """
    with folders.scratch(spark, "sources") as staging_dir:
        sources = _stage_sources(
            Tables(spark, input_dir, null_tokens, file_names or {}), staging_dir
        )
        lines = sources["basket_lines"]
        segments, response_flags, quality_report = run_concurrently(
            lambda: segment_households(lines, reference_day, strict=strict),
            lambda: materialize(
                campaigns.response_flags(
                    lines, sources["campaign_targets"], sources["campaigns"]
                )
            ),
            lambda: materialize(
                profiling.data_quality_report(lines, sources["demographics"])
            ),
        )
        overlay = build_validated_overlay(segments, sources["demographics"])

        def write_report(name: str, build_report: Report) -> None:
            publish(build_report(), f"{output_dir}/{REPORTS_FOLDER}", name)

        counts, *_ = run_concurrently(
            partial(export_overlay, overlay, output_dir, single_file),
            *(
                partial(write_report, *report)
                for report in _report_builders(
                    sources, overlay, response_flags, quality_report
                ).items()
            ),
        )
    return counts


def read_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a report written by a completed analysis."""
    return spark.read.parquet(f"{output_dir}/{REPORTS_FOLDER}/{name}")


def segment_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the key metrics per segment, joined from the outputs of a completed analysis."""
    report_columns = {
        "segment_overview": ("avg_r", "avg_f", "avg_m"),
        "response_by_segment": ("targeted_households", "response_rate"),
        "redemption_by_segment": ("redemption_rate", "avg_redemptions"),
    }
    summary = (
        read_export(spark, output_dir)
        .groupBy("segment")
        .agg(
            F.expr("count(*) AS households"),
            F.expr("count(income_desc) AS with_income"),
        )
    )
    for name, columns in report_columns.items():
        summary = summary.join(
            read_report(spark, output_dir, name).select("segment", *columns),
            "segment",
            "left",
        )
    return summary.fillna({"targeted_households": 0})


def _stage_sources(tables: Tables, staging_dir: str) -> dict[str, DataFrame]:
    """Read the source tables, staging CSV sources as Parquet because several reports scan each one."""

    def stage_source(name: str) -> DataFrame:
        source = tables.read(name, REQUIRED_COLUMNS[name])
        return source if tables.is_parquet(name) else publish(source, staging_dir, name)

    return dict(
        zip(
            REQUIRED_COLUMNS,
            run_concurrently(
                *(partial(stage_source, name) for name in REQUIRED_COLUMNS)
            ),
        )
    )


def _report_builders(
    sources: dict[str, DataFrame],
    overlay: DataFrame,
    response_flags: DataFrame,
    quality_report: DataFrame,
) -> dict[str, Report]:
    """Return report builders by name, slowest first. Building is deferred because some reports run jobs eagerly."""
    lines = sources["basket_lines"]
    demographics = sources["demographics"]
    targets = sources["campaign_targets"]
    redemptions = sources["coupon_redemptions"]
    segments = overlay.select(*SEGMENT_COLUMNS)
    precomputed_counts = {
        "basket_lines": quality_report.selectExpr("n_lines AS n_rows")
    }
    return {
        "line_values": lambda: describe(lines, schemas.MONEY_COLUMNS),
        "household_metrics": lambda: describe(segments, METRICS),
        "demographic_mix": lambda: segment_mix(overlay),
        "source_shapes": lambda: profiling.source_shapes(sources, precomputed_counts),
        "segmentation_audit": lambda: score_reports.segmentation_audit(
            segments, demographics
        ),
        "score_bucket_sizes": lambda: score_reports.score_bucket_sizes(segments),
        "score_distribution": lambda: score_reports.score_distribution(segments),
        "segment_overview": lambda: score_reports.segment_overview(segments),
        "segment_revenue": lambda: revenue.segment_revenue_share(segments),
        "response_overall": lambda: campaigns.response_overall(response_flags),
        "response_by_segment": lambda: campaigns.response_by_segment(
            response_flags, segments
        ),
        "targeting_gap": lambda: campaigns.targeting_gap(segments, targets),
        "redemption_by_segment": lambda: coupons.redemption_by_segment(
            segments, redemptions
        ),
        "redemption_concentration": lambda: coupons.redemption_concentration(
            segments, redemptions
        ),
        "data_quality": lambda: quality_report,
    }
