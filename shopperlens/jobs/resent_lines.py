"""Deduplicate receipt lines that a store re-sent in a later delivery."""

import logging

from pyspark.sql import DataFrame

from shopperlens.analyses.integrity import summarize_line_deliveries
from shopperlens.jobs.publish import publish
from shopperlens.operators.execution import materialize, estimate_partitions
from shopperlens.operators.frames import repeat_rows

log = logging.getLogger(__name__)


def remove_resent_lines(lines: DataFrame, output_dir: str) -> tuple[DataFrame, int]:
    """Publish the lines with re-sent duplicates removed, and return that table and the dropped row count."""
    delivery_summary = materialize(
        summarize_line_deliveries(lines, estimate_partitions(lines))
    )
    n_dropped, max_copies = delivery_summary.selectExpr(
        "coalesce(sum(resent), 0)", "coalesce(max(copies), 1)"
    ).first()
    deduplicated = publish(
        repeat_rows(delivery_summary.drop("resent"), "copies", max_copies),
        output_dir,
        "kept_lines",
    )
    log.info("Dropped %d re-sent lines", n_dropped)
    return deduplicated, n_dropped
