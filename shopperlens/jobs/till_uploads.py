"""Ingest CSV files uploaded by stores. Each file has its own header, and malformed lines never fail a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopperlens.functions import delimited
from shopperlens.operators.execution import materialize, run_concurrently
from shopperlens.sources.schemas import (
    BASKET_LINES_SCHEMA,
    MONEY_COLUMNS,
    select_fields,
)
from shopperlens.sources.stored import AppendOnlyTable

KEY_COLUMNS = ("household_key", "basket_id", "day")
LINE_COLUMNS = (*KEY_COLUMNS, *MONEY_COLUMNS)


def parse_uploads(files: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a typed row, setting `reason` and `raw_line` for invalid lines.

    `reason` is the first check that fails: "shape" (unclosed quote, or field count differs from the header), "key"
    (household, basket or day is missing or invalid for its integer type) or "money" (malformed or overflowing amount).
    """
    fields_df = _extract_data_lines(files).withColumn(
        "fields", delimited.split_fields(F.col("raw_line"))
    )
    text_df = fields_df.withColumns(
        {
            f"{name}_text": delimited.field_text(F.get("fields", f"{name}_place"))
            for name in LINE_COLUMNS
        }
    )
    text = {name: F.col(f"{name}_text") for name in LINE_COLUMNS}
    typed_df = text_df.withColumns(
        {
            name: delimited.parse_strict_integer(
                text[name], BASKET_LINES_SCHEMA[name].dataType
            )
            for name in KEY_COLUMNS
        }
        | {name: delimited.parse_strict_money(text[name]) for name in MONEY_COLUMNS}
    )
    has_invalid_amount = F.greatest(
        *(F.isnull(name) & ~delimited.is_missing(text[name]) for name in MONEY_COLUMNS)
    )
    reason = (
        F.when(F.expr("NOT coalesce(array_size(fields) = width, false)"), "shape")
        .when(F.greatest(*(F.isnull(name) for name in KEY_COLUMNS)), "key")
        .when(has_invalid_amount, "money")
    )
    return typed_df.withColumn("reason", reason).selectExpr(
        "file_id",
        "line_no",
        *LINE_COLUMNS,
        "reason",
        "IF(reason IS NULL, NULL, raw_line) AS raw_line",
    )


class TillStore:
    """Store accepted lines, quarantined lines and a registry of loaded files under one directory.

    A load is committed by writing its files to the registry, which happens last. An interrupted load is therefore
    invisible to readers and safe to retry, and reloading a `file_id` is a no-op.
    """

    def __init__(self, spark: SparkSession, folder: str):
        line_id_ddl = "file_id bigint, line_no int"
        values_ddl = select_fields(BASKET_LINES_SCHEMA, LINE_COLUMNS).toDDL()
        self._lines = AppendOnlyTable(
            spark, f"{folder}/lines", f"{line_id_ddl}, {values_ddl}"
        )
        self._quarantine = AppendOnlyTable(
            spark,
            f"{folder}/quarantine",
            f"{line_id_ddl}, reason string, raw_line string",
        )
        self._register = AppendOnlyTable(
            spark, f"{folder}/files", "file_id bigint, file_name string, load_day int"
        )

    def load(self, files: DataFrame) -> None:
        """Parse and store the uploads that have not been loaded before."""
        committed_batches = self._register.batches()
        if committed_batches:
            files = files.join(
                self._register.read(committed_batches), "file_id", "left_anti"
            )
        batch_id = committed_batches[-1] + 1 if committed_batches else 0
        parsed_df = materialize(parse_uploads(files))
        run_concurrently(
            lambda: self._lines.rewrite(batch_id, parsed_df.filter("reason IS NULL")),
            lambda: self._quarantine.rewrite(
                batch_id, parsed_df.filter("reason IS NOT NULL")
            ),
        )
        self._register.append(batch_id, files)

    def lines(self) -> DataFrame:
        """Return the accepted lines from all committed loads."""
        return self._lines.read(self._register.batches()).drop("batch")

    def quarantine(self) -> DataFrame:
        """Return rejected lines from all committed loads, with their location and reason, for stores to correct."""
        return self._quarantine.read(self._register.batches()).drop("batch")


def _extract_data_lines(files: DataFrame) -> DataFrame:
    """Explode files into data lines with the header's `width` and the index of each known column (-1 if absent)."""
    header = delimited.split_fields(F.col("lines")[0])
    return (
        files.select("file_id", delimited.split_lines(F.col("body")).alias("lines"))
        .withColumn("names", F.transform(header, delimited.column_name))
        .selectExpr(
            "file_id",
            "lines",
            "array_size(names) AS width",
            *(
                f"int(array_position(names, '{name}')) - 1 AS {name}_place"
                for name in LINE_COLUMNS
            ),
        )
        .selectExpr("* EXCEPT (lines)", "posexplode(lines) AS (lines_before, raw_line)")
        .filter("lines_before > 0 AND raw_line != ''")
        .withColumn("line_no", F.col("lines_before") + 1)
        # Parsing is the expensive step, so repartition first to spread large files across the cluster.
        .repartition("file_id", "line_no")
    )
