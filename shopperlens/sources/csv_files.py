"""Read CSV files by header name and write them with lossless round-trip options."""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from shopperlens.errors import SourceError
from shopperlens.operators.ranking import with_running_totals
from shopperlens.sources import folders
from shopperlens.sources.schemas import TEXT

# RFC 4180: quotes are escaped by doubling, there is no other escape character, and whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\n]*+)'
_VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_QUOTE_PARITY_SQL = """IF(contains(value, '"'), regexp_count(value, '"') % 2, 0)"""
# Decimal places validated beyond an amount's scale. Any further digits are treated as floating-point error.
_CHECKED_EXTRA_PLACES = 4


def to_source_column_name(column: str) -> str:
    """Return the column name used in CSV sources: upper case, except for `household_key`."""
    return column if column == "household_key" else column.upper()


def write_csv(
    df: DataFrame, path: str, header: Sequence[str] | None = None, mode: str = "error"
) -> None:
    """Write CSV part files in parallel, each with a header. Nulls and empty strings become empty fields."""
    output_df = df.toDF(*header) if header else df
    output_df.write.mode(mode).options(
        header=True, emptyValue="", lineSep="\n", **_CSV_OPTIONS
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_tokens: Sequence[str] = (),
    split_files: bool = True,
) -> DataFrame:
    """Read the columns of `schema` from a CSV file or a directory of files with the same header.

    Columns are matched by name, case-insensitively, and extra columns are ignored. Empty fields and `null_tokens` are
    read as null. A value that cannot be cast, or a mismatched header, fails the Spark job that reads it. Amounts with
    a comma or a fraction of a cent are rejected; only floating-point error below 5e-7, as in 1.3900000000000001, is
    rounded.

    Large files are split across tasks, and quoted line breaks are supported in any column. Detecting them requires
    an extra scan. With `split_files=False`, each file is read by a single task in one pass.
    """
    header = read_header(spark, path)
    column_names = [name.strip().lower() for name in header]
    if missing := [name for name in schema.names if name not in column_names]:
        raise SourceError(
            f"{path} lacks the column(s) {', '.join(missing)}; its header is {header}"
        )

    # Read decimals as strings, because Spark's CSV parser would strip commas and round the value.
    read_types = {
        f.name: f.dataType
        for f in schema
        if not null_tokens and not isinstance(f.dataType, DecimalType)
    }
    csv_schema = StructType(
        [
            StructField(raw, read_types.get(name, TEXT))
            for raw, name in zip(header, column_names)
        ]
    )
    is_multiline, is_split = (
        _detect_multiline_and_splits(spark, path) if split_files else (True, False)
    )
    if is_multiline and is_split:
        raw_df = _read_across_splits(spark, path, csv_schema)
    else:
        options = {
            "header": True,
            "enforceSchema": False,
            "mode": "FAILFAST",
            "multiLine": is_multiline,
        }
        raw_df = spark.read.options(**options, **_CSV_OPTIONS).csv(path, csv_schema)

    df = raw_df.toDF(*column_names).select(*schema.names)
    normalized_df = df.replace(list(null_tokens), None) if null_tokens else df
    return normalized_df.select(*map(_cast_or_raise, schema))


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or a directory of CSV files."""
    if not folders.exists(spark, path):
        raise SourceError(f"{path} does not exist")
    first_line = spark.read.text(path).first()
    return next(csv.reader([first_line.value])) if first_line else []


def _cast_or_raise(field: StructField) -> Column:
    column, dtype = F.col(field.name), field.dataType
    if not isinstance(dtype, DecimalType):
        return column.cast(dtype)
    widened = column.try_cast(DecimalType(38, dtype.scale + _CHECKED_EXTRA_PLACES))
    is_valid = widened == widened.try_cast(dtype)
    error = F.concat(
        F.lit(
            f"The column {field.name} takes numbers with {dtype.scale} decimal places, not "
        ),
        column,
    )
    return (
        F.when(is_valid | column.isNull(), widened.try_cast(dtype))
        .otherwise(F.raise_error(error))
        .alias(field.name)
    )


def _detect_multiline_and_splits(spark: SparkSession, path: str) -> tuple[bool, bool]:
    """Return whether any line ends inside a quoted field, and whether any file has multiple input splits."""
    lines_df = spark.read.text(path)
    return lines_df.selectExpr(
        f"count_if({_QUOTE_PARITY_SQL} = 1) > 0", "max(_metadata.file_block_start) > 0"
    ).first()


def _read_across_splits(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Parse multiline records across input splits.

    A line starts a new record if an even number of quotes precedes it in its file.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "value",
        "_metadata.file_path AS file",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        f"{_QUOTE_PARITY_SQL} AS quotes",
    )
    quote_counts_df = with_running_totals(
        lines_df, ["quotes"], ["place"], within=["file"]
    )
    flagged_df = quote_counts_df.selectExpr(
        "file", "place", "value", "1 - (running_quotes - quotes) % 2 AS starts"
    )
    record_text = F.expr(
        "array_join(sort_array(collect_list(struct(place, value))).value, chr(10))"
    )
    records_df = (
        with_running_totals(flagged_df, ["starts"], ["place"], within=["file"])
        .groupBy("file", "running_starts")
        .agg(F.regexp_replace(record_text, r"\r\z", "").alias("record"))
    )

    # Use a Unicode noncharacter as lineSep so that the parser does not end a record at an embedded line break.
    options = {name: str(value) for name, value in _CSV_OPTIONS.items()} | {
        "mode": "FAILFAST",
        "lineSep": "\uffff",
    }
    header = F.from_csv(
        "record",
        StructType([StructField(name, TEXT) for name in schema.names]).toDDL(),
        options,
    )
    is_header = F.col("running_starts") == 1
    is_data = (
        F.when(
            is_header
            & (
                header
                == F.struct(*(F.lit(name or None).alias(name) for name in schema.names))
            ),
            False,
        )
        .when(is_header, F.raise_error(F.concat("file", F.lit(" has another header"))))
        .when(F.col("record").rlike(_VALID_RECORD_PATTERN), F.col("record") != "")
        .otherwise(
            F.raise_error(
                F.concat(
                    "file",
                    F.lit(" has a stray quote in "),
                    F.left("record", F.lit(200)),
                )
            )
        )
    )
    return (
        records_df.filter(is_data)
        .select(F.from_csv("record", schema.toDDL(), options).alias("row"))
        .select("row.*")
    )
