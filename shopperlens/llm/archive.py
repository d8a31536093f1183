"""A content-addressed web archive that deduplicates payloads and reconstructs records with a join.

An archive is a directory with two Parquet tables. `payloads` has (address, payload), where the address is the payload's
SHA-256. `headers` has (file, position, header, address, embedded): each record's exact header bytes, and whether the
record embeds its payload or only references it.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopperlens.errors import DataCheckError
from shopperlens.llm import warc
from shopperlens.llm.frames import deduplicate_by_id, checkpoint_and_release, written
from shopperlens.operators.joins import salted_join

_HEADERS_DDL = (
    "file string, position long, header binary, address binary, embedded boolean"
)
_PAYLOADS_DDL = "address binary, payload binary"
_CONTENT_ADDRESS_EXPR = "unhex(sha2(payload, 256))"


def archive_pages(
    pages: DataFrame, folder: str, crawl_id: str, captured_at: datetime
) -> None:
    """Write a new archive with one WARC record per (page_id, url, html), using the UTF-8 HTML as the payload.

    Among pages with the same payload, the smallest `page_id` gets a response record and the rest get revisit records.
    Null HTML becomes an empty payload, and payloads are never truncated. Rows are deduplicated by `page_id`, keeping
    the smallest URL; null IDs get no record. Other columns are ignored, and empty input produces an empty archive.
    """
    page_payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    metadata = page_payloads.withColumn("digest", warc.payload_digest(F.col("payload")))
    metadata = metadata.selectExpr(
        "page_id",
        "url",
        "digest",
        "length(payload) AS size",
        f"{_CONTENT_ADDRESS_EXPR} AS address",
    )
    metadata = checkpoint_and_release(
        deduplicate_by_id(metadata, "page_id", "url", "address")
    )
    originals = metadata.groupBy("address").agg(F.expr("min(page_id) AS original"))

    header = warc.build_capture_header(
        _record_id(crawl_id, F.col("page_id")),
        F.col("url"),
        captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        F.col("digest"),
        F.col("size"),
        _record_id(crawl_id, F.expr("nullif(original, page_id)")),
    )
    headers = salted_join(metadata, originals, ["address"]).select(
        F.lit(crawl_id).alias("file"),
        F.expr("bigint(page_id) AS position"),
        header.alias("header"),
        "address",
        F.expr("page_id = original AS embedded"),
    )
    _write_archive(headers, page_payloads.select("payload"), folder)


def archive_records(records: DataFrame, folder: str) -> None:
    """Write a new archive from the output of `warc.read_warc_files`, including all record types."""
    headers = records.selectExpr(
        "file",
        "position",
        "header",
        f"{_CONTENT_ADDRESS_EXPR} AS address",
        "true AS embedded",
    )
    _write_archive(headers, records.select("payload"), folder)


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return (file, position, record, payload) with each record's original bytes and embedded or referenced payload.

    The job fails if a payload is missing or no longer matches its content address.
    """
    headers = spark.read.schema(_HEADERS_DDL).parquet(f"{folder}/headers")
    valid_payloads = (
        spark.read.schema(_PAYLOADS_DDL)
        .parquet(f"{folder}/payloads")
        .filter(f"address = {_CONTENT_ADDRESS_EXPR}")
    )
    missing_payload_error = (
        "raise_error('The archive has no intact payload for ' || hex(address))"
    )
    joined = salted_join(headers, valid_payloads, ["address"], "left")
    joined = joined.withColumn(
        "payload", F.expr(f"coalesce(payload, {missing_payload_error})")
    )
    record = F.concat(
        "header", F.expr("IF(embedded, payload, X'')"), F.lit(warc.RECORD_END)
    )
    return joined.select("file", "position", record.alias("record"), "payload")


def parse_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by `archive_pages`."""
    return F.regexp_extract(record_id, r":(-?\d+)>$", 1).try_cast("long")


def _record_id(crawl_id: str, page_id: Column) -> Column:
    return F.concat(
        F.lit("<urn:crawl:"),
        F.url_encode(F.lit(crawl_id)),
        F.lit(":"),
        page_id.cast("string"),
        F.lit(">"),
    )


def _write_archive(headers: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Write payloads, then headers. Payloads are deduplicated by content, so a repeated address is a hash collision."""
    stored_payloads = written(
        payloads.distinct().selectExpr(
            f"{_CONTENT_ADDRESS_EXPR} AS address", "payload"
        ),
        f"{folder}/payloads",
    )
    if stored_payloads.groupBy("address").count().filter("count > 1").count():
        raise DataCheckError("Two different payloads have the same SHA-256.")
    written(headers, f"{folder}/headers")
