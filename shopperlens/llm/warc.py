"""WARC 1.1 support: column expressions for record headers, and a file reader and writer.

A record consists of a `header`, a `payload` and two line breaks. The header is everything before the payload: the WARC
fields and, if the record holds an HTTP message, the HTTP header too.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopperlens.sources import folders

RECORD_END = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets used by `conv` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# A gzip member ends with the most significant byte of its uncompressed size, which is zero below 16 MiB.
_MEMBER_END = b"\0"
_BATCH_BYTES = 8 * 2**20


def payload_digest(payload: Column) -> Column:
    """Return the base32-encoded SHA-1 digest of a payload, as used in WARC headers."""
    groups = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def build_capture_header(
    record_id: Column,
    url: Column,
    date: str,
    digest: Column,
    size: Column,
    original_id: Column,
) -> Column:
    """Build the header of an HTML response record, or of a revisit record if `original_id` is not null.

    Whitespace in the URL is percent-encoded to prevent header injection. A null or empty URL becomes "about:blank".
    """
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    is_revisit = original_id.isNotNull()
    http_header = _lines(
        "HTTP/1.1 200 OK",
        {"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": size},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id,
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": original_id,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(size),
    }
    return F.concat(_lines("WARC/1.1", fields), http_header).cast("binary")


def extract_header_field(record: Column, name: str) -> Column:
    """Extract a WARC field from a record or header, or null if it is missing. Names are case-insensitive."""
    fields = F.substring_index(record.cast("string"), RECORD_END.decode(), 1)
    return F.get(
        F.regexp_extract_all(fields, F.lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)")), 0
    )


def write_warc_files(
    records: DataFrame, output_dir: str, compress: bool = True
) -> None:
    """Write the `record` bytes, ordered by (file, position), to a new directory of `.warc.gz` or `.warc` files.

    Each range partition produces one file. When compressed, every record is a separate gzip member, so a
    reader can seek to any record's offset.
    """
    ordered = (
        records.repartitionByRange("file", "position")
        .sortWithinPartitions("file", "position")
        .select("record")
    )
    if compress:
        encoded = ordered.mapInArrow(_compress_gzip_members, "record binary")
        terminator = _MEMBER_END
        suffix = ".warc.gz"
    else:
        encoded = ordered
        terminator = RECORD_END
        suffix = ".warc"
    # The text writer passes bytes through unchanged, and restores the stripped terminator as its line separator.
    stripped = encoded.selectExpr(
        f"string(substring(record, 1, length(record) - {len(terminator)}))"
    )
    stripped.write.text(output_dir, compression="none", lineSep=terminator.decode())
    for path in folders.glob_paths(records.sparkSession, f"{output_dir}/part-*"):
        folders.move(records.sparkSession, path, path.removesuffix(".txt") + suffix)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under a path into one (file, position, header, payload) row per record.

    A task holds one file, up to 2 GB on disk, and decompresses it record by record. A corrupt record fails the job.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    schema = "file string, position long, header binary, payload binary"
    return files.select("path", "content").mapInArrow(_parse_files, schema)


def _lines(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a block of header lines, omitting null fields."""
    field_lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *field_lines, F.lit("\r\n"))


def _compress_gzip_members(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Gzip each record separately. Very large records are padded with an empty member so all end in the same byte."""
    empty_member = gzip.compress(b"", mtime=0)
    for batch in batches:
        members = (
            gzip.compress(record.as_py(), compresslevel=6, mtime=0)
            for record in batch["record"]
        )
        padded = [
            member if member.endswith(_MEMBER_END) else member + empty_member
            for member in members
        ]
        yield pa.record_batch({"record": pa.array(padded, pa.binary())})


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            raw_stream = pa.BufferReader(content.as_buffer())
            stream = (
                gzip.open(raw_stream)
                if path.endswith(".gz")
                else io.BufferedReader(raw_stream)
            )
            for position, (header, payload) in enumerate(_parse_records(stream, path)):
                rows.append(
                    {
                        "file": path,
                        "position": position,
                        "header": header,
                        "payload": payload,
                    }
                )
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while fields := stream.readline():
        while (
            fields.startswith(b"WARC/")
            and not fields.endswith(RECORD_END)
            and (line := stream.readline())
        ):
            fields += line
        length_match = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", fields)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"{path} has a damaged record that starts with {fields[:200]!r}"
            )
        is_http = re.search(rb"(?i)\r\ncontent-type:[ \t]*application/http", fields)
        blank_line = is_http and re.search(rb"\n\r?\n", block)
        payload_start = blank_line.end() if blank_line else 0
        yield fields + block[:payload_start], block[payload_start:]
