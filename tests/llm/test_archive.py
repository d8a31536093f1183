"""Byte-exact round-trip tests for WARC records and the content-addressed archive."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopperlens.llm import archive, queries, warc
from shopperlens.operators.frames import create_local_dataframe
from tests.llm.texts import repartition_with_extra_columns
from tests.support import collect_sorted_rows

SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 6, 12, tzinfo=UTC)
PAGES = [
    (3, "http://a.example/x y\r\nWARC-Type: forged", "<p>é🙂</p>"),
    (-2, None, None),
    (4, "", ""),
    (
        5,
        "http://b.example/",
        "\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <urn:crawl:pages:9>\r\n\r\n",
    ),
    (6, "http://c.example/", "long " * 500_000),
    *(
        (page_id, f"http://copy.example/{page_id}", "<p>é🙂</p>")
        for page_id in range(10, 40)
    ),
]


def build_external_warc_record(
    record_type: str, content_type: str, block: bytes
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type:  {record_type}\r\nX-Odd: a\r\n b\r\nContent-Type: {content_type}\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize("pages", [PAGES, []])
def test_archived_pages_query_returns_digests_and_revisits(cluster, tmp_path, pages):
    rows = [*pages, *pages[:2], *((None, url, html) for _, url, html in pages[:1])]
    repartition_with_extra_columns(
        create_local_dataframe(cluster, rows, SCHEMA)
    ).write.parquet(f"{tmp_path}/pages.parquet")
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert (
        collect_sorted_rows(queries.archived_pages(cluster, str(tmp_path))) == expected
    )


@pytest.mark.parametrize("compress", [True, False])
def test_payloads_are_deduplicated_and_records_round_trip_through_warc(
    spark, tmp_path, compress
):
    archive.archive_pages(
        create_local_dataframe(spark, PAGES, SCHEMA),
        f"{tmp_path}/archive",
        "spring",
        NOON,
    )
    restored_df = archive.restore_records(spark, f"{tmp_path}/archive")
    warc.write_warc_files(restored_df, f"{tmp_path}/files", compress)
    parsed = collect_sorted_rows(warc.read_warc_files(spark, f"{tmp_path}/files"))
    records = [
        record for _, record in collect_sorted_rows(restored_df, "position", "record")
    ]
    assert pq.read_table(f"{tmp_path}/archive/payloads").num_rows == 4
    assert [
        header + payload + warc.RECORD_END for _, _, header, payload in parsed
    ] == records
    assert records[0] == (
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:crawl:spring:-2>\r\n"
        b"WARC-Date: 2024-05-06T12:00:00Z\r\nWARC-Target-URI: about:blank\r\n"
        b"WARC-Payload-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\n"
        b"Content-Type: application/http; msgtype=response\r\nContent-Length: 78\r\n\r\n"
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )


def test_external_warc_files_round_trip_byte_for_byte(spark, tmp_path):
    payload = bytes(range(256))
    records = [
        build_external_warc_record("warcinfo", "application/warc-fields", b""),
        build_external_warc_record(
            "response", "application/http", b"HTTP/1.0 200 OK\nX: \xff\n\n" + payload
        ),
        build_external_warc_record("resource", "image/png", payload),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive.archive_records(
        warc.read_warc_files(spark, f"{tmp_path}/crawl.warc.gz"), f"{tmp_path}/archive"
    )
    warc.write_warc_files(
        archive.restore_records(spark, f"{tmp_path}/archive"),
        f"{tmp_path}/out",
        compress=False,
    )
    assert pq.read_table(f"{tmp_path}/archive/payloads").num_rows == 2
    assert b"".join(
        path.read_bytes() for path in sorted(tmp_path.glob("out/*.warc"))
    ) == b"".join(records)


def test_each_compressed_record_is_a_separate_gzip_member(spark, tmp_path):
    records = [
        build_external_warc_record("resource", "image/png", bytes(range(256)) * size)
        for size in (0, 3, 2**16, 1)
    ]
    rows = [("crawl", position, record) for position, record in enumerate(records)]
    warc.write_warc_files(
        create_local_dataframe(
            spark, rows, "file string, position long, record binary"
        ),
        f"{tmp_path}/out",
    )
    remaining = b"".join(
        path.read_bytes() for path in sorted(tmp_path.glob("out/*.warc.gz"))
    )
    members = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [member for member in members if member] == records
    assert warc.read_warc_files(spark, f"{tmp_path}/out").count() == len(records)


def test_corrupt_data_fails_the_job(spark, tmp_path):
    # The truncated file and the modified payload are both intentionally corrupt.
    (tmp_path / "cut.warc").write_bytes(
        build_external_warc_record("resource", "text/plain", b"some text")[:-7]
    )
    with pytest.raises(Exception, match="damaged record"):
        warc.read_warc_files(spark, f"{tmp_path}/cut.warc").collect()

    address = hashlib.sha256(b"as stored").digest()
    header = {
        "file": "a",
        "position": 0,
        "header": b"",
        "address": address,
        "embedded": True,
    }
    pq.write_to_dataset(pa.Table.from_pylist([header]), tmp_path / "headers")
    pq.write_to_dataset(
        pa.table({"address": [address], "payload": [b"altered"]}), tmp_path / "payloads"
    )
    with pytest.raises(Exception, match="no intact payload"):
        archive.restore_records(spark, str(tmp_path)).collect()
