"""Tests that shards preserve all rows, are balanced as configured, and support file pruning on every dimension."""

import random
import zlib
from collections import defaultdict

import pytest

from shopperlens.llm import queries
from shopperlens.llm.sharding import build_run_manifest, write_shards
from shopperlens.operators.frames import create_local_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    repartition_with_extra_columns,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string"


def validate_and_group_shards(rows: list) -> list[list]:
    """Assert that slots are contiguous and sorted by curve index, then return the rows grouped in shard order."""
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    shards = defaultdict(list)
    for row in sorted_rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )
    return list(shards.values())


def test_document_shards_query_writes_eight_balanced_shards(spark, sample_dir):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_sample_rows(sample_dir)
    }
    rows = queries.document_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    shard_sizes = [
        sum(row.size for row in shard) for shard in validate_and_group_shards(rows)
    ]
    assert shard_sizes == pytest.approx(
        [sum(shard_sizes) / 8] * 8, abs=max(row.size for row in rows)
    )


def test_row_counts_are_balanced_and_every_dimension_prunes_files(cluster, tmp_path):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            "",
            rng.random(),
            int(rng.paretovariate(1) * 100),
            f"{rng.randrange(500):03}",
        )
        for doc_id in range(3001)
    ]
    documents_df = create_local_dataframe(
        cluster, rows, "doc_id long, text string, score double, links long, site string"
    )
    dimensions = ["score", "links", "site"]
    sharded_df = write_shards(
        documents_df.repartition(3),
        f"{tmp_path}/shards",
        7,
        dimensions,
        law="rows",
        run_bytes=40,
    )
    assert sorted(
        {len(shard) for shard in validate_and_group_shards(sharded_df.collect())}
    ) == [428, 429]
    runs = build_run_manifest(sharded_df, dimensions).collect()
    assert len(runs) == len(list(tmp_path.glob("shards/*/*/*.parquet"))) == 77
    for dimension, filter_value in zip(dimensions, (0.9, 112, "060")):
        assert sum(
            run[f"min_{dimension}"] <= filter_value <= run[f"max_{dimension}"]
            for run in runs
        ) < 0.4 * len(runs)


@pytest.mark.parametrize("texts", [[*EDGE_CASE_TEXTS, "long " * 400_000], []])
def test_writes_all_edge_case_rows(spark, tmp_path, texts):
    rows = [
        (doc_id or None, text, None, ["a", None, '"é\\'][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    documents_df = repartition_with_extra_columns(
        create_local_dataframe(spark, rows + rows[:3], SCHEMA)
    )
    sharded_df = write_shards(documents_df, f"{tmp_path}/shards", 4)
    validate_and_group_shards(sharded_df.collect())
    preserved_columns = ["doc_id", "text", "lang", "source", "found_run", "cell"]
    assert collect_sorted_rows(sharded_df, *preserved_columns) == collect_sorted_rows(
        documents_df, *preserved_columns
    )
