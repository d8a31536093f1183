"""Tests for sequence packing, using full-text tokenization as the reference."""

import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopperlens.llm import queries
from shopperlens.llm.packing import (
    TextTokenizer,
    pack_documents,
    build_padded_sequences,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows


def tokenize_documents(tokenizer_name: str, texts: dict) -> dict:
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(tokenizer_name))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }


def assert_contiguous(pieces: list, sequence_length: int) -> None:
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


@pytest.fixture(scope="module")
def tokenizer(spark):
    return TextTokenizer(spark, queries.tokenizer_path(queries.PACKING_TOKENIZER))


def test_packed_pieces_query_packs_each_token_exactly_once(spark, sample_dir):
    tokens_by_doc = tokenize_documents(
        queries.PACKING_TOKENIZER,
        {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)},
    )
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    packed_counts = defaultdict(int)
    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert_contiguous(pieces, 2048)


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_documents_can_be_reassembled_from_pieces(cluster, name):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 20_000),
                "Cat, cat. CAT cat's Cat.. (cat) 3cats <|ENDOFTEXT|>.",
            ]
        )
    )
    documents_df = create_documents_df(
        cluster, [*texts.items(), (4, texts[4]), (None, "no id")]
    )
    pieces = pack_documents(
        documents_df, TextTokenizer(cluster, queries.tokenizer_path(name)), 1, length=50
    ).collect()
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == tokenize_documents(name, texts)
    assert_contiguous(pieces, 50)


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark, tokenizer):
    documents_df = create_documents_df(
        spark,
        [
            (doc_id, apply_random_edits(generate_text(doc_id % 10, 150), doc_id, 3))
            for doc_id in range(200)
        ],
    )
    packed_dfs = (
        pack_documents(documents_df.repartition(num_partitions), tokenizer, 1)
        for num_partitions in (1, 5)
    )
    layouts = [
        collect_sorted_rows(
            pieces_df.filter("start = 0"), "sequence_id", "offset", "doc_id"
        )
        for pieces_df in packed_dfs
    ]
    assert layouts[0] == layouts[1]
    assert (
        sum(left[2] % 10 == right[2] % 10 for left, right in pairwise(layouts[0]))
        >= 130
    )


def test_only_the_last_sequence_is_padded(spark, tokenizer):
    pieces_df = pack_documents(
        create_documents_df(spark, [(doc_id, "") for doc_id in range(5)]),
        tokenizer,
        1,
        length=3,
    )
    sequences = collect_sorted_rows(
        build_padded_sequences(pieces_df, pad_id=7, length=3),
        "sequence_id",
        "ids",
        "doc_ids",
    )
    assert [
        (np.frombuffer(token_ids, "<u4").tolist(), doc_ids)
        for _, token_ids, doc_ids in sequences
    ] == [
        ([1, 1, 1], [0, 1, 2]),
        ([1, 1, 7], [3, 4]),
    ]


def test_empty_input_returns_no_pieces(spark, tokenizer):
    assert pack_documents(create_documents_df(spark, []), tokenizer, 1).count() == 0
