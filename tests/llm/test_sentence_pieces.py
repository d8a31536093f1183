"""Tests that encoding deduplicated words matches full-text SentencePiece encoding."""

import hashlib

import pytest
from sentencepiece import SentencePieceProcessor

from shopperlens.llm import queries
from shopperlens.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from shopperlens.operators.frames import create_local_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import configured, collect_sorted_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )


@pytest.fixture
def model(spark):
    return PieceModel(spark, queries.tokenizer_path(queries.PIECE_MODEL))


def test_piece_round_trip_query_matches_sentencepiece(spark, sample_dir, library):
    expected = []
    for row in read_sample_rows(sample_dir):
        token_ids = library.encode(row["text"] or "")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), library.decode(token_ids))
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert collect_sorted_rows(queries.piece_round_trip(spark, sample_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("by_word", [True, False])
def test_edge_case_rows_in_small_blocks_match_sentencepiece(
    cluster, model, library, by_word
):
    assert model.keeps_words_apart
    model.keeps_words_apart = by_word
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        "x" * 20_000,
        *(f"a{' ' * num_spaces}b{' ' * num_spaces}" for num_spaces in range(40)),
    ]
    rows = [(None, "no id"), (0, texts[0]), *enumerate(texts)]
    decoded_df = decode_pieces(
        encode_pieces(create_documents_df(cluster, rows), model, block_bytes=400), model
    )
    assert collect_sorted_rows(decoded_df) == [
        (doc_id, token_ids := library.encode(text or ""), library.decode(token_ids))
        for doc_id, text in rows
    ]


def test_block_assignment_is_deterministic_on_recomputation(cluster, model, library):
    rows = [(doc_id, generate_text(doc_id % 50, 20)) for doc_id in range(200)]
    shuffled_df = create_documents_df(cluster, rows).repartition(4, "text")
    with configured(cluster, {"spark.sql.exchange.reuse": "false"}):
        actual = collect_sorted_rows(
            encode_pieces(shuffled_df, model, block_bytes=1000)
        )
    assert actual == [(doc_id, library.encode(text)) for doc_id, text in rows]


def test_handles_empty_and_null_input(spark, model):
    assert encode_pieces(create_documents_df(spark, []), model).count() == 0
    assert collect_sorted_rows(
        encode_pieces(create_documents_df(spark, [(1, None)]), model)
    ) == [(1, [])]
    null_ids_df = create_local_dataframe(
        spark, [(1, None)], "doc_id long, ids array<int>"
    )
    assert collect_sorted_rows(decode_pieces(null_ids_df, model)) == [(1, None, "")]
