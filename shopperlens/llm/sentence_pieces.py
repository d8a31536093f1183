"""SentencePiece encoding and decoding that exactly matches the output of the `sentencepiece` library."""

from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from shopperlens.llm import arrays
from shopperlens.llm.word_table import BLOCK_BYTES, encode_by_word

WORD_BOUNDARY_MARKER = "▁"
# Appending this protobuf field to a serialized model overrides its normalizer: no character map, no leading
# boundary marker and no whitespace collapsing.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceModel:
    """Wrapper for a SentencePiece model file that is read on the driver and loaded once per task."""

    def __init__(self, spark: SparkSession, path: str):
        model_proto = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=model_proto)
        pieces = model.id_to_piece(list(range(model.get_piece_size())))
        self.keeps_words_apart = WORD_BOUNDARY_MARKER in pieces and not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        )
        self._serialised = spark.sparkContext.broadcast(model_proto)

    def split(self, texts: pa.Array) -> arrays.EncodedWords:
        """Normalize texts and split before each run of boundary markers. Keep texts whole if pieces can span words."""
        normalized = pa.array(
            map(self._for_texts.normalize, texts.to_numpy(zero_copy_only=False)),
            pa.string(),
        )
        if not self.keeps_words_apart:
            return arrays.dictionary_encode(normalized, np.arange(len(texts) + 1))
        data, offsets = arrays.string_bytes(normalized)
        first_byte, second_byte, third_byte = WORD_BOUNDARY_MARKER.encode()
        marker_offsets = np.flatnonzero(data == first_byte)
        marker_offsets = marker_offsets[
            (data[marker_offsets + 1] == second_byte)
            & (data[marker_offsets + 2] == third_byte)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.dictionary_encode(
            arrays.as_binary(data, boundaries).view(pa.string()),
            np.searchsorted(boundaries, offsets),
        )

    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of words that are already normalized and include their boundary markers."""
        return pa.array(
            self._for_words.encode(words, num_threads=1), pa.list_(pa.int32())
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        rows = id_lists.to_numpy(zero_copy_only=False)
        texts = (
            "" if ids is None or not len(ids) else self._for_texts.decode(ids.tolist())
            for ids in rows
        )
        return pa.array(texts, pa.string())

    @cached_property
    def _for_texts(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialised.value)

    @cached_property
    def _for_words(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self._serialised.value + _NO_NORMALISATION
        )


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    decoded: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode each row as (doc_id, ids), without BOS or EOS ids. Each distinct normalized word is tokenized once.

    Set `decoded` to add the `text` column of `decode_pieces` without starting a second Python worker per task.

    Null or empty text yields no ids. Texts are not truncated, rows with a duplicate or null `doc_id` are preserved,
    other columns are ignored, and empty input produces empty output. If the model's pieces can span words, the
    lookup table holds distinct texts instead of words.
    """

    def build_columns(ids: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        id_lists = arrays.as_lists(ids, offsets)
        return [id_lists, model.decode(id_lists)] if decoded else [id_lists]

    columns_ddl = "ids array<int>, text string" if decoded else "ids array<int>"
    return encode_by_word(documents, model, build_columns, columns_ddl, block_bytes)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each (doc_id, ids) row to (doc_id, ids, text). Null or empty ids decode to an empty string."""
    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(
        partial(_decode_batches, model), f"{rows.schema.toDDL()}, text string"
    )


def _decode_batches(
    model: PieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("text", model.decode(batch["ids"]))
