"""Pack documents into training sequences, placing similar documents in the same sequence.

Each document's tokens are feature-hashed into a vector and reduced to a few dimensions by random projection. Documents
are range-sorted by the Hilbert index of that point, concatenated and split every `length` tokens. Every sequence but
the last is full, and the result does not depend on how the input is partitioned.
"""

import os
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopperlens.llm import arrays
from shopperlens.llm.frames import deduplicate_by_id, checkpoint_and_release, written
from shopperlens.llm.hilbert import hilbert_index
from shopperlens.llm.word_table import encode_by_word
from shopperlens.operators.ranking import with_running_totals
from shopperlens.sources.folders import new_temp_path

_VECTOR_BITS = 9
_DIMENSIONS = 4
_CELL_BITS = 10
_VALUES_PER_CHUNK = 2**19
# Letters, digits and punctuation around every kind of ASCII whitespace.
_TOKENIZER_PROBE_TEXT = " The cat's  12 3\tmice!\n\n?  a\x0bb\x0cc\r\nd ́e "


class TextTokenizer:
    """Wrapper for a `tokenizers` file that is read on the driver and loaded once per task.

    If the tokenizer drops whitespace and tokenizes words independently, each distinct word is encoded once.
    Otherwise, each distinct text is encoded once.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        text_encoding, *word_encodings = tokenizer.encode_batch_fast(
            [_TOKENIZER_PROBE_TEXT, *_TOKENIZER_PROBE_TEXT.split()],
            add_special_tokens=False,
        )
        self.keeps_words_apart = text_encoding.ids == [
            token_id for encoding in word_encodings for token_id in encoding.ids
        ]
        self.largest_id = max(tokenizer.get_vocab().values())
        self._definition = spark.sparkContext.broadcast(definition)

    def split(self, texts: pa.Array) -> arrays.EncodedWords:
        """Split texts into words if they can be tokenized independently; otherwise keep each text whole."""
        return (
            arrays.split_words(texts)
            if self.keeps_words_apart
            else arrays.dictionary_encode(texts, np.arange(len(texts) + 1))
        )

    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word, without adding special tokens."""
        if (
            self.keeps_words_apart
            and (token_ids := self._encode_together(words)) is not None
        ):
            return token_ids
        encodings = self._loaded.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_together(self, words: list[str]) -> pa.ListArray | None:
        """Encode all words as one string (3x faster). Return None unless token spans align with word boundaries."""
        encoding = self._loaded.encode(" ".join(words), add_special_tokens=False)
        spans = np.fromiter(chain.from_iterable(encoding.offsets), np.int64).reshape(
            -1, 2
        )
        boundaries = arrays.sizes_to_offsets([len(word) + 1 for word in words])
        offsets = np.searchsorted(spans[:, 0], boundaries)
        has_tokens = np.diff(offsets) > 0
        has_text = np.diff(boundaries) > 1
        covered_spans = (
            spans[offsets[:-1][has_tokens], 0],
            spans[offsets[1:][has_tokens] - 1, 1],
        )
        is_aligned = np.array_equal(
            covered_spans, (boundaries[:-1][has_text], boundaries[1:][has_text] - 1)
        )
        return (
            arrays.as_lists(np.array(encoding.ids, np.int32), offsets)
            if is_aligned
            else None
        )

    @cached_property
    def _loaded(self) -> Tokenizer:
        # Spark allocates one core per task, but the library would start a thread for every core on the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return _load_tokenizer(self._definition.value)


def pack_documents(
    documents: DataFrame, tokenizer: TextTokenizer, end_id: int, length: int = 2048
) -> DataFrame:
    """Tokenize documents and pack them into fixed-length sequences, returning one row per document segment.

    The output columns are doc_id, start, length, ids, doc_tokens, sequence_id and offset. `end_id` is appended to each
    document. `start` is the segment's token offset in its document, and `offset` is its token offset in its sequence.
    `ids` holds little-endian unsigned 32-bit integers. The tokenized corpus is left in the shared checkpoint
    directory because the result reads from it.

    Null or empty text yields only `end_id`, and long text spans as many sequences as needed. Ties on the Hilbert index
    are broken by `doc_id`. Rows are deduplicated by `doc_id`, keeping the one with the fewest tokens, and rows with a
    null `doc_id` are dropped. Other columns are ignored, and empty input produces empty output.
    """
    if length < 1:
        raise ValueError("A sequence holds at least one token.")
    id_type = np.dtype("<u2" if max(tokenizer.largest_id, end_id) < 2**16 else "<u4")
    columns_ddl = "doc_tokens long, cell array<int>, tokens binary"
    encoded = encode_by_word(
        documents,
        tokenizer,
        partial(_build_document_columns, end_id, id_type),
        columns_ddl,
    )
    tokenized = written(encoded, new_temp_path(documents.sparkSession, "tokens"))

    points = deduplicate_by_id(tokenized.drop("tokens"), "doc_id", "doc_tokens", "cell")
    points = checkpoint_and_release(
        points.withColumn("cell", hilbert_index(F.col("cell"), _DIMENSIONS, _CELL_BITS))
    )
    running_totals = with_running_totals(points, ["doc_tokens"], ["cell", "doc_id"])
    start_positions = running_totals.selectExpr(
        "doc_id", "running_doc_tokens - doc_tokens AS position"
    )

    positioned = deduplicate_by_id(
        tokenized, "doc_id", "doc_tokens", "cell", "tokens"
    ).join(start_positions, "doc_id")
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return positioned.drop("cell").mapInArrow(
        partial(_split_at_sequence_boundaries, length, id_type), schema
    )


def build_padded_sequences(
    segments: DataFrame, pad_id: int, length: int = 2048
) -> DataFrame:
    """Return one row per sequence, with `ids` padded to `length` and the `doc_ids` and `offsets` of its segments."""
    sorted_segments = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments, F.expr("sum(length) AS n_tokens")
    )
    padding = (
        f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {length} - n_tokens))"
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        f"concat(aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)), {padding}) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _build_document_columns(
    end_id: int, id_type: np.dtype, ids: np.ndarray, offsets: np.ndarray
) -> list:
    """Return the token count, grid cell and serialized tokens of each document."""
    sizes = np.diff(offsets)
    chunks = arrays.split_by_size(sizes + 2**_VECTOR_BITS, _VALUES_PER_CHUNK)
    cells = np.concatenate(
        [
            _project_to_grid_cells(
                ids[offsets[chunk.start] : offsets[chunk.stop]], sizes[chunk]
            )
            for chunk in chunks
        ]
    )
    tokens = np.insert(ids.astype(id_type), offsets[1:], end_id)
    return [
        sizes + 1,
        arrays.as_lists(cells.ravel(), np.arange(len(offsets)) * _DIMENSIONS),
        arrays.as_binary(tokens, arrays.sizes_to_offsets(sizes + 1)),
    ]


def _project_to_grid_cells(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Project hashed token counts to grid cells, with square-root scaling so frequent tokens do not dominate."""
    n_features = 2**_VECTOR_BITS
    feature_indices = (
        ids.astype(np.uint64) * arrays.HASH_MULTIPLIER >> np.uint64(64 - _VECTOR_BITS)
    ).view(np.int64)
    feature_indices += np.repeat(np.arange(len(sizes)) * n_features, sizes)
    counts = np.bincount(feature_indices, minlength=len(sizes) * n_features).reshape(
        -1, n_features
    )
    unit_vectors = np.sqrt(counts / np.maximum(sizes, 1)[:, None])
    points = unit_vectors @ np.random.default_rng(0).standard_normal(
        (n_features, _DIMENSIONS)
    )
    return ((np.tanh(points) + 1) / 2 * (2**_CELL_BITS - 1)).astype(np.int32)


def _split_at_sequence_boundaries(
    length: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries, based on their `position` in the global token stream."""
    for batch in batches:
        for chunk in arrays.split_by_size(
            batch["doc_tokens"].to_numpy(), _VALUES_PER_CHUNK
        ):
            rows = batch[chunk]
            doc_starts = rows["position"].to_numpy()
            sizes = rows["doc_tokens"].to_numpy()
            segment_counts = (
                (doc_starts + sizes - 1) // length - doc_starts // length + 1
            )
            doc_indices = arrays.parent_indices(arrays.sizes_to_offsets(segment_counts))
            sequence_ids = arrays.concat_ranges(doc_starts // length, segment_counts)
            segment_starts = np.maximum(doc_starts[doc_indices], sequence_ids * length)
            segment_ends = np.minimum(
                (doc_starts + sizes)[doc_indices], (sequence_ids + 1) * length
            )
            ids = np.frombuffer(
                b"".join(rows["tokens"].to_numpy(zero_copy_only=False)), id_type
            ).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_indices),
                    "start": segment_starts - doc_starts[doc_indices],
                    "length": segment_ends - segment_starts,
                    "ids": arrays.as_binary(
                        ids, arrays.sizes_to_offsets(segment_ends - segment_starts)
                    ),
                    "doc_tokens": sizes[doc_indices],
                    "sequence_id": sequence_ids,
                    "offset": segment_starts - sequence_ids * length,
                }
            )
