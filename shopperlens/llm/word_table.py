"""Tokenize a corpus via a lookup table of its distinct words, for tokenizers whose tokens never span words.

1. Documents are batched into blocks within their input partition. Each block is dictionary-encoded into its distinct
   words and a sequence of word indices.
2. The words of all blocks are hash-partitioned into buckets, where each distinct word is tokenized once.
3. The token ids are sent back to the requesting blocks and reassembled in the original word order.

Even the most frequent word takes only one entry per block, so there are no hot keys. Entries are packed into one row
per block and bucket, which keeps the total shuffle size below that of the compressed corpus.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopperlens.llm import arrays

BLOCK_BYTES = 16 * 2**20
_BLOCKS_PER_BUCKET = 2
_BYTES_PER_CALL = 2**14

# One shuffle carries two message types: a block's layout, keyed by its negative id, and its requests, keyed by bucket.
_LAYOUT_SCHEMA = "doc_ids array<long>, lengths binary, ranks binary, counts binary"
_REQUEST_SCHEMA = "block long, gaps binary, sizes binary, words binary"
_RESPONSE_SCHEMA = "block long, gaps binary, sizes binary, ids binary"


class WordTokenizer(Protocol):
    """A tokenizer that encodes a text by concatenating the token ids of its words."""

    def split(self, texts: pa.Array) -> arrays.EncodedWords:
        """Split texts at boundaries that no token can cross."""

    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word as a list of 32-bit integers."""


def encode_by_word(
    documents: DataFrame,
    tokenizer: WordTokenizer,
    build_columns: Callable[[np.ndarray, np.ndarray], list],
    columns_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize documents, returning one row per input row with `doc_id` and the columns in `columns_ddl`.

    `build_columns` computes those columns from the flat token ids and their offsets. Null text is treated as empty.
    """
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    num_buckets = max(
        total_bytes // (_BLOCKS_PER_BUCKET * block_bytes),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    message_schema, result_schema = map(
        StructType.fromDDL,
        (
            f"key long, {_LAYOUT_SCHEMA}, {_REQUEST_SCHEMA}",
            f"doc_id long, {columns_ddl}",
        ),
    )
    pa_message_schema, pa_response_schema, pa_result_schema = map(
        to_arrow_schema,
        (message_schema, StructType.fromDDL(_RESPONSE_SCHEMA), result_schema),
    )

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, batch in enumerate(
            arrays.rebatch_by_text_size(batches, block_bytes)
        ):
            batch_id = TaskContext.get().partitionId() << 32 | index
            yield pa.RecordBatch.from_pylist(
                list(
                    _build_layout_and_requests(batch, tokenizer, batch_id, num_buckets)
                ),
                pa_message_schema,
            )
            _release_memory()

    def tokenize_bucket(messages: pa.Table) -> pa.Table:
        requests = messages.filter(messages["words"].is_valid()).to_pylist()
        return pa.Table.from_pylist(
            list(_build_responses(requests, tokenizer)) if requests else [],
            pa_response_schema,
        )

    def assemble_block(messages: pa.Table, responses: pa.Table) -> pa.Table:
        if not messages["ranks"][0].is_valid:
            return pa_result_schema.empty_table()
        _release_memory()
        return pa.table(
            [
                messages["doc_ids"][0].values,
                *build_columns(*_assemble_token_ids(messages, responses)),
            ],
            schema=pa_result_schema,
        )

    # Sort the input so that a retried task produces the same blocks.
    grouped = (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(emit_messages, message_schema)
        .groupBy("key")
    )
    return grouped.cogroup(
        grouped.applyInArrow(tokenize_bucket, _RESPONSE_SCHEMA).groupBy("block")
    ).applyInArrow(assemble_block, result_schema)


def _build_layout_and_requests(
    batch: pa.RecordBatch, tokenizer: WordTokenizer, batch_id: int, num_buckets: int
) -> Iterator[dict]:
    """Yield a block's layout and requests. Words are sorted and referenced by frequency rank to improve compression."""
    words = tokenizer.split(batch["text"])
    order = pc.sort_indices(words.distinct).to_numpy()
    counts = np.bincount(words.codes, minlength=len(order))[order]
    ranks = np.empty(len(order), np.int32)
    ranks[order[_argsort_by_frequency(counts)]] = np.arange(len(order))
    sorted_words = words.distinct.take(order)
    hashes = arrays.hash_strings(sorted_words)
    block_id = ~(xxhash.xxh3_64_intdigest(hashes, batch_id) >> 1)
    yield {
        "key": block_id,
        "doc_ids": batch["doc_id"],
        "lengths": _compress_ints(np.diff(words.offsets)),
        "ranks": _compress_ints(ranks[words.codes]),
        "counts": _compress_ints(counts),
    }

    bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
    word_indices = np.argsort(bucket_ids, kind="stable")
    data, offsets = arrays.string_bytes(sorted_words.take(word_indices))
    for start, end in pairwise(arrays.run_offsets(bucket_ids[word_indices])):
        yield {
            "key": int(bucket_ids[word_indices[start]]),
            "block": block_id,
            "gaps": _compress_ints(np.diff(word_indices[start:end], prepend=0)),
            "sizes": _compress_ints(np.diff(offsets[start : end + 1])),
            "words": zstandard.compress(data[offsets[start] : offsets[end]], 1),
        }


def _build_responses(requests: list[dict], tokenizer: WordTokenizer) -> Iterator[dict]:
    """Yield the token ids for each request in a bucket, passing through its delta-encoded word indices (`gaps`)."""
    word_arrays = [
        _decompress_words(request["sizes"], request["words"]) for request in requests
    ]
    words = arrays.dictionary_encode(
        pa.concat_arrays(word_arrays),
        arrays.sizes_to_offsets([len(arr) for arr in word_arrays]),
    )
    ids_by_word = _tokenize_words(tokenizer, words.distinct)
    for request, (start, end) in zip(requests, pairwise(words.offsets)):
        id_lists = ids_by_word.take(words.codes[start:end])
        sizes = _compress_ints(id_lists.value_lengths().to_numpy())
        ids = _compress_ints(id_lists.flatten().to_numpy())
        yield {
            "block": request["block"],
            "gaps": request["gaps"],
            "sizes": sizes,
            "ids": ids,
        }


def _tokenize_words(tokenizer: WordTokenizer, words: pa.Array) -> pa.ListArray:
    batch_slices = arrays.split_by_size(
        pc.binary_length(words).to_numpy(), _BYTES_PER_CALL
    )
    return pa.concat_arrays(
        [
            tokenizer.encode(words[s].to_numpy(zero_copy_only=False).tolist())
            for s in batch_slices
        ]
    )


def _assemble_token_ids(
    layout: pa.Table, responses: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat token ids of all documents in a block, and the document offsets into them."""
    lengths, ranks, counts = (
        _decompress_ints(layout[name][0].as_py())
        for name in ("lengths", "ranks", "counts")
    )
    gaps, sizes, ids = (
        [np.zeros(0, np.int32), *map(_decompress_ints, responses[name].to_pylist())]
        for name in ("gaps", "sizes", "ids")
    )
    id_lists = arrays.as_lists(
        np.concatenate(ids), arrays.sizes_to_offsets(np.concatenate(sizes))
    )
    list_index_by_word = np.empty(len(counts), np.int32)
    list_index_by_word[np.concatenate([deltas.cumsum() for deltas in gaps])] = (
        np.arange(len(counts))
    )
    ordered_ids = id_lists.take(list_index_by_word[_argsort_by_frequency(counts)]).take(
        ranks
    )
    return (
        ordered_ids.flatten().to_numpy(),
        ordered_ids.offsets.to_numpy()[arrays.sizes_to_offsets(lengths)],
    )


def _release_memory() -> None:
    """Release freed memory retained by the NumPy and Arrow allocators, so a worker does not hold both peaks at once."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _argsort_by_frequency(counts: np.ndarray) -> np.ndarray:
    return np.argsort(-counts, kind="stable")


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 32-bit integers. The high byte planes of small values compress to almost nothing."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(list(planes), axis=1).view("<i4").ravel()


def _decompress_words(sizes: bytes, words: bytes) -> pa.Array:
    data = np.frombuffer(zstandard.decompress(words), np.uint8)
    return arrays.as_binary(
        data, arrays.sizes_to_offsets(_decompress_ints(sizes))
    ).view(pa.string())
