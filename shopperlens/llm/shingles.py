"""Build word shingle sets, ordered by ascending document frequency across the corpus.

Each shingle is a 64-bit hash. Documents are hash-partitioned by id into blocks of bounded size. Each block's partial
counts are shuffled to buckets as one packed row per bucket, and totals are returned only for shingles that occur in
multiple documents. Even the most frequent shingle produces only one entry per block, which avoids hot keys.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from shopperlens.llm import arrays

BLOCK_BYTES = 4 * 2**20

_COUNTS_SCHEMA = "block long, bucket long, slots binary, counts binary"
_SETS_SCHEMA = "id long, n_shingles long, content binary, family long, shared binary"


def build_ordered_shingle_sets(
    documents: DataFrame, width: int, threshold_pct: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return (id, n_shingles, content, family, shared) for each document. Equal sets have the same `content` digest.

    `shared` holds the shingles that also occur in other documents, rarest first. `family` is the first shingle in the
    highest frequency tier of the set's prefix, which tends to be the same for near duplicates. Both are null if the
    set has too few shared shingles to reach `threshold_pct` percent similarity with any other.
    """
    texts = documents.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS id", "text"
    )
    total_bytes = (
        texts.selectExpr(
            f"sum({arrays.ROW_BYTES} + coalesce(octet_length(text), 0))"
        ).first()[0]
        or 0
    )
    n_partitions = max(
        -(-total_bytes // block_bytes),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = texts.selectExpr(
        "*", f"pmod(xxhash64(id), {n_partitions}) AS block"
    ).groupBy("block")

    partial_counts = blocks.applyInArrow(
        lambda block: _count_block_shingles(block, width, n_partitions), _COUNTS_SCHEMA
    )
    totals = partial_counts.groupBy("bucket").applyInArrow(
        _aggregate_bucket_counts, _COUNTS_SCHEMA
    )
    return blocks.cogroup(totals.groupBy("block")).applyInArrow(
        lambda block, shared_counts: _order_block_shingles(
            block, shared_counts, width, threshold_pct, n_partitions
        ),
        _SETS_SCHEMA,
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles of each text and their offsets.

    A non-blank text with fewer than `width` words yields one shingle.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    padded_offsets = arrays.sizes_to_offsets(np.maximum(word_counts, width))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = (
        arrays.hash_strings(words.distinct)[words.codes]
    )

    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = arrays.window_hashes(padded_hashes, width)[
        arrays.concat_ranges(padded_offsets[:-1], sizes)
    ]
    offsets = arrays.sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_offsets = arrays.run_offsets(arrays.parent_indices(offsets), shingles)
    return shingles[distinct_offsets[:-1]], np.searchsorted(distinct_offsets, offsets)


def shared_prefix_size(
    set_size: np.ndarray, n_shared: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return the prefix filter length: how many leading shared shingles guarantee an overlap with any similar set."""
    return n_shared - -(-set_size * threshold_pct // 100) + 1


def _shingle_block(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sorted_block = block.sort_by([("id", "ascending"), ("text", "ascending")])
    deduplicated = sorted_block.take(
        arrays.run_offsets(sorted_block["id"].to_numpy())[:-1]
    )
    return deduplicated["id"].to_numpy(), *compute_shingle_sets(
        deduplicated["text"].combine_chunks().fill_null(""), width
    )


def _hash_to_slots(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each shingle to a hash slot made of a bucket id and 32 low bits.

    Collisions inflate shingle frequencies, which adds work but never causes a missed match.
    """
    return (shingles % np.uint64(n_buckets << 32)).view(np.int64)


def _encode_counts_table(
    block_ids: np.ndarray,
    bucket_ids: np.ndarray,
    slots: np.ndarray,
    counts: np.ndarray,
    offsets,
) -> pa.Table:
    packed = (
        arrays.as_binary(values.astype("<u4"), offsets)
        for values in (slots, np.minimum(counts, 2**32 - 1))
    )
    return pa.table(
        [block_ids, bucket_ids, *packed], names=["block", "bucket", "slots", "counts"]
    )


def _decode_counts_table(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    low_bits, counts = (
        np.frombuffer(b"".join(table[name].to_pylist()), "<u4")
        for name in ("slots", "counts")
    )
    sizes = pc.binary_length(table["slots"]).to_numpy() // 4
    return (
        np.repeat(table["bucket"].to_numpy(), sizes) << 32 | low_bits,
        counts,
        arrays.sizes_to_offsets(sizes),
    )


def _count_block_shingles(block: pa.Table, width: int, n_buckets: int) -> pa.Table:
    _, shingles, _ = _shingle_block(block, width)
    slots, counts = np.unique(_hash_to_slots(shingles, n_buckets), return_counts=True)
    offsets = arrays.run_offsets(slots >> 32)
    bucket_ids = slots[offsets[:-1]] >> 32
    return _encode_counts_table(
        np.full_like(bucket_ids, block["block"][0].as_py()),
        bucket_ids,
        slots,
        counts,
        offsets,
    )


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    slots, counts, offsets = _decode_counts_table(bucket)
    _, inverse = np.unique(slots, return_inverse=True)
    totals = np.bincount(inverse, counts)[inverse]
    shared_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    shared_counts = _encode_counts_table(
        bucket["block"],
        bucket["bucket"],
        slots[shared_indices],
        totals[shared_indices],
        offsets,
    )
    return shared_counts.filter(np.diff(offsets) > 0)


def _order_block_shingles(
    block: pa.Table,
    shared_counts: pa.Table,
    width: int,
    threshold_pct: int,
    n_buckets: int,
) -> pa.Table:
    ids, shingles, offsets = _shingle_block(block, width)
    slots, totals, _ = _decode_counts_table(shared_counts.sort_by("bucket"))
    is_shared, slot_indices = arrays.find_in_sorted(
        slots, _hash_to_slots(shingles, n_buckets)
    )
    # Group counts into power-of-two tiers so that a few more or fewer duplicates do not change a set's family.
    tiers = np.zeros(len(shingles), np.uint8)
    tiers[is_shared] = np.frexp(totals[slot_indices])[1]

    sizes = np.diff(offsets)
    n_shared = arrays.list_sums(is_shared, offsets)
    prefix_sizes = np.where(
        sizes > 0, shared_prefix_size(sizes, n_shared, threshold_pct), 0
    )
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    family_keys = [None] * len(ids)
    shared_shingles = [None] * len(ids)
    for row in np.flatnonzero(prefix_sizes > 0):
        order = (
            offsets[row]
            + np.argsort(tiers[offsets[row] : offsets[row + 1]], kind="stable")[
                -n_shared[row] :
            ]
        )
        sorted_shingles = shingles[order].view(np.int64)
        family_keys[row], shared_shingles[row] = (
            int(sorted_shingles[tiers[order[: prefix_sizes[row]]].argmax()]),
            sorted_shingles.tobytes(),
        )
    return pa.table(
        {
            "id": ids,
            "n_shingles": sizes,
            "content": pa.array(digests, pa.binary()),
            "family": pa.array(family_keys, pa.int64()),
            "shared": pa.array(shared_shingles, pa.binary()),
        }
    )
