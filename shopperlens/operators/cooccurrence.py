"""Count item co-occurrences without exploding each set into one row per pair.

The counts are the product of the sparse set-by-item matrix with its transpose. Each task multiplies its own
chunks of sets and emits one partial count per distinct pair; Spark then sums the partial counts.
"""

import sys
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_ITEMS = 2_000_000
_STEP_PRODUCTS = 4_000_000


def count_co_occurrences(
    sets: DataFrame,
    items: str,
    within: str | None = None,
    slack: Fraction = Fraction(0),
) -> DataFrame:
    """Count the sets containing both `item_a` and `item_b`, where item_a <= item_b, in the column `sets`.

    `items` names an array column of distinct, non-null items and `within` an optional non-null grouping column.
    An item paired with itself gives the number of sets that contain it.

    With a nonzero `slack`, a chunk of s sets drops counts of at most slack * s (lossy counting, Manku and Motwani
    2002). This prunes rare pairs before the shuffle and undercounts by at most slack times the total number of sets.
    """
    group = F.col(within) if within else F.lit(0)
    sorted_sets = sets.select(group.alias("group"), F.sort_array(items).alias("items"))
    group_type = sorted_sets.schema["group"].dataType
    item_type = sorted_sets.schema["items"].dataType.elementType
    item_ddl = item_type.simpleString()

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            yield from _count_chunk_pairs(chunk, withheld=int(slack * chunk.num_rows))

    partial_counts = sorted_sets.mapInArrow(
        count_pairs,
        f"group {group_type.simpleString()}, item_a {item_ddl}, item_b {item_ddl}, sets long",
    )
    totals = partial_counts.groupBy("group", "item_a", "item_b").agg(
        F.sum("sets").alias("sets")
    )
    return totals.withColumnRenamed("group", within) if within else totals.drop("group")


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffer_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_size += batch.num_rows + len(batch["items"].flatten())
        if buffer_size >= _CHUNK_ITEMS:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_chunk_pairs(chunk: pa.Table, withheld: int) -> Iterator[pa.RecordBatch]:
    sets = chunk["items"].combine_chunks()
    groups = chunk["group"].combine_chunks().dictionary_encode()
    items = sets.flatten().dictionary_encode()
    set_sizes = sets.value_lengths().to_numpy()
    num_items = len(items.dictionary)

    # Each entry is one item of a set. It pairs with itself and every later entry in that set.
    item_ids = items.indices.to_numpy().astype(np.int64)
    left_keys = (
        np.repeat(groups.indices.to_numpy().astype(np.int64), set_sizes) * num_items
        + item_ids
    )
    pairs_per_entry = np.repeat(np.cumsum(set_sizes), set_sizes) - np.arange(
        len(item_ids)
    )

    for left_indices in _split_into_steps(left_keys, pairs_per_entry):
        run_lengths = pairs_per_entry[left_indices]
        right_indices = np.arange(run_lengths.sum()) + np.repeat(
            left_indices - (np.cumsum(run_lengths) - run_lengths), run_lengths
        )
        pair_keys = (
            np.repeat(left_keys[left_indices], run_lengths) * num_items
            + item_ids[right_indices]
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        pair_keys = pair_keys[counts > withheld]
        counts = counts[counts > withheld]
        yield pa.record_batch(
            {
                "group": groups.dictionary.take(pair_keys // num_items // num_items),
                "item_a": items.dictionary.take(pair_keys // num_items % num_items),
                "item_b": items.dictionary.take(pair_keys % num_items),
                "sets": counts,
            }
        )


def _split_into_steps(
    left_keys: np.ndarray, pairs_per_entry: np.ndarray
) -> list[np.ndarray]:
    """Split entry indices into steps of bounded work. A key never spans steps, so each step's counts are final."""
    step_by_key = (
        np.cumsum(np.bincount(left_keys, weights=pairs_per_entry)) // _STEP_PRODUCTS
    )
    step_ids = step_by_key[left_keys]
    indices = np.argsort(step_ids, kind="stable")
    return (
        np.split(indices, np.flatnonzero(np.diff(step_ids[indices])) + 1)
        if len(indices)
        else []
    )
