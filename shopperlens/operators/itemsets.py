"""Mine exact frequent itemsets of any size using Apriori with distributed counting (Agrawal and Shafer 1996).

The input sets are encoded once as bitmaps, one per item and chunk of sets. Each level's candidates come from a
self-join of the previous level on all but the last item. A task counts one block of candidates in one stripe of
chunks, and Spark sums the partial counts. FP-growth would instead shuffle a copy of every set for each of its items
and send all copies for a popular item to a single task.
"""

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.operators.execution import materialize
from shopperlens.operators.frames import union_by_name

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANDIDATES_PER_TASK = 50_000
_BITMAP_BYTES_PER_TASK = 32 * 2**20
_CANDIDATES_PER_STEP = 1_000


def find_frequent_itemsets(
    sets: DataFrame,
    items_col: str,
    min_support_count: int,
    candidates_per_task: int = CANDIDATES_PER_TASK,
) -> DataFrame:
    """Return each itemset found in at least `min_support_count` rows as a sorted array, with its count as `sets`.

    `items_col` names an array column of distinct, non-null items. The input is read once. Every level stays
    distributed: only its candidate count is collected to the driver.
    """
    items_ddl = sets.schema[items_col].dataType.simpleString()
    chunks = sets.select(items_col).mapInArrow(
        _build_item_bitmaps, f"items {items_ddl}, sets array<long>, bitmaps binary"
    )
    chunks = materialize(chunks.withColumn("chunk", F.monotonically_increasing_id()))
    bitmap_bytes = chunks.selectExpr("coalesce(sum(length(bitmaps)), 1)").first()[0]
    num_stripes = math.ceil(bitmap_bytes / _BITMAP_BYTES_PER_TASK)

    def select_frequent(counts: DataFrame) -> DataFrame:
        return materialize(
            counts.groupBy("items")
            .agg(F.expr("sum(sets) AS sets"))
            .filter(f"sets >= {min_support_count}")
        )

    levels = [
        select_frequent(
            chunks.selectExpr("inline(arrays_zip(items, sets))").withColumn(
                "items", F.array("items")
            )
        )
    ]
    while num_blocks := math.ceil(_count_candidates(levels[-1]) / candidates_per_task):
        tiled_candidates = _generate_candidates(levels[-1]).selectExpr(
            "items",
            f"pmod(hash(items), {num_blocks}) AS block",
            f"explode(sequence(0, {num_stripes - 1})) AS stripe",
        )
        tiled_chunks = chunks.selectExpr(
            "*",
            f"explode(sequence(0, {num_blocks - 1})) AS block",
            f"pmod(hash(chunk), {num_stripes}) AS stripe",
        )
        tiles = tiled_candidates.groupBy("block", "stripe").cogroup(
            tiled_chunks.groupBy("block", "stripe")
        )
        levels.append(
            select_frequent(tiles.applyInArrow(_count, f"items {items_ddl}, sets long"))
        )
    return union_by_name(levels).withColumnRenamed("items", items_col)


def _split_last_item(itemsets: DataFrame) -> DataFrame:
    return itemsets.selectExpr(
        "slice(items, 1, size(items) - 1) AS prefix", "element_at(items, -1) AS ending"
    )


def _count_candidates(itemsets: DataFrame) -> int:
    prefix_counts = _split_last_item(itemsets).groupBy("prefix").count()
    return prefix_counts.selectExpr(
        "coalesce(sum(count * (count - 1) div 2), 0)"
    ).first()[0]


def _generate_candidates(itemsets: DataFrame) -> DataFrame:
    suffixes = _split_last_item(itemsets)
    suffix_pairs = suffixes.join(suffixes.toDF("prefix", "later"), "prefix").filter(
        "ending < later"
    )
    return suffix_pairs.selectExpr("concat(prefix, array(ending, later)) AS items")


def _build_item_bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch of sets with its distinct items, their support counts and their membership bitmaps."""
    for batch in batches:
        encoded_items = batch[0].flatten().dictionary_encode()
        set_indices = np.repeat(
            np.arange(batch.num_rows, dtype=np.uint64), batch[0].value_lengths()
        )
        bitmaps = np.zeros(
            (len(encoded_items.dictionary), batch.num_rows // 64 + 1), np.uint64
        )
        np.bitwise_or.at(
            bitmaps,
            (encoded_items.indices.to_numpy(), set_indices // 64),
            1 << set_indices % 64,
        )
        if len(encoded_items):
            items = pa.ListArray.from_arrays(
                [0, len(encoded_items.dictionary)], encoded_items.dictionary
            )
            yield pa.record_batch(
                {
                    "items": items,
                    "sets": [np.bincount(encoded_items.indices)],
                    "bitmaps": [bitmaps.tobytes()],
                }
            )


def _count(candidates: pa.Table, chunks: pa.Table) -> pa.Table:
    candidate_items = candidates["items"].combine_chunks().flatten().dictionary_encode()
    support_counts = np.zeros(candidates.num_rows, np.int64)
    for items, packed_bitmaps in (
        zip(chunks["items"], chunks["bitmaps"]) if len(support_counts) else ()
    ):
        bitmaps = np.frombuffer(packed_bitmaps.as_buffer(), np.uint64).reshape(
            len(items), -1
        )
        row_by_item = (
            pc.index_in(candidate_items.dictionary, items.values)
            .fill_null(-1)
            .to_numpy()
        )
        bitmap_rows = row_by_item[candidate_items.indices.to_numpy()].reshape(
            len(support_counts), -1
        )
        eligible_indices = np.flatnonzero((bitmap_rows >= 0).all(axis=1))
        for step_indices in np.array_split(
            eligible_indices, len(eligible_indices) // _CANDIDATES_PER_STEP + 1
        ):
            intersections = np.bitwise_and.reduce(
                bitmaps[bitmap_rows[step_indices]], axis=1
            )
            support_counts[step_indices] += np.bitwise_count(intersections).sum(
                axis=1, dtype=np.int64
            )
    return pa.table({"items": candidates["items"], "sets": support_counts}).filter(
        support_counts > 0
    )
