"""Exact Jaccard similarity self-join on word shingles that shares computation between related sets.

Following Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017), it skips work at two levels.

- Index level: only the prefix of each set (its rarest shingles) is indexed. Each posting list is split into blocks of
  equal set size, sorted by position. A probe stops scanning a block at the first entry that fails the position filter.
- Answer level: identical sets are deduplicated, and similar sets are grouped into families of bounded size. Each family
  probes the index once, and its members' overlaps are derived from those of its pivot.

Long posting lists and large families are partitioned. All pairs of partitions are compared, so no candidate is dropped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.llm import arrays
from shopperlens.llm.frames import checkpoint_and_release, written
from shopperlens.llm.links import TALLY_DDL, LinkTally, assign_components, tally_batch
from shopperlens.llm.set_families import (
    build_family,
    pairwise_intersection_sizes,
    unpack_family,
)
from shopperlens.llm.shingles import build_ordered_shingle_sets, shared_prefix_size
from shopperlens.sources.folders import scratch

# Each member counts as 1 towards the family size, plus 1 for every this many shingles.
_SHINGLES_PER_PLACE = 1024
_ENTRIES_PER_TASK = 2**18
_CANDIDATES_PER_CHUNK = 2**20
_ROWS_PER_CHUNK = 256

_FAMILIES_DDL = "family long, members long, sets array<binary>, shingle array<long>, size array<long>, reach array<long>"


def find_similar_documents(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    family_size: int = 512,
    list_size: int = 1024,
) -> DataFrame:
    """Cluster documents by Jaccard similarity and return (doc_id, n_shingles, component_id, n_links) for each.

    Text is split on ASCII whitespace, with A-Z lowercased, and represented as a set of `width`-word shingles. Two
    documents are linked if their intersection is at least `percent` of their union. `component_id` is the smallest id
    in the connected component. `family_size` and `list_size` limit how much a task compares at once and do not affect
    the result.

    A text with fewer than `width` words yields one shingle; a null text or one without words yields none and is never
    linked. Texts are not truncated. Rows are deduplicated by `doc_id`, keeping the smallest text, and rows with a null
    `doc_id` are dropped. Other columns are ignored. Empty input produces empty output.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles have at least one word, and the similarity lies between 1 and 100 percent."
        )
    with scratch(documents.sparkSession, "jaccard") as temp_dir:
        sets = written(
            build_ordered_shingle_sets(documents, width, percent), f"{temp_dir}/sets"
        )
        identical_sets = sets.filter("family IS NOT NULL").groupBy(
            "content", "family", "n_shingles"
        )
        distinct_sets = checkpoint_and_release(
            identical_sets.agg(F.expr("min(id) AS id"), F.expr("count(*) AS copies"))
        )
        families = written(
            _build_families(sets, distinct_sets, percent, family_size),
            f"{temp_dir}/families",
        )

        packed = families.select("family", "sets")
        inter_family = (
            _find_candidate_pairs(families, list_size)
            .join(packed, "family")
            .join(packed.toDF("other", "others"), "other")
        )
        intra_family = families.filter("members > 1").selectExpr(
            "sets", "NULL AS others"
        )
        tallies = (
            inter_family.select("sets", "others")
            .union(intra_family)
            .mapInArrow(partial(_verify_candidates, percent), TALLY_DDL)
        )

        components = assign_components(
            sets.select("id", "n_shingles", "content"), distinct_sets, tallies
        )
        return checkpoint_and_release(
            components.selectExpr(
                "id AS doc_id", "n_shingles", "component_id", "n_links"
            )
        )


def probe_posting_lists(
    list_ids: np.ndarray, size: np.ndarray, max_match_size: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of entries in the same posting list where each `size` is at most the other's `max_match_size`.

    Entries must be sorted by list id, size and descending `max_match_size`. For sets of equal size, `max_match_size`
    decreases as the shingle's position increases.
    """
    block_offsets = arrays.run_offsets(list_ids, size)
    block_ids = arrays.parent_indices(block_offsets)
    block_keys = (list_ids << 32 | size)[block_offsets[:-1]]
    max_match_size = np.minimum(max_match_size, 2**31)
    entry_keys = (block_ids << 32) - max_match_size
    block_counts = np.maximum(
        np.searchsorted(block_keys, list_ids << 32 | max_match_size, "right")
        - block_ids,
        0,
    )

    for chunk in arrays.split_by_size(
        block_offsets[block_ids + block_counts] - block_offsets[block_ids],
        _CANDIDATES_PER_CHUNK,
    ):
        probes = np.repeat(np.arange(chunk.start, chunk.stop), block_counts[chunk])
        probed_blocks = arrays.concat_ranges(block_ids[chunk], block_counts[chunk])
        starts = np.maximum(block_offsets[probed_blocks], probes + 1)
        match_counts = np.maximum(
            np.searchsorted(entry_keys, (probed_blocks << 32) - size[probes], "right")
            - starts,
            0,
        )
        yield np.repeat(probes, match_counts), arrays.concat_ranges(
            starts, match_counts
        )


def _build_families(
    sets: DataFrame, distinct_sets: DataFrame, percent: int, family_size: int
) -> DataFrame:
    num_partitions = F.expr(
        f"ceil(sum(1 + n_shingles div {_SHINGLES_PER_PLACE}) / {family_size}) AS parts"
    )
    with_partition_counts = distinct_sets.join(
        checkpoint_and_release(distinct_sets.groupBy("family").agg(num_partitions)),
        "family",
    )
    members = with_partition_counts.join(
        sets.filter("family IS NOT NULL").select("id", "shared"), "id"
    )
    grouped_members = members.groupBy(
        "family", F.expr("pmod(xxhash64(id), parts)")
    ).agg(F.expr("collect_list(struct(id, copies, n_shingles, shared)) AS members"))
    return grouped_members.select("members").mapInArrow(
        partial(_build_family_batches, percent), _FAMILIES_DDL
    )


def _build_family_batches(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _iter_row_chunks(batches):
        yield pa.RecordBatch.from_pylist(
            [_build_family_row(row["members"], percent) for row in rows]
        )


def _build_family_row(members: list[dict], percent: int) -> dict:
    """Build a row containing a family's packed sets and its inverted index entries.

    An entry's `reach` is the size of the largest set that could match if this were their first common shingle.
    Member entries for the same shingle are merged into one that accepts every candidate any of them would accept.
    """
    ids, copies, sizes = (
        np.array([member[name] for member in members])
        for name in ("id", "copies", "n_shingles")
    )
    sets = [np.frombuffer(member["shared"], np.int64) for member in members]
    shared_counts = np.array([len(elements) for elements in sets])
    prefix_sizes = shared_prefix_size(sizes, shared_counts, percent)

    shingles = np.concatenate(
        [elements[:count] for elements, count in zip(sets, prefix_sizes)]
    )
    size = np.repeat(sizes, prefix_sizes)
    suffix_sizes = -arrays.concat_ranges(-shared_counts, prefix_sizes)
    max_match_size = suffix_sizes * (100 + percent) // percent - size
    order = np.argsort(shingles)
    starts = arrays.run_offsets(shingles[order])[:-1]
    return {
        "family": ids.min(),
        "members": len(ids),
        "sets": build_family(ids, copies, sizes, sets).packed(),
        "shingle": shingles[order][starts],
        "size": np.minimum.reduceat(size[order], starts),
        "reach": np.maximum.reduceat(max_match_size[order], starts),
    }


def _find_candidate_pairs(families: DataFrame, list_size: int) -> DataFrame:
    """Return candidate (family, other) pairs from the inverted index.

    Long posting lists are partitioned, and each pair of partitions forms a tile.
    """
    entries = families.selectExpr("family", "inline(arrays_zip(shingle, size, reach))")
    list_lengths = entries.groupBy("shingle").count().filter("count > 1")
    list_stats = checkpoint_and_release(
        list_lengths.selectExpr("*", f"ceil(count / {list_size}) AS parts")
    )
    num_tiled_entries = list_stats.selectExpr(
        "coalesce(sum(count * parts), 0)"
    ).first()[0]
    num_tasks = max(
        num_tiled_entries // _ENTRIES_PER_TASK,
        families.sparkSession.sparkContext.defaultParallelism,
    )

    partitioned = entries.join(list_stats, "shingle").selectExpr(
        "*", "pmod(xxhash64(family), parts) AS part"
    )
    tiled = partitioned.selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS met"
    ).selectExpr(
        "family",
        "size",
        "reach",
        "xxhash64(shingle, least(part, met), greatest(part, met)) AS tile",
    )
    grouped_by_task = tiled.selectExpr("*", f"pmod(tile, {num_tasks}) AS task").groupBy(
        "task"
    )
    return grouped_by_task.applyInArrow(
        _probe_tiles, "family long, other long"
    ).distinct()


def _probe_tiles(entries: pa.Table) -> pa.Table:
    sorted_entries = entries.sort_by(
        [("tile", "ascending"), ("size", "ascending"), ("reach", "descending")]
    )
    tile, size, max_match_size, family = (
        sorted_entries[name].to_numpy() for name in ("tile", "size", "reach", "family")
    )
    family_ids, codes = np.unique(family, return_inverse=True)
    pairs = np.zeros(0, np.int64)
    for left, right in probe_posting_lists(
        arrays.parent_indices(arrays.run_offsets(tile)), size, max_match_size
    ):
        left, right = codes[left], codes[right]
        pairs = np.union1d(
            pairs, np.minimum(left, right) << 32 | np.maximum(left, right)
        )
    return pa.table(
        {"family": family_ids[pairs >> 32], "other": family_ids[pairs & 0xFFFFFFFF]}
    )


def _verify_candidates(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _iter_row_chunks(batches):
        yield tally_batch(
            np.concatenate(
                [_links(row["sets"], row["others"], percent) for row in rows]
            )
        )


def _links(
    left_sets: list[bytes], right_sets: list[bytes] | None, percent: int
) -> np.ndarray:
    """Return tally rows for the links between two families, or within one family if `right_sets` is None."""
    left = unpack_family(left_sets)
    right = unpack_family(right_sets or left_sets)
    overlaps = pairwise_intersection_sizes(left, right)
    rows, columns = np.nonzero(
        100 * overlaps >= percent * (np.add.outer(left.sizes, right.sizes) - overlaps)
    )
    tally = LinkTally(
        np.concatenate([left.ids, right.ids]),
        np.concatenate([left.copies, right.copies]),
    )
    columns += len(left.ids) if right_sets else 0
    tally.add(rows[rows < columns], columns[rows < columns])
    return tally.rows()


def _iter_row_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_CHUNK):
            yield batch[start : start + _ROWS_PER_CHUNK].to_pylist()
