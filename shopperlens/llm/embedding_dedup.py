"""Exact near-duplicate search over embeddings using an epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least c lie within epsilon = sqrt(2 - 2c) of each other, as do their
projections onto the leading principal axes. Vectors are sorted by their cell in an epsilon-wide grid on those axes, and
the sorted sequence is recursively self-joined: interval pairs whose bounding boxes are more than epsilon apart are
pruned, and the rest are split. Spark recurses down to runs of bounded size, then a task continues within each run pair.

There are no false negatives. Pruning depends on the data: vectors spread uniformly over many dimensions cannot be
pruned, in which case the cost is quadratic in the number of vectors.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.llm import arrays
from shopperlens.llm.frames import deduplicate_by_id, checkpoint_and_release
from shopperlens.llm.links import TALLY_DDL, LinkTally, assign_components, tally_batch
from shopperlens.operators.ranking import with_position

_FAN_OUT = 16
_LEAF_VECTORS = 512
# Prevents rounding errors in the projections from pruning a pair at the threshold.
_DISTANCE_TOLERANCE = 1e-6


def find_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.95, axes: int = 8, run_size: int = 4096
) -> DataFrame:
    """Cluster near-duplicate (vec_id, embedding) rows and return (vec_id, n_links, component_id, kept).

    Two vectors are linked if their cosine similarity, in double precision, is at least `min_cosine`. `component_id` is
    the smallest ID in the connected component, and that vector is marked `kept`.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked; nor are vectors of
    different dimensions. Identical vectors are collapsed before comparison. Rows are deduplicated by `vec_id`, keeping
    the smallest vector; null IDs are dropped. Other columns are ignored, and empty input produces empty output.
    """
    items = deduplicate_by_id(
        embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS content"),
        "id",
        "content",
    )
    valid_items = items.filter(
        "forall(content, x -> abs(x) < double('inf')) AND exists(content, x -> x != 0)"
    )
    unique_vectors = checkpoint_and_release(
        valid_items.groupBy("content").agg(
            F.expr("min(id) AS id"), F.expr("count(*) AS copies")
        )
    )

    epsilon = math.sqrt(2 - 2 * min_cosine) + _DISTANCE_TOLERANCE
    runs = checkpoint_and_release(
        build_grid_runs(unique_vectors, epsilon, axes, run_size)
    )
    pair_runs = find_candidate_run_pairs(runs, epsilon).selectExpr(
        "*", "explode(array_distinct(array(one, other))) AS run"
    )
    pairs = pair_runs.join(runs.drop("low", "high"), ["length", "run"]).groupBy(
        "length", "one", "other"
    )
    link_tallies = pairs.applyInArrow(
        lambda pair: _join_runs(pair, min_cosine, epsilon), TALLY_DDL
    )
    components = assign_components(items, unique_vectors, link_tallies)
    return components.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )


def build_grid_runs(
    unique_vectors: DataFrame, epsilon: float, axes: int, run_size: int
) -> DataFrame:
    """Group (content, id, copies) vectors of each length into grid-ordered runs with bounding boxes (`low`, `high`)."""
    basis = _principal_axes(unique_vectors, axes)
    projected = unique_vectors.mapInArrow(
        partial(_project, basis),
        f"{unique_vectors.schema.toDDL()}, point array<double>",
    )
    cell_expr = f"transform(point, x -> floor(x / {epsilon}D)) AS cell"
    ordered = with_position(
        projected.selectExpr("*", "size(content) AS length", cell_expr),
        ["cell", "id"],
        ["length"],
    )
    runs = ordered.groupBy(
        "length", F.expr(f"(position - 1) div {run_size} AS run")
    ).agg(
        F.expr(
            "sort_array(collect_list(struct(position, id, copies, content, point))) AS members"
        ),
        *_bounding_box("point", "point", basis.shape[1]),
    )
    return runs.selectExpr(
        "* EXCEPT (members)",
        "members.id AS ids",
        "members.copies AS copies",
        "flatten(members.content) AS vectors",
        "flatten(members.point) AS points",
    )


def find_candidate_run_pairs(runs: DataFrame, epsilon: float) -> DataFrame:
    """Return (length, one, other) for the run pairs that remain after top-down bounding box pruning."""
    boxes = checkpoint_and_release(runs.select("length", "run", "low", "high"))
    last_run, axes = boxes.selectExpr(
        "coalesce(max(run), 0)", "coalesce(max(size(low)), 1)"
    ).first()
    width = 1
    while width <= last_run:
        width *= _FAN_OUT
    gaps = (
        f"greatest(low[{axis}] - other_high[{axis}], other_low[{axis}] - high[{axis}], 0)"
        for axis in range(axes)
    )
    within_epsilon = f"{' + '.join(f'pow({gap}, 2)' for gap in gaps)} <= {epsilon**2}D"

    pairs = boxes.filter("run = 0").selectExpr("length", "run AS one", "run AS other")
    while width := width // _FAN_OUT:
        intervals = boxes.groupBy("length", F.expr(f"run div {width} AS one")).agg(
            *_bounding_box("low", "high", axes)
        )
        for side in ("one", "other"):
            first_child = F.col(side) * _FAN_OUT
            pairs = pairs.withColumn(
                side, F.explode(F.sequence(first_child, first_child + _FAN_OUT - 1))
            )
        pair_boxes = pairs.filter("one <= other").join(intervals, ["length", "one"])
        pair_boxes = pair_boxes.join(
            intervals.toDF("length", "other", "other_low", "other_high"),
            ["length", "other"],
        )
        pairs = pair_boxes.filter(within_epsilon).select("length", "one", "other")
    return pairs


def _bounding_box(low_col: str, high_col: str, axes: int) -> list:
    return [
        F.array(*(F.expr(f"min({low_col}[{axis}])") for axis in range(axes))).alias(
            "low"
        ),
        F.array(*(F.expr(f"max({high_col}[{axis}])") for axis in range(axes))).alias(
            "high"
        ),
    ]


def _principal_axes(unique_vectors: DataFrame, axes: int) -> np.ndarray:
    """Fit orthonormal PCA columns on all vectors, resized to the most common length. Collects one moment matrix."""
    length = unique_vectors.selectExpr("mode(size(content))").first()[0]
    if length is None:
        return np.eye(1)
    partial_sums = unique_vectors.select("content").mapInArrow(
        partial(_compute_moments, length), "cell long, total double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.expr("sum(total) AS total"))
        .toArrow()
        .sort_by("cell")
    )
    moments = totals["total"].to_numpy().reshape(length + 1, -1)
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :axes].copy()


def _compute_moments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the count, sums and summed outer products of a partition's unit vectors as one flattened matrix."""
    moments = np.zeros((length + 1, length + 1))
    for batch in batches:
        augmented = np.insert(_unit_matrix(batch["content"], length), 0, 1, axis=1)
        moments += augmented.T @ augmented
    if moments[0, 0]:
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "total": moments.ravel()}
        )


def _project(
    basis: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = _unit_matrix(batch["content"], len(basis)) @ basis
        yield batch.append_column(
            "point",
            arrays.as_lists(
                points.ravel(), np.arange(len(points) + 1) * basis.shape[1]
            ),
        )


def _unit_matrix(vectors: pa.ListArray, length: int) -> np.ndarray:
    """L2-normalize vectors, then truncate or zero-pad them to `length`. Resizing never increases pairwise distances."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), length))
    for size in np.unique(sizes):
        values = vectors.filter(sizes == size).flatten().to_numpy()
        matrix[sizes == size, :size] = _l2_normalize(values.reshape(-1, size))[
            :, :length
        ]
    return matrix


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow or underflow when squaring very large or very small elements.
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _join_runs(pair: pa.Table, min_cosine: float, epsilon: float) -> pa.Table:
    """Find similar vectors between two runs, or within a single run, and return their link tally."""
    ids, copies, vectors, points = (
        pair[name].combine_chunks().flatten().to_numpy()
        for name in ("ids", "copies", "vectors", "points")
    )
    vectors, points = _l2_normalize(vectors.reshape(len(ids), -1)), points.reshape(
        len(ids), -1
    )
    tally = LinkTally(ids, copies)

    def join_intervals(left: slice, right: slice) -> None:
        gaps = np.maximum(
            points[left].min(0) - points[right].max(0),
            points[right].min(0) - points[left].max(0),
        )
        if np.linalg.norm(gaps.clip(0)) > epsilon:
            return
        if max(left.stop - left.start, right.stop - right.start) <= _LEAF_VECTORS:
            matches = np.flatnonzero(vectors[left] @ vectors[right].T >= min_cosine)
            rows, columns = np.divmod(matches, right.stop - right.start)
            rows = rows + left.start
            columns = columns + right.start
            tally.add(rows[rows < columns], columns[rows < columns])
            return
        for left_child in _split_interval(left):
            for right_child in _split_interval(right):
                if left_child.start <= right_child.start:
                    join_intervals(left_child, right_child)

    left_size = len(pair["ids"][0])
    right_size = len(pair["ids"][-1])
    join_intervals(slice(0, left_size), slice(len(ids) - right_size, len(ids)))
    return pa.table(tally_batch(tally.rows()))


def _split_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_VECTORS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]
