"""Test the grid order similarity join against a brute-force all-pairs comparison."""

import math

import numpy as np

from shopperlens.llm import queries
from shopperlens.llm.embedding_dedup import (
    find_candidate_run_pairs,
    build_grid_runs,
    find_near_duplicate_vectors,
)
from shopperlens.operators.frames import create_local_dataframe
from tests.llm.graphs import find_connected_components
from tests.llm.texts import repartition_with_extra_columns, read_sample_rows
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(
    ids: list[int], vectors: np.ndarray, min_cosine: float
) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = [
        (ids[i], ids[j])
        for i, j in np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1))
    ]
    return sorted(
        (node, degree, root, node == root)
        for node, (degree, root) in find_connected_components(ids, edges).items()
    )


def test_many_small_runs_match_brute_force(cluster):
    rng = np.random.default_rng(0)
    vectors = np.concatenate(
        [
            rng.normal(size=(300, 3)),
            1 + rng.normal(size=(60, 3)) / 50,
            np.ones((150, 3)),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    df = create_local_dataframe(cluster, zip(ids, vectors.tolist()), SCHEMA)
    assert collect_sorted_rows(
        find_near_duplicate_vectors(df, 0.99, run_size=20)
    ) == brute_force_dedup(ids, vectors, 0.99)


def test_recursive_join_within_large_runs_matches_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(4000, 6)) * [8, 5, 1, 1, 1, 1]
    df = create_local_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = find_near_duplicate_vectors(df, 0.995, axes=3, run_size=2500)
    assert collect_sorted_rows(result_df) == brute_force_dedup(
        list(range(4000)), vectors, 0.995
    )


def test_distant_run_pairs_are_pruned(spark):
    circle_points = [
        ([math.cos(step / 64), math.sin(step / 64), 0.01], step, 1)
        for step in range(400)
    ]
    runs_df = build_grid_runs(
        create_local_dataframe(
            spark, circle_points, "content array<double>, id long, copies long"
        ),
        0.1,
        2,
        10,
    )
    assert 40 <= find_candidate_run_pairs(runs_df, 0.1).count() < 0.3 * (40 * 41 / 2)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 0.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e298]),
        (3, [1e-300, -0.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [
        (5, [1.0, 0.0, 0.0]),
        (6, [2.0, 0.0, 0.1]),
        (None, [1.0, 0.0]),
        *enumerate(2 * invalid_vectors, 10),
    ]
    expected_valid = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
    ]
    result_df = find_near_duplicate_vectors(
        repartition_with_extra_columns(create_local_dataframe(spark, rows, SCHEMA))
    )
    assert collect_sorted_rows(result_df) == expected_valid + [
        (node, 0, node, True) for node in range(10, 24)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(create_local_dataframe(spark, [], SCHEMA)).count()
        == 0
    )


def test_embedding_duplicates_query_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings")
    expected = brute_force_dedup(
        [row["vec_id"] for row in rows],
        np.array([row["embedding"] for row in rows]),
        0.95,
    )
    assert (
        collect_sorted_rows(queries.embedding_duplicates(spark, sample_dir)) == expected
    )
