"""Test connected components, the Hilbert index, forward-backward and batching against their definitions."""

import random
import time
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopperlens.llm import arrays
from shopperlens.llm.components import connected_components
from shopperlens.llm.crf import forward_backward
from shopperlens.llm.frames import checkpoint_and_release, written
from shopperlens.llm.hilbert import hilbert_index
from shopperlens.llm.links import LinkTally
from shopperlens.operators.frames import create_local_dataframe
from tests.llm.graphs import find_connected_components
from tests.llm.texts import split_words
from tests.support import get_estimated_bytes, collect_sorted_rows


def test_connected_components_handles_shuffled_path_star_and_duplicate_edges(spark):
    path = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *pairwise(path),
        *((50, leaf) for leaf in range(20, 80)),
        (1, 2),
        (2, 1),
        (1, 2),
        (7, 7),
        (-5, 9),
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_sorted_rows(
        connected_components(create_local_dataframe(spark, edges, "a long, b long"))
    )
    assert actual == sorted(
        (node, root) for node, (_, root) in components.items() if node != root
    )


def test_connected_components_size_estimate_stays_bounded_across_iterations(spark):
    components_df = connected_components(spark.range(8).selectExpr("id", "id + 1"))
    assert collect_sorted_rows(components_df) == [(node, 0) for node in range(1, 9)]
    assert get_estimated_bytes(components_df) < 2**20


@settings(deadline=None)
@given(
    st.sets(
        st.tuples(st.integers(0, 14), st.integers(0, 14)).filter(
            lambda edge: edge[0] < edge[1]
        )
    )
)
def test_link_tally_computes_degrees_and_component_ids(edges):
    ids = np.arange(15) * 7 % 15
    tally = LinkTally(ids, np.ones(15, np.int64))
    for batch in np.array_split(np.array(list(edges), np.int64).reshape(-1, 2), 3):
        tally.add(*batch.T)
    components = find_connected_components(
        ids.tolist(), [(ids[src], ids[dst]) for src, dst in edges]
    )
    assert sorted(tally.rows().tolist()) == sorted(
        [node, root, degree] for node, (degree, root) in components.items() if degree
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    cells_df = create_local_dataframe(
        spark,
        [[cell] for cell in product(range(2**bits), repeat=dimensions)],
        "cell array<int>",
    )
    curve = collect_sorted_rows(
        cells_df.select(
            hilbert_index(F.col("cell"), dimensions, bits).alias("index"), "cell"
        )
    )
    assert [index for index, _ in curve] == list(range(2 ** (bits * dimensions)))
    assert (np.abs(np.diff([cell for _, cell in curve], axis=0)).sum(axis=1) == 1).all()


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    offsets = arrays.sizes_to_offsets([3, 0, 5, 1, 5, 2])
    scores = rng.normal(size=(offsets[-1], 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        positions = np.arange(start, end)
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual_marginals, actual_transition_counts = forward_backward(
        scores, offsets, transitions
    )
    assert np.allclose(actual_marginals, marginals) and np.allclose(
        actual_transition_counts, transition_counts
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\u00a0aé"), max_size=6), max_size=4),
    st.integers(1, 200),
)
def test_rebatching_preserves_texts_and_tokenisation_matches_reference(
    batches, size_limit
):
    record_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    actual = []
    for chunk in arrays.rebatch_by_text_size(record_batches, size_limit):
        words = arrays.split_words(chunk["text"])
        actual += arrays.as_lists(
            words.distinct.take(words.codes), words.offsets
        ).to_pylist()
    assert actual == [split_words(text) for texts in batches for text in texts]


def test_checkpoint_and_table_write_clean_up_shuffle_files(spark, tmp_path):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    counts_df = spark.range(1000).groupBy("id").count()
    materialised_dfs = checkpoint_and_release(counts_df), written(
        counts_df, f"{tmp_path}/counts"
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert (
        collect_sorted_rows(materialised_dfs[0])
        == collect_sorted_rows(materialised_dfs[1])
        == collect_sorted_rows(counts_df)
    )
