"""Test the shingle Jaccard join and its two pruning strategies against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopperlens.llm import queries
from shopperlens.llm.jaccard_join import probe_posting_lists, find_similar_documents
from shopperlens.llm.set_families import (
    build_family,
    pairwise_intersection_sizes,
    unpack_family,
)
from tests.llm.graphs import find_connected_components
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import collect_sorted_rows

SETS = st.lists(st.sets(st.integers(-9, 9), min_size=1), min_size=1, max_size=5)


def brute_force_jaccard_clusters(
    texts: dict, width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        shingles[doc_id] = {
            b" ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if left
        and 100 * min(len(left), len(right))
        >= threshold_pct * max(len(left), len(right))
        and (100 + threshold_pct) * len(left & right)
        >= threshold_pct * (len(left) + len(right))
    ]
    return sorted(
        (node, len(shingles[node]), root, degree)
        for node, (degree, root) in find_connected_components(shingles, edges).items()
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 50)])
def test_split_families_and_posting_lists_match_brute_force(cluster, width, percent):
    base = generate_text(1, 90)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 30_000)
    texts = [base] * 40 + [
        apply_random_edits(base, seed, 1 + seed % 4) for seed in range(70)
    ]
    texts += [f"{generate_text(100 + i, i % 25)} {passage}" for i in range(50)]
    texts += [
        " ".join(generate_text(4, 200).split()[start : start + 60])
        for start in range(0, 140, 7)
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 5, 200),
        base.upper(),
        "a b c d e f g",
        "a b c d e f g h",
        "É",
        "é",
    ]
    texts_by_id = {
        (i * 37) % 1009 - 500: text
        for i, text in enumerate(texts + 2 * EDGE_CASE_TEXTS)
    }
    documents_df = create_documents_df(
        cluster, [*texts_by_id.items(), *list(texts_by_id.items())[:3], (None, base)]
    )
    result_df = find_similar_documents(
        documents_df, width, percent, family_size=8, list_size=4
    )
    assert collect_sorted_rows(result_df) == brute_force_jaccard_clusters(
        texts_by_id, width, percent
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "alone")]])
def test_handles_input_without_similar_pairs(spark, rows):
    assert collect_sorted_rows(
        find_similar_documents(create_documents_df(spark, rows))
    ) == brute_force_jaccard_clusters(dict(rows))


def test_near_duplicate_documents_query_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    assert collect_sorted_rows(
        queries.near_duplicate_documents(spark, sample_dir)
    ) == brute_force_jaccard_clusters(texts)


@settings(deadline=None)
@given(SETS, SETS)
def test_pivot_based_intersection_sizes_are_exact(left_sets, right_sets):
    def make_family(sets):
        indices = np.arange(len(sets))
        return unpack_family(
            build_family(
                indices,
                indices,
                indices,
                [np.array(list(elements)) for elements in sets],
            ).packed()
        )

    assert pairwise_intersection_sizes(
        make_family(left_sets), make_family(right_sets)
    ).tolist() == [[len(left & right) for right in right_sets] for left in left_sets]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(1, 6), st.integers(-8, 0)), min_size=1
    )
)
def test_posting_list_probe_returns_exactly_the_pairs_within_size_bounds(postings):
    list_ids, sizes, max_sizes = (np.array(sorted(postings)) * [1, 1, -1]).T
    actual = [
        pair
        for batch in probe_posting_lists(list_ids, sizes, max_sizes)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        (i, j)
        for i, j in combinations(range(len(postings)), 2)
        if list_ids[i] == list_ids[j]
        and sizes[j] <= max_sizes[i]
        and sizes[i] <= max_sizes[j]
    ]
