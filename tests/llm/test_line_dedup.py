"""Test fuzzy line deduplication against hand-computed cases and a brute-force all-pairs comparison."""

import random
import re
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopperlens.llm import edit_similarity, frames
from shopperlens.llm.edit_similarity import is_edit_similar
from shopperlens.llm.gram_tables import (
    is_first_shared_bucket,
    assign_lsh_buckets,
    sample_ngrams,
    bucket_ngram_width,
)
from shopperlens.llm.line_dedup import remove_repeated_lines
from shopperlens.llm.simhash import (
    SimHash,
    compute_fingerprints,
    has_word,
    normalised_text,
    normalised_words,
)
from shopperlens.operators.frames import create_local_dataframe
from shopperlens.sources.folders import glob_paths, get_shared_folder
from tests.llm.graphs import find_connected_components
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import (
    configured,
    get_estimated_bytes,
    get_physical_plan,
    collect_sorted_rows,
)


def edit_distance(left: str, right: str) -> int:
    offsets = np.arange(len(right) + 1)
    right_chars = np.array(list(right))
    row = offsets
    for i, char in enumerate(left, 1):
        row = np.concatenate(
            [[i], np.minimum(row[1:] + 1, row[:-1] + (right_chars != char))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def similar(left: str, right: str) -> bool:
    return 100 * edit_distance(left, right) <= 20 * max(len(left), len(right))


def buckets(line: str) -> set[tuple[int, int]]:
    """Return the expected (shift, bits) buckets for a SimHash fingerprint with two 3-bit blocks."""
    hashes = [xxh64_intdigest(word.encode(), 42) for word in set(line.split())]
    blocks = set()
    for shift in (0, 32):
        features = [
            word_hash.to_bytes(8, "little")
            for word_hash in hashes
            if word_hash & 32 == shift
        ]
        feature_hashes = [
            xxh64_intdigest(bytes(4), xxh64_intdigest(feature, 42)) >> shift
            for feature in features
        ]
        bits = sum(
            (2 * sum(h >> bit & 1 for h in feature_hashes) > len(feature_hashes)) << bit
            for bit in range(3)
        )
        blocks |= {(shift, bits)} if bits and len(features) >= 4 else set()
    return blocks


def get_actual_and_expected_removals(
    spark, lines: list[str]
) -> tuple[set[int], set[int]]:
    """Return the line indices removed with default settings and those an all-pairs comparison would remove."""
    indices = range(len(lines))
    lengths = [len(line) for line in lines]
    pairs = [
        (i, j)
        for i, j in combinations(indices, 2)
        if 5 * min(lengths[i], lengths[j]) >= 4 * max(lengths[i], lengths[j])
    ]
    components = find_connected_components(
        indices, [(i, j) for i, j in pairs if similar(lines[i], lines[j])]
    )
    result_df = remove_repeated_lines(
        create_documents_df(spark, list(enumerate(lines)))
    )
    removed = {
        index
        for (index,) in collect_sorted_rows(
            result_df.where("lines_removed > 0"), "doc_id"
        )
    }
    return removed, {index for index, (_, root) in components.items() if index != root}


def test_handles_edge_case_rows_and_line_variants(spark):
    long_line = generate_text(1, 20_000)
    rows = [
        (5, "Accept all cookies!\n\nOwn words here.\n---\naccept  ALL cookies\r"),
        (2, "First line.\nAccept all cookies."),
        (7, "accept,\tall;\u00a0cookies"),
        (8, None),
        (9, ""),
        (10, "\n---\n"),
        (11, "Sent twice."),
        (11, "Sent twice."),
        (None, "No id."),
        (12, long_line),
        (13, f"Before.\n{apply_random_edits(long_line, 2, 5)}\nAfter."),
    ]
    result_df = remove_repeated_lines(create_documents_df(spark, rows), count_as="cut")
    assert collect_sorted_rows(result_df, "doc_id", "text", "cut") == [
        (2, "First line.\nAccept all cookies.", 0),
        (5, "\nOwn words here.\n---", 2),
        (7, "", 1),
        (8, None, 0),
        (9, "", 0),
        (10, "\n---\n", 0),
        (11, "Sent twice.", 0),
        (12, long_line, 0),
        (13, "Before.\nAfter.", 1),
    ]
    assert set(collect_sorted_rows(result_df, *CONFLICTING_COLUMN_NAMES)) == {
        ("extra",) * len(CONFLICTING_COLUMN_NAMES)
    }
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).count() == 0


def test_transitive_dedup_cleans_up_intermediate_tables_and_bounds_size_estimate(spark):
    # Synthetic lines: each is similar only to its neighbours.
    chain = [generate_text(1, 40)[6 * step : 6 * step + 80] for step in range(6)]
    pattern = f"{get_shared_folder(spark)}/*"
    paths_before = set(glob_paths(spark, pattern))
    result_df = remove_repeated_lines(
        create_documents_df(spark, list(enumerate(chain)))
    )
    # Only the duplicate groups from both passes and the line numbers to remove should remain on disk.
    assert len(set(glob_paths(spark, pattern)) - paths_before) <= 3
    assert get_estimated_bytes(result_df) < 2**40
    assert collect_sorted_rows(result_df.where("lines_removed = 0"), "doc_id") == [(0,)]


def test_duplicate_groups_match_brute_force(cluster):
    rng, lines = random.Random(3), []
    for seed in range(8):
        line = generate_text(seed, 14)
        for step in range(7):
            line = apply_random_edits(line, 100 * seed + step, rng.randint(1, 3))
            lines += [line, " ".join(sorted(line.split()))]
    rng.shuffle(lines)
    # Narrow blocks make unrelated lines collide in a bucket, often ahead of the true matches.
    edges = [
        (i, j)
        for i, j in combinations(range(len(lines)), 2)
        if similar(lines[i], lines[j])
    ]
    retained_indices = [
        index
        for index, (_, root) in find_connected_components(
            range(len(lines)), edges
        ).items()
        if index == root
    ]
    rows = [
        (start, "\n".join(lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ]
    result_df = remove_repeated_lines(
        create_documents_df(cluster, rows),
        simhash=SimHash(blocks=2, block_bits=3),
        tile_lines=4,
    )
    assert 20 < len(retained_indices) < len(lines) - 20
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (
            start,
            "\n".join(
                lines[index] for index in retained_indices if start <= index < start + 4
            ),
        )
        for start, _ in rows
    ]


def test_normalised_text_equals_joined_normalised_words(spark):
    lines = [line for line in EDGE_CASE_TEXTS if line is not None] + [
        " A - b,   c\t\u00a0d . ",
        "... a",
    ]
    df = create_local_dataframe(spark, [(line,) for line in lines], "line string")
    normalised_rows = df.select(
        normalised_text(F.col("line")), normalised_words(F.col("line"))
    ).collect()
    assert [text for text, _ in normalised_rows] == [
        " ".join(words) for _, words in normalised_rows
    ]
    assert "a b c d" in [text for text, _ in normalised_rows]


def test_fast_paths_match_full_normalisation(spark):
    lines = [
        line
        for text in EDGE_CASE_TEXTS
        if text is not None
        for line in text.split("\n")
    ] + ["¿…\u00a0-\t", "- + -"]
    df = create_local_dataframe(
        spark, list(enumerate(lines)), "doc_id long, text string"
    )
    assert df.where(
        has_word(F.col("text")) != (F.size(normalised_words(F.col("text"))) > 0)
    ).isEmpty()
    normalised_df = df.withColumn("text", normalised_text(F.col("text")))
    actual_df = compute_fingerprints(normalised_df, SimHash(), normalised=True)
    expected_df = compute_fingerprints(df, SimHash())
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_intermediate_file_count_depends_on_line_count_not_shuffle_partitions(
    cluster, monkeypatch
):
    # Synthetic lines: each appears unchanged, in uppercase and with a word appended.
    originals = [generate_text(seed, 30) for seed in range(300)]
    lines = [
        *originals,
        *map(str.upper, originals),
        *(f"{line} too" for line in originals),
    ]
    parallelism = cluster.sparkContext.defaultParallelism
    file_counts = []
    original_write = frames.written

    def write_and_count_files(df, path):
        written_df = original_write(df, path)
        file_counts.append(len(written_df.inputFiles()))
        return written_df

    monkeypatch.setattr(frames, "written", write_and_count_files)
    with configured(cluster, {"spark.sql.shuffle.partitions": str(3 * parallelism)}):
        result_df = remove_repeated_lines(
            create_documents_df(cluster, list(enumerate(lines)))
        )
    assert collect_sorted_rows(
        result_df.where("lines_removed = 0"), "doc_id", "text"
    ) == list(enumerate(originals))
    # Skip the first table, since the line count is computed from it.
    assert max(file_counts[1:]) <= 2 * parallelism


def test_simhash_blocks_are_bitwise_majority_of_feature_hashes(spark):
    rows = [(doc_id, generate_text(doc_id, 14)) for doc_id in range(112)]
    simhash = SimHash(blocks=2, block_bits=3)
    buckets_df = compute_fingerprints(create_documents_df(spark, rows), simhash).select(
        "line.doc_id", F.explode(simhash.buckets())
    )
    expected = [
        (doc_id, shift // 32 << 56 | bits)
        for doc_id, line in rows
        for shift, bits in buckets(line)
    ]
    assert collect_sorted_rows(buckets_df.dropna()) == sorted(expected)


def test_distance_bounds_agree_with_exact_edit_similarity(spark):
    pairs = [
        (
            generate_text(seed, 30),
            apply_random_edits(generate_text(seed, 30), seed, seed % 12),
        )
        for seed in range(120)
    ]
    pairs += [
        ("abcde", "abcdx"),
        ("abcd", "abcx"),
        ("é è ê ë ü", "é è ê e ü"),
        ("a a a a a a", "a a a a a"),
    ]
    df = create_local_dataframe(spark, pairs, "one string, other string")
    result_df = df.select(
        "one",
        "other",
        is_edit_similar(F.col("one"), F.col("other"), 80).alias("similar"),
    )
    assert collect_sorted_rows(result_df) == sorted(
        (left, right, similar(left, right)) for left, right in pairs
    )


def test_typos_and_shared_passages_are_classified_without_full_edit_distance(
    spark, monkeypatch
):
    # The lines and their typos are synthetic.
    def add_typos(line: str) -> str:
        return "".join(
            char if i % 64 > 40 or i % 5 else "0" for i, char in enumerate(line)
        )

    def make_line_with_shared_passage(seed: int) -> str:
        return f"{generate_text(seed, 30)} {generate_text(0, 50)} {generate_text(seed + 100, 30)}"

    pairs = [
        (generate_text(seed, 200), add_typos(generate_text(seed, 200)), True)
        for seed in range(20)
    ]
    pairs += [
        (
            make_line_with_shared_passage(seed),
            make_line_with_shared_passage(seed + 1),
            False,
        )
        for seed in range(1, 21)
    ]
    assert all(similar(left, right) == expected for left, right, expected in pairs)
    monkeypatch.setattr(
        edit_similarity, "within_distance", lambda *_: F.lit(None).cast("boolean")
    )
    df = create_local_dataframe(spark, pairs, "one string, other string, due boolean")
    result_df = df.select(
        "one",
        "other",
        is_edit_similar(F.col("one"), F.col("other"), 80).alias("similar"),
    )
    assert collect_sorted_rows(result_df) == sorted(pairs)


def test_large_passage_shift_is_rejected_without_full_edit_distance(spark, monkeypatch):
    # Synthetic pairs: the shared passage is a prefix of one line and a suffix of the other.
    passage = generate_text(0, 100)
    pairs = [
        (
            passage + generate_text(seed, 30)[:110],
            generate_text(seed + 100, 30)[:110] + passage,
        )
        for seed in range(1, 21)
    ]
    assert not any(similar(left, right) for left, right in pairs)
    monkeypatch.setattr(
        edit_similarity, "within_distance", lambda *_: F.lit(None).cast("boolean")
    )
    df = create_local_dataframe(spark, pairs, "one string, other string")
    assert collect_sorted_rows(
        df.select(is_edit_similar(F.col("one"), F.col("other"), 80))
    ) == [(False,)] * len(pairs)


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_distance_bounds_hold_near_threshold_for_repetitive_and_shifted_text(
    spark, percent
):
    # Synthetic strings with substrings replaced, inserted, deleted or moved.
    rng, pairs = random.Random(percent), []
    for _ in range(600):
        alphabet = rng.choice(["ab", "é中🙂 x", "abcdefghijklmnopqrstuvwxyz "])
        original = edited = (
            "".join(rng.choices(alphabet, k=rng.choice([3, 20, 400]))) * 140
        )[: rng.randint(129, 400)]
        num_edits = rng.randint(1, 4)
        for _ in range(num_edits):
            size = rng.randint(
                0, 2 * len(original) * (100 - percent) // (100 * num_edits) + 1
            )
            start = rng.choice(
                [0, max(len(edited) - size, 0), rng.randint(0, len(edited))]
            )
            head = edited[:start]
            old = edited[start : start + size]
            tail = edited[start + size :]
            new = "".join(rng.choices(rng.choice([alphabet, "0123"]), k=size))
            edited = (
                head
                + rng.choice(
                    [new + tail, new + tail, new + old + tail, tail, tail + old]
                )
                or "0"
            )
        pairs.append(
            (
                original,
                edited,
                100 * edit_distance(original, edited)
                <= (100 - percent) * max(len(original), len(edited)),
            )
        )
    assert 50 < sum(expected for _, _, expected in pairs) < 550
    df = create_local_dataframe(spark, pairs, "one string, other string, due boolean")
    result_df = df.select(
        "one",
        "other",
        is_edit_similar(F.col("one"), F.col("other"), percent).alias("similar"),
    )
    assert collect_sorted_rows(result_df) == sorted(pairs)


@pytest.mark.parametrize("simhash", [SimHash(), SimHash(block_bits=56)])
def test_candidates_include_most_single_word_edits_and_no_unrelated_lines(
    spark, simhash
):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 15)} this\n{generate_text(doc_id, 15)} {doc_id}",
        )
        for doc_id in range(500)
    ]
    buckets_df = (
        compute_fingerprints(create_documents_df(spark, rows), simhash)
        .select("line", F.explode(simhash.buckets()))
        .dropna()
    )
    collisions = collect_sorted_rows(
        buckets_df.groupBy("col")
        .agg(F.collect_list("line.doc_id").alias("keys"))
        .where("size(keys) > 1"),
        "keys",
    )
    assert all(len(set(doc_ids)) == 1 for (doc_ids,) in collisions)
    assert len({doc_ids[0] for (doc_ids,) in collisions}) > 0.7 * len(rows)


def test_default_settings_detect_near_duplicates_down_to_threshold(spark):
    # The lines and their edits are synthetic.
    originals = [generate_text(seed, 12 + seed) for seed in range(60)]
    variants = [
        apply_random_edits(line, seed, (12 + seed) * (1 + seed % 3) // 12)
        for seed, line in enumerate(originals)
    ]
    actual, expected = get_actual_and_expected_removals(spark, originals + variants)
    assert 40 < len(expected) < 60
    assert actual == expected


def test_deduplicates_short_lines_and_lines_without_spaces(spark):
    # The words, URLs and typos are synthetic.
    originals = [generate_text(seed, 1 + seed % 5) for seed in range(100)]
    originals += [generate_text(seed, 20).replace(" ", "") for seed in range(100, 110)]
    originals += ["这是一个没有空格的句子", "spam eggs " * 30 + "spam"]
    variants = [
        f"{line[: len(line) // 2]}0{line[len(line) // 2 + 1 :]}" for line in originals
    ]
    actual, expected = get_actual_and_expected_removals(
        spark,
        [*originals, *variants, "shanre anin ndenon thenat", "shanre be ndenon thenat"],
    )
    assert 100 < len(expected) < len(originals)
    assert actual == expected

    url = f"https://example.org/{generate_text(1, 12).replace(' ', '/')}"
    result_df = remove_repeated_lines(
        create_documents_df(spark, [(1, f"{url}?page=1\n{url}?page=2")])
    )
    assert collect_sorted_rows(result_df, "text") == [(f"{url}?page=1",)]


def test_lines_sharing_a_passage_are_compared_without_materialising_pairs(
    spark, monkeypatch
):
    # Synthetic lines: nearly every pair is a candidate, but only the last five lines are near-duplicates.
    lines = [
        f"{generate_text(0, 20)} {generate_text(seed, 16)}" for seed in range(1, 251)
    ]
    lines += [apply_random_edits(line, seed, 2) for seed, line in enumerate(lines[-5:])]
    row_counts, original_write = [], frames.written

    def write_and_count_rows(df, path):
        written_df = original_write(df, path)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(frames, "written", write_and_count_rows)
    result_df = remove_repeated_lines(
        create_documents_df(spark, list(enumerate(lines)))
    )
    assert collect_sorted_rows(result_df.where("lines_removed > 0"), "doc_id") == [
        (doc_id,) for doc_id in range(250, 255)
    ]
    assert max(row_counts) <= 64 * len(lines)


def test_first_shared_bucket_filter_keeps_each_candidate_pair_once(spark):
    rows = [
        (
            doc_id,
            doc_id,
            apply_random_edits(
                generate_text(doc_id % 2, 14 + 30 * (doc_id % 2)),
                doc_id,
                1 + doc_id % 4,
            ),
        )
        for doc_id in range(24)
    ]
    samples_df = frames.checkpoint_and_release(
        sample_ngrams(
            create_local_dataframe(spark, rows, "doc_id long, id long, text string"), 80
        )
    )
    buckets_df = (
        assign_lsh_buckets(samples_df, 0, 1)
        .withColumn("width", bucket_ngram_width("bucket"))
        .join(samples_df, ["id", "width"])
    )
    pairs_df = buckets_df.join(
        buckets_df.selectExpr("bucket", "id AS other", "sample AS its_sample"), "bucket"
    ).where("id < other")
    collisions = collect_sorted_rows(pairs_df, "id", "other")
    assert len(collisions) > 5 * len(set(collisions)) > 0
    assert collect_sorted_rows(
        pairs_df.where(is_first_shared_bucket("bucket", "sample", "its_sample")),
        "id",
        "other",
    ) == sorted(set(collisions))


def test_ngram_samples_match_reference_minhash_and_codegen_fits_jit_limit(
    spark, capsys
):
    def compute_minhash(text: str, width: int) -> list[int]:
        starts = range(max(len(text) + 3 - width, 1))
        ngram_hashes = [
            xxh64_intdigest(f" {text} "[i : i + width].encode("utf-32-be"), 42) >> 33
            for i in starts
        ]
        multipliers = (
            int.from_bytes(sha256(bytes([seed])).digest()[:4]) | 1 for seed in range(64)
        )
        return [
            (min(h * multiplier % 2**32 for h in ngram_hashes) + 2**15) % 2**16 - 2**15
            for multiplier in multipliers
        ]

    texts = {
        size: f"é中🙂{generate_text(size, 60)}"[:size]
        for size in (*range(1, 20), 48, 49, 128, 129, 300)
    }
    lines_df = create_local_dataframe(
        spark,
        [(doc_id, doc_id, text) for doc_id, text in texts.items()],
        "doc_id long, id long, text string",
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        samples_df = sample_ngrams(lines_df, 80)
        samples_df.explain("codegen")
        actual = collect_sorted_rows(samples_df, "id", "width", "sample")
    # The JVM does not JIT-compile methods larger than 8,000 bytes, so they run interpreted.
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )
    assert {doc_id for doc_id, _, _ in actual} == set(texts)
    assert actual == [
        (doc_id, width, compute_minhash(texts[doc_id], width))
        for doc_id, width, _ in actual
    ]
