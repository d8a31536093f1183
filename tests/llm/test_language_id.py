"""Test language identification on held-out documents and mixed-language texts."""

import random
import zlib

import pytest

from shopperlens.llm import queries
from shopperlens.llm.language_id import fit_language_model, identify_languages
from shopperlens.operators.frames import create_local_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    repartition_with_extra_columns,
    create_documents_df,
    read_sample_rows,
)
from tests.support import collect_sorted_rows

# Two synthetic languages. The word "ok" appears in both.
SYLLABLES = {
    "soft": ["la", "mi", "no", "su", "ré"],
    "hard": ["krt", "zg", "pf", "tsch", "ux"],
}
LABELLED_SCHEMA = "text string, lang string"


def generate_language_text(language: str, seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join("ok" if i % 5 == 2 else word for i, word in enumerate(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(language, seed, 40), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    rows += [(None, "soft"), ("123", "digits"), ("unlabelled", None)]
    return fit_language_model(
        repartition_with_extra_columns(
            create_local_dataframe(spark, rows, LABELLED_SCHEMA)
        )
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)}
    predictions = queries.document_languages(spark, sample_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )


def test_detects_code_switching_and_labels_shared_words_by_context(spark, model):
    text = f"{generate_language_text('soft', 100, 20)} 42 {generate_language_text('hard', 101, 10)} {generate_language_text('soft', 102, 10)}"
    (row,) = identify_languages(
        create_documents_df(spark, [(1, text)]), model
    ).collect()
    assert list(map(tuple, row.spans)) == [
        ("soft", 0, 19),
        ("hard", 21, 30),
        ("soft", 31, 40),
    ]
    assert (row.lang_pred, row.score) == ("soft", pytest.approx(0.75, abs=0.02))


def test_handles_edge_case_rows_and_long_mixed_language_text(spark, model):
    long_text = f"{generate_language_text('soft', 1, 20_000)} {generate_language_text('hard', 2, 40_000)}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, "lami"),
        (21, "lami"),
        (None, "krtzg"),
    ]
    predictions = collect_sorted_rows(
        identify_languages(create_documents_df(spark, rows), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert model.languages == ["hard", "soft"] and len(predictions) == len(rows)
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (0, 1, 2, 3, 6)
    ]
    assert [
        language for doc_id, language, _ in predictions if doc_id in (None, 20, 21)
    ] == ["hard", "hard", "soft", "soft"]
    assert identify_languages(create_documents_df(spark, []), model).count() == 0


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_language_model(create_local_dataframe(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, [(1, "some words")]), empty_model)
    ) == [(1, "und", 0, [])]
