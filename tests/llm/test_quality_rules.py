"""Tests for text metrics against reference SQL, and for host filtering on synthetic hosts."""

import duckdb
import numpy as np
import pytest

from shopperlens.llm import queries, queries_sql
from shopperlens.llm.quality_rules import MEASURES, fit_prior, evaluate_documents
from shopperlens.operators.frames import create_local_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    repartition_with_extra_columns,
    generate_text,
)
from tests.support import assert_same_table, collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"


def compute_text_metrics_in_sql(documents_df):
    with duckdb.connect() as connection:
        connection.register(
            "documents", documents_df.select("doc_id", "text").toArrow()
        )
        return connection.sql(queries_sql.TEXT_MEASURES).to_arrow_table()


def test_document_quality_query_matches_sql(spark, sample_dir):
    metrics_df = queries.document_quality(spark, sample_dir).drop("kept", "host_rate")
    assert_same_table(
        metrics_df,
        compute_text_metrics_in_sql(queries.read_table(spark, sample_dir, "documents")),
    )


def test_edge_case_text_metrics_match_sql(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "a b c d e",
        "A b c d e x a b c d e",
        "x\n \n \nx\nx \nx\r\nx",
    ]
    texts.append(f"{generate_text(1, 400_000)} {generate_text(1, 50)}")
    documents_df = repartition_with_extra_columns(
        create_local_dataframe(
            spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)], SCHEMA
        )
    )
    expected = compute_text_metrics_in_sql(documents_df).drop_columns("base_failed")
    assert_same_table(
        evaluate_documents(documents_df).select("doc_id", *MEASURES), expected
    )


def test_host_filter_drops_low_quality_host_but_keeps_small_sample_host(cluster):
    host_counts = {f"fine{i}": (27 + i % 4, 3 - i % 4) for i in range(30)}
    host_counts |= {"farm": (10, 40), "unlucky": (1, 2), None: (1, 9)}
    clean_text = generate_text(1, 30)
    rows = [
        (text, host)
        for host, (num_passing, num_failing) in host_counts.items()
        for text in [clean_text] * num_passing + ["junk"] * num_failing
    ]
    evaluated_df = evaluate_documents(
        create_local_dataframe(
            cluster, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA
        )
    )
    kept_counts = dict(
        collect_sorted_rows(evaluated_df.filter("kept").groupBy("host").count())
    )
    assert kept_counts == {
        host: num_passing
        for host, (num_passing, _) in host_counts.items()
        if host != "farm"
    }


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    document_counts = rng.integers(1, 60, 20_000)
    failure_counts = rng.binomial(document_counts, rng.beta(2, 8, len(document_counts)))
    hosts_df = create_local_dataframe(
        spark,
        zip(document_counts.tolist(), failure_counts.tolist()),
        "documents long, failures long",
    )
    assert fit_prior(hosts_df) == pytest.approx((0.2, 10), rel=0.08)


def test_reports_failed_rules_and_preserves_duplicate_rows(spark):
    rows = [(1, "a* " * 12, "x"), (1, "a* " * 12, "x"), (None, None, "x")]
    assert collect_sorted_rows(
        evaluate_documents(create_local_dataframe(spark, rows, SCHEMA)),
        "doc_id",
        "failed_rules",
        "kept",
    ) == [
        (None, ["too_short"], False),
        *[(1, ["repetitive", "symbol_heavy"], False)] * 2,
    ]
    assert evaluate_documents(create_local_dataframe(spark, [], SCHEMA)).count() == 0


def test_menus_fail_the_symbol_rule_and_count_against_their_host(spark):
    # The menus and the other pages are synthetic test data.
    rows = [
        (doc_id, generate_text(doc_id, 20).replace(" ", " | "), "menus")
        for doc_id in range(30)
    ]
    rows += [
        (30, generate_text(30, 20), "menus"),
        (31, f"{generate_text(31, 20)}##", None),
        (32, f"{generate_text(32, 20)}###", None),
    ]
    rows += [
        (doc_id, generate_text(doc_id, 20), f"fine{doc_id % 5}")
        for doc_id in range(100, 200)
    ]
    evaluated_df = evaluate_documents(create_local_dataframe(spark, rows, SCHEMA))
    assert collect_sorted_rows(
        evaluated_df.filter("NOT kept"), "doc_id", "failed_rules", "host_passed"
    ) == [
        *((doc_id, ["symbol_heavy"], False) for doc_id in range(30)),
        (30, [], False),
        (32, ["symbol_heavy"], True),
    ]


def test_symbol_rule_rejects_only_documents_labelled_low_quality(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    labelled_df = queries.document_quality(spark, sample_dir).join(labels_df, "doc_id")
    assert set(
        collect_sorted_rows(
            labelled_df.filter("n_symbols > 0.1 * n_words"), "quality", "kept"
        )
    ) == {(0, False)}
