"""Tests for URL parsing and rules against SQL and handwritten cases, and for the tree model on held-out URLs."""

import math
import random
import re

import duckdb
import pytest

from shopperlens.llm import queries, queries_sql
from shopperlens.llm.url_filter import (
    fit_url_model,
    classify_urls,
    with_features,
    apply_url_rules,
)
from shopperlens.operators.frames import create_local_dataframe
from tests.llm.texts import repartition_with_extra_columns, generate_text
from tests.support import assert_same_table, get_physical_plan, collect_sorted_rows

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"


def made_up_url(seed: int) -> tuple[str, bool]:
    """Generate a synthetic (url, blocked) pair. Each blocked URL has one signal: digits, query parameters or TLD."""
    rng, (site, section, page) = random.Random(seed), generate_text(seed, 3).split()
    return rng.choice(
        [
            (f"https://{site}.example/{section}/{page}.html", False),
            (f"https://www.{site}.example/{section}?page={rng.randint(1, 9)}", False),
            (
                f"https://{site}{rng.getrandbits(30)}.example/{rng.getrandbits(20)}",
                True,
            ),
            (f"https://{site}.example/{section}?a=b&c=d&e=f", True),
            (f"https://{site}.invalid/{section}/{page}.html", True),
        ]
    )


@pytest.fixture(scope="module")
def lenient(spark):
    return fit_url_model(
        create_local_dataframe(spark, [("http://a.example/", None)], LABELLED)
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, lenient):
    cases = {
        "HTTP://WWW.Example.ORG/en/12?x=/y#z": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?next=http://a.com/de/": ("example.org", "", None, "allow"),
        "ftp://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
        "http://Éxample.com:80/de/": ("Éxample.com:80", "/de/", None, "allow"),
        f"http://a.com/DE/{'x' * 100_000}": (
            "a.com",
            f"/DE/{'x' * 100_000}",
            None,
            "allow",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (len(cases) - 1, None)]
    classified_df = classify_urls(
        repartition_with_extra_columns(create_local_dataframe(spark, rows, PAGES)),
        queries.URL_RULES,
        lenient,
    )
    assert collect_sorted_rows(classified_df.drop("block_chance")) == [
        (page_id, *cases[url]) for page_id, url in rows
    ]
    assert (
        classify_urls(create_local_dataframe(spark, [], PAGES), [], lenient).count()
        == 0
    )


def test_lexical_features(spark, lenient):
    features_df = with_features(
        apply_url_rules(
            create_local_dataframe(spark, [(1, "a://1.1/b/b?c&c")], PAGES), []
        ),
        lenient,
    )
    entropy = -sum(
        count / 15 * math.log2(count / 15) for count in (1, 1, 4, 2, 1, 2, 1, 2, 1)
    )
    assert collect_sorted_rows(
        features_df,
        "url_length",
        "host_depth",
        "path_depth",
        "parameters",
        "digit_ratio",
        "entropy",
    ) == [pytest.approx((15, 2, 2, 2, 2 / 15, entropy))]


def test_tree_model_classifies_held_out_urls(cluster):
    train_df = create_local_dataframe(
        cluster, [*map(made_up_url, range(900)), (None, True)], LABELLED
    )
    holdout_rows = [made_up_url(seed) for seed in range(1000, 1400)]
    pages_df = create_local_dataframe(
        cluster, enumerate(url for url, _ in holdout_rows), PAGES
    )
    classified_df = classify_urls(pages_df, [], fit_url_model(train_df, max_rows=600))
    verdicts = collect_sorted_rows(classified_df, "page_id", "verdict")
    assert sum(
        (verdict == "block") == holdout_rows[page_id][1]
        for page_id, verdict in verdicts
    ) >= 0.98 * len(holdout_rows)
    assert not re.search("Python|Pandas|Arrow|UDF", get_physical_plan(classified_df))


def test_url_verdicts_query_matches_sql_rules(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        assert_same_table(
            rule_verdicts_df,
            connection.sql(queries_sql.URL_RULE_VERDICTS).to_arrow_table(),
        )
