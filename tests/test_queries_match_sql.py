"""Tests comparing each exact query with its independent reference SQL on typical, edge-case and empty datasets."""

import importlib
import importlib.util
import re
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from shopperlens.plans.catalogue import all_queries
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_table,
    get_physical_plan,
    run_sql,
)


def statement_of(query) -> str | None:
    sql_module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(sql_module_name):
        return getattr(
            importlib.import_module(sql_module_name), query.__name__.upper(), None
        )
    return None


def validate_plan(df: DataFrame) -> DataFrame:
    """Assert that a final or intermediate plan has no cross join, nested loop join or row-at-a-time Python UDF."""
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )
    return df


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons in a thread pool, since one query on small tables leaves most cores idle."""
    no_broadcast_session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        no_broadcast_session.conf.set(key, value)
    inputs = {
        "typical": (spark, sample_dir),
        "awkward": (no_broadcast_session, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def assert_matches_sql(query, tables: str) -> None:
        session, data_dir = inputs[tables]
        assert_same_table(
            validate_plan(query(session, data_dir)),
            run_sql(data_dir, statement_of(query)),
        )

    pool = ThreadPoolExecutor(4)
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    original_checkpoint = DataFrame.checkpoint
    with mock.patch.object(
        DataFrame, "checkpoint", lambda df: original_checkpoint(validate_plan(df))
    ):
        yield {
            item.name: pool.submit(assert_matches_sql, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
@pytest.mark.parametrize("query", list(filter(statement_of, all_queries().values())))
def test_query_matches_reference_sql(comparisons, request, query, tables):
    comparisons[request.node.name].result()
