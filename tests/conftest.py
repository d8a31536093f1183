"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from shopperlens.session import build_session
from tests import datasets
from tests.support import CLUSTER_LIKE_CONF, configured


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster(spark):
    """Spark session configured so that small inputs exercise the same code paths as large ones."""
    with configured(spark, CLUSTER_LIKE_CONF):
        yield spark


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of generated tables with about 800 households."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with nulls, ties, duplicates, orphan records and extreme values."""
    return datasets.write(
        tmp_path_factory.mktemp("awkward"), datasets.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every input table exists but is empty."""
    return datasets.write(tmp_path_factory.mktemp("empty"), {})
