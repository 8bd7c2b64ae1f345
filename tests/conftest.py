"""Shared fixtures for the SparkSession and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from starsift.operators.cleaning import clean_reviews
from starsift.session import build_session
from starsift.sources.tables import read_raw_reviews
from starsift.storage.scratch import materialize
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Zeroing large memory pages would dominate the runtime of small jobs.
        "spark.buffer.pageSize": "1m",
        # Let all test sessions share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("starsift-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    """Data directory with about 1,000 reviews."""
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Data directory with about 10,000 reviews, enough for model training."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Data directory with synthetic edge-case tables."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Data directory in which every table has its schema but no rows."""
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture(scope="session")
def small_clean(spark, small_data) -> DataFrame:
    """Cleaned reviews from the small dataset, materialized once per test session."""
    return materialize(clean_reviews(read_raw_reviews(spark, small_data)))
