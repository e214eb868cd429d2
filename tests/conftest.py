from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.support import append_parquet_file
from tickloom.session import build_session
from tickloom.sources.schemas import TABLE_SCHEMAS
from tickloom.sources.tables import table_path


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tickloom tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    directory = str(tmp_path_factory.mktemp("empty"))
    for name in TABLE_SCHEMAS:
        append_parquet_file(table_path(directory, name), name, [])
    return directory


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Run the test against both the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override the shared session's config for one test and restore it afterwards."""
    with ExitStack() as cleanup:

        def set_conf(name: str, value: object) -> None:
            original = spark.conf.get(name, None)
            cleanup.callback(
                lambda: (
                    spark.conf.unset(name)
                    if original is None
                    else spark.conf.set(name, original)
                )
            )
            spark.conf.set(name, str(value))

        yield set_conf


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
