from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyfit.session import get_session, overridden
from tests import made_up
from tests.support import LARGE_TABLE_SETTINGS, InputTables

STANDARD_DATASETS = ["sample", "awkward", "awkward+large_plans"]
DEGENERATE_DATASETS = ["single_row", "empty"]
# Optional extra directory of input tables to run the comparison tests on.
EXTRA_DATASETS = ["extra"] if "EXTRA_TABLES_DIR" in os.environ else []


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # An active session keeps the checkpoint directory it was started with.
    if active_session := SparkSession.getActiveSession():
        return active_session
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Jobs on tiny tables finish too quickly to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_plans(spark):
    with overridden(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small_plans", "large_plans"])
def either_plan(request):
    if request.param == "large_plans":
        request.getfixturevalue("large_plans")


def _load_sample_tables(scale_factor: str) -> InputTables:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return InputTables(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample():
    return _load_sample_tables("sf0.001")


@pytest.fixture(scope="session")
def larger_sample():
    """Return a sample with enough sales to test model accuracy."""
    return _load_sample_tables("sf0.01")


@pytest.fixture(scope="session")
def extra():
    return InputTables(os.environ["EXTRA_TABLES_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return InputTables(
        made_up.write_tables(
            tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
        )
    )


@pytest.fixture(scope="session")
def single_row(tmp_path_factory):
    return InputTables(
        made_up.write_tables(
            tmp_path_factory.mktemp("one"), made_up.generate_single_row_tables()
        )
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return InputTables(made_up.write_tables(tmp_path_factory.mktemp("empty"), {}))


def _resolve_tables_fixture(request) -> InputTables:
    return [request.getfixturevalue(name) for name in request.param.split("+")][0]


@pytest.fixture(params=STANDARD_DATASETS + EXTRA_DATASETS)
def tables(request):
    """Provide each dataset that has enough rows to fit a model."""
    return _resolve_tables_fixture(request)


@pytest.fixture(params=DEGENERATE_DATASETS)
def degenerate_tables(request):
    return _resolve_tables_fixture(request)


@pytest.fixture(params=STANDARD_DATASETS + DEGENERATE_DATASETS + EXTRA_DATASETS)
def any_tables(request):
    return _resolve_tables_fixture(request)
