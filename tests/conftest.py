"""Shared Spark session and table fixtures, and hooks for running small tests concurrently."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from rackledger.operators.skew import SKEW_THRESHOLD_CONF
from rackledger.session import build_session
from rackledger.sources.storage import get_shared_dir
from tests.messy import MessyDataGenerator
from tests.support import get_data_dir, settings, write_source_tables

FOLDER_FIXTURES = ("sample_folder", "messy_folder", "empty_folder")
# Treat any group with more than a few rows as skewed (too large for one task).
LOW_SKEW_THRESHOLD_SETTINGS = {SKEW_THRESHOLD_CONF: "4"}
_MAX_CONCURRENT_TESTS = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny plans, for which the JVM's optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with daylight saving exposes jobs whose timestamps depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    get_shared_dir(session)
    return session


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("messy"), **MessyDataGenerator(7).tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_folder():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def folders(request):
    return {name: request.getfixturevalue(name) for name in FOLDER_FIXTURES}


@pytest.fixture
def hot_groups_split(spark):
    with settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        yield


@pytest.fixture(
    params=[{}, LOW_SKEW_THRESHOLD_SETTINGS], ids=["whole groups", "split groups"]
)
def either_grouping(spark, request):
    """Run a test with the default skew threshold, then with a low one that splits larger groups."""
    with settings(spark, request.param):
        yield


@pytest.fixture(scope="session")
def started_tests(request, spark, folders):
    """Start all `side_by_side` tests concurrently in separate sessions, since one small job leaves most cores idle."""

    def run_test(test):
        test_args = {
            **folders,
            **_get_test_params(test),
            "folders": folders,
            "spark": spark.newSession(),
        }
        with settings(test_args["spark"], test_args.get("either_grouping", {})):
            test.function(
                *[
                    test_args[name]
                    for name in inspect.signature(test.function).parameters
                ]
            )

    pool = ThreadPoolExecutor(_MAX_CONCURRENT_TESTS)
    yield {
        test: pool.submit(run_test, test)
        for test in request.session.items
        if _can_run_concurrently(test)
    }
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items):
    """Schedule the concurrent tests first, because the others may monkeypatch the library."""
    items.sort(key=_can_run_concurrently, reverse=True)
    for test in filter(_can_run_concurrently, items):
        test.fixturenames.append("started_tests")


def pytest_pyfunc_call(pyfuncitem):
    if _can_run_concurrently(pyfuncitem):
        pyfuncitem.funcargs["started_tests"][pyfuncitem].result()
        return True
    return None


def _can_run_concurrently(test):
    """Return whether a test is marked `side_by_side` and needs only a session, the shared tables and its parameters."""
    fixtures = set(inspect.signature(test.function).parameters) - {
        *FOLDER_FIXTURES,
        "folders",
        *_get_test_params(test),
    }
    return fixtures == {"spark"} and test.get_closest_marker("side_by_side") is not None


def _get_test_params(test):
    return test.callspec.params if hasattr(test, "callspec") else {}
