import os
import sys
from collections import defaultdict
from functools import cache, partial

import pytest

from tests.sessions import get_sample_data_path, start_session
from tests.side_by_side import run_in_parallel
from tests.small_shop import run_query
from tests.sql_comparisons import TABLES, compare_with_sql


def pytest_configure() -> None:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1"
        )


def _is_sql_comparison(item: pytest.Item) -> bool:
    return item.name.startswith("test_query_matches_sql[")


def pytest_runtestloop(session: pytest.Session) -> bool | None:
    """Run tests in ``TEST_PROCESSES`` processes (default: one per two cores, up to four), slow SQL comparisons first."""
    groups = defaultdict(list)
    for item in sorted(session.items, key=_is_sql_comparison, reverse=True):
        groups[
            item.callspec.params["tables"] if _is_sql_comparison(item) else item.path
        ].append(item)
    num_processes = min(
        int(os.environ.get("TEST_PROCESSES", min(4, (os.cpu_count() or 1) // 2))),
        len(groups),
    )
    if (
        num_processes < 2
        or session.testsfailed
        or session.config.option.collectonly
        or sys.platform != "linux"
    ):
        return None
    run_in_parallel(session, list(groups.values()), num_processes)
    return True


@pytest.fixture(scope="session")
def sql_comparisons(request, tmp_path_factory):
    """Return a function that runs all selected SQL comparisons for a dataset together and caches the results."""

    @cache
    def get_results(dataset: str) -> dict[str, str | None]:
        selected_params = [
            item.callspec.params
            for item in filter(_is_sql_comparison, request.session.items)
        ]
        query_names = [
            params["name"] for params in selected_params if params["tables"] == dataset
        ]
        return compare_with_sql(query_names, dataset, tmp_path_factory.mktemp(dataset))

    return get_results


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_folder() -> str:
    return get_sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> str:
    return TABLES["awkward"](tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    return TABLES["empty"](tmp_path_factory.mktemp("empty"))


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a predefined query on tables given as lists of rows."""
    return partial(run_query, spark, tmp_path)


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def configure(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield configure
    for key, value in original_settings.items():
        spark.conf.set(key, value)
