"""Fixtures shared by all tests."""

import multiprocessing
import os
from collections.abc import Iterator
from concurrent.futures import Future, ProcessPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.job_checks import run_checks
from tests.made_up import HospitalFixture
from tests.session import start_session
from wardhouse.plans.settings import Settings
from wardhouse.plans.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local SparkSession shared by all tests."""
    with start_session() as session:
        yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the sample extracts directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run the job tests last, since they wait for the background job checks."""
    items.sort(key=_is_job_test)


@pytest.fixture(scope="session", autouse=True)
def job_checks(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[Future | None]:
    """Launch the selected job checks in the background at session start and yield a future for their results."""
    selected_checks = [
        item.callspec.params["check"]
        for item in request.session.items
        if _is_job_test(item)
    ]
    if not selected_checks:
        yield None
        return
    dirs = request.getfixturevalue("data_dir"), tmp_path_factory.mktemp("jobs")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        future = pool.submit(run_checks, selected_checks, *dirs)
        yield future
        for process in () if future.done() else multiprocessing.active_children():
            process.terminate()


def _is_job_test(item: pytest.Item) -> bool:
    return item.path.name == "test_jobs.py"


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse."""
    return Settings(str(tmp_path / "warehouse")).warehouse(spark)


@pytest.fixture
def hospital(spark: SparkSession, tmp_path: Path) -> HospitalFixture:
    """Return empty source extracts for a test to populate and load into `warehouse`."""
    return HospitalFixture(spark, tmp_path)
