import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from aquagrade.cli import JOBS
from aquagrade.session import build_session
from tests.building import TableBuilder
from tests.comparing import collect_rows
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": (
                "-Xms3g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes any step that treats wall-clock times as instants.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark: SparkSession) -> SparkSession:
    """Return a session with a low hot-group threshold, so small groups trigger skew handling."""
    session = spark.newSession()
    session.conf.set("spark.aquagrade.hotGroupRows", "8")
    return session


@pytest.fixture(params=["spark", "splitting_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return generate_messy_tables(seed=1).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def inputs(spark, splitting_spark, data_dir, messy_dir, tmp_path_factory) -> dict:
    """Map each end-to-end test dataset to its session and source directory."""
    return {
        "supplied": (spark, str(data_dir / "sf0.01")),
        "messy": (splitting_spark, messy_dir),
        "empty": (spark, TableBuilder().write(tmp_path_factory.mktemp("empty"))),
    }


def _get_job_and_data_params(item: pytest.Item) -> tuple[str, str] | None:
    params = item.callspec.params if hasattr(item, "callspec") else {}
    return (params["job"], params["data"]) if params.keys() == {"job", "data"} else None


@pytest.fixture(scope="session", autouse=True)
def outcomes(request, inputs) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future of the job's output rows for each test parametrized by `job` and `data`.

    One small job leaves most cores idle, so these run in the background during the other tests.
    """
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(
            lambda job, data: collect_rows(JOBS[job](*inputs[data])), *case
        )
        for case in filter(None, map(_get_job_and_data_params, request.session.items))
    }
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=lambda item: _get_job_and_data_params(item) is not None)
