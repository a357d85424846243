from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import extracts
from tests.sessions import NO_BROADCAST, configured
from tillhouse.session import create_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = create_session(
        "tillhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Skip the optimising JIT compiler (C2): its overhead outweighs the gain on thousands of short jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to catch unintended conversions of wall-clock timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so that operators use the large-table code paths they would use on a cluster."""
    with configured(spark, NO_BROADCAST):
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def clean_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return extracts.write(
        extracts.make_clean_extract(), tmp_path_factory.mktemp("clean")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return extracts.write(
        extracts.make_edge_case_extract() | extracts.make_edge_case_changes(),
        tmp_path_factory.mktemp("awkward"),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An extract containing only the province in the default report filter, since unknown provinces are rejected."""
    return extracts.write(
        {"province": [{"province_id": 1}]}, tmp_path_factory.mktemp("empty")
    )
