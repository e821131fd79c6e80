"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hazecast.operators.hot_keys import TASK_ROWS_SETTING
from hazecast.session import build_session
from hazecast.workspace import Workspace
from tests.builders import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "hazecast-tests",
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "6g",
            # Test queries are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a time zone with DST to catch code that treats local timestamps as instants.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path of the smallest shared dataset, or skip if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the shared tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def segmented(spark) -> Iterator[None]:
    """Treat every key with over 20 rows as a hot key, and use tiny Arrow batches."""
    options = {
        TASK_ROWS_SETTING: "20",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with settings(spark, options):
        yield


@pytest.fixture(params=["whole", "segmented"])
def either_route(request) -> None:
    """Run a test on both the unsegmented and the segmented (hot key) code paths."""
    if request.param == "segmented":
        request.getfixturevalue("segmented")
