"""Shared fixtures: the Spark session and the sample tables under ``TEST_DATA_DIR``."""

import os
from collections.abc import Callable, Iterator
from itertools import takewhile
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from outlay import runtime
from outlay.session import create_session
from outlay.sources.dictionary import load_function_dictionary
from tests import awkward

# The tests run thousands of tiny jobs, whose generated code is not worth optimising.
SHORT_JOB_OPTIONS = (
    "-Xms2g",
    "-XX:+UseParallelGC",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session that retries a failed task once, to mimic cluster retries."""
    session = create_session(
        SparkSession.builder.appName("outlay-tests")
        .master("local[*,2]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", " ".join(SHORT_JOB_OPTIONS))
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.shuffle.sort.bypassMergeThreshold", "1")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(sample_tables: Path) -> Path:
    """Return the directory of sample tables with added nulls and duplicates, or skip if missing."""
    if not (sample_tables / "odd").exists():
        pytest.skip("TEST_DATA_DIR has no folder odd")
    return sample_tables / "odd"


@pytest.fixture
def plans_run_by(
    spark: SparkSession, configure: Callable[[dict], None]
) -> Callable[[Callable[[], object]], list[str]]:
    """Run an action and return the physical plan of each executed query, including checkpoints."""
    configure({"spark.sql.ui.explainMode": "formatted"})
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_latest_executions() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    def capture_plans(action: Callable[[], object]) -> list[str]:
        last_id = next(
            (execution.executionId() for execution in iter_latest_executions()), -1
        )
        if isinstance(result := action(), DataFrame):
            result.write.format("noop").mode("overwrite").save()
        new_executions = takewhile(
            lambda execution: execution.executionId() > last_id,
            iter_latest_executions(),
        )
        return [execution.physicalPlanDescription() for execution in new_executions]

    return capture_plans


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(configure: Callable[[dict], None]) -> None:
    """Lower size thresholds so small inputs are split, partitioned and shuffled like large ones."""
    configure(
        {
            runtime.ROWS_PER_TASK_SETTING: 3,
            runtime.BROADCAST_BYTES_SETTING: 100,
            runtime.LARGE_FILE_BYTES_SETTING: 300,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(params=["small", "huge"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with default settings and with the large-input code paths forced."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return a directory of small input tables with ties, nulls, duplicates and corrupt files."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def function_names(spark: SparkSession) -> DataFrame:
    return load_function_dictionary(spark)


@pytest.fixture(params=["sample", "awkward", "awkward-huge"])
def tables(
    request: pytest.FixtureRequest, sample_tables: Path, awkward_tables: Path
) -> Path:
    """Run a test on sample data, then on edge cases with default and large-input settings."""
    if request.param == "awkward-huge":
        request.getfixturevalue("as_if_huge")
    return sample_tables / "sf0.01" if request.param == "sample" else awkward_tables
