"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import write_inputs
from tradehouse.session import build_session
from tradehouse.sources.inputs import InputFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local SparkSession in a DST time zone. Results must not depend on the time zone."""
    # Short jobs gain nothing from the JVM's optimizing compiler, which would take half the CPU.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        f"-Dderby.system.home={tmp_path_factory.mktemp('derby')}"
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": java_options,
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def inputs(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Callable:
    """Return a factory that writes the given tables to a new input directory."""

    def write_tables(**tables: list[dict]) -> InputFolder:
        return InputFolder(
            spark, write_inputs(tmp_path_factory.mktemp("inputs"), **tables)
        )

    return write_tables


@pytest.fixture(scope="module")
def start_cases(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[Callable]:
    """Yield a function that submits the module's selected test cases to a thread pool.

    Small Spark jobs mostly wait, so this is several times faster than running them sequentially.
    The function returns a dict mapping the named parameters' values to their ``run_case`` future.
    """
    items = request.session.items
    cases = [item.callspec.params for item in items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=4)

    def submit_cases(run_case: Callable, *param_names: str) -> dict[tuple, Future]:
        case_args = [tuple(case[name] for name in param_names) for case in cases]
        return {args: pool.submit(run_case, *args) for args in case_args}

    yield submit_cases
    pool.shutdown(cancel_futures=True)
