"""Fixtures shared by all tests: one Spark session and two sets of input tables."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter

from panelcast.cli import get_jobs
from panelcast.plans.feature_tables import LazyFeatureTables
from panelcast.plans.inputs import Inputs
from panelcast.session import create_session
from tests.frames import get_physical_plan
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@dataclass(frozen=True)
class CompletedJob:
    """A job's result DataFrame, its collected ``rows`` and its output directory."""

    result: DataFrame
    rows: pa.Table
    folder: str


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # On tables this small, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied_dir():
    """The root directory of the supplied tables at several scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(supplied_dir):
    """The directory of the supplied tables at the smallest scale factor."""
    return f"{supplied_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A directory of synthetic tables that cover all edge cases at once."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def odd_features(spark, odd_dir):
    """The feature job's output for the edge-case tables."""
    return LazyFeatureTables(Inputs(spark, odd_dir)).write_all()


@pytest.fixture(scope="session")
def supplied_features(spark, data_dir):
    """The feature job's output for the smallest supplied tables."""
    return LazyFeatureTables(Inputs(spark, data_dir)).write_all()


@pytest.fixture(scope="module")
def started_jobs(request, spark, tmp_path_factory):
    """Submit the jobs for a module's selected tests to a thread pool, since they mostly idle on small tables."""

    def run_job(
        job_fn, input_dir: str, output_dir: str, job_kwargs: dict
    ) -> CompletedJob:
        result = job_fn(spark, input_dir, **job_kwargs)
        return CompletedJob(result, result.toArrow(), output_dir)

    def submit_job(name: str, tables: str = "odd_dir", **job_kwargs):
        job_fn = get_jobs()[name]
        output_dir = str(tmp_path_factory.mktemp(name))
        parameters = inspect.signature(job_fn).parameters
        if "output_dir" in parameters:
            job_kwargs["output_dir"] = output_dir
        if "feature_dir" in parameters:
            features_fixture = {
                "odd_dir": "odd_features",
                "data_dir": "supplied_features",
            }[tables]
            job_kwargs.setdefault(
                "feature_dir", request.getfixturevalue(features_fixture).folder
            )
        input_dir = request.getfixturevalue(tables)
        return pool.submit(
            inheritable_thread_target(spark)(run_job),
            job_fn,
            input_dir,
            output_dir,
            job_kwargs,
        )

    pool = ThreadPoolExecutor(6)
    marks = {
        item: item.get_closest_marker("job")
        for item in request.session.items
        if item.module is request.module
    }
    yield {
        item: submit_job(*mark.args, **mark.kwargs)
        for item, mark in marks.items()
        if mark
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def job(request, started_jobs) -> CompletedJob:
    """The result of the job named by the test's ``job`` mark, run on the edge-case tables by default."""
    return started_jobs[request.node].result()


@pytest.fixture(scope="module")
def written_plans():
    """The physical plan of every Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, *args, **kwargs):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
