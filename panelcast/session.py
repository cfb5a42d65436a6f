"""Spark session setup, scoped SQL configuration and concurrent job execution."""

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The feature job alone generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression takes seconds on a table with 60 features.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The JVM fails to optimise whole-stage codegen output for rows much wider than this.
WIDE_ROW_CONF = {"spark.sql.codegen.maxFields": "50"}

# With any lower byte limit, Spark recomputes the size of every column for each row added to an Arrow batch.
# Numeric rows are small enough to rely on the per-batch row limit alone.
NUMERIC_BATCH_CONF = {
    **WIDE_ROW_CONF,
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}

# Allows tables partitioned by store to be joined on store and date without another shuffle.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Per-store-day state is never evicted and would outgrow the heap. An executor's state stores share one memory limit.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# Applied only when neither the caller nor the cluster has set a value.
_SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **WIDE_ROW_CONF,
    **ROCKSDB_STATE_CONF,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Deletes shuffle files as soon as a write finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Target Parquet input and compressed shuffle output per task. Rows take many times more space when sorted.
_INPUT_BYTES_PER_TASK = 2 << 20
_SHUFFLE_BYTES_PER_TASK = 16 << 20

_CONF_LOCK = threading.Lock()
# Stack of previous values per (session, config key), with one entry for each active sql_settings block.
_saved_conf_values: dict[tuple[SparkSession, str], list[str | None]] = {}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a Spark session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("panelcast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_CONF, **(settings or {})}).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def sql_settings(
    spark: SparkSession, settings: Mapping[str, str], override: bool = False
) -> Iterator[None]:
    """Temporarily apply SQL settings. Values already set on the session are kept unless ``override`` is true.

    Settings are session-wide, so when blocks run concurrently, the last one to exit restores the original value.
    """
    with _CONF_LOCK:
        for key, value in settings.items():
            previous_value = spark.conf.get(key, None)
            _saved_conf_values.setdefault((spark, key), []).append(previous_value)
            if override or previous_value is None:
                spark.conf.set(key, value)
    try:
        yield
    finally:
        with _CONF_LOCK:
            for key in settings:
                previous_value = _saved_conf_values[spark, key].pop()
                if _saved_conf_values[spark, key]:
                    continue
                del _saved_conf_values[spark, key]
                if previous_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def copartitioned_joins_enabled(spark: SparkSession) -> bool:
    """Return whether tables co-partitioned on a subset of the join keys can be joined without another shuffle."""
    return all(
        spark.conf.get(key) == value for key, value in COPARTITIONED_JOIN_CONF.items()
    )


def get_shuffle_conf(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Return settings that scale the shuffle partition count with input size, or none if it is already sufficient.

    Adaptive execution coalesces small partitions, but never splits those of an aggregation or a non-skewed join.
    """
    num_partitions = input_bytes // _INPUT_BYTES_PER_TASK
    if num_partitions <= get_shuffle_partitions(spark):
        return {}
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_SHUFFLE_BYTES_PER_TASK),
    }


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]], at_once: int = 8
) -> list[Result]:
    """Run callables that submit Spark jobs in a thread pool and return their results in input order.

    If one fails or the caller is interrupted, the remaining Spark jobs are cancelled.
    """
    sc = spark.sparkContext
    job_tag = f"panelcast-{uuid.uuid4().hex}"

    def run_with_job_tag(task: Callable[[], Result]) -> Result:
        sc.addJobTag(job_tag)
        return task()

    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_job_tag), task)
            for task in tasks
        ]
        try:
            for future in as_completed(futures):
                future.result()
        finally:
            started_futures = [future for future in futures if not future.cancel()]
            while wait(started_futures, timeout=0.05).not_done:
                sc.cancelJobsWithTag(job_tag)
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of Python rows, such as coefficients or scores.

    Converting via Arrow produces a local relation of known size and avoids starting a Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
