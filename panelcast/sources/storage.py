"""Helpers for writing tables and truncating lineage on any Hadoop-compatible file system.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``, so they
survive executor loss.
"""

import hashlib
import json
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from functools import cache

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from panelcast.session import WIDE_ROW_CONF, sql_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SUCCESS_MARKER = "_SUCCESS"
# Matches the entries left by a complete or partial Spark write: commit metadata, data files and partitions.
_OUTPUT_ENTRY_PATTERN = re.compile(
    r"\.?(_SUCCESS|_temporary|spark-staging-|part-\d|\w+=).*"
)
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}
_SETUP_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors and ensure that ``checkpoint()`` can be used.

    ``spark.checkpoint.dir`` is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured_dir or _get_local_temp_dir(spark))
        return configured_dir or sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory that is cleaned up when the application exits."""
    return f"{_get_scratch_root(spark, get_shared_dir(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch directory."""
    return str(output_dir) if output_dir else new_scratch_dir(spark, "output")


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise ``FileExistsError`` if ``path`` contains anything but Spark output."""
    fs, hadoop_path = _get_fs_and_path(df.sparkSession, path)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not _OUTPUT_ENTRY_PATTERN.fullmatch(name):
                raise FileExistsError(
                    f"Refusing to replace {path}: {name} is not part of a written table."
                )
    return df.write.options(**_WRITE_OPTIONS).mode("overwrite")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write or overwrite a Parquet table and return a DataFrame that reads it back."""
    with sql_settings(df.sparkSession, WIDE_ROW_CONF):
        create_overwrite_writer(df, path).parquet(
            path, partitionBy=list(partition_by) or None
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a scratch table so that it can be reused without recomputation.

    Unlike caching, this preserves column pruning and predicate pushdown, gives the optimiser
    accurate size statistics and holds no executor memory.
    """
    return write_table(df, new_scratch_dir(df.sparkSession, name))


def write_json(spark: SparkSession, document: dict, path: str) -> None:
    """Write a small JSON document, such as model parameters or a run summary."""
    json_col = lit(json.dumps(document, ensure_ascii=False, default=str))
    create_overwrite_writer(
        spark.range(1, numPartitions=1).select(json_col.alias("value")), path
    ).text(path)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a document written by ``write_json``."""
    return json.loads(spark.read.text(path).first().value)


def publish_documents(
    spark: SparkSession, documents: Mapping[str, dict], staging_dir: str, folder: str
) -> bool:
    """Atomically publish JSON files by renaming ``staging_dir``. Return ``False`` if another writer published first."""
    fs, target_path = _get_fs_and_path(spark, folder)
    serialized = {
        name: json.dumps(document, default=str, indent=1)
        for name, document in documents.items()
    }
    for name, text in serialized.items():
        with closing(
            fs.create(_get_fs_and_path(spark, f"{staging_dir}/{name}")[1])
        ) as file:
            file.write(text.encode())
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, staging_dir)[1], target_path
    ):
        return False
    # Verify the contents: if the target was created concurrently, the rename nests the staging directory inside it.
    return all(
        read_document(spark, f"{folder}/{name}") == json.loads(text)
        for name, text in serialized.items()
    )


def read_document(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file on the driver without triggering a Spark job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return json.loads(file.readAllBytes())


def remembered(
    spark: SparkSession, folder: str | None, task: object, compute: Callable[[], list]
) -> list:
    """Return the result of ``compute``, memoized in ``folder`` (if given) with ``repr(task)`` as the cache key."""
    if folder is None:
        return compute()
    path = _memo_path(folder, task)
    if not is_complete(spark, path):
        write_json(spark, {"task": repr(task), "result": compute()}, path)
    return read_json(spark, path)["result"]


def is_memoized(spark: SparkSession, folder: str | None, task: object) -> bool:
    """Return whether ``remembered`` has a cached result for the task."""
    return folder is not None and is_complete(spark, _memo_path(folder, task))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def has_files(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match the glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. A catalogue would resolve a relative path against its warehouse directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/{_SUCCESS_MARKER}")


def list_complete_subdirs(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subdirectories that contain a ``_SUCCESS`` marker."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/*/{_SUCCESS_MARKER}")
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return the size and modification time of a file or directory, for change detection."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    size_bytes = fs.getContentSummary(hadoop_path).getLength()
    return [size_bytes, fs.getFileStatus(hadoop_path).getModificationTime()]


def _memo_path(folder: str, task: object) -> str:
    return f"{folder}/{hashlib.sha256(repr(task).encode()).hexdigest()[:24]}.json"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_local_temp_dir(spark: SparkSession) -> str:
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    return _create_app_scoped_dir(
        spark, f"file:{tempfile.mkdtemp(prefix='panelcast-')}"
    )


@cache
def _get_scratch_root(spark: SparkSession, shared: str) -> str:
    return _create_app_scoped_dir(
        spark, f"{shared.rstrip('/')}/panelcast-{uuid.uuid4().hex}"
    )


def _create_app_scoped_dir(spark: SparkSession, path: str) -> str:
    """Create a directory that is deleted when the application exits. ``path`` must be unique."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
