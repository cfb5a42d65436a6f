"""Reading the input tables as streams."""

import math

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.storage import (
    fingerprint,
    is_complete,
    is_directory,
    create_overwrite_writer,
)
from panelcast.sources.tables import (
    SCHEMAS,
    register_run_inputs,
    read_table,
    table_path,
)

BACKFILL_BATCHES = 3

# Upper bound on files per micro-batch, regardless of backlog size.
MAX_FILES_PER_BATCH = 10_000

# By default, Spark ignores new files whose timestamp is over a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession,
    source_dir: str,
    name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files of the input table ``name`` as they arrive in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(source_dir)


def backfill_feed(
    spark: SparkSession,
    data_dir: str,
    name: str,
    run_dir: str,
    num_batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream a stored table in roughly ``num_batches`` micro-batches, each committed separately.

    A directory is streamed in place, so later runs pick up newly added files. The file source cannot
    stream a single file, so its rows are copied unchanged into several files under ``run_dir``. If
    the original file is replaced, new rows cannot be identified and later runs raise
    ``InputError``.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    is_dir = is_directory(spark, path)
    register_run_inputs(
        spark,
        {name: path if is_dir else fingerprint(spark, path)},
        f"{run_dir}/sources/{name}",
    )
    if not is_dir:
        path = f"{run_dir}/instalments/{name}"
        if not is_complete(spark, path):
            rows_per_file = math.ceil(df.count() / num_batches)
            create_overwrite_writer(df, path).option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(path)
        df = spark.read.schema(SCHEMAS[name]).parquet(path)
    files_per_batch = max(len(df.inputFiles()) // num_batches, 1)
    return read_feed(spark, path, name, min(files_per_batch, MAX_FILES_PER_BATCH))
