"""Corpus table schemas and DataFrame helpers shared by the operators."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    struct,
    unhex,
    xxhash64,
)

from panelcast.llm.bloom import flag_bloom_matches
from panelcast.sources.storage import new_scratch_dir, create_overwrite_writer
from panelcast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CLEANUP_LOCK = threading.Lock()
# Per-session stack of previous config values, with one entry for each write in progress.
_saved_cleanup_settings: dict[SparkSession, list[str]] = {}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def sanitized_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def doc_key() -> Column:
    """Return a 16-byte hash of the document's id and text. Unlike the id alone, it is a safe join key."""
    id_string = coalesce(col("doc_id").cast("string"), lit(""))
    return unhex(md5(concat(id_string, lit(":"), sanitized_text())))


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results``, which must be unique on ``doc_key``, to the documents."""
    join_key = unique_column_name(docs, "doc_key")
    results = results.withColumnRenamed("doc_key", join_key)
    return (
        docs.drop(*results.columns)
        .withColumn(join_key, doc_key())
        .join(results, join_key, "left")
        .drop(join_key)
    )


def join_sparse_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Like ``join_results``, for materialized results that match few documents. Avoids shuffling the rest."""
    candidate_docs, unmatched_docs = split_by_keys(docs, results)
    unmatched_docs = unmatched_docs.drop(*results.drop("doc_key").columns)
    return join_results(candidate_docs, results).unionByName(
        unmatched_docs, allowMissingColumns=True
    )


def split_by_keys(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into Bloom filter matches on ``doc_key`` and non-matches, using two scans and no shuffle."""
    hashed = docs.select(xxhash64(doc_key()).alias("hash"), struct("*").alias("row"))
    flagged = flag_bloom_matches(
        hashed, keys.select(xxhash64("doc_key").alias("hash")), "hash"
    )
    return flagged.filter("likely").select("row.*"), flagged.filter(
        "NOT likely"
    ).select("row.*")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def total_bytes(df: DataFrame, col_name: str = "text") -> int:
    """Return the total size in bytes of a string or binary column, used to partition work."""
    return df.agg(F.sum(octet_length(col_name))).first()[0] or 0


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back.

    This truncates the lineage and lets adaptive query execution split skewed join keys, which it cannot
    do directly above an aggregate. The optimizer estimates the scan's size from its compressed bytes, so
    joins that carry array or text columns from it must explicitly prevent a broadcast.
    """
    return store_at(df, new_scratch_dir(df.sparkSession, name))


def store_at(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write or overwrite a compressed Parquet table and read it back."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        create_overwrite_writer(df, path).parquet(
            path, partitionBy=list(partition_by) or None, compression="zstd"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a write's shuffle files on completion instead of at a later garbage collection.

    Peak disk usage is then that of a job's largest step rather than the sum of all steps. The setting
    is session-wide, so the last concurrent write to finish restores the original value.
    """
    with _CLEANUP_LOCK:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _saved_cleanup_settings[spark].pop())
            if not _saved_cleanup_settings[spark]:
                del _saved_cleanup_settings[spark]
