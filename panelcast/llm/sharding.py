"""Partition a corpus into size-limited shards using extendible hashing.

Each bucket holds the documents that share a hash prefix. Only oversized buckets are split, on the
next bit, so all other shards keep their names and documents as the corpus grows. A directory maps
the leading bits of a hash to its bucket.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    lpad,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from panelcast.llm.ordering import with_offsets
from panelcast.llm.tables import materialize, sanitized_text
from panelcast.sources.storage import write_table, create_overwrite_writer

SHARD_BYTES = 32 << 20

_HASH_BITS = 62
_BITS_PER_PASS = 8


def write_shards(
    docs: DataFrame,
    output_dir: str,
    max_bytes: int = SHARD_BYTES,
    key: Sequence[str] = ("doc_id", "text"),
) -> tuple[DataFrame, DataFrame]:
    """Write each shard from ``assign_shards`` as one Parquet file under ``documents/shard=<name>``.

    The ``manifest`` table, with each shard's ``n_docs`` and ``n_bytes``, is computed from those files
    and written last. Returns DataFrames that read the written documents and the manifest.
    """
    assigned = assign_shards(docs, max_bytes, key)
    path = f"{output_dir}/documents"
    create_overwrite_writer(assigned.repartition("shard"), path).parquet(
        path, partitionBy="shard", compression="zstd"
    )
    written = docs.sparkSession.read.schema(assigned.schema).parquet(path)
    manifest = written.groupBy("shard").agg(
        count("*").alias("n_docs"), F.sum(_text_bytes()).alias("n_bytes")
    )
    return written, write_table(manifest, f"{output_dir}/manifest")


def assign_shards(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add ``shard``: ``b`` followed by the bucket's binary prefix. Each shard has at most ``max_bytes`` of text.

    Rows with equal ``key`` columns cannot be split by hash. If they alone exceed the limit, they go to
    overflow shards with a numeric suffix. A single text over the limit gets its own shard.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive.")
    hashed = docs.drop("shard").select(
        struct("*").alias("row"),
        shiftrightunsigned(xxhash64(*key), 64 - _HASH_BITS).alias("hash"),
        _text_bytes().alias("n_bytes"),
    )
    buckets = split_buckets(hashed.drop("row"), max_bytes)
    needs_overflow = (col("n_bytes") > max_bytes) & (col("n_docs") > 1)
    rows_per_shard = when(
        needs_overflow, greatest(floor(max_bytes / col("largest")), lit(1))
    )
    buckets = buckets.select(
        "depth", "prefix", rows_per_shard.alias("rows_per_overflow")
    )
    n_buckets, max_depth, n_overflowing = buckets.agg(
        count("*"), F.max("depth"), count("rows_per_overflow")
    ).first()

    # Cap the global depth so that a few deep buckets share a slot instead of repeatedly doubling the directory.
    global_depth = min(max_depth or 0, n_buckets.bit_length() + 1)
    directory = materialize(_build_directory(buckets, global_depth), "shard-directory")
    in_bucket = (_hash_prefix(lit(global_depth)) == col("slot")) & (
        _hash_prefix(col("depth")) == col("prefix")
    )
    assigned = hashed.join(directory, in_bucket)
    if n_overflowing:
        is_regular = col("rows_per_overflow").isNull()
        assigned = (
            assigned.filter(is_regular)
            .select("row", "shard")
            .union(_assign_overflow_shards(assigned.filter(~is_regular)))
        )
    return assigned.select("row.*", "shard")


def split_buckets(df: DataFrame, max_bytes: int) -> DataFrame:
    """Return the non-empty buckets, keyed by ``depth`` and ``prefix``, for rows with ``hash`` and ``n_bytes``.

    Each pass aggregates by hash prefix at several depths, resolving that many levels of splits at once.
    Only rows in buckets that are still oversized are processed in the next pass.
    """
    agg_exprs = [F.sum(name).alias(name) for name in ("n_bytes", "n_docs", "n_hashes")]
    agg_exprs.append(F.max("largest").alias("largest"))
    pending = df.groupBy("hash").agg(
        F.sum("n_bytes").alias("n_bytes"),
        count("*").alias("n_docs"),
        F.max("n_bytes").alias("largest"),
    )
    pending = materialize(pending.withColumn("n_hashes", lit(1)), "shard-hashes")
    total_bytes = pending.agg(F.sum("n_bytes")).first()[0] or 0

    min_depth = 0
    max_depth = math.ceil(total_bytes / max_bytes).bit_length() + 2
    leaf_buckets = []
    while True:
        prefix_stats = pending.groupBy(
            shiftleft(_hash_prefix(lit(max_depth)), _HASH_BITS - max_depth).alias(
                "hash"
            )
        ).agg(*agg_exprs)
        nodes = prefix_stats.withColumn(
            "depth", explode(sequence(lit(min_depth), lit(max_depth)))
        )
        nodes = materialize(
            nodes.groupBy("depth", _hash_prefix(col("depth")).alias("prefix")).agg(
                *agg_exprs
            ),
            "shard-nodes",
        )

        must_split = (col("n_bytes") > max_bytes) & (col("n_hashes") > 1)
        leaf_candidates = nodes.filter(~must_split)
        parents = leaf_candidates.select(
            (col("depth") + 1).alias("below"), col("prefix").alias("parent")
        )
        parent_fits = (col("depth") == col("below")) & (
            shiftright("prefix", 1) == col("parent")
        )
        leaf_buckets.append(leaf_candidates.join(parents, parent_fits, "left_anti"))

        oversized = nodes.filter(must_split & (col("depth") == max_depth)).select(
            "prefix"
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, leaf_buckets)
        pending = materialize(
            pending.join(
                oversized, _hash_prefix(lit(max_depth)) == col("prefix"), "left_semi"
            ),
            "shard-hashes",
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _BITS_PER_PASS, _HASH_BITS)


def _text_bytes() -> Column:
    return octet_length(sanitized_text()).cast("long")


def _hash_prefix(depth: Column) -> Column:
    return call_function("shiftright", col("hash"), _HASH_BITS - depth)


def _build_directory(buckets: DataFrame, global_depth: int) -> DataFrame:
    """Explode each bucket into one row per ``slot``, a ``global_depth``-bit prefix that overlaps its hash range."""
    suffix_bits_sql = f"({_HASH_BITS} - depth)"
    slot_shift = _HASH_BITS - global_depth
    min_hash = expr(f"shiftleft(prefix, {suffix_bits_sql})")
    max_hash = expr(f"shiftleft(prefix + 1, {suffix_bits_sql}) - 1")
    slots = sequence(shiftright(min_hash, slot_shift), shiftright(max_hash, slot_shift))
    shard_name = concat(lit("b"), lpad(F.bin("prefix"), col("depth"), lit("0")))
    return buckets.withColumn("shard", shard_name).withColumn("slot", explode(slots))


def _assign_overflow_shards(overflow_rows: DataFrame) -> DataFrame:
    """Assign each bucket's rows to numbered shards in sorted order, regardless of input partitioning."""
    numbered = with_offsets(
        overflow_rows, ["row.doc_id", "row.text"], lit(1), ["shard"]
    )
    shard_name = concat_ws("-", "shard", expr("offset div rows_per_overflow"))
    return numbered.select("row", shard_name.alias("shard"))
