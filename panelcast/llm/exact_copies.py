"""Incremental exact deduplication backed by an extendible hash index on shared storage.

1. Each input partition is pre-aggregated into one row (a claim) per distinct text. Hot keys whose
   claims would still overflow a bucket are salted and aggregated again.
2. The directory splits any bucket that would exceed its capacity, doubling in size when necessary.
3. One task per bucket scans its key range in sorted order. Hash collisions are resolved by chaining:
   a claim merges into the entry with identical bytes, or is appended as a new entry. Equality is
   therefore never determined by the hash alone.
4. Results are joined back to the documents on the claim ID (``ticket``), which avoids join skew.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    ceil,
    col,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    sha2,
    shiftleft,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.arrays import split_batches
from panelcast.llm.hash_directory import (
    KEY_BITS,
    MAX_DEPTH,
    NO_FILE,
    Directory,
    directory_slot,
)
from panelcast.llm.tables import doc_id, materialize, store_at, sanitized_text
from panelcast.operators.joins import join_lookup
from panelcast.session import create_local_df
from panelcast.sources.storage import list_complete_subdirs

BUCKET_BYTES = 32 << 20

_ENTRY_OVERHEAD = 128
_BATCH_BYTES = 2 << 20
_BITS_PER_PASS = 7
_CHAIN_LINK_SCHEMA = "key long, text binary, keep_id long, group_size long"
_ENTRY_SCHEMA = f"{_CHAIN_LINK_SCHEMA}, n_bytes long, text_sha256 string"


def collapse_whitespace() -> Column:
    """Replace each run of ASCII whitespace with one space. The pattern skips runs that are already one space."""
    return regexp_replace(sanitized_text(), r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " ")


class DeduplicationIndex:
    """A persistent index of the distinct texts in all inserted batches, stored in ``folder``.

    Each insert creates a generation: it rewrites only the affected buckets and commits by writing its
    directory last. An interrupted insert therefore leaves the index unchanged and is safe to retry.
    ``bucket_bytes`` and ``key_bits`` (the hash width) do not affect results, but ``key_bits`` must
    stay the same for the lifetime of an index.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ):
        if bucket_bytes < 1 or not 1 <= key_bits <= KEY_BITS:
            raise ValueError(
                f"bucket_bytes must be positive, and key_bits from 1 to {KEY_BITS}."
            )
        self._spark = spark
        self._folder = folder
        self._bucket_bytes = bucket_bytes
        self._key_bits = key_bits

    def directory(self) -> Directory:
        """Load the hash directory of the latest committed generation."""
        if not (n_generations := self._generations()):
            return Directory.empty()
        return Directory.from_table(
            self._spark.read.parquet(
                f"{self._folder}/directory/{n_generations - 1}"
            ).toArrow()
        )

    def entries(self) -> DataFrame:
        """Return the deduplicated corpus: one row per normalized ``text``, with ``keep_id`` and ``group_size``."""
        entries = self._read(self.directory().files())
        return entries.select(
            "keep_id", "group_size", "text_sha256", col("text").cast("string")
        )

    def insert(self, docs: DataFrame, label: str | None = None) -> DataFrame:
        """Index documents and return their ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

        Texts are compared byte for byte after ``collapse_whitespace``, with null treated as empty. Exactly
        one row per duplicate group is ever kept: the one with the lowest ID in the earliest batch. Null IDs
        sort last, and only one of several identical rows is kept. ``group_size`` is cumulative across batches.

        Reinserting a batch would mark every row as a duplicate. Pass a ``label`` to make the insert idempotent:
        its results are stored with the index, and reusing the label returns them without inserting again.
        """
        if label and (existing_generation := self._generation_of(label)) is not None:
            return self._spark.read.parquet(
                f"{self._folder}/verdicts/{existing_generation}"
            )
        generation = self._generations()
        claims = self._claims(docs, weight=1)
        directory, entries = self._merge(claims, generation)
        results = claims.verdicts(
            store_at(
                entries, f"{self._folder}/buckets/{generation}", partition_by=["bucket"]
            )
        )
        if label:
            results = store_at(results, f"{self._folder}/verdicts/{generation}")
        slots = self._spark.createDataFrame(directory.to_table())
        slots = slots.withColumns(
            {"insertion": lit(generation), "label": lit(label).cast("string")}
        )
        store_at(slots.coalesce(1), f"{self._folder}/directory/{generation}")
        return results

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and whether its text is ``indexed``, without modifying the index.

        ``keep_id`` and ``group_size`` come from the matching index entry, or are null and 0 if there is none.
        Duplicates within ``docs`` are not counted. Texts are compared as in ``insert``, and only the buckets
        covering the input keys are read.
        """
        claims = self._claims(docs, weight=0)
        _, entries = self._merge(claims, self._generations())
        results = claims.verdicts(
            materialize(
                entries.drop("text").where(size(array_compact("members")) > 0), "found"
            )
        )
        is_indexed = col("group_size") > 0
        keep_id = when(is_indexed, col("keep_id")).alias("keep_id")
        return results.select(
            "doc_id", is_indexed.alias("indexed"), keep_id, "group_size", "text_sha256"
        )

    def _claims(self, docs: DataFrame, weight: int) -> "_Claims":
        """Pre-aggregate the duplicates in a batch. Each row adds ``weight`` to its group's size."""
        key = shiftleft(
            shiftrightunsigned(xxhash64("text"), 64 - self._key_bits),
            KEY_BITS - self._key_bits,
        )
        rows = docs.select(
            doc_id(), collapse_whitespace().cast("binary").alias("text")
        ).withColumn("key", key)
        rows = rows.selectExpr(
            "key",
            "text",
            "doc_id AS keep_id",
            f"{weight}L AS group_size",
            "doc_id AS ticket",
        )
        claims = materialize(
            _deduplicate_within_partitions(rows).withColumn(
                "ticket", monotonically_increasing_id()
            ),
            "claims",
        )
        size_aggs = [
            F.max("n_bytes").alias("n_bytes"),
            F.sum("n_bytes").alias("claimed_bytes"),
        ]
        keys = materialize(claims.groupBy("key").agg(*size_aggs), "keys")
        return _Claims(claims, keys, *self._thin_out(claims, keys))

    def _thin_out(
        self, claims: DataFrame, keys: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the non-skewed claims, and the hot-key claims aggregated by salt with negative ``ticket`` IDs."""
        hot_keys = keys.where(
            col("claimed_bytes") > greatest("n_bytes", lit(self._bucket_bytes))
        )
        hot_keys = materialize(
            hot_keys.select(
                "key", ceil(col("claimed_bytes") / self._bucket_bytes).alias("salts")
            ),
            "hot-keys",
        )
        if hot_keys.isEmpty():
            return claims, claims.limit(0)
        with_salts = join_lookup(claims, hot_keys, ["key"])
        salted = with_salts.where(col("salts").isNotNull()).repartition(
            "key", pmod(xxhash64("ticket"), "salts")
        )
        merged = _deduplicate_within_partitions(salted).withColumn(
            "ticket", -1 - monotonically_increasing_id()
        )
        return with_salts.where(col("salts").isNull()).drop("salts"), materialize(
            merged, "merged-claims"
        )

    def _merge(self, claims: "_Claims", generation: int) -> tuple[Directory, DataFrame]:
        """Merge claims into their buckets. Return the new directory and those buckets' entries with ``members``."""
        keys = claims.keys
        previous_directory = self.directory()
        affected_slots = (
            previous_directory.totals(self._histogram(keys, previous_directory.depth))
            > 0
        )
        directory = previous_directory.pointing(affected_slots, generation)
        existing_entries = self._read(previous_directory.files() - directory.files())

        key_sizes = keys.select("key", "n_bytes").union(
            existing_entries.select("key", "n_bytes").join(keys, "key", "left_anti")
        )
        histogram_depth = directory.depth
        while True:
            histogram_depth = min(histogram_depth + _BITS_PER_PASS, MAX_DEPTH)
            histogram = self._histogram(key_sizes, histogram_depth)
            directory = directory.split(histogram, self._bucket_bytes)
            if directory.depth < histogram_depth or histogram_depth == MAX_DEPTH:
                break
        directory = directory.pointing(
            (directory.generations == generation) & (directory.totals(histogram) == 0),
            NO_FILE,
        )

        rows = (
            claims.light.unionByName(claims.merged)
            .drop("members", "n_bytes")
            .withColumn("is_new", lit(True))
        )
        rows = rows.unionByName(
            existing_entries.drop("n_bytes", "text_sha256"), allowMissingColumns=True
        )
        entries = _deduplicate_within_partitions(
            directory.route(rows, generation), ["is_new"], ["bucket"]
        )
        return directory, entries.withColumn("text_sha256", sha2("text", 256))

    def _histogram(self, keys: DataFrame, depth: int) -> np.ndarray:
        """Sum bytes per ``depth``-bit key prefix, capping each text's size at the bucket capacity."""
        total_bytes = F.sum(least("n_bytes", lit(self._bucket_bytes)))
        slot_sizes = (
            keys.groupBy(directory_slot(depth).alias("slot"))
            .agg(total_bytes.alias("load"))
            .toArrow()
        )
        return np.bincount(
            slot_sizes["slot"].to_numpy(), slot_sizes["load"].to_numpy(), 1 << depth
        )

    def _generations(self) -> int:
        return len(list_complete_subdirs(self._spark, f"{self._folder}/directory"))

    def _generation_of(self, label: str) -> int | None:
        if not (
            paths := [
                f"{self._folder}/directory/{generation}"
                for generation in range(self._generations())
            ]
        ):
            return None
        slots = self._spark.read.schema("insertion int, label string").parquet(*paths)
        return (
            slots.where(col("label") == str(label)).agg(F.min("insertion")).first()[0]
        )

    def _read(self, files: Iterable[tuple[int, int]]) -> DataFrame:
        paths = [
            f"{self._folder}/buckets/{generation}/bucket={bucket}"
            for generation, bucket in sorted(files)
        ]
        return (
            self._spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)
            if paths
            else create_local_df(self._spark, [], _ENTRY_SCHEMA)
        )


class _Claims(NamedTuple):
    """The pre-aggregated rows of a batch.

    ``by_task`` holds the per-partition claims and ``keys`` their sizes per hash key. The inputs to the
    bucket merge are ``light`` (non-skewed keys) and ``merged`` (hot keys after salted aggregation).
    """

    by_task: DataFrame
    keys: DataFrame
    light: DataFrame
    merged: DataFrame

    def verdicts(self, entries: DataFrame) -> DataFrame:
        """Expand materialized bucket entries into one deduplication result per document."""
        results = _explode_members(entries.withColumn("kept", lit(True))).where(
            col("ticket").isNotNull()
        )
        results = results.unionByName(
            _explode_members(
                results.join(self.merged.select("ticket", "members"), "ticket")
            )
        )
        results = _explode_members(
            results.join(
                self.by_task.select("ticket", "members").hint("merge"), "ticket"
            )
        )
        return results.withColumnRenamed("ticket", "doc_id")


def _deduplicate_within_partitions(
    claims: DataFrame,
    priority_cols: Iterable[str] = (),
    passthrough_cols: Iterable[str] = (),
) -> DataFrame:
    """Deduplicate each partition by text, collecting ``ticket`` IDs into ``members`` with the kept row's first."""
    sorted_claims = claims.sortWithinPartitions(
        "key", *priority_cols, col("keep_id").asc_nulls_last(), "ticket"
    )
    entry_schema = StructType.fromDDL(
        ", ".join([_CHAIN_LINK_SCHEMA, *(f"{name} long" for name in passthrough_cols)])
    )
    output_schema = StructType(
        [*entry_schema, *StructType.fromDDL("members array<long>")]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches(batches, "text", _BATCH_BYTES)
            for row in batch.to_pylist()
        )
        buffer, n_bytes = [], 0
        for _, key_rows in groupby(rows, itemgetter("key")):
            for entry in _build_collision_chain(key_rows):
                buffer.append(entry)
                n_bytes += len(entry["text"]) + _ENTRY_OVERHEAD
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    deduplicated = sorted_claims.select(*entry_schema.names, "ticket").mapInArrow(
        deduplicate_partition, output_schema
    )
    return deduplicated.withColumn(
        "n_bytes", length("text").cast("long") + _ENTRY_OVERHEAD
    )


def _build_collision_chain(claims: Iterable[dict]) -> list[dict]:
    """Merge one hash key's claims by text. The input is streamed, so only distinct texts are held in memory."""
    chain = []
    for claim in claims:
        entry = next((entry for entry in chain if entry["text"] == claim["text"]), None)
        if entry is None:
            chain.append(claim | {"members": [claim["ticket"]]})
        else:
            entry["group_size"] += claim["group_size"]
            entry["members"].append(claim["ticket"])
    return chain


def _explode_members(groups: DataFrame) -> DataFrame:
    """Propagate each group's result to the ``ticket`` IDs in ``members``. Only the first member can be kept."""
    members = groups.select("*", posexplode("members").alias("place", "member"))
    return members.selectExpr(
        "member AS ticket",
        "keep_id",
        "group_size",
        "kept AND place = 0 AS kept",
        "text_sha256",
    )
