"""Join corpus-wide aggregates of words, shingles or passages back to the texts that contain them.

One row per occurrence would be many times the corpus size, and hot keys would cause skew. Instead,
texts are shuffled once, in compressed blocks of a few megabytes. Each block sends one lookup request
per distinct key, regardless of its frequency, and the responses are cogrouped with the block.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from panelcast.llm.arrays import (
    to_binary_array,
    contiguous_column,
    flatten_bytes,
    mix64,
    decode_binary_column,
    release_memory,
    split_batches,
)

_PAYLOAD_BYTES = 1 << 20
_KEYS_PER_BUCKET = 1 << 19


def pack_blocks(
    df: DataFrame,
    sort_cols: Sequence[str],
    block_bytes: int,
    n_partitions: int | None = None,
) -> DataFrame:
    """Pack rows with a non-null ``text`` into blocks, returning columns ``block``, ``part`` and ``parcel``.

    Partitions are first sorted by ``sort_cols`` and text, so that a retried task produces the same blocks.
    Without ``n_partitions``, partitions are sized by compressed bytes, which works well except for repetitive text.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << 32
        current_bytes = 0
        for part, batch in enumerate(
            split_batches(batches, "text", min(block_bytes, _PAYLOAD_BYTES))
        ):
            if current_bytes >= block_bytes:
                block_id, current_bytes = block_id + 1, 0
            current_bytes += batch.nbytes
            yield pa.record_batch(
                {"block": [block_id], "part": [part], "parcel": [serialize_rows(batch)]}
            )

    sorted_df = df.sortWithinPartitions(*sort_cols, "text")
    blocks = sorted_df.mapInArrow(
        pack_partition, "block long, part long, parcel binary"
    )
    return (
        blocks.repartition(n_partitions, "block")
        if n_partitions
        else blocks.repartition("block")
    )


def unpack_block(payloads: pa.Table) -> pa.Table:
    """Deserialize the rows of one block in a deterministic order."""
    return pa.concat_tables(
        deserialize_rows(payloads["parcel"][i])
        for i in np.argsort(payloads["part"].to_numpy())
    )


def serialize_rows(rows: pa.RecordBatch | pa.Table) -> bytes:
    """Serialize rows to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def deserialize_rows(payload: pa.Scalar) -> pa.Table:
    """Deserialize a payload written by ``serialize_rows``."""
    return pa.ipc.open_stream(
        payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


class KeyCounts(NamedTuple):
    """Uniformly distributed 64-bit keys in ascending order, each with a count and an optional label."""

    keys: np.ndarray
    counts: np.ndarray
    labels: np.ndarray | None = None


def aggregate_key_counts(
    blocks: DataFrame,
    count_keys: Callable[[pa.Table], KeyCounts],
    expected_keys: int,
    key_type: type = np.uint64,
    label_capacity: int | None = None,
) -> DataFrame:
    """Compute each key's total count and minimum label across blocks, for use with ``resolve_global_counts``.

    Only keys with a total above 1 get a response. Each block contributes at most 65,535 to a total.
    Using ``np.uint32`` as ``key_type`` halves the key bytes shuffled, but about one key in ten thousand
    collides with another: totals are then upper bounds, though still identical for equal keys.
    If a key's total exceeds ``label_capacity``, its blocks are salted into groups of roughly that many
    occurrences, and at least two. Each group gets its own label.
    """
    n_buckets = max(math.ceil(expected_keys / _KEYS_PER_BUCKET), 1)

    def build_requests(group_key: tuple, payloads: pa.Table) -> pa.Table:
        keys, counts, labels = count_keys(unpack_block(payloads))
        release_memory()
        bucket_ids, bucket_starts = np.unique(
            (keys >> 32) * np.uint64(n_buckets) >> 32, return_index=True
        )
        offsets = np.append(bucket_starts, len(keys))
        return pa.table(
            {
                "bucket": bucket_ids.astype(np.int64),
                "block": pa.repeat(group_key[0], len(bucket_ids)),
                "first": bucket_starts,
                "keys": to_binary_array(keys.astype(key_type), offsets),
                "counts": to_binary_array(
                    np.minimum(counts, 0xFFFF).astype(np.uint16), offsets
                ),
                "labels": (
                    pa.repeat(b"", len(bucket_ids))
                    if labels is None
                    else to_binary_array(labels, offsets)
                ),
            }
        )

    def build_responses(requests: pa.Table) -> pa.Table:
        unique_keys, key_ids = np.unique(
            decode_binary_column(requests, "keys", key_type), return_inverse=True
        )
        totals = np.bincount(
            key_ids, counts := decode_binary_column(requests, "counts", np.uint16)
        )
        repeated = np.flatnonzero(totals[key_ids] > 1)
        request_offsets = flatten_bytes(contiguous_column(requests, "counts"))[1] // 2
        offsets = np.searchsorted(repeated, request_offsets)
        positions = repeated + np.repeat(
            requests["first"].to_numpy() - request_offsets[:-1], np.diff(offsets)
        )
        labels = requests["labels"]
        if len(local_labels := decode_binary_column(requests, "labels", np.int64)):
            min_labels = min_label_per_group(key_ids, local_labels, len(unique_keys))[
                key_ids
            ]
            if label_capacity and len(
                hot := np.flatnonzero(totals[key_ids] > label_capacity)
            ):
                block_ids = np.repeat(
                    requests["block"].to_numpy(), np.diff(request_offsets)
                )[hot]
                min_labels[hot] ^= _assign_salts(
                    key_ids[hot],
                    counts[hot],
                    block_ids,
                    totals[key_ids[hot]] / label_capacity,
                )
            labels = to_binary_array(min_labels[repeated], offsets)
        return pa.table(
            {
                "block": requests["block"],
                "places": to_binary_array(positions.astype(np.uint32), offsets),
                "totals": to_binary_array(
                    np.minimum(totals[key_ids[repeated]], 0xFFFFFFFF).astype(np.uint32),
                    offsets,
                ),
                "labels": labels,
            }
        )

    request_schema = (
        "bucket long, block long, first long, keys binary, counts binary, labels binary"
    )
    requests = blocks.groupBy("block").applyInArrow(build_requests, request_schema)
    return requests.groupBy("bucket").applyInArrow(
        build_responses, "block long, places binary, totals binary, labels binary"
    )


def resolve_global_counts(local_counts: KeyCounts, responses: pa.Table) -> KeyCounts:
    """Return a block's keys with their corpus-wide counts and labels."""
    counts = np.ones(len(local_counts.keys), np.int64)
    labels = local_counts.labels
    if len(responses):
        positions = decode_binary_column(responses, "places", np.uint32)
        counts[positions] = decode_binary_column(responses, "totals", np.uint32)
        if labels is not None:
            labels = labels.copy()
            labels[positions] = decode_binary_column(responses, "labels", np.int64)
    return KeyCounts(local_counts.keys, counts, labels)


def min_label_per_group(
    groups: np.ndarray, labels: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the minimum label in each group."""
    min_labels = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(min_labels, groups, labels)
    return min_labels


def cogroup_with_responses(
    blocks: DataFrame,
    responses: DataFrame,
    process_block: Callable[[pa.Table, pa.Table], pa.Table],
    schema,
) -> DataFrame:
    """Cogroup by block and call ``process_block`` with each block's rows and responses."""

    def process_cogroup(payloads: pa.Table, block_responses: pa.Table) -> pa.Table:
        result = process_block(unpack_block(payloads), block_responses)
        release_memory()
        return result

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(process_cogroup, schema)
    )


def _assign_salts(
    keys: np.ndarray, counts: np.ndarray, block_ids: np.ndarray, n_groups: np.ndarray
) -> np.ndarray:
    """Assign a salt to each (key, block) pair so that every salted group has at least two occurrences.

    Salts are derived from the block's hash modulo a power of two, so adjacent keys usually share a salt.
    """
    salts = (
        mix64(block_ids.astype(np.uint64)).astype(np.int64)
        & (1 << np.ceil(np.log2(n_groups)).astype(np.int64)) - 1
    )
    groups = np.unique(keys << 32 | salts, return_inverse=True)[1]
    is_singleton = np.bincount(groups, counts)[groups] == 1
    salts[is_singleton] = min_label_per_group(
        keys[~is_singleton], salts[~is_singleton], keys.max() + 1
    )[keys[is_singleton]]
    return (mix64(salts.astype(np.uint64)) >> 2).astype(np.int64)
