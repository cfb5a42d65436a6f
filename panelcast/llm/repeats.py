"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

Repeats are adjacent in a suffix array. A single array would be many times the size of the corpus, so
suffixes are first partitioned by a long q-gram that they contain:

1. Each window of ``length`` bytes is anchored at its minimum hash (its minimizer), so identical windows
   have identical anchor q-grams, and about a hundred adjacent windows share one anchor.
2. A window whose q-gram occurs once is unique. The rest are shuffled as excerpts to their q-gram's
   partition (``home``), keyed by the first text segment containing it. This co-locates all occurrences
   of a window, and bucket-pointer refinement then sorts the excerpts' suffixes bytewise.
3. Hot q-grams that exceed a partition's capacity are split by a second pass that uses whole windows as
   q-grams. Keys that are still hot are salted so that no partition gets just one occurrence.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from panelcast.llm.arrays import (
    to_binary_array,
    changes,
    contiguous_column,
    flatten_bytes,
    hash_strings,
    mix64,
    decode_binary_column,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
    iter_sorted_groups,
    split_words,
)
from panelcast.llm.blocks import (
    KeyCounts,
    resolve_global_counts,
    min_label_per_group,
    pack_blocks,
    aggregate_key_counts,
    cogroup_with_responses,
)
from panelcast.llm.suffix_buckets import Q, q_grams, find_repeated_suffixes
from panelcast.llm.tables import (
    join_results,
    doc_key,
    materialize,
    total_bytes,
    sanitized_text,
)
from panelcast.session import get_shuffle_partitions

_PIECE_BYTES = 1 << 18
_BLOCK_BYTES = 1 << 20
_SORT_BATCH_BYTES = 1 << 17
_STRETCH_BITS = 12
_CODE_BYTES = 4
_SINGLE, _CROWDED = -1, -2


class _AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor: excerpt row, start and stop offsets, and index of the anchor's q-gram."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    places: np.ndarray


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    home_capacity: int = 128,
    passage_words: int | None = None,
) -> DataFrame:
    """Add ``removed`` (maximal ``start``/``end`` spans of repeated bytes) and ``kept`` (the remaining bytes).

    A UTF-8 byte is removed if it is part of a ``length``-byte substring that also occurs elsewhere: in
    another document, a duplicate row, or the same text, overlapping or not. All occurrences are
    removed, including the first. ``kept`` is binary because a span boundary may split a character.
    ``home_capacity`` limits the occurrences of a q-gram per task and does not affect the result.
    If ``passage_words`` is set, ``n_repeated_words`` is also added (see ``count_repeated_words``).
    """
    texts = docs.select(doc_key().alias("doc_key"), _text_as_bytes().alias("text"))
    repeats = materialize(
        _merge_spans(find_repeats(texts, length, home_capacity), "removed"), "repeats"
    )
    null_fills = {"removed": coalesce("removed", array())}
    if passage_words:
        repeats = materialize(
            repeats.join(
                count_repeated_words(docs, passage_words, home_capacity),
                "doc_key",
                "full",
            ),
            "findings",
        )
        null_fills["n_repeated_words"] = zeroifnull("n_repeated_words")
    annotated = join_results(docs, repeats).withColumns(null_fills)
    return annotated.withColumn("kept", _remove_spans(_text_as_bytes(), col("removed")))


def count_repeated_words(
    docs: DataFrame, words: int = 50, home_capacity: int = 128
) -> DataFrame:
    """Count the words covered by repeated n-grams of length ``words``, as ``n_repeated_words`` per ``doc_key``.

    This also catches passages that are too short in bytes to be removed or differ in whitespace. Words are split
    on ASCII whitespace and hashed to 32 bits for the same suffix sort. Documents without repeats are omitted.
    """

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BLOCK_BYTES):
            rows, codes, vocabulary = split_words(batch["text"])
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            yield batch.set_column(
                1,
                "text",
                to_binary_array(
                    hash_strings(vocabulary).astype(np.uint32)[codes], offsets
                ),
            )

    texts = docs.select(doc_key().alias("doc_key"), sanitized_text().alias("text"))
    hashed_texts = texts.mapInArrow(hash_words, "doc_key binary, text binary")
    spans = find_repeats(
        hashed_texts,
        words * _CODE_BYTES,
        home_capacity,
        expected_bytes=total_bytes(docs),
    )
    # Round inwards, since a match may extend partway into an adjacent word's hash by chance.
    start = ceil(col("start") / _CODE_BYTES)
    end = floor(col("end") / _CODE_BYTES)
    spans = spans.withColumns({"start": start, "end": end})
    word_count = aggregate(
        "passages", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return _merge_spans(spans, "passages").select(
        "doc_key", word_count.alias("n_repeated_words")
    )


def find_repeats(
    texts: DataFrame,
    length: int = 400,
    home_capacity: int = 128,
    expected_bytes: int | None = None,
) -> DataFrame:
    """Return possibly overlapping (``doc_key``, ``start``, ``end``) spans covering exactly the repeats in ``text``.

    ``text`` must be binary. Partitioning uses the ``expected_bytes`` estimate, or an extra pass to measure the input.
    """
    if length < 2 * Q or not 1 <= home_capacity < 0xFFFF:
        raise ValueError(
            f"length must be at least {2 * Q}, and home_capacity from 1 to 65,534."
        )
    # Chunks overlap by length - 1 bytes, so each window falls in exactly one chunk.
    starts = sequence(
        lit(0), greatest(F.length("text") - length, lit(0)), lit(_PIECE_BYTES)
    )
    excerpts = texts.withColumn("start", explode(starts))
    excerpts = excerpts.withColumn(
        "text", substring("text", col("start") + 1, _PIECE_BYTES + length - 1)
    )

    assigned_dfs = []
    n_bytes = expected_bytes or total_bytes(texts)
    for q in (length // 2, length):
        routed = materialize(
            _partition_excerpts(excerpts, n_bytes, length, q, home_capacity), "excerpts"
        )
        assigned_dfs.append(routed.filter(col("home") != _CROWDED))
        excerpts = routed.filter(col("home") == _CROWDED).drop("home")
        if not (n_bytes := total_bytes(excerpts)):
            break

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_repeated_spans(table, length)
            for table in _coalesce_small_partitions(iter_sorted_groups(batches, "home"))
        )

    partitioned = reduce(DataFrame.union, assigned_dfs).repartition(
        get_shuffle_partitions(texts.sparkSession), "home"
    )
    return partitioned.sortWithinPartitions("home").mapInArrow(
        sort_suffixes, "doc_key binary, start int, end int"
    )


def _merge_spans(spans: DataFrame, name: str) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into an array of maximal spans."""
    bounds = spans.distinct().groupBy("doc_key")
    bounds = bounds.agg(
        *(sort_array(collect_list(column)).alias(column) for column in ("start", "end"))
    )
    # With starts and ends sorted independently, a new span begins wherever a start exceeds the previous end.
    starts = F.filter("start", lambda start, i: (i == 0) | (start > get("end", i - 1)))
    ends = F.filter(
        "end", lambda end, i: coalesce(get("start", i + 1) > end, lit(True))
    )
    return bounds.select(
        "doc_key", arrays_zip(starts.alias("start"), ends.alias("end")).alias(name)
    )


def _text_as_bytes() -> Column:
    return sanitized_text().cast("binary")


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans.end)
    ends = concat(spans.start, array(F.length(data)))

    def concat_gaps(text: Column) -> Column:
        # array_join only accepts strings. The casts neither validate nor modify the bytes.
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: substring(text, start + 1, end - start).cast("string"),
        )
        return array_join(gaps, "").cast("binary")

    return when(size(spans) == 0, data).otherwise(
        transform(array(data), concat_gaps)[0]
    )


def _partition_excerpts(
    excerpts: DataFrame, n_bytes: int, length: int, q: int, capacity: int
) -> DataFrame:
    """Trim excerpts to the windows whose q-gram repeats, and assign each slice a ``home`` partition key."""

    def slice_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        local_counts, runs = _select_anchors(block, length, q)
        _, counts, partitions = resolve_global_counts(local_counts, responses)
        partitions = np.select(
            [counts == 1, (counts > capacity) & (q < length)],
            [_SINGLE, _CROWDED],
            partitions,
        )[runs.places]
        first_runs = np.flatnonzero(changes(partitions) | changes(runs.rows))
        last_runs = np.append(first_runs, len(partitions))[1:] - 1
        first_runs, last_runs = (
            first_runs[partitions[first_runs] != _SINGLE],
            last_runs[partitions[first_runs] != _SINGLE],
        )

        data, offsets = flatten_bytes(contiguous_column(block, "text"))
        rows = runs.rows[first_runs]
        starts = runs.starts[first_runs]
        sizes = runs.stops[last_runs] - starts + length - 1
        return pa.table(
            {
                "home": partitions[first_runs],
                "doc_key": block["doc_key"].take(rows),
                "start": (
                    block["start"].to_numpy()[rows] + starts - offsets[rows]
                ).astype(np.int32),
                "text": to_binary_array(
                    data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
                ),
            }
        )

    # The second pass only sees frequent passages, which compress so well that they would all land in one task.
    n_tasks = get_shuffle_partitions(excerpts.sparkSession) if q == length else None
    blocks = pack_blocks(excerpts, ["doc_key", "start"], _BLOCK_BYTES, n_tasks)
    n_anchors = 2 * n_bytes // (length - q + 2)
    salt_threshold = capacity if q == length else None
    responses = aggregate_key_counts(
        blocks,
        lambda block: _select_anchors(block, length, q)[0],
        n_anchors,
        label_capacity=salt_threshold,
    )
    return cogroup_with_responses(
        blocks,
        responses,
        slice_block,
        "home long, doc_key binary, start int, text binary",
    )


def _select_anchors(
    block: pa.Table, length: int, q: int
) -> tuple[KeyCounts, _AnchorRuns]:
    """Return a block's anchor q-gram counts, labelled by first text segment, and the window run of each anchor."""
    data, offsets = flatten_bytes(contiguous_column(block, "text"))
    grams = q_grams(data)
    anchors = _sliding_argmin(grams * np.uint64(0x9E3779B97F4A7C15), length - q + 1)

    limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(anchors)] = changes(anchors)
    is_boundary[offsets] = is_boundary[limits] = True
    bounds = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < limits[rows]
    rows = rows[is_valid]
    starts = bounds[:-1][is_valid]
    stops = bounds[1:][is_valid]

    anchors = anchors[starts].astype(np.intp)
    hashes = np.zeros(len(starts), np.uint64)
    for shift in [*range(0, q - Q, Q), q - Q]:
        hashes = mix64(hashes ^ grams[shift:].take(anchors))
    keys, key_indices, counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    segment_bases = (
        decode_binary_column(block, "doc_key", np.uint64)[::2] >> 2
    ).astype(np.int64)
    segment_ids = segment_bases[rows] + (
        (block["start"].to_numpy()[rows] + anchors - offsets[rows]) >> _STRETCH_BITS
    )
    return KeyCounts(
        keys, counts, min_label_per_group(key_indices, segment_ids, len(keys))
    ), _AnchorRuns(rows, starts, stops, key_indices)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window of size ``width``, taking the first on ties."""
    minima = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.uint32)


def _coalesce_small_partitions(partitions: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate small partitions to amortize the overhead of each sort."""
    buffer, n_bytes = [], 0
    for partition in partitions:
        buffer.append(partition)
        n_bytes += partition["text"].nbytes
        if n_bytes >= _SORT_BATCH_BYTES:
            yield pa.concat_tables(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _find_repeated_spans(excerpts: pa.Table, length: int) -> pa.RecordBatch:
    texts = contiguous_column(excerpts, "text").dictionary_encode()
    (data, offsets), codes = flatten_bytes(texts.dictionary), texts.indices.to_numpy()
    is_repeated = np.zeros(len(data), bool)
    is_repeated[find_repeated_suffixes(data, offsets, length)] = True
    # Identical excerpts were deduplicated before sorting, so mark all their windows as repeated.
    duplicate_codes = np.flatnonzero(np.bincount(codes) > 1)
    is_repeated[
        concat_ranges(
            offsets[duplicate_codes], np.diff(offsets)[duplicate_codes] - length + 1
        )
    ] = True

    starts, stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    span_offsets = np.searchsorted(starts, offsets)
    counts = np.diff(span_offsets)[codes]
    rows = np.repeat(np.arange(len(codes)), counts)
    span_indices = concat_ranges(span_offsets[codes], counts)
    shifts = (excerpts["start"].to_numpy() - offsets[codes])[rows]
    return pa.record_batch(
        {
            "doc_key": contiguous_column(excerpts, "doc_key").take(rows),
            "start": (starts[span_indices] + shifts).astype(np.int32),
            "end": (stops[span_indices] + shifts + length - 1).astype(np.int32),
        }
    )
