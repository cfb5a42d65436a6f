"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Shingles are sorted by ascending document frequency. Documents with too many unique shingles to
   reach the similarity threshold are pruned, and identical sets are deduplicated before the join.
2. Prefix filtering: two matching sets share two shingles in their prefixes. As in the size-aware
   join of Deng, Tao and Li, small sets generate candidates among themselves by enumerating the
   2-subsets of their prefixes, and large sets find candidates of any size by scanning inverted lists.
   The size boundary between small and large sets is chosen to minimize estimated cost.
3. Inverted lists are never exploded into pairs. Lists with the same head set are merged, long lists are
   split into chunks, and each task counts the overlaps between two chunks and returns a spanning forest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    first,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from panelcast.llm.arrays import (
    to_binary_array,
    changes,
    contiguous_column,
    hash_strings,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    iter_sorted_groups,
    split_words,
)
from panelcast.llm.blocks import (
    KeyCounts,
    resolve_global_counts,
    pack_blocks,
    aggregate_key_counts,
    cogroup_with_responses,
)
from panelcast.llm.components import connected_components
from panelcast.llm.overlaps import count_overlaps, find_component_roots
from panelcast.llm.tables import (
    doc_id,
    doc_key,
    split_by_keys,
    materialize,
    total_bytes,
    sanitized_text,
)
from panelcast.operators.joins import fits_broadcast
from panelcast.session import get_shuffle_partitions

_BLOCK_BYTES = 4 << 20
_BYTES_PER_WORD = 6
_SUBSET_SIZE = 2
# Generating and shuffling one subset row costs about as much as scanning this many inverted list entries.
_SUBSET_COST = 256
_MAX_SIZE_BOUNDARY = 1024
# A set takes one chunk slot per this many shingles, which bounds the chunk size in bytes.
_SHINGLES_PER_SLOT = 512
# Below this chunk size, replicating sets would cost more than comparing them.
_MIN_CHUNK_SETS = 192
_SETS_PER_STRIP = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for linking two documents.

    Text is split on ASCII whitespace and only A to Z are lowercased. Text shorter than the shingle size
    produces one shingle. Text with no words produces an empty set and never matches.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100.")

    def links(self, overlap, size, other_size):
        """Return whether two sets meet the similarity threshold. Accepts integer columns or arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap a set of the given size needs to match any other set."""
        return -(-self.percent * size // 100)


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
    size_boundary: int | None = None,
    chunk_sets: int = 1024,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``doc_key``, ``n_shingles``, ``component_id`` and ``is_first``.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and is null only if all its IDs are null.
    ``is_first`` flags that document. Ties are broken by minimum ``doc_key``, and duplicate rows share the flag.

    ``count_links`` adds ``n_links``, the number of other rows that match the document. This requires
    comparing every pair of distinct near-duplicates in a group. When it is disabled, sets that match
    the group's head set are not compared with each other.

    ``size_boundary`` overrides the cost-based boundary between small and large sets. ``chunk_sets`` is the
    number of sets a task holds at a time. Neither affects the result.
    """
    doc_sets = materialize(build_shingle_sets(docs, similarity), "shingle-sets")
    sets = materialize(_deduplicate_sets(doc_sets), "distinct-sets")
    inverted_lists = _build_merged_inverted_lists(
        sets, choose_size_boundary(sets) if size_boundary is None else size_boundary
    )
    edges = _scan_inverted_lists(
        inverted_lists, sets, similarity, count_links, chunk_sets
    )

    roots = connected_components(
        edges.select(col("set_id").alias("a"), col("linked_to").alias("b"))
    )
    degrees = edges.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    set_components = sets.join(roots.toDF("set_id", "root"), "set_id", "left").join(
        degrees, "set_id", "left"
    )
    set_components = set_components.select(
        "set_key",
        "first",
        coalesce("root", "set_id").alias("root"),
        (col("copies") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
    )
    first_docs = materialize(
        set_components.groupBy("root").agg(F.min("first").alias("first")),
        "first-documents",
    )
    set_components = set_components.drop("first").join(first_docs, "root")

    is_pruned = col("root").isNull()
    return doc_sets.join(set_components, "set_key", "left").select(
        "doc_id",
        "doc_key",
        col("size").alias("n_shingles"),
        when(is_pruned, col("doc_id"))
        .otherwise(col("first.doc_id"))
        .alias("component_id"),
        (is_pruned | (col("doc_key") == col("first.doc_key"))).alias("is_first"),
        *([coalesce("n_links", lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first document in each connected component, preserving all columns and dropping duplicate rows.

    Only candidate duplicates are shuffled for the final anti join.
    """
    doc_flags = (
        jaccard_join(docs, similarity, count_links=False)
        .groupBy("doc_key", "is_first")
        .count()
    )
    duplicate_keys = materialize(
        doc_flags.filter(~col("is_first") | (col("count") > 1)).drop("count"), "surplus"
    )
    candidate_docs, passthrough_docs = split_by_keys(docs, duplicate_keys)
    keyed_docs = candidate_docs.select(
        doc_key().alias("doc_key"), struct("*").alias("row")
    )
    deduped_docs = keyed_docs.join(
        duplicate_keys.filter("NOT is_first"), "doc_key", "left_anti"
    ).dropDuplicates(["doc_key"])
    return passthrough_docs.union(deduped_docs.select("row.*"))


def build_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build each document's shingle set, summarized by its ``size`` and a 128-bit ``set_key``.

    For sets that could match another, ``shingles`` contains the 64-bit hashes of the shingles shared with
    other documents, rarest first. The first ``prefix_size`` hashes form the prefix, and ``scan_cost`` is an
    upper bound on the total length of their inverted lists. For all other sets, ``shingles`` is empty.
    """

    def count_shingles(block: pa.Table) -> KeyCounts:
        return _hash_shingles(contiguous_column(block, "text"), similarity.words)[0]

    def build_sorted_sets(block: pa.Table, responses: pa.Table) -> pa.Table:
        local_counts, rows, codes = _hash_shingles(
            contiguous_column(block, "text"), similarity.words
        )
        shingles = local_counts.keys[codes]
        frequencies = resolve_global_counts(local_counts, responses).counts[codes]
        sizes = np.bincount(rows, minlength=len(block))
        set_keys = np.zeros((len(block), 2), np.uint64)
        set_keys[sizes > 0] = np.add.reduceat(
            np.stack([shingles, mix64(shingles)], 1), np.flatnonzero(changes(rows))
        )

        overlap_slack = np.bincount(
            rows[frequencies > 1], minlength=len(block)
        ) - similarity.least_overlap(sizes)
        shared_indices = np.flatnonzero((frequencies > 1) & (overlap_slack >= 0)[rows])
        shared_indices = shared_indices[
            np.lexsort((frequencies[shared_indices], rows[shared_indices]))
        ]
        offsets = np.searchsorted(rows[shared_indices], np.arange(len(block) + 1))
        prefix_sizes = np.clip(overlap_slack + _SUBSET_SIZE, 0, np.diff(offsets))
        cumulative_costs = lengths_to_offsets(frequencies[shared_indices])
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "doc_key": block["doc_key"],
                "set_key": to_binary_array(
                    set_keys.ravel(), 2 * np.arange(len(block) + 1)
                ),
                "size": sizes,
                "shingles": pa.ListArray.from_arrays(
                    offsets, shingles[shared_indices].view(np.int64)
                ),
                "prefix_size": prefix_sizes.astype(np.int32),
                "scan_cost": cumulative_costs[offsets[:-1] + prefix_sizes]
                - cumulative_costs[offsets[:-1]],
            }
        )

    texts = docs.select(
        doc_id(), doc_key().alias("doc_key"), sanitized_text().alias("text")
    )
    blocks = pack_blocks(texts, ["doc_id"], _BLOCK_BYTES)
    # Overestimated counts retain a few unnecessary shingles but never cause a missed match.
    shingle_counts = aggregate_key_counts(
        blocks, count_shingles, total_bytes(docs) // _BYTES_PER_WORD, np.uint32
    )
    set_schema = "set_key binary, size long, shingles array<long>, prefix_size int, scan_cost long"
    return cogroup_with_responses(
        blocks,
        shingle_counts,
        build_sorted_sets,
        f"doc_id long, doc_key binary, {set_schema}",
    )


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the small-set size limit that minimizes the total cost of subset enumeration and list scans."""
    prefix_size = col("prefix_size").cast("double")
    cost_delta = F.sum(
        _SUBSET_COST * prefix_size * (prefix_size - 1) / 2 - col("scan_cost")
    )
    deltas_by_size = (
        sets.filter(col("size") <= _MAX_SIZE_BOUNDARY).groupBy("size").agg(cost_delta)
    )
    sizes, cost_deltas = zip((0, 0.0), *sorted(deltas_by_size.collect()), strict=True)
    return sizes[np.cumsum(cost_deltas).argmin()]


def _hash_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[KeyCounts, np.ndarray, np.ndarray]:
    """Return shingle hashes with document frequencies, and the sorted, distinct (text index, hash index) pairs."""
    rows, codes, vocabulary = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than the shingle size still produces a shingle.
    padded = np.zeros(len(rows) + shingle_size * len(texts), np.uint64)
    padded[np.arange(len(rows)) + shingle_size * rows] = hash_strings(vocabulary)[codes]
    hashes = padded
    for shift in range(1, shingle_size):
        hashes = mix64(hashes[:-1]) + padded[shift:]
    word_counts = np.bincount(rows, minlength=len(texts))
    n_windows = np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    keys, key_indices = np.unique(
        hashes[
            concat_ranges(
                lengths_to_offsets(word_counts + shingle_size)[:-1], n_windows
            )
        ],
        return_inverse=True,
    )

    pairs = np.sort(np.repeat(np.arange(len(texts)) << 32, n_windows) | key_indices)
    pairs = pairs[changes(pairs)]
    rows = pairs >> 32
    key_indices = pairs & 0xFFFFFFFF
    return KeyCounts(keys, np.bincount(key_indices)), rows, key_indices


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    first_doc = F.min(
        struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key")
    )
    set_columns = [
        first(name).alias(name)
        for name in ("size", "shingles", "prefix_size", "scan_cost")
    ]
    sets = doc_sets.filter(col("prefix_size") > 0).groupBy("set_key")
    sets = sets.agg(count("*").alias("copies"), first_doc.alias("first"), *set_columns)
    return sets.withColumn("set_id", monotonically_increasing_id())


def _build_merged_inverted_lists(sets: DataFrame, size_boundary: int) -> DataFrame:
    """Pair each ``set_id`` with the ``head`` (minimum set ID) of every inverted list where it may have a match."""
    # A set whose prefix covers all its shingles may match on just one, which subset enumeration would miss.
    is_small = col("size").between(_SUBSET_SIZE, size_boundary) & (
        col("prefix_size") < F.size("shingles")
    )
    prefixes = sets.select(
        "set_id",
        is_small.alias("small"),
        F.slice("shingles", 1, col("prefix_size")).alias("prefix"),
    )

    def hash_pairs_ending_with(shingle: Column, index: Column) -> Column:
        return transform(
            F.slice("prefix", 1, index),
            lambda prev_shingle: xxhash64(prev_shingle, shingle),
        )

    # Every set is indexed, but a shingle's inverted list only needs scanning if it contains a large set.
    subsets = when(
        col("small"), flatten(transform("prefix", hash_pairs_ending_with))
    ).otherwise(array())
    entries = prefixes.select(
        "*", posexplode(concat("prefix", subsets)).alias("place", "key")
    )
    is_probe = ~col("small") | (col("place") >= F.size("prefix"))
    entries = entries.select("key", "set_id", is_probe.alias("searches"))

    heads = entries.groupBy("key").agg(
        F.min("set_id").alias("head"),
        ((count("*") > 1) & bool_or("searches")).alias("scanned"),
    )
    heads = materialize(heads.filter("scanned").drop("scanned"), "list-heads")
    return materialize(
        entries.join(heads, "key").select("head", "set_id").distinct(), "lists"
    )


def _scan_inverted_lists(
    inverted_lists: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    chunk_sets: int,
) -> DataFrame:
    """Return edges (``set_id``, ``linked_to``, ``n_links``) that span every component and count each match once."""
    sets = sets.select("set_id", "size", "copies", "shingles")
    heads_by_set = inverted_lists.groupBy("set_id").agg(
        collect_list("head").alias("heads")
    )
    # Force a sort-merge join: near-duplicates compress about 100x, so on-disk size could trigger an unsafe broadcast.
    entries = sets.join(heads_by_set.hint("merge"), "set_id").withColumn(
        "head", explode("heads")
    )
    if count_links:
        entries = materialize(entries.withColumn("settled", lit(False)), "entries")
    else:
        heads = sets.select("set_id", "size", "shingles").toDF(
            "head", "head_size", "head_shingles"
        )
        heads = materialize(
            heads.join(inverted_lists.select("head").distinct(), "head", "left_semi"),
            "head-sets",
        ).hint("merge")
        overlap = F.size(array_intersect("shingles", "head_shingles")).cast("long")
        matches_head = similarity.links(overlap, col("size"), col("head_size"))
        entries = materialize(
            entries.join(heads, "head").select(
                *entries.columns, matches_head.alias("settled")
            ),
            "entries",
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_pair in iter_sorted_groups(batches, "head", "low", "high"):
            yield _link_chunks(chunk_pair, similarity, count_links)
        release_memory()

    chunk_pairs = _pair_chunks(entries, chunk_sets).repartition(
        get_shuffle_partitions(sets.sparkSession), "head", "low", "high"
    )
    chunk_pairs = chunk_pairs.sortWithinPartitions("head", "low", "high", "set_id")
    edges = chunk_pairs.mapInArrow(
        scan_partition, "set_id long, linked_to long, n_links long"
    )
    return materialize(
        edges.union(entries.filter("settled").select("set_id", "head", lit(0))), "links"
    )


def _pair_chunks(entries: DataFrame, chunk_sets: int) -> DataFrame:
    """Hash-partition each list into chunks and replicate each entry to every (``low``, ``high``) pair with its chunk.

    ``settled`` entries already match the head. They go in the last chunks, which are not compared with each other.
    To limit skew, chunks are sized so that a pair accounts for at most half of a task's share of all comparisons.
    """
    slots = ceil(col("size") / _SHINGLES_PER_SLOT)
    is_settled = col("settled")
    conditions = {"open": ~is_settled, "settled": is_settled}
    list_sizes = entries.groupBy("head").agg(
        *(
            count_if(condition).alias(f"{status}_sets")
            for status, condition in conditions.items()
        ),
        *(
            F.sum(when(condition, slots).otherwise(0)).cast("double").alias(status)
            for status, condition in conditions.items()
        ),
    )
    list_sizes = materialize(list_sizes.filter(col("open_sets") > 0), "list-sizes")
    n_comparisons = (
        list_sizes.agg(expr("sum(open * (open / 2 + settled))")).first()[0] or 0
    )
    target_slots = math.sqrt(
        n_comparisons / (2 * get_shuffle_partitions(entries.sparkSession))
    )
    chunk_slots = min(max(target_slots, _MIN_CHUNK_SETS), chunk_sets)
    chunk_counts = [
        least(f"{status}_sets", ceil(col(status) / chunk_slots)).alias(f"n_{status}")
        for status in conditions
    ]
    chunk_counts = list_sizes.select("head", *chunk_counts)
    entries = entries.join(
        chunk_counts.hint("broadcast" if fits_broadcast(chunk_counts) else "merge"),
        "head",
    )

    set_hash = xxhash64("set_id")
    n_open = col("n_open")
    n_settled = col("n_settled")
    chunk = when(is_settled, n_open + pmod(set_hash, n_settled)).otherwise(
        pmod(set_hash, n_open)
    )
    other_chunks = sequence(
        lit(0), when(is_settled, n_open).otherwise(n_open + n_settled) - 1
    )
    entries = entries.withColumn("chunk", chunk).withColumn(
        "other", explode(other_chunks)
    )
    pair_columns = [
        least("chunk", "other").alias("low"),
        greatest("chunk", "other").alias("high"),
    ]
    return entries.select(
        "head", *pair_columns, "chunk", "set_id", "size", "copies", "shingles", "heads"
    )


def _link_chunks(
    chunk_pair: pa.Table, similarity: SimilarityConfig, count_links: bool
) -> pa.RecordBatch:
    chunks, ids, sizes, copies = (
        chunk_pair[name].to_numpy() for name in ("chunk", "set_id", "size", "copies")
    )
    left, right = (
        np.flatnonzero(chunks == chunk_pair[side][0].as_py())
        for side in ("low", "high")
    )
    overlaps = count_overlaps(contiguous_column(chunk_pair, "shingles"), left, right)
    is_match = similarity.links(overlaps, sizes[left, None], sizes[right])
    if np.array_equal(left, right):
        is_match = np.triu(is_match, 1)
    if count_links:
        # A pair of sets can appear in several lists. Count it only in the list with the smallest head.
        is_match &= (
            count_overlaps(
                contiguous_column(chunk_pair, "heads"),
                left,
                right,
                below=chunk_pair["head"][0].as_py(),
            )
            == 0
        )

    # Reduce each batch of rows to a spanning forest immediately, since near-duplicates form an almost complete graph.
    roots = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    for start in range(0, len(left), _SETS_PER_STRIP):
        rows, columns = np.nonzero(is_match[start : start + _SETS_PER_STRIP])
        src = np.append(left[start + rows], right[columns])
        dst = np.append(right[columns], left[start + rows])
        n_links += np.bincount(src, copies[dst], len(ids)).astype(np.int64)
        roots = find_component_roots(len(ids), roots[src], roots[dst])[roots]
    return pa.record_batch(
        {"set_id": ids, "linked_to": ids[roots], "n_links": n_links}
    ).filter(n_links > 0)
