"""Build a prefix trie over conversation turns to measure the savings from prefix sharing.

1. Each conversation is encoded as a path of turn digests. Sorting by path makes each node's conversations
   contiguous, so they can be range-partitioned into bounded shards, even within hot prefixes or duplicates.
2. Each task dictionary-encodes its shard's turns, inserts the paths into a ternary search tree, and
   aggregates conversation, child and leaf counts and saved bytes in one traversal.
3. Only nodes on a shard's first or last path can span shards. Each shard also receives the preceding path
   and counts only what is new relative to it, so these boundary nodes can be merged by summing.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    min_by,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from panelcast.llm.arrays import contiguous_column, flatten_bytes, lengths_to_offsets
from panelcast.llm.ordering import with_offsets
from panelcast.llm.tables import materialize, sanitized_text
from panelcast.llm.ternary_tree import ROOT, TernaryTree

SHARD_TURNS = 1 << 14

_DIGEST_BYTES = 16
_DIGESTS_PER_BATCH = 4096
_SUM_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
_SHARD_NODE_SCHEMA = (
    "shard long, node long, parent long, depth long, conv_id long, parent_conv_id long, "
    f"{', '.join(f'{name} long' for name in _SUM_COLUMNS)}, ending array<long>, boundary binary, below_boundary boolean"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns, keyed by ``depth`` and its minimum ``conv_id``.

    ``nodes`` also has ``parent_conv_id`` (null for the root, which has no turn), ``n_convs`` and
    ``n_children``. Over a node and its descendants, ``n_leaves`` counts the leaves and ``saved_bytes``
    sums the text size of each node's last turn multiplied by ``n_convs - 1``.

    ``endings`` lists the ``conv_ids`` that end at a node in ascending order, in one bounded row per ``shard``.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
) -> PrefixTrie:
    """Build the trie from ``conv_id``, ``turn``, ``role`` and ``text`` rows. It is empty without conversations.

    Turns are sorted by ``turn`` (nulls first), then role and text; duplicate rows count as separate turns. A null
    role or text is treated as empty. Rows with a null ``conv_id`` form one conversation, which is counted but
    only keys nodes it does not share. Ids found only in ``conversations`` are conversations with no turns.
    Turns are compared by SHA-256 truncated to 128 bits. ``shard_turns`` limits the tree size per task,
    excluding the task's last conversation, and does not affect the result.
    """
    if shard_turns < 1:
        raise ValueError("shard_turns must be positive.")
    shards = _range_partition_paths(_build_paths(turns, conversations), shard_turns)
    shard_nodes = materialize(
        shards.groupBy("shard").applyInArrow(_build_shard_nodes, _SHARD_NODE_SCHEMA),
        "shard-nodes",
    )
    interior = shard_nodes.filter(col("boundary").isNull())
    partials = shard_nodes.filter(col("boundary").isNotNull())

    # Use the first shard containing a boundary node to look up its parent.
    merged = partials.groupBy("boundary", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        F.min("shard").alias("shard"),
        min_by("parent", "shard").alias("parent"),
    )
    merged = materialize(merged, "boundary-nodes")
    partials = partials.drop("conv_id").join(
        merged.select("boundary", "conv_id"), "boundary"
    )

    # Include the shard in the join key to avoid skew: the root may be the parent of most nodes.
    columns = ["conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS]
    parents = partials.selectExpr(
        "shard", "node AS parent", "conv_id AS parent_conv_id"
    )
    unresolved = interior.filter("below_boundary").select(merged.columns).union(merged)
    resolved = unresolved.join(parents, ["shard", "parent"], "left").select(columns)
    terminal_nodes = interior.unionByName(partials).filter(size("ending") > 0)
    return PrefixTrie(
        interior.filter("NOT below_boundary").select(columns).union(resolved),
        terminal_nodes.select(
            "conv_id", "depth", "shard", col("ending").alias("conv_ids")
        ),
    )


def with_terminal_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-separated ids ending at each node.

    SHA-256 cannot be merged from partial results, so a node's rows from all shards stream through one hasher.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(_stream_digests(batches), _DIGESTS_PER_BATCH):
            conv_ids, depths, digests = zip(*rows, strict=True)
            yield pa.record_batch(
                {
                    "its_id": pa.array(conv_ids, pa.int64()),
                    "its_depth": depths,
                    "digest": digests,
                }
            )

    id_lists = trie.endings.withColumn(
        "conv_ids", array_join(col("conv_ids").cast("array<string>"), ",")
    )
    id_lists = id_lists.filter(col("conv_ids") != "").repartition("conv_id", "depth")
    id_lists = id_lists.sortWithinPartitions("conv_id", "depth", "shard")
    digests = id_lists.mapInArrow(
        hash_partition, "its_id long, its_depth long, digest string"
    )
    nodes = trie.nodes.join(
        digests, expr("conv_id = its_id AND depth = its_depth"), "left"
    )
    return nodes.select(
        *trie.nodes.columns, coalesce("digest", sha2(lit(""), 256)).alias("ends_sha256")
    )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per ``conv_id`` with its ``path`` of concatenated turn digests and its text ``sizes``."""
    conv_id = col("conv_id").cast("long").alias("conv_id")
    turns = turns.select(
        conv_id,
        "turn",
        sanitized_text("role").alias("role"),
        sanitized_text().alias("text"),
    )
    length_prefixed = concat(octet_length("role"), lit(":"), "role", "text")
    digest = unhex(substring(sha2(length_prefixed, 256), 1, 2 * _DIGEST_BYTES))

    # Only shuffle the text where it is needed as a tiebreaker.
    ties = (
        turns.groupBy(xxhash64("conv_id", "turn").alias("tie"))
        .count()
        .filter("count > 1")
        .select("tie")
    )
    turns = turns.join(
        materialize(ties, "tied-turns"),
        xxhash64("conv_id", "turn") == col("tie"),
        "left",
    )
    tiebreaker = when(col("tie").isNotNull(), struct("role", "text"))
    step = struct(
        "turn",
        tiebreaker.alias("wording"),
        digest.alias("digest"),
        octet_length("text").alias("size"),
    )
    steps = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    sorted_steps = steps.groupBy("conv_id").agg(
        sort_array(collect_list("step")).alias("steps")
    )
    # array_join only accepts strings. The casts neither validate nor modify the bytes.
    path = array_join(col("steps.digest").cast("array<string>"), "").cast("binary")
    return sorted_steps.select(
        "conv_id", path.alias("path"), col("steps.size").alias("sizes")
    )


def _range_partition_paths(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Assign each path to a ``shard``, replicating each shard's last path to the next as its ``predecessor``."""
    weight = size("sizes") + 1
    positioned = with_offsets(paths, ["path", "conv_id"], weight).withColumn(
        "end", col("offset") + weight
    )
    current_shard, next_shard = (
        expr(f"{bound} div {shard_turns}") for bound in ("offset", "end")
    )
    is_predecessor = (next_shard > current_shard) & (col("end") < col("total"))
    shards = when(is_predecessor, array(current_shard, next_shard)).otherwise(
        array(current_shard)
    )
    positioned = positioned.select(
        *paths.columns, posexplode(shards).alias("copy", "shard")
    )
    return positioned.select(
        *paths.columns, "shard", (col("copy") > 0).alias("predecessor")
    )


def _build_shard_nodes(key: tuple, rows: pa.Table) -> pa.Table:
    """Build the trie nodes of one shard, with their partial aggregates."""
    predecessor = rows.filter(rows["predecessor"])["path"].to_pylist()
    rows = rows.filter(pc.invert(rows["predecessor"])).sort_by(
        [("path", "ascending"), ("conv_id", "ascending")]
    )
    paths = contiguous_column(rows, "path")
    conv_ids = contiguous_column(rows, "conv_id")

    data, offsets = flatten_bytes(paths)
    _, first_indices, turn_ids = np.unique(
        data.view(f"S{_DIGEST_BYTES}"), return_index=True, return_inverse=True
    )
    turn_ids, tree = turn_ids.tolist(), TernaryTree()
    terminals = np.array(
        tree.insert_sorted(
            [turn_ids[start:stop] for start, stop in pairwise(offsets // _DIGEST_BYTES)]
        )
    )
    # The root has no text, so its symbol (-1) indexes the appended 0.
    sizes = np.append(
        contiguous_column(rows, "sizes").flatten().to_numpy()[first_indices], 0
    )[tree.symbols].tolist()

    edges = list(tree.edges())
    parents = [-1] * len(tree)
    depths = [0] * len(tree)
    for node, parent in edges:
        parents[node], depths[node] = parent, depths[parent] + 1
    first_path = paths[0].as_py()
    last_path = paths[-1].as_py()
    inherited = (
        _path_from_root(terminals[0], parents)[
            : 1 + _common_prefix_length(predecessor[0], first_path)
        ]
        if predecessor
        else []
    )
    prev_leaf = (
        inherited[-1] if predecessor and first_path.startswith(predecessor[0]) else None
    )
    boundary_keys = _prefix_keys(inherited, first_path) | _prefix_keys(
        _path_from_root(terminals[-1], parents), last_path
    )

    id_order = pc.sort_indices(conv_ids).to_numpy()
    min_indices, sums = _aggregate_subtrees(
        edges, terminals[id_order].tolist(), sizes, set(inherited), prev_leaf
    )
    min_conv_ids = conv_ids.take(id_order[min_indices])
    parents = np.array(parents)
    ending_ids = conv_ids.take(np.argsort(terminals, kind="stable"))
    return pa.table(
        {
            "shard": pa.repeat(key[0], len(tree)),
            "node": np.arange(len(tree)),
            "parent": parents,
            "depth": depths,
            "conv_id": min_conv_ids,
            "parent_conv_id": min_conv_ids.take(pa.array(parents, mask=parents < 0)),
            **dict(zip(_SUM_COLUMNS, sums, strict=True)),
            "ending": pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(terminals, minlength=len(tree))),
                ending_ids,
            ),
            "boundary": pa.array(map(boundary_keys.get, range(len(tree))), pa.binary()),
            "below_boundary": np.isin(parents, list(boundary_keys)),
        }
    )


def _aggregate_subtrees(
    edges: list[tuple[int, int]],
    terminals: list[int],
    sizes: list[int],
    inherited: set[int],
    prev_leaf: int | None,
) -> tuple[list[int], list[list[int]]]:
    """Compute each subtree's minimum index into ``terminals`` and its ``_SUM_COLUMNS``, bottom-up.

    An earlier shard already counted the ``inherited`` nodes as children and excluded their first conversation
    from the savings. It also counted ``prev_leaf`` as a leaf, which is subtracted if that node has a child here.
    """
    min_indices = [len(terminals)] * len(sizes)
    n_convs, n_children, n_leaves, saved_bytes = (
        [0] * len(sizes) for _ in _SUM_COLUMNS
    )
    for index, node in enumerate(terminals):
        min_indices[node] = min(min_indices[node], index)
        n_convs[node] += 1
    for node, parent in [*reversed(edges), (ROOT, None)]:
        is_new = node not in inherited
        saved_bytes[node] += (n_convs[node] - is_new) * sizes[node]
        n_leaves[node] += -(node == prev_leaf) if n_children[node] else is_new
        if parent is not None:
            min_indices[parent] = min(min_indices[parent], min_indices[node])
            n_convs[parent] += n_convs[node]
            n_children[parent] += is_new
            n_leaves[parent] += n_leaves[node]
            saved_bytes[parent] += saved_bytes[node]
    return min_indices, [n_convs, n_children, n_leaves, saved_bytes]


def _path_from_root(node: int, parents: list[int]) -> list[int]:
    """Return the nodes from the root to ``node``, inclusive."""
    path_nodes = [int(node)]
    while path_nodes[-1] != ROOT:
        path_nodes.append(parents[path_nodes[-1]])
    return path_nodes[::-1]


def _common_prefix_length(path: bytes, other: bytes) -> int:
    length = min(len(path), len(other))
    mismatches = np.frombuffer(path, np.uint8, length) != np.frombuffer(
        other, np.uint8, length
    )
    return int(np.append(mismatches, True).argmax()) // _DIGEST_BYTES


def _prefix_keys(path_nodes: list[int], path: bytes) -> dict[int, bytes]:
    """Map each node on a path to the digest of its prefix, a key that is stable across shards."""
    keys, hasher = {}, hashlib.sha256()
    for depth, node in enumerate(path_nodes):
        keys[node] = hasher.digest()
        hasher.update(path[depth * _DIGEST_BYTES : (depth + 1) * _DIGEST_BYTES])
    return keys


def _stream_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, str]]:
    columns = ("conv_id", "depth", "conv_ids")
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in columns), strict=True)
    )
    for node_key, group in groupby(rows, lambda row: row[:2]):
        hasher = hashlib.sha256(next(group)[2].encode())
        for *_, id_list in group:
            hasher.update(f",{id_list}".encode())
        yield *node_key, hasher.hexdigest()
