"""SentencePiece word encoding using only joins and higher-order functions.

Each word's substrings are joined to the piece table, and the matches form the edges of its lattice.
Edges are grouped by word, then a Viterbi pass selects the best edge into each position and backtracks
from the end. Lookback is bounded by the longest piece, so words can be of any length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    broadcast,
    char_length,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    exists,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)

from panelcast.llm.piece_model import MERGE_SHIFT, PieceModel

# Substrings are taken from excerpts of about this many characters, because extraction cost is linear in the offset.
_EXCERPT = 128
_CHUNK_SIZES = (1 << 15, 1 << 10, 1 << 5)


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Replace a normalised, non-empty ``word`` with its token ``ids``. The other columns must form a unique key.

    Edges are grouped by those columns, so input already partitioned by any of them is not shuffled.
    """
    keys = words.drop("word").columns
    chunk_start, excerpt_start, start, end = map(
        col, ("first", "origin", "start", "end")
    )
    spans = words.withColumn(
        "first", explode(sequence(lit(0), char_length("word") - 1, lit(_EXCERPT)))
    )
    spans = spans.withColumn(
        "origin", greatest(chunk_start - model.longest_piece, lit(0))
    )
    spans = spans.withColumn(
        "excerpt",
        substring("word", excerpt_start + 1, chunk_start - excerpt_start + _EXCERPT),
    )
    spans = spans.withColumn(
        "end",
        explode(sequence(chunk_start - excerpt_start + 1, char_length("excerpt"))),
    )
    spans = spans.withColumn(
        "start", explode(sequence(greatest(end - model.longest_piece, lit(0)), end - 1))
    )
    spans = spans.withColumn("piece", substring("excerpt", start + 1, end - start))

    # Broadcast the piece table, which has at most MAX_PIECES rows. Out-of-vocabulary characters are also edges.
    pieces_df = broadcast(model.table(words.sparkSession))
    matches = spans.join(pieces_df.select("piece", "match"), "piece", "left")
    matches = matches.filter(col("match").isNotNull() | (end == start + 1))
    match_key = coalesce(
        "match", -conv(concat(lit("1"), F.hex("piece")), 16, 10).cast("long")
    )

    # Keep only the longest match ending at each position; its piece table row includes all the shorter ones.
    longest_matches = matches.groupBy(*keys, (excerpt_start + end).alias("end")).agg(
        F.max(match_key).alias("match")
    )
    unknown_edge = struct(lit(1), col("match"), lit(model.unknown_cost), lit(0))
    edges = coalesce(
        "edges", array(unknown_edge).cast(pieces_df.schema["edges"].dataType)
    ).alias("edges")
    lattices = longest_matches.join(pieces_df, "match", "left").groupBy(keys)
    lattices = lattices.agg(
        sort_array(collect_list(struct("end", edges))).edges.alias("positions")
    )

    best_edges = (_bpe_best_edges if model.is_bpe else _viterbi_best_edges)(
        col("positions"), model.longest_piece
    )
    return lattices.select(
        *keys, _apply_byte_fallback(_backtrack(best_edges), model).alias("ids")
    )


def _viterbi_best_edges(positions: Column, reach: int) -> Column:
    """Return the last edge of the minimum-cost path to each position. Ties go to the longer edge."""

    def step(prev_states: Column, edges: Column) -> Column:
        def score_path(edge: Column) -> Column:
            cost = element_at(prev_states, -edge.length).cost + edge.cost
            return struct(
                cost.alias("cost"), (-edge.length).alias("back"), edge.alias("edge")
            )

        return array_min(transform(edges, score_path))

    initial_state = struct(
        lit(0).cast("float").alias("cost"),
        lit(0).alias("back"),
        positions[0][0].alias("edge"),
    )
    return _scan(positions, initial_state, step, reach).edge


def _bpe_best_edges(positions: Column, reach: int) -> Column:
    """Return the last edge of the path to each position, following BPE merge order.

    A position's state lists the pieces that end there as merging proceeds, each the right half of the
    next. An edge is appended if its right half is the last piece in that list and its left half, in the
    state at the split point, is either never merged leftwards or merged only after the edge's own merge.
    """

    def step(prev_states: Column, edges: Column) -> Column:
        def try_merge(state: Column, edge: Column) -> Column:
            left_length = edge.length - edge.right
            left_state = element_at(prev_states, -edge.right)

            def is_later_merge(competing_edge: Column) -> Column:
                return (competing_edge.right == left_length) & (
                    edge.cost + (competing_edge.length - left_length) * MERGE_SHIFT
                    < competing_edge.cost
                )

            is_left_available = (
                element_at(left_state, -1).length == left_length
            ) | exists(left_state, is_later_merge)
            can_merge = (element_at(state, -1).length == edge.right) & is_left_available
            return when(can_merge, concat(state, array(edge))).otherwise(state)

        return aggregate(edges, array(edges[0]), try_merge)

    return transform(
        _scan(positions, positions[0], step, reach), lambda state: element_at(state, -1)
    )


def _backtrack(best_edges: Column) -> Column:
    """Backtrack along the best edges from the last position and return the path's ids in forward order."""

    def step(states: Column, edge: Column) -> Column:
        to_skip = element_at(states, -1).skip
        next_skip = when(to_skip == 0, edge.length).otherwise(to_skip) - 1
        return struct(next_skip.alias("skip"), when(to_skip == 0, edge.id).alias("id"))

    initial_state = struct(lit(0).alias("skip"), lit(None).cast("long").alias("id"))
    return reverse(array_compact(_scan(reverse(best_edges), initial_state, step, 1).id))


def _scan(
    items: Column,
    initial_state: Column,
    step: Callable[[Column, Column], Column],
    reach: int,
) -> Column:
    """Fold ``items`` and return the state after each. ``step`` receives an array ending with the last ``reach`` states.

    Appending to an array copies it, so long inputs are folded in nested chunks and each chunk's
    states are appended in a single operation.
    """

    def fold(
        segment: Column, prev_states: Column, chunk_sizes: tuple[int, ...]
    ) -> Column:
        def append_state(states: Column, item: Column) -> Column:
            return concat(states, array(step(states, item)))

        def append_chunk(states: Column, chunk_start: Column) -> Column:
            recent_states = F.slice(states, -least(size(states), lit(reach)), reach)
            chunk = F.slice(segment, chunk_start, chunk_sizes[0])
            return concat(
                states,
                _evaluate_once(
                    chunk,
                    lambda chunk_items: fold(
                        chunk_items, recent_states, chunk_sizes[1:]
                    ),
                ),
            )

        if chunk_sizes:
            states = aggregate(
                sequence(lit(1), size(segment), lit(chunk_sizes[0])),
                prev_states,
                append_chunk,
            )
        else:
            states = aggregate(segment, prev_states, append_state)
        return F.slice(states, -size(segment), size(segment))

    def scan(all_items: Column) -> Column:
        unchunked, chunked = (
            fold(all_items, array(initial_state), chunk_sizes)
            for chunk_sizes in ((), _CHUNK_SIZES)
        )
        return when(size(all_items) <= _EXCERPT, unchunked).otherwise(chunked)

    return _evaluate_once(items, scan)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once no matter how often ``func`` references it."""
    return element_at(transform(array(value), func), 1)


def _apply_byte_fallback(piece_ids: Column, model: PieceModel) -> Column:
    if not model.byte_ids:
        return transform(
            piece_ids,
            lambda piece_id: when(piece_id < 0, model.unknown_id).otherwise(
                piece_id.cast("int")
            ),
        )

    def expand_piece(piece_id: Column) -> Column:
        hex_bytes = regexp_extract_all(substr(F.hex(-piece_id), lit(2)), lit(".."), 0)
        byte_ids = transform(
            hex_bytes,
            lambda byte: get(lit(model.byte_ids), conv(byte, 16, 10).cast("int")),
        )
        return when(piece_id < 0, byte_ids).otherwise(array(piece_id.cast("int")))

    return flatten(transform(piece_ids, expand_piece))
