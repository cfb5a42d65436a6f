"""Tests for the prefix trie against a brute-force dictionary of all prefixes. The chat turns are synthetic."""

import math
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from panelcast.llm.prefix_trie import build_prefix_trie, with_terminal_digests
from panelcast.llm.queries import conversation_prefixes
from panelcast.llm.tables import SCHEMAS
from panelcast.llm.ternary_tree import ROOT, TernaryTree
from panelcast.session import create_local_df
from tests.llm.brute_force import (
    group_turns_by_conversation,
    sha256_hex,
    build_trie_nodes,
)


def collect_trie_nodes(
    spark, turns: list[tuple], empty_conv_ids: list[int] = (), **options
) -> list[tuple]:
    turns_df = create_local_df(spark, turns, SCHEMAS["conversations"]).repartition(3)
    turns_df = turns_df.withColumns(
        dict.fromkeys(("tie", "step", "path", "shard", "offset", "depth"), lit("extra"))
    )
    trie = build_prefix_trie(
        turns_df,
        create_local_df(
            spark, [(conv_id,) for conv_id in empty_conv_ids], "conv_id long"
        ),
        **options,
    )
    return sorted(map(tuple, with_terminal_digests(trie).collect()), key=repr)


def test_trie_matches_hand_computed_example(spark):
    turns = [(1, 0, "user", "hé"), (1, 1, "bot", "yes"), (2, 0, "user", "hé")]
    turns += [(10, 5, "user", "hé"), (3, 0, "bot", "hé")]
    assert set(collect_trie_nodes(spark, turns, [7], shard_turns=2)) == {
        (1, 0, None, 5, 2, 2, 6, sha256_hex("7")),
        (1, 1, 1, 3, 1, 1, 6, sha256_hex("2,10")),
        (1, 2, 1, 1, 0, 1, 0, sha256_hex("1")),
        (3, 1, 1, 1, 0, 1, 0, sha256_hex("3")),
    }


def test_conversation_prefixes_matches_brute_force_on_sample_data(spark, data_dir):
    turns = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/conversations.parquet").to_pylist()
    ]
    nodes = conversation_prefixes(spark, data_dir).collect()
    assert sorted(map(tuple, nodes), key=repr) == build_trie_nodes(
        group_turns_by_conversation(turns)
    )


@pytest.mark.parametrize("shard_turns", [1, 23, 100_000])
def test_trie_is_independent_of_shard_size(spark, shard_turns, many_partitions):
    rng = random.Random(shard_turns)
    turns = [
        (conv_id, turn, rng.choice(["user", "bot"]), rng.choice(["a", "bb"]))
        for conv_id in range(-20, 130)
        for turn in range(rng.randrange(6))
    ]
    turns += [
        (conv_id, turn, "user", "a") for conv_id in range(200, 300) for turn in range(2)
    ]
    turns += [
        (conv_id, turn, "user", "a")
        for conv_id in (400, 401)
        for turn in range(700 + conv_id)
    ]
    turns += [
        (500, None, None, None),
        (500, 1, "ab", "c"),
        (501, 9, "", ""),
        (501, 10, "a", "bc"),
    ]
    turns += [(502, 0, "", "é" * 200_000), (None, 0, "user", "a"), (None, 1, "", "z")]
    turns += [(503, 0, "user", text) for text in ("bb", "a", "a", None, "c")]
    maybe_empty_conv_ids = list(range(-20, 130, 2))
    expected = build_trie_nodes(
        {conv_id: [] for conv_id in maybe_empty_conv_ids}
        | group_turns_by_conversation(turns)
    )
    assert (
        collect_trie_nodes(spark, turns, maybe_empty_conv_ids, shard_turns=shard_turns)
        == expected
    )


def test_handles_empty_input_and_empty_conversations(spark):
    assert collect_trie_nodes(spark, []) == []
    assert collect_trie_nodes(spark, [], [4, 3, 4]) == [
        (3, 0, None, 2, 0, 1, 0, sha256_hex("3,4"))
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 30), max_size=5), min_size=1, max_size=200))
def test_median_insertion_stores_each_prefix_once_and_balances_tree(sequences):
    sequences, tree = sorted(sequences), TernaryTree()
    terminal_nodes = tree.insert_sorted(sequences)
    prefixes = {ROOT: []}
    for node, parent in tree.edges():
        prefixes[node] = [*prefixes[parent], tree.symbols[node]]
    assert [prefixes[node] for node in terminal_nodes] == sequences
    assert len(tree) == len(
        {tuple(sequence[:depth]) for sequence in sequences for depth in range(6)}
    )

    sibling_hops = [0] * len(tree)
    for node in range(len(tree)):
        for children, cost in ((tree.lower, 1), (tree.equal, 0), (tree.higher, 1)):
            if children[node]:
                sibling_hops[children[node]] = sibling_hops[node] + cost
    assert max(sibling_hops) <= math.log2(len(sequences))
