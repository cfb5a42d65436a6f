"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm.components import connected_components
from panelcast.llm.jaccard import (
    SimilarityConfig,
    choose_size_boundary,
    drop_near_duplicates,
    jaccard_join,
)
from panelcast.llm.overlaps import count_overlaps, find_component_roots
from panelcast.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    to_sorted_tuples,
    make_document,
    replace_random_words,
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
OUTPUT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def find_connected_components(n_nodes: int, edges) -> list[set[int]]:
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def cluster_by_brute_force(
    rows: list[dict], similarity: SimilarityConfig = SimilarityConfig()
) -> list[dict]:
    def build_shingles(text):
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        width = similarity.words
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    def is_similar(left, right):
        return (
            overlap := len(left & right)
        ) and 100 * overlap >= similarity.percent * (len(left) + len(right) - overlap)

    shingle_sets = [build_shingles(row["text"]) for row in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[i], shingle_sets[j])
    ]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    component_ids = [
        min({rows[i]["doc_id"] for i in component} - {None}, default=None)
        for component in find_connected_components(len(rows), edges)
    ]
    results = zip(rows, shingle_sets, component_ids, degrees, strict=True)
    return [
        dict(zip(OUTPUT_COLUMNS, (row["doc_id"], len(shingles), *rest), strict=True))
        for row, shingles, *rest in results
    ]


@pytest.fixture(scope="module")
def families() -> list[dict]:
    """Return near-threshold clusters, a chain of overlapping texts, exact duplicates, and short texts from a tiny vocabulary."""
    rng = random.Random(5)
    chain_words = generate_text(1, 400).split()
    texts = [
        replace_random_words(generate_text(2, 120), seed, seed % 5)
        for seed in range(70)
    ]
    texts += [
        replace_random_words(generate_text(3, 1500), seed, seed * 6)
        for seed in range(10)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 16))) for _ in range(150)]
    texts += [
        generate_text(4, 8),
        generate_text(4, 7),
        generate_text(4, 6),
        generate_text(4, 8).upper().replace(" ", "\n\t"),
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return make_documents(texts)


def test_near_duplicate_groups_matches_brute_force(spark, corpus, corpus_dir):
    assert to_sorted_tuples(
        near_duplicate_groups(spark, corpus_dir).collect(), *OUTPUT_COLUMNS
    ) == to_sorted_tuples(cluster_by_brute_force(corpus), *OUTPUT_COLUMNS)


@pytest.mark.parametrize(
    ("boundary", "count_links", "similarity"),
    [
        (0, True, SimilarityConfig()),
        (116, False, SimilarityConfig()),
        (6, True, SimilarityConfig(3, 50)),
    ],
)
def test_join_matches_brute_force_for_any_boundary_with_small_chunks(
    spark, families, boundary, count_links, similarity
):
    actual = jaccard_join(
        create_documents_df(spark, families),
        similarity,
        count_links,
        boundary,
        chunk_sets=12,
    ).collect()
    columns = OUTPUT_COLUMNS if count_links else OUTPUT_COLUMNS[:-1]
    assert to_sorted_tuples(actual, *columns) == to_sorted_tuples(
        cluster_by_brute_force(families, similarity), *columns
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_highly_compressible_shingles_are_not_broadcast(
    spark, written_plans, count_links
):
    written_plans.clear()
    rows = make_documents(
        [replace_random_words(generate_text(2, 200), seed, 1) for seed in range(500)]
    )
    actual = jaccard_join(
        create_documents_df(spark, rows), count_links=count_links
    ).collect()
    assert {
        (row.component_id, row.n_links if count_links else 499) for row in actual
    } == {(0, 499)}
    broadcast_scans = re.findall(
        r"(?s)BroadcastExchange.*?FileScan parquet (\S+)",
        "".join(written_plans.values()),
    )
    assert broadcast_scans and not any(
        "shingles" in columns for columns in broadcast_scans
    )


def test_size_boundary_is_chosen_by_cost(spark):
    def compute_boundary(*set_stats):
        return choose_size_boundary(
            spark.createDataFrame(
                list(set_stats), "size long, prefix_size int, scan_cost long"
            )
        )

    assert compute_boundary((8, 4, 8), (40, 12, 24)) == 0
    assert compute_boundary((8, 4, 10**6), (40, 12, 24)) == 8
    assert compute_boundary((8, 4, 8), (40, 12, 10**6), (900, 227, 10**6)) == 40


def test_deduplication_keeps_one_row_per_component_and_all_columns(
    spark, without_broadcasts
):
    rows = make_edge_case_documents()
    docs_df = create_documents_df(
        spark,
        [
            *rows,
            make_document(3000, replace_random_words(rows[5]["text"], 1, 50)),
            make_document(None, rows[8]["text"]),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df.collect(), *rows[0]) == to_sorted_tuples(
        rows[:6] + rows[7:], *rows[0]
    )


def test_handles_empty_input_and_empty_texts(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []
    assert to_sorted_tuples(
        jaccard_join(create_documents_df(spark, make_documents(["", None]))).collect(),
        *OUTPUT_COLUMNS,
    ) == [(0, 0, 0, 0), (1, 0, 1, 0)]


def test_connected_components_on_chain_and_random_edges(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(40)] + [
        tuple(rng.sample(range(50, 200), 2)) for _ in range(120)
    ]
    expected = {
        node: min(component)
        for node, component in enumerate(find_connected_components(200, edges))
        if node != min(component)
    }
    roots_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(roots_df.collect()) == sorted(expected.items())


@pytest.mark.parametrize("seed", range(20))
def test_local_components_and_skewed_overlap_counts_match_brute_force(seed):
    rng = random.Random(seed)
    edges = np.array([rng.sample(range(60), 2) for _ in range(50)])
    expected = [min(component) for component in find_connected_components(60, edges)]
    assert (
        find_component_roots(60, edges.ravel(), edges[:, ::-1].ravel()).tolist()
        == expected
    )

    sets = [
        {int(rng.paretovariate(0.4)) % 5000 for _ in range(rng.randrange(60))}
        for _ in range(150)
    ]
    overlaps = count_overlaps(
        pa.array(map(list, sets)), np.arange(80), np.arange(70, 150)
    )
    assert overlaps.tolist() == [
        [len(left & right) for right in sets[70:]] for left in sets[:80]
    ]
