"""Test benchmark overlap detection against a brute-force comparison of every alignment."""

import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from panelcast.llm.decontamination import OverlapRule, find_overlaps, flag_contamination
from panelcast.llm.queries import benchmark_overlaps
from tests.llm.corpus import (
    to_sorted_tuples,
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK_TEXT = (
    "alpha bravo charlie delta echo foxtrot golf hotel india juliett kilo lima mike"
)


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def get_contamination_flags(spark, texts, benchmark):
    rows = flag_contamination(
        create_documents_df(spark, make_documents(texts)), items(spark, benchmark)
    ).collect()
    return [row.contaminated for row in sorted(rows, key=lambda row: row.doc_id)]


def test_overlaps_match_brute_force_alignment(spark, without_broadcasts):
    rng = random.Random(1)
    texts, benchmark = (
        [" ".join(rng.choices("ab", k=rng.randint(5, 30))) for _ in range(n)]
        for n in (30, 12)
    )
    expected = []
    for doc_id, doc_words in enumerate(map(str.split, texts)):
        for item_id, item_words in enumerate(map(str.split, benchmark)):
            for item_start in range(max(len(item_words) - 12, 1)):
                window = item_words[item_start : item_start + 13]
                for doc_start in range(-12, len(doc_words)):
                    n_matches = sum(
                        0 <= pos < len(doc_words) and doc_words[pos] == word
                        for pos, word in enumerate(window, doc_start)
                    )
                    if n_matches >= min(len(window), 11):
                        expected.append(
                            (doc_id, doc_start, item_id, item_start, n_matches)
                        )
    actual = (
        find_overlaps(
            create_documents_df(spark, make_documents(texts)), items(spark, benchmark)
        )
        .drop("doc_key")
        .collect()
    )
    assert len(expected) > 100
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_flags_overlaps_with_two_substitutions_but_not_three(spark):
    def substitute_words(positions):
        return " ".join(
            "other" if pos in positions else word
            for pos, word in enumerate(BENCHMARK_TEXT.split())
        )

    patterns = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        f"{generate_text(1, 20)} {substitute_words(positions)} {generate_text(2, 20)}"
        for positions in patterns
    ]
    assert get_contamination_flags(spark, texts, [BENCHMARK_TEXT]) == [
        len(positions) == 2 for positions in patterns
    ]


def test_short_items_require_full_match(spark):
    benchmark = [
        " ".join(f"w{length}x{pos}" for pos in range(length)) for length in range(1, 12)
    ]
    embedded = [
        f"{generate_text(1, 20)} {item.upper()}, {generate_text(2, 20)}"
        for item in benchmark
    ]
    texts = benchmark + embedded + [f"{item}other" for item in benchmark]
    rows = flag_contamination(
        create_documents_df(spark, make_documents(texts)),
        items(spark, [*benchmark, "", "?!"]),
    ).collect()
    actual = [
        (row.item_ids, row.n_windows)
        for row in sorted(rows, key=lambda row: row.doc_id)
    ]
    assert actual == [([item_id], 1) for item_id in range(11)] * 2 + [([], 0)] * 11


def test_matching_ignores_case_punctuation_and_offset(spark):
    texts = [
        BENCHMARK_TEXT.upper().replace(" ", "!! |\n"),
        f"{generate_text(3, 50_000)} {BENCHMARK_TEXT}",
        " ".join(reversed(BENCHMARK_TEXT.split())),
    ]
    assert get_contamination_flags(spark, texts, [BENCHMARK_TEXT]) == [
        True,
        True,
        False,
    ]


def test_query_flags_documents_containing_benchmark_items(spark, corpus, corpus_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', (text or '').lower()))} "

    benchmark_rows = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    benchmark = {row["item_id"]: normalize(row["text"]) for row in benchmark_rows}
    texts = [(row["doc_id"], normalize(row["text"])) for row in corpus]
    expected = [
        (
            doc_id,
            [item_id for item_id in sorted(benchmark) if benchmark[item_id] in text],
        )
        for doc_id, text in texts
    ]
    assert any(item_ids for _, item_ids in expected)
    assert to_sorted_tuples(
        benchmark_overlaps(spark, corpus_dir).collect(), "doc_id", "item_ids"
    ) == sorted(expected, key=repr)


def test_handles_edge_case_items_and_duplicate_rows(spark):
    rows = make_edge_case_documents()
    benchmark = [
        (None, rows[6]["text"]),
        (1, None),
        (2, ""),
        (3, "x"),
        (4, rows[10]["text"]),
        (4, rows[10]["text"]),
    ]
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    actual = flag_contamination(create_documents_df(spark, rows), benchmark).collect()
    assert len(actual) == len(rows)
    contaminated = to_sorted_tuples(
        [row for row in actual if row.contaminated], "doc_id", "item_ids", "n_windows"
    )
    assert contaminated == [
        (1007, [], 78),
        (1007, [], 78),
        (2**62, [3], 1),
        (None, [4], 68),
    ]


def test_handles_empty_tables(spark):
    assert get_contamination_flags(spark, [], [BENCHMARK_TEXT]) == []
    assert get_contamination_flags(spark, [BENCHMARK_TEXT], []) == [False]


def test_plan_has_no_python_udfs_or_cartesian_joins(spark, corpus_dir):
    docs, benchmark = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = (
        find_overlaps(docs, benchmark)._jdf.queryExecution().executedPlan().toString()
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_rejects_masks_that_miss_overlaps():
    with pytest.raises(ValueError, match="miss overlaps"):
        OverlapRule(masks=("11111111",))
