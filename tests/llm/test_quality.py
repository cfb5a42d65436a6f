"""Tests for quality signals against a pure-Python reference, and for host-level filtering on synthetic hosts."""

import re
from collections import Counter

import pytest

from panelcast.llm.quality import SIGNALS, estimate_host_failure_rates, judge_by_host
from panelcast.llm.queries import document_quality
from tests.llm.corpus import (
    to_sorted_tuples,
    make_document,
    create_documents_df,
    make_documents,
    generate_text,
)


def signals(row: dict) -> dict:
    text = row["text"] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    values = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        row
        | dict(zip(SIGNALS, (*values, len(repeated_positions)), strict=True))
        | {"base_failed": failed}
    )


def test_document_quality_matches_python_reference(spark, corpus, corpus_dir):
    columns = ("doc_id", *SIGNALS, "base_failed")
    assert to_sorted_tuples(
        document_quality(spark, corpus_dir).collect(), *columns
    ) == to_sorted_tuples(map(signals, corpus), *columns)


def test_repetition_is_counted_per_document(spark):
    multiline_text = "x\n\n \nx\n \nx \nx"
    rows = make_documents(
        [
            "a b c",
            "a b c",
            "a a a a",
            "a b c x a b c",
            multiline_text,
            "A b c a b c",
            "a b",
            "c a b c",
        ]
    )
    actual = {
        row.doc_id: (row.n_repeat_words, row.n_dup_lines)
        for row in judge_by_host(create_documents_df(spark, rows)).collect()
    }
    assert actual == {
        0: (0, 0),
        1: (0, 0),
        2: (4, 0),
        3: (6, 0),
        4: (4, 2),
        5: (0, 0),
        6: (0, 0),
        7: (0, 0),
    }


def test_rejects_all_documents_from_low_quality_host_unless_sample_is_small(
    spark, without_broadcasts
):
    counts_by_host = {f"good{i}": (1, 20) for i in range(12)} | {
        "farm": (38, 40),
        "small": (2, 3),
        None: (9, 10),
    }
    rows = [
        make_document(
            i, "buy $$$ now" if i < n_failed else generate_text(i, 60), source=host
        )
        for host, (n_failed, n_docs) in counts_by_host.items()
        for i in range(n_docs)
    ]
    results = judge_by_host(create_documents_df(spark, rows)).collect()
    assert len(results) == len(rows)
    assert {row.host for row in results if row.host_rejected} == {"farm"}
    assert all(
        row.kept == (not row.base_failed and row.host != "farm") for row in results
    )


def test_prior_is_fitted_by_method_of_moments(spark):
    outcomes = [
        (host, i < n_failed)
        for host, n_failed in (("a", 1), ("b", 5), ("c", 6))
        for i in range(10)
    ]
    rates_df = estimate_host_failure_rates(
        spark.createDataFrame(outcomes, "host string, any_failed boolean")
    )
    # The rates have mean 0.4 and variance 0.14 / 3, of which 0.24 / 10 is binomial sampling variance.
    prior_strength = 1 / ((0.14 / 3 / 0.24 - 0.1) / 0.9) - 1
    expected = {
        host: (n_failed + 0.4 * prior_strength) / (10 + prior_strength)
        for host, n_failed in (("a", 1), ("b", 5), ("c", 6))
    }
    assert {
        row.host: row.host_failure_rate for row in rates_df.collect()
    } == pytest.approx(expected)


def test_handles_empty_input(spark):
    assert judge_by_host(create_documents_df(spark, [])).collect() == []
