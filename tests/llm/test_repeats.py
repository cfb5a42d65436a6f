"""Tests for repeated substring detection against a brute-force sliding window count."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import repeats
from panelcast.llm.arrays import lengths_to_offsets
from panelcast.llm.queries import repeated_passages
from panelcast.llm.repeats import count_repeated_words, remove_repeats
from panelcast.llm.suffix_buckets import find_repeated_suffixes
from tests.llm.corpus import (
    to_sorted_tuples,
    replace_random_words,
    create_documents_df,
    make_documents,
    generate_text,
)


def repeated_words(rows: list[dict], window_size: int = 50) -> list[int]:
    doc_words = [re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "") for row in rows]
    window_hashes = [
        [
            hash(tuple(words[i : i + window_size]))
            for i in range(len(words) - window_size + 1)
        ]
        for words in doc_words
    ]
    counts = Counter(h for hashes in window_hashes for h in hashes)
    return [
        len(
            {
                i + n
                for i, h in enumerate(hashes)
                if counts[h] > 1
                for n in range(window_size)
            }
        )
        for hashes in window_hashes
    ]


def find_repeats_by_brute_force(rows: list[dict], min_length: int) -> list[dict]:
    texts = [(row["text"] or "").encode() for row in rows]
    window_hashes = [
        [hash(text[i : i + min_length]) for i in range(len(text) - min_length + 1)]
        for text in texts
    ]
    counts = Counter(h for hashes in window_hashes for h in hashes)
    results = []
    for row, text, hashes, n_words in zip(
        rows, texts, window_hashes, repeated_words(rows), strict=True
    ):
        repeat_mask = np.zeros(len(text), bool)
        for i, h in enumerate(hashes):
            if counts[h] > 1:
                repeat_mask[i : i + min_length] = True
        deduped_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        n_spans = int(np.diff(repeat_mask, prepend=False, append=False).sum()) // 2
        stats = {
            "n_bytes": len(text),
            "n_removed": len(text) - len(deduped_bytes),
            "n_spans": n_spans,
        }
        stats |= {"n_repeated_words": n_words, "has_repeated_passage": n_words > 0}
        results.append(
            row
            | stats
            | {
                "kept": deduped_bytes,
                "kept_sha256": hashlib.sha256(deduped_bytes).hexdigest(),
            }
        )
    return results


def assert_matches_brute_force(
    spark, texts: list[str], min_length: int, bucket_capacity: int
) -> None:
    deduped_rows = remove_repeats(
        create_documents_df(spark, make_documents(texts)), min_length, bucket_capacity
    ).collect()
    actual = [
        {"doc_id": row.doc_id, "kept": bytes(row.kept), "n_spans": len(row.removed)}
        for row in deduped_rows
    ]
    assert to_sorted_tuples(actual, *actual[0]) == to_sorted_tuples(
        find_repeats_by_brute_force(make_documents(texts), min_length), *actual[0]
    )


def test_repeated_passages_matches_brute_force(spark, corpus, corpus_dir):
    result_df = repeated_passages(spark, corpus_dir)
    rows = result_df.collect()
    columns = result_df.drop("removed_spans", "kept_text").columns
    assert to_sorted_tuples(rows, *columns) == to_sorted_tuples(
        find_repeats_by_brute_force(corpus, 400), *columns
    )
    for row in rows:
        assert sum(span.end - span.start for span in row.removed_spans) == row.n_removed
        assert (
            "�" in row.kept_text
            or hashlib.sha256(row.kept_text.encode()).hexdigest() == row.kept_sha256
        )


def test_repeated_word_count_ignores_whitespace_differences(spark):
    texts = [
        f"a {generate_text(1, 50)} b",
        f"c {generate_text(1, 50)}".replace(" ", "\n\t"),
    ]
    texts += [f"d {generate_text(2, 49)} e", f"f {generate_text(2, 49)} g"]
    assert [
        row.n_repeated_words
        for row in count_repeated_words(
            create_documents_df(spark, make_documents(texts))
        ).collect()
    ] == [50, 50]


def test_frequent_passages_are_deduplicated_in_salted_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", 400)
    texts = [f"{seed}<{generate_text(1, 100)}>{seed}" for seed in range(500)]
    assert_matches_brute_force(spark, texts, 400, 3)
    docs_df = create_documents_df(spark, make_documents(texts)).selectExpr(
        "unhex(md5(text)) doc_key", "0 start", "binary(text) text"
    )
    bucket_counts = (
        repeats._partition_excerpts(docs_df, 300_000, 400, 400, 3)
        .groupBy("home")
        .count()
        .collect()
    )
    assert len(bucket_counts) > 50 and all(
        row.home >= 0 and 2 <= row["count"] < 150 for row in bucket_counts
    )


@pytest.mark.parametrize("home_capacity", [3, 128])
def test_handles_near_threshold_frequent_and_overlapping_passages(spark, home_capacity):
    passage = generate_text(1, 200)
    long_text = generate_text(2, 50_000)
    texts = [
        f"{generate_text(seed, 90)}<{passage[: 395 + seed % 12]}>{generate_text(-seed, 9)}"
        for seed in range(3, 30)
    ]
    texts += [f"{seed}{generate_text(40, 80)[:399]}{seed}" for seed in range(8)]
    texts += [
        replace_random_words(generate_text(41, 900), seed, 6) for seed in range(6)
    ]
    texts += [
        "ab" * 200,
        "cd" * 201,
        "e" * 401,
        "é" + "ü" * 150 + generate_text(42, 50),
        "©" + "ü" * 150 + generate_text(42, 50),
    ]
    # Cover a match that spans a chunk boundary in a long document, and a passage split across two documents.
    texts += [
        long_text,
        long_text[2**18 - 250 : 2**18 + 250],
        long_text[:300],
        long_text[300:600],
    ]
    assert_matches_brute_force(spark, texts, 400, home_capacity)


def test_matches_brute_force_on_binary_alphabet(spark, without_broadcasts):
    rng = random.Random(3)
    assert_matches_brute_force(
        spark,
        ["".join(rng.choices("ab", k=rng.randrange(300))) for _ in range(60)],
        19,
        8,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("a\x00", max_size=60), max_size=6), st.integers(1, 40))
def test_find_repeated_suffixes_matches_brute_force(texts, min_length):
    offsets = lengths_to_offsets([len(text) for text in texts])
    data = "".join(texts)
    starts = [
        i
        for start, stop in zip(offsets, offsets[1:])
        for i in range(start, stop - min_length + 1)
    ]
    counts = Counter(data[i : i + min_length] for i in starts)
    actual = find_repeated_suffixes(
        np.frombuffer(data.encode(), np.uint8), offsets, min_length
    )
    assert actual.tolist() == [
        i for i in starts if counts[data[i : i + min_length]] > 1
    ]


def test_handles_empty_input_and_short_documents(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
    assert_matches_brute_force(spark, ["", "short", "short"], 400, 128)
