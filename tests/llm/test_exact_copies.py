"""Test the extendible hash index against a dict-based deduplication reference."""

import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from panelcast.llm import exact_copies as module
from panelcast.llm.exact_copies import DeduplicationIndex
from panelcast.llm.hash_directory import Directory
from panelcast.llm.queries import exact_copies, indexed_copies
from panelcast.sources.tables import InputError
from tests.llm.brute_force import sha256_hex
from tests.llm.corpus import (
    to_sorted_tuples,
    make_document,
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

OUTPUT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def verdicts(rows: list[dict]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0)
    ):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", row["text"] or "")].append(
            row["doc_id"]
        )
    results = [
        (doc_id, ids[0], len(ids), rank == 0, sha256_hex(text))
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    ]
    return sorted(results, key=repr)


def test_query_matches_reference_deduplication(spark, corpus, corpus_dir):
    assert to_sorted_tuples(
        exact_copies(spark, corpus_dir).collect(), *OUTPUT_COLUMNS
    ) == verdicts(corpus)


@pytest.mark.parametrize("key_bits", [3, 63])
def test_handles_hash_collisions_small_buckets_and_skewed_keys(
    spark, tmp_path, key_bits, many_partitions
):
    whitespace_variants = [
        "a b",
        "a  b",
        "a\tb",
        "a \r\n\x0b\x0cb",
        " a b",
        "a b ",
        "A b",
        "a\xa0b",
        "a\x1cb",
        "ab",
        "\n",
        " ",
    ]
    texts = (
        [generate_text(seed % 150, 12) for seed in range(200)]
        + whitespace_variants
        + [generate_text(999, 300)] * 120
    )
    rows = (
        make_documents(texts)[::-1]
        + make_edge_case_documents()
        + [make_document(None, "a b")]
    )
    index = DeduplicationIndex(
        spark, str(tmp_path), bucket_bytes=4000, key_bits=key_bits
    )
    assert to_sorted_tuples(
        index.insert(create_documents_df(spark, rows, 9)).collect(), *OUTPUT_COLUMNS
    ) == verdicts(rows)
    expected_entries = [
        (keep_id, size, digest)
        for _, keep_id, size, is_kept, digest in verdicts(rows)
        if is_kept
    ]
    assert to_sorted_tuples(
        index.entries().collect(), "keep_id", "group_size", "text_sha256"
    ) == sorted(expected_entries, key=repr)
    assert index.directory().depth >= 2


def test_deduplicates_across_batches_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    index = DeduplicationIndex(spark, str(tmp_path), bucket_bytes=3000)
    first_batch = [make_document(10 + n, generate_text(n, 12)) for n in range(60)]
    index.insert(create_documents_df(spark, first_batch))
    directory_before = index.directory()
    mtimes = {
        path: path.stat().st_mtime_ns for path in Path(tmp_path).rglob("*.parquet")
    }
    second_batch = create_documents_df(
        spark,
        [
            make_document(1, generate_text(7, 12)),
            make_document(2, "new"),
            make_document(3, "new"),
        ],
    )

    def interrupt_directory_write(df, path, **options):
        if "/directory/" in path:
            raise KeyboardInterrupt
        return original_store_at(df, path, **options)

    original_store_at = module.store_at
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(module, "store_at", interrupt_directory_write)
        index.insert(second_batch)
    assert index.directory().files() == directory_before.files()

    assert to_sorted_tuples(
        index.insert(second_batch).collect(), *OUTPUT_COLUMNS[:4]
    ) == [(1, 17, 2, False), (2, 2, 2, True), (3, 2, 2, False)]
    assert (
        1
        <= len(directory_before.files() - index.directory().files())
        <= 2
        < len(directory_before.files())
    )
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())
    assert sorted(row.text for row in index.entries().collect()) == sorted(
        [row["text"] for row in first_batch] + ["new"]
    )


def test_lookup_compares_bytes_counts_only_indexed_rows_and_is_read_only(
    spark, tmp_path
):
    index = DeduplicationIndex(spark, str(tmp_path), bucket_bytes=2000, key_bits=2)
    index.insert(
        create_documents_df(
            spark,
            make_documents([generate_text(n % 20, 12) for n in range(25)] + [""])
            + [make_document(None, "no  id")],
        )
    )
    mtimes = {path: path.stat().st_mtime_ns for path in Path(tmp_path).rglob("*")}
    matches_by_text = {
        generate_text(3, 12): (3, 2),
        generate_text(19, 12): (19, 1),
        None: (25, 1),
        "no\tid": (None, 1),
    }
    probes = (
        make_documents([*matches_by_text, *[generate_text(99, 400)] * 30])
        + [make_document(None, None)] * 2
    )
    expected = [
        (
            row["doc_id"],
            row["text"] in matches_by_text,
            *matches_by_text.get(row["text"], (None, 0)),
        )
        for row in probes
    ]
    actual = index.lookup(create_documents_df(spark, probes, 5)).collect()
    assert to_sorted_tuples(
        actual, "doc_id", "indexed", "keep_id", "group_size"
    ) == sorted(expected, key=repr)
    assert {
        path: path.stat().st_mtime_ns for path in Path(tmp_path).rglob("*")
    } == mtimes


def test_labelled_batch_insert_is_idempotent(spark, tmp_path):
    index = DeduplicationIndex(spark, str(tmp_path))
    rows = make_documents(["a", "b", "a"])
    first_result = index.insert(create_documents_df(spark, rows), "monday").collect()
    index.insert(create_documents_df(spark, [make_document(7, "b")]), "tuesday")
    assert (
        to_sorted_tuples(
            index.insert(create_documents_df(spark, rows), "monday").collect(),
            *OUTPUT_COLUMNS
        )
        == to_sorted_tuples(first_result, *OUTPUT_COLUMNS)
        == verdicts(rows)
    )
    assert to_sorted_tuples(index.entries().collect(), "text", "group_size") == [
        ("a", 2),
        ("b", 2),
    ]


def test_lookup_raises_when_index_is_missing(spark, corpus_dir, tmp_path):
    with pytest.raises(InputError, match="no index"):
        indexed_copies(spark, corpus_dir, str(tmp_path))


def test_splits_only_buckets_over_capacity():
    directory = Directory.empty().split(np.array([6, 6, 1, 1, 1, 1, 1, 1]), capacity=10)
    assert directory.local_depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert directory.buckets.tolist() == [
        0b1000,
        0b1001,
        0b101,
        0b101,
        0b11,
        0b11,
        0b11,
        0b11,
    ]
    expanded_directory = directory.split(
        np.repeat([3, 3, 0, 0, 2, 2, 2, 2], 2), capacity=10
    )
    assert expanded_directory.local_depths.tolist() == [3, 3, 2, 2, 2, 2, 2, 2]


def test_handles_empty_input(spark, tmp_path):
    index = DeduplicationIndex(spark, str(tmp_path))
    result = index.insert(create_documents_df(spark, []))
    assert (
        tuple(result.columns) == OUTPUT_COLUMNS
        and result.collect() == []
        and index.entries().collect() == []
    )
    assert index.lookup(create_documents_df(spark, [])).collect() == []
