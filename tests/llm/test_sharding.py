"""Tests for extendible hash sharding against a recursive bucket-splitting reference."""

from collections import Counter
from pathlib import Path

from pyspark.sql.functions import xxhash64

from panelcast.llm.queries import document_shards
from panelcast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    to_sorted_tuples,
    make_document,
    create_documents_df,
    make_documents,
    generate_text,
)


def split(rows: list, max_bytes: int, prefix: str = "") -> dict[int, str]:
    if sum(len(row.text.encode()) for row in rows) <= max_bytes or len(rows) == 1:
        return {row.doc_id: f"b{prefix}" for row in rows}
    buckets = {
        bit: [row for row in rows if f"{row.code % 2**64:064b}"[len(prefix)] == bit]
        for bit in "01"
    }
    return split(buckets["0"], max_bytes, prefix + "0") | split(
        buckets["1"], max_bytes, prefix + "1"
    )


def test_only_oversized_buckets_are_split(spark, without_broadcasts):
    docs_df = create_documents_df(
        spark,
        make_documents([generate_text(seed, 2 + seed**2 % 170) for seed in range(400)]),
    )
    expected = split(
        docs_df.select(
            "doc_id", "text", xxhash64("doc_id", "text").alias("code")
        ).collect(),
        1000,
    )
    assert max(map(len, expected.values())) > 14
    assert (
        dict(assign_shards(docs_df, 1000).select("doc_id", "shard").collect())
        == expected
    )


def test_adding_documents_only_extends_prefixes_of_overflowing_shards(spark):
    rows = make_documents([generate_text(seed, 20) for seed in range(330)])
    before, after = (
        dict(
            assign_shards(create_documents_df(spark, docs), 2500)
            .select("doc_id", "shard")
            .collect()
        )
        for docs in (rows[:300], rows)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 150 < sum(after[doc_id] == shard for doc_id, shard in before.items()) < 300


def test_duplicate_rows_overflow_into_shards_within_size_limit(spark):
    rows = (
        [make_document(1, "x" * 100)] * 95
        + [make_document(2, "y" * 5000)] * 2
        + make_documents([generate_text(3, 5)] * 4)
    )
    sharded_rows = assign_shards(create_documents_df(spark, rows), 1000).collect()
    assert to_sorted_tuples(sharded_rows, "doc_id", "text") == to_sorted_tuples(
        rows, "doc_id", "text"
    )
    for shard, count in Counter(row.shard for row in sharded_rows).items():
        assert (
            count == 1
            or sum(len(row.text) for row in sharded_rows if row.shard == shard) <= 1000
        )
    repartitioned_rows = assign_shards(
        create_documents_df(spark, rows, 7), 1000
    ).collect()
    assert to_sorted_tuples(repartitioned_rows, "doc_id", "shard") == to_sorted_tuples(
        sharded_rows, "doc_id", "shard"
    )


def test_document_shards_writes_all_documents_with_one_file_per_shard(
    spark, corpus, corpus_dir, tmp_path
):
    rows = document_shards(spark, corpus_dir, str(tmp_path), max_bytes=50_000).collect()
    assert all(row.shard_bytes <= 50_000 or row.shard_docs == 1 for row in rows)
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/documents").collect(), *corpus[0]
    ) == to_sorted_tuples(corpus, *corpus[0])
    partition_dirs = [
        path.parent.name for path in Path(tmp_path, "documents").rglob("*.parquet")
    ]
    assert sorted(partition_dirs) == sorted({f"shard={row.shard}" for row in rows})


def test_handles_empty_input(spark, tmp_path):
    assert [
        df.collect()
        for df in write_shards(create_documents_df(spark, []), str(tmp_path))
    ] == [[], []]
