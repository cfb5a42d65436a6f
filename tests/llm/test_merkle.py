"""Tests for the Merkle manifest against a reference implementation and on deliberately tampered corpora."""

from collections import Counter

from pyspark.sql.functions import col, lit, spark_partition_id

from panelcast.llm import merkle
from panelcast.llm.merkle import Manifest, proof_digest, write_manifest
from panelcast.llm.ordering import with_offsets
from panelcast.llm.queries import corpus_manifest, manifest_audit, manifest_changes
from tests.llm import brute_force
from tests.llm.corpus import (
    to_sorted_tuples,
    make_document,
    create_documents_df,
    make_edge_case_documents,
)

PROOF_COLUMNS = ("doc_id", "leaf", "subroot", "root", "proof")


def collect_proofs(manifest: Manifest) -> list[tuple]:
    return to_sorted_tuples(
        (
            row.asDict() | {"proof": list(map(tuple, row.proof))}
            for row in manifest.proofs().collect()
        ),
        *PROOF_COLUMNS,
    )


def test_corpus_manifest_matches_reference_and_passes_audit(
    spark, corpus, corpus_dir, tmp_path
):
    source_rows = corpus_manifest(spark, corpus_dir, str(tmp_path)).collect()
    expected = brute_force.manifest(corpus)
    assert collect_proofs(Manifest.read(spark, str(tmp_path))) == to_sorted_tuples(
        expected, *PROOF_COLUMNS
    )
    assert set(to_sorted_tuples(source_rows, "source", "subroot", "root")) == set(
        to_sorted_tuples(expected, "source", "subroot", "root")
    )
    assert sum(row.n_docs for row in source_rows) == len(corpus)
    assert [
        row.verified
        for row in manifest_audit(spark, corpus_dir, str(tmp_path)).collect()
    ] == [True] * len(corpus)


def test_trees_of_varying_height_match_reference_across_partitions_and_blocks(
    spark, tmp_path, monkeypatch, many_partitions
):
    monkeypatch.setattr(merkle, "_RUNS_PER_BLOCK", 2)
    source_sizes = {None: 4, "": 1, "hot": 82, "é": 9, "z": 10, "🙂": 2, "～": 3}
    rows = [
        make_document(7 * n % 100, f"text {n}", source=source)
        for source, size in source_sizes.items()
        for n in range(size)
    ]
    rows += (
        make_edge_case_documents()
        + [make_document(5, "one row, many times", source="hot")] * 60
    )
    manifest = write_manifest(create_documents_df(spark, rows), str(tmp_path), fanout=3)
    expected = brute_force.manifest(rows, 3)
    assert collect_proofs(manifest) == to_sorted_tuples(expected, *PROOF_COLUMNS)
    assert manifest.root() == expected[0]["root"]


def test_distinguishes_changed_missing_and_added_documents(spark, tmp_path):
    rows = [make_document(doc_id, f"Text {doc_id}") for doc_id in range(17)] + [
        make_document(None, "No id")
    ]
    manifest = write_manifest(create_documents_df(spark, rows), str(tmp_path))
    changed_rows = [
        rows[0] | {"text": "text 0"},
        rows[1] | {"lang": None},
        rows[17] | {"source": "elsewhere"},
    ]
    tampered_df = create_documents_df(
        spark, [*changed_rows, *rows[3:17], make_document(99, "Added")]
    )
    results = manifest.verify(tampered_df).withColumn(
        "siblings", proof_digest(col("proof"))
    )
    results = {row.doc_id: row for row in results.collect()}
    proofs = dict(to_sorted_tuples(brute_force.manifest(rows), "doc_id", "proof"))

    assert {doc_id for doc_id, row in results.items() if not row.verified} == {
        0,
        1,
        2,
        None,
    }
    assert results[2].folded_root is None
    for row in changed_rows:
        assert results[
            row["doc_id"]
        ].folded_root == brute_force.compute_root_from_proof(
            brute_force.leaf(row), proofs[row["doc_id"]]
        )
    for doc_id, proof in proofs.items():
        assert results[doc_id].siblings == brute_force.sha256_hex(
            *(left + right for left, right in proof)
        )
    assert {row.doc_id for row in manifest.unlisted(tampered_df).collect()} == {
        0,
        1,
        99,
        None,
    }


def test_rewritten_manifest_reports_changes_and_fails_against_original_root(
    spark, tmp_path, many_partitions
):
    rows = [
        make_document(n, f"Text {n}", source=("site", "still", None)[n % 3])
        for n in range(12)
    ] + make_edge_case_documents()
    edits = [
        rows[0] | {"text": None},
        rows[2] | {"source": ""},
        rows[1],
        *[rows[5]] * 2,
        make_document(None, "Added"),
    ]
    updated_rows = edits + rows[4:]
    original = write_manifest(create_documents_df(spark, rows), f"{tmp_path}/earlier")
    rewritten = write_manifest(
        create_documents_df(spark, updated_rows), f"{tmp_path}/later"
    )

    changes = manifest_changes(
        spark, f"{tmp_path}/later", f"{tmp_path}/earlier"
    ).collect()
    expected = [(0, "changed", 1, 1), (2, "changed", 1, 1), (3, "removed", 0, 1)]
    expected += [(5, "added", 2, 0), (None, "added", 1, 0)]
    assert Counter(map(tuple, changes)) == Counter(expected)
    assert original.changes_since(original).collect() == []
    for root, should_verify in (
        (original.root(), False),
        (rewritten.root().upper(), True),
    ):
        assert {
            row.verified
            for row in rewritten.verify(
                create_documents_df(spark, updated_rows), trusted=root
            ).collect()
        } == {should_verify}


def test_single_leaf_is_root_and_empty_corpus_has_no_root(spark, tmp_path):
    (row,) = (
        write_manifest(
            create_documents_df(spark, [make_document(1, None, None)]),
            f"{tmp_path}/one",
        )
        .proofs()
        .collect()
    )
    assert (row.leaf, row.subroot, row.root, row.proof) == (
        *[brute_force.sha256_hex("1:14:site---")] * 3,
        [],
    )
    empty_manifest = write_manifest(create_documents_df(spark, []), f"{tmp_path}/none")
    assert (
        empty_manifest.root() is None
        and empty_manifest.verify(create_documents_df(spark, [])).collect() == []
    )
    assert empty_manifest.changes_since(
        Manifest.read(spark, f"{tmp_path}/one")
    ).collect() == [(1, "removed", 0, 1)]


def test_identical_rows_get_unique_offsets_across_partitions(spark, many_partitions):
    duplicates_df = spark.range(1000).selectExpr("'hot' AS source", "0 AS doc_id")
    offset_rows = (
        with_offsets(duplicates_df, ["doc_id"], lit(2), ["source"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.offset for row in offset_rows) == list(range(0, 2000, 2))
    assert {row.total for row in offset_rows} == {2000} and len(
        {row.task for row in offset_rows}
    ) > 2
