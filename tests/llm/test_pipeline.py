"""Tests for the corpus pipeline using injected bad records. The credential is fake."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from panelcast.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from panelcast.llm.tables import materialize
from tests.llm.corpus import (
    to_sorted_tuples,
    make_document,
    replace_random_words,
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def test_each_stage_handles_bad_records_and_preserves_clean_documents(spark, data_dir):
    benchmark_text = pq.read_table(f"{data_dir}/benchmark.parquet")["text"][0].as_py()
    clean_rows = make_documents(
        [generate_text(seed, 20 + 3 * seed) for seed in range(60)]
    ) + [make_document(None, generate_text(70, 50), None, None)]
    bad_rows = [
        make_document(100, generate_text(100, 80, "east"), lang=None),
        make_document(101, None),
        make_document(102, clean_rows[40]["text"]),
        make_document(103, replace_random_words(clean_rows[50]["text"], 1, 2)),
        make_document(
            104, f"{generate_text(104, 60)} {benchmark_text} {generate_text(105, 60)}"
        ),
        make_document(
            105,
            f'{generate_text(106, 60)} token = "{hashlib.sha1(b"made up").hexdigest()}"',
        ),
    ]
    docs_df, dropped_ids = (
        create_documents_df(spark, clean_rows + clean_rows[:1] + bad_rows),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in input_df.select("doc_id")
                .exceptAll(docs_df.select("doc_id"))
                .collect()
            )
        )
    assert dropped_ids == [[100, 101], [0, 102, 103], [104], []]

    reference_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )
    expected = [
        *clean_rows,
        make_document(105, f'{generate_text(106, 60)} token = "<SECRET>"'),
    ]
    expected = [
        row | {"ids": reference_tokenizer.encode(row["text"]), "row": "extra"}
        for row in expected
    ]
    columns = ("doc_id", "lang", "source", "n_chars", "row", "ids")
    assert to_sorted_tuples(
        corpus_pipeline.encode_documents(spark, docs_df, data_dir).collect(), *columns
    ) == to_sorted_tuples(expected, *columns)


def test_pipeline_handles_edge_case_rows_end_to_end(spark, corpus, corpus_dir):
    retained_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, corpus_dir)
        .filter("n_tokens > 0")
        .collect()
    ]
    assert len(retained_ids) > 0.7 * len(corpus)
    assert not {row["doc_id"] for row in make_edge_case_documents()[:4]} & set(
        retained_ids
    )
    assert retained_ids.count(1007) == 1


def test_language_filter_without_labels_keeps_texts_containing_letters(spark):
    rows = [
        make_document(doc_id, text, lang=None)
        for doc_id, text in enumerate(["word", "слово", "42", None])
    ]
    assert to_sorted_tuples(
        corpus_pipeline.keep_known_languages(
            spark, create_documents_df(spark, rows), ""
        ).collect(),
        "doc_id",
    ) == [(0,), (1,)]


def test_decontamination_ignores_single_word_benchmark_items(spark, tmp_path):
    pq.write_table(
        pa.table({"item_id": [1, 2], "text": ["The", generate_text(1, 6)]}),
        tmp_path / "benchmark.parquet",
    )
    docs_df = create_documents_df(
        spark,
        make_documents(
            [f"the {generate_text(2, 30)}", f"the {generate_text(1, 30)}", None]
        ),
    )
    assert to_sorted_tuples(
        corpus_pipeline.drop_benchmark_leaks(spark, docs_df, str(tmp_path)).collect(),
        "doc_id",
    ) == [(0,), (2,)]


def test_each_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, create_documents_df(spark, []), data_dir).collect() == []
