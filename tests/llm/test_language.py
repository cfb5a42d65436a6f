"""Tests for language identification: held-out accuracy and rejection of unknown languages."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from panelcast.llm.language import fit_language_model, identify_language
from panelcast.llm.queries import document_languages
from tests.llm.corpus import (
    to_sorted_tuples,
    make_document,
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    train_rows = [
        make_document(seed, generate_text(seed, 3 + seed * 3, language), language)
        for language in ("north", "south")
        for seed in range(60)
    ]
    return fit_language_model(
        create_documents_df(spark, train_rows), sample_per_language=40
    )


def test_document_languages_is_accurate_on_held_out_documents(
    spark, corpus, corpus_dir
):
    rows = document_languages(spark, corpus_dir).collect()
    assert to_sorted_tuples(rows, "doc_id") == to_sorted_tuples(corpus, "doc_id")
    for row in rows:
        assert row.held_out == (
            row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 1
        )
        assert 0 <= row.score <= 1
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {
        1001,
        1002,
        1003,
        1004,
        None,
    }

    labels = {
        row["doc_id"]: row["lang"] for row in corpus[: -len(make_edge_case_documents())]
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
    assert not any(row.rejected for row in rows if row.doc_id in labels)


def test_rejects_unknown_languages_and_accepts_short_known_texts(spark, model):
    texts = [
        generate_text(900, 200),
        generate_text(901, 4, "south"),
        generate_text(902, 200, "east"),
        "xkqz vvwj zzkq " * 40,
        None,
        "42",
    ]
    rows = sorted(
        identify_language(
            create_documents_df(spark, make_documents(texts)), model
        ).collect()
    )
    assert [row.rejected for row in rows] == [False, False, True, True, True, True]
    assert [row.lang_pred for row in rows[:2] + rows[4:]] == [
        "north",
        "south",
        "und",
        "und",
    ]
    assert {rows[2].lang_pred, rows[3].lang_pred} <= {"north", "south"}
    assert {row.prediction for row in rows} == {"extra"}


def test_scores_match_reference_tf_idf_cosine_similarity(spark):
    def count_ngrams(text: str) -> Counter:
        return Counter(
            f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 3 - n)
        )

    def l2_normalize(weights: dict) -> Counter:
        return Counter(
            {
                ngram: weight / math.hypot(*weights.values())
                for ngram, weight in weights.items()
            }
        )

    def compute_tf_idf(text: str) -> Counter:
        idf = {
            ngram: 1 + math.log((1 + len(train_rows)) / (1 + doc_frequencies[ngram]))
            for ngram in count_ngrams(text)
        }
        return l2_normalize(
            {
                ngram: (1 + math.log(count)) * idf[ngram]
                for ngram, count in count_ngrams(text).items()
            }
        )

    languages = ("north", "south", "east")
    train_rows = [
        make_document(seed, generate_text(seed, 6, language), language)
        for language in languages
        for seed in range(5)
    ]
    doc_frequencies = Counter(
        ngram for row in train_rows for ngram in count_ngrams(row["text"])
    )
    vector_sums = [
        sum(
            (
                compute_tf_idf(row["text"])
                for row in train_rows
                if row["lang"] == language
            ),
            Counter(),
        )
        for language in languages
    ]
    texts = [
        f"{generate_text(seed, seed % 7)} {generate_text(seed, 4, languages[seed % 3])}".strip()
        for seed in range(20, 40)
    ]
    vectors = list(map(compute_tf_idf, texts))
    centroids = list(map(l2_normalize, vector_sums))
    similarities = np.array(
        [
            [
                sum(vector[ngram] * centroid[ngram] for ngram in vector)
                for centroid in centroids
            ]
            for vector in vectors
        ]
    )

    model = fit_language_model(
        create_documents_df(spark, train_rows), centroids_per_language=1
    )
    rows = sorted(
        identify_language(
            create_documents_df(spark, make_documents(texts)), model
        ).collect()
    )
    assert [row.lang_pred for row in rows] == [
        languages[i] for i in similarities.argmax(axis=1)
    ]
    # The tolerance allows for a few n-grams colliding under feature hashing.
    assert [row.score for row in rows] == pytest.approx(
        similarities.max(axis=1), abs=0.01
    )


def test_breaks_score_ties_by_language_label(spark):
    model = fit_language_model(
        create_documents_df(
            spark,
            [
                make_document(1, generate_text(1, 30), label)
                for label in ("twin", "double", "pair")
            ],
        )
    )
    assert (
        identify_language(
            create_documents_df(spark, make_documents([generate_text(2, 30)])), model
        )
        .first()
        .lang_pred
        == "double"
    )


def test_prediction_uses_full_text(spark, model):
    text = generate_text(1, 30, "south") + " " + generate_text(2, 3000)
    assert (
        identify_language(create_documents_df(spark, make_documents([text])), model)
        .first()
        .lang_pred
        == "north"
    )


def test_multiple_centroids_improve_scores_for_two_script_language(spark):
    train_rows = [
        make_document(
            seed, generate_text(seed, 80, ("north", "east")[seed % 2]), "both"
        )
        for seed in range(60)
    ]
    test_df = create_documents_df(
        spark, make_documents([generate_text(900, 80), generate_text(901, 80, "east")])
    )
    single_centroid_model, multi_centroid_model = (
        fit_language_model(
            create_documents_df(spark, train_rows), centroids_per_language=k
        )
        for k in (1, 4)
    )
    min_scores = [
        min(row.score for row in identify_language(test_df, model).collect())
        for model in (single_centroid_model, multi_centroid_model)
    ]
    assert min_scores[1] > min_scores[0] + 0.15


def test_fit_handles_duplicate_only_language_and_is_partition_invariant(spark):
    rows = [
        make_document(7, generate_text(7, 50, "east"), "east")
    ] * 50 + make_documents([generate_text(seed, 40) for seed in range(20)])
    single_partition_model, multi_partition_model = (
        fit_language_model(
            create_documents_df(spark, rows, n_partitions), sample_per_language=5
        )
        for n_partitions in (1, 5)
    )
    assert set(single_partition_model.languages) == {"east", "north"}
    assert (single_partition_model.centroids == multi_partition_model.centroids).all()


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_language_model(create_documents_df(spark, []))
    assert identify_language(create_documents_df(spark, []), model).collect() == []
    rows = identify_language(
        create_documents_df(spark, make_documents(["word"])), model
    ).collect()
    assert to_sorted_tuples(rows, "lang_pred", "score") == [("und", 0)]
