"""Tests for token files against the reference tokenizer, and round-trip tests for Elias-Fano encoding."""

import math
import string
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelcast.llm.elias_fano import EliasFano
from panelcast.llm.queries import WORD_TOKENIZER, token_id_files, resolve_tokenizer_path
from panelcast.llm.token_encoders import WordEncoder
from panelcast.llm.token_files import (
    TokenizerConfig,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    to_sorted_tuples,
    create_documents_df,
    make_documents,
    generate_text,
)


def encode_with_reference_tokenizer(
    rows: list[dict], tokenizer_name: str, eos_token_id: int
) -> list[dict]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    token_ids = [
        tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        + [eos_token_id]
        for row in rows
    ]
    packed_ids = [np.array(ids, "<u4").tobytes() for ids in token_ids]
    results = [
        {"ids": ids, "n_tokens": len(ids) // 4, "ids_crc32": zlib.crc32(ids)}
        for ids in packed_ids
    ]
    return [row | result for row, result in zip(rows, results)]


def test_token_id_files_matches_reference_tokenizer(spark, corpus, corpus_dir):
    rows = token_id_files(spark, corpus_dir).collect()
    columns = ("doc_id", "n_tokens", "ids_crc32")
    assert to_sorted_tuples(rows, *columns) == to_sorted_tuples(
        encode_with_reference_tokenizer(corpus, WORD_TOKENIZER, 1), *columns
    )
    rows.sort(key=lambda row: (row.doc_id is None, row.doc_id or 0, row.start))
    assert [row.start for row in rows] == np.cumsum(
        [0] + [row.n_tokens for row in rows[:-1]]
    ).tolist()


@pytest.mark.parametrize(
    ("name", "end_id", "by_word"),
    [(WORD_TOKENIZER, 1, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_multi_segment_round_trip_and_lookup_by_doc_id(
    spark, tmp_path, name, end_id, by_word
):
    edge_cases = [
        "It's <|endoftext|>a <|ENDOFTEXT|> 'll",
        "a ́e İ ΟΔΟΣ \xa0 x y",
        '" "',
        "",
        "한 ᅡ ﬁ",
    ]
    rows = make_documents(
        [generate_text(seed, seed % 40) for seed in range(700)] + edge_cases
    )
    config = TokenizerConfig(resolve_tokenizer_path(name), end_id, by_word)
    write_token_files(
        create_documents_df(spark, rows),
        str(tmp_path),
        config,
        part_bytes=6000,
        segment_bytes=1000,
    )

    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = [
        (row["doc_id"], row["ids"])
        for row in encode_with_reference_tokenizer(rows, name, end_id)
    ]
    assert [(row.doc_id, row.ids) for row in actual] == expected
    assert sorted(read_token_files(spark, str(tmp_path), [3, 420, 9999]).collect()) == [
        actual[3],
        actual[420],
    ]


def test_word_encoding_rejects_tokenizer_that_encodes_spaces(spark, tmp_path):
    with pytest.raises(ValueError, match="by word"):
        write_token_files(
            create_documents_df(spark, []),
            str(tmp_path),
            TokenizerConfig(resolve_tokenizer_path("byte_bpe_50k.json"), 1, True),
        )


def test_handles_empty_input(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []),
        str(tmp_path),
        TokenizerConfig(resolve_tokenizer_path(WORD_TOKENIZER), 1),
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


@settings(deadline=None, database=None)
@given(st.integers(1, 1500), st.integers(0, 45), st.randoms(use_true_random=False))
def test_elias_fano_select_decodes_any_range(length, gap_bits, rng):
    values = np.cumsum(np.random.default_rng(length).integers(0, 2**gap_bits, length))
    encoded = EliasFano.encode(values)
    start = rng.randrange(length)
    count = rng.randint(1, length - start)
    assert encoded.select(0, length).tolist() == values.tolist()
    assert (
        encoded.select(start, count).tolist() == values[start : start + count].tolist()
    )


def test_elias_fano_size_is_near_lower_bound():
    encoded = EliasFano.encode(
        np.cumsum(np.random.default_rng(1).integers(1, 2000, 10_000))
    )
    assert (
        8 * len(encoded.lows + encoded.highs + encoded.samples) / encoded.length
        < math.log2(1000) + 2.25
    )


def test_elias_fano_rejects_unsorted_input_and_out_of_range_index():
    with pytest.raises(ValueError):
        EliasFano.encode(np.array([3, 2]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([2, 3])).select(2)


@pytest.fixture(scope="module")
def word_encoder() -> WordEncoder:
    return WordEncoder(Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_text("utf-8"))


def test_word_encoder_matches_tokenizer_on_uppercase_with_combining_marks(word_encoder):
    pairs = [
        letter + chr(mark)
        for letter in string.ascii_uppercase
        for mark in range(0x300, 0x370)
    ]
    texts = [f"{pair} In A{pair}Z, {pair}" for pair in [*pairs, "J̣̌", "Wཱ̊"]]
    ids, offsets = word_encoder(pa.array(texts))
    expected = [
        word_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    comparisons = zip(texts, np.split(ids, offsets[1:-1]), expected, strict=True)
    assert [
        text
        for text, actual_ids, expected_ids in comparisons
        if actual_ids.tolist() != expected_ids
    ] == []


TEXT_FRAGMENTS = [
    *"aAbsSt'.,!\" \n\x0b\x1c\x85\xa01éÉİΣ\u0301日🙂<|>",
    "'ll",
    "<|endoftext|>",
    "<|EndOfText|>",
]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_tokenizer_on_random_text(word_encoder, texts):
    ids, offsets = word_encoder(pa.array(texts))
    expected = [
        word_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        actual_ids.tolist() for actual_ids in np.split(ids, offsets[1:-1])
    ] == expected
