"""Tests for DataFrame-based lattice tokenization against SentencePiece, including round-trip decoding."""

import random
import re

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from panelcast.llm.piece_encoding import decode_pieces, encode_pieces
from panelcast.llm.piece_model import PieceModel
from panelcast.llm.queries import PIECE_MODEL, piece_ids, resolve_tokenizer_path
from tests.frames import get_physical_plan
from tests.llm.corpus import to_sorted_tuples, create_documents_df, make_documents


def assert_matches_sentencepiece(spark, model_path: str, texts: list[str]) -> None:
    model = PieceModel.load(model_path)
    reference_tokenizer = SentencePieceProcessor(model_file=model_path)
    encoded_df = encode_pieces(create_documents_df(spark, make_documents(texts)), model)
    rows = sorted(
        encoded_df.select(
            "doc_id", "ids", decode_pieces(col("ids"), model).alias("decoded")
        ).collect()
    )
    assert [row.ids for row in rows] == reference_tokenizer.encode(texts)
    assert [row.decoded for row in rows] == [
        reference_tokenizer.decode(row.ids) or "" for row in rows
    ]


def write_random_model(path, model_type: int, seed: int) -> str:
    """Write a model with random pieces and scores, giving an arbitrary merge order and many tied BPE ranks."""
    rng, proto = random.Random(seed), ModelProto()
    proto.trainer_spec.model_type = model_type
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    multi_char_pieces = {
        rng.choice("▁abc") + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(200)
    }
    for piece in sorted(multi_char_pieces | set("▁abc")):
        cost = (
            rng.randint(1, 30) if model_type == TrainerSpec.BPE else rng.uniform(1, 9)
        )
        proto.pieces.add(piece=piece, score=-cost)
    path.write_bytes(proto.SerializeToString())
    return str(path)


def test_piece_ids_matches_sentencepiece_and_round_trips(spark, corpus, corpus_dir):
    reference_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )
    rows = piece_ids(spark, corpus_dir).collect()
    expected = [
        row | {"ids": reference_tokenizer.encode(row["text"] or "")} for row in corpus
    ]
    assert to_sorted_tuples(rows, "doc_id", "ids") == to_sorted_tuples(
        expected, "doc_id", "ids"
    )
    # The model cannot distinguish a literal whitespace marker (U+2581) from a space.
    assert [row.doc_id for row in rows if not row.round_trip] == [1005]


def test_encodes_whitespace_code_and_rare_characters(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("   aeioutnrsl.=-*_\n\r\t0é日🙂", k=rng.randrange(200)))
        for _ in range(200)
    ]
    texts += [" " * count + "x" + "-" * count for count in range(70)] + [
        "def f(x):\r\n    return {'a': [x]};\r"
    ]
    texts += ["".join(rng.choices("aeioutnrsl", k=1000)), "-" * 1000, " " * 1001]
    assert_matches_sentencepiece(spark, resolve_tokenizer_path(PIECE_MODEL), texts)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bpe_handles_any_merge_order_and_unknown_characters(spark, tmp_path, seed):
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("aaabbbccc ?", k=rng.randrange(80))) for _ in range(300)
    ]
    texts += ["abc" * 100, "ab" * 63, "abc" * 42 + "a"]
    texts += [
        "".join(rng.choices("abc", k=length))
        for length in (127, 128, 129, 1000, 20_000)
    ]
    assert_matches_sentencepiece(
        spark, write_random_model(tmp_path / "bpe.model", TrainerSpec.BPE, seed), texts
    )


def test_unigram_segmentation_matches_sentencepiece_up_to_ties(spark, tmp_path):
    rng = random.Random(3)
    model_path = write_random_model(tmp_path / "unigram.model", TrainerSpec.UNIGRAM, 3)
    texts = ["".join(rng.choices("aabbcc ?", k=60)) for _ in range(200)] + [
        "".join(rng.choices("abc", k=1000))
    ]
    reference_tokenizer = SentencePieceProcessor(model_file=model_path)
    rows = sorted(
        encode_pieces(
            create_documents_df(spark, make_documents(texts)),
            PieceModel.load(model_path),
        )
        .select("doc_id", "ids")
        .collect()
    )
    # Ignore order: paths that permute the same pieces tie, and only floating-point rounding breaks the tie.
    assert [sorted(row.ids) for row in rows] == [
        sorted(ids) for ids in reference_tokenizer.encode(texts)
    ]
    assert reference_tokenizer.decode(
        [row.ids for row in rows]
    ) == reference_tokenizer.decode(reference_tokenizer.encode(texts))


def test_shuffles_texts_once_and_never_shuffles_lattice_edges(spark, corpus_dir):
    shuffle_keys = re.findall(
        r"Exchange \w+\((?:\w+\()?(\w+)#",
        get_physical_plan(piece_ids(spark, corpus_dir)),
    )
    assert set(shuffle_keys) == {"block", "bucket"}


def test_decodes_edge_case_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, 272, 2],), ([None, 99_999],), ([229],)], "ids array<int>"
    )
    decoded_df = ids_df.select(
        decode_pieces(col("ids"), PieceModel.load(resolve_tokenizer_path(PIECE_MODEL)))
    )
    assert [text for (text,) in decoded_df.collect()] == [
        None,
        "",
        "the",
        " ⁇  ⁇ ",
        "�",
    ]


def test_handles_empty_input_and_empty_texts(spark):
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
    assert encode_pieces(create_documents_df(spark, []), model).collect() == []
    rows = encode_pieces(
        create_documents_df(spark, make_documents([None, ""])), model
    ).collect()
    assert to_sorted_tuples(rows, "ids", "block") == [([], "extra")] * 2
