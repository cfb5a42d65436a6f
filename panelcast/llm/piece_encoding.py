"""SentencePiece encoding and decoding of whole documents.

Texts are split into words at byte boundaries that no piece can span, so encoding word by word gives
the same ids as the model itself. Each distinct word in the corpus is encoded once with the join-based
lattice, and its ids are returned to the document blocks that requested it.
"""

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, when
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from panelcast.llm.arrays import (
    to_binary_array,
    contiguous_column,
    flatten_bytes,
    hash_strings,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
)
from panelcast.llm.blocks import (
    deserialize_rows,
    pack_blocks,
    serialize_rows,
    unpack_block,
    cogroup_with_responses,
)
from panelcast.llm.piece_lattice import encode_words
from panelcast.llm.piece_model import SPACE_MARK, PieceModel
from panelcast.llm.tables import total_bytes, sanitized_text
from panelcast.session import get_shuffle_partitions

_BLOCK_BYTES = 12 << 20
_BYTES_PER_LATTICE_TASK = 4 << 20
_IDS_PER_BATCH = 1 << 18


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Replace ``text`` with an array of token ``ids``, which is empty for null or empty text.

    Each word's lattice is held in a single row and takes a few hundred bytes per character.
    If ``verify`` is set, decode the ids and add ``round_trip``, true when the result matches the text.
    """
    spark = docs.sparkSession
    n_buckets = max(
        math.ceil(total_bytes(docs) / _BYTES_PER_LATTICE_TASK),
        get_shuffle_partitions(spark),
    )
    split_words = _make_word_splitter(model)
    decode = _make_decoder(model)
    unknown_id = model.unknown_id

    def build_requests(key: tuple, packed_block: pa.Table) -> pa.Table:
        texts = unpack_block(packed_block)["text"]
        vocabulary = pa.chunked_array(
            [split_words(chunk)[0] for chunk in texts.chunks]
        ).unique()
        sort_indices, buckets, offsets = _bucket_words(vocabulary, n_buckets)
        words = pa.record_batch({"word": vocabulary.take(sort_indices)})
        payloads = pa.array(
            [serialize_rows(words[start:stop]) for start, stop in pairwise(offsets)],
            pa.binary(),
        )
        return pa.table(
            {
                "bucket": buckets,
                "block": pa.repeat(key[0], len(buckets)),
                "words": payloads,
            }
        )

    def encode_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        words, word_offsets = zip(*map(split_words, block["text"].chunks), strict=True)
        words = pa.concat_arrays(words).dictionary_encode()
        ids, starts, lengths = _build_word_lookup(
            _bucket_words(words.dictionary, n_buckets)[0], responses
        )
        codes_by_chunk = np.split(
            words.indices.to_numpy(),
            np.cumsum([offsets[-1] for offsets in word_offsets[:-1]], dtype=int),
        )
        encoded = [
            _merge_unknowns(
                ids[concat_ranges(starts[codes], lengths[codes])],
                lengths_to_offsets(lengths[codes])[offsets],
                unknown_id,
            )
            for codes, offsets in zip(codes_by_chunk, word_offsets, strict=True)
        ]
        output_columns = {"row": block["row"], "ids": pa.chunked_array(encoded)}
        if verify:
            matches = [
                pc.equal(decode(id_lists), texts)
                for id_lists, texts in zip(encoded, block["text"].chunks, strict=True)
            ]
            output_columns["round_trip"] = pa.chunked_array(matches)
        return pa.table(output_columns)

    added_fields = StructType.fromDDL(
        "ids array<int>, round_trip boolean" if verify else "ids array<int>"
    )
    passthrough_columns = docs.drop("text", *added_fields.names).columns
    texts = docs.select(
        struct(*(col(f"`{name}`") for name in passthrough_columns)).alias("row"),
        sanitized_text().alias("text"),
    )
    blocks = pack_blocks(texts, ["row.doc_id"], _BLOCK_BYTES)
    requests = blocks.groupBy("block").applyInArrow(
        build_requests, "bucket int, block long, words binary"
    )
    requests = requests.repartitionById(n_buckets, "bucket").groupBy("bucket")
    words = requests.applyInArrow(
        _distinct_words, "word string, number long, bucket int"
    ).repartitionById(n_buckets, "bucket")
    responses = requests.cogroup(encode_words(words, model).groupBy("bucket"))
    responses = responses.applyInArrow(
        _build_responses, "block long, bucket int, ids binary"
    )
    schema = StructType([texts.schema["row"], *added_fields])
    return cogroup_with_responses(blocks, responses, encode_block, schema).select(
        "row.*", *added_fields.names
    )


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array gives null; null or out-of-range ids decode as unknown.

    With byte fallback, this returns the original text as normalised by the model.
    """
    decode_batch = _make_decoder(model)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        batches = slice_by_size(id_lists.value_lengths().fill_null(0), _IDS_PER_BATCH)
        return pa.concat_arrays([decode_batch(id_lists[batch]) for batch in batches])

    return when(ids.isNotNull(), decode(ids))


def _make_decoder(model: PieceModel) -> Callable[[pa.ListArray], pa.Array]:
    """Return a function that decodes lists of token ids to text."""
    surfaces = pa.array(model.surfaces())
    unknown_id = model.unknown_id
    strips_first_space = model.strips_first_space()
    is_word_start = np.zeros(len(surfaces), bool)
    is_word_start[
        [
            piece_id
            for piece, (piece_id, _) in model.scored_pieces.items()
            if strips_first_space and piece[0] == " "
        ]
    ] = True

    def decode(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, unknown_id)
        data, offsets = flatten_bytes(surfaces.take(ids))
        texts = []
        for start, stop in pairwise(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ):
            # Control tokens decode to nothing, so the first piece is the last token at the text's start offset.
            first_piece_index = np.searchsorted(offsets, offsets[start], "right") - 1
            has_dummy_prefix = (
                first_piece_index < stop and is_word_start[ids[first_piece_index]]
            )
            texts.append(
                data[offsets[start] + has_dummy_prefix : offsets[stop]]
                .tobytes()
                .decode(errors="replace")
            )
        return pa.array(texts, pa.string())

    return decode


def _make_word_splitter(
    model: PieceModel,
) -> Callable[[pa.Array], tuple[pa.Array, np.ndarray]]:
    """Return a function that splits texts into a flat array of normalised words and per-text offsets into it."""
    joined_byte_pairs = model.joined_bytes()
    only_adds_space = model.only_adds_space
    model_proto = model.serialized

    def normalize(texts: pa.Array) -> pa.Array:
        if only_adds_space:
            return pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        processor = SentencePieceProcessor(model_proto=model_proto)
        return pa.array(
            [processor.normalize(text) for text in texts.to_pylist()], pa.string()
        )

    def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = flatten_bytes(
            pc.replace_substring(normalize(texts), SPACE_MARK, " ")
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~joined_byte_pairs.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
            boundaries, offsets
        )

    return split_words


def _bucket_words(
    vocabulary: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort words by hash bucket, the non-empty buckets, and their offsets."""
    buckets = (hash_strings(vocabulary) % n_buckets).astype(np.int32)
    used_buckets, counts = np.unique(buckets, return_counts=True)
    return np.argsort(buckets, kind="stable"), used_buckets, lengths_to_offsets(counts)


def _collect_requested_words(
    asked: pa.Table,
) -> tuple[pa.Table, pa.DictionaryArray, np.ndarray]:
    """Return a bucket's requests sorted by block, their words dictionary-encoded in that order, and request offsets."""
    asked = asked.sort_by("block")
    requested_words = [
        contiguous_column(deserialize_rows(payload), "word")
        for payload in asked["words"]
    ]
    return (
        asked,
        pa.concat_arrays(requested_words).dictionary_encode(),
        lengths_to_offsets([len(words) for words in requested_words]),
    )


def _distinct_words(key: tuple, asked: pa.Table) -> pa.Table:
    words = _collect_requested_words(asked)[1].dictionary
    return pa.table(
        {
            "word": words,
            "number": np.arange(len(words)),
            "bucket": pa.repeat(key[0], len(words)),
        }
    )


def _build_responses(asked: pa.Table, encoded: pa.Table) -> pa.Table:
    """Return the token ids of each block's requested words, in request order."""
    asked, words, offsets = _collect_requested_words(asked)
    ids = encoded.sort_by("number").select(["ids"]).take(words.indices).combine_chunks()
    payloads = [serialize_rows(ids[start:stop]) for start, stop in pairwise(offsets)]
    return pa.table(
        {"block": asked["block"], "bucket": asked["bucket"], "ids": payloads}
    )


def _build_word_lookup(
    sort_indices: np.ndarray, responses: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return the flattened token ids of a block's words, with each word's start offset and token count."""
    id_lists = [
        contiguous_column(deserialize_rows(payload), "ids").cast(pa.list_(pa.int32()))
        for payload in responses.sort_by("bucket")["ids"]
    ]
    id_lists = pa.chunked_array(id_lists, pa.list_(pa.int32())).combine_chunks()
    offsets = id_lists.offsets.to_numpy()
    inverse_indices = np.argsort(sort_indices)
    return (
        id_lists.values.to_numpy(),
        offsets[inverse_indices],
        np.diff(offsets)[inverse_indices],
    )


def _merge_unknowns(
    ids: np.ndarray, offsets: np.ndarray, unknown_id: int
) -> pa.ListArray:
    """Split ids into one list per text, collapsing consecutive unknown ids within a text into one."""
    unknown_indices = np.flatnonzero(ids == unknown_id)
    duplicate_indices = np.setdiff1d(
        unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
    )
    return pa.ListArray.from_arrays(
        offsets - np.searchsorted(duplicate_indices, offsets),
        np.delete(ids, duplicate_indices),
    )
