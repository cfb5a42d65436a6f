"""Load a SentencePiece model and build the piece lookup table that the lattice is joined to.

A unigram model scores its pieces and encodes a word as the highest-scoring lattice path. A BPE model
ranks merges instead and greedily applies the best remaining one, breaking ties leftmost first. Its
encoding is therefore the path whose merges happen earliest, so an edge's cost is the order of its last merge.
"""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from panelcast.session import create_local_df

_RANK_BITS, _PLACE_BITS = 20, 12

SPACE_MARK = "▁"
MAX_PIECES = 1 << _RANK_BITS
MERGE_SHIFT = 1 << _RANK_BITS

_UNKNOWN_PENALTY = 10.0
_PieceType = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. Pieces use plain spaces instead of ``SPACE_MARK`` to match the input text."""

    serialized: bytes
    is_bpe: bool
    scored_pieces: dict[str, tuple[int, float]]
    unknown_id: int
    byte_ids: list[int]
    only_adds_space: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file. Models with user-defined or unused pieces raise ``ValueError``."""
        serialized = Path(path).read_bytes()
        proto = ModelProto.FromString(serialized)
        piece_types = [piece.type for piece in proto.pieces]
        normalizer = proto.normalizer_spec
        if (
            proto.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or len(piece_types) > MAX_PIECES
        ):
            raise ValueError(
                f"{path} is not a unigram or BPE model of at most {MAX_PIECES} pieces."
            )
        if _PieceType.USER_DEFINED in piece_types or _PieceType.UNUSED in piece_types:
            raise ValueError(
                f"{path} has user-defined or unused pieces, which are not supported."
            )

        ids = {piece.piece: piece_id for piece_id, piece in enumerate(proto.pieces)}
        normal_pieces = [
            piece for piece in proto.pieces if piece.type == _PieceType.NORMAL
        ]
        normalizes_text = (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        )
        adds_prefix_space = (
            normalizer.add_dummy_prefix
            and not proto.trainer_spec.treat_whitespace_as_suffix
        )
        return cls(
            serialized,
            proto.trainer_spec.model_type == TrainerSpec.BPE,
            {
                piece.piece.replace(SPACE_MARK, " "): (ids[piece.piece], piece.score)
                for piece in normal_pieces
            },
            piece_types.index(_PieceType.UNKNOWN),
            (
                [ids[f"<0x{byte:02X}>"] for byte in range(256)]
                if proto.trainer_spec.byte_fallback
                else []
            ),
            adds_prefix_space and not normalizes_text,
        )

    @property
    def longest_piece(self) -> int:
        """Length of the longest piece, in characters."""
        return max(map(len, self.scored_pieces))

    @property
    def unknown_cost(self) -> float:
        """Cost of an out-of-vocabulary character."""
        return (
            0
            if self.is_bpe
            else _UNKNOWN_PENALTY
            - min(score for _, score in self.scored_pieces.values())
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``piece``, with a ``match`` index ordered by length and its suffix ``edges``.

        The edges cover the piece's last character and its in-vocabulary suffixes, shortest first. Each has a
        ``length``, an ``id`` and a ``cost`` (the negated score). For BPE, the cost encodes the order of the last
        merge, adding ``MERGE_SHIFT`` shifts that merge by one character, and ``right`` is the length of its right
        operand. An out-of-vocabulary character's id is its UTF-8 bytes prefixed with 0x01, as a negated integer.
        """
        if self.is_bpe:
            scores = sorted(
                {score for _, score in self.scored_pieces.values()}, reverse=True
            )
            rank_by_score = {score: rank for rank, score in enumerate(scores)}
            ranks = {
                piece: rank_by_score[score]
                for piece, (_, score) in self.scored_pieces.items()
            }
            costs = {
                piece: merge
                for piece in ranks
                if (merge := _find_last_merge(piece, ranks))
            }
        else:
            costs = {
                piece: (-score, 0) for piece, (_, score) in self.scored_pieces.items()
            }
        edges = {
            piece: (len(piece), self.scored_pieces[piece][0], *cost)
            for piece, cost in costs.items()
        }

        def get_suffix_edges(piece: str) -> list[tuple]:
            unknown_edge = (
                1,
                -int.from_bytes(b"\1" + piece[-1].encode()),
                self.unknown_cost,
                0,
            )
            longer_edges = [
                edges[piece[-length:]]
                for length in range(2, len(piece) + 1)
                if piece[-length:] in edges
            ]
            return [edges.get(piece[-1], unknown_edge), *longer_edges]

        edge_schema = f"struct<length: int, id: long, cost: {'long' if self.is_bpe else 'float'}, right: int>"
        rows = [
            (piece, match, get_suffix_edges(piece))
            for match, piece in enumerate(sorted(edges, key=len))
        ]
        return create_local_df(
            spark, rows, f"piece string, match long, edges array<{edge_schema}>"
        )

    def joined_bytes(self) -> np.ndarray:
        """Return a mask where index ``256 * a + b`` is true if byte b can follow a within a piece or character."""
        mask = np.zeros((256, 256), bool)
        mask[:, 0x80:0xC0] = True
        for encoded in map(str.encode, self.scored_pieces):
            for pair in zip(encoded, encoded[1:], strict=False):
                mask[pair] = True
        return mask.ravel()

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        processor = SentencePieceProcessor(model_proto=self.serialized)
        surfaces = [b""] * processor.get_piece_size()
        surfaces[self.unknown_id] = processor.decode([self.unknown_id]).encode()
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        for piece, (piece_id, _) in self.scored_pieces.items():
            surfaces[piece_id] = piece.encode()
        return surfaces

    def strips_first_space(self) -> bool:
        """Return whether decoding strips the first piece's leading space."""
        normalizer = ModelProto.FromString(self.serialized).normalizer_spec
        return normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces


def _find_last_merge(piece: str, ranks: dict[str, int]) -> tuple[int, int] | None:
    """Return the sort key and right operand length of a piece's last merge, or None if BPE cannot produce it.

    Merges are keyed by rank and position. A merge that outranks the one that enabled it runs immediately
    after it, so pieces are completed in order of their maximum merge key, then of their own rank.
    """
    bounds = list(range(len(piece) + 1))
    max_key = 0
    right_length = 0
    while len(bounds) > 2:
        pairs = [
            (piece[start:end], start, middle)
            for start, middle, end in zip(bounds, bounds[1:], bounds[2:])
        ]
        candidates = [
            (ranks[pair] << _PLACE_BITS | start, middle)
            for pair, start, middle in pairs
            if pair in ranks
        ]
        if not candidates:
            return None
        key, middle = min(candidates)
        max_key = max(max_key, key)
        right_length = len(piece) - middle
        bounds.remove(middle)
    return max_key << _RANK_BITS | ranks[piece], right_length
