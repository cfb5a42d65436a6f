"""Store token ids for training as one concatenated array with Elias-Fano encoded document boundaries.

The directory contains two tables. Spark commits their files, so a lost executor leaves no partial output.

``segments`` stores the array, ordered by ``part`` (a file) and ``segment`` (a row of roughly 100,000 ids):

- ``ids``: whole documents concatenated, as little-endian unsigned integers of ``id_bytes`` bytes;
- ``boundaries``: the document boundary offsets, encoded with ``EliasFano``;
- ``doc_ids``, with ``first_doc_id`` and ``last_doc_id`` for document lookups;
- ``segment_start``: the segment's token offset within its part.

``parts`` stores ``part_start``, each part's global token offset. It is written last as a completion marker.
"""

import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.arrays import to_binary_array, slice_by_size, split_batches
from panelcast.llm.elias_fano import EliasFano
from panelcast.llm.tables import doc_id, total_bytes, sanitized_text
from panelcast.llm.token_encoders import TextEncoder, WordEncoder
from panelcast.sources.storage import write_table, create_overwrite_writer

_LOOKUP_BYTES = 4 << 20
# Token ids compress poorly, and rows are large: Parquet's defaults would buffer hundreds of rows in memory.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}
_ELIAS_FANO_FIELDS = [("length", pa.int32()), ("low_width", pa.int32())] + [
    (name, pa.binary()) for name in EliasFano._fields[2:]
]
_SEGMENT_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("segment", pa.int32()),
        ("segment_start", pa.int64()),
        ("first_doc_id", pa.int64()),
        ("last_doc_id", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("id_bytes", pa.int32()),
        ("ids", pa.binary()),
        ("boundaries", pa.struct(_ELIAS_FANO_FIELDS)),
    ]
)


@dataclass(frozen=True)
class TokenizerConfig:
    """The path to a ``tokenizers`` JSON file and the end-of-document token id.

    Set ``by_word`` only for a tokenizer compatible with ``WordEncoder``. Each task then encodes every
    distinct word once, which produces the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


def write_token_files(
    docs: DataFrame,
    token_dir: str,
    config: TokenizerConfig,
    part_bytes: int = 64 << 20,
    segment_bytes: int = 1 << 18,
) -> None:
    """Tokenize and write the documents in ascending ``doc_id`` order, with nulls last and ties broken by text.

    ``part_bytes`` and ``segment_bytes`` measure input text. A null or empty text encodes to just ``end_id``.
    """
    tokenizer_json = Path(config.path).read_text("utf-8")
    end_id = config.end_id
    make_encoder = partial(
        WordEncoder if config.by_word else TextEncoder, tokenizer_json, end_id
    )
    # Fail fast on the driver, rather than in every task, if the tokenizer is incompatible.
    make_encoder()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = make_encoder()
        position = {
            "part": TaskContext.get().partitionId(),
            "segment": 0,
            "segment_start": 0,
        }
        for batch in split_batches(batches, "text", _LOOKUP_BYTES):
            ids, offsets = encoder(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            segments = []
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]), segment_bytes
            ):
                bounds = offsets[row_slice.start : row_slice.stop + 1]
                segment_tokens = ids[bounds[0] : bounds[-1]]
                segments.append(
                    position
                    | _build_segment(
                        batch["doc_id"][row_slice], segment_tokens, bounds - bounds[0]
                    )
                )
                position["segment"] += 1
                position["segment_start"] += len(segment_tokens)
            yield pa.RecordBatch.from_pylist(segments, _SEGMENT_SCHEMA)

    spark = docs.sparkSession
    sort_cols = [col("doc_id").asc_nulls_last(), xxhash64("text"), col("text")]
    n_partitions = max(
        math.ceil(total_bytes(docs) / part_bytes), spark.sparkContext.defaultParallelism
    )
    texts = docs.select(doc_id(), sanitized_text().alias("text"))
    texts = texts.repartitionByRange(n_partitions, *sort_cols[:2]).sortWithinPartitions(
        *sort_cols
    )
    segments = texts.mapInArrow(encode_partition, from_arrow_schema(_SEGMENT_SCHEMA))
    path = f"{token_dir}/segments"
    create_overwrite_writer(segments, path).options(**_PARQUET_OPTIONS).parquet(path)

    # The unpartitioned window is cheap because it sorts only one row per file.
    part_sizes = (
        _read_segments(spark, token_dir)
        .groupBy("part")
        .agg(F.sum(expr("length(ids) div id_bytes")).alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    write_table(part_sizes.withColumn("part_start", part_start), f"{token_dir}/parts")


def read_token_files(
    spark: SparkSession, token_dir: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all documents, or a few by id, as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is binary, with each id as a little-endian unsigned 32-bit integer.
    """
    segments = _read_segments(spark, token_dir)
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    if requested_ids is not None:
        range_filters = (
            lit(document_id).between(col("first_doc_id"), col("last_doc_id"))
            for document_id in requested_ids
        )
        segments = segments.where(reduce(or_, range_filters, lit(False)))
    parts = spark.read.parquet(f"{token_dir}/parts").select("part", "part_start")

    def unpack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", _LOOKUP_BYTES):
            for segment in batch.to_pylist():
                start = segment["part_start"] + segment["segment_start"]
                if requested_ids is None:
                    yield _unpack_documents(segment, start, 0, len(segment["doc_ids"]))
                else:
                    doc_indices = (
                        index
                        for index, document_id in enumerate(segment["doc_ids"])
                        if document_id in requested_ids
                    )
                    yield from (
                        _unpack_documents(segment, start, index, 1)
                        for index in doc_indices
                    )

    return segments.join(parts, "part").mapInArrow(
        unpack_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_segments(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{token_dir}/segments"
    )


def _build_segment(doc_ids: pa.Array, ids: np.ndarray, boundaries: np.ndarray) -> dict:
    return {
        "first_doc_id": pc.min(doc_ids).as_py(),
        "last_doc_id": pc.max(doc_ids).as_py(),
        "doc_ids": doc_ids.to_pylist(),
        "id_bytes": ids.itemsize,
        "ids": ids.tobytes(),
        "boundaries": EliasFano.encode(boundaries)._asdict(),
    }


def _unpack_documents(
    segment: dict, start: int, first_index: int, count: int
) -> pa.RecordBatch:
    """Unpack ``count`` documents starting at ``first_index``. ``start`` is the segment's global token offset."""
    offsets = EliasFano(**segment["boundaries"]).select(first_index, count + 1)
    ids = np.frombuffer(segment["ids"], f"<u{segment['id_bytes']}")[
        offsets[0] : offsets[-1]
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array(
                segment["doc_ids"][first_index : first_index + count], pa.int64()
            ),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids.astype("<u4"), offsets - offsets[0]),
        }
    )
