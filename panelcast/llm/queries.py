"""Jobs that run each corpus operator on the tables in a data directory, with a verifiable row per input row."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char_length,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from panelcast.llm.decontamination import flag_contamination
from panelcast.llm.exact_copies import DeduplicationIndex
from panelcast.llm.html_extraction import extract_main_text
from panelcast.llm.jaccard import jaccard_join
from panelcast.llm.language import fit_language_model, identify_language
from panelcast.llm.merkle import Manifest, write_manifest
from panelcast.llm.piece_encoding import encode_pieces
from panelcast.llm.piece_model import PieceModel
from panelcast.llm.prefix_trie import build_prefix_trie, with_terminal_digests
from panelcast.llm.quality import judge_by_host
from panelcast.llm.repeats import remove_repeats
from panelcast.llm.secret_scan import BASE_KINDS, scan_secrets
from panelcast.llm.sharding import SHARD_BYTES, write_shards
from panelcast.llm.tables import read_corpus_table, sanitized_text
from panelcast.llm.token_files import (
    TokenizerConfig,
    read_token_files,
    write_token_files,
)
from panelcast.sources.storage import list_complete_subdirs, resolve_output_dir
from panelcast.sources.tables import InputError

__all__ = [
    "page_texts",
    "document_languages",
    "benchmark_overlaps",
    "repeated_passages",
    "document_shards",
    "document_secrets",
    "near_duplicate_groups",
    "piece_ids",
    "token_id_files",
    "document_quality",
    "corpus_manifest",
    "manifest_audit",
    "manifest_changes",
    "exact_copies",
    "indexed_copies",
    "conversation_prefixes",
]

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}."
        )
    return os.path.join(directory, name)


def held_out() -> Column:
    """Return a predicate for the third of documents held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using per-host wrapper induction."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        char_length("text").cast("long").alias("n_chars"),
        "host",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark and list the matching items."""
    flagged = flag_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id", "contaminated", "n_windows", "item_ids", "most_equal_words"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes, returning each document's remaining text and removed spans.

    Repeated 50-word passages are also reported, but those shorter than 400 bytes are not removed.
    """
    n_bytes = octet_length(sanitized_text()).cast("long")
    return remove_repeats(_read_documents(spark, data_dir), passage_words=50).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        col("removed").alias("removed_spans"),
        sanitized_text("kept").alias("kept_text"),
        "n_repeated_words",
        (col("n_repeated_words") > 0).alias("has_repeated_passage"),
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-limited shards and read back each document's shard assignment."""
    written, manifest = write_shards(
        _read_documents(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        max_bytes,
    )
    assignments = written.select(
        "doc_id", "shard", octet_length(sanitized_text()).cast("long").alias("n_bytes")
    )
    shard_stats = manifest.withColumnsRenamed(
        {"n_docs": "shard_docs", "n_bytes": "shard_bytes"}
    )
    return assignments.join(shard_stats, "shard").select(
        *assignments.columns, "shard_docs", "shard_bytes"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts by kind and verdict and spans as ``kind:start:end``.

    Spans for ``BASE_KINDS`` cover the full pattern match, so an assignment's span starts at the variable name.
    """

    def count_secrets(field: str, value: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    def adjust_span_start(secret: Column) -> Column:
        start = when(secret.kind.isin(*BASE_KINDS), secret.match_start).otherwise(
            secret.start
        )
        return secret.withField("start", start)

    def format_spans(secrets: Column) -> Column:
        spans = sort_array(transform(secrets, adjust_span_start))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_secrets = F.filter("secrets", lambda secret: secret.kind.isin(*BASE_KINDS))
    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in BASE_KINDS),
        sha2(format_spans(base_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        *(
            count_secrets("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return jaccard_join(_read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = encode_pieces(
        _read_documents(spark, data_dir).select("doc_id", "text"), model, verify=True
    )
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to training files and read back each document's offset and checksum."""
    directory = resolve_output_dir(spark, output_dir)
    config = TokenizerConfig(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
        by_word=True,
    )
    write_token_files(_read_documents(spark, data_dir), directory, config)
    return read_token_files(spark, directory).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes document- and source-level filtering."""
    return judge_by_host(_read_documents(spark, data_dir))


def corpus_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents' Merkle manifest, and return each source's subroot and the root."""
    return write_manifest(
        _read_documents(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).sources


def manifest_audit(
    spark: SparkSession,
    data_dir: str,
    manifest_dir: str,
    trusted_root: str | None = None,
) -> DataFrame:
    """Check whether each document in a stored manifest is still in the corpus and unchanged."""
    return (
        Manifest.read(spark, manifest_dir)
        .verify(_read_documents(spark, data_dir), trusted=trusted_root)
        .drop("proof")
    )


def manifest_changes(
    spark: SparkSession, manifest_dir: str, earlier_dir: str
) -> DataFrame:
    """Return the documents added, removed or changed between two stored manifests."""
    return Manifest.read(spark, manifest_dir).changes_since(
        Manifest.read(spark, earlier_dir)
    )


def exact_copies(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Index the documents and return their exact-duplicate groups, including earlier runs in ``index_dir``."""
    return DeduplicationIndex(spark, resolve_output_dir(spark, index_dir)).insert(
        _read_documents(spark, data_dir), label
    )


def indexed_copies(spark: SparkSession, data_dir: str, index_dir: str) -> DataFrame:
    """Check each document for an exact duplicate in a stored index, without modifying the index."""
    if not list_complete_subdirs(spark, f"{index_dir}/directory"):
        raise InputError(f"There is no index of copies at {index_dir}.")
    return DeduplicationIndex(spark, index_dir).lookup(_read_documents(spark, data_dir))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its conversation count and the bytes saved by sharing it."""
    return with_terminal_digests(
        build_prefix_trie(read_corpus_table(spark, data_dir, "conversations"))
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
