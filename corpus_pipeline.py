"""From raw documents to training tokens: filter by language, deduplicate, decontaminate, redact, encode.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All
but the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, size, struct, when

from panelcast.llm.decontamination import flag_contamination
from panelcast.llm.jaccard import drop_near_duplicates
from panelcast.llm.language import fit_language_model, identify_language
from panelcast.llm.piece_encoding import encode_pieces
from panelcast.llm.piece_model import PieceModel
from panelcast.llm.queries import PIECE_MODEL, held_out, resolve_tokenizer_path
from panelcast.llm.secret_scan import redacted_text, scan_secrets
from panelcast.llm.tables import read_corpus_table, materialize

# Benchmark items shorter than this match clean documents by chance.
CONTAMINATION_WINDOW_WORDS = 5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages learned from the labels.

    If there are no usable labels to train on, every text that contains a letter is kept.
    Duplicate rows are either all kept or all dropped.
    """
    model = fit_language_model(docs.filter(~held_out()))
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return (
        identify_language(_select_with_row_struct(docs, "text"), model)
        .filter(~col("rejected"))
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate, keeping one row with the lowest ``doc_id`` per group of exact or near duplicates.

    Identical rows collapse to one. Texts that are null or have no words are never grouped, so all are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a ``benchmark`` table item by at least ``CONTAMINATION_WINDOW_WORDS`` words.

    Null texts are kept. Duplicate rows are either all kept or all dropped.
    """
    flagged = flag_contamination(
        _select_with_row_struct(docs, "doc_id", "text"),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )
    return flagged.filter(col("most_equal_words") < CONTAMINATION_WINDOW_WORDS).select(
        "row.*"
    )


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that appear to be live and recompute ``n_chars``.

    Example credentials and null texts are left unchanged, and no rows are dropped.
    """
    scanned = scan_secrets(
        _select_with_row_struct(docs, "doc_id", "text", "source")
    ).withColumn("redacted", redacted_text())
    changed = col("redacted") != col("text")
    n_chars = when(changed, char_length("redacted")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("redacted")).withField("n_chars", n_chars)
    return scanned.select(row.alias("row")).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids`` and token count, ``n_tokens``.

    Null texts produce no ids. Duplicate rows are each encoded.
    """
    encoded = encode_pieces(docs, PieceModel.load(resolve_tokenizer_path(PIECE_MODEL)))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_live_secrets),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row, nested in a struct to avoid name collisions with operator output."""
    return docs.select(*columns, struct("*").alias("row"))
