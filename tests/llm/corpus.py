"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es or nt ea ti st ing ly".split(),
    "south": "ci ón es ra que ado as os ue ll rr ñ ja ez ta do co mi bo".split(),
    "east": "ни ко ст ра по ов ен ли то на пр ый ть ск да ми".split(),
}
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "doc_key row hash block part parcel start end ids words seed slot shard score secrets removed kept size "
    "host signals prediction n_words n_bytes component_id contaminated item_id depth prefix home first"
).split()


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    """Generate ``n_words`` words from random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "north",
    source: str | None = "site",
) -> dict:
    """Build a row of the documents table."""
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts: list[str | None]) -> list[dict]:
    """Build one document per text, with sequential IDs starting at 0."""
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def create_documents_df(
    spark: SparkSession, rows: list[dict], num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned documents DataFrame with an extra column for each conflicting name."""
    table = pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(num_partitions)


def make_edge_case_documents() -> list[dict]:
    """Build documents covering nulls in every column, empty and very long texts, and duplicate IDs and rows."""
    duplicate = make_document(1007, generate_text(1007, 90))
    return [
        make_document(1001, None),
        make_document(1002, ""),
        make_document(1003, " \t\r\n\x0b\x0c "),
        make_document(1004, "12345 ... !!!"),
        make_document(
            1005, "Ünï©ödé\xa0ΣΑΣ İ 日本語のテキスト 🙂🙂 é \x00 nul ▁ mark\x85end\x1c"
        ),
        make_document(1006, generate_text(1006, 60_000)),
        duplicate,
        duplicate,
        make_document(1008, generate_text(1008, 70), lang=None, source=None),
        make_document(1008, generate_text(1009, 70)),
        make_document(None, generate_text(1010, 80)),
        make_document(None, None, None, None),
        make_document(-5, "a" * 300_000),
        make_document(2**62, "x"),
    ]


def to_sorted_tuples(rows, *columns: str) -> list[tuple]:
    """Return the given columns of Spark rows or dicts as tuples, using a null-safe sort."""
    return sorted((tuple(row[name] for name in columns) for row in rows), key=repr)
