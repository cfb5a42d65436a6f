"""Data directory fixtures for the corpus queries."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents


@pytest.fixture(scope="session")
def corpus(data_dir) -> list[dict]:
    """The documents from the smallest supplied dataset, plus the edge-case documents."""
    return (
        pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
        + make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def corpus_dir(corpus, data_dir, tmp_path_factory) -> str:
    """A data directory containing the ``corpus`` documents and the supplied benchmark."""
    folder = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.Table.from_pylist(corpus, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    (folder / "benchmark.parquet").write_bytes(
        Path(data_dir, "benchmark.parquet").read_bytes()
    )
    return str(folder)


@pytest.fixture
def many_partitions(spark, without_broadcasts):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as on a large cluster."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
