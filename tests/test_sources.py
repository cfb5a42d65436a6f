"""Tests for table ingestion, validation and storage."""

import itertools
from types import SimpleNamespace

import pytest
from panelcast.plans import ingest
from panelcast.session import create_local_df
from panelcast.sources import storage
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.tables import (
    RAW_SCHEMAS,
    InputError,
    validate_tables,
    read_table,
)
from tests.comparison import assert_same_rows
from tests.odd_tables import write_rows


def test_csv_round_trip_preserves_all_rows(spark, odd_dir, tmp_path):
    ingest.source_files_load(spark, odd_dir, str(tmp_path))
    for name in RAW_SCHEMAS:
        assert_same_rows(
            read_table(spark, f"{tmp_path}/tables", name),
            read_table(spark, odd_dir, name),
        )
    assert read_table(spark, f"{tmp_path}/tables", "name_merges").isEmpty()

    (tmp_path / "raw" / "name_merges.csv").write_text(
        "old_name,new_name,name_kind\na,b,city\n"
    )
    ingest.load_raw_files(spark, f"{tmp_path}/raw", f"{tmp_path}/tables")
    assert read_table(spark, f"{tmp_path}/tables", "name_merges").count() == 1


def test_validate_tables_reports_all_errors(spark, tmp_path):
    write_rows(tmp_path / "name_merges.parquet", "name_merges", [])
    invalid_df = create_local_df(spark, [], "air_store_id string, visit_date string")
    invalid_df.write.parquet(f"{tmp_path}/air_visit_data.parquet")
    error_pattern = "visit_date is string, not date; air_visit_data lacks column visitors; table date_info is missing$"
    with pytest.raises(InputError, match=error_pattern):
        validate_tables(
            spark, str(tmp_path), ["name_merges", "air_visit_data", "date_info"]
        )


def test_uncommitted_upsert_is_invisible_and_can_be_retried(spark, tmp_path):
    def make_df(*rows):
        return create_local_df(spark, rows, "key string, value int")

    table = KeyedTable(spark, str(tmp_path), make_df().schema, ["key"])
    assert table.read().isEmpty()
    table.upsert(make_df(("a", 1), ("b", 2)))

    uncommitted_writer = make_df(("a", 99)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(f"{tmp_path}/version=1")
    assert dict(table.read().collect()) == {"a": 1, "b": 2}

    table.upsert(make_df(("b", None), ("c", 3)))
    assert dict(table.read().collect()) == {"a": 1, "b": None, "c": 3}


def test_reads_start_from_latest_snapshot(spark, tmp_path):
    def make_df(*rows):
        return create_local_df(spark, rows, "key string, value int")

    table = KeyedTable(
        spark, str(tmp_path), make_df().schema, ["key"], snapshot_every=2
    )
    for version, key in [(0, "a"), (1, "b"), (2, "a"), (2, "a"), (3, "b")]:
        table.upsert(make_df((key, version)), version)
    assert dict(table.read().collect()) == {"a": 2, "b": 3}
    assert all(
        "_snapshots" in path or "version=3" in path
        for path in table.read().inputFiles()
    )


def test_write_table_overwrites_existing_table_but_not_unrelated_files(spark, tmp_path):
    for row_count in (3, 2):
        assert (
            storage.write_table(spark.range(row_count), str(tmp_path)).count()
            == row_count
        )
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError, match="notes.txt"):
            storage.write_table(spark.range(1), str(path))
    assert unrelated_file.read_text() == "keep"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = storage.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get(storage.CHECKPOINT_DIR_KEY) in path for path in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    mock_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_shared_dir(SimpleNamespace(sparkContext=mock_context, conf={}))
