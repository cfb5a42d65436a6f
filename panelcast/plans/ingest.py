"""Ingest raw CSV files, incremental deliveries, and corrections to the daily reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import corrections
from panelcast.operators.audit import column_counts
from panelcast.operators.reshape import stack
from panelcast.session import run_concurrently, create_local_df
from panelcast.sources import csv_files, deliveries
from panelcast.sources.storage import (
    exists,
    materialize,
    resolve_output_dir,
    write_table,
)
from panelcast.sources.tables import RAW_SCHEMAS, SCHEMAS, read_table, table_path

__all__ = [
    "load_raw_files",
    "source_files_load",
    "feed_lines_ingest",
    "late_visit_upsert",
]


def load_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the eight raw CSV inputs from ``data_dir`` into typed tables and profile the result.

    Returns row, null and distinct counts for every loaded column. A missing file or column,
    or a malformed value, raises ``InputError``. The manually maintained ``name_merges`` is also loaded
    if present; otherwise the existing table is kept, or an empty one is created.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    load_tasks = [
        partial(csv_files.load_raw_table, spark, data_dir, name, target_dir)
        for name in RAW_SCHEMAS
    ]
    counts = map(column_counts, run_concurrently(spark, load_tasks))

    mapping_table = "name_merges"
    if exists(spark, csv_files.csv_path(data_dir, mapping_table)):
        csv_files.load_raw_table(spark, data_dir, mapping_table, target_dir)
    elif not exists(spark, table_path(target_dir, mapping_table)):
        write_table(
            create_local_df(spark, [], SCHEMAS[mapping_table]),
            table_path(target_dir, mapping_table),
        )
    return stack(dict(zip(RAW_SCHEMAS, counts)), "table_name")


def source_files_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the eight inputs to ``raw`` as CSV and reload them into ``tables`` to show a lossless round trip.

    The returned counts are computed on the reloaded tables and match those of the originals.
    """
    target_dir = resolve_output_dir(spark, output_dir)

    def export_table(name: str) -> None:
        path = csv_files.csv_path(f"{target_dir}/raw", name)
        csv_files.write_csv(read_table(spark, data_dir, name), path)

    run_concurrently(spark, [partial(export_table, name) for name in RAW_SCHEMAS])
    return load_raw_files(spark, f"{target_dir}/raw", f"{target_dir}/tables")


def feed_lines_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse delivered CSV lines into one typed table per feed, routing invalid lines to ``quarantine``.

    Returns every line's status and the parsed values of valid lines. Reloading a file is idempotent.
    """
    lines_df = read_table(spark, data_dir, "feed_lines")
    parsed_df = materialize(deliveries.parse_lines(lines_df), "parsed-lines")
    deliveries.store_lines(parsed_df, resolve_output_dir(spark, output_dir))
    return parsed_df.select("line_id", "feed", "status", *deliveries.PARSED_COLUMNS)


def late_visit_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected daily reports into the ``visits`` table.

    Each store-day uses its latest delivery with a non-null count. Returns every store-day with its current
    count, the source line, and whether it was inserted, updated or unchanged.
    """
    visits_dir = f"{resolve_output_dir(spark, output_dir)}/visits"
    table = corrections.get_or_create_visit_table(
        read_table(spark, data_dir, "air_visit_data"), visits_dir
    )
    parsed_df = deliveries.parse_lines(read_table(spark, data_dir, "feed_lines"))
    corrections.upsert_corrections(
        table, deliveries.accepted_rows(parsed_df, deliveries.REPORT_FEED)
    )
    return corrections.classify_changes(table)
