"""Upsert late-arriving and corrected daily reports into the visit table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct, when

from panelcast.columns import STORE_DAY, VISITORS
from panelcast.sources.keyed_table import VERSION, KeyedTable

# The correction from the most recently received file takes precedence, with ties going to the later line.
_PRECEDENCE_COLUMNS = ["received_at", "line_id"]


def get_or_create_visit_table(reports: DataFrame, table_dir: str) -> KeyedTable:
    """Return the visit table in ``table_dir``, creating it from the deduplicated reports if needed."""
    initial_df = reports.groupBy(STORE_DAY).agg(
        F.max(VISITORS).alias(VISITORS),
        lit(None).cast("timestamp_ntz").alias("received_at"),
        lit(None).cast("long").alias("line_id"),
    )
    table = KeyedTable(reports.sparkSession, table_dir, initial_df.schema, STORE_DAY)
    if not table.versions():
        table.upsert(initial_df)
    return table


def upsert_corrections(table: KeyedTable, corrections: DataFrame) -> None:
    """Upsert the latest correction with a non-null count per store-day, if newer than the stored row.

    Rows retain their delivery time, so the upsert is idempotent and files may be merged in any order.
    """
    latest_df = (
        corrections.filter(col(VISITORS).isNotNull())
        .groupBy(STORE_DAY)
        .agg(F.max(struct(*_PRECEDENCE_COLUMNS, VISITORS)).alias("winner"))
        .select(*STORE_DAY, "winner.*")
    )
    # Only previously applied corrections can supersede a new one, so skip scanning the initial load.
    applied_df = (
        table.changes(after=0)
        .groupBy(STORE_DAY)
        .agg(F.max(struct(*_PRECEDENCE_COLUMNS)).alias("applied"))
    )
    is_newer = col("applied").isNull() | (struct(*_PRECEDENCE_COLUMNS) > col("applied"))
    table.upsert(latest_df.join(applied_df, STORE_DAY, "left").filter(is_newer))


def classify_changes(table: KeyedTable) -> DataFrame:
    """Label each current row ``inserted``, ``updated`` or ``unchanged`` relative to the initial load."""
    store_days = (
        table.changes()
        .groupBy(STORE_DAY)
        .agg(
            max_by(VISITORS, VERSION).alias(VISITORS),
            max_by("line_id", VERSION).alias("line_id"),
            min_by(VISITORS, VERSION).alias("first_count"),
            F.min(VERSION).alias("first_version"),
        )
    )
    change_type = (
        when(col("first_version") > 0, "inserted")
        .when(col(VISITORS).eqNullSafe(col("first_count")), "unchanged")
        .otherwise("updated")
    )
    return store_days.select(
        *STORE_DAY, VISITORS, "line_id", change_type.alias("change")
    )
