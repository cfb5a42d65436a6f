"""Sink that upserts a streaming aggregate into a stored table."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelcast.session import ROCKSDB_STATE_CONF, get_shuffle_partitions, sql_settings
from panelcast.sources.keyed_table import KeyedTable

_ROWS_PER_STATE_PARTITION = 1_000_000


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: KeyedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.table.read()


def start_upsert_stream(
    updates: DataFrame,
    keys: Sequence[str],
    folder: str,
    trigger_interval: str | None = None,
    expected_rows: int = 0,
) -> StreamingTable:
    """Upsert a stream's changed rows into ``<folder>/table``, resuming from its checkpoint.

    By default the query stops after processing all available data. With a ``trigger_interval``,
    such as ``"5 minutes"``, it keeps running. Writes are idempotent: each batch is stored under its
    batch ID, so a replay after a failure overwrites it and nothing is double-counted.

    The first run fixes the number of state partitions, sized from the input's ``expected_rows``.
    Unless the session configures a state store, state is kept in RocksDB rather than on the heap.
    """
    spark = updates.sparkSession
    table = KeyedTable(spark, f"{folder}/table", updates.schema, list(keys))
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(table.upsert)
        .trigger(**trigger)
    )
    num_partitions = math.ceil(expected_rows / _ROWS_PER_STATE_PARTITION)
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(num_partitions)}
        if num_partitions > get_shuffle_partitions(spark)
        else {}
    )
    # The query copies the session config at startup, so these settings outlast the block.
    with sql_settings(spark, ROCKSDB_STATE_CONF), sql_settings(
        spark, shuffle_conf, override=True
    ):
        return StreamingTable(writer.start(), table)
