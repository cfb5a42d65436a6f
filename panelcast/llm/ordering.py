"""Distributed row numbering that avoids shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from panelcast.llm.tables import materialize


def with_offsets(
    df: DataFrame, order_by: Sequence[str], weight: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``weight`` ordered by ``order_by``, and the ``total`` weight.

    If ``group_by`` is given, both are computed per group; its columns must not contain nulls. Rows are
    range-partitioned into roughly equal sizes, even if all sort keys are equal, and each partition starts
    from the sum of the preceding ones. The partitions are materialized because their boundaries are
    sampled and may change on recomputation.
    """
    df = materialize(
        df.withColumns({"_weight": weight, "_tie": monotonically_increasing_id()}),
        "unordered",
    )
    partitioned_df = df.repartitionByRange(*group_by, *order_by, "_tie").withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    keys = [*group_by, "_range"]

    def sum_preceding_weights(window) -> Column:
        return F.sum("_weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("_weight")

    group_window = Window.partitionBy(*group_by)
    partition_totals = partitioned_df.groupBy(keys).agg(
        F.sum("_weight").alias("_weight")
    )
    partition_offsets = partition_totals.select(
        *keys,
        sum_preceding_weights(group_window.orderBy("_range")).alias("_start"),
        F.sum("_weight").over(group_window).alias("total")
    )
    offset = col("_start") + sum_preceding_weights(
        Window.partitionBy(keys).orderBy(*order_by, "_tie")
    )
    return (
        partitioned_df.join(partition_offsets, keys)
        .withColumn("offset", offset)
        .drop("_weight", "_tie", "_range", "_start")
    )
