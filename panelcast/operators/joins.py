"""Many-to-one joins that handle skewed join keys."""

import re
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from panelcast.session import get_shuffle_partitions
from panelcast.sources.storage import materialize

# Hot keys can't be detected in advance for a stream, so every key gets this many salt buckets.
STREAM_SLICES = 32


class HotKeys:
    """Detects skewed values of the key ``columns`` in ``rows``. Computed lazily and cached.

    ``rows`` need not be the fact table: store counts per city identify the hot cities in any store-day
    table. ``spread_by`` lists the fact columns hashed into the salt, by default all without floats or maps.
    """

    def __init__(
        self, rows: DataFrame, columns: Sequence[str], spread_by: Sequence[str] = ()
    ):
        self.rows = rows
        self.columns = list(columns)
        self.spread_by = list(spread_by)

    @cached_property
    def slices(self) -> DataFrame:
        """Salt bucket counts for keys larger than a quarter of an average shuffle partition.

        There are always fewer such keys than four times the number of partitions.
        """
        key_counts = self.rows.groupBy(self.columns).count()
        row_fraction = col("count") / key_counts.agg(F.sum("count")).scalar()
        n_buckets = ceil(
            row_fraction * 4 * get_shuffle_partitions(self.rows.sparkSession)
        ).alias("_slices")
        return materialize(
            key_counts.select(*self.columns, n_buckets).filter("_slices > 1"),
            "hot-keys",
        )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    lookup_rows: int | None = None,
    hot: HotKeys | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Inner or left join a possibly skewed fact table to a lookup table.

    A lookup within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast. Its size is derived from
    ``lookup_rows`` if given, or from the optimiser's estimate otherwise. Larger lookups use a salted
    join: a hot key's fact rows are distributed over several salt buckets, and its lookup row is
    replicated to each. If ``hot`` is not given, hot keys are detected with an extra scan of the facts.
    ``hashed`` hints a shuffle hash join, which holds each lookup partition in memory and avoids sorting the facts.
    """
    on = list(on)
    if fits_broadcast(lookup, lookup_rows):
        return facts.join(broadcast(lookup), on, how)

    # The salt must be deterministic across task retries, which rules out random values and computed
    # doubles. The input partition id distinguishes duplicate rows.
    hot = hot or HotKeys(facts, on)
    hash_cols = [
        name for name, dtype in facts.dtypes if not re.search("double|float|map", dtype)
    ]
    row_hash = xxhash64(*(hot.spread_by or [spark_partition_id(), *hash_cols]))
    if facts.isStreaming:
        fact_buckets = lookup_buckets = lit(STREAM_SLICES)
    else:
        facts, lookup = (
            df.join(broadcast(hot.slices), hot.columns, "left")
            for df in (facts, lookup)
        )
        lookup_buckets = coalesce("_slices", lit(1))
        has_null_key = reduce(or_, (col(key).isNull() for key in on))
        fact_buckets = when(
            has_null_key, get_shuffle_partitions(facts.sparkSession)
        ).otherwise(lookup_buckets)

    facts = facts.withColumn("_salt", pmod(row_hash, fact_buckets)).drop("_slices")
    salts = sequence(lit(0).cast("long"), lookup_buckets - 1)
    lookup = lookup.withColumn("_salt", explode(salts)).drop("_slices")
    return facts.join(
        lookup.hint("shuffle_hash") if hashed else lookup, [*on, "_salt"], how
    ).drop("_salt")


def join_high_cardinality(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``join_lookup``, for high-cardinality keys where detecting skew costs as much as the join.

    A lookup too large to broadcast is materialized first. Adaptive query execution can then split
    any skewed partitions, which it cannot do when the join is directly above an aggregate.
    """
    return facts.join(
        broadcast(lookup) if fits_broadcast(lookup) else materialize(lookup, "lookup"),
        list(on),
        how,
    )


def prefilter_by_keys(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``facts`` to ``keys`` if the keys can be broadcast; otherwise return ``facts`` unchanged.

    This saves work, without a shuffle, for a downstream step that would ignore unmatched rows anyway.
    """
    return (
        facts.join(broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys)
        else facts
    )


def fits_broadcast(lookup: DataFrame, row_count: int | None = None) -> bool:
    """Return whether a table fits the broadcast threshold, based on ``row_count`` or the optimiser's estimate."""
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if row_count is not None:
        return row_count * lookup._jdf.schema().defaultSize() <= threshold
    return estimate_size_bytes(lookup) <= threshold


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate in bytes. For a plain scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
