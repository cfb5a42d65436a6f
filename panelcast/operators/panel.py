"""Dense entity-by-day panels.

A panel has one row per entity and day, so each entity's row count is bounded by the date range
regardless of skew in the raw data. This keeps per-entity windows safe at any scale.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
    weekday,
    when,
    zeroifnull,
)

from panelcast.columns import DATE, OPEN_DATE, STORE, VISITORS
from panelcast.operators.joins import fits_broadcast
from panelcast.session import get_shuffle_partitions

# Each task sorts its rows several times, and the final sort includes all feature columns.
_DAYS_PER_TASK = 400_000


@dataclass(frozen=True)
class PanelSpec:
    """Names of a panel's entity, date and target columns."""

    entity: str = STORE
    date: str = DATE
    target: str = VISITORS

    def whole(self) -> WindowSpec:
        """Return an unordered window partitioned by entity."""
        return Window.partitionBy(self.entity)

    def timeline(self) -> WindowSpec:
        """Return a window partitioned by entity and ordered by date."""
        return self.whole().orderBy(self.date)

    def weekday_timeline(self) -> WindowSpec:
        """Return a window partitioned by entity and weekday, ordered by date."""
        return Window.partitionBy(self.entity, weekday(self.date)).orderBy(self.date)


VISITS_PANEL_SPEC = PanelSpec()


def repartition_by_entity(
    df: DataFrame,
    spec: PanelSpec = VISITS_PANEL_SPEC,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Repartition by entity for downstream windows, with at least two partitions per core.

    Adaptive query execution would size these partitions from a few narrow input columns, greatly
    underestimating the cost of the windows. Spark skips the shuffle if the data is already
    partitioned this way. If ``sized_by`` is given, the partition count scales with that table's
    entity count and date range, so per-task memory doesn't grow with the panel.
    """
    return df.repartition(
        get_entity_partition_count(df.sparkSession, spec, sized_by), spec.entity
    )


def get_entity_partition_count(
    spark: SparkSession,
    spec: PanelSpec = VISITS_PANEL_SPEC,
    sized_by: DataFrame | None = None,
) -> int:
    """Return the number of partitions used by ``repartition_by_entity``."""
    num_partitions = max(
        get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
    )
    if sized_by is not None and not fits_broadcast(sized_by):
        # Unlike an approximate distinct count of the entities, this aggregate uses whole-stage codegen.
        date_ranges_df = sized_by.groupBy(spec.entity).agg(
            F.min(spec.date).alias("first"), F.max(spec.date).alias("last")
        )
        num_days = datediff(F.max("last"), F.min("first")) + 1
        (estimated_rows,) = date_ranges_df.agg(
            zeroifnull(count("*") * num_days)
        ).first()
        num_partitions = max(num_partitions, math.ceil(estimated_rows / _DAYS_PER_TASK))
    return num_partitions


def last_date(df: DataFrame, column: str = DATE) -> Column:
    """Return the latest date in ``df`` as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def densify(
    df: DataFrame, end: Column | None = None, spec: PanelSpec = VISITS_PANEL_SPEC
) -> DataFrame:
    """Return one row per entity and day, from its first record to the table's last date or a later ``end``.

    Records are deduplicated by entity and date, keeping the largest value. Missing days and null
    values are filled with 0. ``reported`` indicates whether the day had a record, and ``open_date``
    is the entity's first date.

    Records are shuffled as one compact, deduplicated set per entity. Each record is then exploded
    into the days up to the next one, which avoids a join against a date spine.
    """
    record = struct(col(spec.date).alias("day"), col(spec.target).alias("value"))
    series_df = df.groupBy(spec.entity).agg(
        sort_array(collect_set(record)).alias("reports")
    )
    series_df = repartition_by_entity(series_df, spec, df).withColumn(
        "end", last_date(df, spec.date) if end is None else end
    )

    next_dates_sql = "concat(slice(reports.day, 2, size(reports)), array(end + 1))"
    intervals_df = series_df.select(
        spec.entity,
        expr(f"reports[0].day AS {OPEN_DATE}"),
        expr(
            f"inline(arrays_zip(reports.day, reports.value, {next_dates_sql})) AS (_day, _value, _next)"
        ),
    )
    dense_df = intervals_df.filter("_day < _next").withColumn(
        "_offset", expr("explode(sequence(0, datediff(_next, _day) - 1))")
    )
    is_reported = col("_offset") == 0
    return dense_df.select(
        spec.entity,
        expr("_day + _offset").alias(spec.date),
        zeroifnull(when(is_reported, col("_value"))).alias(spec.target),
        is_reported.alias("reported"),
        OPEN_DATE,
    )


def densify_from(
    df: DataFrame,
    start_dates: DataFrame,
    end: Column | None = None,
    spec: PanelSpec = VISITS_PANEL_SPEC,
) -> DataFrame:
    """Fill missing days like ``densify``, for each entity in ``start_dates`` from its ``open_date``.

    Earlier records are dropped, and entities that start after the end date produce no rows.
    """
    date_ranges_df = start_dates.withColumn(
        "_end", last_date(df, spec.date) if end is None else end
    )
    date_ranges_df = repartition_by_entity(
        date_ranges_df.filter(col(OPEN_DATE) <= col("_end")), spec, df
    )
    spine_df = date_ranges_df.select(
        spec.entity, explode(sequence(OPEN_DATE, "_end")).alias(spec.date), OPEN_DATE
    )
    join_keys = [spec.entity, spec.date]
    deduplicated_df = df.groupBy(join_keys).agg(
        F.max(spec.target).alias(spec.target), lit(True).alias("reported")
    )
    filled_columns = [
        zeroifnull(spec.target).alias(spec.target),
        col("reported").isNotNull().alias("reported"),
    ]
    return spine_df.join(deduplicated_df, join_keys, "left").select(
        *join_keys, *filled_columns, OPEN_DATE
    )


def build_date_spine(
    df: DataFrame, days_ahead: int = 0, spec: PanelSpec = VISITS_PANEL_SPEC
) -> DataFrame:
    """Generate each entity's dates from its first record to ``days_ahead`` days after the table's last date."""
    date_ranges_df = df.groupBy(spec.entity).agg(F.min(spec.date).alias(OPEN_DATE))
    date_ranges_df = date_ranges_df.withColumn(
        "_end", date_add(last_date(df, spec.date), days_ahead)
    )
    dates = explode(sequence(OPEN_DATE, "_end"))
    return repartition_by_entity(date_ranges_df, spec, df).select(
        spec.entity, dates.alias(spec.date)
    )


def drop_warmup(
    panel: DataFrame, months: int = 1, spec: PanelSpec = VISITS_PANEL_SPEC
) -> DataFrame:
    """Drop each entity's first ``months`` calendar months, when its history features are incomplete."""
    return panel.filter(col(spec.date) >= add_months(OPEN_DATE, months))
