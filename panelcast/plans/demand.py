"""Exploratory demand analysis: totals, weekly seasonality, festival effects, rankings and samples."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    expr,
    lit,
    month,
    try_element_at,
    weekday,
    when,
)

from panelcast.columns import (
    RESERVATIONS,
    CITY,
    DATE,
    GENRE,
    STORE,
    STORE_DAY,
    UNBOOKABLE,
    VISITORS,
    WEEKDAY,
)
from panelcast.functions.dates import in_any_range
from panelcast.functions.statistics import total
from panelcast.operators import leads, quantiles
from panelcast.operators.opening import drop_closed
from panelcast.operators.panel import build_date_spine
from panelcast.operators.reshape import (
    GROUP_KEY,
    select_top_and_bottom,
    explode_by_dimension,
    explode_by_period,
    stack,
)
from panelcast.operators.sampling import sample_rows
from panelcast.operators.series import autocorrelation
from panelcast.plans.inputs import Inputs
from panelcast.settings import SEED
from panelcast.sources.storage import materialize

__all__ = [
    "demand_summary",
    "weekly_seasonality",
    "festival_comparison",
    "festival_histogram",
    "top_groups_by_visitors",
    "panel_row_sample",
    "visitor_autocorrelation",
    "daily_demand_autocorrelation",
    "zero_booking_quantiles",
]


def demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and average visitors and party sizes per date and per store, for all three feeds."""
    activity = Inputs(spark, data_dir).activity(distinct_reports=True)
    grouping_sets = [["source", DATE], ["source", "store_id"]]
    summary = activity.groupingSets(grouping_sets, "source", DATE, "store_id").agg(
        F.count("guests").alias("value_count"),
        total("guests").alias("guests"),
        avg("guests").alias("mean_guests"),
    )
    return summary.select(
        "source",
        when(col(DATE).isNull(), "store").otherwise("date").alias("dimension"),
        coalesce(col(DATE).cast("string"), "store_id").alias("group_name"),
        "value_count",
        "guests",
        "mean_guests",
    )


def weekly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average visitors and party sizes by source, month and weekday."""
    activity = (
        Inputs(spark, data_dir)
        .activity(distinct_reports=True)
        .filter("guests IS NOT NULL")
    )
    return activity.groupBy(
        "source", month(DATE).alias("month"), weekday(DATE).alias(WEEKDAY)
    ).agg(F.count("*").alias("row_count"), avg("guests").alias("mean_guests"))


def festival_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean visitors for the festival, its adjacent weeks and non-festival days, by genre and weekday.

    Days after a store's permanent closure are excluded. A day counts toward every period that contains it.
    """
    inputs = Inputs(spark, data_dir)
    panel = drop_closed(inputs.panel).join(inputs.store_attributes(), STORE)
    daily_totals = panel.groupBy(GENRE, DATE).agg(
        F.count("*").alias("rows"), F.sum(VISITORS).alias("guests")
    )
    daily_totals = materialize(daily_totals, "genre-days")

    is_festival = in_any_range(inputs.festivals, DATE)
    start_date, end_date = (
        daily_totals.filter(is_festival).agg(agg_func(DATE)).scalar()
        for agg_func in (F.min, F.max)
    )
    daily_totals = daily_totals.withColumns(
        {"before": datediff(start_date, DATE), "after": datediff(DATE, end_date)}
    )
    periods = {
        "festival": is_festival,
        "not_festival": ~is_festival,
        "week_before": col("before").between(1, 7),
        "week_after": col("after").between(1, 7),
    }
    dimensions = {"genre": col(GENRE), WEEKDAY: weekday(DATE).cast("string")}
    return (
        explode_by_dimension(explode_by_period(daily_totals, periods), dimensions)
        .groupBy("period", *GROUP_KEY)
        .agg(
            F.sum("rows").alias("store_days"),
            (F.sum("guests") / F.sum("rows")).alias("mean_visitors"),
        )
    )


def festival_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Build visitor histograms for festival and non-festival days, excluding outliers.

    Festival values more than one IQR outside their quartiles are dropped, as are non-festival values
    above the largest remaining festival value.
    """
    inputs = Inputs(spark, data_dir)
    panel = inputs.catalogued(drop_closed(inputs.panel))
    counts = panel.groupBy(
        in_any_range(inputs.festivals, DATE).alias("festive"),
        col(VISITORS).alias("value"),
    )
    counts = materialize(counts.count(), "visitor-counts")

    festival_counts = quantiles.drop_outliers(counts.filter("festive"), "value")
    upper_bound = festival_counts.agg(F.max("value")).first()[0]
    non_festival_counts = counts.filter(
        ~col("festive") & (col("value") <= lit(upper_bound))
    )
    combined = stack(
        {"festival": festival_counts, "not_festival": non_festival_counts}, "series"
    )

    bin_specs = []
    for series, low, high in (
        combined.groupBy("series").agg(F.min("value"), F.max("value")).collect()
    ):
        padding = 0.5 if low == high else 0.0
        bin_specs.append(quantiles.Bins(series, low - padding, high + padding, bins))
    binned = quantiles.histogram(combined, bin_specs).withColumnRenamed(
        "row_count", "store_days"
    )
    series_total = F.sum("store_days").over(Window.partitionBy("series"))
    bin_width = col("upper_edge") - col("lower_edge")
    return binned.withColumn("density", col("store_days") / (series_total * bin_width))


def top_groups_by_visitors(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top and bottom ``count`` cities and genres by mean reported visitors."""
    inputs = Inputs(spark, data_dir)
    store_totals = (
        inputs.reports.filter(col(VISITORS).isNotNull())
        .groupBy(STORE)
        .agg(F.count("*").alias("days"), F.sum(VISITORS).alias("guests"))
        .join(inputs.store_attributes(), STORE)
    )
    group_means = (
        explode_by_dimension(store_totals, {"city": col(CITY), "genre": col(GENRE)})
        .groupBy(GROUP_KEY)
        .agg(
            F.sum("days").alias("store_days"),
            (F.sum("guests") / F.sum("days")).alias("mean_visitors"),
        )
    )
    ranked = select_top_and_bottom(
        group_means, ["dimension"], "mean_visitors", ("highest", "lowest"), count
    )
    return ranked.select(
        "dimension", "direction", "place", "group_name", "store_days", "mean_visitors"
    )


def panel_row_sample(
    spark: SparkSession, data_dir: str, count: int = 10_000, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible random sample of store-days for inspection."""
    inputs = Inputs(spark, data_dir)
    row_count = build_date_spine(inputs.table("air_visit_data")).count()
    return sample_rows(
        inputs.panel.select(*STORE_DAY, VISITORS),
        STORE_DAY,
        count,
        seed,
        at_least=row_count,
    )


def visitor_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = 7
) -> DataFrame:
    """Compute each store's visitor autocorrelation at lags of 1 to ``max_lag`` days."""
    return autocorrelation(Inputs(spark, data_dir).panel, [STORE], VISITORS, max_lag)


def daily_demand_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = 28
) -> DataFrame:
    """Compute the autocorrelation of daily mean visitors across all stores, to guide lag feature selection."""
    daily_means = (
        Inputs(spark, data_dir).panel.groupBy(DATE).agg(avg(VISITORS).alias(VISITORS))
    )
    return autocorrelation(daily_means, [], VISITORS, max_lag)


def zero_booking_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare visitor percentiles on days with no bookings, split by whether booking was possible.

    Days with visitor counts more than one IQR outside the full panel's quartiles are excluded.
    """
    inputs = Inputs(spark, data_dir)
    store_curves = materialize(
        leads.store_curves(inputs.net_bookings, inputs.links, [1]), "store-bookings"
    )
    panel = leads.add_store_curves(
        leads.add_unbookable_flag(inputs.panel, store_curves, inputs.outage),
        store_curves,
    )
    cohort = when(col(RESERVATIONS) == 0, col(UNBOOKABLE))
    counts = materialize(
        panel.groupBy(VISITORS, cohort.alias("sample")).count(), "visitor-counts"
    )

    probabilities = [percent / 100 for percent in range(1, 100)]
    cohorts = {"visitors_impossible": 1, "visitors_possible": 0}
    quantile_arrays = quantiles.drop_outliers(counts, VISITORS).agg(
        *(
            quantiles.frequency_quantiles(
                when(col("sample") == flag, col(VISITORS)), probabilities
            ).alias(name)
            for name, flag in cohorts.items()
        )
    )
    percentiles = quantile_arrays.withColumn(
        "percentile", expr(f"explode(sequence(1, {len(probabilities)}))")
    )
    return percentiles.select(
        "percentile",
        *(try_element_at(name, "percentile").alias(name) for name in cohorts),
    )
