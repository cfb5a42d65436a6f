"""Imputation of bookings lost in the primary feed's outage, and evaluation of the estimates."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    zeroifnull,
)

from panelcast.columns import DATE, PARTY_SIZE, STORE, STORE_DAY, VISITORS
from panelcast.functions.dates import DateRange
from panelcast.functions.statistics import correlation, total
from panelcast.operators import bookings, lead_patterns, leads
from panelcast.operators import outage as repair
from panelcast.operators.reshape import add_overall_group
from panelcast.plans.inputs import Inputs
from panelcast.session import run_concurrently, create_local_df
from panelcast.sources.storage import (
    fingerprint,
    is_complete,
    resolve_output_dir,
    read_json,
    write_json,
    write_table,
)
from panelcast.sources.tables import table_path

__all__ = [
    "feed_scale_factors",
    "weekday_booking_imputation",
    "booking_outage_repair",
    "outage_repair_comparison",
    "outage_repair_backtest",
    "imputed_booking_leads",
    "imputed_lead_backtest",
]

# Reference windows as (days before, days after) the outage.
IMPUTATION_WINDOWS = ((1000, 0), (60, 0), (14, 14))

# Backtest period: the same length as the outage, with the primary feed available.
TEST_PERIOD = DateRange(date(2017, 1, 1), date(2017, 4, 3))


def feed_scale_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's ratio of primary-feed guests to secondary-feed guests."""
    inputs = Inputs(spark, data_dir)
    return repair.compute_scale_factors(inputs.booking_history(), [inputs.outage])


def weekday_booking_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each store's primary bookings on outage days from its pre-outage weekday history."""
    inputs = Inputs(spark, data_dir)
    return repair.estimate_from_weekdays(inputs.booking_history(), outage=inputs.outage)


def booking_outage_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    outage: DateRange | None = None,
) -> DataFrame:
    """Rebuild the primary feed's daily guest counts, imputing the outage period.

    The ``air_bookings`` table stores the outage in a separate partition. That partition is
    overwritten with the estimates and the other bookings are left unchanged, so the job is
    idempotent. Returns the daily series, whose ``source`` is ``feed``, ``filled``
    (no bookings), ``scaled`` or ``weekday``.
    """
    inputs = Inputs(spark, data_dir, outage)
    bookings_path = f"{resolve_output_dir(spark, output_dir)}/air_bookings"
    history, _ = run_concurrently(
        spark,
        [
            inputs.booking_history,
            partial(_write_non_outage_bookings, inputs, bookings_path),
        ],
    )
    estimates = repair.to_booking_rows(
        repair.estimate_outage(history, outage=inputs.outage)
    )
    estimates = write_table(estimates, f"{bookings_path}/period=outage")
    return repair.densify_non_outage_days(history, inputs.outage).unionByName(
        estimates.selectExpr(
            f"store_id AS {STORE}", DATE, f"{PARTY_SIZE} AS guests", "source"
        )
    )


def outage_repair_comparison(
    spark: SparkSession,
    data_dir: str,
    settings: Sequence[tuple[int, int]] = IMPUTATION_WINDOWS,
) -> DataFrame:
    """Compare imputation windows by the correlation of their estimates with actual visitors.

    Each window is evaluated on the bookable store-days in the outage.
    """
    inputs = Inputs(spark, data_dir)
    history = inputs.booking_history()
    store_days = inputs.panel.filter(inputs.outage.contains(DATE)).join(
        bookings.get_booking_date_ranges(history), STORE
    )
    store_days = store_days.filter(bookings.is_bookable())
    store_days = store_days.join(
        repair.estimate_from_secondary(history, inputs.outage), STORE_DAY, "left"
    )

    summaries = []
    for index, (days_before, days_after) in enumerate(settings):
        estimates = repair.estimate_from_weekdays(
            history.filter("NOT covered"), days_before, days_after, inputs.outage
        )
        store_days = store_days.join(
            estimates.selectExpr(*STORE_DAY, f"guests AS by_{index}"), STORE_DAY, "left"
        )
        guests = zeroifnull(coalesce("guests", f"by_{index}"))
        summaries.append(
            struct(
                lit(days_before).alias("days_before"),
                lit(days_after).alias("days_after"),
                count("*").alias("store_days"),
                total(guests).alias("estimated_guests"),
                correlation(guests, col(VISITORS)).alias("correlation"),
            )
        )
    metrics = store_days.agg(array(*summaries).alias("settings")).select(
        inline("settings")
    )
    return metrics.withColumn("rounded_correlation", bround("correlation", 2))


def outage_repair_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: DateRange = TEST_PERIOD,
    outage: DateRange | None = None,
) -> DataFrame:
    """Hold out a period's primary bookings, impute them as an outage, and compare with the actuals.

    Store-days with an estimate or a held-out booking are written to ``compared``. Metrics are
    aggregated by the estimate's ``source`` (``none`` if there is no estimate) and overall (``all``).
    """
    inputs = Inputs(spark, data_dir, outage)
    masked_inputs = inputs.replacing(
        primary=inputs.primary.filter(~period.contains(DATE)), outage=period
    )
    estimates = repair.estimate_outage(
        masked_inputs.booking_history(), outage=period, other_outages=[inputs.outage]
    )
    holdout = bookings.aggregate_daily_guests(
        inputs.primary.filter(period.contains(DATE))
    ).toDF(*STORE_DAY, "truth")
    comparison = holdout.join(
        estimates.withColumnRenamed("guests", "estimate"), STORE_DAY, "full"
    )
    comparison = comparison.fillna({"truth": 0, "estimate": 0, "source": "none"})
    comparison = write_table(
        comparison, f"{resolve_output_dir(spark, output_dir)}/compared"
    )

    sources = create_local_df(
        spark, [("scaled",), ("weekday",), ("none",)], "source string"
    )
    with_overall = add_overall_group(
        comparison.unionByName(sources, allowMissingColumns=True),
        "source",
        col("source"),
    )
    actual = col("truth")
    estimate = col("estimate")
    return with_overall.groupBy("source").agg(
        count(actual).alias("store_days"),
        total(actual).alias("true_guests"),
        total(estimate).alias("estimated_guests"),
        avg(F.abs(actual - estimate)).alias("mae"),
        correlation(actual, estimate).alias("correlation"),
    )


def imputed_booking_leads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    outage: DateRange | None = None,
    period: DateRange = TEST_PERIOD,
) -> DataFrame:
    """Assign lead times to the outage's imputed guests so they are included in the booking curves.

    Each estimate is allocated by its store's lead-time distribution. Writes and returns the allocation
    as ``imputed``. Also writes the primary feed's ``curves`` with the outage period imputed,
    and the ``lead_errors`` from running ``imputed_lead_backtest`` on ``period``.
    """
    inputs = Inputs(spark, data_dir, outage)
    output_root = resolve_output_dir(spark, output_dir)

    def impute() -> DataFrame:
        imputed = write_table(inputs.imputed_leads(), f"{output_root}/imputed")
        observed = leads.union_feeds_with_leads(
            {"air": inputs.primary.filter(~inputs.outage.contains(DATE))}
        )
        write_table(
            leads.build_lead_curves(
                observed.unionByName(lead_patterns.to_net_bookings(imputed))
            ),
            f"{output_root}/curves",
        )
        return imputed

    def backtest() -> None:
        write_table(
            imputed_lead_backtest(spark, data_dir, period, outage),
            f"{output_root}/lead_errors",
        )

    return run_concurrently(spark, [impute, backtest])[0]


def imputed_lead_backtest(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = TEST_PERIOD,
    outage: DateRange | None = None,
) -> DataFrame:
    """Hold out a period's primary bookings, impute them, and compute the booking curve error per lead time.

    The held-out bookings are excluded from both the estimates and the lead-time distributions.
    """
    inputs = Inputs(spark, data_dir, outage)
    masked_inputs = inputs.replacing(
        primary=inputs.primary.filter(~period.contains(DATE)), outage=period
    )
    holdout = leads.union_feeds_with_leads(
        {"air": inputs.primary.filter(period.contains(DATE))}
    )
    return lead_patterns.compute_errors_by_lead(
        lead_patterns.to_net_bookings(masked_inputs.imputed_leads([inputs.outage])),
        holdout,
    )


def _write_non_outage_bookings(inputs: Inputs, table: str) -> None:
    """Write the non-outage partition, unless it is already complete for the same feed fingerprint and outage."""
    spark = inputs.spark
    partition_path = f"{table}/period=regular"
    metadata_path = f"{table}/_source.json"
    feed_fingerprint = fingerprint(spark, table_path(inputs.data_dir, "air_reserve"))
    metadata = {"air_reserve": feed_fingerprint, "outage": str(inputs.outage)}
    if (
        is_complete(spark, partition_path)
        and is_complete(spark, metadata_path)
        and read_json(spark, metadata_path) == metadata
    ):
        return
    write_table(
        inputs.primary.filter(~inputs.outage.contains(DATE)).withColumn(
            "source", lit("feed")
        ),
        partition_path,
    )
    write_json(spark, metadata, metadata_path)
