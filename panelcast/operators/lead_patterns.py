"""Allocate estimated daily guests to lead times using each store's historical lead-time distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    struct,
    zeroifnull,
)

from panelcast.columns import DATE, PARTY_SIZE, STORE, STORE_DAY
from panelcast.functions.dates import DateRange, in_any_range
from panelcast.functions.statistics import clamp, flag
from panelcast.operators.bookings import lead_days
from panelcast.settings import MAX_LEAD
from panelcast.sources.storage import materialize

LEAD_DAYS = "lead_days"


def compute_lead_weights(
    primary_bookings: DataFrame, excluded_ranges: Sequence[DateRange]
) -> DataFrame:
    """Sum booked guests per store and ``lead_days`` as ``weight``, ignoring visits in ``excluded_ranges``.

    Lead times are clamped to ``[0, MAX_LEAD]``, so bookings entered after the visit count at lead 0.
    """
    valid_df = primary_bookings.filter(
        ~in_any_range(excluded_ranges, DATE)
        & col("reserve_datetime").isNotNull()
        & (col(PARTY_SIZE) > 0)
    )
    group_cols = [
        col("store_id").alias(STORE),
        clamp(lead_days(), 0, MAX_LEAD).alias(LEAD_DAYS),
    ]
    return materialize(
        valid_df.groupBy(group_cols).agg(F.sum(PARTY_SIZE).alias("weight")),
        "lead-weights",
    )


def allocate_to_leads(estimates: DataFrame, weights: DataFrame) -> DataFrame:
    """Allocate each store-day's ``guests`` across ``lead_days``, preserving the total exactly.

    ``weights`` comes from ``compute_lead_weights``. ``basis`` records the distribution used: ``store``
    (the store's own), falling back to ``pooled`` (all stores), then ``none`` (all guests at lead 0).
    ``known_guests`` is the store-day's cumulative guest count at that lead or longer.
    """
    estimates = estimates.filter("guests > 0").select(*STORE_DAY, "guests")
    matched_df = estimates.join(weights, STORE).withColumn("basis", lit("store"))
    # Safe to collect: there is at most one row per lead time.
    pooled_weights = weights.groupBy(LEAD_DAYS).agg(F.sum("weight")).collect()
    fallback_map = create_map(
        *(lit(value) for pair in pooled_weights or [(0, 1)] for value in pair)
    ).cast("map<int, bigint>")
    unmatched_df = estimates.join(weights, STORE, "left_anti").select(
        "*", explode(fallback_map).alias(LEAD_DAYS, "weight")
    )
    weighted_df = matched_df.unionByName(
        unmatched_df.withColumn("basis", lit("pooled" if pooled_weights else "none"))
    )

    allocations = apportion(
        weighted_df, "guests", "weight", STORE_DAY, LEAD_DAYS
    ).filter("guests > 0")
    cumulative_guests = F.sum("guests").over(
        Window.partitionBy(STORE_DAY).orderBy(desc(LEAD_DAYS))
    )
    return allocations.select(
        *STORE_DAY,
        LEAD_DAYS,
        "basis",
        "guests",
        cumulative_guests.alias("known_guests"),
    )


def apportion(
    df: DataFrame,
    amount_col: str,
    weight_col: str,
    group_cols: Sequence[str],
    tiebreak_col: str,
) -> DataFrame:
    """Replace ``amount_col``, an integer total repeated on each row of a small group, with the row's weighted share.

    Uses Hamilton's largest remainder method: each quota is rounded down, then the rows with the largest
    remainders each get one leftover unit, with ties broken by the lowest ``tiebreak_col``. Integer
    arithmetic keeps the result exact.
    """
    group_window = Window.partitionBy(*group_cols)
    numerator = col(amount_col).cast("decimal(19, 0)") * col(weight_col)
    df = df.withColumns(
        {"_claim": numerator, "_total": F.sum(weight_col).over(group_window)}
    )
    df = df.withColumns(
        {"_floor": expr("_claim div _total"), "_remainder": expr("_claim % _total")}
    )
    remainder_rank = row_number().over(
        group_window.orderBy(desc("_remainder"), tiebreak_col)
    )
    share = col("_floor") + flag(
        remainder_rank <= col(amount_col) - F.sum("_floor").over(group_window)
    )
    return df.withColumn(amount_col, share).drop(
        "_claim", "_total", "_floor", "_remainder"
    )


def to_net_bookings(allocations: DataFrame) -> DataFrame:
    """Convert the output of ``allocate_to_leads`` to the ``leads.net_bookings`` schema for use in booking curves."""
    return allocations.selectExpr(
        "'air' AS feed",
        f"{STORE} AS store_id",
        DATE,
        f"{LEAD_DAYS} AS lead",
        "guests AS size",
    )


def compute_errors_by_lead(estimated_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Compare cumulative guests per lead between estimated and actual ``net_bookings``, over store-days in either."""
    combined_df = estimated_df.selectExpr("*", "size AS estimate", "0L AS truth")
    combined_df = combined_df.unionByName(
        actual_df.selectExpr("*", "0L AS estimate", "size AS truth")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("estimate", "truth")]
    lead_totals = combined_df.groupBy(
        "store_id", DATE, clamp(zeroifnull("lead"), 0, MAX_LEAD).alias("lead")
    ).agg(*sum_exprs)
    store_days = lead_totals.groupBy("store_id", DATE).agg(
        collect_list(struct("lead", "estimate", "truth")).alias("cells")
    )
    cumulative_exprs = {
        name: expr(
            f"aggregate(cells, 0L, (total, cell) -> total + if(cell.lead >= {LEAD_DAYS}, cell.{name}, 0))"
        )
        for name in ("estimate", "truth")
    }
    booking_curves = store_days.withColumn(
        LEAD_DAYS, explode(sequence(lit(1), lit(MAX_LEAD)))
    ).withColumns(cumulative_exprs)
    return booking_curves.groupBy(LEAD_DAYS).agg(
        count("*").alias("store_days"),
        F.sum("truth").alias("true_guests"),
        F.sum("estimate").alias("estimated_guests"),
        avg(F.abs(col("truth") - col("estimate"))).alias("mae"),
    )
