"""Point-in-time booking features by lead time.

A forecast made h days ahead may only use bookings with a lead of at least h. Bookings stay in long
format, with a ``lead`` and a ``size`` per row, for as long as possible. They are pivoted to one
``<measure>_<h>`` column per lead only for the rows that need all leads. Those long expression lists
are written as SQL strings, which are much faster to build than Column expressions.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    sequence,
    zeroifnull,
)

from panelcast.columns import (
    RESERVATIONS,
    RESERVATIONS_MEAN,
    CITY,
    CITY_RESERVATIONS,
    CITY_RESERVATIONS_MEAN,
    DATE,
    RESERVATION_DIFF,
    HPG_STORE,
    LEAD_DAYS,
    OPEN_USUALLY,
    PARTY_SIZE,
    STORE,
    STORE_DAY,
    UNBOOKABLE,
    lead_columns,
)
from panelcast.functions.dates import DateRange
from panelcast.functions.statistics import flag
from panelcast.operators import bookings, history
from panelcast.operators.joins import HotKeys, join_lookup
from panelcast.operators.panel import VISITS_PANEL_SPEC, PanelSpec
from panelcast.operators.reshape import stack
from panelcast.operators.sampling import deterministic_uniform
from panelcast.operators.store_history import add_full_window_means
from panelcast.settings import LEADS, MAX_LEAD, OUTAGE, SEED
from panelcast.sources.storage import materialize

FEED_DAY_KEY = ["feed", "store_id", DATE]


def net_bookings(
    primary: DataFrame,
    secondary: DataFrame,
    links: DataFrame,
    outage: DateRange = OUTAGE,
) -> DataFrame:
    """Return deduplicated bookings as ``feed``, ``store_id``, ``visit_date``, ``lead`` and ``size``.

    The primary feed's outage is excluded. Secondary duplicates of primary bookings are offset by rows
    of negative size, so only the few duplicates are materialized and the feeds are read in place.
    """
    primary = primary.filter(~outage.contains(DATE))
    duplicates = materialize(
        bookings.find_secondary_duplicates(primary, secondary, links), "booking-copies"
    )
    reversals = duplicates.withColumn(
        PARTY_SIZE, -col(PARTY_SIZE) * col("duplicate_rows")
    ).drop("duplicate_rows")
    return union_feeds_with_leads(
        {"air": primary, "hpg": secondary.unionByName(reversals)}
    )


def union_feeds_with_leads(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the feeds into the ``net_bookings`` schema, without filtering or deduplication."""
    return stack(feeds, "feed").select(
        *FEED_DAY_KEY,
        bookings.lead_days().alias("lead"),
        zeroifnull(PARTY_SIZE).alias("size"),
    )


def build_lead_curves(
    bookings_df: DataFrame, leads: Sequence[int] = LEADS
) -> DataFrame:
    """Sum ``guests``, and ``guests_<h>`` booked at least h days ahead, per feed, store and visit date.

    Same-day bookings, late entries and those without a booking time count only in ``guests``.
    """
    return bookings_df.groupBy(FEED_DAY_KEY).agg(
        F.sum("size").alias("guests"), *_sums_by_lead("guests", leads)
    )


def aggregate_day_ahead_bookings(bookings_df: DataFrame) -> DataFrame:
    """Aggregate ``net_bookings`` to one row per booked store-day, holding its total at lead 1."""
    return build_lead_curves(bookings_df, [1]).selectExpr(
        *FEED_DAY_KEY, "1 AS lead", "guests_1 AS size"
    )


def store_curves(
    bookings_df: DataFrame, links: DataFrame, leads: Sequence[int] = LEADS
) -> DataFrame:
    """Sum guests from both feeds per primary store and visit date, as ``total_reservations_<h>``."""
    return (
        _map_to_primary_stores(bookings_df, links)
        .groupBy(STORE_DAY)
        .agg(*_sums_by_lead(RESERVATIONS, leads))
    )


def city_means(
    bookings_df: DataFrame,
    store_days: DataFrame | None,
    stores: DataFrame,
    max_lead: int = MAX_LEAD,
) -> DataFrame:
    """Compute each feed's mean guests per booked store, and their sum, by city, date and ``lead_days``.

    ``store_days`` holds each feed's distinct booked store-days, and ``stores`` maps them to cities. If ``store_days``
    is None, ``bookings_df`` must come from ``aggregate_day_ahead_bookings``, which has one row per store-day.
    Guests are pre-aggregated by exact lead, so only those sums are exploded to the shorter leads.
    """
    cities = stores.select("feed", "store_id", CITY).filter(col(CITY).isNotNull())
    if store_days is None:
        # A store has at most one row per date, so the join has no hot keys.
        with_city = bookings_df.withColumn("stores", lit(1)).join(
            cities, ["feed", "store_id"]
        )
    else:
        party_sizes = bookings_df.filter("lead > 0 AND size != 0").selectExpr(
            *FEED_DAY_KEY, f"least(lead, {max_lead}) AS lead", "size", "0 AS stores"
        )
        store_counts = store_days.selectExpr(
            *FEED_DAY_KEY, f"{max_lead} AS lead", "0L AS size", "1 AS stores"
        )
        with_city = join_lookup(
            party_sizes.unionByName(store_counts), cities, ["feed", "store_id"], "inner"
        )
    lead_totals = with_city.groupBy(CITY, DATE, "feed", "lead").agg(
        *(F.sum(name).alias(name) for name in ("size", "stores"))
    )

    def feed_mean(feed: str) -> Column:
        guests_sql, stores_sql = (
            f"sum(if(feed = '{feed}', {name}, 0))" for name in ("size", "stores")
        )
        return expr(
            f"coalesce(try_divide({guests_sql}, {stores_sql}), 0) AS {feed}_mean"
        )

    return (
        lead_totals.withColumn("lead_days", expr("explode(sequence(1, lead))"))
        .groupBy(CITY, DATE, "lead_days")
        .agg(feed_mean("air"), feed_mean("hpg"))
        .withColumn("total_mean", col("air_mean") + col("hpg_mean"))
    )


def build_city_curves(means: DataFrame, leads: Sequence[int] = LEADS) -> DataFrame:
    """Pivot ``city_means`` to one row per city and date, with ``total_reservations_nbrs_<h>`` columns."""
    lead_exprs = [
        expr(f"sum(if(lead_days = {h}, total_mean, 0)) AS {CITY_RESERVATIONS}_{h}")
        for h in leads
    ]
    return means.groupBy(CITY, DATE).agg(*lead_exprs)


def add_store_curves(
    df: DataFrame, curves: DataFrame, leads: Sequence[int] = ()
) -> DataFrame:
    """Add ``total_reservations`` (the total at lead 1) and the totals at ``leads``, filling nulls with 0."""
    return _add_curves(df, curves, STORE_DAY, RESERVATIONS, leads, DataFrame.join)


def add_city_curves(
    df: DataFrame,
    curves: DataFrame,
    leads: Sequence[int] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``total_reservations_nbrs`` (the city mean at lead 1) and its values at ``leads``."""
    return _add_curves(
        df,
        curves,
        [CITY, DATE],
        CITY_RESERVATIONS,
        leads,
        partial(join_lookup, hot=hot),
    )


def add_unbookable_flag(
    df: DataFrame, curves: DataFrame, outage: DateRange = OUTAGE
) -> DataFrame:
    """Flag days during the outage or outside the date range of the store's ``store_curves``.

    On these days, a lack of bookings does not indicate a lack of demand.
    """
    with_ranges = df.join(bookings.get_booking_date_ranges(curves), STORE, "left")
    unbookable = flag(outage.contains(DATE) | ~bookings.is_bookable())
    return with_ranges.withColumn(UNBOOKABLE, unbookable).drop(
        "first_booked", "last_booked"
    )


def add_booking_gap(panel: DataFrame) -> DataFrame:
    """Add the booking gap (the previous day's booked guests minus visitors) and its rolling means."""
    gap = lag(col(RESERVATIONS) - col(VISITS_PANEL_SPEC.target)).over(
        VISITS_PANEL_SPEC.timeline()
    )
    return history.add_rolling_statistics(
        panel.withColumn(RESERVATION_DIFF, gap),
        ["mean"],
        open_flag=OPEN_USUALLY,
        spec=PanelSpec(target=RESERVATION_DIFF),
    )


def add_rolling_curves(
    panel: DataFrame,
    measure: str = RESERVATIONS,
    leads: Sequence[int] = LEADS,
    days: int = 7,
    keep: Sequence[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``<measure>_mean_<days>_<h>``, each lead's rolling mean over a full window preceding the row.

    The column without a lead suffix copies the first lead. ``keep`` lists the panel columns to retain (default: all).
    A panel that is already partitioned by store into ``tasks`` partitions is not shuffled again.
    """
    if days < 1:
        raise ValueError(f"A window needs at least one day, not {days}.")
    mean_col = f"{measure}_mean_{days}"
    source_cols = dict(zip(lead_columns(mean_col, leads), lead_columns(measure, leads)))
    with_means = add_full_window_means(
        panel, source_cols, days, keep or panel.columns, tasks
    )
    return with_means.withColumn(mean_col, col(f"{mean_col}_{leads[0]}"))


def add_booking_means(
    df: DataFrame,
    store_means: DataFrame,
    city_curves: DataFrame,
    hot: HotKeys | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Add trailing 7-day mean bookings for the store and its city, at lead 1 and at every lead.

    ``store_means`` comes from ``add_rolling_curves`` and ``city_curves`` from ``build_city_curves``. Days without a
    city curve count as 0, and city means are null wherever the store's are. ``hashed`` is passed to ``join_lookup``.
    """
    # Explode each date to the next seven, so days without bookings need no rows.
    exploded = city_curves.withColumn(
        DATE, explode(sequence(date_add(DATE, 1), date_add(DATE, 7)))
    )
    weekly_means = [
        expr(f"sum({CITY_RESERVATIONS}_{h}) / 7 AS {CITY_RESERVATIONS_MEAN}_{h}")
        for h in LEADS
    ]
    store_cols = [RESERVATIONS_MEAN, *lead_columns(RESERVATIONS_MEAN, LEADS)]
    df = df.join(store_means.select(*STORE_DAY, *store_cols), STORE_DAY, "left")
    joined = join_lookup(
        df,
        exploded.groupBy(CITY, DATE).agg(*weekly_means),
        [CITY, DATE],
        hot=hot,
        hashed=hashed,
    )

    city_cols = lead_columns(CITY_RESERVATIONS_MEAN, LEADS)
    source_cols = {CITY_RESERVATIONS_MEAN: city_cols[0]} | {
        name: name for name in city_cols
    }
    city_exprs = [
        f"if({RESERVATIONS_MEAN} IS NULL, NULL, coalesce({source}, 0)) AS {name}"
        for name, source in source_cols.items()
    ]
    return joined.selectExpr(*df.columns, *city_exprs)


def select_bookings_at_lead(
    df: DataFrame, lead: Column, max_lead: int = MAX_LEAD
) -> DataFrame:
    """Select each row's bookings as of its own lead, and record that lead in ``reservation_offset``.

    Every measure with per-lead columns, including rolling means, is set from the matching column, and
    the per-lead columns are dropped. Leads are capped at ``max_lead``.
    """
    available_cols = set(df.columns)
    cols_by_measure = {
        measure: lead_columns(measure, range(1, max_lead + 1)) for measure in df.columns
    }
    cols_by_measure = {
        measure: cols
        for measure, cols in cols_by_measure.items()
        if available_cols.issuperset(cols)
    }
    if not cols_by_measure:
        raise ValueError(
            f"The rows have no measure with a column for each of {max_lead} leads."
        )
    values_at_lead = {
        measure: expr(f"element_at(array({', '.join(cols)}), {LEAD_DAYS})")
        for measure, cols in cols_by_measure.items()
    }
    df = df.withColumn(LEAD_DAYS, least(lead, lit(max_lead)).cast("int")).withColumns(
        values_at_lead
    )
    return df.drop(*(name for cols in cols_by_measure.values() for name in cols))


def random_lead(max_lead: int = MAX_LEAD, seed: int = SEED) -> Column:
    """Sample a lead uniformly from 1 to ``max_lead``, deterministically for each store-day."""
    return (floor(deterministic_uniform(STORE_DAY, seed) * max_lead) + 1).cast("int")


def add_bookings_at_random_lead(
    df: DataFrame,
    bookings_df: DataFrame,
    links: DataFrame,
    means: DataFrame,
    max_lead: int = MAX_LEAD,
    seed: int = SEED,
) -> DataFrame:
    """Add store and city bookings as of each row's ``random_lead``; ``means`` comes from ``city_means``.

    The sampled lead depends only on the key, so bookings only need to be aggregated at that lead.
    """
    sampled_lead = random_lead(max_lead, seed)
    known_bookings = _map_to_primary_stores(bookings_df, links).filter(
        col("lead") >= sampled_lead
    )
    store_totals = known_bookings.groupBy(STORE_DAY).agg(
        F.sum("size").alias(RESERVATIONS)
    )
    city_lookup = means.selectExpr(
        CITY, DATE, f"lead_days AS {LEAD_DAYS}", f"total_mean AS {CITY_RESERVATIONS}"
    )
    df = df.drop(RESERVATIONS, CITY_RESERVATIONS).withColumn(LEAD_DAYS, sampled_lead)
    df = join_lookup(df, city_lookup, [CITY, DATE, LEAD_DAYS]).join(
        store_totals, STORE_DAY, "left"
    )
    return df.fillna(0, [RESERVATIONS, CITY_RESERVATIONS])


def _sums_by_lead(measure: str, leads: Sequence[int]) -> list[Column]:
    return [expr(f"sum(if(lead >= {h}, size, 0)) AS {measure}_{h}") for h in leads]


def _map_to_primary_stores(bookings_df: DataFrame, links: DataFrame) -> DataFrame:
    mapped_secondary = bookings.map_to_primary_ids(
        bookings_df.filter("feed = 'hpg'"), links
    ).drop(HPG_STORE)
    return (
        bookings_df.filter("feed = 'air'")
        .unionByName(mapped_secondary)
        .withColumnRenamed("store_id", STORE)
    )


def _add_curves(
    df: DataFrame,
    curves: DataFrame,
    join_keys: list[str],
    measure: str,
    leads: Sequence[int],
    join_fn: Callable,
) -> DataFrame:
    lead_cols = lead_columns(measure, leads)
    df = df.drop(measure)
    joined = join_fn(
        df,
        curves.selectExpr(*join_keys, f"{measure}_1 AS {measure}", *lead_cols),
        join_keys,
        "left",
    )
    fill_exprs = [f"coalesce({name}, 0) AS {name}" for name in [measure, *lead_cols]]
    return joined.selectExpr(*(f"`{name}`" for name in df.columns), *fill_exprs)
