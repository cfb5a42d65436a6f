"""Group-level store features: city statistics and target encodings.

The panel can be heavily skewed by city, so nothing here windows over store rows. The panel is first
aggregated to one row per group and day, and the windows run over those short daily series.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    lag,
    last,
    max_by,
    try_divide,
    when,
    zeroifnull,
)

from panelcast.columns import (
    CITY,
    CITY_RESERVATIONS,
    CITY_RESERVATION_DIFF,
    CITY_VISITORS,
    DATE,
    OPEN_DATE,
    OPEN_USUALLY,
    VISITORS,
)
from panelcast.operators import history
from panelcast.operators.joins import HotKeys, join_lookup
from panelcast.operators.panel import PanelSpec

CITY_PANEL_SPEC = PanelSpec(entity=CITY, target=CITY_VISITORS)


def aggregate_daily_totals(panel: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate a panel with ``open_usually`` by group and date. Totals can be rolled up to coarser groups.

    Returns ``visitors`` and three store counts: ``trading`` (excludes usually closed stores with no
    visitors), ``eligible`` (had visitors, or usually open) and ``expected_open`` (past the opening
    date and not usually closed).
    """
    usually_closed = col(OPEN_USUALLY).eqNullSafe(0)
    had_visitors = col(VISITORS) > 0
    return panel.groupBy(*group_cols, DATE).agg(
        F.sum(VISITORS).alias(VISITORS),
        count_if(had_visitors | ~usually_closed).alias("trading"),
        count_if(had_visitors | (col(OPEN_USUALLY) == 1)).alias("eligible"),
        count_if((col(DATE) > col(OPEN_DATE)) & ~usually_closed).alias("expected_open"),
    )


def build_city_features(daily_totals: DataFrame) -> DataFrame:
    """Compute mean visitors per trading store by city and date, with lags, rolling and weekday statistics."""
    cities = (
        daily_totals.filter(col(CITY).isNotNull())
        .groupBy(CITY, DATE)
        .agg(
            try_divide(F.sum(VISITORS), F.sum("trading")).alias(CITY_VISITORS),
            F.sum("expected_open").alias("expected_open"),
        )
    )
    cities = history.add_lags(cities, spec=CITY_PANEL_SPEC)
    cities = history.add_rolling_statistics(cities, spec=CITY_PANEL_SPEC)
    return history.add_weekday_statistics(
        cities, recent_weeks=None, spec=CITY_PANEL_SPEC
    )


def add_city_booking_gap(cities: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add mean bookings, the booking gap and its rolling means to the output of ``build_city_features``.

    The gap is the previous day's bookings minus visitors. A gap of 0 is uninformative on a day when
    no store in the city is expected to open, so it is set to null.
    """
    city_bookings = bookings.withColumnRenamed(
        f"{CITY_RESERVATIONS}_1", CITY_RESERVATIONS
    )
    cities = cities.join(city_bookings, [CITY, DATE], "left").fillna(
        0.0, [CITY_RESERVATIONS]
    )
    gap = lag(col(CITY_RESERVATIONS) - col(CITY_VISITORS)).over(
        CITY_PANEL_SPEC.timeline()
    )
    is_closure_zero = (col(CITY_RESERVATION_DIFF) == 0) & (col("expected_open") == 0)
    cities = cities.withColumn(CITY_RESERVATION_DIFF, gap).withColumn(
        CITY_RESERVATION_DIFF, when(~is_closure_zero, col(CITY_RESERVATION_DIFF))
    )
    gap_spec = PanelSpec(entity=CITY, target=CITY_RESERVATION_DIFF)
    return history.add_rolling_statistics(cities, ["mean"], spec=gap_spec)


def compute_prior_means(daily_totals: DataFrame) -> DataFrame:
    """For each date with an eligible row, compute the ``overall`` mean of eligible rows on earlier dates."""
    daily_df = daily_totals.filter("eligible > 0").groupBy(DATE).agg(*_sum_aggregates())
    # There is one row per date, so an unpartitioned window is safe at any scale.
    prior_window = Window.orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    prior_mean = F.sum(VISITORS).over(prior_window) / F.sum("eligible").over(
        prior_window
    )
    return daily_df.select(DATE, prior_mean.alias("overall"))


def encode_target(
    daily_totals: DataFrame, category_col: str, output_col: str, min_rows: int = 30
) -> DataFrame:
    """Target-encode each category and date as the mean visitors of its eligible rows on strictly earlier dates.

    The mean is smoothed towards the overall mean, which dominates until the category has about
    ``min_rows`` rows. It is updated only on dates when the category has an eligible row, so for a
    very small category a change leaks that one of its stores was open that day.
    """
    daily_df = (
        daily_totals.filter(col(category_col).isNotNull())
        .groupBy(category_col, DATE)
        .agg(*_sum_aggregates())
    )
    daily_df = daily_df.join(broadcast(compute_prior_means(daily_totals)), DATE, "left")

    category_window = Window.partitionBy(category_col).orderBy(DATE)
    prior_window = category_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_df = daily_df.withColumns(
        {
            "seen": zeroifnull(F.sum("eligible").over(prior_window)),
            "served": F.sum(VISITORS).over(prior_window),
        }
    )
    category_mean = coalesce(try_divide("served", "seen"), "overall")
    weight = 1 / (1 + exp(min_rows - col("seen")))
    encoding = when(
        col("eligible") > 0, col("overall") * (1 - weight) + category_mean * weight
    )
    return daily_df.select(
        category_col,
        DATE,
        last(encoding, ignorenulls=True).over(category_window).alias(output_col),
    )


def add_latest_encoding(
    df: DataFrame,
    encodings: DataFrame,
    daily_totals: DataFrame,
    category_col: str,
    output_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each category's latest encoding to future rows, falling back to the latest overall mean."""
    latest_df = encodings.groupBy(category_col).agg(
        max_by(output_col, DATE).alias(output_col)
    )
    fallback = compute_prior_means(daily_totals).agg(max_by("overall", DATE)).scalar()
    return join_lookup(df, latest_df, [category_col], hot=hot).withColumn(
        output_col, coalesce(output_col, fallback)
    )


def _sum_aggregates():
    return F.sum(VISITORS).alias(VISITORS), F.sum("eligible").alias("eligible")
