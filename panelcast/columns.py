"""Column names shared across the library, and the feature lists that models are trained on."""

from collections.abc import Iterable

from panelcast.settings import LAGS, RECENT_WEEKS, WINDOWS

STORE = "air_store_id"
HPG_STORE = "hpg_store_id"
DATE = "visit_date"
MONTH = "visit_month"
STORE_DAY = [STORE, DATE]

VISITORS = "visitors"
CITY_VISITORS = "visitors_nbrs"
CITY = "city"
GENRE = "air_genre_name"
WEEKDAY = "day_of_week"
HOLIDAY = "holiday_flg"
OPEN_DATE = "open_date"
OPEN_USUALLY = "open_usually"

PARTY_SIZE = "reserve_visitors"
RESERVATIONS = "total_reservations"
CITY_RESERVATIONS = "total_reservations_nbrs"
RESERVATIONS_MEAN = f"{RESERVATIONS}_mean_7"
CITY_RESERVATIONS_MEAN = f"{CITY_RESERVATIONS}_mean_7"
UNBOOKABLE = "reservation_impossibility_flag"
LEAD_DAYS = "reservation_offset"

PREDICTED = "predicted"
ACTUAL = "actual"

WEEKDAY_NAMES = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
BASIC_STATISTICS = ("mean", "median", "std")
ALL_STATISTICS = (*BASIC_STATISTICS, "max", "min")


def lead_columns(base: str, lead_days: Iterable[int]) -> list[str]:
    """Return a booking measure's column names, one per lead time in ``lead_days``."""
    return [f"{base}_{lead}" for lead in lead_days]


def lag_columns(base: str) -> list[str]:
    """Return the column names for a measure's default lags."""
    return [f"{base}_lag_{days}" for days in LAGS]


def rolling_columns(base: str, statistics: Iterable[str]) -> list[str]:
    """Return the column names for a measure's rolling statistics over the default windows."""
    return [
        f"{base}_{statistic}_{days}" for days in WINDOWS for statistic in statistics
    ]


CALENDAR_FEATURES = [
    HOLIDAY,
    "days_from_holiday",
    "holiday_to_workday_flg",
    "golden_week_flg",
    "week_after_gw_flg",
]
ENCODINGS = {CITY: "air_city_te", GENRE: "air_genre_te"}
BOOKING_FEATURES = [UNBOOKABLE, RESERVATIONS, CITY_RESERVATIONS]
ROLLING_FEATURES = rolling_columns(VISITORS, ALL_STATISTICS)
LAG_FEATURES = [*lag_columns(VISITORS), "visitors_last_month"]
WEEKDAY_FEATURES = [f"{VISITORS}_dow_{statistic}" for statistic in BASIC_STATISTICS]
RECENT_WEEKDAY_FEATURES = [f"{name}_{RECENT_WEEKS}" for name in WEEKDAY_FEATURES]
CITY_LAG_FEATURES = lag_columns(CITY_VISITORS)
CITY_ROLLING_FEATURES = rolling_columns(CITY_VISITORS, BASIC_STATISTICS)
CITY_WEEKDAY_FEATURES = [
    f"{CITY_VISITORS}_dow_{statistic}" for statistic in BASIC_STATISTICS
]

RESERVATION_DIFF = "res_visitors_diff"
CITY_RESERVATION_DIFF = "nbr_res_visitors_diff"
RESERVATION_DIFF_FEATURES = [
    RESERVATION_DIFF,
    *rolling_columns(RESERVATION_DIFF, ["mean"]),
]
CITY_RESERVATION_DIFF_FEATURES = [
    CITY_RESERVATION_DIFF,
    *rolling_columns(CITY_RESERVATION_DIFF, ["mean"]),
]

# All numeric features in the training table.
FEATURES = [
    "opened_recently",
    OPEN_USUALLY,
    *CALENDAR_FEATURES,
    *ENCODINGS.values(),
    *BOOKING_FEATURES,
    *ROLLING_FEATURES,
    *LAG_FEATURES,
    *WEEKDAY_FEATURES,
    *RECENT_WEEKDAY_FEATURES,
    CITY_VISITORS,
    *CITY_LAG_FEATURES,
    *CITY_ROLLING_FEATURES,
    *CITY_WEEKDAY_FEATURES,
    *RESERVATION_DIFF_FEATURES,
    *CITY_RESERVATION_DIFF_FEATURES,
]

# These also need one column per lead time, so they are opt-in for the feature tables.
BOOKING_MEANS = (RESERVATIONS_MEAN, CITY_RESERVATIONS_MEAN)

# Features that depend on how stores are grouped into cities.
CITY_FEATURES = [name for name in FEATURES if "nbr" in name or name == ENCODINGS[CITY]]

# The same-day city mean includes the label, so exclude it to prevent target leakage.
CANDIDATE_INPUTS = tuple(name for name in FEATURES if name != CITY_VISITORS)

# Default model inputs, with redundant features removed.
MODEL_INPUTS = (
    "days_from_holiday",
    "holiday_to_workday_flg",
    "golden_week_flg",
    "week_after_gw_flg",
    "open_usually",
    "air_city_te",
    "air_genre_te",
    "reservation_impossibility_flag",
    "total_reservations",
    "total_reservations_nbrs",
    "visitors_max_7",
    "visitors_min_7",
    "visitors_mean_14",
    "visitors_median_28",
    "visitors_std_28",
    "visitors_nbrs_median_14",
    "visitors_nbrs_std_28",
    "visitors_lag_1",
    "visitors_lag_7",
    "visitors_lag_28",
    "visitors_nbrs_lag_1",
    "visitors_nbrs_lag_7",
    "visitors_nbrs_lag_28",
    "visitors_last_month",
    "visitors_dow_median",
    "visitors_dow_std",
    "visitors_dow_mean_4",
    "visitors_dow_median_4",
    "visitors_dow_std_4",
)
UNUSED_FEATURES = tuple(name for name in FEATURES if name not in MODEL_INPUTS)

# Reduced feature set for models that take the booking lead time as an input.
LEAD_AWARE_INPUTS = (
    "reservation_offset",
    "total_reservations",
    "total_reservations_nbrs",
    "golden_week_flg",
    "week_after_gw_flg",
    "holiday_to_workday_flg",
    "open_usually",
    "reservation_impossibility_flag",
    "visitors_last_month",
    "visitors_median_7",
    "visitors_std_7",
    "visitors_max_28",
    "visitors_min_7",
    "visitors_min_14",
    "visitors_min_28",
    "visitors_lag_1",
    "visitors_lag_7",
    "visitors_lag_28",
    "visitors_nbrs_lag_7",
    "visitors_dow_median",
    "visitors_dow_std",
    "visitors_dow_std_4",
)
