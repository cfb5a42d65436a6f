"""Business constants and default feature and model settings."""

from datetime import date

from panelcast.functions.dates import DateRange

# Visit dates for which the primary booking feed was down.
OUTAGE = DateRange(date(2016, 7, 26), date(2016, 10, 26))

# The spring festival week. Only some of its days are public holidays.
FESTIVALS = (
    DateRange(date(2016, 4, 29), date(2016, 5, 5)),
    DateRange(date(2017, 4, 29), date(2017, 5, 5)),
)

# Placeholder for a missing city in the secondary catalogue.
UNKNOWN_CITY = "None"

# Number of markets that cities are grouped into.
NUM_MARKETS = 4

# Forecast horizon in days. Bookings are tracked at every lead time up to this horizon.
MAX_LEAD = 39
LEADS = tuple(range(1, MAX_LEAD + 1))

# History features: rolling windows and lags in days, and the lookback in weeks for weekday statistics.
WINDOWS = (7, 14, 28)
LAGS = (1, 7, 28)
RECENT_WEEKS = 4

# A store counts as usually open on a weekday if its recent median visitor count exceeds this threshold.
OPEN_THRESHOLD = 0.5

# Validation: the fraction of dates held out, the number of time-series folds and the random seed.
HOLDOUT_FRACTION = 0.1
NUM_FOLDS = 5
SEED = 42

# Cross-validation fold settings for tuning each model type and for multi-day backtests.
FOLD_SCHEMES = {
    "ridge": {"test_days": 1, "max_train_days": 90},
    "boosted": {"test_days": 1},
    "backtest": {"test_days": 7},
}
