"""Store opening patterns: status flags, open rates, schedule changes and fitted probabilities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    get,
    inline,
    lit,
    median,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from panelcast.columns import (
    DATE,
    HOLIDAY,
    OPEN_DATE,
    OPEN_USUALLY,
    STORE,
    STORE_DAY,
    VISITORS,
    WEEKDAY,
    WEEKDAY_NAMES,
)
from panelcast.functions.statistics import (
    correlation,
    flag,
    partial_correlation,
    sorted_median,
)
from panelcast.models.logistic import fit_balanced_logistic
from panelcast.operators import history, opening
from panelcast.operators.calendar import join_calendar
from panelcast.operators.panel import VISITS_PANEL_SPEC, densify, last_date
from panelcast.operators.reshape import add_overall_group
from panelcast.operators.sampling import sample_rows
from panelcast.plans.inputs import Inputs
from panelcast.settings import SEED
from panelcast.sources.storage import materialize

__all__ = [
    "store_status_flags",
    "open_rate_profile",
    "schedule_changes",
    "periodic_zero_rate",
    "store_sample_profile",
    "open_flag_quality",
    "open_probability",
    "open_probability_rolling",
]

_OPEN_FLAGS = [OPEN_USUALLY, "open_usually_static"]


def store_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag for each store-day whether the store is new, usually open that weekday, or permanently closed."""
    panel = opening.add_closed(_with_open_flags(Inputs(spark, data_dir).panel))
    is_new = opening.opened_recently().alias("opened_recently")
    return panel.select(*STORE_DAY, OPEN_DATE, is_new, *_OPEN_FLAGS, "closed")


def open_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekday and holiday open rates per store and overall (``all``)."""
    counts = opening.count_open_days(_panel_with_holidays(Inputs(spark, data_dir)))
    return (
        add_overall_group(counts, STORE, col(STORE))
        .groupBy(STORE)
        .agg(*opening.open_rate_aggregates())
    )


def schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a store starts or stops opening on a weekday."""
    return opening.find_schedule_changes(Inputs(spark, data_dir).panel)


def periodic_zero_rate(
    spark: SparkSession, data_dir: str, periods: Sequence[int] = (7, 14)
) -> DataFrame:
    """Score how strongly each store's zero-visitor days follow a weekly or fortnightly cycle."""
    return opening.compute_periodic_zero_rates(Inputs(spark, data_dir).panel, periods)


def store_sample_profile(
    spark: SparkSession, data_dir: str, count: int = 25, seed: int = SEED
) -> DataFrame:
    """Compute median visitors per weekday for a random sample of stores, to identify regular closing days."""
    visits = Inputs(spark, data_dir).table("air_visit_data")
    sampled_stores = broadcast(
        sample_rows(visits.select(STORE).distinct(), [STORE], count, seed)
    )
    panel = densify(
        visits.join(sampled_stores, STORE, "left_semi"), end=last_date(visits)
    )
    medians = [
        median(when(F.weekday(DATE) == weekday, col(VISITORS))).alias(f"median_{name}")
        for weekday, name in enumerate(WEEKDAY_NAMES)
    ]
    store_days = opening.drop_closed(panel).join(sampled_stores, STORE)
    return store_days.groupBy("draw_no", STORE).agg(
        F.count("*").alias("day_count"), *medians
    )


def open_flag_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both usually-open flags against visitors, with and without controlling for the weekday mean."""
    panel = _with_open_flags(Inputs(spark, data_dir).panel)
    panel = history.add_weekday_statistics(panel, ["mean"], recent_weeks=None)
    visitors = col(VISITORS)
    weekday_mean = col("visitors_dow_mean")
    flag_metrics = [
        struct(
            lit(name).alias("flag"),
            F.count(name).alias("store_days"),
            correlation(col(name), visitors).alias("correlation"),
            avg(when(col(name) == 0, visitors)).alias("mean_closed"),
            avg(when(col(name) == 1, visitors)).alias("mean_open"),
            partial_correlation(col(name), visitors, weekday_mean).alias(
                "partial_correlation"
            ),
        )
        for name in _OPEN_FLAGS
    ]
    return panel.agg(array(*flag_metrics).alias("verdicts")).select(inline("verdicts"))


def open_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a store is open on each day from its full history and holidays.

    The features are the holiday flag, the store's weekday and holiday open rates, its median
    weekday rate, and its weekday rate relative to the pooled rate. The rates include future dates,
    so the result is descriptive and is not a forecast.
    """
    store_days = _panel_with_holidays(Inputs(spark, data_dir))
    counts = materialize(opening.count_open_days(store_days), "open-days")
    store_rates = counts.groupBy(STORE).agg(*opening.open_rate_aggregates())
    pooled_rates = counts.groupBy(WEEKDAY).agg(
        (F.sum("open_days") / F.sum("days")).alias("pooled")
    )

    weekday_rates = array(*opening.WEEKDAY_RATES)
    derived_cols = {
        "weekday_rate": get(weekday_rates, col(WEEKDAY)),
        "typical_rate": sorted_median(sort_array(weekday_rates)),
        "relative_rate": get(weekday_rates, col(WEEKDAY)) - col("pooled"),
    }
    features = (
        counts.join(store_rates, STORE)
        .join(broadcast(pooled_rates), WEEKDAY)
        .withColumns(derived_cols)
    )
    feature_cols = [HOLIDAY, "open_holiday", *derived_cols]
    probability = fit_balanced_logistic(
        features, feature_cols, col("days"), col("open_days")
    )

    join_keys = [STORE, WEEKDAY, HOLIDAY]
    scored = store_days.withColumn(WEEKDAY, F.weekday(DATE)).join(
        features.select(*join_keys, probability.alias("open_probability")), join_keys
    )
    return scored.select(*STORE_DAY, _is_open().alias("is_open"), "open_probability")


def open_probability_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a store is open from its rolling weekday open rate and holidays.

    The features are the holiday flag, the open rate on the same weekday over the previous four
    weeks, and the store's holiday open rate. Each store's first four weeks are excluded.
    """
    inputs = Inputs(spark, data_dir)
    panel = inputs.panel.withColumn("recent_share", opening.recent_open_share())
    store_days = join_calendar(panel, inputs.table("date_info"), [HOLIDAY])
    holiday_open_rate = avg(when(col(HOLIDAY) == 1, _is_open())).over(
        VISITS_PANEL_SPEC.whole()
    )
    store_days = store_days.withColumns(
        {"is_open": _is_open(), "open_holiday": zeroifnull(holiday_open_rate)}
    )

    feature_cols = [HOLIDAY, "recent_share", "open_holiday"]
    store_days = store_days.filter("recent_share IS NOT NULL").select(
        *STORE_DAY, "is_open", *feature_cols
    )
    store_days = materialize(store_days, "open-days")
    probability = fit_balanced_logistic(
        store_days, feature_cols, lit(1), col("is_open")
    )
    return store_days.select(
        *STORE_DAY, "is_open", probability.alias("open_probability")
    )


def _is_open():
    return flag(col(VISITORS) != 0)


def _with_open_flags(panel: DataFrame) -> DataFrame:
    return opening.add_open_usually_static(opening.add_open_usually(panel))


def _panel_with_holidays(inputs: Inputs) -> DataFrame:
    return join_calendar(inputs.panel, inputs.table("date_info"), [HOLIDAY])
