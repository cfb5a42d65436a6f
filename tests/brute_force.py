"""Brute-force reference implementations of model fitting and recursive forecasting."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from statistics import fmean, median, pstdev, stdev

import numpy as np
import pandas as pd


def standardise(x: np.ndarray, reference: np.ndarray) -> np.ndarray:
    has_variance = reference.max(axis=0) > reference.min(axis=0)
    return (x - reference.mean(axis=0)) / np.where(
        has_variance, reference.std(axis=0), np.inf
    )


def lasso(z: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    """Fit lasso weights by accelerated proximal gradient descent with restarts, run to convergence."""
    gram = z.T @ z / len(y)
    target_cov = z.T @ (y - y.mean()) / len(y)
    step_size = 1 / np.linalg.eigvalsh(gram)[-1]
    weights = lookahead = np.zeros(z.shape[1])
    momentum = 0
    for _ in range(200_000):
        gradient_step = lookahead + step_size * (target_cov - gram @ lookahead)
        thresholded = np.sign(gradient_step) * np.maximum(
            np.abs(gradient_step) - step_size * alpha, 0
        )
        if np.abs(thresholded - lookahead).max() < 1e-14:
            return thresholded
        momentum = (
            0
            if (lookahead - thresholded) @ (thresholded - weights) > 0
            else momentum + 1
        )
        weights, lookahead = thresholded, thresholded + momentum / (momentum + 3) * (
            thresholded - weights
        )
    raise AssertionError("the lasso did not converge")


def ridge(
    z: np.ndarray, y: np.ndarray, alpha: float, selected: np.ndarray
) -> np.ndarray:
    z_selected = z[:, selected]
    weights = np.zeros(z.shape[1])
    penalised_gram = z_selected.T @ z_selected + alpha * np.eye(z_selected.shape[1])
    weights[selected] = np.linalg.solve(penalised_gram, z_selected.T @ (y - y.mean()))
    return weights


def fit_linear(
    train_df: pd.DataFrame, feature_cols: Sequence[str], select_features: bool = True
) -> Callable[[dict], float]:
    """Fit the default linear forecaster and return a function that predicts from one row's features."""
    x = train_df[list(feature_cols)].astype(float).fillna(0).to_numpy()
    y = train_df["visitors"].to_numpy(float)
    z = standardise(x, x)
    weights = ridge(
        z,
        y,
        1.0,
        (
            np.abs(lasso(z, y, 1.0)) >= 1e-5
            if select_features
            else np.full(len(feature_cols), True)
        ),
    )
    feature_means = x.mean(axis=0)
    coefficients = weights / np.where(weights != 0, x.std(axis=0), 1)

    def predict(features: dict) -> float:
        values = np.nan_to_num(
            np.array([features.get(name) for name in feature_cols], float)
        )
        return y.mean() + (values - feature_means) @ coefficients

    return predict


def forecast_recursively(
    predict: Callable[[dict], float],
    targets: pd.DataFrame,
    history: pd.DataFrame,
    frozen: Sequence[str] = (),
) -> dict:
    """Return predictions by store and date, feeding earlier predictions back in as visitor counts."""
    return {
        key: row["predicted"]
        for key, row in forecast_with_features(
            predict, targets, history, "month", frozen
        ).items()
    }


def forecast_with_features(
    predict: Callable[[dict], float],
    targets: pd.DataFrame,
    history: pd.DataFrame,
    lookback: int | str,
    frozen: Sequence[str] = (),
) -> dict:
    """Like ``forecast_recursively``, but accept any lookback and return each row's features with ``predicted``."""
    dates = sorted(set(targets["visit_date"]))
    history = history[history["visit_date"] < dates[0]]
    visitors = {
        (row.air_store_id, row.visit_date): float(row.visitors)
        for row in history.itertuples()
    }
    city_by_store = {
        row.air_store_id: row.city
        for df in (history, targets)
        for row in df.itertuples()
    }
    bookings = {}
    if "total_reservations" in history:
        for row in [*history.itertuples(), *targets.itertuples()]:
            bookings["store", row.air_store_id, row.visit_date] = row.total_reservations
            bookings["city", row.city, row.visit_date] = row.total_reservations_nbrs

    result = {}
    for step, target_date in enumerate(dates, start=1):
        lookback_offset = (
            pd.DateOffset(months=1)
            if lookback == "month"
            else timedelta(9999 if lookback == "all" else lookback)
        )
        lookback_start = (pd.Timestamp(target_date) - lookback_offset).date()
        lookback_visitors = {
            key: value for key, value in visitors.items() if key[1] >= lookback_start
        }
        means_by_city = _compute_city_means(lookback_visitors, city_by_store)
        for row in targets[targets["visit_date"] == target_date].to_dict("records"):
            store = row["air_store_id"]
            city_means = means_by_city[row["city"]]
            lead_days = row["reservation_offset"] = min(step, 39)
            for measure in ("total_reservations", "total_reservations_nbrs"):
                row[measure] = row[f"{measure}_{lead_days}"]
                row[f"{measure}_mean_7"] = row.get(f"{measure}_mean_7_{lead_days}")
            row |= _features(lookback_visitors, city_means, store, target_date) | {
                name: row[name] for name in frozen
            }
            row |= (
                _compute_booking_gaps(
                    lookback_visitors,
                    city_means,
                    bookings,
                    city_by_store,
                    store,
                    target_date,
                )
                if bookings
                else {}
            )
            row["predicted"] = visitors[store, target_date] = max(predict(row), 0.0)
            result[store, target_date] = row
    return result


def _compute_weekday_statistics(
    prefix: str, values: list[float], suffix: str = ""
) -> dict:
    aggregations = {"mean": (fmean, 1), "median": (median, 1), "std": (stdev, 2)}
    return {
        f"{prefix}_dow_{name}{suffix}": (
            aggregate(values) if len(values) >= min_count else None
        )
        for name, (aggregate, min_count) in aggregations.items()
    }


def _compute_booking_gaps(
    visitors: dict,
    city_means: dict,
    bookings: dict,
    city_by_store: dict,
    store: str,
    target_date: date,
) -> dict:
    """Compute store and city booking gaps (bookings minus visitors) and the city's weekday statistics."""
    one_day = timedelta(1)
    neighbours = [
        store_id
        for store_id, city in city_by_store.items()
        if city == city_by_store[store]
    ]

    def has_row(store_id: str, day: date) -> bool:
        return day == target_date or (store_id, day) in visitors

    def compute_store_gap(day: date) -> float | None:
        if not has_row(store, day) or (store, day - one_day) not in visitors:
            return None
        gap = bookings["store", store, day - one_day] - visitors[store, day - one_day]
        closed_next_day = (
            day < target_date
            and has_row(store, day + one_day)
            and _compute_usually_open_flag(visitors, store, day + one_day) == 0
        )
        return None if gap == 0 and closed_next_day else gap

    def compute_city_gap(day: date) -> float | None:
        stores_with_row = [
            store_id for store_id in neighbours if has_row(store_id, day)
        ]
        if not stores_with_row or day - one_day not in city_means:
            return None
        gap = (
            bookings["city", city_by_store[store], day - one_day]
            - city_means[day - one_day]
        )
        all_closed = all(
            _compute_usually_open_flag(visitors, store_id, day) == 0
            for store_id in stores_with_row
            if (store_id, day - one_day) in visitors
        )
        return None if gap == 0 and all_closed else gap

    weekday_values = [
        value
        for day, value in city_means.items()
        if day.weekday() == target_date.weekday()
    ]
    features = _compute_weekday_statistics("visitors_nbrs", weekday_values)
    for name, compute_gap in {
        "res_visitors_diff": compute_store_gap,
        "nbr_res_visitors_diff": compute_city_gap,
    }.items():
        features[name] = compute_gap(target_date)
        for window in (7, 14, 28):
            values = [
                value
                for n in range(1, window + 1)
                if (value := compute_gap(target_date - n * one_day)) is not None
            ]
            features[f"{name}_mean_{window}"] = fmean(values) if values else None
    return features


def _compute_usually_open_flag(visitors: dict, store: str, day: date) -> int | None:
    weekday_values = [
        visitors.get((store, day - timedelta(7 * n))) for n in (1, 2, 3, 4)
    ]
    return None if None in weekday_values else int(median(weekday_values) > 0.5)


def _compute_city_means(visitors: dict, city_by_store: dict) -> dict:
    counts = defaultdict(list)
    for (store, day), value in visitors.items():
        if city_by_store[store] is not None and not (
            value == 0 and _compute_usually_open_flag(visitors, store, day) == 0
        ):
            counts[city_by_store[store], day].append(value)
    means = defaultdict(dict)
    for (city, day), values in counts.items():
        means[city][day] = fmean(values)
    return means


def _features(visitors: dict, city_means: dict, store: str, target_date: date) -> dict:
    def days_ago(n: int) -> date:
        return target_date - timedelta(n)

    def get_masked_lag(n: int) -> float | None:
        next_day_has_row = n == 1 or (store, days_ago(n - 1)) in visitors
        closed_next_day = (
            next_day_has_row
            and _compute_usually_open_flag(visitors, store, days_ago(n - 1)) == 0
        )
        value = visitors.get((store, days_ago(n)))
        return None if value == 0 and closed_next_day else value

    features = {
        "open_usually": _compute_usually_open_flag(visitors, store, target_date)
    }
    for window in (7, 14, 28):
        series = {
            "visitors": [get_masked_lag(n) for n in range(1, window + 1)],
            "visitors_nbrs": [
                city_means.get(days_ago(n)) for n in range(1, window + 1)
            ],
        }
        for measure, values in series.items():
            values = [value for value in values if value is not None]
            for name, aggregate in dict(
                mean=fmean, median=median, std=pstdev, max=max, min=min
            ).items():
                features[f"{measure}_{name}_{window}"] = (
                    aggregate(values) if values else None
                )
    for lag in (1, 7, 28):
        features[f"visitors_lag_{lag}"] = visitors.get((store, days_ago(lag)))
        features[f"visitors_nbrs_lag_{lag}"] = city_means.get(days_ago(lag))

    weekday_values = [
        visitors[store, days_ago(n)]
        for n in (7, 14, 21, 28)
        if (store, days_ago(n)) in visitors
    ]
    features |= _compute_weekday_statistics("visitors", weekday_values, "_4")
    weekday_values = [
        visitors[store, days_ago(n)]
        for n in range(7, 1000, 7)
        if (store, days_ago(n)) in visitors
    ]
    features |= _compute_weekday_statistics("visitors", weekday_values)

    features["visitors_lag_28"] = visitors.get(
        (store, days_ago(28)), city_means.get(days_ago(28))
    )
    last_month = (pd.Timestamp(target_date) - pd.DateOffset(months=1)).date()
    features["visitors_last_month"] = visitors.get(
        (store, last_month), features["visitors_lag_28"]
    )
    return features
