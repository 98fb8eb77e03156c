"""Forecast each property's occupancy from its weekly and yearly seasonality."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.distributed.scan import scan_groups
from innledger.functions.dates import Period
from innledger.operators.occupancy import compute_nightly_occupancy, count_rooms

_DAYS_PER_YEAR = 365.25
_HARMONICS = 2
_RIDGE_PENALTY = 1.0
_HUBER_THRESHOLD = 2.0
_REFITS = 5


def forecast_occupancy(
    booking: DataFrame, room: DataFrame, history: Period, horizon: Period
) -> DataFrame:
    """Return ``forecast`` and ``actual`` occupied rooms for each property and ``night`` in the horizon.

    Spark aggregates the bookings to one count per property and night. A separate regression on day-of-week
    indicators and yearly Fourier terms is then fitted for each property, using only the nights in ``history``.
    """
    relevant = booking.where(
        (F.col("end_date") > history.first) & (F.col("start_date") <= horizon.last)
    )
    counts = compute_nightly_occupancy(relevant, room).selectExpr(
        "property_id", "night", "rooms_occupied AS actual"
    )
    offsets = F.explode(
        F.sequence(F.lit(0), F.lit((horizon.last - history.first).days))
    )
    series = (
        count_rooms(room)
        .withColumn("offset", offsets)
        .withColumn("night", F.date_add(F.lit(history.first), "offset"))
        .join(counts, ["property_id", "night"], "left")
        .fillna(0, ["actual"])
    )
    schema = "property_id bigint, night date, actual bigint, forecast double"
    return scan_groups(
        series,
        ["property_id"],
        ["offset"],
        partial(_forecast_property, history, horizon),
        schema,
    )


def _forecast_property(
    history: Period, horizon: Period, rows: Iterator
) -> Iterator[tuple]:
    series = list(rows)
    features = _calendar_features(np.array([row.offset for row in series]))
    train_mask = np.array([row.night <= history.last for row in series])
    occupied = np.array([row.actual for row in series], dtype=float)
    forecasts = np.clip(
        features @ _fit_huber_ridge(features[train_mask], occupied[train_mask]),
        0,
        series[0].rooms,
    )
    for row, forecast in zip(series, forecasts.tolist()):
        if row.night >= horizon.first:
            yield row.property_id, row.night, row.actual, forecast


def _calendar_features(days: np.ndarray) -> np.ndarray:
    angles = np.outer(days, np.arange(1, _HARMONICS + 1)) * (2 * np.pi / _DAYS_PER_YEAR)
    return np.column_stack(
        [np.ones(len(days)), np.eye(7)[days % 7], np.sin(angles), np.cos(angles)]
    )


def _fit_huber_ridge(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a ridge regression with Huber weights to downweight outliers such as an opening week or a closure."""
    penalty = _RIDGE_PENALTY * np.diag(np.arange(features.shape[1]) > 0)
    weights = np.ones(len(targets))
    for _ in range(_REFITS):
        weighted = features.T * weights
        coefficients = np.linalg.solve(
            weighted @ features + penalty, weighted @ targets
        )
        residuals = np.abs(targets - features @ coefficients)
        threshold = max(_HUBER_THRESHOLD * np.median(residuals), 0.5)
        weights = threshold / np.maximum(residuals, threshold)
    return coefficients
