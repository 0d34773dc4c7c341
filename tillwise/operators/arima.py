"""Seasonal ARIMA forecasts for many daily series, each fitted inside a task.

Coefficients come from the two least-squares regressions of Hannan and Rissanen (1982), which is fast enough
to compare several orders for every product. Each series is fitted as it is and, if differencing lowers its
variance, differenced too; it keeps the model with the lowest BIC, corrected for small samples. Every order is tried
that a series has enough rows to estimate.
"""

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, get, lit, pandas_udf, posexplode, size

from tillwise.operators.forecasting import find_first_test_day
from tillwise.operators.timeseries import TRADING_DAYS_PER_WEEK, collect_series_arrays
from tillwise.runtime import materialize, ensure_min_partitions

# The normal quantile of a 95% interval.
INTERVAL_Z_SCORE = 1.96

# The (autoregressive, moving-average) orders tried, both from row to row and from season to season.
ORDERS = ((0, 0), (1, 0), (0, 1), (1, 1))

# An order can be estimated if, beyond its longest lag, there are this many more rows than it has coefficients.
_SPARE_ROWS = 2

_FORECAST_TYPE = "struct<model: string, orders_fitted: int, deviation: double, predictions: array<double>>"


class Sarima(NamedTuple):
    """A model of a series after differencing it at ``difference_lag`` rows, or not at all if that is 0."""

    name: str
    difference_lag: int
    mean: float
    autoregressive: dict[int, float]
    moving_average: dict[int, float]

    def errors(self, values: np.ndarray) -> np.ndarray:
        """Each value minus its forecast from the values before it."""
        changes = _difference(values, self.difference_lag) - self.mean
        changes[: self.difference_lag] = 0
        errors = (
            changes
            - _lag_matrix(changes, self.autoregressive)
            @ list(self.autoregressive.values())
        ).tolist()
        for row in range(len(errors)):
            for lag, weight in self.moving_average.items():
                errors[row] -= weight * errors[row - lag] if lag <= row else 0
        return np.array(errors)


def forecast_series(
    series: DataFrame, column: str = "total_qty", period: int = TRADING_DAYS_PER_WEEK
) -> DataFrame:
    """Forecast each series' held-out days one row ahead, with a 95% interval and last season's ``naive`` value.

    The days are split as for the boosted trees. Orders and coefficients are fixed on the training days, and
    a forecast uses earlier days only. ``orders_fitted`` counts the models that ``model`` was chosen from. With
    under two training days none can be fitted: it is 0, model and interval are null, and the forecast is the
    previous value.
    """
    table = materialize(series.select("series", "day", column))
    start = lit(find_first_test_day(table)).cast("date")

    @pandas_udf(_FORECAST_TYPE)
    def forecast(arrays: pd.Series, train_rows: pd.Series) -> pd.DataFrame:
        results = map(
            lambda values, rows: _fit_and_forecast(values.astype(float), rows, period),
            arrays,
            train_rows,
        )
        return pd.DataFrame(
            results, columns=["model", "orders_fitted", "deviation", "predictions"]
        )

    histories = materialize(
        collect_series_arrays(table, ["day", column]).filter(array_max("day") >= start)
    )
    row = col("train_rows") + col("step")
    prediction = col("prediction")
    margin = INTERVAL_Z_SCORE * col("fit.deviation")
    return (
        ensure_min_partitions(histories)
        .withColumn("train_rows", size(F.filter("day", lambda day: day < start)))
        .withColumn("fit", forecast(column, "train_rows"))
        .select("*", posexplode("fit.predictions").alias("step", "prediction"))
        .select(
            "series",
            col("day")[row].alias("day"),
            col(column)[row].alias(column),
            get(column, row - period).alias("naive"),
            prediction,
            (prediction - margin).alias("lower"),
            (prediction + margin).alias("upper"),
            "fit.model",
            "fit.orders_fitted",
            "train_rows",
        )
    )


def _fit_and_forecast(
    values: np.ndarray, train_rows: int, period: int
) -> tuple[str | None, int, float | None, np.ndarray]:
    train = values[:train_rows]
    lags = [lag for lag in (0, 1, period) if train_rows - lag >= _SPARE_ROWS]
    if not lags:
        return None, 0, None, np.append(0.0, values[:-1])[train_rows:]
    steadiest = min(lags, key=lambda lag: _difference(train, lag)[lags[-1] :].var())
    fits = [
        fit
        for lag in sorted({0, steadiest})
        for fit in _fit_candidates(train, lag, period)
    ]
    model = min(fits, key=lambda fit: _bic(fit, fit.errors(train)[steadiest:], period))
    errors = model.errors(values)
    deviation = np.sqrt(np.square(errors[model.difference_lag : train_rows]).mean())
    return model.name, len(fits), deviation, (values - errors)[train_rows:]


def _fit_candidates(train: np.ndarray, lag: int, period: int) -> Iterator[Sarima]:
    """The stationary and invertible fit of every order that can be estimated after differencing at ``lag`` rows."""
    changes = _difference(train, lag)[lag:]
    mean = 0.0 if lag else changes.mean()
    changes = changes - mean
    history = _lag_matrix(changes, range(1, min(3 * period, len(changes) // 4) + 1))
    shocks = changes - history @ np.linalg.lstsq(history, changes)[0]

    for (p, q), (seasonal_p, seasonal_q) in itertools.product(ORDERS, ORDERS):
        ar_lags = [1] * p + [period] * seasonal_p
        ma_lags = [1] * q + [period] * seasonal_q
        if (
            len(changes) - max(sum(ar_lags), sum(ma_lags))
            < len(ar_lags + ma_lags) + _SPARE_ROWS
        ):
            continue
        weights = np.linalg.lstsq(
            np.hstack([_lag_matrix(changes, ar_lags), _lag_matrix(shocks, ma_lags)]),
            changes,
        )[0]
        if np.all(np.abs(weights) < 1):
            ar = dict(zip(ar_lags, weights[: len(ar_lags)].tolist(), strict=True))
            ma = dict(zip(ma_lags, weights[len(ar_lags) :].tolist(), strict=True))
            # The row-to-row and seasonal factors multiply, which adds a term one row past the season.
            ar |= {period + 1: -ar[1] * ar[period]} if p and seasonal_p else {}
            ma |= {period + 1: ma[1] * ma[period]} if q and seasonal_q else {}
            name = f"({p},{lag == 1:d},{q})({seasonal_p},{lag == period:d},{seasonal_q})[{period}]"
            yield Sarima(name, lag, mean, ar, ma)


def _bic(model: Sarima, errors: np.ndarray, period: int) -> float:
    rows = len(errors)
    free = sum(lag <= period for lag in (*model.autoregressive, *model.moving_average))
    if rows - free < _SPARE_ROWS:
        return np.inf
    return rows * np.log(np.square(errors).mean() + 1e-12) + free * np.log(
        rows
    ) * rows / (rows - free - 1)


def _difference(values: np.ndarray, lag: int) -> np.ndarray:
    return values - _lag_matrix(values, [lag])[:, 0] if lag else values


def _lag_matrix(values: np.ndarray, lags: Sequence[int]) -> np.ndarray:
    """One column per lag, with zeros before the start of the series."""
    columns = np.zeros((len(values), len(lags)))
    for at, lag in enumerate(lags):
        columns[lag:, at] = values[:-lag]
    return columns
