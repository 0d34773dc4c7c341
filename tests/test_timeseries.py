"""Tests for time series operators and seasonal ARIMA on synthetic series."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_rows
from tillwise.operators import arima, timeseries
from tillwise.operators.demand import compute_daily_demand
from tillwise.queries import demand, inputs
from tillwise.runtime import create_literal_df

SEASONAL_SERIES = 10 + np.cos(2 * np.pi * np.arange(60) / 6)


def make_series_df(spark, **values):
    """Build a DataFrame of named series that end on the same date, with observations two days apart."""
    rows = [
        (name, date(2024, 12, 31) - timedelta(days=2 * offset), float(value))
        for name, series_values in values.items()
        for offset, value in enumerate(series_values[::-1])
    ]
    return create_literal_df(spark, rows, "series string, day date, x double")


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_demand_per_country_sums_to_total_demand(spark, messy_shop):
    lines_df = inputs.lines(spark, messy_shop)
    country_demand_df = compute_daily_demand(lines_df, by="country")
    assert_same_rows(
        country_demand_df.select("series").distinct(),
        lines_df.selectExpr("country AS series").distinct(),
    )
    totals_df = country_demand_df.groupBy("day").agg(F.sum("all_qty").alias("all_qty"))
    assert_same_rows(totals_df, compute_daily_demand(lines_df).select("day", "all_qty"))


def test_spectrum_and_autocorrelation_detect_seasonality(spark):
    series_df = make_series_df(spark, wave=SEASONAL_SERIES)
    cycles_df = timeseries.find_dominant_cycles(
        timeseries.compute_spectrum(series_df, "x"), 3
    )
    assert collect_sorted_rows(
        cycles_df.select("rank_no", "k", "period_rows", "amplitude")
    ) == [
        (1, 0, None, pytest.approx(600)),
        (2, 10, 6, pytest.approx(30)),
        (3, 1, 60, 0),
    ]
    assert timeseries.compute_autocorrelation(series_df, ["x"]).filter(
        "lag_rows = 6"
    ).first()[-1] == pytest.approx(0.9)


def test_decomposition_separates_trend_from_seasonality(spark):
    components = timeseries.decompose(
        make_series_df(
            spark, a=SEASONAL_SERIES + np.arange(60), short=SEASONAL_SERIES[:11]
        ),
        "x",
    )
    components = components.toPandas().sort_values("day")
    np.testing.assert_allclose(components.seasonal, SEASONAL_SERIES - 10, atol=1e-9)
    assert components.residual.fillna(-1).tolist() == [-1] * 3 + [0] * 54 + [-1] * 3


def test_exponential_moving_average_matches_pandas_on_long_series(spark):
    values = np.random.default_rng(0).lognormal(8, 2, 4000)
    smoothed_pdf = (
        timeseries.with_moving_averages(make_series_df(spark, long=values), "x")
        .toPandas()
        .sort_values("day")
    )
    np.testing.assert_allclose(
        smoothed_pdf.ema, pd.Series(values).ewm(alpha=0.3).mean(), rtol=1e-11
    )


def test_expanding_folds_assign_remainder_to_first_training_window(spark):
    folds_df = timeseries.with_test_fold(
        timeseries.with_row_numbers(make_series_df(spark, a=SEASONAL_SERIES[:13])),
        "rows",
        5,
    )
    assert [
        fold for _, fold in collect_sorted_rows(folds_df.select("row_no", "fold"))
    ] == [None] * 3 + sorted([*range(5)] * 2)


@pytest.fixture(scope="module")
def seasonal_process():
    """Return a seasonal AR(1) series with period 6, coefficient 0.8 and unit-variance noise."""
    values = np.random.default_rng(0).normal(size=600)
    for i in range(6, 600):
        values[i] += 0.8 * values[i - 6]
    return 50 + values


def test_arima_recovers_synthetic_seasonal_process(spark, seasonal_process):
    forecast_pdf = arima.forecast_series(
        make_series_df(spark, a=seasonal_process), "x"
    ).toPandas()
    assert (len(forecast_pdf), *forecast_pdf.model.unique()) == (
        120,
        "(0,0,0)(1,0,0)[6]",
    )
    assert rmse(forecast_pdf.x - forecast_pdf.prediction) < 1.1
    assert forecast_pdf.x.between(forecast_pdf.lower, forecast_pdf.upper).mean() >= 0.9
    assert (forecast_pdf.upper - forecast_pdf.lower).to_numpy() == pytest.approx(
        2 * 1.96, rel=0.05
    )


def test_arima_avoids_lookahead_leakage_and_handles_short_series(
    spark, seasonal_process
):
    modified_values = np.where(np.arange(600) < 550, seasonal_process, 0)
    series_df = make_series_df(
        spark,
        a=seasonal_process,
        b=modified_values,
        constant=np.full(200, 3),
        new=np.array([4, 5]),
    )
    forecasts = (
        arima.forecast_series(series_df, "x")
        .toPandas()
        .sort_values("day")
        .groupby("series")
        .prediction.agg(list)
    )
    assert forecasts["a"][:71] == forecasts["b"][:71]
    assert (set(forecasts["constant"]), forecasts["new"]) == ({3}, [0, 4])


def test_short_series_are_fitted_with_feasible_orders_or_marked_unfitted(
    spark, seasonal_process
):
    holdout = np.zeros(120)
    short_series = {
        f"{train_size:02}": np.append(
            np.resize([1, 2, 3, 9, 5, 4], train_size), holdout
        )
        for train_size in (0, 1, 2, 5, 18)
    }
    forecast_df = arima.forecast_series(
        make_series_df(spark, long=seasonal_process, **short_series), "x"
    )
    fits = {
        row.series: row
        for row in forecast_df.select("series", "model", "orders_fitted")
        .distinct()
        .collect()
    }
    assert [fits[name][1:] for name in ("00", "01", "02")] == [
        (None, 0),
        (None, 0),
        ("(0,0,0)(0,0,0)[6]", 1),
    ]
    assert 1 < fits["05"].orders_fitted < fits["18"].orders_fitted
    assert fits["18"].model == "(0,0,0)(0,1,0)[6]"


def test_arima_beats_seasonal_naive_baseline_on_holdout(spark, shop):
    forecast_pdf = demand.seasonal_arima_forecast(spark, shop).toPandas()
    assert np.isfinite(forecast_pdf.prediction).all()
    for _, group in forecast_pdf.dropna(subset="naive").groupby(
        forecast_pdf.series == "all"
    ):
        assert rmse(group.total_qty - group.prediction) < rmse(
            group.total_qty - group.naive
        )
