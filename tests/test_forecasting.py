"""Tests for gradient-boosted tree forecasts and backtests, evaluated on held-out days."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from tests import made_up
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tillwise import files
from tillwise.operators import forecasting
from tillwise.operators.demand import build_demand_features
from tillwise.operators.tuning import RandomSearch
from tillwise.plans.demand_forecast import run_demand_forecast
from tillwise.queries import demand
from tillwise.queries.demand_sql import (
    DAILY_DEMAND,
    EXPANDING_FOLDS,
    PRODUCT_DEMAND_FEATURES,
)
from tillwise.runtime import create_literal_df


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def load_daily_demand(data_dir):
    return run_sql(f"{DAILY_DEMAND} ORDER BY day", data_dir).to_pandas()


def assert_back_tested(candidates, warmup_rows_col, sales):
    """Assert that each candidate reports the correct row count and baseline RMSE and beats it, and that only the best is flagged."""
    for row in candidates:
        used_sales = sales[row[warmup_rows_col] :]
        test_size = len(used_sales) // 6
        fold_starts = range(len(used_sales) - 5 * test_size, len(used_sales), test_size)
        baseline_rmse = np.mean(
            [
                rmse(used_sales[start : start + test_size] - used_sales[:start].mean())
                for start in fold_starts
            ]
        )
        assert (row.rows_used, row.baseline_rmse) == (
            len(used_sales),
            pytest.approx(baseline_rmse),
        )
        assert row.mae <= row.rmse < row.baseline_rmse
    best = min(candidates, key=lambda row: (row.rmse, row[warmup_rows_col]))
    assert [row for row in candidates if row.is_best] == [best]


def test_lag_selection(spark, shop):
    candidates = sorted(demand.lag_selection(spark, shop).collect())
    assert [row[:2] for row in candidates] == [
        (model, lag) for model in ("boosted", "tree") for lag in (3, 6, 9, 12)
    ]
    for model_candidates in (candidates[:4], candidates[4:]):
        assert_back_tested(
            model_candidates, "lag_rows", load_daily_demand(shop).all_sales.to_numpy()
        )


def test_window_selection(spark, shop):
    candidates = sorted(demand.window_selection(spark, shop).collect())
    assert [row.window_rows for row in candidates] == list(range(1, 16))
    assert_back_tested(
        candidates, "window_rows", load_daily_demand(shop).all_sales.to_numpy()
    )


def make_demand_df(spark, **sales_by_series):
    """Build daily demand series with constant quantity and unique item count, so neither predicts sales."""
    observations = [
        (name, i, float(value))
        for name, values in sales_by_series.items()
        for i, value in enumerate(values)
    ]
    rows = [
        (name, date(2024, 1, 1) + timedelta(days=i), value, 1, 1)
        for name, i, value in observations
    ]
    schema = "series string, day date, all_sales double, all_qty bigint, total_unique_item bigint"
    return create_literal_df(spark, rows, schema)


def test_select_lag_recovers_true_lag_per_series(spark):
    def make_autoregressive_series(lag):
        values = np.random.default_rng(lag).normal(size=300)
        for i in range(lag, len(values)):
            values[i] += 0.8 * values[i - lag]
        return values

    demand_df = make_demand_df(
        spark, north=make_autoregressive_series(3), south=make_autoregressive_series(9)
    )
    best_df = forecasting.select_lag(
        demand_df, forecasting.QUICK_SELECTION_PARAMS, lags=(3, 9)
    ).filter("is_best")
    selected_lags = collect_sorted_rows(
        best_df.select("series", "lag_rows", "rows_used")
    )
    assert selected_lags == [("north", 3, 297)] * 2 + [("south", 9, 291)] * 2


def test_select_window_recovers_true_window_size(spark):
    values = np.random.default_rng(0).normal(size=400)
    for i in range(7, len(values)):
        values[i] += 5 * np.sign(np.sin(values[i - 7 : i - 3].mean()))
    candidates_df = forecasting.select_window(
        make_demand_df(spark, all=values),
        forecasting.QUICK_SELECTION_PARAMS,
        widths=(2, 4, 7),
    )
    assert candidates_df.filter("is_best").first().window_rows == 4


def test_truncated_ensemble_errors_match_separately_fitted_models(spark):
    rows = [
        (date(2024, 1, 1) + timedelta(days=i), (i % 7) ** 2, i % 7) for i in range(60)
    ]
    features_df = create_literal_df(
        spark, rows, "day date, total_qty bigint, dayofweek int"
    )

    def compute_fold_errors(*tree_counts):
        search = RandomSearch(
            {"trees": tree_counts, "learning_rate": (0.2,), "max_depth": (1,)},
            draws=2,
            folds=2,
        )
        return forecasting.tune_forecaster(features_df, search).select(
            "trees", "fold", "mse"
        )

    assert_same_rows(
        compute_fold_errors(2, 5), compute_fold_errors(2).union(compute_fold_errors(5))
    )


def test_backtest_never_trains_on_test_or_future_rows(spark):
    """A tree cannot extrapolate, so without leakage it predicts one level too low on an increasing step function."""
    rows = [
        ("stairs", date(2024, 1, 1) + timedelta(days=i), i, i // 10) for i in range(40)
    ]
    series_df = create_literal_df(
        spark, rows, "series string, day date, time int, level int"
    )
    scores_df = forecasting.backtest(
        series_df, ["time"], "level", {"tree": DecisionTreeRegressor}, folds=3
    )
    assert collect_sorted_rows(scores_df.select("train_rows", "test_rows", "mae")) == [
        (10, 10, 1),
        (20, 10, 1),
        (30, 10, 1),
    ]


def test_tuning_scores_each_trial_on_ten_folds_before_holdout(spark, messy_shop):
    scores_df = demand.forecaster_tuning(spark, messy_shop)
    folds_query = f"SELECT fold, train_rows, test_rows FROM ({EXPANDING_FOLDS}) WHERE series = 'all' AND fold < 10"
    assert_same_rows(
        scores_df.select("fold", "train_rows", "test_rows").distinct(),
        run_sql(folds_query, messy_shop),
    )
    trials = (
        scores_df.toPandas().groupby(["trees", "learning_rate", "max_depth"]).mean()
    )
    assert (scores_df.count(), sorted(trials.draw)) == (30, [0, 1, 2])
    assert trials.sort_values(["mse", "draw"]).is_best.tolist() == [1, 0, 0]


def test_daily_forecast_beats_training_mean(spark, large_shop):
    forecast = (
        demand.demand_forecast_run(spark, large_shop).toPandas().sort_values("day")
    )
    daily_demand = load_daily_demand(large_shop)
    train = daily_demand[: len(daily_demand) * 4 // 5]
    test = daily_demand[len(daily_demand) * 4 // 5 :]
    assert (forecast.day.tolist(), forecast.total_qty.tolist()) == (
        test.day.tolist(),
        test.total_qty.tolist(),
    )
    assert forecast.baseline.to_numpy() == pytest.approx(test.total_qty.mean())
    assert rmse(forecast.total_qty - forecast.prediction) < rmse(
        test.total_qty - train.total_qty.mean()
    )


def test_reported_metrics_match_forecast_errors(spark, messy_shop):
    forecast = demand.demand_forecast_run(spark, messy_shop).toPandas()
    metrics = sorted(demand.demand_forecast_errors(spark, messy_shop).collect())
    assert [row.method for row in metrics] == ["baseline", "prediction"]
    for row in metrics:
        abs_errors = (forecast.total_qty - forecast[row.method]).abs()
        relative_errors = abs_errors / np.maximum(forecast.total_qty.abs(), 2.0**-52)
        assert (row.rmse, row.mae, row.mape) == pytest.approx(
            (rmse(abs_errors), abs_errors.mean(), relative_errors.mean())
        )


def test_tuned_forecaster_learns_weekly_seasonality_without_leakage_and_reloads(
    spark, tmp_path
):
    timestamps = [made_up.NOON + timedelta(days=i) for i in range(100)]
    base_quantities = [30 if ts.weekday() >= 4 else 10 for ts in timestamps]
    rows = [
        made_up.make_invoice_line(
            str(i), quantity=base_quantities[i] + 3 * (i >= 80), time=ts
        )
        for i, ts in enumerate(timestamps)
    ]
    source_dfs = made_up.lines(spark, rows), *[
        made_up.table(spark, name, []) for name in ("segment_labels", "holidays")
    ]
    search = RandomSearch(
        {"trees": (2,), "learning_rate": (0.5,), "max_depth": (0, 1)}, draws=2, folds=2
    )

    run = run_demand_forecast(spark, *source_dfs, str(tmp_path), search)
    assert [row.prediction for row in sorted(run.forecast.collect())] == pytest.approx(
        base_quantities[80:]
    )
    report = files.read_json(spark, f"{run.path}/report.json")
    assert (report["settings"]["max_depth"], report["prediction"]["rmse"]) == (
        1,
        pytest.approx(3),
    )
    reloaded_forecast_df = forecasting.Forecaster.load(spark, run.path).predict(
        build_demand_features(*source_dfs)
    )
    assert collect_sorted_rows(reloaded_forecast_df.select("day", "prediction"))[
        80:
    ] == collect_sorted_rows(run.forecast.select("day", "prediction"))


def test_product_forecast_beats_seasonal_naive_baseline(spark, shop):
    forecast = demand.product_demand_forecast(spark, shop).toArrow()
    days = load_daily_demand(shop).day
    holdout_query = f"""
    SELECT stock_code, day, total_qty, lag_total_qty AS naive
    FROM ({PRODUCT_DEMAND_FEATURES}) WHERE day >= '{days[len(days) * 4 // 5]}'
    """
    assert_same_rows(forecast.drop_columns("prediction"), run_sql(holdout_query, shop))
    assert np.isfinite(forecast["prediction"]).all()
    rows = forecast.to_pandas().dropna()
    assert rmse(rows.total_qty - rows.prediction) < rmse(rows.total_qty - rows.naive)
