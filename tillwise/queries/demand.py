"""Reports on daily demand, seasonality and forecasts. The ``all`` series is the shop-wide total."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import arima, demand, describe, forecasting, timeseries
from tillwise.operators.outliers import filter_model_ready_lines
from tillwise.operators.outlook import OUTLOOK_WEEKS
from tillwise.operators.scaling import Scaler
from tillwise.plans.country_forecast import run_country_forecast
from tillwise.plans.demand_forecast import compute_forecast_errors, run_demand_forecast
from tillwise.plans.demand_outlook import read_outlooks, run_demand_outlook
from tillwise.queries import inputs
from tillwise.runtime import map_concurrently, materialize, make_scratch_path
from tillwise.sources.tables import read_table


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shop-wide daily demand, with totals adjusted for refunds, discounts and free items."""
    return demand.compute_daily_demand(inputs.lines(spark, data_dir)).drop("series")


def product_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily demand per product for item-level inventory planning."""
    return demand.compute_product_daily_demand(
        inputs.lines(spark, data_dir)
    ).withColumnRenamed("series", "stock_code")


def daily_segment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily invoices per customer segment to show when each segment buys."""
    return demand.segment_activity(
        filter_model_ready_lines(inputs.lines(spark, data_dir)),
        inputs.labels(spark, data_dir),
    )


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily forecasting table: target, calendar, holidays, segment activity, lags and a moving average."""
    return demand.build_demand_features(*_load_forecast_inputs(spark, data_dir))


def product_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-product forecasting features, excluding same-day measures to avoid target leakage."""
    series = demand.compute_product_daily_demand(inputs.lines(spark, data_dir))
    return demand.build_product_features(
        series, read_table(spark, data_dir, "holidays")
    )


def minmax_scaled_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale daily quantity, distinct item count and sales to [0, 1] so their patterns are comparable."""
    measures = ["all_qty", "total_unique_item", "all_sales"]
    daily_totals = materialize(daily_demand(spark, data_dir).select("day", *measures))
    return Scaler.min_max(daily_totals, measures).transform(daily_totals)


def demand_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of sales and quantity at lags of up to 30 rows, overall and per product."""
    return timeseries.compute_autocorrelation(
        _load_demand_series(spark, data_dir), ["all_sales", "total_qty"]
    )


def daily_signal_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between daily measures, segment activity and calendar features."""
    return describe.compute_correlation_matrix(
        demand.build_daily_signals(*_load_forecast_inputs(spark, data_dir)),
        demand.SIGNALS,
    )


def daily_signal_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of daily measures, segment activity and calendar features to guide lag selection."""
    signals = demand.build_daily_signals(*_load_forecast_inputs(spark, data_dir))
    return timeseries.compute_autocorrelation(signals, demand.SIGNALS).drop("series")


def sales_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Fourier spectrum of shop-wide daily sales."""
    spectrum = timeseries.compute_spectrum(
        demand.compute_daily_demand(inputs.lines(spark, data_dir)), "total_sales"
    )
    return spectrum.select("k", "frequency", "amplitude")


def dominant_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten strongest sales cycles, overall and per product."""
    cycles = timeseries.find_dominant_cycles(
        timeseries.compute_spectrum(_load_demand_series(spark, data_dir), "total_sales")
    )
    return cycles.select("series", "rank_no", "k", "period_rows", "amplitude")


def weighted_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple, linearly weighted and exponential moving averages of daily sales, overall and per product."""
    return timeseries.with_moving_averages(
        _load_demand_series(spark, data_dir).select("series", "day", "all_sales"),
        "all_sales",
    )


def demand_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily quantity into trend, seasonality (six trading days) and residual, overall and per product."""
    return timeseries.decompose(_load_demand_series(spark, data_dir), "total_qty")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ten expanding-window validation folds and the final holdout set, overall and per product."""
    return timeseries.build_expanding_folds(_load_demand_series(spark, data_dir))


def baseline_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors of constant mean forecasts as a baseline for model evaluation."""
    return timeseries.compute_baseline_errors(
        _load_demand_series(spark, data_dir), "total_qty"
    ).select("series", "baseline", "test_rows", "forecast", "rmse", "mae", "mape", "r2")


def lag_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest errors of a decision tree and a small boosted ensemble for each candidate sales lag."""
    daily_totals = demand.compute_daily_demand(inputs.lines(spark, data_dir))
    return forecasting.select_lag(
        daily_totals, forecasting.QUICK_SELECTION_PARAMS
    ).drop("series")


def window_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest errors of a small boosted ensemble for each window size of the lagged sales moving average."""
    daily_totals = demand.compute_daily_demand(inputs.lines(spark, data_dir))
    return forecasting.select_window(
        daily_totals, forecasting.QUICK_SELECTION_PARAMS
    ).drop("series")


def forecaster_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a quick random search over the demand forecaster's hyperparameters without look-ahead bias."""
    return forecasting.tune_forecaster(
        demand_features(spark, data_dir), forecasting.QUICK_SEARCH
    )


def demand_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job with a small model and return the holdout days with their forecasts."""
    output_path = make_scratch_path(spark, "forecaster")
    return run_demand_forecast(
        spark,
        *_load_forecast_inputs(spark, data_dir),
        output_path,
        forecasting.QUICK_FORECAST_PARAMS,
    ).forecast


def demand_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily forecast errors with the mean baseline to check whether the model outperforms it."""
    return compute_forecast_errors(demand_forecast_run(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's quantity over the holdout period with a small boosted tree ensemble."""
    return forecasting.forecast_products(
        product_demand_features(spark, data_dir),
        forecasting.QUICK_PRODUCT_FORECAST_PARAMS,
    )


def seasonal_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout period with seasonal ARIMA, overall and per product, for comparison with the tree models."""
    return arima.forecast_series(_load_demand_series(spark, data_dir))


def demand_outlook_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each product's outlook for the next four weeks and a backtest over the last four."""
    product_demand = demand.compute_product_daily_demand(inputs.lines(spark, data_dir))
    series = materialize(product_demand.select("series", "day", "total_qty"))
    holidays = read_table(spark, data_dir, "holidays")
    output_path = make_scratch_path(spark, "outlook")
    if last_day := series.agg(F.max("day")).first()[0]:
        forecast_origins = [last_day - timedelta(weeks=OUTLOOK_WEEKS), last_day]
        map_concurrently(
            spark,
            lambda origin: run_demand_outlook(series, holidays, output_path, origin),
            forecast_origins,
        )
    return read_outlooks(spark, output_path)


def country_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job per country with small models and return the holdout forecasts and selected parameters."""
    tuning_configs = forecasting.QUICK_SELECTION_PARAMS, forecasting.QUICK_SEARCH
    return run_country_forecast(
        *_load_forecast_inputs(spark, data_dir),
        make_scratch_path(spark, "markets"),
        *tuning_configs,
    ).forecast


def _load_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.build_demand_series(inputs.lines(spark, data_dir))


def _load_forecast_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        inputs.lines(spark, data_dir),
        inputs.labels(spark, data_dir),
        read_table(spark, data_dir, "holidays"),
    )
