"""Country forecast job: build daily signals, select features, tune hyperparameters and forecast per country."""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.operators import forecasting, timeseries
from tillwise.operators.demand import build_daily_signals, count_segment_invoices
from tillwise.operators.forecasting import TARGET
from tillwise.operators.markets import MarketForecaster, build_market_features
from tillwise.operators.metrics import regression_metrics
from tillwise.operators.outliers import filter_model_ready_lines
from tillwise.operators.tuning import BoostingParams, RandomSearch
from tillwise.runtime import map_concurrently, materialize
from tillwise.sources import lake
from tillwise.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

SCALED_SIGNALS = ("all_qty", "total_unique_item", "all_sales")


@dataclass(frozen=True)
class CountryForecastRun:
    """The hold-out forecasts for all countries and the run's output path."""

    forecast: DataFrame
    path: str


def run_country_forecast(
    lines_df: DataFrame,
    labels_df: DataFrame,
    holidays_df: DataFrame,
    output_path: str,
    selection_params: BoostingParams = forecasting.FULL_SELECTION_PARAMS,
    search: RandomSearch = forecasting.FULL_SEARCH,
) -> CountryForecastRun:
    """Train on the first 80% of the shop's trading days and forecast the rest for each country with training data.

    Writes a new version under ``output_path`` with the ``models`` and the per-country tables ``segment_activity``,
    ``scaled_signals``, ``validation``, ``forecast`` and ``errors``. The baseline is the country's training mean.
    """
    spark = lines_df.sparkSession
    signals_df = materialize(
        build_daily_signals(lines_df, labels_df, holidays_df, by="country")
    )
    days = sorted(row.day for row in signals_df.select("day").distinct().collect())
    test_start = (
        days[math.floor(timeseries.TRAIN_FRACTION * len(days))] if days else date.max
    )
    features_df = materialize(build_market_features(signals_df, test_start))
    forecaster, validation_df = MarketForecaster.fit(
        features_df.filter(col("day") < test_start), selection_params, search
    )
    forecast_df = materialize(
        forecaster.predict(features_df.filter(col("day") >= test_start)).select(
            "country",
            "day",
            TARGET,
            col("level").alias("baseline"),
            *("lag_rows", "window_rows", "lag_sales", "lag_sma_sales", "prediction"),
        )
    )

    unpivoted_df = forecast_df.unpivot(
        ["country", TARGET], ["baseline", "prediction"], "method", "value"
    )
    output_tables = {
        "segment_activity": count_segment_invoices(
            filter_model_ready_lines(lines_df), labels_df, by="country"
        ),
        "scaled_signals": timeseries.min_max_scale(
            signals_df.select("series", "day", *SCALED_SIGNALS), SCALED_SIGNALS
        ),
        "validation": validation_df,
        "forecast": forecast_df,
        "errors": regression_metrics(
            unpivoted_df, TARGET, "value", ["country", "method"]
        ),
    }
    with VersionedFolder(spark, output_path).new_version() as version:

        def write_table(name: str) -> None:
            output_df = (
                output_tables[name]
                .withColumnRenamed("series", "country")
                .dropna(subset="country")
            )
            lake.stage_parquet(output_df, f"{version.path}/{name}")

        map_concurrently(spark, write_table, output_tables)
        forecaster.save(spark, f"{version.path}/models")
    log.info("each country's forecast and its errors are in %s", version.path)
    return CountryForecastRun(forecast_df, version.path)
