"""Demand forecast job: build daily features, train boosted trees and evaluate on a chronological hold-out."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from tillwise import files
from tillwise.operators.demand import build_demand_features
from tillwise.operators.forecasting import (
    FULL_FORECAST_PARAMS,
    TARGET,
    Forecaster,
    find_first_test_day,
    tune_forecaster,
)
from tillwise.operators.metrics import regression_metrics
from tillwise.operators.tuning import BoostingParams, RandomSearch
from tillwise.runtime import materialize, create_literal_df, run_concurrently
from tillwise.sources import lake
from tillwise.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

FORECAST_SCHEMA = f"day date, {TARGET} bigint, baseline double, prediction double"


@dataclass(frozen=True)
class ForecastRun:
    """The hold-out forecasts, the model and baseline error metrics, and the run's output path."""

    forecast: DataFrame
    errors: dict[str, dict[str, float]]
    path: str | None


def run_demand_forecast(
    spark: SparkSession,
    lines_df: DataFrame,
    labels_df: DataFrame,
    holidays_df: DataFrame,
    output_path: str,
    params: BoostingParams | RandomSearch = FULL_FORECAST_PARAMS,
) -> ForecastRun:
    """Train on the first 80% of the days, forecast the rest, and save the model, forecast and report as a new version.

    If ``params`` is a ``RandomSearch``, its best candidate is used. The baseline is the mean of the hold-out set
    itself. Returns an empty forecast if there are fewer than 30 days.
    """
    features_df = materialize(build_demand_features(lines_df, labels_df, holidays_df))
    test_start = find_first_test_day(features_df)
    if test_start is None:
        log.warning("too few days to forecast from")
        return ForecastRun(create_literal_df(spark, [], FORECAST_SCHEMA), {}, None)

    if isinstance(params, RandomSearch):
        params = params.candidates()[
            tune_forecaster(features_df, params).filter("is_best").first().draw
        ]
    feature_cols = features_df.drop("day", TARGET).columns
    forecaster = Forecaster.fit(
        features_df.filter(col("day") < test_start), ["day"], feature_cols, params
    )
    test_df = features_df.filter(col("day") >= test_start)
    baseline = lit(test_df.agg(avg(TARGET)).first()[0]).alias("baseline")
    forecast_df = forecaster.predict(test_df).select(
        "day", TARGET, baseline, "prediction"
    )

    with VersionedFolder(spark, output_path).new_version() as version:
        error_rows, *_ = run_concurrently(
            spark,
            compute_forecast_errors(forecast_df).collect,
            lambda: forecaster.save(spark, version.path),
            lambda: lake.stage_parquet(forecast_df, f"{version.path}/forecast"),
        )
        errors = {
            row.method: {"rmse": row.rmse, "mape": row.mape} for row in error_rows
        }
        files.write_json(
            spark, f"{version.path}/report.json", {"settings": vars(params), **errors}
        )
    log.info("forecast errors: %s", errors)
    return ForecastRun(forecast_df, errors, version.path)


def compute_forecast_errors(forecast_df: DataFrame) -> DataFrame:
    """Compute hold-out error metrics for each ``method``: ``baseline`` and ``prediction``."""
    unpivoted_df = forecast_df.unpivot(
        TARGET, ["baseline", "prediction"], "method", "value"
    )
    return regression_metrics(unpivoted_df, TARGET, "value", ["method"])
