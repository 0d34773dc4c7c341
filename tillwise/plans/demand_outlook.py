"""Demand planning job: publish each product's weekly outlook, partitioned by forecast origin date."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.metrics import regression_metrics
from tillwise.operators.outlook import OUTLOOK_WEEKS, forecast_weekly_outlook
from tillwise.sources import lake

log = logging.getLogger(__name__)

OUTLOOK_SCHEMA = (
    "stock_code string, week_no int, actual bigint, naive double, prediction double"
)


def run_demand_outlook(
    series_df: DataFrame,
    holidays_df: DataFrame,
    output_path: str,
    origin: date,
    horizon_weeks: int = OUTLOOK_WEEKS,
) -> dict[str, float]:
    """Write the ``forecast_weekly_outlook`` result for ``origin``, overwriting only that partition.

    Returns the RMSE of ``prediction`` and ``naive`` over the weeks with known actuals, if any.
    """
    lake.write_dated(
        forecast_weekly_outlook(series_df, holidays_df, origin, horizon_weeks),
        output_path,
        origin,
    )
    backtest_df = read_outlooks(series_df.sparkSession, output_path, origin).dropna(
        subset="actual"
    )
    unpivoted_df = backtest_df.unpivot(
        "actual", ["naive", "prediction"], "method", "value"
    )
    errors = dict(
        regression_metrics(unpivoted_df, "actual", "value", ["method"])
        .select("method", "rmse")
        .collect()
    )
    log.info(
        "published the outlook from %s; back-test RMSE: %s",
        origin,
        errors or "not known yet",
    )
    return errors


def read_outlooks(
    spark: SparkSession, path: str, origin: date | None = None
) -> DataFrame:
    """Read the published outlook for ``origin``, or for all origins if it is None."""
    return lake.read_date_partitions(
        spark, path, OUTLOOK_SCHEMA, origin
    ).withColumnRenamed("exec_date", "origin")
