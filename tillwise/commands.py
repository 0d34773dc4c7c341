"""Entry points for scheduled jobs. Each reads its input paths with their schemas and writes its results."""

import inspect
import logging
from datetime import date
from fractions import Fraction
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import (
    associations,
    cleaning,
    demand,
    forecasting,
    interpreter,
    itemsets,
    outlook,
)
from tillwise.plans import backfill, loading
from tillwise.plans.catalogue import run_catalogue_extract
from tillwise.plans.country_forecast import run_country_forecast
from tillwise.plans.demand_forecast import run_demand_forecast
from tillwise.plans.demand_outlook import run_demand_outlook
from tillwise.plans.incremental import Catalogue, ProductDimension
from tillwise.plans.market_basket import run_market_basket
from tillwise.plans.segment_study import STUDY_SEGMENTS, run_segment_study
from tillwise.plans.segmentation import run_segmentation
from tillwise.plans.star_schema import run_star_schema
from tillwise.queries.index import REPORTS
from tillwise.runtime import materialize_as_table
from tillwise.sources import lake, landing, tables, warehouse
from tillwise.sources.database import Database
from tillwise.streaming.customer_rfm import CustomerRfmJob
from tillwise.streaming.daily_sales import DailySalesJob
from tillwise.streaming.ingest import LandingIngestJob
from tillwise.streaming.segment_lookup import SegmentLookupJob

log = logging.getLogger(__name__)


def extract(
    spark: SparkSession, table: str, landing_folder: str, split_by: str | None = None
) -> None:
    """Extract an invoice table from the database at spark.tillwise.jdbcUrl to CSV files.

    The table is read in partitions of similar size, split on its first time column unless --split-by is given.
    """
    loading.extract_source_table(
        spark, Database.configured(spark), table, landing_folder, split_by
    )


def clean(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    exec_date: date | None = None,
    from_extract: bool = False,
) -> None:
    """Stage clean transactions from Parquet invoice lines or from an extract, optionally as a dated snapshot."""
    if from_extract:
        raw_df = landing.read_extract(spark, input_path)
    else:
        raw_df = tables.read_with_schema(spark, input_path, "invoice_lines")
    target_path = (
        lake.get_date_partition_path(output_path, exec_date)
        if exec_date
        else output_path
    )
    lake.stage_parquet(cleaning.clean_transactions(raw_df), target_path)


def load(
    spark: SparkSession, landing_folder: str, staging_folder: str, table: str
) -> None:
    """Validate and clean landed invoice CSV files, stage them and replace the warehouse table."""
    loading.run_invoice_etl(spark, landing_folder, staging_folder, table)


def load_batch(
    spark: SparkSession, input_path: str, table: str, batch: str, replace: bool = False
) -> None:
    """Append a staged Parquet batch to a warehouse table exactly once, or overwrite the table with it."""
    if replace:
        row_count = warehouse.replace_table(
            spark.read.parquet(input_path), table, batch=batch
        )
    else:
        row_count = warehouse.append_batch(spark, input_path, table, batch)
    log.info("%s now holds %d rows", table, row_count)


def export(
    spark: SparkSession, input_path: str, table: str, mode: Literal["replace", "append"]
) -> None:
    """Bulk-load staged transactions into a table in the database at spark.tillwise.jdbcUrl."""
    Database.configured(spark).load(
        lake.read_transactions(spark, input_path), table, mode, loading.RELATIONAL_TYPES
    )


def star_schema(
    spark: SparkSession,
    input_path: str,
    labels_path: str,
    holidays_path: str,
    output_path: str,
) -> None:
    """Publish invoice lines as sales facts with date, customer, country and product dimensions, and validate them."""
    lines_df = cleaning.conform_lines(
        tables.read_with_schema(spark, input_path, "invoice_lines")
    )
    run_star_schema(
        lines_df,
        *_read_labels_and_holidays(spark, labels_path, holidays_path),
        output_path,
    )


def segment(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    exec_date: date,
    force_train: bool = False,
    quick: bool = False,
) -> None:
    """Run the daily customer segmentation on staged transactions.

    Retraining the interpreter searches hundreds of trees and takes hours; --quick trains only a few for test runs.
    """
    search_config = interpreter.QUICK_SEARCH if quick else interpreter.FULL_SEARCH
    run_segmentation(
        spark, input_path, output_path, exec_date, force_train, search_config
    )


def study(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    segments: int = STUDY_SEGMENTS,
    quick: bool = False,
) -> None:
    """Build and explain a fixed number of segments from staged transactions, excluding outliers."""
    search_config = interpreter.QUICK_SEARCH if quick else interpreter.FULL_SEARCH
    run_segment_study(
        spark,
        lake.read_transactions(spark, input_path),
        output_path,
        segments,
        search_config,
    )


def backfill_rfm(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    exec_date: date | None = None,
) -> None:
    """Backfill point-in-time customer RFM snapshots from invoice lines for one date (default: every month end)."""
    lines_df = cleaning.conform_lines(
        tables.read_with_schema(spark, input_path, "invoice_lines")
    )
    backfill.backfill_rfm(
        lines_df,
        output_path,
        [exec_date] if exec_date else backfill.get_monthly_run_dates(lines_df),
    )


def basket_rules(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_support: Fraction = itemsets.MIN_SUPPORT,
    min_lift: Fraction = associations.MIN_LIFT,
) -> None:
    """Mine association rules from staged transactions and write them as Parquet."""
    lake.stage_parquet(
        run_market_basket(
            lake.read_transactions(spark, input_path), min_support, min_lift
        ),
        output_path,
    )


def forecast(
    spark: SparkSession,
    input_path: str,
    labels_path: str,
    holidays_path: str,
    output_path: str,
    tune: bool = False,
    quick: bool = False,
) -> None:
    """Forecast daily demand from staged transactions, using fixed or tuned hyperparameters.

    The model has a thousand trees and tuning takes hours; --quick trains only a few trees for test runs.
    """
    input_dfs = lake.read_transactions(spark, input_path), *_read_labels_and_holidays(
        spark, labels_path, holidays_path
    )
    if tune:
        model_config = forecasting.QUICK_SEARCH if quick else forecasting.FULL_SEARCH
    else:
        model_config = (
            forecasting.QUICK_FORECAST_PARAMS
            if quick
            else forecasting.FULL_FORECAST_PARAMS
        )
    run_demand_forecast(spark, *input_dfs, output_path, model_config)


def forecast_countries(
    spark: SparkSession,
    input_path: str,
    labels_path: str,
    holidays_path: str,
    output_path: str,
    quick: bool = False,
) -> None:
    """Forecast daily demand per country from staged transactions, tuning lag, window and hyperparameters for each.

    Tuning takes hours; --quick trains a few trees on a small search space for test runs.
    """
    input_dfs = lake.read_transactions(spark, input_path), *_read_labels_and_holidays(
        spark, labels_path, holidays_path
    )
    tuning_overrides = (
        (forecasting.QUICK_SELECTION_PARAMS, forecasting.QUICK_SEARCH) if quick else ()
    )
    run_country_forecast(*input_dfs, output_path, *tuning_overrides)


def demand_outlook(
    spark: SparkSession,
    input_path: str,
    holidays_path: str,
    output_path: str,
    origin: date,
    weeks: int = outlook.OUTLOOK_WEEKS,
) -> None:
    """Publish weekly quantity forecasts per product after the origin date; use a past date to backtest."""
    daily_demand_df = materialize_as_table(
        demand.compute_product_daily_demand(lake.read_transactions(spark, input_path))
    )
    run_demand_outlook(
        daily_demand_df,
        tables.read_with_schema(spark, holidays_path, "holidays"),
        output_path,
        origin,
        weeks,
    )


def catalogue(
    spark: SparkSession, pages_path: str, shops_path: str, output_path: str
) -> None:
    """Parse fetched product pages and shop responses into nested JSON records."""
    run_catalogue_extract(spark, pages_path, shops_path, output_path)


def merge_products(
    spark: SparkSession, input_path: str, output_path: str, batch: str
) -> None:
    """Merge one batch of invoice lines into the stored product dimension."""
    ProductDimension(spark, output_path).merge(
        tables.read_with_schema(spark, input_path, "invoice_lines"), batch
    )


def merge_catalogue(
    spark: SparkSession, input_path: str, output_path: str, batch: str
) -> None:
    """Merge one batch of fetched product pages into the stored catalogue."""
    Catalogue(spark, output_path).merge(
        tables.read_with_schema(spark, input_path, "product_pages"), batch
    )


def stream_ingest(
    spark: SparkSession, landing_folder: str, output_path: str, every: str | None = None
) -> None:
    """Ingest CSV files that have landed since the last run, once or on a trigger interval."""
    LandingIngestJob(spark, output_path).run(
        landing.stream_landed_lines(spark, landing_folder), every
    )


def stream_sales(
    spark: SparkSession, input_path: str, output_path: str, every: str | None = None
) -> None:
    """Update daily sales per country from new invoice lines, once or on a trigger interval."""
    DailySalesJob(spark, output_path).run(
        tables.stream_with_schema(spark, input_path, "invoice_lines"), every
    )


def stream_customers(
    spark: SparkSession, input_path: str, output_path: str, every: str | None = None
) -> None:
    """Update customer RFM metrics from new invoice lines, once or on a trigger interval."""
    CustomerRfmJob(spark, output_path).run(
        tables.stream_with_schema(spark, input_path, "invoice_lines"), every
    )


def stream_answers(
    spark: SparkSession,
    input_path: str,
    labels_path: str,
    output_path: str,
    every: str | None = None,
) -> None:
    """Process new customer segment lookup requests, once or on a trigger interval."""
    job = SegmentLookupJob(
        spark,
        output_path,
        tables.read_with_schema(spark, labels_path, "segment_labels"),
    )
    job.run(tables.stream_with_schema(spark, input_path, "segment_requests"), every)


def report(
    spark: SparkSession,
    name: Literal[*REPORTS],
    data_dir: str,
    output_path: str | None = None,
) -> None:
    """Run a built-in report on a directory of tables; write it as Parquet or show its first rows."""
    log.info("%s: %s", name, inspect.getdoc(REPORTS[name]))
    report_df = REPORTS[name](spark, data_dir)
    if output_path:
        lake.stage_parquet(report_df, output_path)
    else:
        report_df.show()


def _read_labels_and_holidays(
    spark: SparkSession, labels_path: str, holidays_path: str
) -> tuple[DataFrame, DataFrame]:
    return tables.read_with_schema(
        spark, labels_path, "segment_labels"
    ), tables.read_with_schema(spark, holidays_path, "holidays")
