"""Exploratory reports on the invoice lines: data quality, distributions, rankings and dashboard tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, split, struct

from tillwise.operators import cleaning, describe, outliers, sales, sketches
from tillwise.operators.profile import FEATURES
from tillwise.queries import inputs
from tillwise.runtime import make_scratch_path, run_concurrently, make_unique_name
from tillwise.schemas import AMOUNT_COLUMNS, TRANSACTION_COLUMNS
from tillwise.sources import warehouse
from tillwise.sources.tables import read_table


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column at the ``raw`` and ``clean`` stages in a single scan."""
    raw_df = read_table(spark, data_dir, "invoice_lines")
    stage_cols = {"raw": raw_df.columns, "clean": TRANSACTION_COLUMNS}
    # Standardizing already filled descriptions cannot introduce nulls, so conformed and clean lines have equal counts.
    stages_df = cleaning.conform_lines(
        raw_df.withColumn("raw", struct("*"))
    ).withColumn("clean", struct(*stage_cols["clean"]))
    counts_df = describe.profile_nulls(
        stages_df,
        [f"{stage}.{col}" for stage, cols in stage_cols.items() for col in cols],
    )
    name_parts = split("column_name", r"\.")
    return counts_df.select(
        name_parts[0].alias("stage"),
        name_parts[1].alias("column_name"),
        "nulls",
        "non_nulls",
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of line amounts and customer features."""
    lines_df = inputs.lines(spark, data_dir)
    amount_stats_df, feature_stats_df = run_concurrently(
        spark,
        lambda: describe.compute_numeric_summary(
            outliers.build_amount_histogram(lines_df), AMOUNT_COLUMNS, "lines"
        ),
        lambda: describe.compute_numeric_summary(
            inputs.load_profile(spark, data_dir), FEATURES
        ),
    )
    return amount_stats_df.unionByName(feature_stats_df)


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the line amounts, before and after outlier removal."""
    histogram_df = outliers.build_amount_histogram(inputs.lines(spark, data_dir))

    def compute_stage_stats(stage: str, df: DataFrame) -> DataFrame:
        return describe.compute_boxplot_stats(df, AMOUNT_COLUMNS, "lines").select(
            lit(stage).alias("stage"), "*"
        )

    clean_stats_df, model_ready_stats_df = run_concurrently(
        spark,
        lambda: compute_stage_stats("clean", histogram_df),
        lambda: compute_stage_stats(
            "model_ready", histogram_df.filter(outliers.is_model_ready(histogram_df))
        ),
    )
    return clean_stats_df.unionByName(model_ready_stats_df)


def sales_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net sales by invoice timestamp, the finest time grain."""
    return sales.aggregate_sales_by_time(inputs.lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by net sales."""
    return sales.top_products(inputs.lines(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries by line count and by net sales."""
    return sales.get_top_countries(inputs.lines(spark, data_dir))


def hourly_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line counts and net sales by country and hour of day."""
    return sales.aggregate_hourly_sales(inputs.lines(spark, data_dir))


def rare_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 least frequent raw descriptions, which reveal inventory notes and typos."""
    return sales.find_rare_descriptions(inputs.lines(spark, data_dir))


def short_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per stock code shorter than five characters; most of these codes are fees."""
    return sales.find_short_stock_codes(inputs.lines(spark, data_dir))


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-on-month sales growth overall, per country and per product."""
    return sales.compute_monthly_growth(
        inputs.lines(spark, data_dir), {"country": "country", "product": "stock_code"}
    )


def sales_dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard rollup by month, country and product to a table, and read it back."""
    table_name = make_unique_name("sales_dashboard")
    rollup_df = sales.build_dashboard_rollup(inputs.lines(spark, data_dir))
    warehouse.replace_table(
        rollup_df, table_name, make_scratch_path(spark, "dashboard")
    )
    return spark.table(table_name)


def approx_quartile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and outlier fences of the line amounts, overall and per product."""
    return sketches.approx_quartile_fences(inputs.lines(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product, invoice and customer counts per day, per month and overall."""
    return sketches.approx_distinct_counts(inputs.lines(spark, data_dir))
