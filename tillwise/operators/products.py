"""Product dimension: description variants, description history and running totals per stock code."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number, zeroifnull

from tillwise.operators.cleaning import (
    count_descriptions,
    description_sort_key,
    modal_description,
)
from tillwise.operators.joins import join_dimension
from tillwise.runtime import materialize


def get_description_variants(lines: DataFrame) -> DataFrame:
    """Count ``lines`` per stock code and description, flagging the modal description that cleaning keeps."""
    counts = materialize(count_descriptions(_drop_null_stock_codes(lines)))
    modal_descriptions = counts.groupBy("stock_code").agg(
        modal_description().alias("winner")
    )
    return join_dimension(counts, modal_descriptions, "stock_code").select(
        *counts.columns, (col("description") == col("winner")).alias("is_modal")
    )


def build_description_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each stock code's most frequent description to date.

    Cumulative counts never decrease, so the current description is the top-ranked one across all loads so far.
    Both windows therefore hold one row per load date, regardless of how many lines or descriptions a code has.
    """
    variant_window = Window.partitionBy("stock_code", "description").orderBy(
        "load_date"
    )
    product_window = Window.partitionBy("stock_code").orderBy("load_date")
    modal_descriptions = (
        _drop_null_stock_codes(lines)
        .groupBy("stock_code", "description", "load_date")
        .count()
        .withColumn("so_far", F.sum("count").over(variant_window))
        .groupBy("stock_code", "load_date")
        .agg(F.min(description_sort_key(col("so_far"))).alias("best"))
        .withColumn("description", F.min("best").over(product_window)["description"])
    )
    changes = modal_descriptions.withColumn(
        "previous", lag("description").over(product_window)
    ).filter(~col("description").eqNullSafe(col("previous")))
    return changes.select(
        "stock_code",
        row_number().over(product_window).alias("version"),
        "description",
        col("load_date").alias("valid_from"),
        lead("load_date").over(product_window).alias("valid_to"),
    )


def compute_variant_totals(lines: DataFrame) -> DataFrame:
    """Compute the line count, first and last timestamps and total spend per stock code and description."""
    initial_totals = {
        "lines": lit(1),
        "first_ts": col("invoice_ts"),
        "last_ts": col("invoice_ts"),
    }
    return (
        _drop_null_stock_codes(lines)
        .withColumns(initial_totals)
        .groupBy("stock_code", "description")
        .agg(*totals_merge_aggs())
    )


def build_product_dimension(variant_totals: DataFrame) -> DataFrame:
    """Return one row per stock code with its canonical description and totals across all variants."""
    return variant_totals.groupBy("stock_code").agg(
        modal_description(), *totals_merge_aggs()
    )


def totals_merge_aggs() -> list[Column]:
    """Return aggregate expressions that merge partial totals, such as stored totals and an incremental load."""
    return [
        F.sum("lines").alias("lines"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        zeroifnull(F.sum("total_spend")).alias("total_spend"),
    ]


def _drop_null_stock_codes(lines: DataFrame) -> DataFrame:
    return lines.filter(col("stock_code").isNotNull())
