"""Low-cost approximate aggregates for dashboards, using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    nullif,
    substring_index,
    to_date,
    xxhash64,
)

from tillwise.operators.cleaning import filter_complete_lines
from tillwise.schemas import AMOUNT_COLUMNS, ANONYMOUS_CUSTOMER_ID, OVERALL

# These sizes give a quartile rank error within 0.2% at 99% confidence, and an average distinct count error
# of 0.6%.
QUARTILE_SKETCH_SIZE = 1500
LOG2_REGISTERS = 15


def approx_quartile_fences(
    lines: DataFrame,
    columns: Sequence[str] = AMOUNT_COLUMNS,
    sketch_size: int = QUARTILE_SKETCH_SIZE,
) -> DataFrame:
    """Estimate quartiles and outlier fences for complete lines, overall and per stock code.

    A single scan builds KLL sketches per stock code, which are merged for the overall estimates.
    """
    quartiles = kll_sketch_get_quantile_double("sketch", lit([0.25, 0.5, 0.75]))
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    return (
        filter_complete_lines(lines)
        .select("stock_code", *[col(name).cast("double") for name in columns])
        .groupBy("stock_code")
        .agg(
            *[kll_sketch_agg_double(name, sketch_size).alias(name) for name in columns]
        )
        .unpivot("stock_code", list(columns), "column_name", "sketch")
        .withColumn("series", explode(array("stock_code", lit(OVERALL))))
        .groupBy("series", "column_name")
        .agg(kll_merge_agg_double("sketch", sketch_size).alias("sketch"))
        .withColumn("quartiles", quartiles)
        .select(
            "series",
            "column_name",
            kll_sketch_get_n_double("sketch").alias("n"),
            q1.alias("q1"),
            median.alias("median"),
            q3.alias("q3"),
            (q1 - 1.5 * (q3 - q1)).alias("low_fence"),
            (q3 + 1.5 * (q3 - q1)).alias("high_fence"),
        )
    )


def approx_distinct_counts(
    lines: DataFrame, log2_registers: int = LOG2_REGISTERS
) -> DataFrame:
    """Estimate distinct counts of products, invoices and known customers per day, per month and overall.

    A single scan builds daily HyperLogLog sketches, which are merged for the monthly and overall estimates.
    """
    distinct_exprs = {
        "products": xxhash64("stock_code"),
        "invoices": xxhash64("invoice_no"),
        "customers": nullif("customer_id", lit(ANONYMOUS_CUSTOMER_ID)),
    }
    daily_sketches = (
        filter_complete_lines(lines)
        .select(
            to_date("invoice_ts").alias("day"),
            *[expr.alias(name) for name, expr in distinct_exprs.items()],
        )
        .groupBy("day")
        .agg(
            count("*").alias("lines"),
            *[
                hll_sketch_agg(name, log2_registers).alias(name)
                for name in distinct_exprs
            ],
        )
    )
    day = col("day").cast("string")
    return (
        daily_sketches.withColumn(
            "period", explode(array(day, substring_index(day, "-", 2), lit(OVERALL)))
        )
        .groupBy("period")
        .agg(
            F.sum("lines").alias("lines"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_exprs
            ],
        )
    )
