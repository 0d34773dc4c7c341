"""Monthly cohort retention analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lit,
    make_date,
    map_from_entries,
    map_keys,
    sequence,
    struct,
    try_element_at,
    year,
    zeroifnull,
)

from tillwise.operators.cleaning import filter_purchases, sum_total_spend


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute retention and sales per ``cohort`` and ``months_since``, through the latest month with any purchase.

    Both windows are bounded: a customer has at most one row per month, and the result one row per pair of months.
    """
    month = col("month")
    cohort = col("cohort")
    active_customers = col("active_customers")
    month_index = 12 * year("invoice_ts") + F.month("invoice_ts") - 1
    monthly_metrics = try_element_at("by_month", cohort + col("months_since"))
    return (
        filter_purchases(lines)
        .groupBy("customer_id", month_index.alias("month"))
        .agg(sum_total_spend())
        .withColumn("cohort", F.min(month).over(Window.partitionBy("customer_id")))
        .groupBy(cohort, month)
        .agg(struct(count("*").alias("customers"), sum_total_spend()).alias("figures"))
        .groupBy(cohort)
        .agg(map_from_entries(collect_list(struct(month, "figures"))).alias("by_month"))
        .withColumn(
            "last_month",
            F.max(array_max(map_keys("by_month"))).over(Window.partitionBy()),
        )
        .withColumn(
            "months_since", explode(sequence(lit(0), col("last_month") - cohort))
        )
        .withColumn("active_customers", zeroifnull(monthly_metrics["customers"]))
        .withColumn("customers", element_at("by_month", cohort)["customers"])
        .select(
            make_date((cohort / 12).cast("int"), cohort % 12 + 1, lit(1)).alias(
                "cohort"
            ),
            "months_since",
            "customers",
            active_customers,
            (active_customers / col("customers")).alias("retention"),
            zeroifnull(monthly_metrics["total_spend"]).cast("double").alias("sales"),
        )
    )
