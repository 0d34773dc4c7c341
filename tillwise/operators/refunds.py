"""Match refunds to their original purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwise.functions.times import elapsed_days
from tillwise.operators.cleaning import filter_purchases, tag_adjustments
from tillwise.operators.joins import join_as_of, semi_join, join_dimension
from tillwise.runtime import materialize

_REFUND_COLUMNS = (
    "invoice_no",
    "stock_code",
    "customer_id",
    "invoice_ts",
    "quantity",
    "total_spend",
)


def match_refunds(transactions: DataFrame) -> DataFrame:
    """As-of join each refund line to the latest purchase at or before it with the same customer and stock code.

    Purchases are aggregated per invoice and stock code, and ties go to the greatest invoice number. Unmatched refunds
    get nulls. ``is_excess`` is true when a purchase's total refunded quantity exceeds its purchased quantity.
    """
    join_keys = ["customer_id", "stock_code"]
    purchase = col("latest")
    refunds = materialize(
        tag_adjustments(transactions).filter("is_refund").select(*_REFUND_COLUMNS)
    )
    lines = filter_purchases(transactions).select(
        *join_keys, "invoice_no", "invoice_ts", "quantity"
    )
    purchases = (
        semi_join(lines, refunds.select(*join_keys))
        .groupBy(*join_keys, "invoice_no")
        .agg(
            F.min("invoice_ts").alias("invoice_ts"), F.sum("quantity").alias("quantity")
        )
    )
    matched = join_as_of(refunds, purchases, join_keys, "invoice_ts").withColumn(
        "purchase_no", purchase["invoice_no"]
    )
    matched = materialize(matched)
    refund_totals = matched.groupBy(*join_keys, "purchase_no").agg(
        F.sum("quantity").alias("returned"), count("*").alias("lines")
    )
    return join_dimension(
        matched, refund_totals, *join_keys, "purchase_no", uses="lines"
    ).select(
        *_REFUND_COLUMNS,
        "purchase_no",
        purchase["invoice_ts"].alias("purchase_ts"),
        purchase["quantity"].alias("purchased_qty"),
        elapsed_days(purchase["invoice_ts"], col("invoice_ts")).alias("days_to_refund"),
        (-col("returned") > purchase["quantity"]).alias("is_excess"),
    )
