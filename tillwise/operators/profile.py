"""Customer profiles: recency, frequency, monetary value (RFM) and derived features.

To limit skew, no step processes all of a customer's lines or invoices in one task. Invoices on the same calendar
day are always 0 whole days apart, so all gaps can be derived from customer-day aggregates, and the only
per-customer window holds at most one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lag,
    lit,
    max_by,
    month,
    row_number,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tillwise.functions.numbers import rounded_mean_of_quotients, rounded_quotient
from tillwise.functions.times import days_before, get_max_timestamp, elapsed_days
from tillwise.operators.cleaning import (
    REFUND_PREFIX,
    filter_customer_lines,
    sum_total_spend,
)
from tillwise.runtime import materialize

FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "is_first_time_buyer",
    "mean_time_interval",
    "mean_ticket_size",
    "mean_quantity",
    "mean_unique_item",
    "freq_per_month",
    "mean_spent_per_month",
)
FEATURE_DIGITS = 2

# Sentinel for unknown day counts in the segment study.
UNKNOWN_DAYS = 999


def aggregate_customer_invoices(
    lines: DataFrame, *aggs: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per invoice and customer, with the earliest timestamp and any additional ``aggs``."""
    return lines.groupBy(*keys, "invoice_no", "customer_id").agg(
        F.min("invoice_ts").alias("invoice_ts"), *aggs
    )


def build_invoice_headers(
    customer_invoices: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate invoices, keeping the owner's row: the customer on the earliest line, ties broken by lowest ID."""
    sort_columns = ["invoice_ts", "customer_id"]
    other_columns = [
        name
        for name in customer_invoices.columns
        if name not in (*keys, "invoice_no", *sort_columns)
    ]
    owners = customer_invoices.groupBy(*keys, "invoice_no").agg(
        F.min(struct(*sort_columns, *other_columns)).alias("owner")
    )
    return owners.select(*keys, "invoice_no", "owner.*")


def compute_purchase_intervals(lines: DataFrame) -> DataFrame:
    """Return each invoice with its owner, per-customer sequence number and whole days since the previous invoice."""
    headers = materialize(
        build_invoice_headers(aggregate_customer_invoices(filter_customer_lines(lines)))
    )
    customer_days = _aggregate_customer_days(headers).select(
        "customer_id",
        "day",
        "opening_gap",
        (F.sum("invoices").over(_customer_day_window()) - col("invoices")).alias(
            "earlier_invoices"
        ),
    )
    intraday_window = Window.partitionBy("customer_id", "day").orderBy(
        "invoice_ts", "invoice_no"
    )
    return (
        headers.withColumn("day", to_date("invoice_ts"))
        .withColumn("nth", row_number().over(intraday_window))
        .join(customer_days, ["customer_id", "day"])
        .select(
            "invoice_no",
            "customer_id",
            "invoice_ts",
            (col("earlier_invoices") + col("nth")).cast("int").alias("invoice_seq"),
            when(col("nth") == 1, col("opening_gap")).otherwise(0).alias("gap_days"),
        )
    )


def compute_interval_stats(headers: DataFrame, *sum_aggs: Column) -> DataFrame:
    """Compute each customer's invoice count, last timestamp, last gap, gap and gap-change sums, and ``sum_aggs``."""
    has_multiple_invoices = col("invoices") > 1
    opening_gap = col("opening_gap")
    opening_change = F.abs(
        opening_gap - lag("closing_gap").over(_customer_day_window())
    )
    return (
        _aggregate_customer_days(headers, *sum_aggs)
        .withColumn(
            "closing_gap", when(has_multiple_invoices, 0).otherwise(opening_gap)
        )
        .withColumn(
            "gap_change",
            zeroifnull(opening_change)
            + zeroifnull(when(has_multiple_invoices, opening_gap)),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("invoices").alias("invoices"),
            F.max("last_ts").alias("last_invoice_ts"),
            max_by("closing_gap", "day").alias("last_gap_days"),
            F.sum(zeroifnull(opening_gap)).alias("gap_sum"),
            F.sum("gap_change").alias("gap_change_sum"),
            *sum_aggs,
        )
    )


def recency(as_of: Column) -> Column:
    """Return the gap before a customer's last invoice or, if it is their only one, whole days from it to ``as_of``."""
    return coalesce("last_gap_days", elapsed_days(col("last_invoice_ts"), as_of))


def compute_customer_rfm(lines: DataFrame) -> DataFrame:
    """Compute RFM values for each customer who owns an invoice. The result is cheap to read repeatedly.

    Recency is the gap before the customer's last invoice. With a single invoice it is the whole days from that
    invoice to the latest one across all customers. Refunds count as invoices and reduce the monetary value.
    """
    customer_invoices = aggregate_customer_invoices(
        filter_customer_lines(lines), sum_total_spend()
    )
    totals = customer_invoices.groupBy("customer_id").agg(
        _count_customer_invoices().alias("frequency"), sum_total_spend()
    )
    return _with_rfm(customer_invoices, totals).select(
        "customer_id", "recency", "frequency", "monetary"
    )


def build_customer_profile(
    lines: DataFrame, interval_fallback: float | None = None
) -> DataFrame:
    """Build the ten purchase features per customer in ``compute_customer_rfm``. The result is cheap to read repeatedly.

    Three features keep the definitions that saved segment models were trained on, despite their names:
    ``is_first_time_buyer`` is always 0; ``mean_time_interval`` is the mean absolute change between successive gaps
    (with fewer than two gaps, ``interval_fallback``, which defaults to recency); and ``mean_spent_per_month``
    averages the spend per line over months of the year. See ``build_corrected_profile`` for the standard definitions.
    """
    lines = filter_customer_lines(lines).withColumn("month", month("invoice_ts"))
    visits = materialize(
        aggregate_customer_invoices(
            lines, F.count("*").alias("lines"), *_amount_aggs(), keys=["month"]
        )
    )
    customer_invoices = aggregate_customer_invoices(visits)
    invoice_counts = customer_invoices.groupBy("customer_id").agg(
        _count_customer_invoices().alias("frequency")
    )
    # Count distinct stock codes in a second, column-pruned scan; it is cheaper than carrying all measures at that grain.
    item_counts = lines.groupBy("customer_id").agg(
        count_distinct("invoice_no", "stock_code").alias("items")
    )
    customers = _with_rfm(
        customer_invoices, invoice_counts, item_counts, _compute_seasonal_totals(visits)
    )

    def rounded_mean(total_col: str, count: Column) -> Column:
        return rounded_quotient(col(total_col), count, FEATURE_DIGITS)

    frequency = col("frequency")
    num_gap_changes = col("invoices") - 2
    fallback = col("recency") if interval_fallback is None else interval_fallback
    features = {
        "is_first_time_buyer": lit(0),
        "mean_time_interval": when(
            num_gap_changes > 0, rounded_mean("gap_change_sum", num_gap_changes)
        ).otherwise(fallback),
        "mean_ticket_size": rounded_mean("total_spend", frequency),
        "mean_quantity": rounded_mean("quantity", frequency),
        "mean_unique_item": rounded_mean("items", frequency),
        "freq_per_month": rounded_mean("visits", col("months")),
    }
    return customers.withColumns(features).select("customer_id", *FEATURES)


def build_historical_profile(lines: DataFrame, offset_days: int) -> DataFrame:
    """Run ``build_customer_profile`` as of ``offset_days`` days before the latest invoice."""
    invoices = (
        filter_customer_lines(lines)
        .groupBy("invoice_no")
        .agg(F.min("invoice_ts").alias("invoice_ts"))
    )
    cutoff_ts = days_before(get_max_timestamp(invoices, "invoice_ts"), offset_days)
    return build_customer_profile(lines.filter(col("invoice_ts") <= cutoff_ts))


def build_corrected_profile(lines: DataFrame) -> DataFrame:
    """Build unrounded customer features whose definitions match their names, plus the invoice refund rate."""
    visits = materialize(
        aggregate_customer_invoices(
            filter_customer_lines(lines).withColumn(
                "month", trunc("invoice_ts", "month")
            ),
            sum_total_spend(),
            F.max("invoice_ts").alias("last_ts"),
            keys=["month"],
        )
    )
    customer_invoices = aggregate_customer_invoices(visits)
    invoice_counts = customer_invoices.groupBy("customer_id").agg(
        _count_customer_invoices().alias("frequency"),
        count_if(col("invoice_no").contains(REFUND_PREFIX)).alias("refunds"),
    )
    activity_totals = visits.groupBy("customer_id").agg(
        count_distinct("month").alias("months"),
        F.count("*").alias("visits"),
        F.max("last_ts").alias("last_ts"),
        sum_total_spend(),
    )
    return (
        invoice_counts.join(activity_totals, "customer_id")
        .join(
            compute_interval_stats(build_invoice_headers(customer_invoices)),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            elapsed_days(col("last_ts"), get_max_timestamp(visits, "last_ts")).alias(
                "days_since_last"
            ),
            "frequency",
            (col("frequency") == 1).cast("int").alias("is_first_time_buyer"),
            try_divide("gap_sum", col("invoices") - 1).alias("mean_gap_days"),
            (col("visits") / col("months")).alias("freq_per_month"),
            (col("total_spend").cast("double") / col("months")).alias(
                "spend_per_month"
            ),
            (col("refunds") / col("frequency")).alias("refund_rate"),
        )
    )


def _count_customer_invoices() -> Column:
    """Return an aggregate expression that counts customer-invoice rows.

    Counting ``invoice_ts`` makes totals read the same columns as headers, so both reuse one scan and shuffle.
    """
    return F.count("invoice_ts")


def _customer_day_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("day")


def _aggregate_customer_days(headers: DataFrame, *sum_aggs: Column) -> DataFrame:
    """Aggregate per customer and day: invoice count, first and last timestamps, and the gap before the first invoice."""
    customer_days = headers.groupBy(
        "customer_id", to_date("invoice_ts").alias("day")
    ).agg(
        F.count("*").alias("invoices"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        *sum_aggs,
    )
    return customer_days.withColumn(
        "opening_gap",
        elapsed_days(lag("last_ts").over(_customer_day_window()), col("first_ts")),
    )


def _amount_aggs() -> list[Column]:
    return [F.sum("quantity").alias("quantity"), sum_total_spend()]


def _compute_seasonal_totals(visits: DataFrame) -> DataFrame:
    """Compute each customer's active months of the year, visits, quantity, spend and mean monthly spend per line."""
    mean_line_spend = rounded_mean_of_quotients(
        col("total_spend"), col("lines"), FEATURE_DIGITS
    )
    count_aggs = [F.count("*").alias("months"), F.sum("visits").alias("visits")]
    return (
        visits.groupBy("customer_id", "month")
        .agg(
            F.count("*").alias("visits"), F.sum("lines").alias("lines"), *_amount_aggs()
        )
        .groupBy("customer_id")
        .agg(
            *count_aggs, *_amount_aggs(), mean_line_spend.alias("mean_spent_per_month")
        )
    )


def _with_rfm(customer_invoices: DataFrame, *totals_dfs: DataFrame) -> DataFrame:
    """Join invoice owners' interval stats to ``totals_dfs``, materialize, and add recency and monetary value."""
    customers = compute_interval_stats(build_invoice_headers(customer_invoices))
    for totals_df in totals_dfs:
        customers = customers.join(totals_df, "customer_id")
    customers = materialize(customers)
    as_of = get_max_timestamp(customers, "last_invoice_ts")
    return customers.withColumns(
        {"recency": recency(as_of), "monetary": col("total_spend").cast("double")}
    )
