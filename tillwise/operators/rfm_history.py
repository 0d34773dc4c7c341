"""Point-in-time recency, frequency and monetary value (RFM) for multiple dates in a single scan.

Each date gets a run index, and a line is included from the first run after its load date. Invoices are never
duplicated per run: totals are running sums, and each invoice header carries a validity interval of runs,
since a late-arriving line can change an invoice's customer or make its timestamp earlier.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tillwise.functions.times import elapsed_days
from tillwise.operators.cleaning import filter_customer_lines, sum_total_spend
from tillwise.operators.profile import (
    build_invoice_headers,
    aggregate_customer_invoices,
    recency,
)
from tillwise.operators.ranking import top_n
from tillwise.runtime import materialize


def compute_rfm_by_date(lines: DataFrame, exec_dates: Sequence[date]) -> DataFrame:
    """Return the ``compute_customer_rfm`` result for each ``exec_date``, using lines with an earlier ``load_date``."""
    dates = sorted(set(exec_dates))
    first_run = coalesce(
        *[when(col("load_date") < day, run) for run, day in enumerate(dates)]
    )
    loaded = (
        filter_customer_lines(lines)
        .filter(col("load_date") < dates[-1])
        .withColumn("since", first_run)
    )
    increments = materialize(
        aggregate_customer_invoices(loaded, sum_total_spend(), keys=["since"])
    )

    def is_valid_in_run(header: Column) -> Column:
        return col("run").between(header["since"], header["until"] - 1)

    last_ts = get("times", 0)
    previous_ts = get("times", 1)
    customers = materialize(
        _compute_running_totals(increments, len(dates))
        .join(_get_recent_headers(increments, len(dates)), "customer_id")
        .withColumn("run", explode(sequence("since", col("until") - 1)))
        .withColumn("times", F.filter("headers", is_valid_in_run)["invoice_ts"])
        .withColumns(
            {
                "last_invoice_ts": last_ts,
                "last_gap_days": elapsed_days(previous_ts, last_ts),
            }
        )
        .drop("since", "until", "headers", "times")
    ).dropna(subset="last_invoice_ts")
    as_of_by_run = customers.groupBy("run").agg(F.max("last_invoice_ts").alias("as_of"))
    return customers.join(broadcast(as_of_by_run), "run").select(
        get(lit(dates), "run").alias("exec_date"),
        "customer_id",
        recency(col("as_of")).alias("recency"),
        "frequency",
        "monetary",
    )


def _compute_running_totals(increments: DataFrame, num_runs: int) -> DataFrame:
    """Return running totals per customer, with one row per change, valid for the runs in ``[since, until)``."""
    first_seen = increments.groupBy("customer_id", "invoice_no").agg(
        F.min("since").alias("since")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("since")
    return (
        first_seen.unionByName(
            increments.select("customer_id", "since", "total_spend"),
            allowMissingColumns=True,
        )
        .groupBy("customer_id", "since")
        .agg(count("invoice_no").alias("new_invoices"), sum_total_spend())
        .select(
            "customer_id",
            "since",
            lead("since", 1, num_runs).over(customer_window).alias("until"),
            F.sum("new_invoices").over(customer_window).alias("frequency"),
            F.sum("total_spend").over(customer_window).cast("double").alias("monetary"),
        )
    )


def _get_recent_headers(increments: DataFrame, num_runs: int) -> DataFrame:
    """Collect the invoice headers that could be among each customer's latest two in any run, latest first.

    At most two are kept per validity interval, regardless of how many invoices the customer has.
    """
    invoice_window = Window.partitionBy("invoice_no").orderBy("since")
    headers = build_invoice_headers(increments.drop("total_spend"), ["since"]).select(
        F.min(struct("invoice_ts", "customer_id")).over(invoice_window).alias("header"),
        "since",
        lead("since", 1, num_runs).over(invoice_window).alias("until"),
    )
    validity_cols = ["since", "until"]
    recent = top_n(
        headers.select("header.*", *validity_cols),
        2,
        [desc("invoice_ts")],
        by=["customer_id", *validity_cols],
    )
    latest_first = sort_array(
        collect_list(struct("invoice_ts", *validity_cols)), asc=False
    )
    return recent.groupBy("customer_id").agg(latest_first.alias("headers"))
