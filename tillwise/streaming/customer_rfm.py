"""Incrementally update each known customer's frequency, spend and latest purchase interval from invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.cleaning import (
    conform_lines,
    filter_customer_lines,
    sum_total_spend,
)
from tillwise.operators.profile import (
    compute_interval_stats,
    aggregate_customer_invoices,
)
from tillwise.runtime import materialize
from tillwise.sources.batch_tables import KeyedTable
from tillwise.streaming.base import StreamJob

INVOICES_SCHEMA = "invoice_no string, customer_id bigint, invoice_ts timestamp_ntz, total_spend decimal(38,3)"
CUSTOMERS_SCHEMA = "customer_id bigint, frequency bigint, monetary double, last_invoice_ts timestamp_ntz, last_gap_days bigint"


class CustomerRfmJob(StreamJob):
    """Upserts RFM metrics for the customers in each micro-batch.

    A late line can move any invoice's timestamp earlier, so all invoices are retained. They are stored in a table
    with one row per invoice rather than in per-customer state, which a single large customer would overflow.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        invoice_aggs = [F.min("invoice_ts").alias("invoice_ts"), sum_total_spend()]
        key_cols = ["customer_id", "invoice_no"]
        self.invoices = KeyedTable(
            spark,
            f"{path}/invoices",
            INVOICES_SCHEMA,
            key_cols,
            invoice_aggs,
            bucket_by=["customer_id"],
        )
        self.customers = KeyedTable(
            spark, f"{path}/customers", CUSTOMERS_SCHEMA, ["customer_id"]
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return filter_customer_lines(conform_lines(source_df)).select(
            "invoice_no", "customer_id", "invoice_ts", "total_spend"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.customers.holds(batch_id):
            return
        invoices_df = materialize(
            aggregate_customer_invoices(batch_df, sum_total_spend())
        )
        self.invoices.upsert(invoices_df, batch_id)
        stats_df = compute_interval_stats(
            self.invoices.read(matching=invoices_df.select("customer_id")),
            sum_total_spend(),
        )
        column_mapping = {"invoices": "frequency", "total_spend": "monetary"}
        self.customers.upsert(stats_df.withColumnsRenamed(column_mapping), batch_id)
