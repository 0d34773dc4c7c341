"""Streaming aggregation of invoice lines into daily sales per country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, to_date

from tillwise.functions.numbers import sum_where
from tillwise.operators.cleaning import filter_complete_lines, with_total_spend
from tillwise.sources.batch_tables import KeyedTable
from tillwise.streaming.base import StreamJob

DAILY_SALES_SCHEMA = "day date, country string, lines bigint, sales double, returned_sales double, late_lines bigint"


class DailySalesJob(StreamJob):
    """Upserts the daily totals changed by each micro-batch. State stays small at one row per day and country."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.days = KeyedTable(
            spark, f"{path}/days", DAILY_SALES_SCHEMA, ["day", "country"], buckets=1
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        day = to_date("invoice_ts")
        return (
            with_total_spend(filter_complete_lines(source_df))
            .groupBy(day.alias("day"), "country")
            .agg(
                count("*").alias("lines"),
                F.sum("total_spend").alias("sales"),
                sum_where(col("quantity") < 0, "total_spend").alias("returned_sales"),
                count_if(datediff("load_date", day) > 1).alias("late_lines"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.days.holds(batch_id):
            # A replayed batch must still be computed, or Spark would not commit its aggregation state.
            batch_df.write.format("noop").save(mode="append")
        else:
            self.days.upsert(batch_df, batch_id)
