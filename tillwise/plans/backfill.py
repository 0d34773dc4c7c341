"""Point-in-time backfill of the date-partitioned customer table, using only the lines loaded as of each run date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, trunc

from tillwise.operators.rfm_history import compute_rfm_by_date
from tillwise.runtime import create_literal_df
from tillwise.sources import lake

RFM_SCHEMA = "customer_id bigint, recency bigint, frequency bigint, monetary double"


def get_monthly_run_dates(lines_df: DataFrame) -> list[date]:
    """Return the first day after each calendar month in which data was loaded."""
    next_month = add_months(trunc("load_date", "month"), 1)
    return sorted(row[0] for row in lines_df.select(next_month).distinct().collect())


def backfill_rfm(
    lines_df: DataFrame, table_path: str, exec_dates: Sequence[date]
) -> None:
    """Write recency, frequency and monetary value for each date, overwriting only those partitions."""
    if not exec_dates:
        return
    rfm_df = compute_rfm_by_date(lines_df, exec_dates)
    lake.write_date_partitions(rfm_df, table_path)
    for empty_date in set(exec_dates) - {
        row.exec_date for row in rfm_df.select("exec_date").distinct().collect()
    }:
        lake.write_dated(
            create_literal_df(lines_df.sparkSession, [], RFM_SCHEMA),
            table_path,
            empty_date,
        )


def read_rfm(
    spark: SparkSession, table_path: str, exec_date: date | None = None
) -> DataFrame:
    """Read the RFM partition for ``exec_date``, or all partitions if it is None."""
    return lake.read_date_partitions(spark, table_path, RFM_SCHEMA, exec_date)
