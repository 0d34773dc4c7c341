"""Wall-clock timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_part, hour, lit, make_dt_interval


def elapsed_days(start: Column, end: Column) -> Column:
    """Count the full 24-hour periods from ``start`` to ``end``: 23:00 to 01:00 the next day is 0."""
    return date_part(lit("DAY"), end - start).cast("bigint")


def days_before(timestamp: Column, days: int) -> Column:
    """Subtract ``days`` days from a timestamp, preserving the time of day."""
    return timestamp - make_dt_interval(lit(days))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )


def get_max_timestamp(df: DataFrame, column: str) -> Column:
    """Return the latest timestamp in a column as a literal, or null if ``df`` is empty. Triggers one aggregation."""
    return lit(df.agg(F.max(column).cast("string")).first()[0]).cast("timestamp_ntz")
