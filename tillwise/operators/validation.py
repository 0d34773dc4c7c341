"""Input validation: parse landed CSV lines and run data quality checks on invoice lines."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    get,
    lit,
    nullif,
    octet_length,
    when,
)

from tillwise.functions import csv_fields
from tillwise.operators.cleaning import REFUND_PREFIX, is_complete
from tillwise.schemas import CSV_HEADER, SOURCE_COLUMNS

EXTREME_QUANTITY_THRESHOLD = 60_000
EXTREME_PRICE_THRESHOLD = 30_000

# Fields that can fail to parse, in validation order.
_PARSERS = {
    "quantity": csv_fields.parse_quantity,
    "invoice_ts": csv_fields.parse_invoice_time,
    "unit_price": csv_fields.parse_price,
    "customer_id": csv_fields.parse_customer_id,
}


def parse_landed_lines(landed_df: DataFrame) -> DataFrame:
    """Parse the Windows-1252 records in ``raw_line`` into typed invoice lines, skipping blanks and headers.

    Malformed lines have null values, their original ``text`` and a ``reject_reason``: ``field_count`` or the name of
    the first field that failed to parse. Empty fields become null and are not rejected. Other columns pass through.
    """
    passthrough_cols = [name for name in landed_df.columns if name != "raw_line"]
    raw_line = col("raw_line")
    fields = col("fields")
    parsed_df = (
        landed_df.filter(
            (octet_length(raw_line) > 0) & (raw_line != lit(CSV_HEADER).cast("binary"))
        )
        .withColumn("text", csv_fields.decode_windows_1252(raw_line))
        .withColumn("fields", csv_fields.split_record(col("text")))
        .withColumns(
            {
                name: nullif(get(fields, index), lit(""))
                for index, name in enumerate(SOURCE_COLUMNS)
            }
        )
        .withColumns(
            {f"typed_{name}": parse(col(name)) for name, parse in _PARSERS.items()}
        )
    )
    reject_reason = when(
        ~array_size(fields).eqNullSafe(len(SOURCE_COLUMNS)), "field_count"
    )
    for name in _PARSERS:
        reject_reason = reject_reason.when(
            col(name).isNotNull() & col(f"typed_{name}").isNull(), name
        )

    is_valid = col("reject_reason").isNull()
    value_cols = [
        when(is_valid, col(f"typed_{name}" if name in _PARSERS else name)).alias(name)
        for name in SOURCE_COLUMNS
    ]
    return parsed_df.withColumn("reject_reason", reject_reason).select(
        *passthrough_cols,
        *value_cols,
        "reject_reason",
        when(~is_valid, col("text")).alias("text"),
    )


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines from ``parse_landed_lines``, with their source file name."""
    return parsed_df.filter(col("reject_reason").isNull()).select(
        "file_name", *SOURCE_COLUMNS
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines from ``parse_landed_lines`` in the quarantine schema."""
    return parsed_df.filter(col("reject_reason").isNotNull()).select(
        "file_name", "text", "reject_reason"
    )


def default_quality_checks() -> dict[str, Column]:
    """Return the conditions that flag a raw invoice line for review, keyed by finding name."""
    return {
        "no_description": col("description").isNull(),
        "no_customer": col("customer_id").isNull(),
        "incomplete": ~is_complete(),
        "negative_price": col("unit_price") < 0,
        "negative_quantity": col("quantity") < 0,
        "huge_quantity": col("quantity") >= EXTREME_QUANTITY_THRESHOLD,
        "huge_price": col("unit_price") >= EXTREME_PRICE_THRESHOLD,
        "lower_case_manual": col("stock_code") == "m",
        "refund_invoice": col("invoice_no").contains(REFUND_PREFIX),
    }


def run_quality_checks(lines_df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return one row per line and matching check, with the check name in ``finding``. All checks share one scan."""
    findings = array(*[when(condition, name) for name, condition in checks.items()])
    return lines_df.select(explode(findings).alias("finding"), "*").filter(
        col("finding").isNotNull()
    )
