"""Clean raw invoice lines into transactions and provide standard filters.

Cleaning consists of row-level transformations (``conform_lines``) and a table-level step that assigns one
canonical description per stock code. Analyses that do not need descriptions use conformed lines to skip that join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    upper,
)

from tillwise.operators.joins import semi_join, join_dimension_with_rescan
from tillwise.runtime import materialize_as_table
from tillwise.schemas import ANONYMOUS_CUSTOMER_ID, TRANSACTION_COLUMNS

NO_DESCRIPTION = "No Description"
DISCOUNT_DESCRIPTION = "Discount"
REFUND_PREFIX = "C"

# Stock codes for postage, manual entries, charges, discounts, commission, bad debt and samples.
FEE_CODES = ("DOT", "POST", "M", "BANK CHARGES", "D", "CRUK", "B", "S")

# A line is complete when all of these columns are non-null.
REQUIRED_COLUMNS = ("invoice_no", "stock_code", "quantity", "invoice_ts", "unit_price")


def fill_defaults(lines: DataFrame) -> DataFrame:
    """Fill null descriptions with a placeholder and null customer IDs with the anonymous ID."""
    return lines.fillna(
        {"description": NO_DESCRIPTION, "customer_id": ANONYMOUS_CUSTOMER_ID}
    )


def conform_types(lines: DataFrame) -> DataFrame:
    """Cast the measures, timestamp and customer ID to their warehouse types."""
    column_types = {
        "quantity": "bigint",
        "invoice_ts": "timestamp_ntz",
        "unit_price": "decimal(18,3)",
        "customer_id": "bigint",
    }
    return lines.withColumns(
        {name: col(name).cast(dtype) for name, dtype in column_types.items()}
    )


def normalize_stock_code(lines: DataFrame) -> DataFrame:
    """Upper-case the stock code. Whitespace is significant, so it is not trimmed."""
    return lines.withColumn("stock_code", upper("stock_code"))


def with_total_spend(lines: DataFrame) -> DataFrame:
    """Add ``total_spend`` (quantity times price) as a decimal, so that sums do not depend on row order."""
    return lines.withColumn(
        "total_spend", (col("quantity") * col("unit_price")).cast("decimal(28,3)")
    )


def sum_total_spend() -> Column:
    """Return an aggregate expression for the exact signed sum of ``total_spend``, aliased to the same name."""
    return F.sum("total_spend").alias("total_spend")


def conform_lines(raw_lines: DataFrame) -> DataFrame:
    """Apply all row-level cleaning steps. Extra columns pass through."""
    return with_total_spend(
        normalize_stock_code(fill_defaults(conform_types(raw_lines)))
    )


def count_descriptions(lines: DataFrame) -> DataFrame:
    """Count lines per stock code and description."""
    return lines.groupBy("stock_code", "description").agg(count("*").alias("lines"))


def description_sort_key(line_count: Column) -> Column:
    """Return a sort key that orders descriptions by descending frequency, breaking ties lexicographically."""
    return struct((-line_count).alias("rarity"), "description")


def modal_description() -> Column:
    """Return an aggregate expression that picks the most frequent description from ``count_descriptions`` rows."""
    return F.min(description_sort_key(col("lines")))["description"].alias("description")


def get_canonical_descriptions(lines: DataFrame) -> DataFrame:
    """Return the most frequent description and total line count per stock code. Null codes form one group."""
    return (
        count_descriptions(lines)
        .groupBy("stock_code")
        .agg(modal_description(), F.sum("lines").alias("lines"))
    )


def canonicalize_descriptions(lines: DataFrame) -> DataFrame:
    """Replace each line's description with the most frequent one for its stock code."""
    joined = join_dimension_with_rescan(
        lines.drop("description"),
        get_canonical_descriptions(lines),
        "stock_code",
        uses="lines",
    )
    return joined.select(*lines.columns)


def discount_count_aggs() -> list[Column]:
    """Return aggregate expressions counting all ``lines`` and those described as a discount (``discount_lines``)."""
    discount_count = count_if(col("description") == DISCOUNT_DESCRIPTION)
    return [count("*").alias("lines"), discount_count.alias("discount_lines")]


def find_discount_codes(lines: DataFrame, discount_counts: DataFrame) -> DataFrame:
    """Return the stock codes whose canonical description is ``DISCOUNT_DESCRIPTION``.

    ``discount_counts`` holds ``discount_count_aggs`` results at stock code grain or finer. The counts alone
    resolve codes with no discount lines or a majority of them. ``lines`` is rescanned only for the remaining codes.
    """
    has_majority = (2 * F.sum("discount_lines") > F.sum("lines")).alias("has_majority")
    code_counts = discount_counts.groupBy("stock_code").agg(
        has_majority, F.sum("discount_lines").alias("discount_lines")
    )
    candidates = materialize_as_table(code_counts.filter(col("discount_lines") > 0))
    majority_codes = candidates.filter("has_majority").select("stock_code")
    ambiguous_codes = candidates.filter("NOT has_majority").select("stock_code")
    if ambiguous_codes.isEmpty():
        return majority_codes
    descriptions = get_canonical_descriptions(
        semi_join(lines.select("stock_code", "description"), ambiguous_codes)
    )
    confirmed_codes = descriptions.filter(
        col("description") == DISCOUNT_DESCRIPTION
    ).select("stock_code")
    return majority_codes.union(materialize_as_table(confirmed_codes))


def clean_transactions(raw_lines: DataFrame) -> DataFrame:
    """Build the transaction table by conforming every raw line and canonicalizing descriptions."""
    return canonicalize_descriptions(
        conform_lines(raw_lines).select(*TRANSACTION_COLUMNS)
    )


def is_complete() -> Column:
    """Return a predicate that is true when all ``REQUIRED_COLUMNS`` are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS))


def is_write_off() -> Column:
    """Return a null-safe predicate for stock write-offs: negative quantity at zero price."""
    return coalesce((col("quantity") < 0) & (col("unit_price") == 0), lit(False))


def filter_complete_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with no nulls in the required columns."""
    return lines.filter(is_complete())


def drop_write_offs(lines: DataFrame) -> DataFrame:
    """Remove stock write-offs."""
    return lines.filter(~is_write_off())


def drop_anonymous(lines: DataFrame) -> DataFrame:
    """Remove lines from anonymous customers."""
    return lines.filter(col("customer_id") != ANONYMOUS_CUSTOMER_ID)


def drop_fees(lines: DataFrame, fee_codes: Sequence[str] = FEE_CODES) -> DataFrame:
    """Remove lines whose stock code represents a fee rather than a product."""
    return lines.filter(~col("stock_code").isin(*fee_codes))


def filter_customer_lines(lines: DataFrame) -> DataFrame:
    """Keep complete lines from known customers, including refunds."""
    return drop_anonymous(filter_complete_lines(lines))


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Keep complete, positive-quantity lines from known customers."""
    return filter_customer_lines(lines).filter(col("quantity") > 0)


def filter_merchandise_lines(
    lines: DataFrame, fee_codes: Sequence[str] = FEE_CODES
) -> DataFrame:
    """Keep non-fee lines with non-negative spend."""
    return drop_fees(lines, fee_codes).filter(col("total_spend") >= 0)


def tag_adjustments(transactions: DataFrame) -> DataFrame:
    """Return complete, negative-quantity lines with refund, discount and free goods flags."""
    is_discount = col("description").eqNullSafe(DISCOUNT_DESCRIPTION)
    flags = {
        "is_refund": (col("unit_price") > 0) & ~is_discount,
        "is_discount": is_discount,
        "is_free": col("unit_price") == 0,
    }
    return (
        filter_complete_lines(transactions)
        .filter(col("quantity") < 0)
        .withColumns(flags)
    )
