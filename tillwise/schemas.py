"""Explicit schemas for the input tables and the cleaned transaction table. Schema inference is never used."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

# Sentinel values for an unknown customer, a missing segment and the grand total label.
ANONYMOUS_CUSTOMER_ID = 0
NO_SEGMENT = -1
OVERALL = "all"

SOURCE_LINES_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, invoice_ts timestamp_ntz, "
    "unit_price decimal(18,3), customer_id bigint, country string"
)

# Header row of every invoice CSV file: the source system's names for the columns of SOURCE_LINES_SCHEMA.
CSV_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

TRANSACTIONS_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity bigint, invoice_ts timestamp_ntz, "
    "unit_price decimal(18,3), customer_id bigint, country string, total_spend decimal(28,3)"
)

SOURCE_COLUMNS = tuple(column.split()[0] for column in SOURCE_LINES_SCHEMA.split(", "))
TRANSACTION_COLUMNS = (*SOURCE_COLUMNS, "total_spend")
AMOUNT_COLUMNS = ("quantity", "unit_price", "total_spend")

TABLE_SCHEMAS = {
    "invoice_lines": f"{SOURCE_LINES_SCHEMA}, load_date date",
    "landed_csv": "file_name string, line_no bigint, landed_on date, raw_line binary",
    "holidays": "holiday_date date, holiday_name string, holiday_type string",
    "product_costs": "cost_id bigint, stock_code string, valid_from date, unit_cost decimal(18,3)",
    "segment_labels": "customer_id bigint, segment int",
    "segment_requests": "request_id bigint, requested_at timestamp_ntz, customer_id bigint",
    "interpreter_rules": (
        "rule_id bigint, model_version int, segment int, "
        "conditions array<struct<feature: string, above: double, at_most: double>>"
    ),
    "category_trees": "tree_id bigint, fetched_at timestamp_ntz, body string",
    "listing_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "product_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "shop_responses": "fetch_id bigint, shop_id string, fetched_at timestamp_ntz, body string",
}


def cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns in ``schema`` by name and cast them to their declared types."""
    return df.select(
        [col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)]
    )
