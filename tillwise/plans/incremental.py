"""Tables maintained incrementally by upserting one batch at a time, without rereading earlier batches."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import catalogue, products
from tillwise.operators.cleaning import conform_lines
from tillwise.runtime import materialize
from tillwise.sources.batch_tables import KeyedTable

_PRODUCT_COUNTS_SCHEMA = "stock_code string, description string, lines bigint, first_ts timestamp_ntz, last_ts timestamp_ntz"
VARIANT_TOTALS_SCHEMA = f"{_PRODUCT_COUNTS_SCHEMA}, total_spend decimal(38,3)"
PRODUCT_SCHEMA = f"{_PRODUCT_COUNTS_SCHEMA}, total_spend double"
CATALOGUE_ENTRY_SCHEMA = (
    "shop_id string, product_id string, page_id bigint, product_name string, price string, discount string, "
    "sold string, stock string, first_seen timestamp_ntz, last_seen timestamp_ntz, fetches bigint"
)


class ProductDimension:
    """One row per stock code with its canonical description and running totals.

    Per-description totals are also stored, because later batches can change which description is canonical.
    """

    def __init__(self, spark: SparkSession, path: str):
        key_cols = ["stock_code", "description"]
        aggs = products.totals_merge_aggs()
        self._tallies = KeyedTable(
            spark,
            f"{path}/tallies",
            VARIANT_TOTALS_SCHEMA,
            key_cols,
            aggs,
            bucket_by=["stock_code"],
        )
        self._products = KeyedTable(
            spark, f"{path}/products", PRODUCT_SCHEMA, ["stock_code"]
        )

    def merge(self, raw_lines_df: DataFrame, batch_id: str) -> None:
        """Merge a batch of raw invoice lines idempotently. If interrupted, retry with the same ``batch_id``."""
        if self._products.holds(batch_id):
            return
        batch_totals_df = materialize(
            products.compute_variant_totals(conform_lines(raw_lines_df))
        )
        self._tallies.upsert(batch_totals_df, batch_id)
        affected_totals_df = self._tallies.read(
            matching=batch_totals_df.select("stock_code")
        )
        self._products.upsert(
            products.build_product_dimension(affected_totals_df), batch_id
        )

    def read(self) -> DataFrame:
        """Read the current product dimension."""
        return self._products.read()


class Catalogue:
    """The latest record per marketplace product, even when fetches arrive out of order."""

    def __init__(self, spark: SparkSession, path: str):
        self._entries = KeyedTable(
            spark,
            path,
            CATALOGUE_ENTRY_SCHEMA,
            catalogue.PRODUCT_KEY,
            catalogue.catalogue_merge_aggs(),
        )

    def merge(self, pages_df: DataFrame, batch_id: str) -> None:
        """Merge a batch of fetched pages idempotently. If interrupted, retry with the same ``batch_id``."""
        self._entries.upsert(
            catalogue.get_latest_products(catalogue.extract_product_fields(pages_df)),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Read the current catalogue records."""
        return self._entries.read()
