"""Catalogue job: extract nested product records from fetched pages and shop responses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.catalogue import (
    enrich_with_shop,
    extract_product_fields,
    parse_shop_attributes,
)
from tillwise.runtime import materialize, materialize_as_table, run_concurrently
from tillwise.sources import lake, tables


@dataclass(frozen=True)
class CatalogueExtract:
    """The output records, and the rejected pages that produced no record and should be refetched."""

    records: DataFrame
    set_aside: DataFrame


def run_catalogue_extract(
    spark: SparkSession, pages_path: str, shops_path: str, output_path: str
) -> CatalogueExtract:
    """Write one JSON record per valid product page to ``records``, and list rejected pages in ``set_aside``.

    Each page and response is parsed once. Both outputs are overwritten on each run.
    """
    records_path = f"{output_path}/records"
    rejected_path = f"{output_path}/set_aside"
    pages_df = tables.read_with_schema(spark, pages_path, "product_pages")
    products_df, shops_df = run_concurrently(
        spark,
        lambda: materialize_as_table(extract_product_fields(pages_df)),
        lambda: materialize(
            parse_shop_attributes(
                tables.read_with_schema(spark, shops_path, "shop_responses")
            )
        ),
    )
    records_df = enrich_with_shop(products_df, shops_df)
    rejected_df = pages_df.drop("html").join(products_df, "page_id", "left_anti")
    run_concurrently(
        spark,
        lambda: lake.write_records(records_df, records_path),
        lambda: lake.stage_parquet(rejected_df, rejected_path),
    )
    return CatalogueExtract(
        lake.read_records(spark, records_path, records_df.schema),
        spark.read.schema(rejected_df.schema).parquet(rejected_path),
    )
