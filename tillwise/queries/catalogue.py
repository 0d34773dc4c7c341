"""Marketplace catalogue tables parsed from previously crawled pages and responses. This module does no fetching."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import catalogue
from tillwise.plans.catalogue import run_catalogue_extract
from tillwise.runtime import make_scratch_path
from tillwise.sources.tables import read_table, get_table_path


def category_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listing URLs to crawl from each fetched category tree."""
    return catalogue.build_category_urls(read_table(spark, data_dir, "category_trees"))


def product_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract absolute product URLs and their shop and product IDs from the listing pages."""
    return catalogue.extract_product_links(
        read_table(spark, data_dir, "listing_pages")
    ).drop("fetched_at")


def product_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, categories, price, ratings, variants and stock from each valid product page."""
    return catalogue.extract_product_fields(
        read_table(spark, data_dir, "product_pages")
    ).drop("product_reviews")


def product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per review from the valid product pages."""
    return catalogue.product_reviews(
        catalogue.extract_product_fields(read_table(spark, data_dir, "product_pages"))
    )


def shop_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed attributes from each valid shop response."""
    return catalogue.parse_shop_attributes(
        read_table(spark, data_dir, "shop_responses")
    )


def crawl_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find linked products that have no valid page yet, so an interrupted crawl can resume."""
    listing_pages = read_table(spark, data_dir, "listing_pages")
    product_pages = read_table(spark, data_dir, "product_pages")
    return catalogue.find_uncrawled_products(listing_pages, product_pages)


def catalogue_extract_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalogue job and return one nested record per page with product fields, reviews and shop details."""
    pages_path = get_table_path(data_dir, "product_pages")
    shops_path = get_table_path(data_dir, "shop_responses")
    return run_catalogue_extract(
        spark, pages_path, shops_path, make_scratch_path(spark, "catalogue")
    ).records
