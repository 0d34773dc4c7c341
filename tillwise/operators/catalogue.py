"""Marketplace catalogue tables built from previously fetched HTML pages and JSON responses.

Python is used only to extract text and links from a page; everything else uses native Spark column expressions.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    get,
    inline,
    length,
    lit,
    max_by,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substr,
    transform,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from tillwise.functions import json_values
from tillwise.functions.markup import Page
from tillwise.operators.joins import join_nearest
from tillwise.runtime import ensure_min_partitions

MARKET_URL = "https://market.example"
LISTING_PAGES = 5
RESULT_CLASS = "result-item"
ID_PATTERN = r"-i\.([0-9]+)\.([0-9]+)"

# CSS classes of the elements that contain a product page's fields.
FIELD_CLASSES = (
    "crumb",
    "name",
    "price",
    "discount",
    "star",
    "rating",
    "sold",
    "color",
    "size",
    "stock",
    "favorite",
    "joined",
)
REVIEW_CLASSES = ("comment", "likes")

# JSON fields to extract from a shop response, with their Spark SQL types.
SHOP_ATTRIBUTES = {
    "is_verified": "boolean",
    "is_preferred_plus_seller": "boolean",
    "shop_location": "string",
    "item_count": "bigint",
    "response_rate": "bigint",
    "response_time": "bigint",
    "follower_count": "bigint",
    "rating_star": "double",
    "rating_bad": "bigint",
    "rating_good": "bigint",
    "rating_normal": "bigint",
}

PRODUCT_KEY = ("shop_id", "product_id")
CURRENT_FIELDS = ("page_id", "product_name", "price", "discount", "sold", "stock")

PageReader = Callable[[Page, str], list[str | None]]


def build_category_urls(
    trees: DataFrame, base_url: str = MARKET_URL, num_pages: int = LISTING_PAGES
) -> DataFrame:
    """Build listing URLs for each category tree: one per root category and ``num_pages`` paginated URLs per child."""
    get_field = json_values.member
    root = col("root")
    roots = get_field(
        json_values.parse_json_strict(trees, "body"),
        "data.category_list",
        "array<variant>",
    )
    child_ids = transform(
        get_field(root, "children", "array<variant>"),
        lambda child: get_field(child, "catid", "bigint"),
    )
    child_pages = when(
        col("child_id").isNotNull(), sequence(lit(0), lit(num_pages - 1))
    )
    root_url = concat(
        lit(f"{base_url}/"), translate("name", " ", "-"), lit("-cat."), "root_id"
    )
    child_suffix = concat(lit("."), "child_id", lit("?page="), "page_no")
    return (
        trees.select("tree_id", explode(roots).alias("root"))
        .withColumns(
            {
                "root_id": get_field(root, "catid", "bigint"),
                "name": get_field(root, "name", "string"),
            }
        )
        .dropna(subset=["root_id", "name"])
        .withColumn(
            "child_id",
            explode(array_prepend(coalesce(array_compact(child_ids), array()), None)),
        )
        .withColumn("page_no", explode_outer(child_pages))
        .select(
            "tree_id",
            "root_id",
            "child_id",
            "page_no",
            concat_ws("", root_url, child_suffix).alias("url"),
        )
    )


def with_product_ids(df: DataFrame, url_col: str) -> DataFrame:
    """Add ``shop_id`` and ``product_id`` string columns parsed from the URL, or null if it contains no ids."""
    return df.withColumns(
        {
            name: nullif(regexp_extract(url_col, ID_PATTERN, i), lit(""))
            for i, name in enumerate(PRODUCT_KEY, 1)
        }
    )


def extract_product_links(
    listing_pages: DataFrame, parent_class: str = RESULT_CLASS
) -> DataFrame:
    """Return one row per direct child link of a result element, with its absolute URL and position on the page."""
    pages = _parse_pages(
        listing_pages, {"links": lambda page, url: page.child_links(parent_class, url)}
    )
    links = pages.select(
        "page_id", "fetched_at", posexplode("links").alias("link_no", "product_url")
    )
    return with_product_ids(links, "product_url")


def extract_product_fields(
    product_pages: DataFrame, **class_overrides: str
) -> DataFrame:
    """Extract the fields and ``product_reviews`` of each page with product ids and a name, keeping text as displayed.

    If the site renames a CSS class, override it using the default name as the keyword, e.g. ``price="sale-price"``.
    """
    css_classes = {
        name: name for name in (*FIELD_CLASSES, "review", *REVIEW_CLASSES)
    } | class_overrides
    readers = {name: _make_text_reader(css_classes[name]) for name in FIELD_CLASSES}
    readers |= {
        name: _make_text_reader(css_classes[name], within=css_classes["review"])
        for name in REVIEW_CLASSES
    }
    pages = _parse_pages(product_pages.filter(col("url").rlike(ID_PATTERN)), readers)

    def tokenize_field(name: str) -> Column:
        return regexp_extract_all(get(name, 0), lit(r"(?U)\S+"), 0)

    def build_review(comment: Column, i: Column) -> Column:
        return struct(
            i.alias("review_no"),
            comment.alias("comment"),
            col("likes")[i].alias("likes"),
        )

    bracketed_count = get(tokenize_field("favorite"), 1)
    return with_product_ids(pages.filter(size("name") > 0), "url").select(
        "page_id",
        "fetched_at",
        *PRODUCT_KEY,
        get("name", 0).alias("product_name"),
        *[
            coalesce(get("crumb", level), lit("")).alias(f"cat_{level}")
            for level in (1, 2, 3)
        ],
        *[
            get(name, 0).alias(name)
            for name in ("price", "discount", "star", "rating", "sold")
        ],
        col("color").alias("color_available"),
        col("size").alias("size_available"),
        get(tokenize_field("stock"), 0).alias("stock"),
        substr(bracketed_count, lit(2), length(bracketed_count) - 2).alias("favorite"),
        tokenize_field("joined").alias("shop_joined"),
        transform("comment", build_review).alias("product_reviews"),
    )


def product_reviews(products: DataFrame) -> DataFrame:
    """Explode the output of ``extract_product_fields`` into one row per review."""
    reviews = products.select("page_id", *PRODUCT_KEY, inline("product_reviews"))
    return reviews.select("page_id", "review_no", *PRODUCT_KEY, "comment", "likes")


def parse_shop_attributes(responses: DataFrame) -> DataFrame:
    """Parse typed shop attributes from each response that is valid JSON with an object at ``data``."""
    data = json_values.member(json_values.parse_json_strict(responses, "body"), "data")
    attributes = [
        json_values.member(col("data"), name, dtype).alias(name)
        for name, dtype in SHOP_ATTRIBUTES.items()
    ]
    # Drop invalid rows with explode, since a DataFrame filter would make Spark parse each body twice.
    valid_responses = responses.withColumn(
        "data", explode(F.filter(array(data), json_values.is_object))
    )
    return valid_responses.select("fetch_id", "shop_id", "fetched_at", *attributes)


def enrich_with_shop(products: DataFrame, shops: DataFrame) -> DataFrame:
    """Join each product page to its shop's ``parse_shop_attributes`` row with the nearest fetch time."""
    return join_nearest(products, shops, "shop_id", "fetched_at", "fetch_id")


def get_latest_products(products: DataFrame) -> DataFrame:
    """Deduplicate ``extract_product_fields`` output to the latest record per product, with its fetch count."""
    initial_stats = {
        "first_seen": col("fetched_at"),
        "last_seen": col("fetched_at"),
        "fetches": lit(1),
    }
    return (
        products.withColumns(initial_stats)
        .groupBy(*PRODUCT_KEY)
        .agg(*catalogue_merge_aggs())
    )


def catalogue_merge_aggs() -> list[Column]:
    """Return aggregates that merge a product's records, keeping the latest fetch; the highest ``page_id`` wins ties."""
    return [
        *[
            max_by(name, struct("last_seen", "page_id")).alias(name)
            for name in CURRENT_FIELDS
        ],
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("fetches").alias("fetches"),
    ]


def find_uncrawled_products(
    listing_pages: DataFrame,
    product_pages: DataFrame,
    parent_class: str = RESULT_CLASS,
    name_class: str = "name",
) -> DataFrame:
    """Return the products linked from listing pages that have not yet been scraped successfully."""
    linked_products = (
        extract_product_links(listing_pages, parent_class)
        .dropna(subset="product_id")
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.min("product_url").alias("product_url"),
            count("*").alias("links"),
            F.min("fetched_at").alias("first_listed"),
        )
    )
    fetch_status = (
        with_product_ids(
            _parse_pages(product_pages, {"name": _make_text_reader(name_class)}), "url"
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            count("*").alias("failed_fetches"),
            bool_or(size("name") > 0).alias("is_collected"),
        )
    )
    return (
        linked_products.join(fetch_status, list(PRODUCT_KEY), "left")
        .fillna({"failed_fetches": 0, "is_collected": False})
        .filter(~col("is_collected"))
        .drop("is_collected")
    )


def _make_text_reader(css_class: str, within: str | None = None) -> PageReader:
    return lambda page, _: (
        page.first_texts_within(within, css_class) if within else page.texts(css_class)
    )


def _parse_pages(pages: DataFrame, readers: dict[str, PageReader]) -> DataFrame:
    """Parse each page once and replace its ``html`` column with one string array column per reader."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            extracted = {name: [] for name in readers}
            for url, html in zip(batch["url"].to_pylist(), batch["html"], strict=True):
                page = Page(html.as_py() or "")
                for name, reader in readers.items():
                    extracted[name].append(reader(page, url))
            result = batch.drop_columns("html")
            for name, texts in extracted.items():
                result = result.append_column(
                    name, pa.array(texts, pa.list_(pa.string()))
                )
            yield result

    placeholder_cols = {
        name: lit(None).cast(ArrayType(StringType())) for name in readers
    }
    return ensure_min_partitions(pages).mapInArrow(
        parse_batches, pages.drop("html").withColumns(placeholder_cols).schema
    )
