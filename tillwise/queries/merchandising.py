"""Market basket analysis, product recommendation and pricing reports."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import (
    affinity,
    associations,
    baskets,
    itemsets,
    pricing,
    recommendations,
)
from tillwise.plans import market_basket
from tillwise.queries import inputs
from tillwise.runtime import materialize
from tillwise.sources.tables import read_table


def invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one basket of distinct items per invoice, keeping baskets with at least two items."""
    return market_basket.build_invoice_baskets(inputs.lines(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all itemsets with support of at least 3%."""
    itemsets_df = itemsets.mine_frequent_itemsets(_materialize_baskets(spark, data_dir))
    return itemsets.with_support(itemsets_df).select(
        "itemsets", "nunique_items", "baskets", "support"
    )


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets from a basket sample large enough to estimate each support within 0.005."""
    lines_df = inputs.lines(spark, data_dir)
    itemsets_df = itemsets.sampled_itemsets(
        baskets.filter_basket_lines(lines_df), lines_df.count()
    )
    return itemsets.with_support(itemsets_df).select(
        "itemsets", "nunique_items", "support"
    )


def market_basket_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for cross-selling, with support of at least 3% and lift of at least 1."""
    return market_basket.run_market_basket(inputs.lines(spark, data_dir))


def top_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 association rules by lift as a shortlist for a cross-selling campaign."""
    return associations.top_rules(market_basket_run(spark, data_dir))


def segment_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules per customer segment for targeted campaigns."""
    return market_basket.run_segment_baskets(
        inputs.lines(spark, data_dir), inputs.labels(spark, data_dir)
    )


def cross_sell_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the association rules to suggest items not already in each basket."""
    baskets_df = _materialize_baskets(spark, data_dir)
    return associations.cross_sell(
        baskets_df,
        associations.association_rules(itemsets.mine_frequent_itemsets(baskets_df)),
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top five co-purchased items by lift, even for items too rare for frequent itemsets."""
    return affinity.top_partners(_materialize_baskets(spark, data_dir))


def product_bundle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate bundles as the connected components of strongly co-purchased item pairs."""
    return affinity.bundle_groups(_materialize_baskets(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer and flag those purchased in the held-out last 90 days."""
    recommendations_df = recommendations.tested_recommendations(
        inputs.lines(spark, data_dir)
    )
    return recommendations_df.select(
        "customer_id", "rank_no", "stock_code", "score", "bought_later"
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand from its invoice lines."""
    return pricing.estimate_price_elasticity(inputs.lines(spark, data_dir))


def price_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a price for each product, with the expected change in quantity, revenue and profit."""
    return pricing.propose_prices(inputs.lines(spark, data_dir))


def costed_price_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose prices using each product's listed unit cost instead of an assumed cost."""
    return pricing.propose_prices(
        inputs.lines(spark, data_dir),
        costs=read_table(spark, data_dir, "product_costs"),
    )


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales and gross profit per product, using the unit cost effective on each sale date."""
    return pricing.compute_product_margins(
        inputs.lines(spark, data_dir), read_table(spark, data_dir, "product_costs")
    )


def _materialize_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(invoice_baskets(spark, data_dir).select("invoice_no", "items"))
