"""Market basket analysis: mine association rules from invoice lines, overall or per customer segment."""

from fractions import Fraction

from pyspark.sql import DataFrame

from tillwise.operators.associations import MIN_LIFT, association_rules
from tillwise.operators.baskets import filter_basket_lines, build_baskets
from tillwise.operators.itemsets import MIN_SUPPORT, mine_frequent_itemsets
from tillwise.operators.joins import join_dimension
from tillwise.runtime import materialize

MIN_SEGMENT_BASKETS = 10


def build_invoice_baskets(lines_df: DataFrame) -> DataFrame:
    """Build baskets of two or more items bought by known customers, excluding fees, refunds and outliers."""
    return build_baskets(filter_basket_lines(lines_df), line_count=lines_df.count())


def run_market_basket(
    lines_df: DataFrame,
    min_support: Fraction | float = MIN_SUPPORT,
    min_lift: Fraction | float = MIN_LIFT,
) -> DataFrame:
    """Mine association rules from all itemsets that meet ``min_support``."""
    return association_rules(
        mine_frequent_itemsets(
            materialize(build_invoice_baskets(lines_df)), min_support
        ),
        min_lift,
    )


def run_segment_baskets(
    lines_df: DataFrame,
    labels_df: DataFrame,
    min_support: Fraction | float = MIN_SUPPORT,
    min_lift: Fraction | float = MIN_LIFT,
    min_baskets: int = MIN_SEGMENT_BASKETS,
) -> DataFrame:
    """Mine association rules within each segment. ``min_baskets`` suppresses noisy rules from small segments."""
    segmented_df = join_dimension(
        build_invoice_baskets(lines_df),
        labels_df.select("customer_id", "segment"),
        "customer_id",
    )
    baskets_df = materialize(
        segmented_df.dropna(subset="segment").select("segment", "items")
    )
    itemsets = mine_frequent_itemsets(
        baskets_df, min_support, min_baskets, by=["segment"]
    )
    return association_rules(itemsets, min_lift, by=["segment"])
