"""Frequent itemset mining with the level-wise Apriori algorithm (Agrawal and Srikant, 1994).

Support thresholds are exact fractions converted to integer basket counts, so itemsets exactly at the threshold are kept.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
)

from tillwise.functions.numbers import to_exact_fraction, deterministic_uniform
from tillwise.operators.baskets import build_baskets
from tillwise.operators.joins import join_dimension
from tillwise.runtime import MAX_GROUPS, collect_bounded, materialize

MIN_SUPPORT = Fraction(3, 100)
LINES_PER_BASKET_UPPER_ESTIMATE = 15


def mine_frequent_itemsets(
    baskets: DataFrame,
    min_support: Fraction | float = MIN_SUPPORT,
    min_baskets: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return frequent ``itemsets`` as sorted arrays, with their support count (``baskets``) out of ``all_baskets``.

    The input should be materialized. With ``by``, groups are mined independently within the same passes. Each pass
    counts the candidate extensions of every frequent itemset in a basket. This is a regular distributed aggregation,
    so neither an item's baskets nor the full list of itemsets is ever collected on one node.
    """
    group_key = to_json(struct(lit(0), *by))
    group_totals = collect_bounded(
        baskets.groupBy(group_key).count(), MAX_GROUPS, "groups of baskets"
    )
    totals_and_thresholds = [
        [total, max(math.ceil(to_exact_fraction(min_support) * total), min_baskets)]
        for _, total in group_totals
    ]
    group_total_and_threshold = map_from_arrays(
        lit([name for name, _ in group_totals]).cast("array<string>"),
        lit(totals_and_thresholds).cast("array<array<bigint>>"),
    )[group_key]

    key, levels = [*by, "prefix"], []
    projected_baskets = baskets.select(
        *by, F.slice("items", 1, 0).alias("prefix"), sort_array("items").alias("rest")
    )
    while True:
        level = materialize(
            projected_baskets.select(*key, explode("rest").alias("item"))
            .groupBy(*key, "item")
            .agg(count("*").alias("baskets"))
            .filter(col("baskets") >= group_total_and_threshold[1])
            .groupBy(*key)
            .agg(collect_list(struct("item", "baskets")).alias("extensions"))
        )
        levels.append(level)
        # Apriori pruning: a larger itemset can only be frequent if its last two items are both frequent
        # extensions of the same prefix.
        extendable_prefixes = level.filter(size("extensions") > 1).select(
            *key, col("extensions.item").alias("frequent")
        )
        if extendable_prefixes.isEmpty():
            break
        projected_baskets = (
            join_dimension(projected_baskets, extendable_prefixes, *key)
            .select(*key, array_intersect("rest", "frequent").alias("rest"))
            .select(*key, "rest", posexplode("rest").alias("at", "item"))
            .withColumn("prefix", array_append("prefix", col("item")))
            .select(*key, F.slice("rest", col("at") + 2, size("rest")).alias("rest"))
        )
    frequent_extensions = reduce(DataFrame.union, levels).select(
        *key, inline("extensions")
    )
    itemsets = array_append("prefix", col("item")).alias("itemsets")
    return frequent_extensions.select(
        itemsets, "baskets", group_total_and_threshold[0].alias("all_baskets"), *by
    )


def sampled_itemsets(
    lines: DataFrame,
    line_count: int,
    min_support: Fraction | float = MIN_SUPPORT,
    margin: float = 0.005,
    failure_probability: float = 1e-12,
    seed: int = 0,
) -> DataFrame:
    """Approximate ``mine_frequent_itemsets`` on a random sample of the invoices from ``filter_basket_lines``.

    The sample is sized with Hoeffding's bound so that an itemset's support error exceeds ``margin`` with
    probability at most ``failure_probability``. Invoices are sampled before any shuffle, so the sample size
    caps the cost of building and mining baskets; smaller inputs are mined in full. An approximate
    ``line_count`` sets the initial sampling rate, which is increased if it yields too few baskets.
    """
    min_sample_size = math.ceil(math.log(2 / failure_probability) / (2 * margin**2))
    sample_rate = LINES_PER_BASKET_UPPER_ESTIMATE * min_sample_size / max(line_count, 1)
    while True:
        sampled_lines = lines.filter(
            deterministic_uniform(seed, "invoice_no") < sample_rate
        )
        sampled_baskets = materialize(
            build_baskets(sampled_lines, line_count=min(sample_rate, 1) * line_count)
        )
        sample_size = min_sample_size if sample_rate >= 1 else sampled_baskets.count()
        if sample_size >= min_sample_size:
            return mine_frequent_itemsets(sampled_baskets, min_support)
        sample_rate *= 1.5 * min_sample_size / max(sample_size, 1)


def with_support(itemsets: DataFrame) -> DataFrame:
    """Add each itemset's size (``nunique_items``) and ``support``."""
    support = col("baskets") / col("all_baskets")
    return itemsets.withColumns({"nunique_items": size("itemsets"), "support": support})
