"""Exact item co-occurrence counts, and the top co-purchased items and bundles derived from them.

Each basket is split into fixed-size chunks, and each pair of chunks forms a tile; most baskets fit in one tile.
Tiles are distributed across tasks to avoid skew, even if a basket contains the whole catalogue. A task counts each
unordered pair in its tiles once, and only the partial counts are shuffled. In a large catalogue nearly all of a task's
pairs may be distinct, so the number of pairs sets the parallelism of both the partial and the final aggregation.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillwise.functions.numbers import to_exact_fraction
from tillwise.operators.associations import lift, meets_min_lift
from tillwise.operators.components import connected_components
from tillwise.operators.joins import join_dimension, join_dimension_with_rescan
from tillwise.operators.ranking import top_n
from tillwise.runtime import materialize, compute_num_tasks

MIN_SHARED_BASKETS = 5
CHUNK_ITEMS = 256
PAIRS_PER_TASK = 2_000_000


def shared_baskets(
    baskets: DataFrame,
    min_shared: int = MIN_SHARED_BASKETS,
    chunk_items: int = CHUNK_ITEMS,
) -> DataFrame:
    """Return the (``item``, ``partner``) pairs, in both directions, that co-occur in at least ``min_shared`` baskets.

    ``item_baskets`` and ``partner_baskets`` hold each item's own basket count. ``baskets`` must be materialized.
    """
    basket_items = baskets.select(
        "invoice_no", size("items").alias("size"), explode("items").alias("item")
    )
    items = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"), F.sum("size").alias("partners"))
        .filter(col("baskets") >= min_shared)
        .withColumn("id", monotonically_increasing_id())
    )
    max_pairs = (items.agg(F.sum("partners")).first()[0] or 0) / 2
    tasks = compute_num_tasks(baskets.sparkSession, max_pairs, PAIRS_PER_TASK)
    indexed = join_dimension_with_rescan(
        basket_items, items.drop("partners"), "item", uses="baskets"
    ).dropna(subset="id")
    pairs = _count_pairs(indexed, chunk_items, tasks).filter(
        col("shared_baskets") >= min_shared
    )
    for side in ("low", "high"):
        pairs = pairs.join(
            items.select("id", struct("item", "baskets")).toDF(f"{side}_id", side),
            f"{side}_id",
        )
    directions = array(array("low", "high"), array("high", "low"))
    item = col("order")[0]
    partner = col("order")[1]
    return pairs.withColumn("order", explode(directions)).select(
        item["item"].alias("item"),
        partner["item"].alias("partner"),
        "shared_baskets",
        item["baskets"].alias("item_baskets"),
        partner["baskets"].alias("partner_baskets"),
    )


def top_partners(
    baskets: DataFrame, n: int = 5, min_shared: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Return each item's top ``n`` partners by lift, breaking ties by most shared baskets, then lowest partner."""
    pair_count, item_count, partner_count = _pair_count_columns()
    # For a given item, lift is proportional to this ratio; 26 decimal places prevent false ties from rounding.
    lift_key = pair_count.cast("decimal(25,13)") / partner_count.cast("decimal(12,0)")
    ranked = top_n(
        shared_baskets(baskets, min_shared),
        n,
        [lift_key.desc(), pair_count.desc(), "partner"],
        ["item"],
    )
    return ranked.select(
        "item",
        "rank_no",
        "partner",
        pair_count,
        (pair_count / item_count).alias("confidence"),
        lift(pair_count, item_count, partner_count, lit(baskets.count())).alias("lift"),
    )


def bundle_groups(
    baskets: DataFrame,
    min_lift: Fraction | float = 5,
    min_support: Fraction | float = 0.0005,
    min_shared: int = MIN_SHARED_BASKETS,
) -> DataFrame:
    """Find the connected components of item pairs that meet the thresholds, labelling each by its smallest item."""
    total = baskets.count()
    pairs = shared_baskets(
        baskets, max(min_shared, math.ceil(to_exact_fraction(min_support) * total))
    )
    edges = pairs.filter(
        meets_min_lift(min_lift, *_pair_count_columns(), lit(total))
    ).select("item", "partner")
    members = connected_components(edges).toDF("item", "group_item")
    sizes = members.groupBy("group_item").agg(count("*").alias("group_size"))
    return join_dimension(members, sizes, "group_item")


def _pair_count_columns() -> tuple[Column, Column, Column]:
    return col("shared_baskets"), col("item_baskets"), col("partner_baskets")


def _count_pairs(basket_items: DataFrame, chunk_items: int, tasks: int) -> DataFrame:
    """Count ``shared_baskets`` for each (``low_id``, ``high_id``) pair."""
    num_chunks = ceil(col("size") / chunk_items)
    chunk = col("chunk")
    item_id = col("id")
    tile_key = ["invoice_no", "row", "column"]
    tiles = (
        basket_items.withColumn("chunk", pmod(xxhash64(item_id), num_chunks))
        .withColumn("other", explode(sequence(lit(0), num_chunks - 1)))
        .withColumns({"row": least(chunk, "other"), "column": greatest(chunk, "other")})
        .withColumn("task", pmod(F.hash(*tile_key), lit(tasks)))
        .repartitionById(tasks, "task")
        .groupBy("task", *tile_key)
        .agg(
            *[
                collect_list(when(chunk == col(side), item_id)).alias(f"{side}_ids")
                for side in ("row", "column")
            ]
        )
    )
    return (
        tiles.withColumn("diagonal", col("row") == col("column"))
        .select("task", "diagonal", "column_ids", explode("row_ids").alias("a"))
        .select("task", "diagonal", "a", explode("column_ids").alias("b"))
        .filter(~col("diagonal") | (col("a") < col("b")))
        .groupBy(
            "task", least("a", "b").alias("low_id"), greatest("a", "b").alias("high_id")
        )
        .count()
        .repartition(tasks, "low_id", "high_id")
        .groupBy("low_id", "high_id")
        .agg(F.sum("count").alias("shared_baskets"))
    )
