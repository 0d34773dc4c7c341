"""Product recommendations for each customer, based on purchases by similar customers.

A customer's signature is their most distinctive product. Customers with the same signature form a peer group.
A product's score is its purchase rate within the group, smoothed toward its global purchase rate when the group
is small. Each group shares one ranked list, and for a customer who has bought b products, the top ten new ones
are within its first b + 10 entries. The exact top ten therefore needs no cross join of customers and products.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    log,
    sequence,
    struct,
)

from tillwise.functions.times import days_before, get_max_timestamp
from tillwise.operators.cleaning import drop_fees, filter_purchases
from tillwise.operators.joins import join_dimension
from tillwise.operators.ranking import top_n, with_row_index
from tillwise.runtime import materialize

HORIZON_DAYS = 90

# Smoothing weight of the global purchase rate, expressed as an equivalent number of peers.
PEER_PRIOR_WEIGHT = 20


def recommend(purchases: DataFrame, n: int = 10) -> DataFrame:
    """Return each customer's top ``n`` new products, given materialized ``lines`` counts per customer and code."""
    num_customers = purchases.select("customer_id").distinct().count()
    buyer_counts = purchases.groupBy("stock_code").agg(count("*").alias("buyers"))
    products = with_row_index(buyer_counts, [desc("buyers"), "stock_code"])
    enriched = join_dimension(
        purchases, products.select("stock_code", "buyers"), "stock_code"
    )
    buyers = col("buyers")
    tf_idf = (
        col("lines")
        * log(num_customers / buyers)
        * buyers
        / (buyers + PEER_PRIOR_WEIGHT)
    )
    signatures = materialize(
        enriched.groupBy("customer_id").agg(
            F.max(struct(tf_idf, "stock_code"))["stock_code"].alias("signature"),
            (count("*") + n).alias("depth"),
        )
    )

    scores = _compute_peer_scores(purchases, signatures, products, num_customers)
    ranked = with_row_index(scores, ["signature", desc("score"), "stock_code"])
    bounds = ranked.groupBy("signature").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    last_needed = least("last", col("first") + col("depth") - 1)
    positions = join_dimension(signatures, bounds, "signature").select(
        "customer_id", _explode_positions(col("first"), last_needed)
    )
    candidates = join_dimension(positions, ranked.drop("signature"), "position")
    unpurchased = candidates.join(purchases, ["customer_id", "stock_code"], "left_anti")
    return top_n(unpurchased, n, ["position"], ["customer_id"]).select(
        "customer_id", "rank_no", "stock_code", "score"
    )


def tested_recommendations(
    lines: DataFrame, n: int = 10, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Backtest recommendations by holding out the last ``horizon_days`` and flagging hits as ``bought_later``."""
    purchases = drop_fees(filter_purchases(lines))
    is_training = col("invoice_ts") <= days_before(
        get_max_timestamp(purchases, "invoice_ts"), horizon_days
    )
    join_keys = ["customer_id", "stock_code"]
    history = materialize(
        purchases.groupBy(*join_keys).agg(count_if(is_training).alias("lines"))
    )
    holdout_only = history.filter(col("lines") == 0).select(
        *join_keys, lit(True).alias("bought_later")
    )
    recommendations = recommend(history.filter(col("lines") > 0), n)
    return recommendations.join(holdout_only, join_keys, "left").fillna(
        {"bought_later": False}
    )


def _compute_peer_scores(
    purchases: DataFrame, signatures: DataFrame, products: DataFrame, num_customers: int
) -> DataFrame:
    """Score the products each peer group bought, plus enough best sellers to fill any member's recommendations."""
    groups = materialize(
        signatures.groupBy("signature").agg(
            count("*").alias("peers"), F.max("depth").alias("depth")
        )
    )
    peer_purchases = join_dimension(
        purchases, signatures.select("customer_id", "signature"), "customer_id"
    )
    best_sellers = join_dimension(
        groups.select("signature", _explode_positions(lit(0), col("depth") - 1)),
        products,
        "position",
    )
    counts = materialize(
        peer_purchases.unionByName(
            best_sellers.dropna(subset="stock_code"), allowMissingColumns=True
        )
        .groupBy("signature", "stock_code")
        .agg(count("customer_id").alias("peer_buyers"))
    )
    prior_count = PEER_PRIOR_WEIGHT * col("buyers") / num_customers
    score = (col("peer_buyers") + prior_count) / (col("peers") + PEER_PRIOR_WEIGHT)
    enriched = join_dimension(
        join_dimension(counts, products, "stock_code"), groups, "signature"
    )
    return enriched.select("signature", "stock_code", score.alias("score"))


def _explode_positions(first: Column, last: Column) -> Column:
    return explode(sequence(first, last)).alias("position")
