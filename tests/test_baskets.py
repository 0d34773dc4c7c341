"""Tests for frequent itemsets, association rules and co-occurrence counts on synthetic baskets."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, expr, lit, spark_partition_id

from tests import made_up
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.made_up import make_invoice_line
from tillwise.operators import affinity
from tillwise.operators.associations import association_rules, cross_sell
from tillwise.operators.baskets import build_baskets
from tillwise.operators.itemsets import (
    mine_frequent_itemsets,
    sampled_itemsets,
    with_support,
)
from tillwise.operators.joins import BROADCAST_BYTES_CONF_KEY
from tillwise.queries import merchandising
from tillwise.queries.merchandising_sql import FREQUENT_ITEMSETS
from tillwise.runtime import create_literal_df


def make_baskets_df(spark, baskets):
    rows = [(str(i), sorted(items)) for i, items in enumerate(baskets)]
    return create_literal_df(spark, rows, "invoice_no string, items array<string>")


def test_basket_contains_only_items_with_positive_net_quantity(spark):
    line_items = [
        ("Mug", 1, 5),
        ("Mug", 1, 5),
        ("Lamp", 2, 5),
        ("Lamp", -1, 5),
        ("Vase", 1, 5),
        ("Vase", -1, 3),
    ]
    rows = [
        make_invoice_line(description=item, quantity=units, customer=customer)
        for item, units, customer in line_items
    ]
    assert collect_sorted_rows(
        build_baskets(
            made_up.lines(
                spark, [*rows, make_invoice_line("2"), make_invoice_line("2")]
            )
        )
    ) == [("1", 3, ["Lamp", "Mug"])]


def test_partitions_scale_with_line_count_without_splitting_large_invoice(
    spark, monkeypatch
):
    monkeypatch.setattr("tillwise.operators.baskets.LINES_PER_TASK", 100, raising=False)
    lines_df = spark.range(0, 3000, numPartitions=6).selectExpr(
        "if(id < 1000, 'huge', string(id DIV 2)) AS invoice_no",
        "string(id % 4) AS description",
        "if(id = 999, -249, 1) AS quantity",
        "3000 - id AS customer_id",
    )
    baskets_df = build_baskets(lines_df)
    partition_sizes = [
        size for _, size in baskets_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1001
    assert max(partition_sizes) < 70
    assert collect_sorted_rows(baskets_df.filter("invoice_no = 'huge'")) == [
        ("huge", 2001, ["0", "1", "2"])
    ]


def test_rules_cover_every_split_of_a_frequent_itemset(spark):
    itemsets_df = mine_frequent_itemsets(
        make_baskets_df(spark, ["abc", "abc", "de", "de"])
    )
    rules = collect_sorted_rows(association_rules(itemsets_df, min_lift=2))
    assert (itemsets_df.count(), len(rules)) == (10, 14)
    assert (["a"], ["b", "c"], 0.5, 1, 2) in rules
    assert association_rules(itemsets_df, min_lift=2.001).isEmpty()


def test_min_support_threshold_is_inclusive(spark):
    """In floating point, 0.07 * 100 is slightly greater than 7."""
    itemsets_df = mine_frequent_itemsets(
        make_baskets_df(spark, ["a"] * 7 + ["b"] * 6 + ["c"] * 87), min_support=0.07
    )
    assert collect_sorted_rows(itemsets_df) == [(["a"], 7, 100), (["c"], 87, 100)]


def reference_frequent_itemsets(baskets, min_count):
    counts = Counter(
        subset
        for items in baskets
        for size in range(1, 6)
        for subset in itertools.combinations(items, size)
    )
    return sorted(
        (list(items), count, len(baskets))
        for items, count in counts.items()
        if count >= min_count
    )


@pytest.fixture(scope="module")
def contents():
    rng = random.Random(0)
    return [
        sorted(rng.sample(["", "1:a", ":", *"bcdefg"], rng.randrange(1, 6)))
        for _ in range(300)
    ]


@pytest.mark.parametrize("budget", [2**20, 0], ids=["sets broadcast", "sets shuffled"])
def test_frequent_itemsets_match_brute_force(spark, configure, contents, budget):
    configure(BROADCAST_BYTES_CONF_KEY, budget)
    assert collect_sorted_rows(
        mine_frequent_itemsets(make_baskets_df(spark, contents))
    ) == reference_frequent_itemsets(contents, 9)


def test_support_threshold_is_applied_per_group(spark, contents):
    baskets_df = make_baskets_df(spark, contents).withColumn(
        "part", expr("if(int(invoice_no) < 200, 7, NULL)")
    )
    itemsets_df = mine_frequent_itemsets(baskets_df, min_baskets=5, by=["part"])
    assert collect_sorted_rows(
        itemsets_df.filter("part = 7").drop("part")
    ) == reference_frequent_itemsets(contents[:200], 6)
    assert collect_sorted_rows(
        itemsets_df.filter("part IS NULL").drop("part")
    ) == reference_frequent_itemsets(contents[200:], 5)


def test_cross_sell_excludes_items_already_in_basket_with_asymmetric_rules(spark):
    rules = [(["a"], ["x", "y"], 0.5), (["a", "b"], ["y"], 0.75)]
    rules = create_literal_df(
        spark,
        rules,
        "antecedents array<string>, consequents array<string>, confidence double",
    )
    recommendations_df = cross_sell(make_baskets_df(spark, ["abx", "ay", "bc"]), rules)
    assert collect_sorted_rows(recommendations_df) == [
        ("0", "y", 2, 0.75),
        ("1", "x", 1, 0.5),
    ]


def test_approx_itemsets_skip_sampling_for_small_input(spark, messy_shop):
    expected = run_sql(FREQUENT_ITEMSETS, messy_shop).drop_columns("baskets")
    assert_same_rows(
        merchandising.approx_frequent_itemsets(spark, messy_shop), expected
    )


def test_sample_grows_until_support_is_within_error_margin(spark):
    basket_templates = lit(
        [["a", "b"]] * 6 + [["a", "c"]] * 3 + [["c", "d"]] + [["a"]] * 30
    )
    lines_df = spark.range(200_000).select(
        col("id").cast("string").alias("invoice_no"),
        explode(basket_templates[col("id") % 40]).alias("description"),
        *[lit(1).alias(name) for name in ("quantity", "customer_id")],
    )
    overestimated_count = 10_000_000
    rows = with_support(
        sampled_itemsets(lines_df, overestimated_count, min_support=0.2, margin=0.04)
    ).collect()
    assert 8_000 < rows[0].all_baskets < 25_000
    supports = {"".join(row.itemsets): row.support for row in rows}
    assert supports == pytest.approx(
        {"a": 0.9, "b": 0.6, "c": 0.4, "ab": 0.6, "ac": 0.3}, abs=0.04
    )


@pytest.mark.parametrize(
    "chunk_items", [affinity.CHUNK_ITEMS, 40], ids=["large tiles", "small tiles"]
)
def test_pair_counts_are_exact_with_hot_key_and_large_baskets(spark, chunk_items):
    rng = random.Random(0)
    items = [f"item {i}" for i in range(400)]
    small_baskets = [
        {"hot", *rng.sample(items[:60], rng.randrange(1, 7))} for _ in range(300)
    ]
    large_baskets = [{*rng.sample(items, 200), "hot"} for _ in range(20)]
    expected = Counter(
        pair
        for basket in small_baskets + large_baskets
        for pair in itertools.permutations(basket, 2)
    )
    padded_baskets = [
        basket | {f"rare {i // 4} {j}" for j in range(2048)}
        for i, basket in enumerate(large_baskets)
    ]

    result_df = affinity.shared_baskets(
        make_baskets_df(spark, small_baskets + padded_baskets), 5, chunk_items
    )
    pairs = collect_sorted_rows(result_df.select("item", "partner", "shared_baskets"))
    assert pairs == sorted(
        (*pair, count) for pair, count in expected.items() if count >= 5
    )


def test_pair_count_aggregation_preserves_parallelism(spark):
    basket_items_df = spark.range(4000).selectExpr(
        "id DIV 10 AS invoice_no", "10 AS size", "id % 1000 AS id"
    )
    pairs_df = affinity._count_pairs(basket_items_df, chunk_items=4, tasks=30)
    partition_sizes = [
        size for _, size in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert collect_sorted_rows(pairs_df.groupBy("shared_baskets").count()) == [
        (4, 100 * 45)
    ]
    assert max(partition_sizes) < 2 * 100 * 45 / 30


def test_top_partners_shuffles_only_rare_items_for_id_lookup_in_large_catalogue(
    spark, configure, shuffled_facts
):
    baskets_df = make_baskets_df(
        spark, ["ab"] * 200 + [["a", f"rare {i % 20}"] for i in range(100)]
    )
    expected = affinity.top_partners(baskets_df).toArrow()
    configure(BROADCAST_BYTES_CONF_KEY, 500)
    assert_same_rows(affinity.top_partners(baskets_df), expected)
    assert shuffled_facts == [100]
