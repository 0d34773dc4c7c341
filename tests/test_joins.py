"""Tests that skew-resistant joins and rankings return the same rows as their naive equivalents."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.made_up import DST_GAP_TIME
from tillwise.operators.components import connected_components
from tillwise.operators.joins import (
    BROADCAST_BYTES_CONF_KEY,
    join_as_of,
    join_nearest,
    semi_join,
    join_dimension,
)
from tillwise.operators.ranking import with_row_index
from tillwise.runtime import create_literal_df


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small results keep as many partitions as large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.parametrize(
    "budget", [0, 300, 2**20], ids=["no budget", "too small a budget", "broadcast"]
)
def test_join_dimension_is_a_null_safe_left_join(spark, configure, budget):
    configure(BROADCAST_BYTES_CONF_KEY, budget)
    names = {None: "nobody", **{key: f"name {key}" for key in range(0, 30, 2)}}
    keys = [2] * 500 + [3] * 400 + [None] * 300 + [4] * 200 + list(range(40))
    facts_df = create_literal_df(spark, zip(keys), "key int")
    dimension_df = create_literal_df(spark, names.items(), "key int, name string")
    expected_df = create_literal_df(
        spark, [(key, names.get(key)) for key in keys], "key int, name string"
    )
    assert_same_rows(join_dimension(facts_df, dimension_df, "key"), expected_df)
    assert_same_rows(
        semi_join(facts_df, dimension_df.select("key")),
        expected_df.dropna(subset="name").select("key"),
    )


def test_join_dimension_avoids_skew_when_dimension_is_too_large_to_broadcast(
    spark, configure, many_partitions
):
    configure(BROADCAST_BYTES_CONF_KEY, 1000)
    facts_df = spark.range(0, 24_000, numPartitions=8).select(
        expr("if(id % 3 = 0, 0, id) AS id")
    )
    joined_df = join_dimension(
        facts_df, spark.range(24_000).withColumn("twice", 2 * col("id")), "id"
    )
    partition_sizes = [
        size
        for _, size in joined_df.groupBy(spark_partition_id())
        .agg(F.count("twice"))
        .collect()
    ]
    assert sum(partition_sizes) == 24_000
    assert max(partition_sizes) < 24_000 / 8


def test_join_dimension_salts_hot_keys_using_dimension_counts(
    spark, configure, many_partitions
):
    configure(BROADCAST_BYTES_CONF_KEY, 0)
    configure("spark.sql.adaptive.skewJoin.enabled", False)
    facts_df = spark.range(0, 24_000, numPartitions=24).select(
        expr("if(id % 3 = 0, NULL, id) AS id")
    )
    joined_df = join_dimension(
        facts_df,
        facts_df.groupBy("id").count().withColumn("found", lit(1)),
        "id",
        uses="count",
    )
    partition_sizes = [
        size
        for _, size in joined_df.groupBy(spark_partition_id())
        .agg(F.count("found"))
        .collect()
    ]
    assert (joined_df.columns, sum(partition_sizes)) == (["id", "found"], 24_000)
    assert max(partition_sizes) < 2 * 24_000 / 8


def test_join_nearest_matches_brute_force(spark, many_partitions):
    rng = random.Random(0)

    def make_rows(count, keys):
        return [
            (
                rng.choice(keys),
                DST_GAP_TIME + timedelta(hours=rng.randrange(90)),
                row_id,
            )
            for row_id in range(count)
        ]

    events, readings = make_rows(400, "aaaabcd"), make_rows(30, "aaaabce")
    readings += [(key, time, row_id + 100) for key, time, row_id in readings[:10]]

    def find_nearest(key, time):
        candidates = [
            (abs(reading_time - time), row_id)
            for reading_key, reading_time, row_id in readings
            if reading_key == key
        ]
        return str(min(candidates)[1]) if candidates else None

    schema = "key string, time timestamp_ntz, id int"
    readings_df = create_literal_df(spark, readings, schema).withColumn(
        "value", col("id").cast("string")
    )
    joined_df = join_nearest(
        create_literal_df(spark, events, schema), readings_df, "key", "time", "id"
    )
    assert collect_sorted_rows(joined_df) == sorted(
        (key, time, row_id, find_nearest(key, time)) for key, time, row_id in events
    )


def test_join_as_of_matches_brute_force(spark, many_partitions):
    rng = random.Random(0)

    def make_rows(count, keys):
        return [
            (
                rng.choice(keys),
                DST_GAP_TIME + timedelta(hours=rng.randrange(90)),
                row_id,
            )
            for row_id in range(count)
        ]

    def find_latest(key, time):
        return max(
            [
                (ts, row_id)
                for reading_key, ts, row_id in readings
                if reading_key == key and ts <= time
            ],
            default=[None],
        )[-1]

    events, readings = make_rows(400, "aaaabcd"), make_rows(12, "aaaabce")
    readings += [(key, time, row_id + 100) for key, time, row_id in readings[:5]]
    schema = "key string, time timestamp_ntz, id int"
    joined_df = join_as_of(
        create_literal_df(spark, events, schema),
        create_literal_df(spark, readings, schema),
        ["key"],
        "time",
    )
    actual_df = joined_df.select("key", "time", "id", col("latest.id").alias("reading"))
    assert collect_sorted_rows(actual_df) == sorted(
        (key, time, row_id, find_latest(key, time)) for key, time, row_id in events
    )


def test_row_index_is_contiguous_across_partitions(spark, many_partitions):
    indexed_df = with_row_index(spark.range(1000).repartition(5), [desc("id")])
    assert collect_sorted_rows(indexed_df) == [
        (number, 999 - number) for number in range(1000)
    ]


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        (301, 300),
        (300, 301),
        (302, 301),
        (400, 400),
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, "one int, other int")
    )
    assert collect_sorted_rows(components_df) == [
        *[(node, 0) for node in range(200)],
        (300, 300),
        (301, 300),
        (302, 300),
    ]
