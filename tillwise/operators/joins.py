"""Skew-resistant joins for data in which one key accounts for a large share of the rows."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    last,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.operators.ranking import range_partition
from tillwise.runtime import (
    materialize,
    materialize_as_table,
    get_shuffle_partitions,
    make_unique_name,
)

BROADCAST_BYTES_CONF_KEY = "spark.tillwise.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# A key is hot if its row count exceeds both this minimum and this fraction of an average shuffle partition.
MIN_HOT_KEY_ROWS = 100
HOT_KEY_PARTITION_FRACTION = 0.25

# Upper bound on the size of a 64-bit mask and its slot number in a broadcast hash table.
BLOOM_MASK_BYTES = 80


def join_dimension(
    facts: DataFrame, dimension: DataFrame, *key: str, uses: str | None = None
) -> DataFrame:
    """Left-join a ``dimension`` that is unique on ``key``, using null-safe equality.

    If the dimension's estimated size fits ``spark.tillwise.broadcastBytes``, it is broadcast and the facts are not
    shuffled. Otherwise a skew-aware shuffle join is used. Either way, the facts are computed only once.

    ``uses`` optionally names a dimension column with the fact count per key, which is dropped from the result. If
    given, a single salted join is used. Otherwise the facts are materialized and counted to detect hot keys, and
    only rows with cold keys are shuffled.
    """
    return prepare_dimension_join(dimension, *key, uses=uses)(facts)


def prepare_dimension_join(
    dimension: DataFrame, *key: str, uses: str | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``join_dimension`` for batches of facts, materializing and sizing the dimension only once."""
    max_bytes = _get_broadcast_threshold(dimension)
    dimension = materialize(dimension)
    values = dimension.drop(uses) if uses else dimension
    if _bytes(values) <= max_bytes:
        return lambda facts: _null_safe_join(facts, broadcast(values), key)
    if uses:
        hot_keys = _find_hot_keys(dimension.select(*key, col(uses).alias("_uses")))
        return lambda facts: _salted_join(facts, values, key, hot_keys)
    return lambda facts: _split_join(
        materialize_as_table(facts), values, key, max_bytes
    )


def join_dimension_with_rescan(
    facts: DataFrame, dimension: DataFrame, *key: str, uses: str | DataFrame
) -> DataFrame:
    """Join like ``join_dimension``, for facts that are cheaper to scan twice than to shuffle, such as a stored table.

    If the dimension is too large to broadcast, its most referenced rows are broadcast up to the threshold and the
    remaining keys use a salted join. ``uses`` is either the dimension column with the fact count per key, or a
    DataFrame of the facts' keys, which is counted only if needed.
    """
    max_bytes = _get_broadcast_threshold(dimension)
    dimension = materialize(dimension)
    values = dimension.drop(uses) if isinstance(uses, str) else dimension
    if _bytes(values) <= max_bytes:
        return _null_safe_join(facts, broadcast(values), key)
    if isinstance(uses, str):
        dim_with_counts = dimension.withColumnRenamed(uses, "_uses")
    else:
        dim_with_counts = materialize(
            _null_safe_join(
                uses.groupBy(*key).agg(count("*").alias("_uses")),
                values.hint("merge"),
                key,
            )
        )

    def join_with_salting(rows: DataFrame, dim_subset: DataFrame) -> DataFrame:
        return _salted_join(
            rows,
            dim_subset.drop("_uses"),
            key,
            _find_hot_keys(dim_subset.select(*key, "_uses")),
        )

    # The unpartitioned window stays small: it has one row per distinct count, at most about sqrt(2n) for n facts.
    bytes_by_count = dim_with_counts.groupBy("_uses").agg(
        F.sum(_estimate_row_bytes(values)).alias("_bytes")
    )
    cumulative_bytes = bytes_by_count.withColumn(
        "_bytes", F.sum("_bytes").over(Window.orderBy(desc("_uses")))
    )
    count_cutoff = (
        cumulative_bytes.filter(col("_bytes") <= max_bytes)
        .agg(F.min("_uses"))
        .first()[0]
    )
    if count_cutoff is None:
        return join_with_salting(facts, dim_with_counts)
    broadcast_dim = dim_with_counts.filter(col("_uses") >= count_cutoff).drop("_uses")
    shuffle_dim = dim_with_counts.filter(col("_uses") < count_cutoff)
    shuffle_facts = _null_safe_join(
        facts, broadcast(broadcast_dim.select(*key)), key, "left_anti"
    )
    return _null_safe_join(facts, broadcast(broadcast_dim), key, "inner").unionByName(
        join_with_salting(shuffle_facts, shuffle_dim)
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` on all columns of ``keys``, with the same skew handling as ``join_dimension``.

    If ``keys`` is too large to broadcast, a Bloom filter prunes rows before they are materialized or shuffled.
    """
    key = keys.columns
    max_bytes = _get_broadcast_threshold(keys)
    distinct_keys = materialize(keys.distinct().withColumn("_wanted", lit(True)))
    if _bytes(distinct_keys) <= max_bytes:
        joined = _null_safe_join(rows, broadcast(distinct_keys), key)
    else:
        candidates = materialize_as_table(
            _apply_bloom_filter(rows, distinct_keys.select(*key), max_bytes)
        )
        joined = _split_join(candidates, distinct_keys, key, max_bytes)
    return joined.filter("_wanted").drop("_wanted")


def join_nearest(
    events: DataFrame, readings: DataFrame, key: str, time: str, tiebreaker: str
) -> DataFrame:
    """Join each event to the reading with the same key that is nearest in ``time``, in either direction.

    Ties go to the lowest ``tiebreaker``; unmatched events get nulls. Event and reading timestamps are
    range-partitioned, and each partition is seeded with the closest reading beyond each boundary. This spreads
    hot keys across partitions and avoids a per-key cross join.
    """
    value_cols = [
        name for name in readings.columns if name not in (key, time, tiebreaker)
    ]
    reading_structs = readings.select(
        key, time, struct(time, tiebreaker, *value_cols).alias("_reading")
    )
    timestamps = reading_structs.unionByName(
        events.select(key, time), allowMissingColumns=True
    )
    timeline = range_partition(
        timestamps.groupBy(key, time).agg(F.min("_reading").alias("_reading")),
        [key, time],
    )

    preceding_window = Window.partitionBy(key).rowsBetween(
        Window.unboundedPreceding, -1
    )
    adjacent_readings = array(
        F.max("closing").over(preceding_window.orderBy("_range")),
        F.min("opening").over(preceding_window.orderBy(desc("_range"))),
    )
    boundary_readings = (
        timeline.groupBy(key, "_range")
        .agg(F.min("_reading").alias("opening"), F.max("_reading").alias("closing"))
        .withColumn("around", adjacent_readings)
        .select(key, "_range", explode(array_compact("around")).alias("_reading"))
        .withColumn(time, col("_reading")[time])
    )

    def get_last_reading(order: Column) -> Column:
        return last("_reading", ignorenulls=True).over(
            Window.partitionBy(key, "_range").orderBy(order)
        )

    before, after = col("_before"), col("_after")
    gap_before = col(time) - before[time]
    gap_after = after[time] - col(time)
    prefer_after = (
        before.isNull()
        | (gap_after < gap_before)
        | ((gap_after == gap_before) & (after[tiebreaker] < before[tiebreaker]))
    )
    nearest_readings = (
        timeline.unionByName(boundary_readings, allowMissingColumns=True)
        .withColumns(
            {
                "_before": get_last_reading(asc(time)),
                "_after": get_last_reading(desc(time)),
            }
        )
        .dropna(subset="_serial")
        .withColumn("_nearest", when(prefer_after, after).otherwise(before))
        .select(key, time, *[f"_nearest.{name}" for name in value_cols])
    )
    return join_dimension(events, nearest_readings, key, time)


def join_as_of(
    events: DataFrame, readings: DataFrame, key: Sequence[str], time: str
) -> DataFrame:
    """Join each event to its key's latest reading at or before ``time``, as a ``latest`` struct of non-key columns.

    Timestamp ties go to the reading with the greatest values, compared in column order. As in ``join_nearest``,
    hot keys are spread across range partitions, each seeded with the latest reading before it.
    """
    reading = struct(time, *readings.drop(*key, time).columns).alias("latest")
    timestamps = readings.select(*key, time, reading).unionByName(
        events.select(*key, time), allowMissingColumns=True
    )
    agg_exprs = F.max("latest").alias("latest"), count_if(isnull("latest")).alias(
        "_events"
    )
    timeline = range_partition(
        timestamps.groupBy(*key, time).agg(*agg_exprs), [*key, time]
    )

    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_readings = (
        timeline.groupBy(*key, "_range")
        .agg(F.max("latest").alias("latest"))
        .withColumn("latest", F.max("latest").over(preceding_window))
        .dropna(subset="latest")
    )
    latest_readings = (
        timeline.unionByName(boundary_readings, allowMissingColumns=True)
        .withColumn(
            "latest",
            F.max("latest").over(Window.partitionBy(*key, "_range").orderBy(time)),
        )
        .filter(col("_events") > 0)
    )
    return join_dimension(
        events,
        latest_readings.select(*key, time, "latest", "_events"),
        *key,
        time,
        uses="_events",
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    right_aliases = {name: make_unique_name("right") for name in key}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def _bytes(df: DataFrame) -> int:
    return df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate an upper bound on a row's size in a broadcast hash table."""
    string_sizes = [
        octet_length(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    nested_sizes = [
        8 * octet_length(to_json(name)).cast("bigint")
        for name, dtype in df.dtypes
        if dtype.endswith(">")
    ]
    return reduce(
        add,
        map(zeroifnull, string_sizes + nested_sizes),
        lit(32 + 24 * len(df.columns)).cast("bigint"),
    )


def _apply_bloom_filter(rows: DataFrame, keys: DataFrame, max_bytes: int) -> DataFrame:
    """Prefilter ``rows`` with a Bloom filter of ``keys``, broadcast as a table of at most ``max_bytes``.

    Each key's hash selects one mask and three bits in it, so false positives are possible. Equal values of
    different types hash differently, so filtering is skipped if the key types do not match.
    """
    num_slots = max_bytes // BLOOM_MASK_BYTES
    key_hash = xxhash64(*keys.columns)
    if num_slots < 1 or rows.select(*keys.columns).dtypes != keys.dtypes:
        return rows
    bit_positions = [
        (shiftrightunsigned(key_hash, shift) % 64).cast("int") for shift in (46, 52, 58)
    ]
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    slot = pmod(key_hash, lit(num_slots))
    bits = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    masks = keys.groupBy(slot.alias("_slot")).agg(bit_or(bits).alias("_mask"))
    might_contain = (slot == col("_slot")) & (col("_mask").bitwiseAND(bits) == bits)
    return rows.join(broadcast(masks), might_contain, "left_semi")


def _find_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Return the keys whose ``_uses`` count requires multiple ``_salts``, at most a few per shuffle partition."""
    row_count = col("_uses")
    fraction_per_salt = HOT_KEY_PARTITION_FRACTION / get_shuffle_partitions(
        key_counts.sparkSession
    )
    rows_per_salt = greatest(
        lit(MIN_HOT_KEY_ROWS),
        key_counts.agg(F.sum(row_count) * fraction_per_salt).scalar(),
    )
    return (
        key_counts.withColumn("_salts", ceil(row_count / rows_per_salt))
        .filter(col("_salts") > 1)
        .drop("_uses")
    )


def _salted_join(
    facts: DataFrame, values: DataFrame, key: Sequence[str], hot: DataFrame
) -> DataFrame:
    """Left-join after salting hot-key facts by source partition ID and replicating their dimension rows per salt."""
    num_salts_col = make_unique_name("salts")
    salt_col = make_unique_name("salt")
    hot = broadcast(materialize(hot.withColumnRenamed("_salts", num_salts_col)))
    num_salts = coalesce(num_salts_col, lit(1))
    salted_facts = (
        _null_safe_join(facts, hot, key)
        .withColumn(salt_col, spark_partition_id() % num_salts)
        .drop(num_salts_col)
    )
    replicated_dim = (
        _null_safe_join(values, hot, key)
        .withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
        .drop(num_salts_col)
    )
    return _null_safe_join(
        salted_facts, replicated_dim.hint("merge"), [*key, salt_col]
    ).drop(salt_col)


def _split_join(
    facts: DataFrame, values: DataFrame, key: Sequence[str], max_bytes: int
) -> DataFrame:
    """Broadcast-join the hottest keys that fit in ``max_bytes`` and sort-merge join the remaining materialized facts."""
    hot_keys = _find_hot_keys(
        materialize(facts.groupBy(*key).agg(count("*").alias("_uses")))
    )
    broadcast_dim = materialize(
        _null_safe_join(hot_keys, values.hint("merge"), key)
        .withColumn(
            "_bytes",
            F.sum(_estimate_row_bytes(values)).over(
                Window.orderBy(desc("_salts"), *key)
            ),
        )
        .filter(col("_bytes") <= max_bytes)
        .select(*values.columns)
    )
    shuffle_facts = _null_safe_join(
        facts, broadcast(broadcast_dim.select(*key)), key, "left_anti"
    )
    return _null_safe_join(facts, broadcast(broadcast_dim), key, "inner").unionByName(
        _null_safe_join(shuffle_facts, values.hint("merge"), key)
    )
