"""Shared vector search utilities: input filtering, cogrouping of query blocks with index shards, and top-k ranking."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.operators.joins import prepare_dimension_join
from tillwise.operators.ranking import top_n

# Takes an index shard and a query block; returns the query_id, vec_id and score arrays of the top matches.
ShardSearch = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]


class Vectors(NamedTuple):
    """The ``vec_id`` and ``embedding`` columns as a NumPy ``ids`` array and a dense ``matrix``."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, dimension: int) -> "Vectors":
        """Convert Arrow data, preserving row order and zero-padding vectors shorter than ``dimension``."""
        components = pc.list_flatten(table["embedding"]).to_numpy()
        matrix = np.zeros((len(table), dimension), components.dtype)
        matrix[
            np.arange(dimension)
            < pc.list_value_length(table["embedding"]).to_numpy()[:, None]
        ] = components
        return cls(table["vec_id"].to_numpy(), matrix)


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return one ``embedding`` of finite doubles per ``vec_id``, dropping all other columns.

    Rows with a null id, a null vector, or a null or non-finite component are removed. Duplicate ids are
    deduplicated by keeping the lexicographically greatest vector.
    """
    typed = df.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return (
        typed.dropna()
        .filter(is_finite)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def squared_norm() -> Column:
    """Return the squared L2 norm of the ``embedding`` column, an array of doubles."""
    return aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x)


def get_max_dimension(*tables: pa.Table | pa.RecordBatch) -> int:
    """Return the maximum embedding dimension across the tables."""
    return max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 0
        for table in tables
    )


def search_in_blocks(
    index: DataFrame,
    queries: DataFrame,
    block_rows: float,
    search: ShardSearch,
    score_type: pa.DataType,
    k: int,
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and ``score`` of the top ``k`` matches per ``query_id``; lower ids win ties.

    Each index row has a ``shard``, and each query lists the ``shards`` to probe. A shard's queries are
    hash-partitioned into blocks of about ``block_rows``, and a task searches the shard for one block. Neither side is
    broadcast or fully loaded into memory, and a shard is replicated only once per query block. Scans the queries twice.
    """
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )

    def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        matches = (
            search(shard.sort_by("vec_id"), query_block)
            if len(shard) and len(query_block)
            else ([], [], [])
        )
        return pa.table(list(matches), schema=schema)

    probes = queries.withColumn("shard", explode("shards")).drop("shards")
    block_counts = probes.groupBy("shard").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    join_block_counts = prepare_dimension_join(block_counts, "shard")
    num_blocks = col("blocks")
    replicas = join_block_counts(index).withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    probes = join_block_counts(probes).withColumn(
        "block", pmod(xxhash64("vec_id"), num_blocks)
    )
    cogrouped = (
        replicas.drop("blocks")
        .groupBy("shard", "block")
        .cogroup(probes.drop("blocks").groupBy("shard", "block"))
    )
    candidates = cogrouped.applyInArrow(search_block, from_arrow_schema(schema))
    ranked = top_n(candidates, k, [desc("score"), "vec_id"], by=["query_id"])
    return ranked.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")
