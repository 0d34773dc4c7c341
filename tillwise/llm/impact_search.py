"""Exact top-k inner product search by score-at-a-time traversal of an impact-ordered index (Anh and Moffat, 2006).

Each vector component is a posting whose impact is its magnitude quantized to one of a few levels. Postings with the
same dimension, sign and level form a segment. Segments are added to the accumulators in descending level order. An
accumulator's remaining error is bounded by the query's norm times the norm of the vector's unprocessed residual.
A query terminates only once these bounds prune all but a few vectors from its top k, or when no segments remain.
The remaining candidates are then rescored exactly.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, lit, pmod, sequence, size, transform

from tillwise.llm.tasks import compute_num_partitions, materialize_to_storage
from tillwise.llm.vectors import (
    Vectors,
    filter_finite_vectors,
    search_in_blocks,
    squared_norm,
    get_max_dimension,
)

SCALE = 256

# Approximate number of vector components per index shard and per query block.
COMPONENTS_PER_PARTITION = 2**19

_LEVELS = 32
_PRUNING_LEVELS = (8, 4, 2, 1)
_RESCORED_PER_RESULT = 16
_ACCUMULATORS_PER_STEP = 2**20
_MAX_SQUARED_LENGTH = 2.0**61


def quantize_vectors(df: DataFrame, scale: int = SCALE) -> DataFrame:
    """Apply ``filter_finite_vectors`` and quantize each component x to ``floor(scale * x)``.

    Vectors with norms so large that their inner products could overflow 64 bits are also dropped.
    """
    scaled_df = filter_finite_vectors(df).withColumn(
        "embedding", transform("embedding", lambda component: component * scale)
    )
    in_range_df = scaled_df.filter(squared_norm() < _MAX_SQUARED_LENGTH)
    return in_range_df.withColumn(
        "embedding", transform("embedding", lambda component: floor(component))
    )


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = SCALE,
    components_per_part: int = COMPONENTS_PER_PARTITION,
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and ``score`` of the top ``k`` integer inner products for each ``query_id``.

    Both inputs go through ``quantize_vectors``. A query never matches its own id and returns all vectors if there are
    fewer than ``k``. Ties are broken by the smaller id. Missing components are 0, so empty vectors score 0.
    """
    spark = vectors.sparkSession
    vectors = materialize_to_storage(quantize_vectors(vectors, scale))
    queries = materialize_to_storage(quantize_vectors(queries, scale))
    num_rows, max_dimension = vectors.agg(count("*"), F.max(size("embedding"))).first()
    rows_per_partition = components_per_part / (max_dimension or 1)
    num_shards = compute_num_partitions(spark, num_rows, rows_per_partition)

    def search_shard(shard: pa.Table, query_block: pa.Table) -> tuple:
        dimension = get_max_dimension(shard, query_block)
        results = ImpactIndex(Vectors.of(shard, dimension)).search(
            Vectors.of(query_block, dimension), k
        )
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    sharded_vectors = vectors.withColumn("shard", pmod(F.hash("vec_id"), num_shards))
    routed_queries = queries.withColumn("shards", sequence(lit(0), lit(num_shards - 1)))
    return search_in_blocks(
        sharded_vectors, routed_queries, rows_per_partition, search_shard, pa.int64(), k
    )


class ImpactIndex:
    """Impact-ordered index over one shard of integer vectors, which must be sorted by ascending id."""

    def __init__(self, vectors: Vectors):
        self.ids, self.matrix = vectors
        self.step = max(1, math.ceil(np.abs(self.matrix).max(initial=0) / _LEVELS))
        impacts = np.rint(self.matrix / self.step).astype(np.int8)

        self.segments: dict[int, list] = {level: [] for level in range(_LEVELS, 0, -1)}
        for dimension, column in enumerate(impacts.T):
            order = np.argsort(column, kind="stable")
            values, starts = np.unique(column[order], return_index=True)
            for impact, postings in zip(
                values.tolist(), np.split(order, starts[1:]), strict=True
            ):
                if impact:
                    self.segments[abs(impact)].append(
                        (dimension, impact * self.step, postings)
                    )

        dequantized = impacts * float(self.step)
        self.longest = np.linalg.norm(dequantized, axis=1).max()
        self.unprocessed = {
            level: np.linalg.norm(
                self.matrix - dequantized * (np.abs(impacts) >= level), axis=1
            )
            for level in _PRUNING_LEVELS
        }

    def search(self, queries: Vectors, k: int) -> Iterator[tuple]:
        """Yield each query's id (repeated per result), its top-k vector ids and their exact scores."""
        batch_size = max(1, _ACCUMULATORS_PER_STEP // len(self.ids))
        for start in range(0, len(queries.ids), batch_size):
            query_ids = queries.ids[start : start + batch_size]
            query_matrix = queries.matrix[start : start + batch_size]
            for query_index, candidates in self.possible_members(
                Vectors(query_ids, query_matrix), k
            ):
                scores = self.matrix[candidates] @ query_matrix[query_index]
                top_k = np.argsort(-scores, kind="stable")[:k]
                yield np.full(len(top_k), query_ids[query_index]), self.ids[
                    candidates[top_k]
                ], scores[top_k]

    def possible_members(
        self, queries: Vectors, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and remaining top-k candidate rows as soon as the query can terminate."""
        query_norms = np.linalg.norm(queries.matrix, axis=1)
        dtype = (
            np.int32
            if (query_norms.max() + 1) * (self.longest + 1) < 2**31
            else np.int64
        )
        active = np.arange(len(query_norms))
        weights = np.ascontiguousarray(queries.matrix.T, dtype)
        accumulators = np.zeros((len(self.ids), len(active)), dtype)
        for level, segments in self.segments.items():
            for dimension, impact, postings in segments:
                accumulators[postings] += impact * weights[dimension]
            if level in self.unprocessed:
                is_candidate = self._not_ruled_out(
                    accumulators.T, queries.ids[active], query_norms[active], level, k
                )
                is_done = (
                    np.count_nonzero(is_candidate, axis=1) <= _RESCORED_PER_RESULT * k
                ) | (level == 1)
                yield from zip(
                    active[is_done].tolist(),
                    map(np.flatnonzero, is_candidate[is_done]),
                    strict=True,
                )
                if is_done.all():
                    return
                active = active[~is_done]
                weights = weights.compress(~is_done, axis=1)
                accumulators = accumulators.compress(~is_done, axis=1)

    def _not_ruled_out(
        self,
        partial_scores: np.ndarray,
        query_ids: np.ndarray,
        query_norms: np.ndarray,
        level: int,
        k: int,
    ) -> np.ndarray:
        """Return a per-query mask of the rows whose score upper bound reaches the k-th highest lower bound."""
        tolerance = 1e-12 * (self.longest + self.unprocessed[level])
        max_error = np.outer(query_norms, self.unprocessed[level] + tolerance)
        partial_scores = np.ascontiguousarray(partial_scores)
        is_not_self = query_ids[:, None] != self.ids
        lower_bounds = np.where(is_not_self, partial_scores - max_error, -np.inf)
        kth = max(len(self.ids) - k, 0)
        lower_bounds.partition(kth, axis=1)
        return is_not_self & (partial_scores + max_error >= lower_bounds[:, kth, None])
