"""Approximate maximum inner product search with adaptive dimension sampling (Gao and Long, 2023).

Vectors are augmented with one dimension that equalizes their norms, so the largest inner product corresponds to the
smallest distance. They are then randomly rotated, assigned to the inverted list of their nearest centroid, and split
into column blocks. After a random rotation, the fraction of a squared distance in the leading columns follows a known
beta distribution. After each block, a hypothesis test uses this to prune candidates that are unlikely to beat the
query's k-th best score. The remaining candidates are scored exactly on the original vectors.

The number of lists to probe depends on the data, so it is tuned by measuring recall against brute force. If recall is
too low on a separate sample of queries, the search is retried with more probes and less pruning.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from tillwise.llm.arrays import (
    TopK,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    normalize_rows,
)
from tillwise.llm.tasks import (
    compute_num_partitions,
    broadcast_model,
    materialize_to_storage,
    with_computed_columns,
)
from tillwise.llm.vectors import (
    Vectors,
    filter_finite_vectors,
    search_in_blocks,
    squared_norm,
)
from tillwise.operators.ranking import top_n

log = logging.getLogger(__name__)

_PAIRS_PER_STEP = 2**17
_KMEANS_ITERATIONS = 8
_SAMPLE_ROWS_PER_LIST = 16

# Partial distances are computed in single precision and may be overestimated by this much.
_ROUNDING_TOLERANCE = 4e-6


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching a ``VectorIndex``.

    Centroids are fitted on at most ``sample_rows`` vectors, and recall is measured on ``recall_queries`` queries.
    Queries probe enough lists to cover the fraction ``list_recall`` of the true neighbours. Each hypothesis test
    prunes a true neighbour with probability at most ``significance``. A shard or query block holds about
    ``components_per_part`` vector components. ``min_recall`` is the recall target for ``checked_search``.
    """

    sample_rows: int = 32_768
    recall_queries: int = 512
    min_recall: float = 0.9
    list_recall: float = 0.96
    significance: float = 0.005
    block_columns: int = 16
    components_per_part: int = 2**21
    seed: int = 0


@dataclass(frozen=True)
class VectorTransform:
    """Maps vectors of dimension ``width`` and norm at most ``radius`` to rotated unit vectors."""

    width: int
    radius: float
    rotation: np.ndarray

    def of_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Transform indexed vectors: scale them, append a component that makes their norm 1, and rotate."""
        scaled = matrix / self.radius
        return (
            np.column_stack(
                [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
            )
            @ self.rotation
        )

    def of_queries(self, matrix: np.ndarray) -> np.ndarray:
        """Normalize and rotate query vectors, treating the extra component as 0."""
        return normalize_rows(matrix) @ self.rotation[:-1]

    def matrix(self, embeddings: pa.Array) -> np.ndarray:
        """Convert an Arrow array of embeddings to a matrix with ``width`` columns."""
        return Vectors.of(
            pa.table({"vec_id": np.arange(len(embeddings)), "embedding": embeddings}),
            self.width,
        ).matrix


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index.

    ``rows`` holds the materialized vectors with their ``list`` and ``rotated`` columns. ``centres`` and ``sizes``
    hold the centroid and row count of each inverted list.
    """

    rows: DataFrame
    space: VectorTransform
    centres: np.ndarray
    sizes: np.ndarray
    settings: SearchSettings

    @classmethod
    def build(
        cls, vectors_df: DataFrame, settings: SearchSettings = SearchSettings()
    ) -> "VectorIndex":
        """Index the vectors that pass ``filter_finite_vectors`` and whose squared norm is a nonzero, finite double."""
        valid_df = materialize_to_storage(_filter_valid_vectors(vectors_df))
        num_vectors, width, max_squared_norm = valid_df.agg(
            count("*"), F.max(F.size("embedding")), F.max(squared_norm())
        ).first()
        rng, width = np.random.default_rng(settings.seed), width or 1
        transform = VectorTransform(
            width,
            math.sqrt(max_squared_norm or 1),
            np.linalg.qr(rng.normal(size=(width + 1, width + 1)))[0],
        )
        sample = transform.of_rows(
            _sample_vectors(valid_df, settings.sample_rows, width).matrix
        )
        centroids = _fit_centroids(
            sample,
            max(1, min(math.isqrt(num_vectors), len(sample) // _SAMPLE_ROWS_PER_LIST)),
            rng,
        )
        model = broadcast_model(vectors_df.sparkSession, (transform, centroids))

        def assign_to_lists(embeddings: pa.Array) -> list:
            local_transform, local_centroids = model.value
            rotated = local_transform.of_rows(local_transform.matrix(embeddings))
            rotated_array = to_list_array(
                rotated.astype(np.float32).ravel(), np.full(len(rotated), width + 1)
            )
            return [np.argmax(rotated @ local_centroids.T, axis=1), rotated_array]

        index_df = materialize_to_storage(
            with_computed_columns(
                valid_df,
                col("embedding"),
                "list int, rotated array<float>",
                assign_to_lists,
            )
        )
        sizes = np.zeros(len(centroids), np.int64)
        for list_id, size in index_df.groupBy("list").count().collect():
            sizes[list_id] = size
        return cls(index_df, transform, centroids, sizes, settings)

    def search(
        self, queries_df: DataFrame, k: int, num_probes: int | None = None
    ) -> DataFrame:
        """Return the ``rank``, ``vec_id`` and exact ``score`` of the ``k`` nearest vectors found per ``query_id``.

        Queries are validated like the indexed vectors and padded with zeros. Self-matches are excluded, all other
        vectors are returned if there are fewer than ``k``, and ties are broken by the smaller id. ``num_probes``
        defaults to the smallest value that reaches the target recall on a sample of these queries.
        """
        queries_df = materialize_to_storage(self._conformed(queries_df))
        return self._probe(
            queries_df,
            k,
            num_probes or self._probes_needed(queries_df, k),
            self.settings,
        )

    def checked_search(self, queries_df: DataFrame, k: int) -> tuple[DataFrame, float]:
        """Search as in ``search`` and return the materialized results with their measured ``recall``.

        While recall is below ``min_recall``, retry with twice the probes and a lower significance level. If it is
        still too low after probing every list, log a warning and return that result.
        """
        queries_df = materialize_to_storage(self._conformed(queries_df))
        settings = self.settings
        num_probes = self._probes_needed(queries_df, k)
        while True:
            results_df = materialize_to_storage(
                self._probe(queries_df, k, num_probes, settings)
            )
            recall = self.recall(queries_df, results_df, k)
            if recall >= settings.min_recall:
                return results_df, recall
            log.warning(
                "probing %d of %d lists gives a recall of only %.3f",
                num_probes,
                len(self.sizes),
                recall,
            )
            if num_probes == len(self.sizes):
                return results_df, recall
            num_probes = min(2 * num_probes, len(self.sizes))
            settings = replace(settings, significance=settings.significance / 10)

    def recall(self, queries_df: DataFrame, results_df: DataFrame, k: int) -> float:
        """Measure recall@k of ``results_df`` on a query sample drawn separately from the tuning sample."""
        sample = _sample_vectors(
            self._conformed(queries_df),
            self.settings.recall_queries,
            self.space.width,
            draw=1,
        )
        ground_truth = (
            self._brute_force(sample, k).select("query_id", "vec_id").toArrow()
        )
        hits_df = results_df.join(
            broadcast(results_df.sparkSession.createDataFrame(ground_truth)),
            ground_truth.column_names,
        )
        return hits_df.count() / len(ground_truth) if len(ground_truth) else 1.0

    def _probe(
        self, queries_df: DataFrame, k: int, num_probes: int, settings: SearchSettings
    ) -> DataFrame:
        spark = queries_df.sparkSession
        transform = self.space
        sizes = self.sizes

        # Concatenate the inverted lists and split them into equal-sized shards, so a large list spans several.
        rows_per_partition = settings.components_per_part / transform.width
        rows_per_shard = max(
            1,
            math.ceil(
                sizes.sum()
                / compute_num_partitions(spark, sizes.sum(), rows_per_partition)
            ),
        )
        offsets = lengths_to_offsets(sizes)
        model = broadcast_model(spark, (transform, self.centres))
        list_ranges_df = spark.createDataFrame(
            pa.table(
                {"list": np.arange(len(sizes)), "start": offsets[:-1], "size": sizes}
            )
        )
        position = col("start") + pmod(xxhash64("vec_id"), greatest("size", lit(1)))
        index_df = self.rows.join(broadcast(list_ranges_df), "list").withColumn(
            "shard", (position / rows_per_shard).cast("int")
        )

        def route_queries(embeddings: pa.Array) -> list:
            local_transform, centroids = model.value
            ranked = _rank_inverted_lists(
                local_transform.of_queries(local_transform.matrix(embeddings)),
                centroids,
            )
            rows_before = np.cumsum(sizes[ranked], axis=1) - sizes[ranked]
            probe_mask = ((np.arange(len(sizes)) < num_probes) | (rows_before <= k)) & (
                sizes[ranked] > 0
            )
            list_ids = ranked[probe_mask]
            lists_per_query = probe_mask.sum(axis=1)
            return [
                to_list_array(list_ids.astype(np.int32), lists_per_query),
                _shards_to_probe(list_ids, lists_per_query, offsets, rows_per_shard),
            ]

        def scan_shard(shard: pa.Table, block: pa.Table) -> tuple:
            return ShardScan(shard, block, model.value[0], k, settings).run()

        routed_df = materialize_to_storage(
            with_computed_columns(
                queries_df,
                col("embedding"),
                "lists array<int>, shards array<int>",
                route_queries,
            )
        )
        rows_per_block = settings.components_per_part / (transform.width + num_probes)
        return search_in_blocks(
            index_df.drop("start", "size"),
            routed_df,
            rows_per_block,
            scan_shard,
            pa.float64(),
            k,
        )

    def _conformed(self, queries_df: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries_df).withColumn(
            "embedding", F.slice("embedding", 1, self.space.width)
        )

    def _probes_needed(self, queries_df: DataFrame, k: int) -> int:
        sample = _sample_vectors(
            queries_df, self.settings.recall_queries, self.space.width
        )
        ground_truth = self._brute_force(sample, k).toArrow()
        list_ranks = np.argsort(
            _rank_inverted_lists(self.space.of_queries(sample.matrix), self.centres),
            axis=1,
        )
        required_ranks = list_ranks[
            np.searchsorted(sample.ids, ground_truth["query_id"].to_numpy()),
            ground_truth["list"].to_numpy(),
        ]
        return (
            1
            + int(
                np.quantile(required_ranks, self.settings.list_recall, method="higher")
            )
            if len(required_ranks)
            else 1
        )

    def _brute_force(self, sample: Vectors, k: int) -> DataFrame:
        """Scan all rows for the exact neighbours of a bounded query sample, including each neighbour's ``list``."""
        width = self.space.width
        broadcast_sample = broadcast_model(self.rows.sparkSession, sample)

        def find_top_k_per_batch(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_ids, query_matrix = broadcast_sample.value
            for batch in filter(len, batches):
                batch = batch.sort_by("vec_id")
                vectors = Vectors.of(batch, width)
                top_k = TopK(len(query_ids), k)
                chunk_size = max(k + 1, _PAIRS_PER_STEP // max(len(query_ids), 1))
                for start in range(0, len(batch), chunk_size):
                    scores = query_matrix @ vectors.matrix[start : start + chunk_size].T
                    is_candidate = (scores > top_k.bar[:, None]) & (
                        query_ids[:, None] != vectors.ids[start : start + chunk_size]
                    )
                    query_idx, row_idx = np.nonzero(is_candidate)
                    top_k.offer(query_idx, start + row_idx, scores[is_candidate])
                query_idx, ranks = np.nonzero(top_k.rows >= 0)
                neighbours = batch.select(["vec_id", "list"]).take(
                    top_k.rows[query_idx, ranks]
                )
                columns = [
                    *neighbours.columns,
                    query_ids[query_idx],
                    top_k.scores[query_idx, ranks],
                ]
                yield pa.record_batch(
                    columns, [*neighbours.column_names, "query_id", "score"]
                )

        schema = "vec_id bigint, list int, query_id bigint, score double"
        candidates_df = self.rows.select("vec_id", "list", "embedding").mapInArrow(
            find_top_k_per_batch, schema
        )
        return top_n(candidates_df, k, [desc("score"), "vec_id"], by=["query_id"])


class ShardScan:
    """Searches one shard, sorted by ascending id, for a block of queries that each specify the ``lists`` to probe."""

    def __init__(
        self,
        shard: pa.Table,
        block: pa.Table,
        transform: VectorTransform,
        k: int,
        settings: SearchSettings,
    ):
        self.rows = Vectors.of(shard, transform.width)
        self.queries = Vectors.of(block, transform.width)
        self.k, self.best = k, TopK(len(block), k)
        self.largest_scores = transform.radius * np.linalg.norm(
            self.queries.matrix, axis=1
        )
        self.row_lists = shard["list"].to_numpy()
        self.probed = block["lists"].combine_chunks()

        # Skip the last column block: candidates that reach it are scored on the original vectors.
        bounds = range(
            0, transform.width + 2 - settings.block_columns, settings.block_columns
        )
        rotated_rows = (
            pc.list_flatten(shard["rotated"]).to_numpy().reshape(len(shard), -1)
        )
        rotated_queries = transform.of_queries(self.queries.matrix).astype(np.float32)
        self.column_blocks = [
            (
                np.ascontiguousarray(rotated_queries[:, start:stop]),
                np.ascontiguousarray(rotated_rows[:, start:stop]),
                critical_norm_fraction(
                    stop, transform.width + 1, settings.significance
                ),
            )
            for start, stop in pairwise(bounds)
        ]

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, vector ids and scores of the top-k matches.

        Pruning requires a score threshold, so each query's nearest list is scanned first. In a large index that list
        may fill the whole shard, so it is scanned in slices of doubling size, each raising the threshold for the next.
        """
        list_ids = self.probed.flatten().to_numpy()
        in_shard = np.isin(list_ids, self.row_lists)
        list_ids = list_ids[in_shard]
        probe_query_idx = lengths_to_row_indices(
            pc.list_value_length(self.probed).to_numpy()
        )[in_shard]
        is_nearest = np.diff(probe_query_idx, prepend=-1) > 0
        rows_by_list = _group_by_key(np.arange(len(self.row_lists)), self.row_lists)
        for probe_mask, initial_size in (
            (is_nearest, 2 * self.k),
            (~is_nearest, len(self.row_lists)),
        ):
            for list_id, query_idx in _group_by_key(
                probe_query_idx[probe_mask], list_ids[probe_mask]
            ).items():
                for row_idx in _doubling_slices(rows_by_list[list_id], initial_size):
                    chunk_size = max(1, _PAIRS_PER_STEP // len(row_idx))
                    for start in range(0, len(query_idx), chunk_size):
                        self._score(
                            *self.survivors(
                                query_idx[start : start + chunk_size], row_idx
                            )
                        )
        query_idx, ranks = np.nonzero(self.best.rows >= 0)
        return (
            self.queries.ids[query_idx],
            self.rows.ids[self.best.rows[query_idx, ranks]],
            self.best.scores[query_idx, ranks],
        )

    def survivors(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of the pairs that pass every pruning test."""
        with np.errstate(divide="ignore", invalid="ignore"):
            max_distances = np.nan_to_num(
                2 - 2 * self.best.bar[query_idx] / self.largest_scores[query_idx],
                nan=np.inf,
            )
        if not self.column_blocks:
            return np.repeat(query_idx, len(candidate_idx)), np.tile(
                candidate_idx, len(query_idx)
            )

        # The first test applies to every pair, so compute its distances with a single matrix product.
        (query_columns, row_columns, critical_fraction), *remaining_blocks = (
            self.column_blocks
        )
        left = query_columns[query_idx]
        right = row_columns[candidate_idx]
        distances = (
            np.square(left).sum(axis=1)[:, None]
            + np.square(right).sum(axis=1)
            - 2 * left @ right.T
        )
        query_pos, row_idx = np.nonzero(
            distances
            <= critical_fraction * max_distances[:, None] + _ROUNDING_TOLERANCE
        )
        query_idx, row_idx, max_distances, distances = (
            query_idx[query_pos],
            candidate_idx[row_idx],
            max_distances[query_pos],
            distances[query_pos, row_idx],
        )
        for query_columns, row_columns, critical_fraction in remaining_blocks:
            differences = query_columns.take(query_idx, axis=0)
            differences -= row_columns.take(row_idx, axis=0)
            distances += np.einsum("ij,ij->i", differences, differences)
            keep_idx = np.flatnonzero(
                distances <= critical_fraction * max_distances + _ROUNDING_TOLERANCE
            )
            query_idx = query_idx[keep_idx]
            row_idx = row_idx[keep_idx]
            max_distances = max_distances[keep_idx]
            distances = distances[keep_idx]
        return query_idx, row_idx

    def _score(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        not_self_match = self.queries.ids[query_idx] != self.rows.ids[row_idx]
        query_idx, row_idx = query_idx[not_self_match], row_idx[not_self_match]
        scores = np.empty(len(row_idx))
        chunk_size = max(1, _PAIRS_PER_STEP // self.rows.matrix.shape[1])
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(row_idx), chunk_size)
        ):
            products = self.queries.matrix.take(
                query_idx[chunk], axis=0
            ) * self.rows.matrix.take(row_idx[chunk], axis=0)
            scores[chunk] = products.sum(axis=1)
        self.best.offer(query_idx, row_idx, scores)


def critical_norm_fraction(
    prefix_dims: int, total_dims: int, significance: float
) -> float:
    """Return the critical value for the fraction of a squared norm in the first ``prefix_dims`` dimensions.

    A randomly rotated vector exceeds this fraction with probability at most ``significance``.
    """
    fractions = np.linspace(0, 1, 4097)
    midpoints = (fractions[:-1] + fractions[1:]) / 2
    log_density = (prefix_dims / 2 - 1) * np.log(midpoints) + (
        (total_dims - prefix_dims) / 2 - 1
    ) * np.log1p(-midpoints)
    unnormalized_cdf = np.cumsum(np.exp(log_density - log_density.max()))
    return fractions[
        1 + np.searchsorted(unnormalized_cdf, (1 - significance) * unnormalized_cdf[-1])
    ].item()


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    return filter_finite_vectors(vectors_df).filter(
        squared_norm().between(5e-324, np.finfo(float).max.item())
    )


def _sample_vectors(
    vectors_df: DataFrame, limit: int, width: int, draw: int = 0
) -> Vectors:
    """Sample at most ``limit`` vectors by id hash, salted with ``draw``, and return them sorted by id."""
    sampled_ids_df = (
        vectors_df.select("vec_id")
        .orderBy(xxhash64(lit(draw), "vec_id"), "vec_id")
        .limit(limit)
    )
    return Vectors.of(
        vectors_df.join(broadcast(sampled_ids_df), "vec_id")
        .toArrow()
        .sort_by("vec_id"),
        width,
    )


def _fit_centroids(
    sample: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids with spherical k-means, initialized from distinct sample points."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = rng.permutation(np.unique(sample, axis=0))[:num_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        chunks = np.array_split(sample, math.ceil(len(sample) / 2048))
        assignments = np.concatenate(
            [np.argmax(points @ centroids.T, axis=1) for points in chunks]
        )
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in sample.T]
        )
        centroids = normalize_rows(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
    return centroids


def _rank_inverted_lists(
    rotated_queries: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return np.argsort(-rotated_queries @ centroids.T, axis=1, kind="stable")


def _shards_to_probe(
    list_ids: np.ndarray,
    lists_per_query: np.ndarray,
    offsets: np.ndarray,
    rows_per_shard: int,
) -> pa.Array:
    """For each query, return the distinct shards that overlap its probed lists."""
    first_shards = offsets[list_ids] // rows_per_shard
    num_shards = offsets[-1] // rows_per_shard + 1
    shards_per_list = (offsets[list_ids + 1] - 1) // rows_per_shard - first_shards + 1
    pair_keys = np.unique(
        np.repeat(lengths_to_row_indices(lists_per_query), shards_per_list) * num_shards
        + concat_ranges(first_shards, shards_per_list)
    )
    return to_list_array(
        (pair_keys % num_shards).astype(np.int32),
        np.bincount(pair_keys // num_shards, minlength=len(lists_per_query)),
    )


def _doubling_slices(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    start = 0
    while start < len(values):
        yield values[start : start + size]
        start, size = start + size, 2 * size


def _group_by_key(values: np.ndarray, keys: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(
        zip(unique_keys.tolist(), np.split(values[order], starts)[1:], strict=True)
    )
