"""K-means for multiple values of k at once, with warm starts and the elbow method.

MLlib's ``KMeans`` supports neither initial centres nor restarts, and one poor initialization on data with
outliers distorts the whole cost curve. Initial centres are therefore chosen from multiple restarts on a small
summary of the points. Lloyd iterations then run as Spark aggregations over all points, with every k sharing each pass.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    sqrt,
    struct,
)

from tillwise import files
from tillwise.functions.geometry import nearest_index, squared_distances
from tillwise.operators.cells import CellStats, summarise_cells
from tillwise.runtime import (
    MAX_GROUPS,
    collect_bounded,
    persisted,
    ensure_min_partitions,
)
from tillwise.schemas import NO_SEGMENT

MAX_ITERATIONS = 300
RESTARTS = 10

# Number of summary cells used to choose initial centres, increased if needed to two per segment.
SUMMARY_CELLS = 512

_CENTRES_TYPE = "array<array<double>>"


@dataclass(frozen=True, eq=False)
class Centres:
    """Cluster centres in feature space, one per segment. Distance ties go to the segment listed first."""

    features: Sequence[str]
    segments: Sequence[int]
    positions: np.ndarray

    @classmethod
    def of_segments(
        cls, points: DataFrame, features: Sequence[str], segment_col: str = "segment"
    ) -> "Centres":
        """Compute each segment's centroid, in ascending segment order. Points with a null segment are ignored."""
        means = points.dropna(subset=segment_col).groupBy(segment_col).avg(*features)
        rows = sorted(collect_bounded(means, MAX_GROUPS, "segments"))
        return cls(
            features, [row[0] for row in rows], np.array([row[1:] for row in rows])
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the nearest ``segment`` and the Euclidean ``distance`` to it, or -1 and null if there are no centres."""
        segment = get(
            lit(list(self.segments)).cast("array<int>"),
            _nearest_centre_index("_squares"),
        )
        return (
            points.withColumn(
                "_squares",
                _squared_distances(
                    _to_sql_literal(self.positions.tolist(), _CENTRES_TYPE),
                    self.features,
                ),
            )
            .withColumn("segment", coalesce(segment, lit(NO_SEGMENT)))
            .withColumn("distance", sqrt(array_min("_squares")))
            .drop("_squares")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centres as JSON to the directory ``path``."""
        content = {
            "features": self.features,
            "segments": self.segments,
            "positions": self.positions.tolist(),
        }
        files.write_json(spark, f"{path}/centres.json", content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Centres":
        """Load centres written by ``save``."""
        content = files.read_json(spark, f"{path}/centres.json")
        return cls(
            content["features"], content["segments"], np.array(content["positions"])
        )


@dataclass(frozen=True, eq=False)
class Clustering:
    """Result of assigning all points to ``centres``. ``cost`` is the within-cluster sum of squares around ``means``."""

    centres: Centres
    sizes: np.ndarray
    means: np.ndarray
    cost: float
    moved_share: float

    def numbered_by_means(self) -> "Clustering":
        """Relabel segments from 0 in order of their feature means, so that labels are deterministic."""
        order = np.lexsort(self.means.round(9).T[::-1])
        return replace(
            self, centres=replace(self.centres, segments=np.argsort(order).tolist())
        )


def fit_kmeans(
    points: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    seed: int = 0,
    tolerance: float = 0.005,
) -> dict[int, Clustering]:
    """Fit k-means on materialized ``points`` for each k that does not exceed the number of distinct points.

    A fit converges when an iteration reassigns at most a ``tolerance`` fraction of the points.
    No segment is empty.
    """
    with persisted(ensure_min_partitions(points.select(*features))) as points:
        num_cells = max(SUMMARY_CELLS, 2 * max(k_values, default=0))
        summary = summarise_cells(
            points.withColumn("_all", lit(0)), features, "_all", num_cells, seed
        )
        initial_centres = {
            k: Centres(
                features,
                range(k),
                _choose_initial_centres(cells, k, np.random.default_rng([seed, k])),
            )
            for cells in summary.values()
            for k in k_values
            if k <= len(cells.sizes)
        }
        fits = _run_until_converged(points, initial_centres, tolerance)
    return {k: fits[k].numbered_by_means() for k in sorted(fits)}


def refit_kmeans(
    points: DataFrame,
    centres: Centres,
    initial_segment_col: str,
    tolerance: float = 0.001,
) -> tuple[Centres, int]:
    """Warm-start k-means from ``centres`` and iterate until the fraction of reassigned points is below ``tolerance``.

    ``initial_segment_col`` holds the assignments before the first iteration. Returns the centres used for the
    final assignment, with their original labels, and the number of iterations.
    """
    if not centres.segments:
        return centres, 0
    with persisted(
        ensure_min_partitions(points.select(*centres.features, initial_segment_col))
    ) as points:
        iterations, clustering = (
            1,
            _lloyd_step(points, {0: centres}, {}, initial_segment_col)[0],
        )
        while clustering.moved_share >= tolerance and iterations < MAX_ITERATIONS:
            updated_centres = replace(centres, positions=clustering.means)
            iterations, clustering = (
                iterations + 1,
                _lloyd_step(points, {0: updated_centres}, {0: clustering.centres})[0],
            )
    return clustering.centres, iterations


def get_cost_curve(fits: Mapping[int, Clustering], max_k: int) -> list[float]:
    """Return the costs for k from 1 to ``max_k``. The cost is 0 when k exceeds the number of distinct points."""
    return [fits[k].cost if k in fits else 0.0 for k in range(1, max_k + 1)]


def find_elbow(costs: Sequence[float], threshold_percent: int = 5) -> int:
    """Return the k at which the cost curve flattens, given the costs for k = 1, 2, ...

    Curvature (the second difference) is measured relative to its initial value. If that is zero, slopes relative
    to the first slope are used instead. A curve with constant curvature, such as a straight line, has no elbow
    and returns the largest k. If the curve never flattens, the point of lowest curvature that is not followed by
    a flatter slope is chosen.
    """
    if len(costs) < 3:
        raise ValueError("the elbow rule needs the costs of at least three values of k")
    slopes = [Fraction(curr) - Fraction(prev) for prev, curr in pairwise(costs)]
    curvatures = [curr - prev for prev, curr in pairwise(slopes)]
    if min(curvatures) == max(curvatures):
        return len(costs)
    diffs = curvatures if curvatures[0] else slopes
    if diffs[0]:
        last_significant_index = max(
            i
            for i, diff in enumerate(diffs)
            if 100 * diff / diffs[0] > threshold_percent
        )
        if last_significant_index + 1 < len(diffs):
            return last_significant_index + 2
    candidates = [
        i for i in range(len(curvatures)) if slopes[i + 1] == max(slopes[i + 1 :])
    ]
    return min(candidates, key=curvatures.__getitem__) + 1


def _run_until_converged(
    points: DataFrame, pending: Mapping[int, Centres], tolerance: float
) -> dict[int, Clustering]:
    """Run Lloyd iterations for all pending models together until each converges, up to ``MAX_ITERATIONS``."""
    fits = {}
    for _ in range(MAX_ITERATIONS):
        if not pending:
            break
        clusterings = _lloyd_step(
            points, pending, {k: fits[k].centres for k in pending.keys() & fits.keys()}
        )
        pending = {}
        for k, clustering in clusterings.items():
            if not clustering.sizes.all():
                fits.pop(k, None)
                pending[k] = _reseed_empty_cluster(points, clustering)
            elif k not in fits or clustering.moved_share > tolerance:
                fits[k], pending[k] = clustering, replace(
                    clustering.centres, positions=clustering.means
                )
    return fits


def _to_sql_literal(value: list, dtype: str) -> str:
    """Encode nested lists as a single SQL constant, so that the generated code is identical across models."""
    return f"from_json('{json.dumps(value)}', '{dtype}')"


def _squared_distances(centres_sql: str, features: Sequence[str]) -> Column:
    """Return a point's squared distance to each centre in the SQL array expression ``centres_sql``."""
    sq_distance_sql = " + ".join(
        f"pow(`{name}` - centre[{i}], 2)" for i, name in enumerate(features)
    )
    return expr(f"transform({centres_sql}, centre -> {sq_distance_sql})")


def _nearest_centre_index(sq_distances_col: str) -> Column:
    return array_position(sq_distances_col, array_min(sq_distances_col)).cast("int") - 1


def _lloyd_step(
    points: DataFrame,
    current: Mapping[int, Centres],
    previous: Mapping[int, Centres],
    initial_segment_col: str | None = None,
) -> dict[int, Clustering]:
    """Assign all points to their nearest centre for every model in one pass and count reassignments.

    Prior assignments are recomputed from the ``previous`` centres, so nothing is stored between iterations. Each
    task processes its partition in batches and emits only partial sums per centre.
    """
    features = list(next(iter(current.values())).features)
    models = {
        model_id: (
            np.array(centres.segments),
            centres.positions,
            previous[model_id].positions if model_id in previous else None,
        )
        for model_id, centres in current.items()
    }

    def init_sums() -> dict[int, np.ndarray]:
        return {
            model_id: np.zeros((len(segments), 3 + len(features)))
            for model_id, (segments, _, _) in models.items()
        }

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = init_sums()
        for batch in batches:
            values = np.array([batch[name].to_numpy() for name in features]).T
            initial_labels = batch["_start"].to_numpy(zero_copy_only=False)
            for model_id, (segments, positions, prev_positions) in models.items():
                sq_distances = squared_distances(values, positions)
                nearest = sq_distances.argmin(axis=1)
                prev_labels = (
                    initial_labels
                    if prev_positions is None
                    else segments[
                        squared_distances(values, prev_positions).argmin(axis=1)
                    ]
                )
                weights = [
                    None,
                    (segments[nearest] != prev_labels) & ~np.isnan(prev_labels),
                    sq_distances.min(axis=1),
                    *values.T,
                ]
                totals[model_id] += np.column_stack(
                    [np.bincount(nearest, weight, len(segments)) for weight in weights]
                )
        for model_id, model_sums in totals.items():
            yield pa.record_batch(
                {
                    "model": np.full(model_sums.size, model_id),
                    "at": np.arange(model_sums.size),
                    "total": model_sums.ravel(),
                }
            )

    initial_segment = (
        col(initial_segment_col) if initial_segment_col else lit(NO_SEGMENT)
    ).alias("_start")
    inputs = points.select(
        *[col(name).cast("double") for name in features], initial_segment
    )
    partial_sums = inputs.mapInArrow(
        aggregate_partition, "model bigint, at bigint, total double"
    )
    sums = init_sums()
    for model_id, flat_index, total in (
        partial_sums.groupBy("model", "at").sum("total").collect()
    ):
        sums[model_id].flat[flat_index] = total
    return {
        model_id: _build_clustering(centres, sums[model_id])
        for model_id, centres in current.items()
    }


def _build_clustering(centres: Centres, sums: np.ndarray) -> Clustering:
    """Build a ``Clustering`` from per-centre rows of point count, reassigned count, squared distance and feature sums."""
    sizes, reassigned_counts, sq_distance_sums = sums[:, :3].T
    means = np.divide(
        sums[:, 3:],
        sizes[:, None],
        out=centres.positions.copy(),
        where=sizes[:, None] > 0,
    )
    cost = (
        sq_distance_sums - sizes * np.square(means - centres.positions).sum(axis=1)
    ).sum()
    # Round for reproducibility: the last digits depend on the order in which partial sums are merged.
    rounded_cost = float(f"{max(0.0, round(cost, 12)):.12g}")
    return Clustering(
        centres, sizes, means, rounded_cost, reassigned_counts.sum() / sizes.sum()
    )


def _reseed_empty_cluster(points: DataFrame, clustering: Clustering) -> Centres:
    """Move an empty cluster's centre to the point farthest from its assigned centre."""
    farthest = (
        clustering.centres.assign(points)
        .agg(F.max(struct("distance", *clustering.centres.features)))
        .first()[0]
    )
    positions = clustering.centres.positions.copy()
    positions[clustering.sizes.argmin()] = farthest[1:]
    return replace(clustering.centres, positions=positions)


def _choose_initial_centres(
    cells: CellStats, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the lowest-cost centres from several k-means++ restarts, each fitted on the cells weighted by size."""

    def compute_cell_costs(positions: np.ndarray) -> np.ndarray:
        return cells.sizes * squared_distances(cells.means, positions).min(axis=1)

    def fit_once() -> np.ndarray:
        seed_indices, sampling_weights = [], cells.sizes
        for _ in range(k):
            seed_indices.append(
                rng.choice(
                    len(sampling_weights), p=sampling_weights / sampling_weights.sum()
                )
            )
            sampling_weights = compute_cell_costs(cells.means[seed_indices])
        positions = cells.means[seed_indices]
        for _ in range(MAX_ITERATIONS):
            member_weights = (
                nearest_index(cells.means, positions) == np.arange(k)[:, None]
            ) * cells.sizes
            cluster_sizes = member_weights.sum(axis=1, keepdims=True)
            prev_positions = positions
            positions = np.divide(
                member_weights @ cells.means,
                cluster_sizes,
                out=prev_positions.copy(),
                where=cluster_sizes > 0,
            )
            if np.array_equal(positions, prev_positions):
                break
        return positions

    return min(
        (fit_once() for _ in range(RESTARTS)),
        key=lambda positions: compute_cell_costs(positions).sum(),
    )
