"""Silhouette scores using Euclidean distance, in time linear in the number of points.

The exact silhouette needs all pairwise distances, and MLlib's evaluator avoids that only by using squared
distances. Here each segment is summarised as small cells, and a point's mean distance to a cell's members
is estimated from the cell's mean and variance. All points are used, and results for small segments are exact.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pandas_udf, struct

from tillwise.operators.cells import CellStats, summarise_cells
from tillwise.runtime import ensure_min_partitions

CELLS_PER_SEGMENT = 160

# Process points in chunks small enough for their distance matrices to fit in the CPU cache.
_CHUNK_SIZE = 256


def with_silhouette(
    points: DataFrame,
    features: Sequence[str],
    cells_per_segment: int = CELLS_PER_SEGMENT,
) -> DataFrame:
    """Add a ``silhouette`` score to materialized points, from -1 (misassigned) to 1 (well matched to its ``segment``).

    The score is 0 for singleton segments and when there is only one segment. ``cells_per_segment`` controls accuracy:
    the result is exact if no segment has more distinct points than that; otherwise, higher values reduce the error but
    increase the runtime. The default keeps errors on customer profiles below 0.01.
    """
    summary = summarise_cells(points, features, "segment", cells_per_segment)
    if len(summary) < 2:
        return points.withColumn("silhouette", lit(0.0))
    segments = sorted(summary)
    cells = [summary[segment] for segment in segments]

    @pandas_udf("double")
    def silhouette(labels: pd.Series, values: pd.DataFrame) -> pd.Series:
        segment_idx = np.searchsorted(segments, labels)
        matrix = values.to_numpy(float)
        chunks = [
            slice(start, start + _CHUNK_SIZE)
            for start in range(0, len(segment_idx), _CHUNK_SIZE)
        ]
        return pd.Series(
            np.concatenate(
                [
                    _compute_silhouettes(matrix[chunk], segment_idx[chunk], cells)
                    for chunk in chunks
                ]
            )
        )

    return ensure_min_partitions(points).withColumn(
        "silhouette", silhouette("segment", struct(*features))
    )


def _compute_silhouettes(
    points: np.ndarray, segment_idx: np.ndarray, cells: Sequence[CellStats]
) -> np.ndarray:
    sizes = np.array([segment.sizes.sum() for segment in cells])
    distance_sums = np.column_stack(
        [_sum_distances(points, segment) for segment in cells]
    )
    segment_mask = segment_idx[:, None] == np.arange(len(cells))
    intra_dist = distance_sums[segment_mask] / np.maximum(sizes[segment_idx] - 1, 1)
    inter_dist = np.where(segment_mask, np.inf, distance_sums / sizes).min(axis=1)
    denominator = np.maximum(intra_dist, inter_dist)
    is_defined = (sizes[segment_idx] > 1) & (
        denominator > 1e-7 * np.linalg.norm(points, axis=1)
    )
    return np.divide(
        inter_dist - intra_dist,
        denominator,
        out=np.zeros(len(points)),
        where=is_defined,
    )


def _sum_distances(points: np.ndarray, cells: CellStats) -> np.ndarray:
    """Estimate the sum of distances from each point to all members of the cells.

    The mean squared distance to a cell is known exactly. The variance of the squared distance provides
    a second-order correction for estimating the mean distance from it.
    """
    terms = np.column_stack([np.square(points), points, np.ones(len(points))])

    def sum_weighted_squares(weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        constant = (weights * np.square(cells.means) + offsets).sum(axis=1)
        return (
            terms @ np.column_stack([weights, -2 * weights * cells.means, constant]).T
        )

    mean_square = np.maximum(
        sum_weighted_squares(np.ones_like(cells.means), cells.variances),
        np.finfo(float).tiny,
    )
    quarter_variance = sum_weighted_squares(
        cells.variances, np.square(cells.variances) / 2
    )
    correction = np.clip(quarter_variance / mean_square, 0, mean_square)
    return np.sqrt(mean_square - correction) @ cells.sizes
