"""Brute-force NumPy reference implementations of the clustering metrics, for small inputs."""

import numpy as np
import pandas as pd

from tillwise.operators.profile import FEATURES


def robust_scale(profile: pd.DataFrame) -> np.ndarray:
    values = profile[list(FEATURES)].to_numpy(float)
    q1, median, q3 = np.percentile(values, [25, 50, 75], axis=0)
    return (values - median) / np.where(q3 > q1, q3 - q1, 1)


def distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.linalg.norm(points - target, axis=1) for target in targets]
    )


def segment_centroids(
    points: np.ndarray, segments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment ids, excluding -1, and their centroids."""
    segment_ids = np.setdiff1d(segments, [-1])
    return segment_ids, np.array(
        [points[segments == segment_id].mean(axis=0) for segment_id in segment_ids]
    )


def nearest_centroid_agreement(points: np.ndarray, segments: np.ndarray) -> float:
    segment_ids, centroids = segment_centroids(points, segments)
    return np.mean(segment_ids[distances(points, centroids).argmin(axis=1)] == segments)


def run_lloyd(
    points: np.ndarray, segments: np.ndarray, tolerance: float
) -> tuple[np.ndarray, int]:
    """Iterate until the reassigned fraction is below ``tolerance``; return the assignments and iteration count."""
    segment_ids, centroids = segment_centroids(points, segments)
    iterations, reassigned_fraction = 0, 1.0
    while reassigned_fraction >= tolerance and iterations < 300:
        previous_segments = segments
        segments = segment_ids[distances(points, centroids).argmin(axis=1)]
        non_empty_ids, new_centroids = segment_centroids(points, segments)
        centroids[np.isin(segment_ids, non_empty_ids)] = new_centroids
        iterations = iterations + 1
        reassigned_fraction = np.mean(previous_segments != segments)
    return segments, iterations


def best_kmeans_cost(points: np.ndarray, k: int, runs: int = 10) -> float:
    """Return the lowest cost across several converged k-means++ runs."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(runs):
        seeds = [rng.integers(len(points))]
        while len(seeds) < k:
            weights = distances(points, points[seeds]).min(axis=1) ** 2
            seeds.append(rng.choice(len(points), p=weights / weights.sum()))
        segments, _ = run_lloyd(
            points, distances(points, points[seeds]).argmin(axis=1), 1e-9
        )
        costs.append(
            (
                distances(points, segment_centroids(points, segments)[1]).min(axis=1)
                ** 2
            ).sum()
        )
    return min(costs)


def silhouette_scores(points: np.ndarray, segments: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(points))
    for i, (point, segment) in enumerate(zip(points, segments, strict=True)):
        dists, same_segment = (
            np.linalg.norm(points - point, axis=1),
            segments == segment,
        )
        if 1 < same_segment.sum() < len(points):
            intra_dist = dists[same_segment].sum() / (same_segment.sum() - 1)
            inter_dist = min(
                dists[segments == other].mean()
                for other in np.unique(segments[~same_segment])
            )
            scores[i] = (inter_dist - intra_dist) / (max(intra_dist, inter_dist) or 1)
    return scores


def assert_well_formed_segments(customers: pd.DataFrame) -> None:
    """Assert that segment ids are contiguous, ordered by centroid, and nearly always match the nearest centroid."""
    points = robust_scale(customers)
    segments = customers["segment"].to_numpy()
    segment_ids, centroids = segment_centroids(points, segments)
    assert segment_ids.tolist() == list(range(len(segment_ids)))
    assert centroids.round(9).tolist() == sorted(centroids.round(9).tolist())
    assert nearest_centroid_agreement(points, segments) >= 0.98
