"""Distance functions for batches of points stored as NumPy matrices, one point per row."""

import numpy as np


def squared_distances(points: np.ndarray, reference_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances, summing feature by feature to preserve exact ties."""
    total = np.zeros((len(reference_points), len(points)))
    for point_values, reference_values in zip(
        points.T, reference_points.T, strict=True
    ):
        total += np.square(point_values - reference_values[:, None])
    return total.T


def nearest_index(points: np.ndarray, reference_points: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest reference point. Fast on large inputs, but ties break arbitrarily."""
    return (
        points @ reference_points.T - np.square(reference_points).sum(axis=1) / 2
    ).argmax(axis=1)
