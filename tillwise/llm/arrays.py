"""NumPy utilities for ragged arrays, stored as a flat array of values and an array of row lengths."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Convert flat values and row lengths to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def slice_by_budget(costs: np.ndarray, budget: float) -> Iterator[slice]:
    """Yield consecutive slices that each cost at most ``budget``. An item over budget gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, side="right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers. Zero maps to zero."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def hash_columns(matrix: np.ndarray) -> np.ndarray:
    """Hash each column of an integer matrix to 64 bits. A single value hashes to itself, an empty column to 0."""
    if not len(matrix):
        return np.zeros(matrix.shape[1], np.int64)
    hashes = matrix[0]
    for row in matrix[1:]:
        hashes = mix64(hashes) + row
    return hashes


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


class TopK:
    """Tracks the top ``k`` candidates per query, best first. Ties go to the lower row index; -1 marks an empty slot."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), -np.inf)
        self.rows = np.full((num_queries, k), -1)

    @property
    def bar(self) -> np.ndarray:
        """The score threshold for new candidates: each query's current k-th best score."""
        return self.scores[:, -1]

    def offer(
        self, query_idx: np.ndarray, row_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored (query, row) pairs into the top ``k``. Each pair must be offered at most once."""
        k = self.rows.shape[1]
        is_candidate = scores >= self.bar[query_idx]
        affected_queries = np.unique(query_idx[is_candidate])
        query_idx = np.concatenate(
            [np.repeat(affected_queries, k), query_idx[is_candidate]]
        )
        row_idx = np.concatenate(
            [self.rows[affected_queries].ravel(), row_idx[is_candidate]]
        )
        scores = np.concatenate(
            [self.scores[affected_queries].ravel(), scores[is_candidate]]
        )
        order = np.lexsort((row_idx, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], affected_queries)[:, None] + np.arange(k)
        ]
        self.rows[affected_queries], self.scores[affected_queries] = (
            row_idx[top_idx],
            scores[top_idx],
        )
