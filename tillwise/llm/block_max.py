"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

from typing import NamedTuple

import numpy as np

from tillwise.llm.arrays import (
    TopK,
    slice_by_budget,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    lengths_to_row_indices,
    run_start_mask,
)

_POSTINGS_PER_STEP = 2_000_000
_ROUNDING_TOLERANCE = 1e-12


class SparseRows(NamedTuple):
    """Sparse vectors in a CSR-like layout: ``terms`` sorted within each row, positive ``weights`` and row ``lengths``.

    ``common`` is each row's weight in one shared dense dimension. It contributes to inner products but is not a term.
    """

    terms: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray
    common: np.ndarray

    def select(self, rows: np.ndarray | slice) -> "SparseRows":
        """Return the given subset of rows."""
        entries = concat_ranges(
            lengths_to_offsets(self.lengths)[:-1][rows], self.lengths[rows]
        )
        return SparseRows(
            self.terms[entries],
            self.weights[entries],
            self.lengths[rows],
            self.common[rows],
        )


class BlockMaxIndex:
    """Inverted index that splits posting lists into row blocks and stores each term's maximum weight per block.

    A query's weights times these maxima give an upper bound on its score for any row in a block. Blocks are visited
    in descending order of that bound and skipped if it is below the current k-th best score.
    """

    def __init__(self, vectors: SparseRows, num_terms: int, block_rows: int = 32):
        rows = lengths_to_row_indices(vectors.lengths)
        self._rows = len(vectors.lengths)
        block_ids = self._places(vectors, rows) // block_rows
        self._blocks = int(block_ids.max(initial=0)) + 1
        self._common, self._common_maxima = vectors.common, np.zeros(self._blocks)
        np.maximum.at(self._common_maxima, block_ids[rows], vectors.common[rows])

        keys = vectors.terms * np.int64(self._blocks) + block_ids[rows]
        order = np.argsort(keys, kind="stable")
        self._posting_rows = rows[order]
        self._posting_weights = vectors.weights[order]
        self._postings_of_term = np.bincount(vectors.terms, minlength=num_terms)

        # A segment is the slice of one term's posting list that falls in one block.
        keys, self._starts, self._sizes = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        segment_terms, self._segment_blocks = np.divmod(keys, self._blocks)
        self._maxima = np.maximum.reduceat(self._posting_weights, self._starts)
        self._first_segment = np.searchsorted(segment_terms, np.arange(num_terms + 1))

    def search(self, queries: SparseRows, k: int) -> TopK:
        """Return each query's top ``k`` rows by inner product, among the rows that share a term with it."""
        top_k = TopK(len(queries.lengths), k)
        query_indices = np.flatnonzero(queries.lengths)
        costs = (
            row_sums(self._postings_of_term[queries.terms], queries.lengths)[
                query_indices
            ]
            + self._blocks
        )
        for batch in slice_by_budget(costs, _POSTINGS_PER_STEP):
            self._search_together(
                queries.select(query_indices[batch]), query_indices[batch], top_k
            )
        return top_k

    def _search_together(
        self, queries: SparseRows, query_indices: np.ndarray, top_k: TopK
    ) -> None:
        segment_counts = np.diff(self._first_segment)[queries.terms]
        segments = concat_ranges(self._first_segment[queries.terms], segment_counts)
        segment_queries = np.repeat(
            lengths_to_row_indices(queries.lengths), segment_counts
        )
        weights = np.repeat(queries.weights, segment_counts)
        query_block_keys = (
            segment_queries * self._blocks + self._segment_blocks[segments]
        )
        upper_bounds = np.bincount(
            query_block_keys,
            weights * self._maxima[segments],
            len(query_indices) * self._blocks,
        )
        upper_bounds += np.outer(queries.common, self._common_maxima).ravel() * (
            upper_bounds > 0
        )
        ranks = np.argsort(
            np.argsort(-upper_bounds.reshape(-1, self._blocks), axis=1), axis=1
        ).ravel()

        # Scan in rounds of doubling size: each query's best block, then its next two, its next four and so on.
        rounds = np.frexp(ranks + 1)[1][query_block_keys]
        for round_num in range(1, rounds.max(initial=0) + 1):
            active = np.flatnonzero(rounds == round_num)
            active = active[
                upper_bounds[query_block_keys[active]] + _ROUNDING_TOLERANCE
                >= top_k.bar[query_indices[segment_queries[active]]]
            ]
            sizes = self._sizes[segments[active]]
            postings = concat_ranges(self._starts[segments[active]], sizes)
            pair_keys = (
                np.repeat(segment_queries[active], sizes) * self._rows
                + self._posting_rows[postings]
            )
            pair_keys, group_ids = np.unique(pair_keys, return_inverse=True)
            scores = np.bincount(
                group_ids,
                np.repeat(weights[active], sizes) * self._posting_weights[postings],
            )
            query_rows, rows = np.divmod(pair_keys, self._rows)
            top_k.offer(
                query_indices[query_rows],
                rows,
                scores + queries.common[query_rows] * self._common[rows],
            )

    @staticmethod
    def _places(vectors: SparseRows, rows: np.ndarray) -> np.ndarray:
        """Return each row's position when sorted by top-weighted term, which groups similar rows and tightens bounds."""
        by_weight = np.lexsort((-vectors.weights, rows))
        top_entries = by_weight[run_start_mask(rows)]
        positions = np.zeros(len(vectors.lengths), np.int64)
        order = np.lexsort((-vectors.weights[top_entries], vectors.terms[top_entries]))
        positions[rows[top_entries][order]] = np.arange(len(order))
        return positions
