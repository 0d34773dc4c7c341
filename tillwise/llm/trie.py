"""An array-backed trie with vectorized construction and lookup."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.arrays import lengths_to_offsets, concat_ranges
from tillwise.llm.words import strings_to_bytes

ROOT = 0
_NUM_CODE_POINTS = 0x110000


@dataclass(frozen=True)
class Trie:
    """Trie with nodes in level order. ``parents`` and ``characters`` hold each node's parent and incoming edge label.

    ``terminals`` holds the node at which each string ends, and ``level_starts`` the first node of each level.
    """

    parents: np.ndarray
    characters: np.ndarray
    terminals: np.ndarray
    level_starts: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Trie":
        """Build a trie from distinct, non-empty strings by sorting them and branching each from its predecessor."""
        order = pc.sort_indices(strings).to_numpy()
        sorted_strings = strings.take(order)
        lengths = pc.utf8_length(sorted_strings).to_numpy().astype(np.int64)
        characters = np.frombuffer(
            strings_to_bytes(sorted_strings)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        offsets = lengths_to_offsets(lengths)
        positions = np.arange(len(characters))
        depths = concat_ranges(np.zeros_like(lengths), lengths)

        prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        is_mismatch = (depths >= prev_lengths) | (
            characters != characters[positions - prev_lengths]
        )
        cumulative_mismatches = lengths_to_offsets(is_mismatch)
        is_new_node = cumulative_mismatches[1:] > np.repeat(
            cumulative_mismatches[offsets[:-1]], lengths
        )

        level_order = np.argsort(
            depths.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
        )
        nodes = np.empty(len(characters), np.int32)
        nodes[level_order] = np.cumsum(is_new_node[level_order])
        node_positions = level_order[is_new_node[level_order]]
        terminals = np.empty(len(strings), np.int32)
        terminals[order] = nodes[offsets[1:] - 1]
        return cls(
            parents=np.insert(
                np.where(depths[node_positions] > 0, nodes[node_positions - 1], ROOT),
                0,
                ROOT,
            ),
            characters=np.insert(characters[node_positions], 0, 0),
            terminals=terminals,
            level_starts=1 + lengths_to_offsets(np.bincount(depths[node_positions])),
        )

    def __len__(self) -> int:
        return len(self.parents)

    def levels(self) -> Iterator[slice]:
        """Yield a slice of node ids for each level below the root, in order of increasing depth."""
        return (slice(*bounds) for bounds in pairwise(self.level_starts.tolist()))

    def step(self, nodes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Return each node's child for the given character, or ``ROOT`` if there is none."""
        return (
            self._edges.get_indexer(nodes * np.int64(_NUM_CODE_POINTS) + characters) + 1
        )

    @cached_property
    def _edges(self) -> pd.Index:
        return pd.Index(
            self.parents[1:] * np.int64(_NUM_CODE_POINTS) + self.characters[1:]
        )
