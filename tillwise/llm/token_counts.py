"""Token counts without token lists, by dynamic programming over a trie of pre-tokens.

The distinct pre-tokens of a batch go into a trie. The unigram forward score of a node is the best score of any
segmentation of its prefix (Kudo, 2018). It follows from the scores of the node's ancestors, so it is computed once
however many pre-tokens share the prefix. Terminal nodes keep the number of tokens, and a text adds those up.

A BPE model does not choose the segmentation with the best sum of scores. Its exact count takes the same pass over
the same trie with another rule for the last piece of a prefix: the one piece that merging leaves standing next to
the last piece of the shorter prefix.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwise.llm.arrays import lengths_to_offsets, row_sums
from tillwise.llm.piece_model import SPACE_MARKER, PieceModel
from tillwise.llm.tasks import broadcast_model, sanitize_text, with_computed_columns
from tillwise.llm.trie import ROOT, Trie

_CHUNK_BYTES = 8 * 2**20

# As in SentencePiece, a character that is no piece scores this much below the worst piece.
_UNKNOWN_PENALTY = 10.0

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


def with_token_counts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``n_tokens``, the number of ids that the model's tokenizer gives each whole text.

    ``unigram_tokens`` and ``unigram_score`` are the length and score of the best-scoring segmentation, ties going
    to the longer last piece. For a unigram model, that is the tokenizer's. A null or empty text has no tokens and
    score 0. A user-defined piece of a BPE model is one token with score 0. Every row is counted on its own; other
    columns are kept, unless named like the new ones.
    """
    counter = broadcast_model(docs.sparkSession, TokenCounter(model))
    schema = "n_tokens bigint, unigram_tokens bigint, unigram_score double"
    return with_computed_columns(
        docs,
        sanitize_text(),
        schema,
        lambda texts: counter.value.count(texts),
        _CHUNK_BYTES,
    )


class _Lattice(NamedTuple):
    """For one node after another, the ``pieces`` that end its prefix, longest first, and the nodes they start from."""

    starts: np.ndarray
    pieces: np.ndarray
    per_node: np.ndarray


class TokenCounter:
    """Counts the tokens of the batches of one task."""

    def __init__(self, model: PieceModel):
        self.model = model
        ids = list(model.ids.values())
        self.reversed_pieces = Trie.of(
            pa.array([piece.replace(SPACE_MARKER, " ")[::-1] for piece in model.ids])
        )
        self.piece_at = np.full(len(self.reversed_pieces), model.unknown, np.int32)
        self.piece_at[self.reversed_pieces.terminals] = ids
        self.scores = model.scores.copy()
        self.scores[model.unknown] = model.scores[ids].min() - _UNKNOWN_PENALTY
        self.merging = None if model.is_unigram else _BpePairValidator(model)

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        """The three figures of each text."""
        parts = self.model.pre_tokens(self.model.normalise(texts.to_pylist()))
        trie = Trie.of(parts.distinct)
        lattice = self._lattice(trie)
        scores, unigram_tokens = self._forward(
            trie, lattice, lambda before, pieces: self.scores[pieces]
        )
        tokens = (
            self._forward(trie, lattice, self.merging.merit)[1]
            if self.merging
            else unigram_tokens
        )
        is_frozen = pc.is_in(
            parts.distinct, pa.array(list(self.model.frozen), parts.distinct.type)
        )
        frozen = trie.terminals[is_frozen.to_numpy(zero_copy_only=False)]
        tokens[frozen], unigram_tokens[frozen], scores[frozen] = 1, 1, 0
        at_terminals = (
            figure[trie.terminals] for figure in (tokens, unigram_tokens, scores)
        )
        return [row_sums(figure[parts.codes], parts.lengths) for figure in at_terminals]

    def _lattice(self, trie: Trie) -> _Lattice:
        """Climb from all nodes at once, for as long as the characters passed are the end of some piece."""
        ends = cursors = np.arange(1, len(trie), dtype=np.int32)
        states, found = np.full(len(ends), ROOT), []
        while len(ends) or not found:
            states = self.reversed_pieces.step(states, trie.characters[cursors])
            cursors = trie.parents[cursors]
            pieces = self.piece_at[states]
            usable = pieces != self.model.unknown if found else slice(None)
            found.append(np.stack([ends[usable], cursors[usable], pieces[usable]]))
            going = (states != ROOT) & (cursors != ROOT)
            ends = ends[going]
            cursors = cursors[going]
            states = states[going]
        ends, starts, pieces = np.hstack(found[::-1])
        order = np.argsort(ends, kind="stable")
        return _Lattice(
            starts[order], pieces[order], np.bincount(ends, minlength=len(trie))
        )

    def _forward(
        self, trie: Trie, lattice: _Lattice, merit: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each node, the best sum of ``merit(piece before, piece)`` over a segmentation, and its tokens."""
        unknown = self.model.unknown
        firsts = lengths_to_offsets(lattice.per_node)
        widths = 1 + np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, trie.characters, side="right"
        )
        best = np.zeros(len(trie))
        tokens = np.zeros(len(trie), np.int64)
        last = np.full(len(trie), unknown)
        for level in trie.levels():
            edges = slice(firsts[level.start], firsts[level.stop])
            own_firsts = firsts[level] - firsts[level.start]
            starts = lattice.starts[edges]
            pieces = lattice.pieces[edges]
            totals = best[starts] + merit(last[starts], pieces)
            best[level] = np.maximum.reduceat(totals, own_firsts)
            reaching = np.flatnonzero(
                totals == np.repeat(best[level], lattice.per_node[level])
            )
            winners = reaching[np.searchsorted(reaching, own_firsts)]
            starts, last[level] = starts[winners], pieces[winners]
            if_unknown = (
                widths[level]
                if self.model.byte_fallback
                else (starts == ROOT) | (last[starts] != unknown)
            )
            tokens[level] = tokens[starts] + np.where(
                last[level] == unknown, if_unknown, 1
            )
        return best, tokens


class _BpePairValidator:
    """Decides whether BPE, run on the text of two pieces, ends with just these two.

    Each piece has a history: the symbols at its two ends before each merge that forms it, and that merge's score.
    Two histories are played side by side, and the pair fails if a merge across the seam ever comes first.
    """

    def __init__(self, model: PieceModel):
        ids, self._size = model.ids, len(model.pieces)
        self._pairs = pd.Index(
            [ids[left] * self._size + ids[right] for left, right in model.merges],
            np.int64,
        )
        self._pair_scores = np.append(
            model.scores[[ids[left + right] for left, right in model.merges]], -np.inf
        )
        scores = {piece: model.scores[number].item() for piece, number in ids.items()}
        histories = [
            self._history(piece, scores) if piece in ids else [("", "", -np.inf)]
            for piece in model.pieces
        ]
        outcomes = zip(
            model.pieces, (history[-1][0] for history in histories), strict=True
        )
        self._reachable = np.array(
            [piece == outcome or piece not in ids for piece, outcome in outcomes]
        )
        self._first_step = lengths_to_offsets(
            np.array([len(history) for history in histories])
        )
        lefts, rights, next_scores = zip(
            *(step for history in histories for step in history), strict=True
        )
        self._left, self._right = (
            np.array([ids.get(end, model.unknown) for end in ends])
            for ends in (lefts, rights)
        )
        self._next_score = np.array(next_scores)

    def merit(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """0 for each pair that stays a pair, and minus infinity for the others."""
        merits = np.full(len(pieces), -np.inf)
        pending = np.flatnonzero(self._reachable[pieces])
        left = self._first_step[before[pending]]
        right = self._first_step[pieces[pending]]
        while len(pending):
            seam = self._pair_scores[
                self._pairs.get_indexer(
                    self._right[left] * self._size + self._left[right]
                )
            ]
            in_left = self._next_score[left]
            in_right = self._next_score[right]
            apart = (seam <= in_left) | (seam < in_right)
            finished = np.maximum(in_left, in_right) == -np.inf
            merits[pending[apart & finished]] = 0
            going = apart & ~finished
            left_first = in_left >= in_right
            pending = pending[going]
            left = (left + left_first)[going]
            right = (right + ~left_first)[going]
        return merits

    @staticmethod
    def _history(piece: str, scores: dict[str, float]) -> list[tuple[str, str, float]]:
        symbols, history = list(piece), []
        while True:
            options = [
                scores.get(symbols[at] + symbols[at + 1], -np.inf)
                for at in range(len(symbols) - 1)
            ]
            history.append((symbols[0], symbols[-1], max(options, default=-np.inf)))
            if history[-1][2] == -np.inf:
                return history
            at = options.index(history[-1][2])
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
