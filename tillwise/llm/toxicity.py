"""Explainable toxicity scoring using the k nearest labelled examples by exact TF-IDF cosine similarity.

Toxic content is often a few words in a long text, so neighbours over the full vocabulary would only share its topic.
Features are therefore limited to terms that are significantly more common in toxic examples, by a likelihood-ratio
test (Dunning, 1993). Terms are lowercased alphanumeric runs, plus their first five characters as a crude stem. All
other words share one extra dimension, so an isolated term in a long text does not resemble densely toxic text.

The nearest examples that share a term with a text cast votes weighted by cosine similarity. Platt scaling (Platt,
1999) converts the vote to a probability. It is fitted on out-of-fold votes, so each example is excluded from the
term selection and neighbour index used to score it.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    when,
)

from tillwise.llm.arrays import (
    TopK,
    to_list_array,
    hash_columns,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    mix64,
)
from tillwise.llm.block_max import BlockMaxIndex, SparseRows
from tillwise.llm.examples import sample_labelled_examples
from tillwise.llm.logistic import fit_logistic, sigmoid
from tillwise.llm.tasks import (
    broadcast_model,
    materialize_to_storage,
    sanitize_text,
    with_computed_columns,
)
from tillwise.llm.words import Words, hash_strings

_SEPARATOR = r"[^\pL\pM\pN]+"
_STEM_LENGTH = 5
_SHINGLE_WORDS = 5

# Number of words in a text that together add 1 to the squared norm of its vector.
_WORDS_PER_UNIT = 3

_NEIGHBOUR_TYPE = "struct<doc_id: bigint, label: int, cosine: double>"
_OUTPUT_COLUMNS = (
    "score double",
    "terms array<string>",
    f"neighbours array<{_NEIGHBOUR_TYPE}>",
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. ``max_examples`` caps the labelled sample; ``max_terms`` and ``max_postings`` cap the index.

    A term is selected only if its odds ratio for the toxic class exceeds ``min_odds_ratio``.
    """

    max_examples: int = 20_000
    max_terms: int = 20_000
    max_postings: int = 2_000_000
    min_odds_ratio: float = 4.0
    neighbours: int = 10
    folds: int = 4


class ExampleIndex:
    """Labelled examples, indexed by their TF-IDF vectors over the selected terms."""

    def __init__(self, counts: SparseRows, labels: np.ndarray, term_mask: np.ndarray):
        doc_freqs = np.bincount(counts.terms, minlength=len(term_mask))
        self.idf = term_mask * (np.log((1 + len(labels)) / (1 + doc_freqs)) + 1)
        self.labels = labels
        self.index = BlockMaxIndex(self.vectors(counts), len(term_mask))

    def vectors(self, counts: SparseRows) -> SparseRows:
        """Build L2-normalized TF-IDF vectors from each text's term counts and total word count."""
        is_selected = self.idf[counts.terms] > 0
        terms = counts.terms[is_selected]
        lengths = row_sums(is_selected, counts.lengths)
        weights = (1 + np.log(counts.weights[is_selected])) * self.idf[terms]
        background_sq = counts.common / _WORDS_PER_UNIT
        norms = np.sqrt(
            row_sums(weights**2, lengths) + background_sq + (background_sq == 0)
        )
        return SparseRows(
            terms,
            weights / np.repeat(norms, lengths),
            lengths,
            np.sqrt(background_sq) / norms,
        )

    def vote(self, vectors: SparseRows, num_neighbours: int) -> tuple[np.ndarray, TopK]:
        """Return each vector's toxic vote share and neighbours, smoothing with one non-toxic vote of weight 1."""
        nearest = self.index.search(vectors, num_neighbours)
        weights = np.maximum(nearest.scores, 0)
        toxic_weights = weights * np.append(self.labels, 0)[nearest.rows]
        return toxic_weights.sum(axis=1) / (weights.sum(axis=1) + 1), nearest


@dataclass(frozen=True)
class ToxicityClassifier:
    """k-NN classifier with its ``terms``, indexed examples and their ``ids``, and ``calibration`` (slope, intercept)."""

    terms: pa.Array
    electorate: ExampleIndex
    ids: np.ndarray
    calibration: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityClassifier":
        """Train on the documents whose ``label_col`` in ``labels`` is 0 or 1; see ``sample_labelled_examples``."""
        examples = _deduplicate_examples(
            sample_labelled_examples(docs, labels, label_col, settings.max_examples),
            settings.folds,
        )
        terms, term_masks = _select_toxic_terms(examples, settings)

        def count_terms(texts: pa.Array) -> list:
            batch_counts, _ = _count_terms(texts, terms)
            return [
                to_list_array(batch_counts.terms, batch_counts.lengths),
                to_list_array(batch_counts.weights, batch_counts.lengths),
                batch_counts.common,
            ]

        schema = "terms array<bigint>, counts array<bigint>, words bigint"
        sample = (
            with_computed_columns(examples, col("text"), schema, count_terms)
            .drop("text")
            .toArrow()
            .sort_by("doc_id")
        )
        ids, targets, folds, word_counts = (
            sample[name].to_numpy() for name in ("doc_id", "label", "fold", "words")
        )
        flattened = (
            pc.list_flatten(sample[name]).to_numpy() for name in ("terms", "counts")
        )
        counts = SparseRows(
            *flattened, pc.list_value_length(sample["terms"]).to_numpy(), word_counts
        )

        votes = np.zeros(len(targets))
        for fold in range(settings.folds):
            is_held_out = folds == fold
            train_index = ExampleIndex(
                counts.select(~is_held_out), targets[~is_held_out], term_masks[fold]
            )
            votes[is_held_out], _ = train_index.vote(
                train_index.vectors(counts.select(is_held_out)), settings.neighbours
            )
        return cls(
            terms,
            ExampleIndex(counts, targets, term_masks[-1]),
            ids,
            _fit_platt_scaling(votes, targets),
            settings.neighbours,
        )

    def score(self, docs: DataFrame, prefix: str = "") -> DataFrame:
        """Add the toxicity probability of the full text as ``score``, along with the supporting evidence.

        ``terms`` lists the matched toxic terms and ``neighbours`` the examples that voted, nearest first with ties
        broken by smaller id. A text with no matched terms, including null or empty text, has no evidence and gets
        the lowest score: the toxic rate among similar examples, or 0.5 if the training set was empty. Rows are
        scored independently. Output column names start with ``prefix``, and existing columns are preserved unless
        an output column has the same name.
        """
        model = broadcast_model(docs.sparkSession, self)
        schema = ", ".join(prefix + column for column in _OUTPUT_COLUMNS)
        return with_computed_columns(
            docs, sanitize_text(), schema, lambda texts: model.value.score_texts(texts)
        )

    def score_texts(self, texts: pa.Array) -> list:
        """Return the scores, matched terms and neighbours for a batch of texts."""
        vectors = self.electorate.vectors(_count_terms(texts, self.terms)[0])
        votes, nearest = self.electorate.vote(vectors, self.neighbours)
        is_match = nearest.rows >= 0
        rows = nearest.rows[is_match]
        neighbour_fields = {
            "doc_id": self.ids[rows],
            "label": self.electorate.labels[rows],
            "cosine": nearest.scores[is_match],
        }
        return [
            sigmoid(self.calibration[0] * votes + self.calibration[1]),
            to_list_array(self.terms.take(vectors.terms), vectors.lengths),
            to_list_array(
                pa.record_batch(neighbour_fields).to_struct_array(),
                is_match.sum(axis=1),
            ),
        ]


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return per-text term and word counts, and the vocabulary, which defaults to all terms in ``texts``."""
    words = Words.of(texts)
    terms, word_indices = _extract_terms(
        pc.utf8_lower(words.distinct).cast(pa.string())
    )
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    in_vocab = np.flatnonzero(term_ids >= 0)
    in_vocab = in_vocab[np.argsort(word_indices[in_vocab], kind="stable")]

    terms_per_word = np.bincount(word_indices[in_vocab], minlength=len(words.distinct))
    matched_positions = np.flatnonzero((terms_per_word > 0)[words.codes])
    codes = words.codes[matched_positions]
    vocab_size = max(len(vocabulary), 1)
    matched_ids = term_ids[in_vocab][
        concat_ranges(lengths_to_offsets(terms_per_word)[codes], terms_per_word[codes])
    ]
    pairs, counts = np.unique(
        np.repeat(words.texts[matched_positions], terms_per_word[codes]) * vocab_size
        + matched_ids,
        return_counts=True,
    )
    lengths = np.bincount(pairs // vocab_size, minlength=len(texts))
    return SparseRows(pairs % vocab_size, counts, lengths, words.lengths), vocabulary


def _extract_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms in ``words``, including stems suffixed with "*", and the index of each term's source word."""
    is_alnum = pc.utf8_is_alnum(words).to_numpy(zero_copy_only=False)
    parts = pc.split_pattern_regex(words.filter(~is_alnum), _SEPARATOR)
    tokens = pa.concat_arrays([words.filter(is_alnum), parts.flatten()])
    word_indices = np.append(
        np.flatnonzero(is_alnum),
        np.repeat(np.flatnonzero(~is_alnum), pc.list_value_length(parts)),
    )
    lengths = pc.utf8_length(tokens).to_numpy()
    is_non_empty = lengths > 0
    has_stem = lengths >= _STEM_LENGTH
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(tokens.filter(has_stem), 0, _STEM_LENGTH), "*", ""
    )
    return pa.concat_arrays([tokens.filter(is_non_empty), stems]), np.append(
        word_indices[is_non_empty], word_indices[has_stem]
    )


def _compute_minhashes(texts: pa.Array) -> list[np.ndarray]:
    """Compute two MinHash values over each text's shingles. Near duplicates are likely to match on at least one."""
    words = Words.of(texts)
    padded = np.insert(
        hash_strings(words.distinct)[words.codes],
        np.repeat(np.cumsum(words.lengths), _SHINGLE_WORDS),
        0,
    )
    shingle_counts = np.maximum(words.lengths - _SHINGLE_WORDS + 1, 1)
    shingle_starts = concat_ranges(
        lengths_to_offsets(words.lengths + _SHINGLE_WORDS)[:-1], shingle_counts
    )
    hashes = hash_columns(sliding_window_view(padded, _SHINGLE_WORDS).T)[shingle_starts]
    return [
        np.minimum.reduceat(values, lengths_to_offsets(shingle_counts)[:-1])
        for values in (hashes, mix64(hashes))
    ]


def _deduplicate_examples(examples: DataFrame, num_folds: int) -> DataFrame:
    """Drop near duplicates, which would make all their terms look significant, and assign each example a ``fold``."""
    examples = materialize_to_storage(
        with_computed_columns(
            examples, col("text"), "one bigint, other bigint", _compute_minhashes
        )
    )
    first_per_hash = examples.groupBy("label", "one").agg(
        F.min(struct("doc_id", "other")).alias("first")
    )
    deduplicated_ids = (
        first_per_hash.groupBy("label", "first.other")
        .agg(F.min("first.doc_id").alias("doc_id"))
        .select("doc_id")
    )
    fold = pmod(F.hash("doc_id"), num_folds).alias("fold")
    return examples.join(
        broadcast(materialize_to_storage(deduplicated_ids)), "doc_id"
    ).select("doc_id", "label", fold, "text")


def _select_toxic_terms(
    examples: DataFrame, settings: ToxicitySettings
) -> tuple[pa.Array, np.ndarray]:
    """Return the toxic terms and their selection masks: one per held-out fold, then one for the full sample."""

    def list_terms(texts: pa.Array) -> list[pa.Array]:
        counts, vocabulary = _count_terms(texts)
        return [to_list_array(vocabulary.take(counts.terms), counts.lengths)]

    class_counts = examples.groupBy("fold", "label").count().collect()
    significance_cols = []
    for held_out_fold in range(settings.folds + 1):
        num_non_toxic, num_toxic = (
            sum(
                n
                for fold, label, n in class_counts
                if label == target and fold != held_out_fold
            )
            for target in (0, 1)
        )
        doc_freqs = [
            count_if((col("label") == target) & (col("fold") != held_out_fold))
            for target in (0, 1)
        ]
        significance_cols.append(
            _term_significance(
                *doc_freqs, num_non_toxic, num_toxic, settings.min_odds_ratio
            )
        )
    top_terms = (
        with_computed_columns(examples, col("text"), "terms array<string>", list_terms)
        .select("label", "fold", explode("terms").alias("term"))
        .groupBy("term")
        .agg(array(significance_cols).alias("strengths"), count("*").alias("postings"))
        .filter(array_max("strengths") >= 1)
        .orderBy(array_max("strengths").desc(), "term")
        .limit(settings.max_terms)
        .collect()
    )
    cumulative_postings = np.cumsum([row.postings for row in top_terms])
    selected_terms = top_terms[
        : np.count_nonzero(cumulative_postings <= settings.max_postings)
    ]
    term_masks = (
        np.array([row.strengths for row in selected_terms])
        .reshape(-1, settings.folds + 1)
        .T
        >= 1
    )
    return pa.array([row.term for row in selected_terms], pa.string()), term_masks


def _term_significance(
    non_toxic_freq: Column,
    toxic_freq: Column,
    num_non_toxic: int,
    num_toxic: int,
    min_odds_ratio: float,
) -> Column:
    """Return a term's log-likelihood ratio divided by a threshold that grows with sample size to limit false positives."""
    if not num_non_toxic or not num_toxic:
        return lit(0.0)

    def compute_class_llr(doc_freq: Column, class_size: int) -> Column:
        expected = (non_toxic_freq + toxic_freq) * (
            class_size / (num_non_toxic + num_toxic)
        )
        return when(
            doc_freq > 0, doc_freq * log(try_divide(doc_freq, expected))
        ).otherwise(0.0)

    exceeds_odds_ratio = toxic_freq * (
        num_non_toxic - non_toxic_freq
    ) > min_odds_ratio * non_toxic_freq * (num_toxic - toxic_freq)
    llr = compute_class_llr(toxic_freq, num_toxic) + compute_class_llr(
        non_toxic_freq, num_non_toxic
    )
    return when(
        exceeds_odds_ratio, llr / math.log(10 * (num_non_toxic + num_toxic))
    ).otherwise(0.0)


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to Platt's smoothed targets and return its slope and intercept."""
    num_toxic = labels.sum()
    targets = np.where(
        labels, (num_toxic + 1) / (num_toxic + 2), 1 / (len(labels) - num_toxic + 2)
    )
    return fit_logistic(np.column_stack([votes, np.ones(len(votes))]), targets)
