"""A k-nearest-neighbour document quality classifier using latent semantic analysis (LSA).

Each text is a bag of three kinds of term: words, word shapes ("Aa," or "A!"), and each word's distance from its
previous occurrence. The last two capture noise, all-caps text and repetition regardless of vocabulary. Terms are
hashed and weighted by TF-IDF, and a truncated SVD of the labelled examples defines the latent space
(Deerwester et al., 1990).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    run_start_mask,
    normalize_rows,
)
from tillwise.llm.examples import sample_labelled_examples
from tillwise.llm.tasks import broadcast_model, sanitize_text, with_computed_columns
from tillwise.llm.words import Words, strings_to_bytes, hash_strings, bytes_to_strings

_WORD_SLOTS = 768
_SHAPE_SLOTS = 246
_GAP_SLOTS = 10
_TOTAL_SLOTS = _WORD_SLOTS + _SHAPE_SLOTS + _GAP_SLOTS
_COSINES_PER_BLOCK = 2**20

# Floating-point error in a cosine similarity depends on the shape of the block it was computed in.
_ROUNDING_TOLERANCE = 1e-12

# Word shapes use "A" for uppercase letters, "0" for digits and "a" for other letters; ASCII symbols are unchanged.
_SHAPE_OF_BYTE = np.array(
    [
        ord(
            "a"
            if not char.isascii() or char.islower()
            else "A" if char.isupper() else "0" if char.isdigit() else char
        )
        for char in map(chr, range(256))
    ],
    np.uint8,
)


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters. ``max_examples`` caps the training sample and, with ``dimensions``, the broadcast size.

    Each of the ``neighbours`` is weighted by its cosine similarity raised to the power of ``sharpness``.
    """

    max_examples: int = 8192
    dimensions: int = 64
    neighbours: int = 15
    sharpness: int = 16


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: the LSA ``projection`` of term weights, and the examples' unit ``vectors`` and ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    settings: QualitySettings

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        settings: QualitySettings = QualitySettings(),
    ) -> "QualityClassifier":
        """Fit on the documents whose ``label`` in ``labels`` is 0 or 1; see ``sample_labelled_examples``."""
        examples = sample_labelled_examples(docs, labels, label, settings.max_examples)
        examples = with_computed_columns(
            examples,
            col("text"),
            "slots array<smallint>, weights array<float>",
            _sparse_term_features,
        )
        sample = examples.drop("text").toArrow().sort_by("doc_id")

        features = np.zeros((len(sample), _TOTAL_SLOTS), np.float32)
        row_indices = lengths_to_row_indices(
            pc.list_value_length(sample["slots"]).to_numpy()
        )
        features[row_indices, pc.list_flatten(sample["slots"]).to_numpy()] = (
            pc.list_flatten(sample["weights"]).to_numpy()
        )
        idf = (
            np.log((1 + len(features)) / (1 + np.count_nonzero(features, axis=0))) + 1
        ).astype(np.float32)
        tfidf = normalize_rows(features * idf)
        _, singular_vectors = np.linalg.eigh(tfidf.T @ tfidf)
        projection = idf[:, None] * singular_vectors[:, ::-1][
            :, : min(settings.dimensions, len(features))
        ].astype(float)
        return cls(
            projection,
            normalize_rows(features @ projection),
            sample["label"].to_numpy(),
            settings,
        )

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add a score from 0 to 1 for each full text: the similarity-weighted fraction of positive nearest neighbours.

        Null or blank text scores 0. Text with no similar example scores 0.5, including when the training set is
        empty. Examples tied with the k-th neighbour also vote. Each row is scored independently, using only its
        text. Existing columns are preserved, except that one named ``column`` is replaced.
        """
        model = broadcast_model(docs.sparkSession, self)
        return with_computed_columns(
            docs,
            sanitize_text(),
            f"`{column}` double",
            lambda texts: [model.value.score_texts(texts)],
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed each text as a unit vector in the latent space."""
        return normalize_rows(_hashed_term_features(texts) @ self.projection)

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Score a batch by exact cosine similarity to all examples, one block of texts at a time."""
        scores = np.full(len(texts), 0.5)
        if len(self.labels):
            vectors = self.embed(texts)
            block_size = max(1, _COSINES_PER_BLOCK // len(self.labels))
            for start in range(0, len(texts), block_size):
                scores[start : start + block_size] = self._vote(
                    vectors[start : start + block_size] @ self.vectors.T
                )
        return scores * (
            pc.binary_length(pc.ascii_trim_whitespace(texts)).to_numpy() > 0
        )

    def _vote(self, cosines: np.ndarray) -> np.ndarray:
        kth = max(len(self.labels) - self.settings.neighbours, 0)
        row_indices, neighbours = np.nonzero(
            cosines
            >= np.partition(cosines, kth, axis=1)[:, kth, None] - _ROUNDING_TOLERANCE
        )
        weights = (
            np.maximum(cosines[row_indices, neighbours] - _ROUNDING_TOLERANCE, 0)
            ** self.settings.sharpness
        )
        total_weight = np.bincount(row_indices, weights, len(cosines))
        positive_weight = np.bincount(
            row_indices, weights * self.labels[neighbours], len(cosines)
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=np.full(len(cosines), 0.5),
            where=total_weight > 0,
        ).round(9)


def _hashed_term_features(texts: pa.Array) -> np.ndarray:
    """Return the square root of the term count for each text and feature slot."""
    words = Words.of(texts)
    row_indices = words.texts
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))
    feature_slots = (
        (word_hashes % _WORD_SLOTS)[words.codes],
        (_WORD_SLOTS + _shape_hashes(words.distinct) % _SHAPE_SLOTS)[words.codes],
        _WORD_SLOTS + _SHAPE_SLOTS + _repeat_distance_buckets(words.codes, row_indices),
    )
    counts = sum(
        np.bincount(
            row_indices * _TOTAL_SLOTS + slots, minlength=len(texts) * _TOTAL_SLOTS
        )
        for slots in feature_slots
    )
    return np.sqrt(counts, dtype=np.float32).reshape(-1, _TOTAL_SLOTS)


def _sparse_term_features(texts: pa.Array) -> list[pa.Array]:
    features = _hashed_term_features(texts)
    row_indices, slots = np.nonzero(features)
    lengths = np.count_nonzero(features, axis=1)
    return [
        to_list_array(slots.astype(np.int16), lengths),
        to_list_array(features[row_indices, slots], lengths),
    ]


def _shape_hashes(words: pa.Array) -> np.ndarray:
    data, offsets = strings_to_bytes(words)
    char_classes = _SHAPE_OF_BYTE[data]
    is_run_start = run_start_mask(char_classes)
    is_run_start[offsets[:-1]] = True
    shapes = bytes_to_strings(
        char_classes[is_run_start], lengths_to_offsets(is_run_start)[offsets]
    ).dictionary_encode()
    return hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]


def _repeat_distance_buckets(codes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's distance from its previous occurrence in the text; 0 if none is in range."""
    sorted_codes, positions = np.divmod(
        np.sort(codes * np.int64(len(codes)) + np.arange(len(codes))),
        max(len(codes), 1),
    )
    repeat_indices = np.flatnonzero(
        ~(run_start_mask(sorted_codes) | run_start_mask(row_indices[positions]))
    )
    bit_lengths = np.frexp(positions[repeat_indices] - positions[repeat_indices - 1])[1]
    buckets = np.zeros(len(codes), np.int64)
    buckets[positions[repeat_indices]] = np.where(
        bit_lengths < _GAP_SLOTS, bit_lengths, 0
    )
    return buckets
