"""Whitespace tokenization for batches of texts. Words are delimited by spaces, tabs and ASCII line breaks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from tillwise.llm.arrays import lengths_to_row_indices


class Words(NamedTuple):
    """Dictionary-encoded words in text order: ``codes`` index into ``distinct``; ``lengths`` counts words per text."""

    codes: np.ndarray
    distinct: pa.Array
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on whitespace and dictionary-encode the words."""
        return cls.encode(*split_words(texts))

    @classmethod
    def encode(cls, words: pa.Array, lengths: np.ndarray) -> "Words":
        """Dictionary-encode the output of any tokenizer."""
        encoded = words.dictionary_encode()
        return cls(encoded.indices.to_numpy(), encoded.dictionary, lengths)

    @property
    def texts(self) -> np.ndarray:
        """The index of each word's source text."""
        return lengths_to_row_indices(self.lengths)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count per text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    non_empty = pc.binary_length(trimmed).to_numpy() > 0
    word_lists = pc.ascii_split_whitespace(trimmed.filter(non_empty))
    lengths = np.zeros(len(texts), np.int64)
    lengths[non_empty] = pc.list_value_length(word_lists)
    return word_lists.flatten(), lengths


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and their offsets: the start of each string, then the end of the last."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of ``strings_to_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string as a signed integer."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, encoded), np.uint64, len(strings)).view(
        np.int64
    )
