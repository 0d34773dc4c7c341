"""Parse a SentencePiece model protobuf and rebuild the model with the ``tokenizers`` library."""

import os
import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from tillwise.llm.words import Words, strings_to_bytes, bytes_to_strings

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

# Protobuf field numbers for the model, piece, trainer spec and normaliser spec messages, respectively.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _MARKER_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_UNIGRAM, _BPE = 1, 2

# In a unigram model, a user-defined piece scores this much per byte after the first, so it outranks all other pieces.
_USER_DEFINED_BONUS = 0.1


class PieceType(IntEnum):
    """Piece types in a SentencePiece vocabulary."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model: ``pieces``, ``scores`` and ``kinds`` indexed by id, plus normalisation settings."""

    serialized: bytes
    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load the model at ``path``, or the default model in the ``TOKENIZER_DIR`` directory."""
        return cls.parse(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
            ).read_bytes()
        )

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a unigram or BPE model, raising ``ValueError`` if it cannot be rebuilt exactly."""
        messages = list(_fields(serialized))
        entries = [
            dict(_fields(message))
            for field_number, message in messages
            if field_number == _PIECES
        ]
        trainer, normaliser = (
            dict(
                _fields(
                    b"".join(
                        message
                        for field_number, message in messages
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALISER)
        )
        kinds = np.array(
            [entry.get(_KIND, PieceType.NORMAL) for entry in entries], np.int8
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or PieceType.UNKNOWN not in kinds:
            raise ValueError("not a unigram or BPE model of SentencePiece")
        has_unsupported_whitespace = trainer.get(
            _MARKER_AS_SUFFIX
        ) or not normaliser.get(_ESCAPE_SPACES, True)
        if has_unsupported_whitespace or PieceType.UNUSED in kinds:
            raise ValueError(
                "a model with unused pieces, or with spaces not marked as prefixes, is not supported"
            )
        scores = [
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ]
        bonuses = [_USER_DEFINED_BONUS * (len(entry[_TEXT]) - 1) for entry in entries]
        return cls(
            serialized=serialized,
            pieces=[entry[_TEXT].decode() for entry in entries],
            scores=np.where(kinds == PieceType.USER_DEFINED, bonuses, scores),
            kinds=kinds,
            is_unigram=model_type == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normaliser.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
        )

    @cached_property
    def unknown(self) -> int:
        """The id of the unknown piece."""
        return int(np.argmax(self.kinds == PieceType.UNKNOWN))

    @cached_property
    def ids(self) -> dict[str, int]:
        """The piece-to-id mapping for pieces selected by score. Excludes special, byte and ``frozen`` pieces."""
        is_scored = (self.kinds == PieceType.NORMAL) | (
            self.is_unigram & (self.kinds == PieceType.USER_DEFINED)
        )
        return {
            self.pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(is_scored).tolist()
        }

    @cached_property
    def frozen(self) -> dict[str, int]:
        """The ids of user-defined BPE pieces, keyed by normalised text. Each is a single token and is never merged."""
        piece_ids = (
            []
            if self.is_unigram
            else np.flatnonzero(self.kinds == PieceType.USER_DEFINED).tolist()
        )
        return {
            self.pieces[piece_id].replace(SPACE_MARKER, " "): piece_id
            for piece_id in piece_ids
        }

    @cached_property
    def merges(self) -> list[tuple[str, str]]:
        """All BPE merge pairs, sorted by descending score. Ties favour the longer left piece."""
        ids = self.ids
        splits = (
            (piece[:index], piece[index:])
            for piece in ids
            for index in range(1, len(piece))
        )
        merges = [
            (left, right) for left, right in splits if left in ids and right in ids
        ]
        return sorted(
            merges,
            key=lambda pair: (-self.scores[ids[pair[0] + pair[1]]], -len(pair[0])),
        )

    @cached_property
    def normaliser(self) -> normalizers.Normalizer:
        """What follows the character map: the rules for spaces, and the space put before a text that is not empty."""
        steps = []
        if self.squeeze_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
            )
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """A tokenizer for already normalised text, using the model's metaspace marker, scores and byte fallback."""
        # Literal control symbols and byte piece names must be encoded as plain text. Prefix control symbols with a
        # space, which never reaches the model, and score byte pieces below any other segmentation of their names.
        tokens = [
            f" {piece}" if kind in (PieceType.UNKNOWN, PieceType.CONTROL) else piece
            for piece, kind in self._entries()
        ]
        for text, piece_id in self.frozen.items():
            tokens[piece_id] = text
        if self.is_unigram:
            scores = np.where(
                self.kinds == PieceType.BYTE, 10 * (self.scores.min() - 10), self.scores
            )
            model = models.Unigram(
                list(zip(tokens, scores.tolist(), strict=True)),
                self.unknown,
                self.byte_fallback,
            )
        else:
            vocabulary = {token: piece_id for piece_id, token in enumerate(tokens)}
            options = {
                "unk_token": tokens[self.unknown],
                "fuse_unk": True,
                "byte_fallback": self.byte_fallback,
            }
            model = models.BPE(vocabulary, self.merges, cache_capacity=0, **options)
        tokenizer = Tokenizer(model)
        tokenizer.add_tokens(
            [AddedToken(text, normalized=False) for text in self.frozen]
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, prepend_scheme="never", split=False
        )
        return tokenizer

    @cached_property
    def surfaces(self) -> pa.Array:
        """The bytes that each id decodes to."""
        overrides = {
            PieceType.CONTROL: b"",
            PieceType.UNKNOWN: self.unknown_surface.encode(),
        }
        surfaces = [
            (
                bytes.fromhex(piece[3:-1])
                if kind == PieceType.BYTE
                else overrides.get(kind, piece.replace(SPACE_MARKER, " ").encode())
            )
            for piece, kind in self._entries()
        ]
        return pa.array(surfaces, pa.large_binary())

    def normalise(self, texts: list[str]) -> list[str]:
        """Apply the model's normalisation, returning plain spaces in place of metaspace markers."""
        mapped = map(self._mapped, texts) if self.character_map else texts
        return [
            self.normaliser.normalize_str(text).replace(SPACE_MARKER, " ")
            for text in mapped
        ]

    def pre_tokens(self, normalised: list[str]) -> Words:
        """Split normalised texts at boundaries no piece can span, so each pre-token can be encoded independently."""
        data, offsets = strings_to_bytes(pa.array(normalised, pa.large_string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        for bounds in pairwise(offsets.tolist() if self.frozen else []):
            for start, end in map(
                re.Match.span, self._frozen_bytes.finditer(memoryview(data), *bounds)
            ):
                is_boundary[start:end], is_boundary[[start, end]] = False, True
        starts = np.flatnonzero(is_boundary)
        return Words.encode(
            bytes_to_strings(data, starts), np.diff(np.searchsorted(starts, offsets))
        )

    def _mapped(self, text: str) -> str:
        """The text after the character map, which leaves user-defined pieces alone."""
        parts = self._user_defined.split(text)
        parts[::2] = map(self._character_mapper.normalize_str, parts[::2])
        return "".join(parts)

    @cached_property
    def _character_mapper(self) -> normalizers.Normalizer:
        return normalizers.Precompiled(self.character_map)

    @cached_property
    def _user_defined(self) -> re.Pattern[str]:
        return re.compile(
            _longest_match_pattern(
                piece
                for piece, kind in self._entries()
                if kind == PieceType.USER_DEFINED
            )
        )

    @cached_property
    def _frozen_bytes(self) -> re.Pattern[bytes]:
        return re.compile(_longest_match_pattern(self.frozen).encode())

    @cached_property
    def _separable(self) -> np.ndarray:
        """A lookup table of splittable byte pairs: the second byte starts a character and no piece contains the pair.

        Without byte fallback, consecutive unknown characters fuse into one token, so splits only occur before a space.
        """
        next_byte = np.arange(256)
        separable = np.tile(
            next_byte >> 6 != 0b10 if self.byte_fallback else next_byte == ord(" "),
            (256, 1),
        )
        data, offsets = strings_to_bytes(
            self.surfaces.take(np.fromiter(self.ids.values(), np.int64))
        )
        interior_positions = np.setdiff1d(np.arange(len(data)), offsets)
        separable[data[interior_positions - 1], data[interior_positions]] = False
        return separable

    def _entries(self) -> Iterator[tuple[str, int]]:
        return zip(self.pieces, self.kinds.tolist(), strict=True)


def _longest_match_pattern(literals: Iterable[str]) -> str:
    """Build a regex that captures the longest literal at a position. It never matches if there are no literals."""
    return f"({'|'.join(map(re.escape, sorted(literals, key=len, reverse=True))) or '(?!)'})"


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each protobuf field. Values are integers for varints and raw bytes otherwise."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while position < len(message):
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value
        raise ValueError("the model file is cut short")

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
            continue
        size = read_varint() if wire_type == 2 else {1: 8, 5: 4}.get(wire_type)
        if size is None or position + size > len(message):
            raise ValueError("the model file is cut short or no protocol buffer")
        yield field_number, message[position : position + size]
        position += size
