"""SentencePiece encoding and decoding on the ``tokenizers`` library, checked against the original library.

A batch of texts is cut into pre-tokens, and each distinct one is encoded once, on several threads.
"""

import os
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from tillwise.llm.arrays import to_list_array, lengths_to_offsets, row_sums
from tillwise.llm.piece_model import SPACE_MARKER, PieceType, PieceModel
from tillwise.llm.tasks import broadcast_model, sanitize_text, with_computed_columns
from tillwise.llm.words import strings_to_bytes

_PRE_TOKENS_PER_CALL = 8192
_ENCODED_SCHEMA = "token_ids array<int>, n_tokens bigint"
_CHECKS_SCHEMA = "round_trip boolean, parity boolean"


def encode(
    docs: DataFrame, model: PieceModel, verify: bool = True, threads: int = 2
) -> DataFrame:
    """Add the ``token_ids`` of each whole text and their number ``n_tokens``, without any control symbol.

    With ``verify``, every row also says whether its ids decode to the normalised text (``round_trip``) and whether
    the ``sentencepiece`` library normalises it and encodes each of its pre-tokens alike (``parity``). Under a unigram
    model, the two may choose differently among segmentations of equal score. A null text is empty and has no ids.
    Every row is encoded on its own; other columns are kept, unless named like the new ones.
    """
    codec = broadcast_model(docs.sparkSession, Codec(model, threads))
    schema = f"{_ENCODED_SCHEMA}, {_CHECKS_SCHEMA}" if verify else _ENCODED_SCHEMA
    return with_computed_columns(
        docs, sanitize_text(), schema, lambda texts: codec.value.encode(texts, verify)
    )


def decode(rows: DataFrame, model: PieceModel, column: str = "token_ids") -> DataFrame:
    """Add the ``text`` that a column of ids stands for, replacing any column of that name.

    A null list is the empty text. Control symbols vanish, null ids and those beyond the vocabulary read as the
    unknown piece, and bytes that form no character become replacement characters. As in the original library, a
    metaspace marker that stood in the encoded text comes back as a space.
    """
    codec = broadcast_model(rows.sparkSession, Codec(model))
    ids = coalesce(col(column).cast("array<bigint>"), array())
    return with_computed_columns(
        rows, ids, "text string", lambda lists: [codec.value.decode(lists)]
    )


class Codec:
    """Encodes and decodes the batches of one task."""

    def __init__(self, model: PieceModel, threads: int = 1):
        self.model, self.threads = model, threads

    def encode(self, texts: pa.Array, verify: bool) -> list:
        """The ids of each text and their number, and with ``verify`` the outcomes of the two checks."""
        originals = texts.to_pylist()
        normalised = self.model.normalise(originals)
        parts = self.model.pre_tokens(normalised)
        encoded, differing = self._encode_distinct(parts.distinct, verify)
        lengths = row_sums(
            pc.list_value_length(encoded).to_numpy()[parts.codes], parts.lengths
        )
        ids = to_list_array(encoded.take(parts.codes).flatten(), lengths)
        if not verify:
            return [ids, lengths]

        prefix = int(self.model.dummy_prefix)
        round_trip = [
            back == text[prefix:]
            for back, text in zip(self.decode(ids), normalised, strict=True)
        ]
        expected = (
            self._original.normalize(text).replace(SPACE_MARKER, " ")
            for text in originals
        )
        same_text = np.fromiter(map(str.__eq__, expected, normalised), bool, len(texts))
        return [
            ids,
            lengths,
            round_trip,
            same_text & (row_sums(differing[parts.codes], parts.lengths) == 0),
        ]

    def decode(self, lists: pa.Array) -> list[str]:
        """The text of each list of ids."""
        model = self.model
        ids = lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(model.pieces)), ids, model.unknown)
        data, offsets = strings_to_bytes(model.surfaces.take(ids))
        bounds = offsets[lengths_to_offsets(pc.list_value_length(lists).to_numpy())]
        starts, ends = bounds[:-1].copy(), bounds[1:]
        opening = np.flatnonzero(
            (starts < ends) & (model.dummy_prefix or model.squeeze_spaces)
        )
        # The first visible piece loses its marker. Where spaces are squeezed, so does the next while nothing is left.
        while len(opening):
            first = np.searchsorted(offsets, starts[opening], side="right") - 1
            is_text = np.isin(
                model.kinds[ids[first]], (PieceType.NORMAL, PieceType.USER_DEFINED)
            )
            starts[opening] += is_text & (data[starts[opening]] == ord(" "))
            vanished = starts[opening] == offsets[first + 1]
            opening = opening[
                model.squeeze_spaces & vanished & (starts[opening] < ends[opening])
            ]
        view = memoryview(data)
        return [
            str(view[start:end], "utf-8", "replace")
            for start, end in zip(starts, ends, strict=True)
        ]

    def _encode_distinct(
        self, parts: pa.Array, verify: bool
    ) -> tuple[pa.Array, np.ndarray]:
        """The ids of each pre-token, and whether the original library gives others."""
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        encoded = [pa.array([], pa.list_(pa.int32()))]
        differing = np.zeros(len(parts), bool)
        for start in range(0, len(parts), _PRE_TOKENS_PER_CALL):
            own = slice(start, start + _PRE_TOKENS_PER_CALL)
            batch = parts[own].to_numpy(zero_copy_only=False).tolist()
            ids = [
                encoding.ids
                for encoding in self.model.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            encoded.append(
                to_list_array(np.fromiter(chain.from_iterable(ids), np.int32), lengths)
            )
            if verify:
                differing[own] = list(
                    map(
                        list.__ne__,
                        ids,
                        self._bare_original.encode(batch, num_threads=1),
                    )
                )
        return pa.concat_arrays(encoded), differing

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model.serialized)

    @cached_property
    def _bare_original(self) -> SentencePieceProcessor:
        """The original library for text that is normalised: later fields of a protocol buffer override earlier ones."""
        no_map_no_prefix_no_squeezing = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
        return SentencePieceProcessor(
            model_proto=self.model.serialized + no_map_no_prefix_no_squeezing
        )
