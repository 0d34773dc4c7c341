"""Synthetic documents and tokenizer models for tests. The nonsense words and malformed text are intentional."""

import random
import struct
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.runtime import create_literal_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two  WORDS",
    " ÉCOLE école no-break\x1cseparator \x00 🙂 ",
    "same same same same same",
    "<s> </s> <unk> <0x41> ▁marked ▁ ",
    "漢字かな交じり文" * 40,
    "a" * 3000,
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences whose word frequencies follow Zipf's law."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tus va pe shi dor an".split()
    ranks = rng.choices(
        range(1, 3000), [1 / rank for rank in range(1, 3000)], k=num_words
    )
    words = ["".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return create_literal_df(spark, enumerate(texts), "doc_id bigint, text string")


def build_unigram_model(
    scores: Mapping[str, float], byte_fallback: bool = True, normaliser: bytes = b""
) -> bytes:
    """Build a serialized SentencePiece unigram model with the given pieces."""
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)]
    pieces += [(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)]
    pieces += [(piece, score, 1) for piece, score in scores.items()]
    entries = [
        encode_proto_field(1, text.encode())
        + encode_proto_field(2, float(score))
        + encode_proto_field(3, piece_type)
        for text, score, piece_type in pieces
    ]
    trainer_spec = encode_proto_field(3, 1) + encode_proto_field(35, int(byte_fallback))
    return (
        b"".join(encode_proto_field(1, entry) for entry in entries)
        + encode_proto_field(2, trainer_spec)
        + encode_proto_field(3, normaliser)
    )


def encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
