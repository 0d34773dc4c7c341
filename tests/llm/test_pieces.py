"""Test encoding, decoding and token counting against ``sentencepiece`` and a dynamic programming reference."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    encode_proto_field,
    generate_text,
    build_unigram_model,
)
from tillwise.llm import piece_codec, queries
from tillwise.llm.piece_model import PieceType, PieceModel
from tillwise.llm.token_counts import TokenCounter, with_token_counts
from tillwise.llm.trie import Trie
from tillwise.runtime import create_literal_df

TEXTS = [text or "" for text in EDGE_CASE_TEXTS] + [
    generate_text(0, 300),
    "ﬁne ① Ａｂ　é",
    "a\n\nb\r\n  c ;\r",
    "12345.678",
]
TEXTS += [f"a{' ' * spaces}b{' ' * spaces}" for spaces in range(70)] + [
    "=" * length for length in range(40)
]


@pytest.fixture(scope="module")
def supplied():
    return PieceModel.load()


@pytest.fixture(
    scope="module",
    params=["supplied", "unigram", "no fallback", "no prefix", "character map"],
)
def model(request, supplied):
    rng = random.Random(0)
    text = generate_text(0, 500).replace(" ", "▁")
    pieces = {
        text[i : i + size] for i in range(len(text)) for size in (1, 2, 3, 5)
    } | set("<s>0x41")
    scores = {piece: -rng.uniform(1, 12) for piece in sorted(pieces)}
    nfkc = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    variants = {
        "unigram": build_unigram_model(scores),
        "no fallback": build_unigram_model(scores, byte_fallback=False),
        "no prefix": build_unigram_model(
            scores, normaliser=encode_proto_field(3, 0) + encode_proto_field(4, 0)
        ),
        "character map": build_unigram_model(
            scores,
            normaliser=nfkc
            + encode_proto_field(3, 1)
            + encode_proto_field(4, 1)
            + encode_proto_field(5, 1),
        ),
    }
    return (
        PieceModel.parse(variants[request.param])
        if request.param in variants
        else supplied
    )


@pytest.fixture(scope="module")
def supplied_tools(supplied):
    return (
        piece_codec.Codec(supplied),
        TokenCounter(supplied),
        SentencePieceProcessor(model_proto=supplied.serialized),
    )


def test_ids_texts_and_counts_match_sentencepiece(model):
    reference = SentencePieceProcessor(model_proto=model.serialized)
    codec = piece_codec.Codec(model)
    ids, lengths, round_trip, parity = codec.encode(pa.array(TEXTS), verify=True)
    matches = [
        actual == expected
        for actual, expected in zip(
            ids.to_pylist(), reference.encode(TEXTS), strict=True
        )
    ]
    # For a repeated character, every ordering of the same unigram pieces scores equally, so rounding breaks the tie.
    tie_index = TEXTS.index("a" * 3000) if model.is_unigram else None
    assert all(is_match or i == tie_index for i, is_match in enumerate(matches))
    assert list(map(sorted, ids.to_pylist())) == list(
        map(sorted, reference.encode(TEXTS))
    )
    assert codec.decode(ids) == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]
    assert TokenCounter(model).count(pa.array(TEXTS))[0].tolist() == lengths.tolist()
    assert (parity.tolist(), all(round_trip)) == (matches, model.byte_fallback)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("ab ▁.-=*\n\rte"), min_size=1))
def test_ids_and_counts_match_sentencepiece_for_arbitrary_text(supplied_tools, texts):
    codec, counter, reference = supplied_tools
    ids, lengths = codec.encode(pa.array(texts), verify=False)
    assert ids.to_pylist() == reference.encode(texts)
    assert counter.count(pa.array(texts))[0].tolist() == lengths.tolist()
    assert codec.decode(ids) == [text.replace("▁", " ") for text in texts]


def test_user_defined_pieces_are_not_split_and_match_sentencepiece(model):
    # The symbols overlap, contain each other, are changed by the character map or occur inside ordinary pieces.
    symbols = ["<sep>", "<sep>>", "p>>q", "\n", "\n\n\n", "①", "▁[cls]", "hemo"]
    symbol_fields = (
        encode_proto_field(
            1,
            encode_proto_field(1, symbol.encode())
            + encode_proto_field(3, PieceType.USER_DEFINED),
        )
        for symbol in symbols
    )
    extended_model = PieceModel.parse(model.serialized + b"".join(symbol_fields))
    rng = random.Random(0)
    fragments = [
        *symbols,
        " ",
        " [cls]",
        "<",
        ">",
        "q",
        "t",
        "sep",
        "ka",
        "re",
        "②",
        "🙂",
    ]
    texts = [
        *symbols,
        "[cls] ka",
        *("".join(rng.sample(fragments, rng.randrange(9))) for _ in range(300)),
    ]
    # Four newlines split into two unigram pieces that score equally in either order, so rounding breaks the tie.
    texts = [text for text in texts if not model.is_unigram or "\n" * 4 not in text]

    reference = SentencePieceProcessor(model_proto=extended_model.serialized)
    codec = piece_codec.Codec(extended_model)
    ids, lengths, _, parity = codec.encode(pa.array(texts), verify=True)
    assert ids.to_pylist() == reference.encode(texts)
    assert set(ids.flatten().to_pylist()) >= set(
        range(len(model.pieces), len(extended_model.pieces))
    )
    assert parity.all()
    assert codec.decode(ids) == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]
    assert (
        TokenCounter(extended_model).count(pa.array(texts))[0].tolist()
        == lengths.tolist()
    )


def test_forward_scores_match_full_text_viterbi_reference(model):
    scores = {
        piece.replace("▁", " "): model.scores[piece_id]
        for piece, piece_id in model.ids.items()
    }
    unk_score = min(scores.values()) - 10

    def compute_viterbi_score(text):
        best = [0.0]
        for end in range(1, len(text) + 1):
            starts = [
                start
                for start in range(max(end - 16, 0), end)
                if text[start:end] in scores or start == end - 1
            ]
            best.append(
                max(
                    best[start] + scores.get(text[start:end], unk_score)
                    for start in starts
                )
            )
        return best[-1]

    expected = list(map(compute_viterbi_score, model.normalise(TEXTS)))
    assert TokenCounter(model).count(pa.array(TEXTS))[2] == pytest.approx(
        expected, rel=1e-12
    )


def test_trie_has_one_node_per_distinct_prefix():
    words = ["tea", "té", "team", "t", "to", "a", "teal"]
    trie = Trie.of(pa.array(words))

    def get_prefix(node):
        return (
            get_prefix(trie.parents[node]) + chr(trie.characters[node]) if node else ""
        )

    assert list(map(get_prefix, trie.terminals)) == words
    assert len(trie) == len({word[:end] for word in words for end in range(5)})


def test_parity_check_detects_tokenizer_mismatch():
    model = PieceModel.parse(build_unigram_model({"▁": -1, "a": -1, "b": -1, "ab": -5}))
    model.scores[model.ids["ab"]] = -0.5
    assert piece_codec.Codec(model).encode(pa.array(["ab", "ba"]), verify=True)[
        3
    ].tolist() == [False, True]


def test_corpus_is_encoded_and_counted(spark, corpus, corpus_documents, supplied_tools):
    expected = list(
        zip(
            corpus_documents.index,
            supplied_tools[2].encode(corpus_documents.text.tolist()),
            strict=True,
        )
    )
    assert collect_sorted_rows(queries.piece_encodings(spark, corpus)) == [
        (doc_id, ids, len(ids), True, True) for doc_id, ids in expected
    ]
    counts = collect_sorted_rows(
        queries.token_counts(spark, corpus).select("doc_id", "n_tokens")
    )
    assert counts == [(doc_id, len(ids)) for doc_id, ids in expected]


def test_round_trips_edge_case_rows_and_preserves_extra_columns(spark, supplied):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 200_000)]
    docs = make_documents_df(spark, texts).selectExpr(
        "*", "'old' AS n_tokens", "CAST(NULL AS int) AS other"
    )
    decoded_df = piece_codec.decode(piece_codec.encode(docs, supplied), supplied)
    decoded_rows = collect_sorted_rows(
        decoded_df.select("doc_id", "text", "n_tokens", "other")
    )
    assert [row[1] for row in decoded_rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    counts = collect_sorted_rows(
        with_token_counts(docs, supplied).select("doc_id", "n_tokens", "other")
    )
    assert counts == [(doc_id, *rest) for doc_id, _, *rest in decoded_rows]
    empty_df = make_documents_df(spark, [])
    assert (
        piece_codec.encode(empty_df, supplied).isEmpty()
        and with_token_counts(empty_df, supplied).isEmpty()
    )


def test_decodes_edge_case_token_ids(spark, supplied):
    word_id = supplied.ids["▁the"]
    id_lists = [None, [], [1, word_id, word_id, 2], [None, -1, 99_999], [3 + 0xFF]]
    decoded_df = piece_codec.decode(
        create_literal_df(spark, enumerate(id_lists), "at int, token_ids array<int>"),
        supplied,
    )
    assert [text for _, text in collect_sorted_rows(decoded_df.drop("token_ids"))] == [
        "",
        "",
        "the the",
        " ⁇ " * 3,
        "�",
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"{}",
        build_unigram_model({"a": -1})[:-12],
        build_unigram_model({}) + encode_proto_field(2, encode_proto_field(3, 3)),
    ],
    ids=["empty", "json", "cut short", "word model"],
)
def test_rejects_invalid_or_unsupported_model_file(content):
    with pytest.raises(ValueError, match="model"):
        PieceModel.parse(content)
