"""Test the Katz backoff model against a dictionary-based reference implementation of the textbook recursion."""

import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tillwise.llm import parcels, queries
from tillwise.llm.katz import KatzModel, KatzSettings
from tillwise.runtime import create_literal_df

START, END, UNKNOWN = "start", "end", "unknown"


def extract_ngrams(text, order):
    tokens = (
        [START] * (order - 1)
        + re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        + [END]
    )
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceKatzModel:
    def __init__(self, texts, order, discount_cutoff=5):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.total, self.backoff = cache(self.total), cache(self.backoff)
        for length in range(1, order + 1):
            counts = Counter(
                ngram for text in texts for ngram in extract_ngrams(text, length)
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            for r in range(1, discount_cutoff + 1):
                if (
                    n[r]
                    and n[1]
                    and (
                        correction := (discount_cutoff + 1)
                        * n[discount_cutoff + 1]
                        / n[1]
                    )
                    != 1
                ):
                    discount = ((r + 1) * n[r + 1] / n[r] / r - correction) / (
                        1 - correction
                    )
                    self.discounts[length, r] = discount if 0 < discount < 1 else 1

    def kept(self, context, count):
        return count * self.discounts.get((len(context) + 1, count), 1)

    def total(self, context):
        counts = self.followers[context].values()
        return sum(counts) + all(self.kept(context, count) == count for count in counts)

    def backoff(self, context):
        remaining_mass = 1 - math.fsum(
            self.probability((*context, word)) for word in self.followers[context]
        )
        lower_order_probs = [
            self.probability((*context[1:], word))
            for word in self.followers[context]
            if context
        ]
        return remaining_mass / (1 - math.fsum(lower_order_probs))

    def probability(self, ngram):
        context = ngram[:-1]
        if count := self.followers[context].get(ngram[-1]):
            return self.kept(context, count) / self.total(context)
        return self.backoff(context) * (self.probability(ngram[1:]) if context else 1)

    def figures(self, texts):
        unigram_counts = self.followers[()]
        smoothed_total = sum(unigram_counts.values()) + len(unigram_counts) + 1
        for text in texts:
            counts = [
                unigram_counts.get(token, 0) for (token,) in extract_ngrams(text, 1)
            ]
            base_score = sum(
                math.log10((count + 1) / smoothed_total) for count in counts
            )
            score = sum(
                math.log10(self.probability(ngram))
                for ngram in extract_ngrams(text, self.order)
            )
            yield len(counts), sum(map(bool, counts)), base_score, score


def test_corpus_scores_match_reference(spark, corpus, corpus_documents):
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in corpus_documents.index]
    )
    reference = ReferenceKatzModel(corpus_documents.text[~held_out].tolist(), 2)
    actual = queries.katz_scores(spark, corpus).toPandas().sort_values("doc_id")
    assert actual.held_out.tolist() == held_out.tolist()
    assert set(actual.train_tokens) == {sum(reference.followers[()].values())}
    metrics = actual[["n_tokens", "n_known", "base_score", "score"]]
    np.testing.assert_allclose(
        metrics, list(reference.figures(corpus_documents.text)), rtol=1e-9
    )
    assert (
        actual.score[actual.held_out].sum() > actual.base_score[actual.held_out].sum()
    )


@pytest.mark.parametrize(("order", "frequent_grams"), [(1, 0), (3, 40)])
def test_scores_are_independent_of_broadcast_size(spark, order, frequent_grams):
    train_texts = [
        *(generate_text(seed, 150) for seed in range(60)),
        *["lo mi " * 9] * 30,
        *EDGE_CASE_TEXTS[:6],
    ]
    texts = [*train_texts[:3], *EDGE_CASE_TEXTS, generate_text(99, 30_000)]
    settings = KatzSettings(
        order, frequent_grams=frequent_grams, text_bytes_per_shard=4000
    )
    actual = collect_sorted_rows(
        KatzModel.fit(make_documents_df(spark, train_texts), settings).score(
            make_documents_df(spark, texts)
        )
    )
    reference = ReferenceKatzModel(train_texts, order)
    np.testing.assert_allclose(
        [row[1:] for row in actual], list(reference.figures(texts)), rtol=1e-9
    )
    for context in [*list(reference.followers)[::400], (UNKNOWN,) * (order - 1)]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.followers[()], UNKNOWN]
        ) == pytest.approx(1)


def test_handles_empty_training_set_and_duplicate_ids(spark):
    model = KatzModel.fit(make_documents_df(spark, []))
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, None, None)]
    docs = create_literal_df(spark, rows, "doc_id bigint, text string, score string")
    assert collect_sorted_rows(model.score(docs)) == [
        (None, 1, 0, 0, 0),
        (1, 6, 0, 0, 0),
    ]
    assert model.score(make_documents_df(spark, [])).isEmpty()


def test_pack_unpack_round_trip_preserves_values_and_order_within_shards():
    values = np.array([0, 1, 255, 2**24 - 2, 2**24 - 1, 2**24, -1, -(2**63), 2**63 - 1])
    records = np.random.default_rng(0).choice(values, (3, 700_000))
    shards = np.arange(700_000) % 2
    unpacked = np.hstack(
        list(parcels.unpack_batches([parcels.pack_records(0, shards, records)]))
    )
    assert np.array_equal(unpacked, np.hstack([records[:, ::2], records[:, 1::2]]))
