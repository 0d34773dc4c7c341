"""Test the quality and toxicity classifiers on held-out labels and against brute force. The insults are fictional."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tillwise.llm import queries
from tillwise.llm.arrays import TopK
from tillwise.llm.block_max import BlockMaxIndex, SparseRows
from tillwise.llm.examples import sample_labelled_examples
from tillwise.llm.quality import QualityClassifier, QualitySettings
from tillwise.llm.toxicity import ToxicityClassifier
from tillwise.runtime import create_literal_df

INSULTS = ("grobnik", "snarfle", "blurg", "zounk")


def make_labels_df(spark, labels):
    return create_literal_df(spark, enumerate(labels), "doc_id bigint, mark int")


def generate_toxic_text(seed):
    return f"{generate_text(seed, 100)} {INSULTS[seed % 4]} {generate_text(-seed, 50)} {INSULTS[seed // 4 % 4].upper()}!"


def held_out_rows(scored_df, data_dir, modulus, remainder, threshold):
    rows = scored_df.toPandas()
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % modulus == remainder
        for doc_id in rows.doc_id
    ]
    assert rows.score.between(0, 1).all()
    assert (rows.predicted == (rows.score >= threshold)).all()
    assert sorted(rows.doc_id) == sorted(
        pd.read_parquet(f"{data_dir}/documents.parquet", columns=["doc_id"]).doc_id
    )
    return rows[rows.held_out].merge(pd.read_parquet(f"{data_dir}/labels.parquet"))


@pytest.fixture(scope="module")
def quality(spark):
    texts = [generate_text(seed, 80) for seed in range(90)]
    texts[::3] = [text.replace(" ", "### ") for text in texts[::3]]
    labels_df = make_labels_df(spark, [int(i % 3 > 0) for i in range(90)])
    return QualityClassifier.fit(
        make_documents_df(spark, texts),
        labels_df,
        "mark",
        QualitySettings(neighbours=40, sharpness=2),
    )


@pytest.fixture(scope="module")
def posts():
    """Return 420 posts, of which every seventh is toxic, followed by 40 toxic near duplicates."""
    near_duplicates = [f"{generate_toxic_text(1000)} bystander {i}" for i in range(40)]
    return [
        *(
            generate_toxic_text(seed) if seed % 7 == 0 else generate_text(seed, 150)
            for seed in range(420)
        ),
        *near_duplicates,
    ]


@pytest.fixture(scope="module")
def toxicity(spark, posts):
    labels_df = make_labels_df(
        spark, [int(i % 7 == 0 or i >= 420) for i in range(len(posts))]
    )
    return ToxicityClassifier.fit(make_documents_df(spark, posts), labels_df, "mark")


def test_quality_on_held_out_documents(spark, large_corpus):
    rows = held_out_rows(
        queries.quality_scores(spark, large_corpus), large_corpus, 5, 0, 0.3
    )
    assert (rows.predicted == rows.quality).groupby(rows.quality).mean().min() >= 0.98


def test_toxicity_on_held_out_documents(spark, large_corpus):
    rows = held_out_rows(
        queries.toxicity_scores(spark, large_corpus), large_corpus, 3, 1, 0.7
    )
    false_positive_rate, recall = rows.groupby("toxic").predicted.mean()
    assert false_positive_rate <= 0.005
    # Recall is limited because about 1 in 16 toxic documents contains no term that indicates toxicity.
    assert recall >= 0.87
    assert rows.score.mean() == pytest.approx(rows.toxic.mean(), abs=0.01)


def test_quality_score_matches_weighted_knn_vote(spark, quality):
    texts = [
        generate_text(seed, 60).replace(" ", "### ", seed - 100)
        for seed in range(100, 160, 5)
    ]
    similarities = quality.embed(pa.array(texts)).astype(float) @ quality.vectors.T
    nearest = np.argsort(-similarities, axis=1)[:, :40]
    weights = np.take_along_axis(similarities, nearest, axis=1) ** 2
    scores = [
        score
        for _, score in collect_sorted_rows(
            quality.score(make_documents_df(spark, texts)).drop("text")
        )
    ]
    assert scores == pytest.approx(
        np.average(quality.labels[nearest], axis=1, weights=weights), abs=1e-5
    )
    assert scores[0] > 0.9 > 0.3 > scores[-1]


def test_toxicity_explains_scores_and_is_robust_to_near_duplicates(
    spark, toxicity, posts
):
    texts = [
        f"{generate_text(2000, 5000)} (Blurg)",
        f"{generate_text(1000, 100)} bystander",
        posts[14],
    ]
    toxic, non_toxic, training_doc = sorted(
        toxicity.score(make_documents_df(spark, texts)).collect()
    )
    assert toxic.score > 0.7 > 0.1 > non_toxic.score
    assert (sorted(toxic.terms), non_toxic.terms, non_toxic.neighbours) == (
        ["blurg", "blurg*"],
        [],
        [],
    )
    assert all(
        "blurg" in posts[neighbour.doc_id].lower() and neighbour.label == 1
        for neighbour in toxic.neighbours
    )
    similarities = [neighbour.cosine for neighbour in toxic.neighbours]
    assert (len(similarities), similarities) == (10, sorted(similarities, reverse=True))
    assert tuple(training_doc.neighbours[0]) == (14, 1, pytest.approx(1))


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_scores_edge_case_rows_and_preserves_extra_columns(spark, request, name):
    model = request.getfixturevalue(name)
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 400_000)]
    rows = [(None, text, "old", i) for i, text in enumerate(texts)] * 2
    scored_df = model.score(
        create_literal_df(
            spark, rows, "doc_id bigint, text string, score string, label int"
        )
    )
    scores = [
        score for _, score in collect_sorted_rows(scored_df.select("label", "score"))
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[::2] == pytest.approx(scores[1::2], abs=1e-6)
    assert set(scores[:6]) == {min(scores)}
    assert model.score(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("classifier", [QualityClassifier, ToxicityClassifier])
@pytest.mark.parametrize(
    "marks", [[], [None, 7], [0, 0]], ids=["no labels", "no usable labels", "one class"]
)
def test_classifier_handles_degenerate_labels(spark, classifier, marks):
    docs = make_documents_df(spark, ["some words", None])
    (_, _, score, *_), _ = sorted(
        classifier.fit(docs, make_labels_df(spark, marks), "mark").score(docs).collect()
    )
    assert score < 0.3 if 0 in marks else score == 0.5


def test_labelled_sample_is_bounded_and_deduplicated_by_id(spark):
    docs = make_documents_df(spark, ["a"] * 50).union(
        make_documents_df(spark, ["b"] * 50)
    )
    labels_df = make_labels_df(spark, [0] * 500).union(make_labels_df(spark, [1] * 500))
    sample = collect_sorted_rows(sample_labelled_examples(docs, labels_df, "mark", 20))
    assert (len(sample), {row[1:] for row in sample}) == (20, {(1, "b")})
    assert (
        collect_sorted_rows(
            sample_labelled_examples(docs.repartition(3), labels_df, "mark", 20)
        )
        == sample
    )


def test_block_max_search_is_exact_and_skips_blocks(monkeypatch):
    def to_sparse(matrix):
        rows, terms = np.nonzero(matrix[:, :-1])
        return SparseRows(
            terms,
            matrix[rows, terms],
            np.bincount(rows, minlength=len(matrix)),
            matrix[:, -1],
        )

    rng = np.random.default_rng(0)
    candidate_counts = []
    original_offer = TopK.offer
    monkeypatch.setattr(
        TopK,
        "offer",
        lambda self, *args: candidate_counts.append(len(args[0]))
        or original_offer(self, *args),
    )
    doc_vectors, query_vectors = (
        rng.integers(1, 9, (size, 30)) * (rng.random((size, 30)) < 0.06) / 8
        for size in (3000, 200)
    )
    doc_vectors[:, -1], query_vectors[:, -1] = rng.integers(3, size=3000) / 8, 1 / 8
    top_k = BlockMaxIndex(to_sparse(doc_vectors), 30, block_rows=8).search(
        to_sparse(query_vectors), 5
    )

    scores = (
        query_vectors
        @ doc_vectors.T
        * (query_vectors[:, :-1] @ doc_vectors[:, :-1].T > 0)
    )
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert np.array_equal(
        top_k.rows,
        np.where(np.take_along_axis(scores, expected, axis=1) > 0, expected, -1),
    )
    assert sum(candidate_counts) < np.count_nonzero(scores) / 2
