"""Tests for exact and approximate vector search against a brute-force baseline."""

import math

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tillwise.llm import queries
from tillwise.llm.adaptive_search import (
    SearchSettings,
    ShardScan,
    VectorTransform,
    VectorIndex,
    critical_norm_fraction,
)
from tillwise.llm.arrays import TopK, normalize_rows
from tillwise.llm.impact_search import ImpactIndex, exact_top_k
from tillwise.llm.queries_sql import EXACT_NEIGHBOURS
from tillwise.llm.vectors import Vectors
from tillwise.runtime import create_literal_df

INVALID_VECTORS = [
    (50, None),
    (51, [1.0, None]),
    (52, [math.nan, 1.0]),
    (53, [-math.inf]),
    (54, [1e300]),
    (None, [1.0]),
]


def table(spark, rows):
    rows = [
        (vec_id, list(vector) if isinstance(vector, np.ndarray) else vector, "other")
        for vec_id, vector in rows
    ]
    return create_literal_df(
        spark, rows, "vec_id bigint, embedding array<double>, score string"
    )


def brute_force(matrix, query_ids, k):
    for query in query_ids:
        scores = (matrix * matrix[query]).sum(axis=1)
        top_k = [
            row for row in np.argsort(-scores, kind="stable").tolist() if row != query
        ][:k]
        yield from (
            (query, rank, row, scores[row].item())
            for rank, row in enumerate(top_k, start=1)
        )


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_exact_neighbours_match_reference_sql(spark, large_corpus):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{large_corpus}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_same_rows(
            queries.exact_neighbours(spark, large_corpus),
            conn.sql(EXACT_NEIGHBOURS).to_arrow_table(),
        )


@pytest.mark.parametrize(
    "magnitude", [0.004, 1, 10_000], ids=["many ties", "usual", "beyond 32 bits"]
)
def test_sharded_exact_search_matches_brute_force_with_duplicate_vectors(
    spark, magnitude
):
    matrix = magnitude * np.random.default_rng(0).normal(size=(900, 12))
    matrix[::3] = matrix[0]
    vectors_df = table(spark, enumerate(matrix))
    result_df = exact_top_k(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), 5, components_per_part=1000
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force(np.floor(256 * matrix).astype(int), range(0, 900, 5), 5)
    )


def test_impact_index_prunes_most_rows_without_false_negatives():
    matrix = np.random.default_rng(0).normal(scale=32, size=(5000, 64)).astype(int)
    index = ImpactIndex(Vectors(np.arange(5000), matrix))
    candidates = dict(index.possible_members(Vectors(np.arange(50), matrix[:50]), 5))
    assert all(
        row in candidates[query]
        for query, _, row, _ in brute_force(matrix, range(50), 5)
    )
    assert max(map(len, candidates.values())) < 250


def test_exact_search_handles_edge_case_vectors(spark):
    vectors_df = table(
        spark,
        [
            (1, [1.0, -0.001]),
            (2, [0.5]),
            (2, [0.25]),
            (3, []),
            (4, [0.0, 0.0, 9.0]),
            *INVALID_VECTORS,
        ],
    )
    result_df = exact_top_k(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 50"), 5
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 256 * 128),
        (1, 2, 3, 0),
        (1, 3, 4, 0),
    ]
    assert exact_top_k(table(spark, []), table(spark, []), 5).isEmpty()


def test_approximate_neighbours_meet_recall_target_with_exact_scores(
    spark, large_corpus
):
    embeddings = (
        pd.read_parquet(f"{large_corpus}/embeddings.parquet")
        .set_index("vec_id")
        .sort_index()
    )
    matrix = np.stack(embeddings.embedding).astype(float)
    ids = embeddings.index
    results = collect_sorted_rows(queries.approximate_neighbours(spark, large_corpus))
    actual = [
        (ids.get_loc(query), rank, ids.get_loc(row), score)
        for query, rank, row, score, _ in results
    ]
    expected = list(brute_force(matrix, np.flatnonzero(ids % 20 == 0).tolist(), 20))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [matrix[row[0]] @ matrix[row[2]] for row in actual], rel=1e-12
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert results[0][-1] == recall(actual, expected) >= 0.9


def test_approximate_search_with_varying_norms_duplicates_and_small_sample(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 48))[rng.integers(30, size=3000)] + 0.5 * rng.normal(
        size=(3000, 48)
    )
    matrix *= rng.lognormal(sigma=0.5, size=(3000, 1))
    matrix[::3] = matrix[0]
    vectors_df = table(spark, enumerate(matrix))
    index = VectorIndex.build(
        vectors_df,
        SearchSettings(sample_rows=600, recall_queries=100, components_per_part=10_000),
    )
    actual = collect_sorted_rows(index.search(vectors_df.filter("vec_id % 10 = 0"), 10))
    assert (index.sizes.sum(), len(actual)) == (3000, 3000)
    assert recall(actual, list(brute_force(matrix, range(0, 3000, 10), 10))) >= 0.9


def test_checked_search_retries_on_low_recall(spark, caplog):
    matrix = normalize_rows(np.random.default_rng(0).normal(size=(600, 24)))
    vectors_df = table(spark, enumerate(matrix))
    index = VectorIndex.build(
        vectors_df, SearchSettings(sample_rows=128, list_recall=0.7)
    )
    result_df, measured_recall = index.checked_search(
        vectors_df.filter("vec_id % 10 = 0"), 10
    )
    assert "recall of only" in caplog.text
    assert (
        measured_recall
        == recall(
            collect_sorted_rows(result_df),
            list(brute_force(matrix, range(0, 600, 10), 10)),
        )
        >= 0.9
    )


def test_approximate_search_handles_edge_case_vectors(spark):
    vectors_df = table(
        spark,
        [
            (1, [1.0, 2.0]),
            (2, [-3.0]),
            (3, [-3.0]),
            (3, [-3.0]),
            (4, [0.0]),
            (5, []),
            *INVALID_VECTORS,
        ],
    )
    result_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id <> 2"), 20
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, -3),
        (1, 2, 3, -3),
        (3, 1, 2, 9),
        (3, 2, 1, -3),
    ]
    empty_index = VectorIndex.build(table(spark, INVALID_VECTORS))
    assert empty_index.search(vectors_df, 20).isEmpty()
    assert empty_index.recall(table(spark, []), result_df.limit(0), 20) == 1


def test_scan_prunes_most_candidates_early():
    rng = np.random.default_rng(0)
    matrix = normalize_rows(rng.normal(size=(4000, 64)))
    transform = VectorTransform(64, 1, np.linalg.qr(rng.normal(size=(65, 65)))[0])
    columns = {
        "vec_id": range(4000),
        "embedding": list(matrix),
        "rotated": list(transform.of_rows(matrix)),
    }
    shard = pa.table(columns | {"list": [0] * 4000, "lists": [[0]] * 4000})
    scan = ShardScan(shard, shard[:10], transform, 5, SearchSettings())
    scan.run()
    assert len(scan.survivors(np.arange(10), np.arange(4000))[0]) < 10 * 4000 / 5


def test_scan_prunes_candidates_when_shard_has_single_inverted_list(monkeypatch):
    rng = np.random.default_rng(0)
    scored_counts = []
    original_offer = TopK.offer
    monkeypatch.setattr(
        TopK,
        "offer",
        lambda self, *args: scored_counts.append(len(args[0]))
        or original_offer(self, *args),
    )
    matrix = normalize_rows(rng.normal(size=(8000, 64)))
    transform = VectorTransform(64, 1, np.linalg.qr(rng.normal(size=(65, 65)))[0])
    columns = {
        "vec_id": range(8000),
        "embedding": list(matrix),
        "rotated": list(transform.of_rows(matrix)),
    }
    shard = pa.table(columns | {"list": [0] * 8000, "lists": [[0]] * 8000})
    query_ids, neighbour_ids, _ = ShardScan(
        shard, shard[:40], transform, 5, SearchSettings()
    ).run()
    assert sum(scored_counts) < 40 * 8000 / 5
    assert (
        recall(
            zip(query_ids, query_ids, neighbour_ids, strict=True),
            list(brute_force(matrix, range(40), 5)),
        )
        >= 0.98
    )


def test_critical_norm_fraction_matches_tail_probability():
    squares = normalize_rows(np.random.default_rng(0).normal(size=(100_000, 65))) ** 2
    assert np.mean(
        squares[:, :16].sum(axis=1) > critical_norm_fraction(16, 65, 0.01)
    ) == pytest.approx(0.01, rel=0.15)
