"""Test source mixing against hand-computed targets, and the distributed running sum against a per-source sort."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import make_documents_df
from tillwise.llm import mixing, queries
from tillwise.llm.mixing import (
    SamplingSpec,
    Mixture,
    round_robin_weights,
    allocate_source_budgets,
    with_size_and_weight,
)
from tillwise.runtime import create_literal_df

WEIGHTED_DOCS_SCHEMA = "doc_id bigint, source string, size bigint, weight double"


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap():
    sizes = {"a": 1, "b": 10, "c": 89, "d": 0, "e": 5}
    weights = {"a": 2, "b": 1, "c": 1, "d": 4}
    assert allocate_source_budgets(sizes, weights, Fraction(100), 3) == {
        "a": 3,
        "b": 30,
        "c": 67,
        "d": 0,
        "e": 0,
    }
    assert allocate_source_budgets(sizes, weights, Fraction(1000), 1) == sizes | {
        "e": 0
    }


def test_size_and_weight_of_edge_case_texts(spark):
    texts = [
        None,
        " \v",
        "Good words, café.",
        "words words words ###",
        "a b c " * 100_000,
    ]
    actual = collect_sorted_rows(
        with_size_and_weight(
            make_documents_df(spark, texts).withColumn("size", lit("old"))
        ).drop("text")
    )
    assert [row[1:] for row in actual] == [
        (0, 0),
        (0, 0),
        (3, 1),
        (4, 0.25),
        (200_000, 0.5),
    ]


def test_corpus_mix_meets_its_targets(spark, corpus, corpus_documents):
    rows = queries.source_mix(spark, corpus).toPandas().set_index("doc_id").sort_index()
    assert (
        rows["size"].tolist()
        == corpus_documents.text.str.count(r"[^\x20\x09-\x0D]+").tolist()
    )
    assert (rows.taken == rows.copies * rows["size"]).all() and rows.copies.between(
        0, 3
    ).all()
    sources = rows.groupby("source").agg(
        size=("size", "sum"),
        longest=("size", "max"),
        target=("target", "max"),
        taken=("taken", "sum"),
    )
    assert rows.source_size.tolist() == sources["size"][rows.source].tolist()
    assert sources.target.sum() == pytest.approx(rows["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources.longest / 2).all()
    target_per_weight = (sources.target / np.resize([1, 2, 3], len(sources)))[
        sources.target < 3 * sources["size"]
    ]
    assert target_per_weight.to_numpy() == pytest.approx(target_per_weight.max())


@pytest.mark.parametrize(
    "bands", [mixing._BANDS_PER_DOUBLING, (1, 4)], ids=["fine bands", "crowded bands"]
)
def test_selects_prefix_of_each_sorted_source_and_favours_quality(
    spark, monkeypatch, bands
):
    monkeypatch.setattr(mixing, "_BANDS_PER_DOUBLING", bands)
    rng = np.random.default_rng(0)
    sources = rng.choice(["hot", "warm", "cold"], 6000, p=[0.7, 0.2, 0.1]).tolist()
    rows = [
        (i, source, int(rng.integers(50)), 1.0 if i % 2 else 0.2)
        for i, source in enumerate(sources)
    ]
    docs = create_literal_df(spark, rows, WEIGHTED_DOCS_SCHEMA)
    weights = {"hot": 1, "warm": 5, "cold": 4}
    mixture = Mixture.plan(docs, weights)
    actual = (
        mixture.allot(docs)
        .withColumn("key", SamplingSpec().key())
        .toPandas()
        .sort_values("key")
    )

    for _, group in actual.groupby("source"):
        epochs, budget = divmod(group.target.iloc[0], group["size"].sum())
        assert (
            group.copies.tolist()
            == (epochs + (group["size"].cumsum() - group["size"] / 2 < budget)).tolist()
        )
    low_quality_rate, high_quality_rate = (
        actual[actual.source == "hot"].groupby("weight").copies.mean()
    )
    assert np.log1p(-high_quality_rate) / np.log1p(-low_quality_rate) == pytest.approx(
        5, rel=0.25
    )
    resampled_df = Mixture.plan(docs.repartition(5), weights).sample(docs)
    assert dict(resampled_df.groupBy("doc_id").count().collect()) == dict(
        actual[actual.copies > 0].set_index("doc_id").copies
    )


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, 10, None),
        (None, "b", 10, float("nan")),
        (2, "", None, -1.0),
        *[(3, "B", 20, 1.0)] * 2,
    ]
    docs = create_literal_df(spark, rows, WEIGHTED_DOCS_SCHEMA).selectExpr(
        "*", "'old' AS target", "'kept' AS key", "0 AS epochs"
    )
    mixture = Mixture.plan(docs, round_robin_weights(1, 2, 3))
    assert collect_sorted_rows(
        mixture.allot(docs).select("source", "source_size", "target", "taken", "key")
    ) == [
        (None, 10, 10, 10, "kept"),
        ("", 0, 0, 0, "kept"),
        *[("B", 40, 20, 20, "kept")] * 2,
        ("b", 10, 30, 30, "kept"),
    ]
    assert (mixture.sample(docs).columns, mixture.sample(docs).count()) == (
        docs.columns,
        6,
    )


def test_empty_input_returns_empty_mix(spark):
    docs = create_literal_df(spark, [], WEIGHTED_DOCS_SCHEMA)
    assert_same_rows(Mixture.plan(docs, {}).sample(docs), docs)
