"""Tests for SimHash fingerprints and near-duplicate groups against brute-force reference implementations."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tillwise.llm import queries, simhash
from tillwise.llm.components import connected_components
from tillwise.runtime import create_literal_df


def fingerprint(text, width=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_components(adjacency):
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels, previous = np.arange(len(adjacency)), None
    while not np.array_equal(labels, previous):
        labels, previous = (
            np.minimum(labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)),
            labels,
        )
    return labels.tolist()


def hamming_adjacency(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        generate_text(0, 400_000 if width == 3 else 50),
    ]
    actual = collect_sorted_rows(
        simhash.with_fingerprint(make_documents_df(spark, texts), width).drop("text")
    )
    assert [value % 2**64 for _, value in actual] == [
        fingerprint(text, width) for text in texts
    ]


@pytest.mark.parametrize(
    ("distance", "chunk_rows"), [(3, 4096), (3, 16), (1, 4096), (7, 64)]
)
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, configure, distance, chunk_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        parent = rng.choice(
            [fingerprints[2], fingerprints[-1], rng.choice(fingerprints)]
        )
        fingerprints.append(
            parent
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
        )
    fingerprints = np.unique(np.array(fingerprints, np.uint64))
    fingerprints_df = create_literal_df(
        spark, zip(fingerprints.view(np.int64).tolist()), "fingerprint bigint"
    )

    edges = np.array(
        simhash.build_fingerprint_edges(fingerprints_df, distance, chunk_rows).collect()
    ).view(np.uint64)
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    adjacency[*np.searchsorted(fingerprints, edges).T] = True
    assert reference_components(adjacency | adjacency.T) == reference_components(
        hamming_adjacency(fingerprints, distance)
    )


def test_groups_match_reference_with_injected_near_duplicates(
    spark, corpus_documents, tmp_path
):
    original = generate_text(1, 3000)
    texts = [
        *corpus_documents.text,
        *(f"{original} edit {i}" for i in range(300)),
        None,
        "",
        original.upper(),
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = list(map(fingerprint, texts))
    expected = zip(
        map("{:016x}".format, fingerprints),
        reference_components(hamming_adjacency(fingerprints, 3)),
        strict=True,
    )
    actual = collect_sorted_rows(queries.simhash_groups(spark, str(tmp_path)))
    assert actual == [(doc_id, *row) for doc_id, row in enumerate(expected)]
    assert len(set(fingerprints[-303:-3])) > 1
    assert (
        {row[2] for row in actual[-303:-3]}
        == {actual[-1][2]}
        == {len(corpus_documents)}
    )


def test_deduplication_keeps_one_row_per_group_regardless_of_ids_and_columns(spark):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (7, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (3, text_b),
        (None, text_c),
        (None, text_c),
        (9, None),
    ]
    docs_df = create_literal_df(spark, [*rows, (8, "")], "doc_id bigint, text string")
    docs_df = docs_df.selectExpr(
        "*", "'x' AS fingerprint", "1 AS count", "2 AS row", "3 AS leader"
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(3, text_a), (3, text_b), (None, text_c), (8, "")]
    assert sorted(map(tuple, deduped_df.collect()), key=str) == sorted(
        [(*row, "x", 1, 2, 3) for row in expected], key=str
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = random.Random(0).sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(1000, leaf) for leaf in range(900, 3000)],
        (2999, 2998),
    ]
    result_df = connected_components(
        create_literal_df(spark, edges, "one bigint, other bigint"), edges_per_part=100
    )
    assert collect_sorted_rows(result_df) == [
        (node, -150) for node in range(-150, 150)
    ] + [(node, 900) for node in range(900, 3000)]


def test_empty_table_has_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_rejects_max_distance_too_large_to_guarantee_shared_byte(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.build_fingerprint_edges(spark.range(1).toDF("fingerprint"), 8)


def test_deduplication_handles_row_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_row_hash", lambda: xxhash64(lit(0)))
    docs_df = make_documents_df(
        spark, [generate_text(0, 200), generate_text(0, 200), generate_text(1, 200)]
    )
    assert collect_sorted_rows(
        simhash.drop_near_duplicates(docs_df).select("doc_id")
    ) == [(0,), (2,)]
