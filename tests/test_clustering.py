"""Tests for k-means, the elbow method and silhouette scores, using brute-force references and synthetic clusters."""

import numpy as np
import pytest

from tests import brute_force, made_up
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tillwise.operators.cells import MAX_CELLS
from tillwise.operators.clustering import SUMMARY_CELLS, find_elbow, fit_kmeans
from tillwise.operators.profile import FEATURES
from tillwise.operators.segments import (
    Segmenter,
    drop_small_segments,
    build_elbow_table,
    run_silhouette_sweep,
    refit_with_warm_start,
)
from tillwise.operators.silhouette import with_silhouette
from tillwise.queries import segments
from tillwise.queries.customers_sql import CUSTOMER_PROFILE


@pytest.fixture(scope="module", params=["shop", "messy_shop"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def customers(folder):
    """Return customer profiles ordered by customer ID, with their current segment (-1 if unassigned)."""
    query = f"""
    SELECT * REPLACE (coalesce(segment, -1) AS segment)
    FROM ({CUSTOMER_PROFILE}) LEFT JOIN segment_labels USING (customer_id) ORDER BY customer_id
    """
    return run_sql(query, folder).to_pandas()


@pytest.mark.parametrize(
    ("costs", "k"),
    [
        ([100, 80, 60, 45, 35, 30, 28, 27, 26, 25], 7),
        ([200, 170, 143, 121, 104, 92, 80, 69, 58, 47], 7),
        (
            [
                664529.5198954025,
                466028.2616076853,
                356288.1337344104,
                295577.86117329565,
                266924.61340523657,
                249437.99099700275,
                242715.77065293532,
                139137.65738338124,
                124541.91543760864,
                116520.76974287428,
            ],
            8,
        ),
        ([100, 60, 35, 25, 20, 18, 17, 16.5, 16, 15.8], 6),
        ([100, 80, 65, 55, 47, 40, 35, 32, 30, 28], 8),
        ([100, 50, 30, 25, 15, 14, 13.5, 13, 12.8, 12.6], 5),
        ([100, 40, 20, 18, 17, 16.5, 16.2, 16, 15.9, 15.8], 3),
        ([100, 90, 80, 70, 60, 50, 40, 30, 22, 15], 8),
        ([100, 85, 70, 55, 40, 35, 30, 28, 27.5, 27], 8),
        ([100, 50, 30, 28, 27, 26.5, 26, 25.8, 25.7, 25.6], 3),
        ([100, 40, 20, 19.5, 19.2, 19, 18.8, 18.7, 18.6, 18.5], 3),
        ([100, 90, 80, 70, 60, 50, 40, 30, 20, 10], 10),
        ([100, 80, 61, 43, 30], 3),
    ],
)
def test_find_elbow_returns_expected_k(costs, k):
    """Each case pairs a cost curve, starting at k=1, with its expected elbow."""
    assert find_elbow(costs) == k


def test_find_elbow_requires_at_least_three_costs():
    with pytest.raises(ValueError, match="three"):
        find_elbow([2, 1])


def test_cost_curve_is_close_to_best_of_ten_reference_runs(spark, folder, customers):
    points = brute_force.robust_scale(customers)
    ks, costs, is_chosen = zip(
        *collect_sorted_rows(segments.kmeans_cost_curve(spark, folder)), strict=True
    )
    assert ks == tuple(range(1, 11))
    assert is_chosen == tuple(k == find_elbow(costs) for k in ks)
    assert costs[0] == pytest.approx(len(points) * points.var(axis=0).sum(), rel=1e-9)
    for k, cost in zip(ks, costs, strict=True):
        assert cost <= 1.2 * brute_force.best_kmeans_cost(points, k)


def test_cost_is_zero_when_k_reaches_distinct_profile_count(spark):
    profiles_df = made_up.make_profiles_df(
        spark, recency=[0.1, 0.1, 0.1, 0.7, 0.7, 5.3]
    )
    assert [
        cost > 0 for _, cost, _ in collect_sorted_rows(build_elbow_table(profiles_df))
    ] == [True] * 2 + [False] * 8
    assert collect_sorted_rows(
        run_silhouette_sweep(profiles_df, [3, 4]).select("k").distinct()
    ) == [(3,)]
    assert len(Segmenter.fit(profiles_df, k=8).centres.segments) == 3


def test_synthetic_clusters_are_recovered_after_repartition_and_model_reload(
    spark, tmp_path
):
    true_labels = np.repeat([0, 1, 2, 3], [300, 200, 100, 1])
    noise = np.random.default_rng(0).normal(size=(2, len(true_labels)))
    profiles_df = made_up.make_profiles_df(
        spark,
        recency=30 * true_labels**2 + noise[0],
        monetary=-100 * true_labels**3 + noise[1],
    )
    Segmenter.fit(profiles_df.repartition(7), k=4).save(spark, str(tmp_path))
    assigned_df = Segmenter.load(spark, str(tmp_path)).assign(profiles_df)
    assert [
        segment
        for _, segment in collect_sorted_rows(
            assigned_df.select("customer_id", "segment")
        )
    ] == true_labels.tolist()
    assert_same_rows(
        drop_small_segments(assigned_df), assigned_df.filter("segment < 3")
    )


def test_warm_start_refit_matches_reference_lloyd_iterations(spark, folder, customers):
    initial_labels = customers.segment.to_numpy()
    final_labels, iterations = brute_force.run_lloyd(
        brute_force.robust_scale(customers), initial_labels, 0.001
    )
    expected = [
        (*row, iterations)
        for row in zip(customers.customer_id, initial_labels, final_labels, strict=True)
    ]
    assert collect_sorted_rows(segments.segment_warm_refit(spark, folder)) == expected


def test_warm_start_refit_without_labels_leaves_customers_unassigned(spark):
    refitted_df = refit_with_warm_start(
        made_up.make_profiles_df(spark, recency=[1]),
        made_up.table(spark, "segment_labels", []),
    )
    assert collect_sorted_rows(refitted_df) == [(1, -1, -1, 0)]


def test_silhouette_estimates_are_close_to_exact_pairwise_scores(
    spark, folder, customers
):
    has_segment = customers.segment.to_numpy() >= 0
    exact_scores = brute_force.silhouette_scores(
        brute_force.robust_scale(customers)[has_segment],
        customers.segment.to_numpy()[has_segment],
    )
    ids, _, estimates = zip(
        *collect_sorted_rows(segments.segment_silhouette(spark, folder)), strict=True
    )
    assert ids == tuple(customers.customer_id[has_segment])
    assert np.mean(np.abs(estimates - exact_scores) <= 0.05) >= 0.99
    assert np.mean(estimates) == pytest.approx(exact_scores.mean(), abs=0.01)


@pytest.mark.parametrize(
    ("positions", "labels", "expected"),
    [
        ([0, 2, 10], [0, 0, 1], [0.8, 0.75, 0]),
        ([1, 2, 3], [4, 4, 4], [0, 0, 0]),
        ([7.7] * 4, [0, 0, 1, 1], [0] * 4),
    ],
    ids=["lone customer", "one segment", "all in one place"],
)
def test_silhouette_handles_degenerate_segments(spark, positions, labels, expected):
    scored_df = with_silhouette(
        made_up.make_profiles_df(spark, recency=positions, segment=labels), FEATURES
    )
    assert [
        score
        for _, score in collect_sorted_rows(
            scored_df.select("customer_id", "silhouette")
        )
    ] == pytest.approx(expected)


def test_sweep_reports_mean_silhouette_of_converged_segments(spark, folder, customers):
    points = brute_force.robust_scale(customers)
    sweep = (
        segments.silhouette_k_sweep(spark, folder).toPandas().sort_values("customer_id")
    )
    assert set(sweep.k) == {4, 6, 8, 11}
    for k, group in sweep.groupby("k"):
        labels, (mean_score,) = group.segment.to_numpy(), group.mean_silhouette.unique()
        assert set(labels) == set(range(k))
        assert brute_force.nearest_centroid_agreement(points, labels) >= 0.98
        assert mean_score == pytest.approx(
            brute_force.silhouette_scores(points, labels).mean(), abs=0.02
        )


def test_silhouette_estimates_are_within_tolerance_on_large_dataset(spark, large_shop):
    query = f"FROM ({CUSTOMER_PROFILE}) LEFT JOIN segment_labels USING (customer_id) ORDER BY customer_id"
    profiles = run_sql(query, large_shop).to_pandas()
    has_segment = profiles.segment.notna().to_numpy()
    exact_scores = brute_force.silhouette_scores(
        brute_force.robust_scale(profiles)[has_segment],
        profiles.segment.to_numpy()[has_segment],
    )
    estimates = [
        score
        for *_, score in collect_sorted_rows(
            segments.segment_silhouette(spark, large_shop)
        )
    ]
    assert np.abs(estimates - exact_scores).max() < 0.01


def test_silhouette_raises_when_summary_exceeds_cell_limit(spark):
    with pytest.raises(ValueError, match="fewer cells"):
        with_silhouette(
            made_up.make_profiles_df(spark, recency=[1, 2], segment=[0, 1]),
            FEATURES,
            MAX_CELLS,
        )


def test_k_can_exceed_default_summary_size(spark, monkeypatch):
    monkeypatch.setattr("tillwise.operators.clustering.RESTARTS", 1)
    k = SUMMARY_CELLS + 1
    fits = fit_kmeans(
        made_up.make_profiles_df(spark, recency=np.arange(k + 20)), ["recency"], [k]
    )
    assert fits[k].sizes.all()
    assert fits[k].cost > 0


def test_kmeans_aggregates_all_arrow_batches_without_higher_order_functions(
    spark, configure, monkeypatch, capsys
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    profiles_df = made_up.make_profiles_df(spark, recency=[0, 2] * 30 + [100, 104] * 10)
    original_collect = type(profiles_df).collect
    monkeypatch.setattr(
        type(profiles_df), "collect", lambda df: df.explain() or original_collect(df)
    )
    fit = fit_kmeans(profiles_df, FEATURES, [1, 2])[2]
    assert sorted(zip(fit.means[:, 0], fit.sizes, strict=True)) == [(1, 60), (102, 20)]
    assert fit.cost == 60 * 1 + 20 * 4
    assert "lambdafunction" not in capsys.readouterr().out
