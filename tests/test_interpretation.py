"""Tests for segment interpretation models, their metrics and feature importance."""

import math

import numpy as np
import pytest

from tests import made_up
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tillwise.operators import importance, metrics
from tillwise.operators.interpreter import QUICK_SEARCH, BoostedInterpreter
from tillwise.operators.profile import FEATURES
from tillwise.operators.rules import Condition, Rule, RuleModel
from tillwise.operators.tuning import RandomSearch, holdout_split, with_fold
from tillwise.plans.segment_study import train_classifier
from tillwise.queries import interpretation
from tillwise.queries.customers_sql import CUSTOMER_PROFILE
from tillwise.runtime import create_literal_df


@pytest.fixture(scope="module")
def customers(spark, shop):
    """Return the labelled customer profiles with their train/test assignment."""
    return (
        run_sql(CUSTOMER_PROFILE, shop)
        .to_pandas()
        .merge(interpretation.holdout_split(spark, shop).toPandas())
    )


@pytest.fixture(scope="module")
def latest_model(shop):
    """Return a function that applies the latest rule model version to a pandas DataFrame."""
    rules = run_sql(
        "FROM interpreter_rules QUALIFY model_version = max(model_version) OVER () ORDER BY rule_id",
        shop,
    )
    conditions = rules["conditions"].to_pylist()
    segments = rules["segment"].to_pylist()
    return lambda profiles: np.select(
        [
            matches_conditions(profiles, rule_conditions)
            for rule_conditions in conditions
        ],
        segments,
        -1,
    )


def matches_conditions(profiles, conditions):
    mask = np.ones(len(profiles), bool)
    for condition in conditions:
        if condition is None or condition["feature"] not in FEATURES:
            return ~np.ones_like(mask)
        values = profiles[condition["feature"]].to_numpy()
        mask &= condition["above"] is None or values > condition["above"]
        mask &= condition["at_most"] is None or values <= condition["at_most"]
    return mask


def expected_permutation_hit_rate(predict, group, feature):
    """Return the mean hit rate over all permutations of a feature, in which all customer pairs are equally likely."""
    pairs = group.drop(columns=feature).merge(
        group[feature].value_counts().reset_index(), how="cross"
    )
    return np.average(predict(pairs) == pairs.segment, weights=pairs["count"])


def test_holdout_samples_a_fifth_uniformly_regardless_of_partitioning(spark):
    ids_df = spark.range(20_000).toDF("customer_id")
    is_test = np.array([flag for _, flag in collect_sorted_rows(holdout_split(ids_df))])
    for subset in (is_test, is_test[:10_000], is_test[10_000:], is_test[::7]):
        assert abs(subset.sum() - len(subset) / 5) <= 2 * math.sqrt(len(subset))
    assert_same_rows(holdout_split(ids_df.repartition(3)), holdout_split(ids_df))
    assert collect_sorted_rows(holdout_split(ids_df, seed=1)) != collect_sorted_rows(
        holdout_split(ids_df)
    )


def test_folds_are_stratified_by_segment(spark):
    folds_df = with_fold(
        made_up.make_profiles_df(spark, segment=[0] * 30 + [1] * 3), folds=3
    )
    fold_sizes = collect_sorted_rows(folds_df.groupBy("segment", "fold").count())
    assert fold_sizes == [
        (segment, fold, size)
        for segment, size in [(0, 10), (1, 1)]
        for fold in range(3)
    ]


def test_random_search_candidates_are_distinct_and_deterministic():
    grid = {"trees": (1, 2, 3), "learning_rate": (0.1, 0.5), "max_depth": (2,)}
    assert (
        RandomSearch(grid, 4, 2).candidates() == RandomSearch(grid, 4, 2).candidates()
    )
    assert [
        len(set(RandomSearch(grid, draws, 2).candidates())) for draws in (4, 99)
    ] == [4, 6]


def test_macro_metrics_include_labels_seen_only_in_predictions(spark):
    predictions_df = create_literal_df(
        spark, [(0, 0), (0, 0), (0, -1), (1, 0)], "segment int, predicted_segment int"
    )
    assert collect_sorted_rows(metrics.classification_metrics(predictions_df)) == [
        (4, 0.5, 0.2222, 0.2222, 0.2222)
    ]


def test_classifier_is_accurate_on_held_out_customers(spark, shop, customers):
    scored = interpretation.segment_classifier(spark, shop).toPandas()
    assert len(scored) == len(scored.merge(customers)) == len(customers)
    assert set(scored.predicted_segment) <= set(scored.segment[~scored.is_test])
    assert (scored.segment == scored.predicted_segment)[scored.is_test].mean() >= 0.85


def test_classifier_ignores_test_labels_and_predicts_the_same_after_reloading(
    spark, tmp_path
):
    recency = np.arange(200)
    split_df = holdout_split(
        made_up.make_profiles_df(
            spark, recency=recency, segment=np.digitize(recency, [1, 80, 150]) * 3
        )
    )
    model, report = train_classifier(split_df, f"{tmp_path}/true", QUICK_SEARCH)
    mislabelled_df = split_df.selectExpr(
        "* EXCEPT (segment)", "if(is_test, 77, segment) AS segment"
    ).repartition(3)
    train_classifier(mislabelled_df, f"{tmp_path}/spoiled", QUICK_SEARCH)
    assert report["test"]["accuracy"] > 0.9
    assert_same_rows(
        BoostedInterpreter.load(spark, f"{tmp_path}/spoiled").predict(split_df),
        model.predict(split_df),
    )


def test_rule_tree_leaves_partition_customers_and_report_correct_stats(
    spark, shop, customers
):
    customers = customers[customers.groupby("segment").segment.transform("size") > 1]
    leaves = interpretation.segment_rule_tree(spark, shop).orderBy("leaf_no").collect()
    assert [leaf.leaf_no for leaf in leaves] == list(range(min(len(leaves), 32)))
    permuted_profiles = customers.apply(np.random.default_rng(0).permutation)
    assert (
        sum(matches_conditions(permuted_profiles, leaf.conditions) for leaf in leaves)
        == 1
    ).all()
    for leaf in leaves:
        members = customers[matches_conditions(customers, leaf.conditions)]
        assert (
            len({condition.feature for condition in leaf.conditions})
            == len(leaf.conditions)
            <= 5
        )
        assert (
            leaf.predicted_segment in members.segment[~members.is_test].mode().tolist()
        )
        assert (leaf.customers, leaf.purity) == (
            len(members),
            (members.segment == leaf.predicted_segment).mean(),
        )
    assert sum(leaf.customers * leaf.purity for leaf in leaves) / len(customers) >= 0.75


def test_hit_rates_approximate_mean_over_all_permutations(
    spark, shop, customers, latest_model
):
    importance_rows = interpretation.segment_feature_importance(spark, shop).collect()
    assert len(importance_rows) == len(FEATURES) * customers.segment.nunique()
    for row in importance_rows:
        group = customers[customers.segment == row.segment]
        predicted = latest_model(group)
        hit_rate = np.mean(predicted == row.segment)
        assert row.customers == len(group)
        assert row.base_f1 == pytest.approx(
            2 * hit_rate / (1 + hit_rate) / len({row.segment, *predicted})
        )
        expected = expected_permutation_hit_rate(latest_model, group, row.feature)
        assert row.hit_rate == pytest.approx(
            expected, abs=2 / math.sqrt(5 * len(group))
        )
        assert (
            -1e-12
            <= row.base_f1 - row.score
            <= 2 * row.hit_rate / (1 + row.hit_rate) + 1e-12
        )


def test_accuracy_drops_approximate_mean_over_all_permutations(
    spark, shop, customers, latest_model
):
    holdout = customers[customers.is_test].assign(predicted=latest_model)
    scopes = {"all": holdout}
    for column in ("segment", "predicted"):
        scopes |= {str(segment): group for segment, group in holdout.groupby(column)}
    importance_rows = interpretation.holdout_feature_importance(spark, shop).collect()
    assert len(importance_rows) == len(FEATURES) * len(scopes)
    for row in importance_rows:
        group = scopes[row.scope]
        assert (row.customers, row.base_accuracy) == (
            len(group),
            (group.predicted == group.segment).mean(),
        )
        expected = row.base_accuracy - expected_permutation_hit_rate(
            latest_model, group, row.feature
        )
        assert row.mean_drop == pytest.approx(
            expected, abs=3 / math.sqrt(50 * len(group))
        )
        assert row.min_drop <= row.mean_drop <= row.max_drop


def test_only_rule_features_have_importance_and_singleton_segment_is_anomalous(spark):
    model = RuleModel(
        [
            Rule(
                0, [Condition("recency", None, 0.5), Condition("monetary", None, 0.5)]
            ),
            Rule(1, []),
        ]
    )
    values = np.linspace(0, 1, 301)
    segmented_df = made_up.make_profiles_df(
        spark,
        recency=values,
        monetary=values,
        frequency=values,
        segment=[0] * 300 + [1],
    )
    scores_df = importance.compute_segment_importance(model, segmented_df)
    assert_same_rows(
        importance.compute_segment_importance(model, segmented_df.repartition(4)),
        scores_df,
    )
    assert collect_sorted_rows(
        scores_df.filter("score <> 0").select("segment", "feature")
    ) == [(0, "monetary"), (0, "recency")]
    top_features = collect_sorted_rows(importance.get_top_features(scores_df))
    assert [row[2:] for row in top_features[5:]] == [
        (feature, 0, True, True) for feature in FEATURES[:4:-1]
    ]
    assert {row[4:] for row in top_features[:5]} == {(False, True)}


def test_top_features_match_importance_ranking(spark, messy_shop):
    scores = interpretation.segment_feature_importance(spark, messy_shop).toPandas()
    scores["position"] = scores.feature.map(FEATURES.index)
    ranked = scores.sort_values(
        ["segment", "score", "position"], ascending=[True, False, False]
    )
    expected = ranked.groupby("segment").head(5)
    actual = (
        interpretation.top_segment_features(spark, messy_shop)
        .toPandas()
        .sort_values(["segment", "rank_important"])
    )
    assert actual.important_feature.tolist() == expected.feature.tolist()
    assert actual.score.tolist() == pytest.approx(expected.score.tolist(), abs=5.001e-5)


@pytest.mark.parametrize("customers", [127, 129, 5000])
def test_each_repeat_is_a_distinct_permutation_of_the_whole_scope(
    spark, configure, customers
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    labels = [0] * customers + [1] * 3
    profiles_df = made_up.make_profiles_df(
        spark,
        recency=np.arange(customers + 3),
        segment=labels,
        scope=list(map(str, labels)),
    )
    pairs = importance.with_permuted_features(
        profiles_df, ["recency"], repeats=20, seed=0
    )
    pairs = pairs.selectExpr("repeat", "own[0] AS own", "donor[0] AS donor").toPandas()
    permutations = pairs.pivot(
        index="repeat", columns="own", values="donor"
    ).to_numpy()[:, :customers]
    assert (np.sort(permutations) == np.arange(customers)).all()
    assert len(np.unique(permutations, axis=0)) == 20
    # A uniform random permutation has one fixed point on average, regardless of its size.
    assert 0.3 < (permutations == np.arange(customers)).sum(axis=1).mean() < 2
