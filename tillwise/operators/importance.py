"""Permutation importance: the drop in model performance when one feature is permuted within a group of customers.

Permutation is implemented as a join on row index. Customers in a group are indexed once by ID and once by hash, and
each receives the value at the same index in the other ordering. This gives an exact permutation for any group size
without sorting a whole group in a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    bool_and,
    bool_or,
    bround,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwise.operators.interpreter import SegmentModel
from tillwise.operators.metrics import METRIC_DIGITS, confusion_matrix, macro_scores
from tillwise.operators.profile import FEATURES
from tillwise.operators.ranking import top_n, with_row_index
from tillwise.runtime import MAX_GROUPS, collect_bounded, materialize
from tillwise.schemas import OVERALL

SCORINGS_PER_TASK = 5_000_000


def compute_segment_importance(
    model: SegmentModel, segmented_profiles: DataFrame, repeats: int = 5, seed: int = 0
) -> DataFrame:
    """Return the mean macro-F1 drop and mean hit rate after permutation, per true segment and feature."""
    scoped_profiles = materialize(
        segmented_profiles.withColumn("scope", col("segment").cast("string"))
    )
    # Decimal sums are order-independent, so equally important features tie exactly.
    f1_drop = (col("base.f1") - col("f1")).cast("decimal(20,18)")
    return (
        _score_permutations(model, scoped_profiles, FEATURES, repeats, seed)
        .groupBy(col("scope").cast("int").alias("segment"), "feature", "customers")
        .agg(
            F.max("base.f1").alias("base_f1"),
            (F.sum("hits") / F.sum("customers")).alias("hit_rate"),
            avg(f1_drop).cast("double").alias("score"),
        )
    )


def compute_holdout_importance(
    model: SegmentModel, test: DataFrame, repeats: int = 50, seed: int = 0
) -> DataFrame:
    """Return the accuracy drop per feature, over the whole test set and within each predicted segment.

    A segment that is never predicted is evaluated on the customers with that true label.
    """
    predictions = materialize(model.predict(test))
    segment_rows = collect_bounded(
        predictions.select("predicted_segment").distinct(), MAX_GROUPS, "segments"
    )
    predicted_segments = [row.predicted_segment for row in segment_rows]
    scopes = array(
        lit(OVERALL),
        col("predicted_segment").cast("string"),
        when(~col("segment").isin(predicted_segments), col("segment").cast("string")),
    )
    scoped_profiles = predictions.withColumn("scope", explode(array_compact(scopes)))
    hits_drop = col("base.hits") - col("hits")
    customer_count = col("customers")
    return (
        _score_permutations(model, scoped_profiles, FEATURES, repeats, seed)
        .groupBy("scope", "feature", "customers")
        .agg(
            (F.max("base.hits") / customer_count).alias("base_accuracy"),
            (avg(hits_drop) / customer_count).alias("mean_drop"),
            (F.min(hits_drop) / customer_count).alias("min_drop"),
            (F.max(hits_drop) / customer_count).alias("max_drop"),
        )
    )


def get_top_features(importance: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` features per segment with anomaly flags. Ties go to the later entry in ``FEATURES``.

    A segment is anomalous when all of its top features score zero, meaning that no feature explains it.
    """
    feature_position = array_position(lit(list(FEATURES)), col("feature"))
    return (
        top_n(importance, n, [desc("score"), feature_position.desc()], by=["segment"])
        .select(
            "segment",
            col("rank_no").alias("rank_important"),
            col("feature").alias("important_feature"),
            bround("score", METRIC_DIGITS).alias("score"),
        )
        .withColumn(
            "is_anomaly",
            bool_and(col("score") == 0).over(Window.partitionBy("segment")),
        )
        .withColumn(
            "is_anomaly_exist", bool_or("is_anomaly").over(Window.partitionBy())
        )
    )


def with_permuted_features(
    df: DataFrame, features: Sequence[str], repeats: int, seed: int
) -> DataFrame:
    """For each repeat, pair every customer's ``own`` feature values with a random ``donor``'s from the same scope."""
    original_values = array(*features).cast("array<double>").alias("own")
    repeat = explode(sequence(lit(0), lit(repeats))).alias("repeat")
    sort_hash = when(col("repeat") > 0, xxhash64(lit(seed), "repeat", "customer_id"))
    replicated = df.select("scope", "customer_id", "segment", original_values, repeat)
    indexed = with_row_index(replicated, ["repeat", "scope", sort_hash, "customer_id"])
    # Repeat 0 is ordered by customer ID. Each scope occupies the same relative positions in every repeat.
    row_count = max(df.count(), 1)
    original_rows = indexed.filter("repeat = 0").drop("repeat")
    permuted_rows = indexed.filter("repeat > 0").select(
        "repeat",
        col("own").alias("donor"),
        (col("position") % row_count).alias("position"),
    )
    num_predictions = row_count * repeats * len(features)
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_predictions / SCORINGS_PER_TASK),
    )
    return permuted_rows.repartition(num_partitions, "position").join(
        original_rows.hint("shuffle_hash"), "position"
    )


def _score_permutations(
    model: SegmentModel, df: DataFrame, features: Sequence[str], repeats: int, seed: int
) -> DataFrame:
    """Return ``macro_scores`` per scope, feature and repeat, with the scope's unpermuted baseline in ``base``."""
    permuted_idx = col("shuffled")
    # The first repeat also scores the unpermuted baseline, using feature index -1.
    feature_indices = sequence(
        when(col("repeat") == 1, -1).otherwise(0), lit(len(features) - 1)
    )
    feature_exprs = [
        expr(f"if(shuffled = {i}, donor[{i}], own[{i}]) AS `{name}`")
        for i, name in enumerate(features)
    ]
    group_cols = ["scope", "shuffled", "repeat"]
    permutations = with_permuted_features(df, features, repeats, seed).withColumn(
        "shuffled", explode(feature_indices)
    )
    scores = macro_scores(
        confusion_matrix(
            model.predict(permutations.select(*group_cols, "segment", *feature_exprs)),
            group_cols,
        ),
        group_cols,
    )
    baseline = F.max(when(permuted_idx < 0, struct("hits", "f1"))).over(
        Window.partitionBy("scope")
    )
    return scores.withColumns(
        {"base": baseline, "feature": get(lit(list(features)), permuted_idx)}
    ).filter(permuted_idx >= 0)
