"""Isolation forest anomaly scores (Liu, Ting and Zhou, 2008) for invoice line amounts.

A score depends only on quantity and price, so each distinct pair is scored once and joined back.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pandas_udf,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillwise.functions.numbers import deterministic_uniform
from tillwise.operators.cleaning import filter_complete_lines
from tillwise.operators.joins import join_dimension
from tillwise.operators.outliers import build_amount_histogram
from tillwise.operators.statistics import get_values_at_ranks
from tillwise.runtime import materialize, ensure_min_partitions
from tillwise.schemas import AMOUNT_COLUMNS

LINES_PER_TREE = 256
MAX_DEPTH = 8

# A tree is stored as a complete binary tree: the children of node i are 2i + 1 and 2i + 2.
_NODES_PER_TREE = 2 ** (MAX_DEPTH + 1) - 1
_TREE_SCHEMA = "tree int, features array<int>, thresholds array<double>, path_lengths array<double>"


def score_lines(
    lines: DataFrame,
    num_trees: int = 100,
    contamination: Fraction = Fraction(1, 10_000),
    seed: int = 0,
) -> DataFrame:
    """Add a ``score`` from 0 to 1 to each complete line and flag the top ``contamination`` fraction, including ties."""
    amounts = build_amount_histogram(lines)
    scores = materialize(
        ensure_min_partitions(amounts).withColumn(
            "score", _score(_grow_forest(amounts, num_trees, seed))
        )
    )
    cutoff_values = get_values_at_ranks(
        scores, ["score"], lambda n: [n - math.ceil(contamination * n)], "lines"
    )
    threshold = float(cutoff_values["score"][0]) if cutoff_values else 1.0
    join_keys = ["quantity", "unit_price"]
    scored = join_dimension(
        filter_complete_lines(lines), scores.select(*join_keys, "score"), *join_keys
    )
    return scored.withColumn("is_anomaly", col("score") >= threshold)


def _grow_forest(
    amounts: DataFrame, num_trees: int, seed: int
) -> list[tuple[np.ndarray, ...]]:
    """Fit the trees on the executors, each on its own random sample of about 256 lines."""
    total_lines = amounts.agg(F.sum("lines")).first()[0] or 1
    sample_rate = num_trees * min(LINES_PER_TREE, total_lines) / total_lines
    num_draws = floor(
        col("lines") * sample_rate + deterministic_uniform(seed, *AMOUNT_COLUMNS)
    )
    tree_id = pmod(
        xxhash64(lit(seed), *AMOUNT_COLUMNS) % num_trees + col("draw"), lit(num_trees)
    )
    samples = (
        amounts.filter(num_draws > 0)
        .withColumn("draw", explode(sequence(lit(1), num_draws)))
        .select(
            tree_id.cast("int").alias("tree"),
            *[col(name).cast("double") for name in AMOUNT_COLUMNS],
        )
    )

    def fit_tree(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
        nodes = _grow_tree(
            sample[list(AMOUNT_COLUMNS)].to_numpy(),
            np.random.default_rng([seed, key[0]]),
        )
        return pd.DataFrame([(key[0], *nodes)])

    forest = samples.groupBy("tree").applyInPandas(fit_tree, _TREE_SCHEMA)
    return [tuple(map(np.array, nodes)) for _, *nodes in sorted(forest.collect())]


def _grow_tree(sample: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Fit an isolation tree using random splits. Leaves shallower than ``MAX_DEPTH`` route all rows to the left."""
    features = np.zeros(_NODES_PER_TREE, np.int32)
    thresholds = np.full(_NODES_PER_TREE, np.inf)
    path_lengths = np.zeros(_NODES_PER_TREE)
    stack = [(0, 0, sample)]
    while stack:
        node, depth, rows = stack.pop()
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == MAX_DEPTH or not len(splittable_features):
            path_lengths[((node + 1) << (MAX_DEPTH - depth)) - 1] = (
                depth + _mean_path_length(len(rows))
            )
            continue
        feature = features[node] = rng.choice(splittable_features)
        thresholds[node] = rng.uniform(
            low[feature], np.nextafter(high[feature], low[feature])
        )
        right_mask = rows[:, feature] > thresholds[node]
        stack += [
            (2 * node + 1, depth + 1, rows[~right_mask]),
            (2 * node + 2, depth + 1, rows[right_mask]),
        ]
    expected_length = _mean_path_length(len(sample))
    return (
        features,
        thresholds,
        path_lengths / expected_length if expected_length else np.ones(_NODES_PER_TREE),
    )


def _mean_path_length(n: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n`` rows."""
    return (
        n - 1.0 if n <= 2 else 2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    )


def _score(forest: Sequence[tuple[np.ndarray, ...]]) -> Column:
    @pandas_udf("double")
    def score_batch(amounts: pd.DataFrame) -> pd.Series:
        values = amounts.to_numpy()
        row_indices = np.arange(len(amounts))
        total_length = np.zeros(len(amounts))
        for features, thresholds, path_lengths in forest:
            node = np.zeros(len(amounts), np.intp)
            for _ in range(MAX_DEPTH):
                node = (
                    2 * node
                    + 1
                    + (values[row_indices, features[node]] > thresholds[node])
                )
            total_length += path_lengths[node]
        return pd.Series(np.exp2(-total_length / len(forest)))

    return score_batch(
        struct(*[col(name).cast("double").alias(name) for name in AMOUNT_COLUMNS])
    )
