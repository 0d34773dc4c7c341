"""Hold-out splits, cross-validation folds and random search, shared by the classifiers and forecasters."""

import itertools
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwise.functions.numbers import deterministic_uniform
from tillwise.operators.ranking import with_row_index


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters of a gradient-boosted tree model."""

    trees: int
    learning_rate: float
    max_depth: int
    min_leaf_rows: int = 1
    max_bins: int = 128
    subsample: float = 1.0

    def as_params(self, seed: int = 0) -> dict:
        """Return the hyperparameters keyed by their MLlib GBT parameter names."""
        return {
            "maxIter": self.trees,
            "stepSize": self.learning_rate,
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "maxBins": self.max_bins,
            "subsamplingRate": self.subsample,
            "seed": seed,
        }


@dataclass(frozen=True)
class RandomSearch:
    """Random search configuration: a grid of ``BoostingParams`` fields and the number of candidates and folds."""

    grid: Mapping[str, Sequence]
    draws: int
    folds: int
    seed: int = 0

    def candidates(self) -> list[BoostingParams]:
        """Sample ``draws`` parameter sets without replacement (the whole grid if smaller), in sampling order."""
        combinations = list(itertools.product(*self.grid.values()))
        samples = random.Random(self.seed).sample(
            combinations, min(self.draws, len(combinations))
        )
        return [
            BoostingParams(**dict(zip(self.grid, values, strict=True)))
            for values in samples
        ]


def holdout_split(
    df: DataFrame,
    key_col: str = "customer_id",
    test_fraction: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Flag about ``test_fraction`` of the rows as ``is_test``. Each key's assignment is stable as the table grows."""
    return df.withColumn(
        "is_test", deterministic_uniform(seed, lit("holdout"), key_col) < test_fraction
    )


def with_fold(
    df: DataFrame,
    folds: int,
    label_col: str = "segment",
    key_col: str = "customer_id",
    seed: int = 0,
) -> DataFrame:
    """Add a ``fold`` column stratified by ``label_col``, assigning rows round-robin in seeded random order."""
    indexed_df = with_row_index(
        df, [label_col, deterministic_uniform(seed, lit("fold"), key_col), key_col]
    )
    return indexed_df.select(
        *df.columns, (col("position") % folds).cast("int").alias("fold")
    )
