"""Surrogate classifiers that explain segments by predicting them from customer profiles.

Two model types are tuned by cross-validation: gradient-boosted trees for accuracy, and a shallow decision tree for
readable rules.
"""

import itertools
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from statistics import fmean
from typing import Literal, Protocol, TypeVar

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
)
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, coalesce, col, lit, when

from tillwise import files
from tillwise.functions.vectors import class_label, feature_vector
from tillwise.operators.metrics import (
    classification_metrics,
    confusion_matrix,
    macro_scores,
)
from tillwise.operators.profile import FEATURES
from tillwise.operators.rules import Condition, Rule, RuleModel
from tillwise.operators.tuning import BoostingParams, RandomSearch, with_fold
from tillwise.runtime import (
    collect_bounded,
    map_concurrently,
    persisted,
    make_scratch_path,
    create_literal_df,
    repartition_deterministically,
)
from tillwise.schemas import NO_SEGMENT

MAX_CLASSES = 1000

# Jobs default to FULL_SEARCH. MLlib runs one job per tree level, so it takes hours even on small datasets.
# QUICK_SEARCH is for reports and experiments.
FULL_SEARCH = RandomSearch(
    grid={
        "trees": (100, 200, 300, 500),
        "learning_rate": (0.1, 0.3, 0.5),
        "max_depth": (6, 15),
        "min_leaf_rows": (20, 500),
        "max_bins": (127, 255),
        "subsample": (0.5, 1.0),
    },
    draws=10,
    folds=10,
)
QUICK_SEARCH = RandomSearch(
    grid={
        "trees": (4,),
        "learning_rate": (0.3, 0.5),
        "max_depth": (3, 4),
        "min_leaf_rows": (5,),
    },
    draws=2,
    folds=2,
)

RULE_TREE_DEPTHS = (4, 5)
RULE_TREE_IMPURITIES = ("gini", "entropy")
RULE_TREE_FOLDS = 5

Settings = TypeVar("Settings")
Metric = Literal["f1", "accuracy"]

# Customer count per segment in a training set, in descending order of size.
SegmentSizes = dict[int, int]


class SegmentModel(Protocol):
    """Interface for models that add a ``predicted_segment`` column to customer profiles."""

    def predict(self, profile: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class BoostedInterpreter:
    """A cascade of binary GBT classifiers, largest segment first. The first positive prediction sets the segment.

    MLlib's GBT only supports binary classification. Each model separates its segment from all smaller ones, and the
    smallest segment is the default. Unlike ``OneVsRest``, this trains each successive model on fewer rows, scores
    most customers with one or two models and runs entirely in the JVM.
    """

    settings: BoostingParams
    segments: Sequence[int]
    models: Sequence[GBTClassificationModel]

    def predict(self, profile: DataFrame) -> DataFrame:
        """Add a ``predicted_segment`` column."""
        predictions = (
            profile
            if "features" in profile.columns
            else profile.select("*", feature_vector(FEATURES))
        )
        segment_exprs = []
        for model, segment in zip(self.models, self.segments, strict=False):
            predictions = model.transform(predictions)
            segment_exprs.append(when(col(model.getPredictionCol()) == 1, segment))
        default_segment = lit(self.segments[-1] if self.segments else NO_SEGMENT)
        return predictions.select(
            *profile.columns,
            coalesce(*segment_exprs, default_segment).alias("predicted_segment"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the interpreter to a new directory at ``path``."""
        map_concurrently(
            spark,
            lambda i: self.models[i].save(f"{path}/class_{i}"),
            range(len(self.models)),
        )
        metadata = {
            "settings": asdict(self.settings),
            "segments": self.segments,
            "models": len(self.models),
        }
        files.write_json(spark, f"{path}/interpreter.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedInterpreter":
        """Load an interpreter written by ``save``."""
        metadata = files.read_json(spark, f"{path}/interpreter.json")
        model_paths = [f"{path}/class_{i}" for i in range(metadata["models"])]
        models = map_concurrently(spark, GBTClassificationModel.load, model_paths)
        return cls(BoostingParams(**metadata["settings"]), metadata["segments"], models)


@dataclass(frozen=True)
class RuleTree:
    """A decision tree represented as one rule per leaf, with its training hyperparameters."""

    max_depth: int
    impurity: str
    model: RuleModel

    def predict(self, profile: DataFrame) -> DataFrame:
        """Add a ``predicted_segment`` column."""
        return self.model.predict(profile)

    def leaves(self, segmented_profiles: DataFrame) -> DataFrame:
        """Return the conditions, predicted segment, customer count and purity of each leaf."""
        rules = create_literal_df(
            segmented_profiles.sparkSession,
            [
                (i, rule.conditions, rule.segment)
                for i, rule in enumerate(self.model.rules)
            ],
            "leaf_no int, conditions array<struct<feature: string, above: double, at_most: double>>, "
            "predicted_segment int",
        )
        correct_count = when(
            col("segment") == col("predicted_segment"), col("count")
        ).otherwise(0)
        return (
            segmented_profiles.groupBy(
                self.model.deciding_rule().alias("leaf_no"), "segment"
            )
            .count()
            .join(broadcast(rules), "leaf_no")
            .groupBy(*rules.columns)
            .agg(
                F.sum("count").alias("customers"),
                (F.sum(correct_count) / F.sum("count")).alias("purity"),
            )
        )


@dataclass(frozen=True)
class _FittedTree:
    """An MLlib decision tree whose labels index into ``segments``. ``model`` is None for fewer than two segments."""

    max_depth: int
    impurity: str
    segments: list[int]
    model: DecisionTreeClassificationModel | None

    def predict(self, examples: DataFrame) -> DataFrame:
        predictions = (
            self.model.transform(examples)
            if self.model
            else examples.withColumn("prediction", lit(0))
        )
        return predictions.withColumn(
            "predicted_segment", lit(self.segments)[col("prediction").cast("int")]
        )

    def as_rules(self, spark: SparkSession) -> RuleTree:
        """Convert the tree to rules by saving the model and reading back MLlib's node table."""
        rules = [Rule(segment, []) for segment in self.segments]
        if self.model:
            self.model.save(path := make_scratch_path(spark, "tree"))
            nodes = {
                node.id: node for node in spark.read.parquet(f"{path}/data").collect()
            }
            rules = list(_extract_leaf_rules(nodes, nodes[0], self.segments, {}))
        return RuleTree(self.max_depth, self.impurity, RuleModel(rules))


def tune_interpreter(
    train: DataFrame, search: RandomSearch = FULL_SEARCH, metric: Metric = "f1"
) -> BoostedInterpreter:
    """Fit GBT classifiers on segmented profiles, using the search candidate with the best cross-validated ``metric``."""
    return _tune(train, _fit_boosted, search.candidates(), search.folds, metric)


def tune_rule_tree(train: DataFrame, folds: int = RULE_TREE_FOLDS) -> RuleTree:
    """Fit a shallow tree on segmented profiles, selecting depth and impurity by cross-validated accuracy."""
    candidates = list(itertools.product(RULE_TREE_DEPTHS, RULE_TREE_IMPURITIES))
    return _tune(train, _fit_tree, candidates, folds, "accuracy").as_rules(
        train.sparkSession
    )


def evaluate_holdout(
    model: SegmentModel, split_df: DataFrame
) -> tuple[Row | None, Row | None]:
    """Return the train and test ``classification_metrics``, split on ``is_test``. An empty split gives None."""
    metrics_by_split = {
        row.is_test: row
        for row in classification_metrics(
            model.predict(split_df), ["is_test"]
        ).collect()
    }
    return metrics_by_split.get(False), metrics_by_split.get(True)


def _tune(
    train: DataFrame,
    fit: Callable[[DataFrame, SegmentSizes, Settings], SegmentModel],
    candidates: Sequence[Settings],
    folds: int,
    metric: Metric,
) -> SegmentModel:
    """Cross-validate all candidates concurrently, then refit the best one on the full training set."""
    train_with_folds = with_fold(
        train.select("customer_id", "segment", *FEATURES), folds
    )
    examples = repartition_deterministically(
        train_with_folds.select("*", feature_vector(FEATURES)), ["customer_id"]
    )
    sizes = collect_bounded(
        examples.groupBy("fold", "segment").count(), folds * MAX_CLASSES, "classes"
    )
    nonempty_folds = sorted({row.fold for row in sizes})

    def get_train_sizes(validation_fold: int | None) -> SegmentSizes:
        counts = sum(
            (
                Counter({segment: size})
                for fold, segment, size in sizes
                if fold != validation_fold
            ),
            Counter(),
        )
        return dict(sorted(counts.items(), key=lambda entry: (-entry[1], entry[0])))

    def run_trial(trial: tuple[Settings, int]) -> float:
        settings, fold = trial
        model = fit(
            examples.filter(col("fold") != fold), get_train_sizes(fold), settings
        )
        predictions = model.predict(examples.filter(col("fold") == fold))
        return (
            macro_scores(confusion_matrix(predictions))
            .select(F.round(metric, 12))
            .first()[0]
        )

    best_settings = candidates[0]
    with persisted(examples):
        if len(nonempty_folds) > 1 and len(candidates) > 1:
            trials = list(itertools.product(candidates, nonempty_folds))
            scores = dict(
                zip(
                    trials,
                    map_concurrently(train.sparkSession, run_trial, trials),
                    strict=True,
                )
            )
            best_settings = max(
                candidates,
                key=lambda settings: fmean(
                    scores[settings, fold] for fold in nonempty_folds
                ),
            )
        return fit(examples, get_train_sizes(None), best_settings)


def _fit_boosted(
    examples: DataFrame, sizes: SegmentSizes, settings: BoostingParams
) -> BoostedInterpreter:
    segments = list(sizes)
    customer_counts = list(sizes.values())

    def fit_cascade_stage(stage: int) -> GBTClassificationModel:
        # Cap the minimum leaf size, since a class with fewer rows than that could never be predicted.
        min_leaf_rows = min(
            settings.min_leaf_rows,
            customer_counts[stage],
            sum(customer_counts[stage + 1 :]),
        )
        params = replace(settings, min_leaf_rows=min_leaf_rows).as_params()
        estimator = GBTClassifier(predictionCol=f"_claim_{stage}", **params)
        estimator.setProbabilityCol("").setRawPredictionCol("")
        stage_examples = examples.filter(col("segment").isin(segments[stage:]))
        return estimator.fit(
            stage_examples.select(
                "features", class_label(col("segment") == segments[stage], 2)
            )
        )

    models = map_concurrently(
        examples.sparkSession, fit_cascade_stage, range(len(segments) - 1)
    )
    return BoostedInterpreter(settings, segments, models)


def _fit_tree(
    examples: DataFrame, sizes: SegmentSizes, settings: tuple[int, str]
) -> _FittedTree:
    segments, (max_depth, impurity) = list(sizes), settings
    if len(segments) < 2:
        return _FittedTree(max_depth, impurity, segments, None)
    label = class_label(
        array_position(lit(segments), col("segment")) - 1, len(segments)
    )
    estimator = DecisionTreeClassifier(
        maxDepth=max_depth, impurity=impurity, maxBins=128, seed=0
    )
    return _FittedTree(
        max_depth, impurity, segments, estimator.fit(examples.select("features", label))
    )


def _extract_leaf_rules(
    nodes: dict[int, Row],
    node: Row,
    segments: list[int],
    path_conditions: Mapping[str, Condition],
) -> Iterator[Rule]:
    """Yield one rule per leaf under ``node``, given the ``path_conditions`` from the root to that node."""
    if node.leftChild < 0:
        yield Rule(segments[int(node.prediction)], list(path_conditions.values()))
        return
    feature, (threshold,) = (
        FEATURES[node.split.featureIndex],
        node.split.leftCategoriesOrThreshold,
    )
    condition = path_conditions.get(feature, Condition(feature, None, None))
    for child_id, bound in ((node.leftChild, "at_most"), (node.rightChild, "above")):
        yield from _extract_leaf_rules(
            nodes,
            nodes[child_id],
            segments,
            {**path_conditions, feature: condition._replace(**{bound: threshold})},
        )
