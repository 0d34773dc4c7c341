"""Segment models defined as ordered rules, evaluated as a single CASE expression with no join or shuffle."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit

from tillwise.operators.metrics import RETRAIN_F1_THRESHOLD, classification_metrics
from tillwise.operators.profile import FEATURES
from tillwise.runtime import collect_bounded
from tillwise.schemas import NO_SEGMENT

MAX_RULES = 100_000


class Condition(NamedTuple):
    """The range predicate ``above < feature <= at_most``. A bound of None means unbounded."""

    feature: str
    above: float | None
    at_most: float | None


class Rule(NamedTuple):
    """Predicts ``segment`` when all conditions match. A null condition or unknown feature never matches."""

    segment: int
    conditions: Sequence[Condition | None]


@dataclass(frozen=True)
class RuleModel:
    """An ordered list of rules in which the first match determines the prediction."""

    rules: Sequence[Rule]
    features: Sequence[str] = FEATURES

    def deciding_rule(self) -> Column:
        """Return the index of the first rule that matches a profile, or -1 if none matches."""
        return self._first_match(range(len(self.rules)))

    def prediction(self) -> Column:
        """Return the segment of the first matching rule, or -1 if none matches."""
        return self._first_match([rule.segment for rule in self.rules])

    def predict(self, profile: DataFrame) -> DataFrame:
        """Add ``predicted_segment``."""
        return profile.withColumn("predicted_segment", self.prediction())

    def _first_match(self, outcomes: Sequence[int]) -> Column:
        branches = " ".join(
            f"WHEN {self._test(rule)} THEN {outcomes[i]}"
            for i, rule in enumerate(self.rules)
        )
        # Whole-stage code generation would put all rules in one method, too large for the JVM to compile.
        # A lambda in the expression makes Spark generate many small methods instead.
        no_match = f"transform(array({NO_SEGMENT}), same -> same)[0]"
        return (
            F.expr(f"CASE {branches} ELSE {no_match} END")
            if branches
            else lit(NO_SEGMENT)
        )

    def _test(self, rule: Rule) -> str:
        if any(
            condition is None or condition.feature not in self.features
            for condition in rule.conditions
        ):
            return "false"
        comparisons = [
            f"`{feature}` {op} double('{bound!r}')"
            for feature, above, at_most in rule.conditions
            for op, bound in ((">", above), ("<=", at_most))
            if bound is not None
        ]
        return " AND ".join(comparisons) or "true"


def load_rule_models(rules: DataFrame) -> dict[int, RuleModel]:
    """Load the models from a rules table, keyed by version in ascending order."""
    table = rules.select("model_version", "rule_id", "segment", "conditions")
    rules_by_version = defaultdict(list)
    for version, _, segment, conditions in sorted(
        collect_bounded(table, MAX_RULES, "stored rules")
    ):
        rules_by_version[version].append(
            Rule(segment, [entry and Condition(*entry) for entry in conditions])
        )
    return {
        version: RuleModel(model_rules)
        for version, model_rules in rules_by_version.items()
    }


def score_versions(profile: DataFrame, models: Mapping[int, RuleModel]) -> DataFrame:
    """Return one row per profile and ``model_version``, with that version's ``predicted_segment``."""
    entries = [
        expr
        for version, model in models.items()
        for expr in (lit(version), model.prediction())
    ]
    predictions = create_map(*entries).cast("map<int, int>")
    return profile.select(
        "*", explode(predictions).alias("model_version", "predicted_segment")
    )


def check_retraining_needed(
    segmented: DataFrame,
    models: Mapping[int, RuleModel],
    threshold: float = RETRAIN_F1_THRESHOLD,
) -> DataFrame:
    """Evaluate each model version against the current segments and flag those with macro-F1 below ``threshold``."""
    return classification_metrics(
        score_versions(segmented, models), ["model_version"]
    ).withColumns(
        {
            "needs_retrain": col("f1_score_macro") < threshold,
            "is_latest": col("model_version") == max(models, default=None),
        }
    )
