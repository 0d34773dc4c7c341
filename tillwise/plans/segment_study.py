"""Exploratory customer segmentation, and training of models that explain existing segments."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from tillwise import files
from tillwise.operators import interpreter
from tillwise.operators.outliers import filter_model_ready_lines
from tillwise.operators.profile import UNKNOWN_DAYS, build_customer_profile
from tillwise.operators.segments import Segmenter, flag_small_segments, segment_sizes
from tillwise.operators.tuning import RandomSearch, holdout_split
from tillwise.runtime import materialize, run_concurrently
from tillwise.sources import lake
from tillwise.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

STUDY_SEGMENTS = 8


@dataclass(frozen=True)
class SegmentStudyRun:
    """The segmented customers, the study report, and the path of the saved report and models."""

    customers: DataFrame
    report: dict
    path: str


def train_classifier(
    split_df: DataFrame,
    path: str,
    search: RandomSearch = interpreter.FULL_SEARCH,
    metric: interpreter.Metric = "f1",
) -> tuple[interpreter.BoostedInterpreter, dict]:
    """Tune boosted trees on the training rows (not ``is_test``), and save the model and its report to ``path``."""
    model = interpreter.tune_interpreter(split_df.filter("NOT is_test"), search, metric)
    scores, _ = run_concurrently(
        split_df.sparkSession,
        lambda: _evaluate_model(model, split_df),
        lambda: model.save(split_df.sparkSession, path),
    )
    report = {"settings": vars(model.settings), **scores}
    files.write_json(split_df.sparkSession, f"{path}/report.json", report)
    log.info("boosted classifier: %s", report)
    return model, report


def train_rule_tree(split_df: DataFrame) -> tuple[interpreter.RuleTree, dict]:
    """Tune a shallow tree on the training rows (not ``is_test``), and report its hyperparameters and scores."""
    tree = interpreter.tune_rule_tree(split_df.filter("NOT is_test"))
    report = {
        "settings": {"max_depth": tree.max_depth, "impurity": tree.impurity},
        **_evaluate_model(tree, split_df),
    }
    log.info("rule tree: %s", report)
    return tree, report


def run_segment_study(
    spark: SparkSession,
    lines_df: DataFrame,
    output_path: str,
    k: int = STUDY_SEGMENTS,
    search: RandomSearch = interpreter.FULL_SEARCH,
) -> SegmentStudyRun:
    """Fit ``k`` segments on lines without outliers, and train explanatory models on all but single-customer segments.

    Each study saves its customers, segmenter, classifier and a JSON report as a new version in ``output_path``.
    """
    profile_df = build_customer_profile(
        filter_model_ready_lines(lines_df), interval_fallback=UNKNOWN_DAYS
    )
    segmenter = Segmenter.fit(profile_df, k)
    customers_df = flag_small_segments(materialize(segmenter.assign(profile_df)))
    split_df = holdout_split(customers_df.filter("NOT is_set_aside"))
    with VersionedFolder(spark, output_path).new_version() as version:
        _, size_rows, (_, tree_report), (_, boosted_report) = run_concurrently(
            spark,
            lambda: lake.stage_parquet(customers_df, f"{version.path}/customers"),
            segment_sizes(customers_df).collect,
            lambda: train_rule_tree(split_df),
            lambda: train_classifier(
                split_df, f"{version.path}/interpreter", search, "accuracy"
            ),
        )
        report = {
            "segment_sizes": {row.segment: row.customers for row in sorted(size_rows)},
            "rule_tree": tree_report,
            "boosted_classifier": boosted_report,
        }
        segmenter.save(spark, version.path)
        files.write_json(spark, f"{version.path}/report.json", report)
    log.info("segment sizes: %s", report["segment_sizes"])
    return SegmentStudyRun(customers_df, report, version.path)


def _evaluate_model(
    model: interpreter.SegmentModel, split_df: DataFrame
) -> dict[str, dict | None]:
    def extract_metrics(row: Row | None) -> dict | None:
        return row and {
            name: value for name, value in row.asDict().items() if name != "is_test"
        }

    train_row, test_row = interpreter.evaluate_holdout(model, split_df)
    return {"train": extract_metrics(train_row), "test": extract_metrics(test_row)}
