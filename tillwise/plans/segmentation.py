"""Daily customer segmentation job.

Output directory layout::

    segmented_profile/exec_date=.../   customer features and segment assignments
    segment_features/exec_date=.../    most important features for each segment
    models/v1, v2, .../                scaler, segmenter and interpreter for each run
    runs/exec_date=.../                JSON run record, written last as a success marker
"""

import logging
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from tillwise import files
from tillwise.operators.importance import compute_segment_importance, get_top_features
from tillwise.operators.interpreter import (
    FULL_SEARCH,
    BoostedInterpreter,
    evaluate_holdout,
    tune_interpreter,
)
from tillwise.operators.metrics import RETRAIN_F1_THRESHOLD, classification_metrics
from tillwise.operators.profile import build_customer_profile
from tillwise.operators.segments import Segmenter
from tillwise.operators.tuning import RandomSearch, holdout_split
from tillwise.runtime import materialize, create_literal_df, run_concurrently
from tillwise.sources import lake
from tillwise.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

SEGMENTED_PROFILE_SCHEMA = (
    "customer_id bigint, recency bigint, frequency bigint, monetary double, is_first_time_buyer int, "
    "mean_time_interval double, mean_ticket_size double, mean_quantity double, mean_unique_item double, "
    "freq_per_month double, mean_spent_per_month double, segment int"
)
SEGMENT_FEATURES_SCHEMA = (
    "segment int, rank_important int, important_feature string, score double, is_anomaly boolean, "
    "is_anomaly_exist boolean"
)
RUN_RECORD_SCHEMA = (
    "exec_date date, model_version int, segments int, stored_f1 double, is_train_interpreter boolean, "
    "interpreter_train_date date, interpreter_params map<string, string>, "
    "interpreter_metrics struct<customers: bigint, accuracy: double, precision_macro: double, "
    "recall_macro: double, f1_score_macro: double>, is_anomaly_exist boolean"
)


@dataclass(frozen=True)
class SegmentationOutput:
    """Reader for the job outputs published under ``root``."""

    spark: SparkSession
    root: str

    @property
    def models(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/models")

    def segmented_profile(self, exec_date: date | None = None) -> DataFrame:
        """Read the segmented customer profiles for ``exec_date``, or for all dates if omitted."""
        return lake.read_date_partitions(
            self.spark,
            f"{self.root}/segmented_profile",
            SEGMENTED_PROFILE_SCHEMA,
            exec_date,
        )

    def segment_features(self, exec_date: date | None = None) -> DataFrame:
        """Read each segment's top features for ``exec_date``, or for all dates if omitted."""
        return lake.read_date_partitions(
            self.spark,
            f"{self.root}/segment_features",
            SEGMENT_FEATURES_SCHEMA,
            exec_date,
        )

    def run_record(self, exec_date: date) -> DataFrame:
        """Read the single-row run record for ``exec_date``. Empty while that date is only partially published."""
        return lake.read_records(
            self.spark,
            lake.get_date_partition_path(f"{self.root}/runs", exec_date),
            RUN_RECORD_SCHEMA,
        )


@dataclass(frozen=True)
class _InterpreterSelection:
    """The interpreter selected for a run, with its evaluation metrics and training metadata."""

    interpreter: BoostedInterpreter
    metrics: Row
    train_date: date
    is_new: bool
    stored_f1: float | None


def run_segmentation(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    exec_date: date,
    force_train: bool = False,
    search: RandomSearch = FULL_SEARCH,
) -> SegmentationOutput:
    """Build and publish customer profiles, segments and top features from a snapshot of cleaned transactions.

    Unless ``force_train`` is set, the latest stored interpreter is reused if its macro F1 on the new segments is at
    least ``RETRAIN_F1_THRESHOLD``. Rerunning a date overwrites only that date's partitions and run record, and
    adds a model version.
    """
    output = SegmentationOutput(spark, output_path)
    profile = build_customer_profile(
        lake.read_transactions(spark, input_path, exec_date)
    )
    segmenter = Segmenter.fit(profile)
    segmented_profile = materialize(segmenter.assign(profile))
    selection = _select_interpreter(
        output, segmented_profile, exec_date, force_train, search
    )
    _publish(output, exec_date, segmenter, segmented_profile, selection)
    return output


def _select_interpreter(
    output: SegmentationOutput,
    segmented_profile: DataFrame,
    exec_date: date,
    force_train: bool,
    search: RandomSearch,
) -> _InterpreterSelection:
    stored_f1 = None
    if not force_train and (version := output.models.latest()):
        stored_interpreter = BoostedInterpreter.load(
            output.spark, f"{version.path}/interpreter"
        )
        metrics = classification_metrics(
            stored_interpreter.predict(segmented_profile)
        ).first()
        stored_f1 = metrics.f1_score_macro
        if stored_f1 >= RETRAIN_F1_THRESHOLD:
            train_date = date.fromisoformat(
                files.read_json(output.spark, f"{version.path}/training.json")["date"]
            )
            return _InterpreterSelection(
                stored_interpreter, metrics, train_date, False, stored_f1
            )
    split = holdout_split(segmented_profile)
    interpreter = tune_interpreter(split.filter("NOT is_test"), search)
    train_metrics, test_metrics = evaluate_holdout(interpreter, split)
    return _InterpreterSelection(
        interpreter, test_metrics or train_metrics, exec_date, True, stored_f1
    )


def _publish(
    output: SegmentationOutput,
    exec_date: date,
    segmenter: Segmenter,
    segmented_profile: DataFrame,
    selection: _InterpreterSelection,
) -> None:
    """Clear the date's existing run record, write tables and models concurrently, then write the new run record."""
    spark, root = output.spark, output.root

    def write_run_records(*records: tuple) -> None:
        lake.write_records(
            create_literal_df(spark, records, RUN_RECORD_SCHEMA),
            lake.get_date_partition_path(f"{root}/runs", exec_date),
        )

    def write_segment_features() -> bool:
        top_features = materialize(
            get_top_features(
                compute_segment_importance(selection.interpreter, segmented_profile)
            )
        )
        lake.write_dated(top_features, f"{root}/segment_features", exec_date)
        return top_features.first().is_anomaly_exist

    def save_models() -> int:
        with output.models.new_version() as version:
            segmenter.save(spark, version.path)
            selection.interpreter.save(spark, f"{version.path}/interpreter")
            files.write_json(
                spark,
                f"{version.path}/training.json",
                {"date": selection.train_date.isoformat()},
            )
        return version.number

    write_run_records()
    has_anomaly, model_version, _ = run_concurrently(
        spark,
        write_segment_features,
        save_models,
        lambda: lake.write_dated(
            segmented_profile, f"{root}/segmented_profile", exec_date
        ),
    )
    record = (
        exec_date,
        model_version,
        len(segmenter.centres.segments),
        selection.stored_f1,
        selection.is_new,
        selection.train_date,
        {
            name: str(value)
            for name, value in asdict(selection.interpreter.settings).items()
        },
        selection.metrics.asDict(),
        has_anomaly,
    )
    write_run_records(record)
    log.info(
        "published %s as model version %d: %s",
        exec_date,
        model_version,
        selection.metrics,
    )
    if has_anomaly:
        log.warning("%s has a segment that no feature explains", exec_date)
