"""End-to-end tests for the daily segmentation job and the segment study."""

from datetime import date

import pytest

from tests import brute_force, made_up
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.stopping import stopped_at
from tillwise import files
from tillwise.operators.cleaning import clean_transactions
from tillwise.operators.interpreter import BoostedInterpreter
from tillwise.operators.segments import Segmenter
from tillwise.operators.tuning import BoostingParams, RandomSearch
from tillwise.plans.segment_study import run_segment_study
from tillwise.plans.segmentation import run_segmentation
from tillwise.queries import segments
from tillwise.queries.customers_sql import CUSTOMER_PROFILE, customer_profile_sql
from tillwise.queries.loading_sql import MODEL_READY_LINES
from tillwise.sources import lake
from tillwise.sources.versions import VersionedFolder

SINGLE_CANDIDATE_SEARCH = RandomSearch(
    {"trees": (2,), "learning_rate": (0.5,), "max_depth": (2,)}, draws=1, folds=2
)
MONDAY = date(2024, 6, 3)
TUESDAY = date(2024, 6, 4)

# Three customer segments, separable by purchase quantity.
THREE_SEGMENT_LINES = [
    made_up.make_invoice_line(str(i), quantity=(1, 5, 9)[i % 3], customer=i)
    for i in range(1, 61)
]


@pytest.fixture
def snapshots(spark, tmp_path):
    """Write daily snapshots of cleaned transactions and return their path. Tuesday's has more customers."""
    for day, rows in [
        (MONDAY, THREE_SEGMENT_LINES[:45]),
        (TUESDAY, THREE_SEGMENT_LINES),
    ]:
        lake.write_dated(
            clean_transactions(made_up.table(spark, "invoice_lines", rows)),
            f"{tmp_path}/input",
            day,
        )
    return f"{tmp_path}/input"


def test_daily_run_publishes_profiles_with_segment_count_from_elbow_method(spark, shop):
    published = segments.segmentation_run(spark, shop).toArrow()
    expected_sql = f"SELECT (SELECT max(load_date) FROM invoice_lines) AS exec_date, * FROM ({CUSTOMER_PROFILE})"
    assert_same_rows(published.drop_columns("segment"), run_sql(expected_sql, shop))
    brute_force.assert_well_formed_segments(published.to_pandas())
    assert (
        len(published["segment"].unique())
        == segments.kmeans_cost_curve(spark, shop).filter("is_chosen").first().k
    )


def test_successive_runs_reuse_interpreter_unless_f1_is_low_or_training_is_forced(
    spark, small_shop
):
    first, second, third = runs = sorted(
        segments.segmentation_run_history(spark, small_shop).collect()
    )
    customer_count = run_sql(CUSTOMER_PROFILE, small_shop).num_rows
    assert [
        (run.model_version, run.published_rows / customer_count) for run in runs
    ] == [(1, 1), (2, 2), (3, 2)]
    assert [(run.exec_date - first.exec_date).days for run in runs] == [0, 1, 1]
    assert (first.stored_f1, first.is_train_interpreter) == (None, True)
    assert third[4:] == first[4:]
    assert second.is_train_interpreter == (second.stored_f1 < 0.75)
    assert second.f1_score_macro == (
        first.f1_score_macro if second.is_train_interpreter else second.stored_f1
    )


def test_run_reads_snapshot_for_its_date_and_reuses_interpreter_with_high_f1(
    spark, snapshots, tmp_path
):
    run_segmentation(
        spark, snapshots, f"{tmp_path}/output", MONDAY, search=SINGLE_CANDIDATE_SEARCH
    )
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("output/**/*")
        if path.is_file()
    }
    output = run_segmentation(
        spark, snapshots, f"{tmp_path}/output", TUESDAY, search=SINGLE_CANDIDATE_SEARCH
    )

    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}
    assert collect_sorted_rows(
        output.segmented_profile().groupBy("exec_date").count()
    ) == [(MONDAY, 45), (TUESDAY, 60)]
    record = output.run_record(TUESDAY).first()
    assert (
        record.stored_f1,
        record.is_train_interpreter,
        record.interpreter_train_date,
    ) == (1, False, MONDAY)
    assert output.segment_features(TUESDAY).count() == 5 * record.segments
    customers_df = output.segmented_profile(TUESDAY)
    assert_same_rows(
        Segmenter.load(spark, output.models.latest().path).assign(
            customers_df.drop("segment")
        ),
        customers_df,
    )


def test_interrupted_rerun_leaves_no_run_record_and_can_be_restarted(
    spark, snapshots, tmp_path
):
    def run_job():
        return run_segmentation(
            spark,
            snapshots,
            f"{tmp_path}/output",
            MONDAY,
            search=SINGLE_CANDIDATE_SEARCH,
        )

    output = run_job()
    published = collect_sorted_rows(output.segmented_profile())
    with stopped_at(lake, "write_dated"):
        run_job()
    assert output.run_record(MONDAY).isEmpty()
    assert collect_sorted_rows(run_job().segmented_profile()) == published
    assert output.run_record(MONDAY).count() == 1


def test_run_evaluates_latest_complete_version_and_retrains_on_low_f1(
    spark, snapshots, tmp_path
):
    models = VersionedFolder(spark, f"{tmp_path}/output/models")
    for _ in range(9):
        with models.new_version():
            pass
    with models.new_version() as latest_version:
        BoostedInterpreter(BoostingParams(1, 0.1, 1), [0], []).save(
            spark, f"{latest_version.path}/interpreter"
        )
    # Simulate a run that was interrupted while saving its models.
    files.write_json(spark, f"{models.root}/v11/interpreter/interpreter.json", {})

    output = run_segmentation(
        spark, snapshots, f"{tmp_path}/output", MONDAY, search=SINGLE_CANDIDATE_SEARCH
    )
    record = output.run_record(MONDAY).first()
    assert 0 < record.stored_f1 < 0.75
    assert (
        record.model_version,
        record.is_train_interpreter,
        record.interpreter_metrics.accuracy,
    ) == (12, True, 1)


def test_study_builds_eight_segments_after_removing_outliers(spark, messy_shop):
    customers = segments.segment_study_run(spark, messy_shop).toArrow()
    expected_sql = customer_profile_sql(
        f"FROM ({MODEL_READY_LINES}) WHERE customer_id <> 0", interval_fallback="999"
    )
    assert_same_rows(
        customers.drop_columns(["segment", "is_set_aside"]),
        run_sql(expected_sql, messy_shop),
    )
    customers = customers.to_pandas()
    brute_force.assert_well_formed_segments(customers)
    assert customers.segment.nunique() == 8
    assert customers.is_set_aside.equals(~customers.segment.duplicated(keep=False))


def test_study_excludes_singleton_segment_from_classifiers_and_saves_models(
    spark, tmp_path
):
    frequent_buyer_lines = [
        made_up.make_invoice_line(f"r{i}", quantity=9, customer=99) for i in range(20)
    ]
    study = run_segment_study(
        spark,
        made_up.lines(spark, THREE_SEGMENT_LINES + frequent_buyer_lines),
        str(tmp_path),
        search=SINGLE_CANDIDATE_SEARCH,
    )
    assert sorted(study.report["segment_sizes"].values()) == [1, 20, 20, 20]
    for model in ("rule_tree", "boosted_classifier"):
        train = study.report[model]["train"]
        test = study.report[model]["test"]
        assert (
            train["customers"] + test["customers"],
            train["accuracy"],
            test["accuracy"],
        ) == (60, 1, 1)
    segmented_df = Segmenter.load(spark, study.path).assign(
        study.customers.drop("segment")
    )
    predictions_df = BoostedInterpreter.load(
        spark, f"{study.path}/interpreter"
    ).predict(segmented_df)
    assert [
        row.customer_id
        for row in predictions_df.filter("segment <> predicted_segment").collect()
    ] == [99]
