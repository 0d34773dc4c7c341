"""Queries that fit, evaluate and apply customer segmentations."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillwise.operators import cleaning, profile, segments
from tillwise.operators.interpreter import QUICK_SEARCH
from tillwise.operators.scaling import Scaler
from tillwise.operators.silhouette import with_silhouette
from tillwise.plans.segment_study import run_segment_study
from tillwise.plans.segmentation import run_segmentation
from tillwise.queries import inputs
from tillwise.runtime import materialize, make_scratch_path, run_concurrently
from tillwise.sources import lake
from tillwise.sources.tables import read_table

MIGRATION_DAYS = 90


def robust_scaled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale customer features with an outlier-robust scaler and save the scaler for use on new data."""
    profile_df = inputs.load_profile(spark, data_dir)
    scaler = Scaler.robust(profile_df, profile.FEATURES)
    scaler.save(spark, make_scratch_path(spark, "scaler"))
    return scaler.transform(profile_df)


def kmeans_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means cost for k from 1 to 10, along with the k selected by the elbow method."""
    return segments.build_elbow_table(inputs.load_scaled_profile(spark, data_dir))


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's silhouette score for their assigned segment."""
    labelled_df = materialize(
        segments.join_segment_labels(
            inputs.load_scaled_profile(spark, data_dir), inputs.labels(spark, data_dir)
        )
    )
    return with_silhouette(labelled_df, profile.FEATURES).select(
        "customer_id", "segment", "silhouette"
    )


def silhouette_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into 4, 6, 8 and 11 segments for comparison by mean silhouette score."""
    return segments.run_silhouette_sweep(
        inputs.load_scaled_profile(spark, data_dir), (4, 6, 8, 11)
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size and mean RFM values, flagging segments too small to model."""
    rfm_df = profile.compute_customer_rfm(inputs.lines(spark, data_dir))
    return segments.summarise_segments(
        segments.join_segment_labels(rfm_df, inputs.labels(spark, data_dir))
    )


def segment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's segment for each distinct request, or -1 if the customer has none."""
    requests_df = (
        read_table(spark, data_dir, "segment_requests")
        .select("request_id", "customer_id")
        .distinct()
    )
    return segments.lookup_segments(requests_df, inputs.labels(spark, data_dir))


def nearest_segment_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all customers, including new ones, to the nearest existing segment without refitting."""
    return segments.assign_nearest_segments(
        inputs.load_scaled_profile(spark, data_dir), inputs.labels(spark, data_dir)
    )


def segment_warm_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit k-means with a warm start from the current segments to keep segment IDs stable."""
    return segments.refit_with_warm_start(
        inputs.load_scaled_profile(spark, data_dir), inputs.labels(spark, data_dir)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between each pair of segments over the last 90 days."""
    lines_df = inputs.lines(spark, data_dir)
    historical_df, current_df = run_concurrently(
        spark,
        lambda: profile.build_historical_profile(lines_df, MIGRATION_DAYS),
        lambda: profile.build_customer_profile(lines_df),
    )
    return segments.compute_segment_migration(
        historical_df, current_df, inputs.labels(spark, data_dir)
    )


def segmentation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily segmentation on the latest load with ``QUICK_SEARCH`` and return the segmented profile."""
    raw_df = read_table(spark, data_dir, "invoice_lines")
    base_dir = make_scratch_path(spark, "segmentation")
    exec_date = _get_latest_load_date(raw_df)
    lake.write_dated(
        cleaning.clean_transactions(raw_df), f"{base_dir}/transactions", exec_date
    )
    output = run_segmentation(
        spark,
        f"{base_dir}/transactions",
        f"{base_dir}/output",
        exec_date,
        search=QUICK_SEARCH,
    )
    return output.segmented_profile()


def segmentation_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of one output directory after an initial run, the next day's run and its forced rerun."""
    raw_df = read_table(spark, data_dir, "invoice_lines")
    base_dir = make_scratch_path(spark, "segmentation")
    first_day = _get_latest_load_date(raw_df)
    next_day = first_day + timedelta(days=1)
    lake.stage_parquet(cleaning.clean_transactions(raw_df), f"{base_dir}/transactions")

    state_dfs = []
    for run_no, (exec_date, force) in enumerate(
        [(first_day, False), (next_day, False), (next_day, True)], start=1
    ):
        output = run_segmentation(
            spark,
            f"{base_dir}/transactions",
            f"{base_dir}/output",
            exec_date,
            force,
            QUICK_SEARCH,
        )
        state_df = output.run_record(exec_date).select(
            lit(run_no).alias("run_no"),
            "exec_date",
            "model_version",
            lit(output.segmented_profile().count())
            .cast("bigint")
            .alias("published_rows"),
            "stored_f1",
            "is_train_interpreter",
            "interpreter_metrics.f1_score_macro",
            "interpreter_metrics.accuracy",
            "interpreter_metrics.precision_macro",
            "interpreter_metrics.recall_macro",
            "is_anomaly_exist",
        )
        state_dfs.append(materialize(state_df))
    return reduce(DataFrame.unionByName, state_dfs)


def segment_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segment study with ``QUICK_SEARCH`` and return the customers clustered into eight segments."""
    lines_df = inputs.lines(spark, data_dir)
    output_dir = make_scratch_path(spark, "study")
    return run_segment_study(spark, lines_df, output_dir, search=QUICK_SEARCH).customers


def _get_latest_load_date(raw: DataFrame) -> date:
    if latest_date := raw.agg(F.max("load_date")).first()[0]:
        return latest_date
    raise ValueError("there are no invoice lines to segment customers by")
