"""Reports on customer profiles, feature distributions and churn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.operators import churn, cohorts, describe, profile
from tillwise.plans import backfill
from tillwise.queries import inputs
from tillwise.runtime import materialize, make_scratch_path


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten purchase features per identified customer that are used for all segmentation."""
    return profile.build_customer_profile(inputs.lines(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each identified customer."""
    return profile.compute_customer_rfm(inputs.lines(spark, data_dir))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one header row per invoice, with the days since the customer's previous invoice."""
    return profile.compute_purchase_intervals(inputs.lines(spark, data_dir))


def customer_profile_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer features with standard definitions: days since last purchase, mean interval, monthly averages."""
    return profile.build_corrected_profile(inputs.lines(spark, data_dir))


def dated_rfm_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time RFM snapshots for each month end, rerun the first date, and read all partitions."""
    lines = inputs.lines(spark, data_dir)
    output_path = make_scratch_path(spark, "customer_rfm")
    run_dates = backfill.get_monthly_run_dates(lines)
    backfill.backfill_rfm(lines, output_path, run_dates)
    backfill.backfill_rfm(lines, output_path, run_dates[:1])
    return backfill.read_rfm(spark, output_path)


def recency_churn_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers exceeding churn thresholds set one, two and three standard deviations above mean recency."""
    valid_rfm = customer_rfm(spark, data_dir).filter(
        col("recency") != profile.UNKNOWN_DAYS
    )
    return describe.compute_stddev_bands(valid_rfm, "recency").withColumnRenamed(
        "rows_above", "customers_above"
    )


def recency_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of recency to help choose a churn threshold."""
    return describe.estimate_density(customer_rfm(spark, data_dir), "recency")


def profile_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per feature. These show why segmentation needs robust scaling."""
    customers = customer_profile(spark, data_dir)
    decimal_features = customers.select(
        [col(name).cast("decimal(30,3)") for name in profile.FEATURES]
    )
    return describe.compute_boxplot_stats(
        materialize(decimal_features), profile.FEATURES
    )


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between customer features to identify redundant ones."""
    return describe.compute_correlation_matrix(
        customer_profile(spark, data_dir), profile.FEATURES
    )


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted churn risk and actual outcome. Churn is no purchase in the last 90 days."""
    return churn.predict_churn(inputs.lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend by month for each monthly acquisition cohort."""
    return cohorts.compute_cohort_retention(inputs.lines(spark, data_dir))
