"""Input loaders shared by the reports."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.cleaning import conform_lines
from tillwise.operators.profile import FEATURES, build_customer_profile
from tillwise.operators.scaling import Scaler
from tillwise.operators.segments import join_segment_labels
from tillwise.runtime import materialize
from tillwise.sources.tables import read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and conform the invoice lines without standardizing their descriptions."""
    return conform_lines(read_table(spark, data_dir, "invoice_lines"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current segment labels."""
    return read_table(spark, data_dir, "segment_labels")


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer profile from the invoice lines."""
    return build_customer_profile(lines(spark, data_dir))


def load_scaled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer profile and apply robust scaling to its features."""
    profile_df = load_profile(spark, data_dir)
    return Scaler.robust(profile_df, FEATURES).transform(profile_df)


def load_labelled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the customer profile joined to its segment labels, excluding unlabelled customers."""
    return materialize(
        join_segment_labels(
            build_customer_profile(lines(spark, data_dir)), labels(spark, data_dir)
        )
    )
