"""Input columns for MLlib. Their metadata spares each fit the jobs that would find it out."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import expr

# MLlib's trees reject nulls. A value below all real ones lets them give missing values a branch of their own.
MISSING_SENTINEL = -1e30


def feature_vector(features: Sequence[str]) -> Column:
    """The named numeric columns as a dense vector called ``features``."""
    values = ", ".join(
        f"coalesce(double(`{name}`), {MISSING_SENTINEL})" for name in features
    )
    metadata = {"ml_attr": {"num_attrs": len(features)}}
    return array_to_vector(expr(f"array({values})")).alias(
        "features", metadata=metadata
    )


def class_label(index: Column, classes: int) -> Column:
    """A class index from 0, or a truth value, as a column called ``label``."""
    return index.cast("double").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": classes}}
    )
