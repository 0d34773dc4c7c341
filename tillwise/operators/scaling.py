"""Feature scaling as plain column arithmetic.

MLlib's scalers use approximate quantiles and treat constant features differently, so they are not used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tillwise import files
from tillwise.operators.statistics import compute_exact_quartiles


@dataclass(frozen=True)
class Scaler:
    """Scales each feature as ``(value - offset) / divisor``. Reuse a fitted scaler to scale new data consistently."""

    offsets: Mapping[str, float]
    divisors: Mapping[str, float]

    @classmethod
    def robust(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit a scaler that centres on the exact median and divides by the interquartile range, or by 1 if it is 0."""
        quartiles = compute_exact_quartiles(df, features)
        return cls(
            dict.fromkeys(features, 0.0)
            | {name: float(stats.median) for name, stats in quartiles.items()},
            dict.fromkeys(features, 1.0)
            | {name: float(stats.iqr or 1) for name, stats in quartiles.items()},
        )

    @classmethod
    def min_max(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit a scaler that maps each feature to [0, 1]; a constant feature maps to 0."""
        min_max_exprs = [
            array(F.min(name), F.max(name)).cast("array<double>").alias(name)
            for name in features
        ]
        ranges = df.agg(*min_max_exprs).first().asDict()
        return cls(
            {name: low or 0.0 for name, (low, _) in ranges.items()},
            {
                name: 1.0 if low == high else high - low
                for name, (low, high) in ranges.items()
            },
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their scaled values."""
        return df.withColumns(
            {
                name: (col(name).cast("double") - offset) / self.divisors[name]
                for name, offset in self.offsets.items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaler to the directory ``path``."""
        files.write_json(spark, f"{path}/scaler.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a scaler written by ``save``."""
        return cls(**files.read_json(spark, f"{path}/scaler.json"))
