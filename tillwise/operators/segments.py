"""Customer segmentation: model fitting, label lookup, segment summaries and migration tracking."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct, when

from tillwise.functions.numbers import snap_to_zero
from tillwise.operators.clustering import (
    Centres,
    get_cost_curve,
    find_elbow,
    fit_kmeans,
    refit_kmeans,
)
from tillwise.operators.joins import join_dimension, prepare_dimension_join
from tillwise.operators.profile import FEATURES
from tillwise.operators.scaling import Scaler
from tillwise.operators.silhouette import with_silhouette
from tillwise.runtime import map_concurrently, materialize, create_literal_df
from tillwise.schemas import NO_SEGMENT

MAX_SEGMENTS = len(FEATURES)
MIN_SEGMENT_SIZE = 2


@dataclass(frozen=True)
class Segmenter:
    """A fitted scaler and cluster centres, used to assign unscaled profiles to segments."""

    scaler: Scaler
    centres: Centres

    @classmethod
    def fit(
        cls, profile: DataFrame, k: int | None = None, seed: int = 0
    ) -> "Segmenter":
        """Fit k-means on the robust-scaled profile. If ``k`` is omitted, choose it with the elbow method.

        The number of segments is capped at the number of distinct profiles.
        """
        scaler = Scaler.robust(profile, FEATURES)
        points = materialize(scaler.transform(profile).select(*FEATURES))
        if k:
            fits = fit_kmeans(points, FEATURES, [k], seed) or fit_kmeans(
                points, FEATURES, range(1, k), seed
            )
        else:
            fits = fit_kmeans(points, FEATURES, range(1, MAX_SEGMENTS + 1), seed)
            k = find_elbow(get_cost_curve(fits, MAX_SEGMENTS))
        if not fits:
            raise ValueError("there are no customers to segment")
        return cls(scaler, fits[min(k, max(fits))].centres)

    def assign(self, profile: DataFrame) -> DataFrame:
        """Add ``segment`` to a profile and leave its features unscaled."""
        scaled = self.scaler.transform(
            profile.withColumn("_profile", struct(*profile.columns))
        )
        return self.centres.assign(scaled).select("_profile.*", "segment")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaler and cluster centres under the directory ``path``."""
        self.scaler.save(spark, f"{path}/scaler")
        self.centres.save(spark, f"{path}/segmenter")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmenter":
        """Load a segmenter written by ``save``."""
        return cls(
            Scaler.load(spark, f"{path}/scaler"),
            Centres.load(spark, f"{path}/segmenter"),
        )


def join_segment_labels(
    customers: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the current ``segment`` label to a table with one row per customer."""
    return customers.join(labels.select("customer_id", "segment"), "customer_id", how)


def lookup_segments(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``segment`` of each row's customer, or -1 if unknown. Tolerates skew on ``customer_id``."""
    return prepare_segment_lookup(labels)(requests)


def prepare_segment_lookup(labels: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Prepare the labels once and return an equivalent of ``lookup_segments`` to reuse across request batches."""
    join_labels = prepare_dimension_join(
        labels.select("customer_id", "segment"), "customer_id"
    )
    return lambda requests: join_labels(requests).fillna({"segment": NO_SEGMENT})


def segment_sizes(
    segmented: DataFrame, *measures: Column, min_size: int = MIN_SEGMENT_SIZE
) -> DataFrame:
    """Compute the customer count and ``measures`` per segment, and flag segments too small to model."""
    sizes = segmented.groupBy("segment").agg(count("*").alias("customers"), *measures)
    return sizes.withColumn("is_set_aside", col("customers") < min_size)


def flag_small_segments(
    segmented: DataFrame, min_size: int = MIN_SEGMENT_SIZE
) -> DataFrame:
    """Flag customers in segments too small to model as ``is_set_aside``."""
    return join_dimension(
        segmented,
        segment_sizes(segmented, min_size=min_size).drop("customers"),
        "segment",
    )


def drop_small_segments(
    segmented: DataFrame, min_size: int = MIN_SEGMENT_SIZE
) -> DataFrame:
    """Drop customers in segments too small to model."""
    return (
        flag_small_segments(segmented, min_size)
        .filter(~col("is_set_aside"))
        .drop("is_set_aside")
    )


def summarise_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size, mean RFM values and share of the customers in segments large enough to model."""
    means = [avg(name).alias(f"mean_{name}") for name in ("recency", "frequency")]
    mean_monetary = F.sum(col("monetary").cast("decimal(38,3)")).cast("double") / count(
        "*"
    )
    eligible_count = when(~col("is_set_aside"), col("customers"))
    return segment_sizes(
        segmented, *means, mean_monetary.alias("mean_monetary")
    ).withColumn(
        "kept_share", eligible_count / F.sum(eligible_count).over(Window.partitionBy())
    )


def build_elbow_table(scaled: DataFrame, max_k: int = MAX_SEGMENTS) -> DataFrame:
    """Return the k-means cost for each k up to ``max_k``, flagging the k at the elbow."""
    costs = get_cost_curve(
        fit_kmeans(materialize(scaled), FEATURES, range(1, max_k + 1)), max_k
    )
    elbow_k = find_elbow(costs)
    rows = [(k, cost, k == elbow_k) for k, cost in enumerate(costs, start=1)]
    return create_literal_df(
        scaled.sparkSession, rows, "k int, cost double, is_chosen boolean"
    )


def run_silhouette_sweep(scaled: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Fit k-means for each k and return every customer's segment with that clustering's mean silhouette score."""
    points = materialize(scaled)
    fits = fit_kmeans(points, FEATURES, k_values)

    def evaluate_fit(k: int) -> DataFrame:
        assigned = materialize(fits[k].centres.assign(points))
        mean_score = (
            with_silhouette(assigned, FEATURES)
            .agg(F.round(avg("silhouette"), 9))
            .first()[0]
        )
        return assigned.select(lit(k), "customer_id", "segment", lit(mean_score))

    empty_df = create_literal_df(
        scaled.sparkSession,
        [],
        "k int, customer_id bigint, segment int, mean_silhouette double",
    )
    return reduce(
        DataFrame.union,
        map_concurrently(scaled.sparkSession, evaluate_fit, fits),
        empty_df,
    )


def assign_nearest_segments(scaled: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign both labelled and new customers to the current segment with the nearest centre."""
    points = materialize(
        join_segment_labels(scaled, labels, "left").withColumnRenamed(
            "segment", "current_segment"
        )
    )
    return (
        Centres.of_segments(points, FEATURES, "current_segment")
        .assign(points)
        .select(
            "customer_id",
            "current_segment",
            col("segment").alias("nearest_segment"),
            snap_to_zero(col("distance"), 1e-6).alias("distance"),
        )
    )


def refit_with_warm_start(scaled: DataFrame, labels: DataFrame) -> DataFrame:
    """Refit k-means starting from the current segment centres, so that segment IDs stay stable."""
    labelled = materialize(join_segment_labels(scaled, labels, "left"))
    points = labelled.withColumn("old_segment", coalesce("segment", lit(NO_SEGMENT)))
    centres, iterations = refit_kmeans(
        points, Centres.of_segments(labelled, FEATURES), "old_segment"
    )
    return centres.assign(points).select(
        "customer_id", "old_segment", "segment", lit(iterations).alias("rounds")
    )


def compute_segment_migration(
    previous: DataFrame, current: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count customers per segment transition between two profiles, using the current scaling and centres for both."""
    scaler = Scaler.robust(current, FEATURES)
    segmenter = Segmenter(
        scaler,
        Centres.of_segments(
            join_segment_labels(scaler.transform(current), labels), FEATURES
        ),
    )

    def assign_segments(profile: DataFrame, output_col: str) -> DataFrame:
        return segmenter.assign(profile).select(
            "customer_id", col("segment").alias(output_col)
        )

    return (
        assign_segments(current, "to_segment")
        .join(assign_segments(previous, "from_segment"), "customer_id", "left")
        .fillna({"from_segment": NO_SEGMENT})
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customers"))
    )
