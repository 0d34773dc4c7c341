"""Descriptive statistics for any DataFrame: null counts, summaries, box plots, correlations and densities."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    covar_pop,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tillwise.functions.numbers import snap_to_zero, sum_where
from tillwise.operators.statistics import (
    compute_exact_quartiles,
    unpivot_values,
    compute_moments,
    to_decimal,
)
from tillwise.runtime import materialize, create_literal_df

_QUARTILE_SCHEMA = "column_name string, q1 double, median double, q3 double"


def profile_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count null and non-null values in each column or nested field in a single scan."""
    counts = [
        struct(
            lit(name).alias("column_name"),
            (count("*") - count(name)).alias("nulls"),
            count(name).alias("non_nulls"),
        )
        for name in columns or df.columns
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def compute_numeric_summary(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column.

    For numerical stability, deviations are summed around the median, which is close enough to the mean to
    avoid losing precision.
    """
    quartiles_by_column = compute_exact_quartiles(df, columns, weight_col)
    rows = [
        (
            name,
            *(
                map(float, quartiles_by_column[name])
                if name in quartiles_by_column
                else [None] * 3
            ),
        )
        for name in columns
    ]
    quartiles = create_literal_df(df.sparkSession, rows, _QUARTILE_SCHEMA)

    value = col("value")
    weight = col("weight")
    n = F.sum("weight")
    offset = value.cast("double") - col("median")
    sum_of_squares = (
        F.sum(weight * offset * offset) - F.pow(F.sum(weight * offset), 2) / n
    )
    summary = (
        unpivot_values(df, columns, weight_col)
        .join(broadcast(quartiles), "column_name")
        .groupBy("column_name")
        .agg(
            n.alias("n"),
            (F.sum(weight * value).cast("double") / n).alias("mean"),
            sqrt(try_divide(sum_of_squares, n - 1)).alias("std"),
            F.min(value).cast("double").alias("min_value"),
            F.max(value).cast("double").alias("max_value"),
        )
    )
    return (
        quartiles.join(broadcast(summary), "column_name", "left")
        .fillna({"n": 0})
        .select(
            "column_name",
            "n",
            "mean",
            "std",
            "min_value",
            "q1",
            "median",
            "q3",
            "max_value",
        )
    )


def compute_boxplot_stats(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each column with non-null values. Fences are inclusive."""
    values = unpivot_values(df, columns, weight_col)
    is_float = dict(values.dtypes)["value"] in ("float", "double")
    fence_type, cast_fence = (
        ("double", float) if is_float else ("decimal(38,10)", to_decimal)
    )
    box_stats = create_literal_df(
        df.sparkSession,
        [
            (name, *map(float, quartiles), *map(cast_fence, quartiles.fences()))
            for name, quartiles in compute_exact_quartiles(
                df, columns, weight_col
            ).items()
        ],
        f"{_QUARTILE_SCHEMA}, low {fence_type}, high {fence_type}",
    )
    value = col("value")
    inlier_value = when(value.between(col("low"), col("high")), value)
    return (
        values.join(broadcast(box_stats), "column_name")
        .groupBy("column_name", "q1", "median", "q3")
        .agg(
            F.min(inlier_value).cast("double").alias("low_whisker"),
            F.max(inlier_value).cast("double").alias("high_whisker"),
            sum_where(value < col("low"), "weight").alias("low_outliers"),
            sum_where(value > col("high"), "weight").alias("high_outliers"),
        )
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns.

    The result is null unless both columns vary across the rows where both are non-null.
    """
    a, b, x, y = map(col, "abxy")
    rows = df.select(array(*columns).cast("array<double>").alias("values"))
    # An all-null row does not affect the statistics, but ensures every pair appears even for empty input.
    null_row = create_literal_df(
        df.sparkSession, [([None] * len(columns),)], "values array<double>"
    )
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped = when(a == b, 1.0).otherwise(greatest(lit(-1.0), least(lit(1.0), pearson)))
    upper_triangle = (
        rows.union(null_row)
        .select("values", posexplode("values").alias("a", "x"))
        .select(a, x, posexplode("values").alias("b", "y"))
        .filter(a <= b)
        .withColumns({"x": when(y.isNotNull(), x), "y": when(x.isNotNull(), y)})
        .groupBy(a, b)
        .agg(when(both_vary, snap_to_zero(clamped)).alias("correlation"))
    )
    names = lit(list(columns))
    symmetric_pairs = array_distinct(
        array(array(names[a], names[b]), array(names[b], names[a]))
    )
    return upper_triangle.withColumn("pair", explode(symmetric_pairs)).select(
        col("pair")[0].alias("feature_a"),
        col("pair")[1].alias("feature_b"),
        "correlation",
    )


def estimate_density(df: DataFrame, column: str, num_points: int = 1000) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth, on a grid twice as wide as the data range.

    The kernel is evaluated once per distinct value. The result is empty if there are fewer than two distinct values.
    """
    counts = _value_counts(df, column)
    stats = compute_moments(counts, column, "count")
    if stats is None or stats.low == stats.high:
        return create_literal_df(
            df.sparkSession, [], "point_no int, x double, density double"
        )
    bandwidth = float(stats.deviation(sample=True)) * stats.n**-0.2
    value_range = stats.high - stats.low
    num_intervals = num_points - 1
    x = (
        float((stats.low - value_range / 2) * num_intervals)
        + col("point_no") * float(2 * value_range)
    ) / num_intervals
    kernel = exp(-0.5 * F.pow((col("x") - col(column)) / bandwidth, 2))
    density = F.sum(col("count") * kernel) / (
        stats.n * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        counts.withColumn("point_no", explode(sequence(lit(0), lit(num_intervals))))
        .withColumn("x", x)
        .groupBy("point_no", "x")
        .agg(snap_to_zero(density, 1e-12).alias("density"))
    )


def compute_stddev_bands(
    df: DataFrame, column: str, bands: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Compute cutoffs at each multiple of the sample standard deviation above the mean and count the rows above each."""
    counts = _value_counts(df, column)
    stats = compute_moments(counts, column, "count")
    has_stddev = stats is not None and stats.n > 1
    rows = []
    for band in bands:
        cutoff_value = (
            float(stats.mean + band * stats.deviation(sample=True))
            if has_stddev
            else None
        )
        cutoff = lit(cutoff_value).cast("double")
        rows_above = sum_where(col(column) > cutoff, "count")
        rows.append(
            struct(
                lit(band).alias("band"),
                cutoff.alias("cutoff"),
                rows_above.alias("rows_above"),
            )
        )
    return counts.agg(array(*rows).alias("bands")).select(inline("bands"))


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return materialize(df.dropna(subset=column).groupBy(column).count())
