"""Operators that process multiple daily time series at once.

Input tables are keyed by ``(series, day)``. Each series therefore has at most one row per calendar day,
which bounds window and array sizes regardless of the number of source lines. Lags count rows, not days.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_format,
    dayofmonth,
    expr,
    floor,
    last,
    lit,
    month,
    pandas_udf,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    weekday,
    when,
    year,
)

from tillwise.functions.numbers import ratio_or_zero, snap_to_zero
from tillwise.operators.metrics import regression_metric_aggs
from tillwise.operators.ranking import top_n

TRAIN_FRACTION = Fraction(4, 5)
TRADING_DAYS_PER_WEEK = 6


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by day."""
    return Window.partitionBy("series").orderBy("day")


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add the day's English name, weekday (Monday is 0), month, year and day of the month."""
    return df.withColumns(
        {
            "day_name": date_format("day", "EEEE"),
            "dayofweek": weekday("day"),
            "month": month("day"),
            "year": year("day"),
            "dayofmonth": dayofmonth("day"),
        }
    )


def flag_holidays(df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Add ``is_holiday`` (1 or 0). Dates are deduplicated to keep the broadcast small and avoid join fan-out."""
    dates_df = holidays_df.select(
        col("holiday_date").alias("day"), lit(1).alias("is_holiday")
    ).distinct()
    return df.join(broadcast(dates_df), "day", "left").fillna({"is_holiday": 0})


def with_lag_features(df: DataFrame, lags: Mapping[str, int]) -> DataFrame:
    """Add ``lag_<column>`` for each column in ``lags``, using the given row offset."""
    return df.withColumns(
        {
            f"lag_{name}": F.lag(name, offset).over(series_window())
            for name, offset in lags.items()
        }
    )


def lagged_average(column: str, window_size: int, lag: int) -> Column:
    """Return the rolling mean of up to ``window_size`` rows, ending ``lag`` rows before the current row."""
    return avg(column).over(series_window().rowsBetween(-(lag + window_size - 1), -lag))


def min_max_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Min-max scale columns to [0, 1] within each series. A constant series scales to 0."""

    def scale_column(name: str) -> Column:
        low, high = (
            agg_fn(name).over(Window.partitionBy("series")) for agg_fn in (F.min, F.max)
        )
        return ratio_or_zero(col(name) - low, high - low)

    return df.withColumns({name: scale_column(name) for name in columns})


def with_moving_averages(
    df: DataFrame, column: str, window_size: int = 7, decay: float = 0.7
) -> DataFrame:
    """Add simple and linearly weighted moving averages over ``window_size`` rows, and an exponential one (EMA).

    The EMA is computed as a cumulative sum of values scaled up exponentially by row. To avoid overflow, the
    scale resets in blocks long enough that older contributions decay below double precision. Each block
    carries over the final sum of the previous block.
    """
    value, row_index = col(column), col("_row")
    weighted_lags = [
        (window_size - lag, F.lag(value, lag).over(series_window()))
        for lag in range(window_size)
    ]
    weighted_sum = reduce(
        add, [weight * coalesce(lagged, lit(0.0)) for weight, lagged in weighted_lags]
    )
    total_weight = reduce(
        add,
        [weight * lagged.isNotNull().cast("int") for weight, lagged in weighted_lags],
    )

    block_size = max(1, math.floor(math.log(1e-200) / math.log(decay)))
    offset = row_index % block_size
    block_window = Window.partitionBy("series", row_index - offset).orderBy("day")
    block_sum = F.sum(value * F.pow(decay, -offset)).over(block_window) * F.pow(
        decay, offset
    )
    preceding_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    prev_block_sum = last(
        when(offset == block_size - 1, col("_own")), ignorenulls=True
    ).over(preceding_window)
    decayed_sum = col("_own") + coalesce(prev_block_sum, lit(0.0)) * F.pow(
        decay, offset + 1
    )
    return (
        df.withColumns(
            {
                "_row": row_number().over(series_window()) - 1,
                "sma": lagged_average(column, window_size, 0),
                "lwma": weighted_sum / total_weight,
            }
        )
        .withColumn("_own", block_sum)
        .withColumn(
            "ema", decayed_sum / ((1 - F.pow(decay, row_index + 1)) / (1 - decay))
        )
        .drop("_row", "_own")
    )


def collect_series_arrays(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per series, with each column collected into an array ordered by day."""
    fields = dict.fromkeys(["day", *columns])
    grouped_df = df.groupBy("series").agg(
        sort_array(collect_list(struct(*fields))).alias("rows")
    )
    return grouped_df.select(
        "series", *[col("rows")[name].alias(name) for name in columns]
    )


def compute_autocorrelation(
    df: DataFrame, columns: Sequence[str], max_lag: int = 30
) -> DataFrame:
    """Compute each column's mean-centred autocorrelation by series and lag; null for a constant series."""

    def autocorrelate(values: np.ndarray) -> Sequence:
        num_lags = min(max_lag + 1, len(values))
        if values.min() == values.max():
            return [None] * num_lags
        centred = values - values.mean()
        lag_products = np.correlate(np.append(centred, np.zeros(num_lags - 1)), centred)
        return lag_products / lag_products[0]

    acf_udf = pandas_udf(lambda arrays: arrays.map(autocorrelate), "array<double>")
    doubles_df = df.withColumns({name: col(name).cast("double") for name in columns})
    return (
        collect_series_arrays(doubles_df, columns)
        .unpivot("series", list(columns), "measure", "values")
        .select(
            "series",
            "measure",
            posexplode(acf_udf("values")).alias("lag_rows", "autocorrelation"),
        )
        .withColumn("autocorrelation", snap_to_zero(col("autocorrelation")))
    )


def compute_spectrum(df: DataFrame, column: str) -> DataFrame:
    """Compute the unnormalised Fourier amplitude at ``k`` cycles per series, with its frequency and period in rows."""

    @pandas_udf("array<double>")
    def compute_amplitudes(arrays: pd.Series) -> pd.Series:
        return arrays.map(lambda values: np.abs(np.fft.rfft(values)))

    k, n = col("k"), col("n")
    return (
        collect_series_arrays(
            df.withColumn(column, col(column).cast("double")), [column]
        )
        .select(
            "series",
            size(column).alias("n"),
            posexplode(compute_amplitudes(column)).alias("k", "amplitude"),
        )
        .select(
            "series",
            k,
            (k / n).alias("frequency"),
            try_divide(n, k).alias("period_rows"),
            snap_to_zero(col("amplitude"), 1e-6).alias("amplitude"),
        )
    )


def find_dominant_cycles(spectrum_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` amplitudes per series, compared to six decimals, breaking ties by lowest frequency."""
    return top_n(spectrum_df, n, [F.round("amplitude", 6).desc(), "k"], by=["series"])


def decompose(
    df: DataFrame, column: str, period: int = TRADING_DAYS_PER_WEEK
) -> DataFrame:
    """Decompose series of at least two periods into ``trend`` (centred moving average), ``seasonal`` and ``residual``."""
    value, half_period = col(column), period // 2

    def centred_sum(radius: int) -> Column:
        return F.sum(value).over(series_window().rowsBetween(-radius, radius))

    row_index = col("row_no")
    num_rows = col("rows")
    doubled_sum = centred_sum(half_period) + centred_sum(
        half_period if period % 2 else half_period - 1
    )
    # The first ``period`` rows contain each seasonal phase exactly once.
    seasonal_mean = avg(when(row_index < period, col("phase_mean"))).over(
        Window.partitionBy("series")
    )
    return (
        with_row_numbers(df)
        .filter(num_rows >= 2 * period)
        .withColumn(
            "trend",
            when(
                row_index.between(half_period, num_rows - half_period - 1),
                doubled_sum / (2 * period),
            ),
        )
        .withColumn(
            "phase_mean",
            avg(value - col("trend")).over(
                Window.partitionBy("series", row_index % period)
            ),
        )
        .withColumn("seasonal", snap_to_zero(col("phase_mean") - seasonal_mean))
        .withColumn("residual", snap_to_zero(value - col("trend") - col("seasonal")))
        .select("series", "day", column, "trend", "seasonal", "residual")
    )


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Add each row's zero-based index (``row_no``) and the row count of its series (``rows``)."""
    full_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "row_no": row_number().over(series_window()) - 1,
            "rows": count("*").over(full_window),
        }
    )


def chronological_split(
    df: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Apply ``with_row_numbers``, add the training size ``train_rows``, and flag later rows as ``is_test``."""
    train_rows = expr(
        f"`rows` * {train_fraction.numerator} div {train_fraction.denominator}"
    )
    return with_row_numbers(df).withColumns(
        {"train_rows": train_rows, "is_test": col("row_no") >= train_rows}
    )


def with_test_fold(
    numbered_df: DataFrame, row_count_col: str, num_folds: int
) -> DataFrame:
    """Add each row's expanding-window test ``fold``, or null if the row is not in a test fold.

    ``row_count_col`` gives the number of leading rows per series to split into ``num_folds + 1`` equal parts,
    with any remainder added to the first. Each later part is the test set for a model trained on all earlier rows.
    """
    fold_size = expr(f"`{row_count_col}` div {num_folds + 1}")
    fold = floor(
        try_divide(
            col("row_no") - (col(row_count_col) - num_folds * fold_size), fold_size
        )
    )
    return numbered_df.withColumn(
        "fold", when(fold.between(0, num_folds - 1), fold).cast("int")
    )


def build_expanding_folds(df: DataFrame, num_folds: int = 10) -> DataFrame:
    """Return row counts and date bounds for each validation fold of the training set, with the hold-out as the last fold."""
    return (
        with_test_fold(chronological_split(df), "train_rows", num_folds)
        .withColumn("day_before", F.lag("day").over(series_window()))
        .withColumn(
            "fold",
            when(col("is_test") & (col("train_rows") > 0), num_folds).otherwise(
                col("fold")
            ),
        )
        .dropna(subset="fold")
        .groupBy("series", "fold")
        .agg(
            F.min("row_no").cast("bigint").alias("train_rows"),
            count("*").alias("test_rows"),
            F.min("day_before").alias("train_end"),
            F.min("day").alias("test_start"),
            F.max("day").alias("test_end"),
        )
    )


def compute_baseline_errors(df: DataFrame, column: str) -> DataFrame:
    """Compute hold-out errors for two constant baselines: ``train_mean`` and ``test_mean`` (unknown at forecast time)."""

    def mean_where(condition: Column) -> Column:
        return avg(when(condition, col(column))).over(Window.partitionBy("series"))

    is_test = col("is_test")
    return (
        chronological_split(df)
        .withColumns(
            {"test_mean": mean_where(is_test), "train_mean": mean_where(~is_test)}
        )
        .filter(is_test & (col("train_rows") > 0))
        .select(
            "series",
            column,
            expr("stack(2, 'test_mean', test_mean, 'train_mean', train_mean)").alias(
                "baseline", "forecast"
            ),
        )
        .groupBy("series", "baseline", "forecast")
        .agg(*regression_metric_aggs(column, "forecast"))
    )
