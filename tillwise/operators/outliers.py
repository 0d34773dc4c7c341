"""Outlier filters. Bounds are computed once and inlined as literals to enable Parquet predicate pushdown."""

import math
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DecimalType, IntegralType

from tillwise.operators.cleaning import (
    canonicalize_descriptions,
    filter_complete_lines,
    drop_write_offs,
    is_write_off,
    with_total_spend,
)
from tillwise.operators.statistics import (
    DECIMAL_CONTEXT,
    compute_exact_quartiles,
    compute_moments,
)
from tillwise.runtime import materialize, run_concurrently


@dataclass(frozen=True)
class LineFilters:
    """Inlier predicates for complete lines, one excluding write-offs and one including them."""

    model_ready: Column
    with_write_offs: Column

    @classmethod
    def measure(cls, lines: DataFrame) -> "LineFilters":
        """Compute both predicates from a single scan of ``lines``."""
        histogram = build_amount_histogram(lines)
        return cls(
            *run_concurrently(
                lines.sparkSession,
                lambda: is_model_ready(histogram),
                lambda: is_inlier(histogram),
            )
        )


def is_within_iqr_fences(
    df: DataFrame, column: str, multiplier: float = 1.5, weight: str | None = None
) -> Column:
    """Return a predicate for values strictly within the IQR fences of ``df``; always true if the IQR is 0."""
    quartiles = compute_exact_quartiles(df, [column], weight).get(column)
    if quartiles is None or quartiles.iqr == 0:
        return lit(True)
    return _strictly_between(df, column, *quartiles.fences(multiplier))


def is_within_zscore_limit(
    df: DataFrame, column: str, threshold: float = 3, weight: str | None = None
) -> Column:
    """Return a predicate for an absolute population z-score below ``threshold``; always true if the variance is 0."""
    stats = compute_moments(df, column, weight)
    if stats is None or stats.squared_deviation == 0:
        return lit(True)
    max_deviation = Fraction(threshold) * stats.deviation(sample=False)
    return _strictly_between(
        df, column, stats.mean - max_deviation, stats.mean + max_deviation
    )


def filter_iqr(df: DataFrame, column: str, multiplier: float = 1.5) -> DataFrame:
    """Keep rows strictly within the IQR fences of ``column``."""
    return df.filter(is_within_iqr_fences(df, column, multiplier))


def filter_zscore(df: DataFrame, column: str, threshold: float = 3) -> DataFrame:
    """Keep rows whose absolute z-score in ``column`` is below ``threshold``."""
    return df.filter(is_within_zscore_limit(df, column, threshold))


def build_amount_histogram(lines: DataFrame) -> DataFrame:
    """Count complete ``lines`` per quantity and unit price, which is sufficient for all amount statistics."""
    counts = (
        filter_complete_lines(lines)
        .groupBy("quantity", "unit_price")
        .agg(count("*").alias("lines"))
    )
    return with_total_spend(materialize(counts))


def is_inlier(histogram: DataFrame) -> Column:
    """Return a predicate that applies IQR fences to quantity, then a z-score limit to the remaining lines' prices."""
    quantity_filter = is_within_iqr_fences(histogram, "quantity", weight="lines")
    return quantity_filter & is_within_zscore_limit(
        histogram.filter(quantity_filter), "unit_price", weight="lines"
    )


def is_model_ready(histogram: DataFrame) -> Column:
    """Return a predicate that excludes write-offs and outliers, with bounds computed without write-offs."""
    return ~is_write_off() & is_inlier(drop_write_offs(histogram))


def filter_model_ready_lines(lines: DataFrame) -> DataFrame:
    """Keep complete lines, dropping write-offs, quantity outliers and price outliers in that order."""
    return filter_complete_lines(lines).filter(
        is_model_ready(build_amount_histogram(lines))
    )


def build_model_ready_transactions(lines: DataFrame) -> DataFrame:
    """Return ``filter_model_ready_lines`` output with canonical descriptions derived from the unfiltered lines."""
    canonicalized, is_ready = run_concurrently(
        lines.sparkSession,
        lambda: canonicalize_descriptions(lines),
        lambda: is_model_ready(build_amount_histogram(lines)),
    )
    return filter_complete_lines(canonicalized).filter(is_ready)


def _strictly_between(
    df: DataFrame, column: str, low: Fraction, high: Fraction
) -> Column:
    """Build an exact open-interval predicate. Rounding the bounds outward to the column's type preserves the result."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, IntegralType):
        lower_bound = math.floor(low)
        upper_bound = math.ceil(high)
    elif isinstance(data_type, DecimalType):
        lower_bound = Decimal(math.floor(low * 10**data_type.scale)).scaleb(
            -data_type.scale, DECIMAL_CONTEXT
        )
        upper_bound = Decimal(math.ceil(high * 10**data_type.scale)).scaleb(
            -data_type.scale, DECIMAL_CONTEXT
        )
    else:
        lower_bound, upper_bound = float(low), float(high)
    return (col(column) > lower_bound) & (col(column) < upper_bound)
