"""Exact quartiles and moments of columns of any size.

Spark's exact ``percentile`` collects every distinct value in one task. This module counts values in
ordered buckets instead, and recursively splits only the buckets that contain a target rank. Each pass shuffles
and collects a bounded number of counts; two or three passes are typical. Pass in a materialized DataFrame.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from decimal import Context, Decimal
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, floor, lit, log1p, signum

from tillwise.runtime import create_literal_df

# The first pass uses log-scale buckets about 1.5% wide; later passes split a bucket into equal-width sub-buckets.
BUCKETS_PER_E_FOLD = 64
BUCKETS_PER_SPLIT = 2048

DECIMAL_CONTEXT = Context(prec=80)

Number = int | float | Decimal


class Quartiles(NamedTuple):
    """Quartiles interpolated linearly at position ``p * (n - 1)``, stored as exact fractions."""

    q1: Fraction
    median: Fraction
    q3: Fraction

    @property
    def iqr(self) -> Fraction:
        return self.q3 - self.q1

    def fences(self, multiplier: float = 1.5) -> tuple[Fraction, Fraction]:
        """Return the outlier bounds ``multiplier`` interquartile ranges below Q1 and above Q3."""
        return (
            self.q1 - Fraction(multiplier) * self.iqr,
            self.q3 + Fraction(multiplier) * self.iqr,
        )


class Moments(NamedTuple):
    """Count, mean, sum of squared deviations, minimum and maximum of a column."""

    n: int
    mean: Fraction
    squared_deviation: Fraction
    low: Fraction
    high: Fraction

    def deviation(self, sample: bool) -> Fraction:
        """Return the standard deviation, exact if rational and otherwise to at least 30 decimal places."""
        variance = self.squared_deviation / (self.n - 1 if sample else self.n)
        root = math.isqrt(variance.numerator * variance.denominator * 10**60)
        return Fraction(root, variance.denominator * 10**30)


class _Span(NamedTuple):
    """A contiguous range of a column's sorted values, with its starting rank, size, minimum and maximum."""

    column: str
    start: int
    size: int
    low: Number
    high: Number


def to_decimal(value: Fraction) -> Decimal:
    """Convert a fraction to a decimal with up to 80 significant digits."""
    return DECIMAL_CONTEXT.divide(value.numerator, value.denominator)


def unpivot_values(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Unpivot ``columns`` into ``(weight, column_name, value)`` rows, dropping null values. The default weight is 1."""
    weighted_df = df.select(
        *columns,
        (col(weight_col) if weight_col else lit(1)).cast("bigint").alias("weight"),
    )
    return weighted_df.unpivot("weight", list(columns), "column_name", "value").dropna(
        subset="value"
    )


def compute_exact_quartiles(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> dict[str, Quartiles]:
    """Compute the quartiles of each column that has at least one non-null value."""
    quartiles = get_values_at_ranks(
        df, columns, lambda n: [Fraction(q * (n - 1), 4) for q in (1, 2, 3)], weight_col
    )
    return {column: Quartiles(*values) for column, values in quartiles.items()}


def get_values_at_ranks(
    df: DataFrame,
    columns: Sequence[str],
    positions_fn: Callable[[int], Sequence[Fraction | int]],
    weight_col: str | None = None,
) -> dict[str, list[Fraction]]:
    """Return the linearly interpolated values at zero-based positions in each sorted, non-empty column.

    ``positions_fn`` takes a column's value count and returns the positions to look up.
    """
    values_df = unpivot_values(df, columns, weight_col)
    log_bucket = signum("value") * ceil(
        log1p(F.abs(col("value").cast("double"))) * BUCKETS_PER_E_FOLD
    )
    column_positions, target_spans = {}, {}
    for column, buckets in _count_buckets(values_df, "column_name", log_bucket).items():
        spans = list(_buckets_to_spans(column, 0, buckets))
        column_positions[column] = positions_fn(sum(span.size for span in spans))
        ranks = [
            rank
            for pos in column_positions[column]
            for rank in (math.floor(pos), math.ceil(pos))
        ]
        target_spans |= {(column, rank): _find_span(spans, rank) for rank in ranks}
    rank_values = _resolve_rank_values(values_df, target_spans)

    def interpolate(column: str, pos: Fraction | int) -> Fraction:
        lower = rank_values[column, math.floor(pos)]
        upper = rank_values[column, math.ceil(pos)]
        return lower + (upper - lower) * (pos % 1)

    return {
        column: [interpolate(column, pos) for pos in positions]
        for column, positions in column_positions.items()
    }


def compute_moments(
    df: DataFrame, column: str, weight_col: str | None = None
) -> Moments | None:
    """Compute a column's moments, exact for integers and decimals. Return None if it has no values."""
    values_df = unpivot_values(df, [column], weight_col)
    value = col("value")
    weight = col("weight").cast("decimal(19,0)")
    agg_df = values_df.agg(
        F.sum(weight),
        F.sum(weight * value),
        F.sum(weight * value * value),
        F.min(value),
        F.max(value),
    )
    row = agg_df.first()
    if not row[0]:
        return None
    n, total, sum_squares, low, high = map(Fraction, row)
    squared_deviation = (
        max(sum_squares - total * total / n, Fraction(0)) if low < high else Fraction(0)
    )
    return Moments(int(n), total / n, squared_deviation, low, high)


def _count_buckets(
    values_df: DataFrame, group_col: str, bucket: Column
) -> dict[object, list[tuple]]:
    """Collect the ``(low, high, size)`` of each bucket, keyed by group."""
    counts_df = values_df.groupBy(group_col, bucket).agg(
        F.min("value"), F.max("value"), F.sum("weight")
    )
    buckets = defaultdict(list)
    for key, _, *summary in counts_df.collect():
        buckets[key].append(tuple(summary))
    return buckets


def _buckets_to_spans(column: str, start: int, buckets: list[tuple]) -> Iterator[_Span]:
    for low, high, size in sorted(buckets):
        yield _Span(column, start, size, low, high)
        start += size


def _find_span(spans: list[_Span], rank: int) -> _Span:
    return next(span for span in spans if rank < span.start + span.size)


def _resolve_rank_values(
    values_df: DataFrame, target_spans: dict[tuple[str, int], _Span]
) -> dict[tuple[str, int], Fraction]:
    """Recursively split the span containing each target ``(column, rank)`` until its value is resolved."""
    resolved, unresolved = {}, {}
    for (column, rank), span in target_spans.items():
        if span.low == span.high or rank == span.start:
            resolved[column, rank] = Fraction(span.low)
        elif rank == span.start + span.size - 1:
            resolved[column, rank] = Fraction(span.high)
        else:
            unresolved[column, rank] = span
    if not unresolved:
        return resolved
    subspans = _split_spans(values_df, list(set(unresolved.values())))
    narrowed_spans = {
        (column, rank): _find_span(subspans[span], rank)
        for (column, rank), span in unresolved.items()
    }
    return resolved | _resolve_rank_values(values_df, narrowed_spans)


def _split_spans(values_df: DataFrame, spans: list[_Span]) -> dict[_Span, list[_Span]]:
    value_type = dict(values_df.dtypes)["value"]
    ranges_df = create_literal_df(
        values_df.sparkSession,
        [
            (span_id, span.column, span.low, span.high)
            for span_id, span in enumerate(spans)
        ],
        f"span int, column_name string, low {value_type}, high {value_type}",
    )
    value = col("value")
    low = col("low")
    high = col("high")
    in_range_df = values_df.join(broadcast(ranges_df), "column_name").filter(
        value.between(low, high)
    )
    sub_bucket = floor(
        (value - low).cast("double") / (high - low).cast("double") * BUCKETS_PER_SPLIT
    )
    buckets = _count_buckets(in_range_df, "span", sub_bucket)
    return {
        span: list(_buckets_to_spans(span.column, span.start, buckets[span_id]))
        for span_id, span in enumerate(spans)
    }
