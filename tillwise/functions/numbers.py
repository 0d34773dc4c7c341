"""Deterministic arithmetic that is robust to floating-point error and independent of row order."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    rint,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

# Amounts are scaled to integer ten-thousandths before rounding, which is exact in a double up to 900 billion.
_SCALE_FACTOR = 10_000


def to_exact_fraction(threshold: Fraction | float) -> Fraction:
    """Convert a threshold to an exact fraction: 0.03 becomes 3/100 rather than the nearest double."""
    return Fraction(str(threshold))


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within ``tolerance`` of zero with exactly 0 to remove floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Aggregate function: sum ``value`` over the rows matching ``condition``, or return 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))


def deterministic_uniform(seed: int, *key_columns: Column | str) -> Column:
    """Hash the seed and key columns to a pseudo-random number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_columns), 11) / float(2**53)


def rounded_quotient(amount: Column, count: Column, decimals: int) -> Column:
    """Divide an integer or monetary ``amount`` by a positive ``count``, rounding half to even (up to 4 decimals)."""
    return _divide_and_round(_to_scaled_units(amount), count, decimals)


def rounded_mean_of_quotients(amount: Column, count: Column, decimals: int) -> Column:
    """Aggregate function: return the mean of ``amount / count``, rounded as in ``rounded_quotient``.

    Integer and fractional parts are summed separately so that 1/3 and 2/3 add up to exactly 1.
    """
    units = _to_scaled_units(amount)
    remainder = units % count
    return _divide_and_round(
        F.sum((units - remainder) / count) + F.round(F.sum(remainder / count), 12),
        F.count("*"),
        decimals,
    )


def _to_scaled_units(amount: Column) -> Column:
    return (amount * lit(_SCALE_FACTOR).cast("decimal(5,0)")).cast("double")


def _divide_and_round(units: Column, count: Column, decimals: int) -> Column:
    """Divide and round half to even. Dividing integers just once avoids false ties; adding 0.0 normalizes -0.0."""
    return rint(units / (count * (_SCALE_FACTOR / 10**decimals))) / 10**decimals + 0.0
