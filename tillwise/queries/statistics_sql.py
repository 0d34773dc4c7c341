"""DuckDB SQL builders for statistics shared across reports."""

from collections.abc import Sequence


def divide_half_even_sql(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL that divides two integers with half-even rounding, using integer arithmetic to round."""
    dividend = f"abs(({numerator})::HUGEINT * {10**digits})"
    divisor = f"({denominator})::HUGEINT"
    should_round_up = (
        f"2 * ({dividend} % {divisor}) + {dividend} // {divisor} % 2 > {divisor}"
    )
    return f"sign({numerator}) * ({dividend} // {divisor} + ({should_round_up})::INT) / {10**digits}"


def mean_half_even_sql(numerator: str, denominator: str, digits: int) -> str:
    """Build a SQL aggregate for the mean of integer ratios, rounded with ``divide_half_even_sql``."""
    scaled_sum = f"sum(({numerator})::HUGEINT * {10**20} // ({denominator}))"
    return divide_half_even_sql(
        f"({scaled_sum} + sign({scaled_sum}) * 5000) // 10000",
        f"count(*)::HUGEINT * {10**16}",
        digits,
    )


def unpivot_sql(table: str, key: str, features: Sequence[str]) -> str:
    """Build SQL that unpivots the feature columns into (key, ``feature``, ``value``) rows."""
    return f"""
    SELECT {key}, unnest({list(features)}) AS feature, unnest([{", ".join(features)}]::DOUBLE[]) AS value FROM ({table})
    """


def correlations_sql(table: str, key: str, features: Sequence[str]) -> str:
    """Build SQL for the Pearson correlation of each ordered pair of features."""
    return f"""
    WITH figures AS ({unpivot_sql(table, key, features)}), features AS (SELECT unnest({list(features)})), found AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.value, b.value) AS pearson
        FROM figures a JOIN figures b USING ({key})
        GROUP BY ALL HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
    )
    SELECT feature_a, feature_b, if(abs(pearson) < 1e-9, 0, pearson) AS correlation
    FROM features a(feature_a) CROSS JOIN features b(feature_b) LEFT JOIN found USING (feature_a, feature_b)
    """


def box_stats_sql(values_sql: str) -> str:
    """Build SQL for box plot statistics per ``column_name``. Scaling by 1000 keeps quartiles and fences exact as doubles."""
    return f"""
    WITH thousandths AS (SELECT column_name, (value * 1000)::DOUBLE AS value FROM ({values_sql})), boxes AS (
        SELECT column_name, quantile_cont(value, [0.25, 0.5, 0.75]) AS q,
               q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high
        FROM thousandths GROUP BY column_name
    )
    SELECT column_name, q[1] / 1000 AS q1, q[2] / 1000 AS median, q[3] / 1000 AS q3,
           min(value) FILTER (value BETWEEN low AND high) / 1000 AS low_whisker,
           max(value) FILTER (value BETWEEN low AND high) / 1000 AS high_whisker,
           count(*) FILTER (value < low) AS low_outliers, count(*) FILTER (value > high) AS high_outliers
    FROM thousandths JOIN boxes USING (column_name) GROUP BY column_name, q
    """
