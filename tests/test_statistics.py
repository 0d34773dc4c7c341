"""Tests for exact quartiles, exact rounding, approximate aggregates and anomaly scores."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests import made_up
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tillwise.functions.numbers import rounded_mean_of_quotients, rounded_quotient
from tillwise.operators import anomalies
from tillwise.operators.statistics import compute_exact_quartiles
from tillwise.queries import inputs, sales
from tillwise.queries.loading_sql import COMPLETE_LINES
from tillwise.runtime import create_literal_df


def test_quartiles_are_exact_for_edge_case_distributions(spark):
    rng = np.random.default_rng(0)
    columns = {
        "heavy_tails": rng.standard_cauchy(5002),
        "crowded": 1e9 + rng.random(5002) * 1e-3,
        "tiny": 10.0 ** -rng.integers(1, 30, 5002),
        "two_values": np.repeat([-1.0, 1.0], 2501),
        "constant": np.zeros(5002),
    }
    df = create_literal_df(
        spark,
        zip(*columns.values(), strict=True),
        ", ".join(f"{name} double" for name in columns),
    )
    for name, quartiles in compute_exact_quartiles(df, list(columns)).items():
        np.testing.assert_allclose(
            np.array(quartiles, float),
            np.percentile(columns[name], [25, 50, 75]),
            rtol=1e-15,
        )


def test_quartiles_respect_weights_and_skip_nulls(spark):
    df = create_literal_df(
        spark,
        [(1, None, 3), (2**62 + 1, None, 1), (None, None, 9)],
        "x bigint, y bigint, times int",
    )
    assert compute_exact_quartiles(df, ["x", "y"], "times") == {
        "x": (1, 1, 1 + Fraction(2**62, 4))
    }


def test_quotient_rounds_half_to_even(spark):
    cases = [
        (amount, count)
        for amount in [*range(-60, 60), 10**14 + 5, 10**14 + 15]
        for count in (1, 2, 3, 7)
    ]
    decimal_amount = col("amount").cast("decimal(20,0)") * lit("0.001").cast(
        "decimal(4,3)"
    )
    df = create_literal_df(spark, cases, "amount bigint, count int")
    for amount, count, rounded in df.withColumn(
        "rounded", rounded_quotient(decimal_amount, col("count"), 2)
    ).collect():
        assert str(rounded) == str(float(round(Fraction(amount, 1000 * count), 2)))


def test_mean_of_quotients_rounds_half_to_even(spark):
    rng = random.Random(0)
    groups = [
        [(rng.randrange(-50, 50), rng.choice([3, 6, 12, 300])) for _ in range(2)]
        for _ in range(2000)
    ]
    terms_df = create_literal_df(
        spark,
        [(i, *term) for i, group in enumerate(groups) for term in group],
        "id int, a int, n int",
    )
    means = collect_sorted_rows(
        terms_df.groupBy("id").agg(
            rounded_mean_of_quotients(col("a"), col("n"), 2).alias("mean")
        )
    )
    assert [mean for _, mean in means] == [
        float(round(sum(Fraction(*term) for term in group) / 2, 2)) for group in groups
    ]


@pytest.mark.parametrize("tables", ["shop", "messy_shop"])
def test_approx_quartiles_are_observed_values_within_one_percent_rank_error(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    lines_pdf = run_sql(COMPLETE_LINES, data_dir).to_pandas()
    series = {"all": lines_pdf, **dict(list(lines_pdf.groupby("stock_code")))}
    estimates = sales.approx_quartile_fences(spark, data_dir).collect()
    assert len(estimates) == 3 * len(series)
    for row in estimates:
        values = series[row.series][row.column_name].to_numpy(float)
        assert row.n == len(values)
        assert (row.low_fence, row.high_fence) == (
            row.q1 - 1.5 * (row.q3 - row.q1),
            row.q3 + 1.5 * (row.q3 - row.q1),
        )
        for quantile, estimate in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            assert estimate in values
            assert np.mean(values < estimate) <= quantile + 0.01
            assert np.mean(values <= estimate) >= quantile - 0.01


@pytest.mark.parametrize("tables", ["shop", "messy_shop"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = f"""
    SELECT period, count(*), count(DISTINCT stock_code), count(DISTINCT invoice_no),
           count(DISTINCT nullif(customer_id, 0))
    FROM ({COMPLETE_LINES}), unnest([strftime(invoice_ts, '%Y-%m-%d'), strftime(invoice_ts, '%Y-%m'), 'all']) t(period)
    GROUP BY period ORDER BY period
    """
    estimates = collect_sorted_rows(sales.approx_distinct_counts(spark, data_dir))
    for approx_row, exact_row in zip(
        estimates, run_sql(exact_sql, data_dir).to_pylist(), strict=True
    ):
        period, line_count, *counts = exact_row.values()
        assert approx_row[:2] == (period, line_count)
        for estimate, count in zip(approx_row[2:], counts, strict=True):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_anomaly_scores_are_independent_of_partitioning(spark, messy_shop):
    lines_df = inputs.lines(spark, messy_shop)
    assert_same_rows(
        anomalies.score_lines(lines_df.repartition(5)), anomalies.score_lines(lines_df)
    )


def test_injected_outlier_is_the_only_anomaly(spark):
    rows = [
        made_up.make_invoice_line(quantity=1 + i % 4, price=str(2 + i % 5))
        for i in range(200)
    ]
    scored_df = anomalies.score_lines(
        made_up.lines(
            spark, [*rows, made_up.make_invoice_line("odd", quantity=900, price="700")]
        )
    )
    assert [row.invoice_no for row in scored_df.filter("is_anomaly").collect()] == [
        "odd"
    ]
