"""Tests that the dashboard's distinct counts are exact and that task size is bounded regardless of the input."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import made_up
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import make_invoice_line
from tillwise.operators import sales
from tillwise.queries import inputs
from tillwise.queries.sales_sql import SALES_DASHBOARD_ROLLUP


@pytest.mark.parametrize("lines_per_part", [1, 10, 40, 1000])
def test_distinct_counts_are_exact_regardless_of_partitioning(
    spark, monkeypatch, tmp_path, lines_per_part
):
    monkeypatch.setattr(sales, "LINES_PER_PART", lines_per_part)
    # Synthetic data: invoices span customers, countries and months, and invoice numbers collide with customer IDs.
    values_by_field = {
        "invoice": ["1", "1", "1", "2", "3", "C4", "", None],
        "code": ["A1", "A1", "a1", "B2", "", None],
        "time": ["2024-01-31", "2024-01-31", "2024-02-01", None],
        "customer": [2, 2, 2, 1, 5, -1, 0, None],
        "country": ["Home", "Home", "Home", "home", "", None],
    }
    random_choice = random.Random(0).choice
    rows = [
        make_invoice_line(
            **{
                field: random_choice(values)
                for field, values in values_by_field.items()
            }
        )
        for _ in range(300)
    ]
    data_dir = made_up.write_tables(
        tmp_path, invoice_lines=[*rows, *rows[:50], make_invoice_line(*[None] * 8)]
    )
    assert_same_rows(
        sales.build_dashboard_rollup(inputs.lines(spark, data_dir)),
        run_sql(SALES_DASHBOARD_ROLLUP, data_dir),
    )


@pytest.mark.parametrize(
    "hot",
    [
        {},
        {"code": "A1"},
        {"code": "A1", "customer": None},
        {"code": "A1", "customer": 7, "invoice": "big"},
    ],
    ids=["nothing", "product", "anonymous product", "product and buyer"],
)
def test_buyer_partition_sizes_stay_bounded_under_skew(spark, monkeypatch, hot):
    monkeypatch.setattr(sales, "LINES_PER_TASK", 100)
    monkeypatch.setattr(sales, "LINES_PER_PART", 10)
    original_once_per_group = sales._once_per_group
    captured_dfs = []
    monkeypatch.setattr(
        sales,
        "_once_per_group",
        lambda df, grains: captured_dfs.append(df)
        or original_once_per_group(df, grains),
    )
    uniform_records = [
        {"invoice": f"N{i}", "code": f"B{i % 400}", "customer": i}
        for i in range(1, 4001)
    ]
    rows = [
        make_invoice_line(**record | hot) if i % 3 == 0 else make_invoice_line(**record)
        for i, record in enumerate(uniform_records)
    ]
    sales.build_dashboard_rollup(made_up.lines(spark, rows))
    partition_sizes = [
        size
        for buyers_df in captured_dfs
        for _, size in buyers_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= 2.5 * len(sales.BUYER_COLUMNS) * sales.LINES_PER_TASK


def test_plan_avoids_object_hash_aggregate_and_its_sort_fallback(
    spark, one_line_shop, capsys
):
    sales.build_dashboard_rollup(inputs.lines(spark, one_line_shop)).explain()
    assert "ObjectHashAggregate" not in capsys.readouterr().out
