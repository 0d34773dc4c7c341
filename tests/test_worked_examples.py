"""Tests that compare reports on small synthetic inputs with hand-calculated values."""

import math
from datetime import date, timedelta

import pytest

from tests import made_up
from tests.comparing import collect_sorted_rows
from tests.made_up import NOON, DST_GAP_TIME, make_invoice_line
from tillwise.queries import (
    customers,
    demand,
    interpretation,
    merchandising,
    sales,
    segments,
)

JANUARY, FEBRUARY, MARCH, APRIL, JUNE = (
    date(2024, month, 1) for month in (1, 2, 3, 4, 6)
)


def make_line_on_day(day: int, invoice: str = "1", **fields) -> tuple:
    return make_invoice_line(invoice, time=NOON + timedelta(days=day), **fields)


def make_lines_with_gaps(*gaps: int) -> list[tuple]:
    """Build lines for one customer per gap (IDs from 1): two invoices ``gap`` days apart, each priced at ``gap``."""
    invoices = [
        (customer, gap, day)
        for customer, gap in enumerate(gaps, start=1)
        for day in (0, gap)
    ]
    return [
        make_line_on_day(day, f"{customer}/{day}", customer=customer, price=str(gap))
        for customer, gap, day in invoices
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a report on the given lines and other tables and collects its sorted rows."""

    def run_report(report, lines, **tables):
        return collect_sorted_rows(
            report(spark, made_up.write_tables(tmp_path, invoice_lines=lines, **tables))
        )

    return run_report


def test_null_profile_treats_blanks_and_customer_zero_as_non_null(run):
    lines = [
        make_invoice_line(description=" ", customer=0),
        *[make_invoice_line(description=None, customer=None, price=None)] * 2,
    ]
    rows = run(sales.column_null_profile, lines)
    assert len(rows) == 18
    columns_with_nulls = [("clean", "total_spend"), ("clean", "unit_price")]
    columns_with_nulls += [
        ("raw", "customer_id"),
        ("raw", "description"),
        ("raw", "unit_price"),
    ]
    assert [row for row in rows if row[2:] != (0, 3)] == [
        (*key, 2, 1) for key in columns_with_nulls
    ]


def test_value_on_iqr_fence_is_box_plot_inlier_but_not_model_ready(run):
    rows = run(
        sales.box_plot_stats,
        [make_invoice_line(quantity=units) for units in (-5, 2, 2, 3, 4, 5, 6, 12, 13)],
    )
    assert [row[2:] for row in rows if row[1] == "quantity"] == [
        (2, 4, 6, 2, 12, 1, 1),
        (2.25, 3.5, 4.75, 2, 6, 0, 0),
    ]


def test_sales_over_time_keeps_timestamps_with_zero_net_sales(run):
    lines = [
        make_invoice_line(price="0.1"),
        make_invoice_line(price="0.2"),
        make_invoice_line(quantity=-1, price="0.3"),
        make_invoice_line(time=DST_GAP_TIME),
    ]
    assert run(sales.sales_over_time, [*lines, make_line_on_day(1, code=None)]) == [
        (NOON, 0),
        (DST_GAP_TIME, 1),
    ]


def test_top_products_merge_codes_and_break_ties_by_code_point(run):
    lines = [
        make_invoice_line(code="a"),
        make_invoice_line(code="b"),
        make_invoice_line(code="c", description="apron", quantity=2),
    ]
    lines += [make_invoice_line(code=f"x{i}", description=f"Zip {i}") for i in range(9)]
    expected = [
        (1, "Mug", 2),
        (2, "apron", 2),
        *[(i + 3, f"Zip {i}", 1) for i in range(8)],
    ]
    assert run(sales.top_products, lines) == expected


def test_top_countries_rank_by_lines_and_sales_excluding_null_country(run):
    lines = [
        make_invoice_line(country="b"),
        make_invoice_line(country="b"),
        make_invoice_line(country="B", quantity=2),
        *[make_invoice_line(country=None)] * 5,
    ]
    expected = [
        ("lines", 1, "b", 2, 2),
        ("lines", 2, "B", 1, 2),
        ("sales", 1, "B", 1, 2),
        ("sales", 2, "b", 2, 2),
    ]
    assert run(sales.top_countries, lines) == expected


def test_hourly_sales_preserve_null_country_and_wall_clock_hour(run):
    lines = [
        make_invoice_line(),
        make_invoice_line(country=None, quantity=-3),
        make_invoice_line(time=DST_GAP_TIME),
        make_invoice_line(price=None),
    ]
    assert run(sales.hourly_trade, lines) == [
        (None, 12, 1, -3, 2),
        ("Home", 2, 1, 1, 1),
        ("Home", 12, 1, 1, 2),
    ]


def test_rare_descriptions_use_raw_values(run):
    lines = [
        make_invoice_line(description=text, price=None)
        for text in ("mug", "Mug ", None, "No Description")
    ]
    assert run(sales.rare_descriptions, lines) == [
        (1, "Mug ", 1),
        (2, "mug", 1),
        (3, "No Description", 2),
    ]


def test_short_stock_codes_count_characters_including_spaces(run):
    lines = [
        make_invoice_line(code=code)
        for code in ("post", "POST", "POST ", "éééé", "", None)
    ]
    assert run(sales.short_stock_codes, lines) == [("", 1), ("POST", 2), ("ÉÉÉÉ", 1)]


def test_growth_uses_signed_base_and_is_null_after_zero_or_missing_month(run):
    quantity_by_month = {JANUARY: -2, FEBRUARY: 4, MARCH: 0, APRIL: 3, JUNE: 6}
    rows = run(
        sales.monthly_sales_growth,
        [
            make_invoice_line(quantity=units, time=str(month))
            for month, units in quantity_by_month.items()
        ],
    )
    expected = [
        (-2, None, None),
        (4, -2, -3),
        (0, 4, -1),
        (3, 0, None),
        (6, None, None),
    ]
    assert [row[3:] for row in rows] == expected * 3


def test_dashboard_counts_distinct_invoices_at_every_rollup_level(run):
    lines = [
        make_invoice_line(),
        make_invoice_line(country=None),
        make_invoice_line("2", customer=0),
        make_invoice_line(time=str(FEBRUARY), quantity=-1),
    ]
    january = (3, 2, 1, 3, 3)
    february = (1, 1, 1, -1, -1)
    null_country = (1, 1, 1, 1, 1)
    home_country = (2, 2, 1, 2, 2)
    assert run(sales.sales_dashboard_rollup, lines) == [
        ("month", JANUARY, None, None, *january),
        ("month", FEBRUARY, None, None, *february),
        ("month_country", JANUARY, None, None, *null_country),
        ("month_country", JANUARY, "Home", None, *home_country),
        ("month_country", FEBRUARY, "Home", None, *february),
        ("month_country_product", JANUARY, None, "A1", *null_country),
        ("month_country_product", JANUARY, "Home", "A1", *home_country),
        ("month_country_product", FEBRUARY, "Home", "A1", *february),
        ("month_product", JANUARY, None, "A1", *january),
        ("month_product", FEBRUARY, None, "A1", *february),
        ("total", None, None, None, 4, 2, 1, 2, 2),
    ]


def test_churn_bands_exclude_sentinel_and_count_strictly_above_threshold(run):
    assert run(customers.recency_churn_bands, make_lines_with_gaps(2, 4, 6, 999)) == [
        (1, 6, 0),
        (2, 8, 0),
        (3, 10, 0),
    ]


def test_recency_density_for_two_customers(run):
    rows = run(customers.recency_density, make_lines_with_gaps(2, 4))
    bandwidth = math.sqrt(2) * 2**-0.2
    endpoint_density = sum(
        math.exp(-((distance / bandwidth) ** 2) / 2) for distance in (1, 3)
    ) / (bandwidth * math.sqrt(8 * math.pi))
    assert (len(rows), rows[0], rows[-1]) == (
        1000,
        pytest.approx((0, 1, endpoint_density)),
        pytest.approx((999, 5, endpoint_density)),
    )


def test_correlation_is_null_for_a_constant_feature(run):
    correlations = {
        (feature_a, feature_b): value
        for feature_a, feature_b, value in run(
            customers.profile_correlations, make_lines_with_gaps(1, 2, 6)
        )
    }
    assert len(correlations) == 100
    assert (
        correlations["recency", "monetary"]
        == correlations["monetary", "recency"]
        == pytest.approx(1)
    )
    assert (
        correlations["recency", "frequency"]
        is correlations["frequency", "frequency"]
        is None
    )


def test_segment_summary_computes_shares_over_retained_customers(run):
    labels = [(1, 0), (2, 0), (3, 1), (4, 2), (5, 2), (6, 2), (99, 1)]
    rows = run(
        segments.segment_summary,
        make_lines_with_gaps(1, 2, 9, 3, 3, 6, 50),
        segment_labels=labels,
    )
    assert rows == [
        (0, 2, 1.5, 2, 3, False, 0.4),
        (1, 1, 9, 2, 18, True, None),
        (2, 3, 4, 2, 8, False, 0.6),
    ]


def test_migration_assigns_previous_profiles_to_current_centroids(run):
    """Customers 1 and 2 start with the same profile; customer 2 later behaves like new customer 3."""
    lines = [
        make_line_on_day(0, "a", customer=1),
        make_line_on_day(0, "b", customer=2),
        make_line_on_day(200, "c", customer=2, price="1000"),
    ]
    lines += [
        make_line_on_day(111, "d", customer=3),
        make_line_on_day(200, "e", customer=3, price="1000"),
    ]
    rows = run(
        segments.segment_migration, lines, segment_labels=[(1, 0), (2, 5), (3, 5)]
    )
    assert rows == [(-1, 5, 1), (0, 0, 1), (0, 5, 1)]


def test_classification_report_uses_latest_rule_version_and_counts_unmatched_customers(
    run,
):
    def recency_at_most(days):
        return [{"feature": "recency", "above": None, "at_most": days}]

    rules = [
        (1, 9, 7, []),
        (2, 10, 0, recency_at_most(2)),
        (3, 10, 1, recency_at_most(3)),
    ]
    tables = {
        "segment_labels": [(1, 0), (2, 1), (3, 1), (4, 1)],
        "interpreter_rules": rules,
    }
    rows = run(
        interpretation.segment_class_report, make_lines_with_gaps(1, 2, 3, 4), **tables
    )
    assert [row[0] for row in rows] == ["-1", "0", "1", "macro avg", "weighted avg"]
    segment_metrics = [(0, 0, 0, 0), (1 / 2, 1, 2 / 3, 1), (1, 1 / 3, 1 / 2, 3)]
    average_metrics = [(1 / 2, 4 / 9, 7 / 18, 4), (7 / 8, 1 / 2, 13 / 24, 4)]
    assert [row[1:] for row in rows] == list(
        map(pytest.approx, segment_metrics + average_metrics)
    )


def test_invoice_is_attributed_to_day_and_segment_of_first_labelled_line(run):
    lines = [
        make_line_on_day(0, customer=9),
        make_line_on_day(1, customer=2),
        make_line_on_day(1, customer=1),
        make_line_on_day(2, customer=2),
    ]
    rows = run(
        demand.daily_segment_activity,
        [*lines, make_line_on_day(3, "2", customer=2)],
        segment_labels=[(1, 4), (2, 6)],
    )
    assert [(day.day, *rest) for day, *rest in rows] == [
        (3, 4, 1),
        (3, 6, 0),
        (5, 4, 0),
        (5, 6, 1),
    ]


def test_min_max_scaling_maps_constant_column_to_zero(run):
    rows = run(
        demand.minmax_scaled_demand,
        [make_line_on_day(0), *[make_line_on_day(1)] * 2, *[make_line_on_day(5)] * 5],
    )
    assert [row[1:] for row in rows] == [(0, 0, 0), (0.25, 0, 0.25), (1, 0, 1)]


def test_baseline_forecast_errors_for_six_day_series(run):
    lines = [
        make_line_on_day(2 * day)
        for day, units in enumerate([1, 1, 1, 1, 2, 4])
        for _ in range(units)
    ]
    rows = [
        row[1:]
        for row in run(demand.baseline_forecast_errors, lines)
        if row[0] == "all"
    ]
    assert rows == [
        ("test_mean", 2, 3, 1, 1, 0.375, 0),
        ("train_mean", 2, 1, math.sqrt(5), 2, 0.625, -4),
    ]


def test_elasticity_ignores_fees_refunds_and_zero_prices(run):
    lines = [
        make_invoice_line(quantity=16, price="1"),
        make_invoice_line(quantity=4, price="2"),
        make_invoice_line(quantity=1, price="4"),
    ]
    lines += [
        make_invoice_line(quantity=-9),
        make_invoice_line(price="0"),
        make_invoice_line(code="POST"),
        make_invoice_line(code="B2"),
        make_invoice_line(code="b2", quantity=5),
    ]
    assert run(merchandising.price_elasticity, lines) == [
        ("A1", 3, 3, pytest.approx(-2)),
        ("B2", 2, 1, None),
    ]


def test_cohorts_extend_to_latest_active_month_across_years_and_gaps(run):
    purchase_dates = {
        1: ["2023-12-31", "2024-02-01"],
        2: ["2023-12-01"],
        3: ["2024-01-15"],
        0: ["2024-06-01"],
    }
    lines = [
        make_invoice_line(customer=customer, time=day)
        for customer, days in purchase_dates.items()
        for day in days
    ]
    december = date(2023, 12, 1)
    assert run(
        customers.cohort_retention, [*lines, make_invoice_line(customer=2, quantity=-1)]
    ) == [
        (december, 0, 2, 2, 1, 2),
        (december, 1, 2, 0, 0, 0),
        (december, 2, 2, 1, 0.5, 1),
        (JANUARY, 0, 1, 1, 1, 1),
        (JANUARY, 1, 1, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("other_votes", "is_discount"),
    [
        (["Discount", "Mug"], True),
        (["Discount", "Bowl", "Cup", None], True),
        (["Mug"], True),
        (["Bowl"], False),
        ([None, None], False),
    ],
    ids=["majority", "plurality", "tie won", "tie lost", "outvoted"],
)
def test_discount_code_classification_includes_incomplete_lines(
    run, other_votes, is_discount
):
    lines = [
        make_invoice_line(quantity=3, price="2"),
        make_invoice_line("C2", "D", "Discount", -1, price="2"),
    ]
    lines += [
        make_invoice_line("3", "d", description, None) for description in other_votes
    ]
    refunds_and_discounts = (0.0, 0, -2.0) if is_discount else (-2.0, -1, 0.0)
    expected = (
        NOON.date(),
        2,
        4,
        8.0,
        *refunds_and_discounts,
        0,
        6.0,
        4 if is_discount else 3,
    )
    assert run(demand.daily_demand, lines) == [expected]
