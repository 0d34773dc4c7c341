"""Tests for customer profiles, RFM history and churn prediction."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.made_up import make_invoice_line
from tillwise.operators import churn, cleaning, profile
from tillwise.operators.rfm_history import compute_rfm_by_date
from tillwise.plans import backfill
from tillwise.queries import customers, inputs
from tillwise.queries.customers_sql import CUSTOMER_LINES

WORKED_EXAMPLE = [
    make_invoice_line("1", "X", "Mug", 2, "2010-12-01 10:00", "5", 1),
    make_invoice_line("1", "Y", "Lamp", 1, "2010-12-01 10:00", "20", 1),
    make_invoice_line("2", "X", "Mug", 4, "2010-12-11 09:00", "5", 1),
    make_invoice_line("3", "x", None, 1, "2011-11-01 12:00", "5", 2),
    make_invoice_line("C4", "X", "Mug", -1, "2011-11-04 12:00", "5", 2),
    make_invoice_line("5", "Y", "Lamp", 3, "2011-11-21 10:00", "20", 3),
    make_invoice_line("6", "Y", "Lamp", 2, "2011-12-01 09:00", "20", 1),
    make_invoice_line("7", "X", "damaged", -7, "2011-12-09 08:00", "0", None),
]


def test_profile_matches_hand_computed_values(spark):
    assert collect_sorted_rows(
        profile.build_customer_profile(made_up.lines(spark, WORKED_EXAMPLE))
    ) == [
        (1, 355, 3, 90, 0, 346, 30, 3, 1.33, 3, 22.5),
        (2, 3, 2, 0, 0, 3, 0, 0, 1, 2, 0),
        (3, 9, 1, 60, 0, 9, 60, 3, 1, 1, 60),
    ]


def test_corrected_profile_matches_hand_computed_values(spark):
    same_day_lines = [
        make_invoice_line(invoice, time="2011-11-30 08:00", customer=4)
        for invoice in ("8", "9")
    ]
    assert collect_sorted_rows(
        profile.build_corrected_profile(
            made_up.lines(spark, WORKED_EXAMPLE + same_day_lines)
        )
    ) == [
        (1, 0, 3, 0, 182, 1.5, 45, 0),
        (2, 26, 2, 0, 3, 2, 0, 0.5),
        (3, 9, 1, 1, None, 1, 60, 0),
        (4, 1, 2, 0, 0, 2, 2, 0),
    ]


def test_purchase_intervals_count_whole_days_of_wall_clock_time(spark):
    invoice_times = {
        "b": "2024-03-08 23:00",
        "a": "2024-03-09 01:00",
        "B": "2024-03-09 01:00",
        "c": "2024-03-11 01:00",
    }
    intervals_df = profile.compute_purchase_intervals(
        made_up.lines(
            spark,
            [
                make_invoice_line(invoice, time=time)
                for invoice, time in invoice_times.items()
            ],
        )
    )
    assert collect_sorted_rows(
        intervals_df.select("invoice_seq", "invoice_no", "gap_days")
    ) == [
        (1, "b", None),
        (2, "B", 0),
        (3, "a", 0),
        (4, "c", 2),
    ]


def test_late_arriving_line_reassigns_invoice_only_in_later_snapshots(spark):
    rows = [
        make_invoice_line("1", time="2024-01-01", customer=1),
        make_invoice_line("2", time="2024-01-05", customer=1),
        make_invoice_line("3", time="2024-01-20", customer=1),
        make_invoice_line("3", time="2024-01-02", customer=2, loaded=date(2024, 2, 10)),
    ]
    february = date(2024, 2, 1)
    march = date(2024, 3, 1)
    assert collect_sorted_rows(
        compute_rfm_by_date(made_up.lines(spark, rows), [march, february])
    ) == [
        (february, 1, 15, 3, 3),
        (march, 1, 4, 3, 3),
        (march, 2, 3, 1, 1),
    ]


def test_backfill_overwrites_only_requested_partitions(spark, tmp_path):
    lines_df = made_up.lines(spark, WORKED_EXAMPLE)
    first_date = date(2011, 1, 1)
    second_date = date(2012, 1, 1)
    backfill.backfill_rfm(lines_df, str(tmp_path), [first_date, second_date])
    files_before = sorted(tmp_path.glob(f"exec_date={second_date}/*"))
    backfill.backfill_rfm(
        lines_df.filter("customer_id <> 1"), str(tmp_path), [first_date]
    )
    assert sorted(tmp_path.glob(f"exec_date={second_date}/*")) == files_before
    assert backfill.read_rfm(spark, str(tmp_path), first_date).isEmpty()
    assert_same_rows(
        backfill.read_rfm(spark, str(tmp_path)).drop("exec_date"),
        profile.compute_customer_rfm(lines_df),
    )


@pytest.fixture(scope="module")
def churn_risks(spark, shop):
    return customers.churn_prediction(spark, shop).toArrow()


def test_churn_model_ranks_held_out_churners_above_retained_customers(
    churn_risks, shop
):
    labels_query = f"""
    SELECT customer_id, max(invoice_ts) <= cut_off AS churned
    FROM (SELECT *, max(invoice_ts) OVER () - INTERVAL 90 DAY AS cut_off FROM ({CUSTOMER_LINES}) WHERE quantity > 0)
    GROUP BY customer_id, cut_off HAVING min(invoice_ts) <= cut_off
    """
    assert_same_rows(
        churn_risks.drop_columns("churn_probability"), run_sql(labels_query, shop)
    )
    probabilities, churned = (
        churn_risks[name].to_numpy() for name in ("churn_probability", "churned")
    )
    assert 0 <= probabilities.min() <= probabilities.max() <= 1
    assert (probabilities[churned][:, None] > probabilities[~churned]).mean() >= 0.7


def test_churn_model_has_no_leakage_from_after_cutoff(spark, churn_risks, shop):
    lines_df = inputs.lines(spark, shop)
    latest_ts = cleaning.filter_purchases(lines_df).agg(F.max("invoice_ts")).first()[0]
    holdout_predicate = f"invoice_ts > '{latest_ts - timedelta(days=90)}' AND invoice_ts < '{latest_ts}'"
    predictions_df = churn.predict_churn(
        lines_df.filter(f"NOT ({holdout_predicate})").repartition(3)
    )
    assert_same_rows(
        predictions_df.drop("churned"), churn_risks.drop_columns("churned")
    )
