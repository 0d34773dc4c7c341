"""Tests for product recommendations and price proposals."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests import made_up
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tillwise.operators import pricing, recommendations
from tillwise.queries import inputs, merchandising
from tillwise.queries.customers_sql import CUSTOMER_LINES
from tillwise.queries.merchandising_sql import IS_PRODUCT, PRICE_ELASTICITY
from tillwise.runtime import create_literal_df

PURCHASES_AROUND_CUT_OFF = f"""
SELECT customer_id, list(DISTINCT stock_code) FILTER (is_known) AS owned, list(DISTINCT stock_code) AS ever
FROM (
    SELECT *, invoice_ts <= max(invoice_ts) OVER () - INTERVAL 90 DAY AS is_known
    FROM ({CUSTOMER_LINES}) WHERE quantity > 0 AND {IS_PRODUCT}
) GROUP BY customer_id HAVING bool_or(is_known)
"""


def test_recommendations_are_unseen_ranked_and_competitive_with_best_seller_baseline(
    spark, shop
):
    recs_by_customer = (
        merchandising.product_recommendations(spark, shop)
        .toPandas()
        .sort_values("rank_no")
        .groupby("customer_id")
    )
    histories = run_sql(PURCHASES_AROUND_CUT_OFF, shop).to_pylist()
    buyer_counts = Counter(code for history in histories for code in history["owned"])
    best_sellers = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    best_seller_hits = 0
    assert len(recs_by_customer) == len(histories)
    for history in histories:
        recs, purchased = recs_by_customer.get_group(history["customer_id"]), set(
            history["owned"]
        )
        candidates = [code for code in best_sellers if code not in purchased]
        assert recs.rank_no.tolist() == list(range(1, 11))
        assert len(set(recs.stock_code) & set(candidates)) == 10
        assert recs.equals(
            recs.sort_values(["score", "stock_code"], ascending=[False, True])
        )
        assert recs.bought_later.equals(recs.stock_code.isin(history["ever"]))
        best_seller_hits += len(set(candidates[:10]) & set(history["ever"]))
    assert recs_by_customer.bought_later.sum().sum() >= 0.9 * best_seller_hits


def test_recommendations_rank_similarity_above_popularity_and_exclude_purchased_products(
    spark,
):
    histories = (
        [["tea", "pot"]] * 40 + [["bread"]] * 100 + [["tea"], ["tea", "pot", "bread"]]
    )
    purchases = [
        (customer, code, 1 + (code == "tea"))
        for customer, codes in enumerate(histories)
        for code in codes
    ]
    recs_df = recommendations.recommend(
        create_literal_df(
            spark, purchases, "customer_id bigint, stock_code string, lines bigint"
        )
    )
    assert collect_sorted_rows(recs_df.filter("customer_id >= 140").drop("score")) == [
        (140, 1, "pot"),
        (140, 2, "bread"),
    ]


def test_recommendations_are_independent_of_partitioning(spark, messy_shop):
    lines_df = inputs.lines(spark, messy_shop)
    assert_same_rows(
        *map(
            recommendations.tested_recommendations, [lines_df, lines_df.repartition(5)]
        )
    )


def test_price_proposals_follow_simulated_elasticities(spark):
    rows = []
    for day in range(300):
        time = made_up.NOON + timedelta(days=day)
        price = (8, 12, 10)[day % 3]
        rows += [made_up.make_invoice_line(code="STAPLE", quantity=100, time=time)] * 30
        for code, elasticity in {"LUXURY": -2.4, "NECESSITY": -0.3}.items():
            units = round(100 * (price / 10) ** elasticity)
            rows.append(
                made_up.make_invoice_line(
                    code=code, quantity=units, time=time, price=str(price)
                )
            )
    luxury, necessity, staple = sorted(
        pricing.propose_prices(made_up.lines(spark, rows)).collect()
    )
    assert (luxury.elasticity, necessity.elasticity) == pytest.approx(
        (-2.4, -0.3), abs=0.15
    )
    assert float(luxury.proposed_price) == pytest.approx(
        5 * luxury.elasticity / (1 + luxury.elasticity), abs=0.001
    )
    assert [row.action for row in (luxury, necessity, staple)] == [
        "lower",
        "raise",
        "keep",
    ]
    assert necessity.proposed_price == Decimal("11.5")


@pytest.mark.parametrize("tables", ["shop", "messy_shop"])
def test_every_product_gets_a_bounded_price_change_that_does_not_lower_profit(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    proposals = merchandising.price_optimization(spark, data_dir).toPandas()
    assert sorted(proposals.stock_code) == sorted(
        run_sql(PRICE_ELASTICITY, data_dir)["stock_code"].to_pylist()
    )
    current, proposed = (
        proposals[name].to_numpy(float) for name in ("current_price", "proposed_price")
    )
    assert (np.abs(proposed - current) <= 0.15 * current + 0.001).all()
    assert (proposals.expected_profit_change >= -1e-6).all()


def test_price_and_margin_use_effective_dated_cost(spark):
    rows = []
    for day in range(300):
        time = made_up.NOON + timedelta(days=day)
        price = (8, 12, 10)[day % 3]
        rows += [made_up.make_invoice_line(code="STAPLE", quantity=100, time=time)] * 30
        rows.append(
            made_up.make_invoice_line(
                code="MUG",
                quantity=round(100 * (price / 10) ** -2.4),
                time=time,
                price=str(price),
            )
        )
    cost_history = [
        ("mug", date(2024, 1, 3), 2),
        ("mug", date(2024, 2, 1), 8),
        ("MUG", date(2030, 1, 1), 1),
    ]
    costs = [
        (i, code, day, Decimal(cost))
        for i, (code, day, cost) in enumerate(cost_history)
    ]
    lines_df = made_up.lines(spark, rows)
    costs = made_up.table(spark, "product_costs", costs)

    assert collect_sorted_rows(
        pricing.propose_prices(lines_df, costs=costs).select("stock_code", "action")
    )[0] == ("MUG", "raise")
    margins_df = pricing.compute_product_margins(
        lines_df.filter("invoice_ts < '2024-01-04'"), costs
    )
    assert [row[2:] for row in collect_sorted_rows(margins_df)] == [
        (236, 2148, 780, 650, 650 / 780),
        (6000, 6000, *[None] * 3),
    ]
