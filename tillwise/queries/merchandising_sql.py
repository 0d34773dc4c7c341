"""DuckDB reference SQL for the market basket and pricing reports."""

from tillwise.queries.loading_sql import COMPLETE_LINES, MODEL_READY_LINES

# Exclude fee stock codes: postage, manual entries, bank charges, discounts, commission, bad debt and samples.
IS_PRODUCT = (
    "stock_code NOT IN ('DOT', 'POST', 'M', 'BANK CHARGES', 'D', 'CRUK', 'B', 'S')"
)


def _frequent_itemsets_sql(baskets_sql: str, min_baskets: int) -> str:
    """Build SQL that mines frequent itemsets per ``segment``, recursively appending items in sorted order."""
    is_frequent = f"count(*) OVER same_set * 100 >= greatest(3 * all_baskets, {100 * min_baskets})"
    return f"""
    WITH RECURSIVE entries AS MATERIALIZED (
        SELECT segment, invoice_no, unnest(items) AS item, count(*) OVER (PARTITION BY segment) AS all_baskets
        FROM ({baskets_sql})
    ), held AS (
        SELECT segment, invoice_no, [item] AS itemsets, all_baskets FROM entries
        WINDOW same_set AS (PARTITION BY segment, item) QUALIFY {is_frequent}
        UNION ALL
        SELECT segment, invoice_no, list_append(itemsets, item), all_baskets
        FROM held JOIN entries USING (segment, invoice_no, all_baskets) WHERE item > itemsets[-1]
        WINDOW same_set AS (PARTITION BY segment, itemsets, item) QUALIFY {is_frequent}
    )
    SELECT segment, itemsets, count(*) AS baskets, all_baskets FROM held GROUP BY ALL
    """


def _association_rules_sql(itemsets_sql: str) -> str:
    return f"""
    WITH found AS MATERIALIZED ({itemsets_sql}), splits AS (
        SELECT whole.*, part.itemsets AS antecedents, part.baskets AS with_antecedents,
               [item FOR item IN whole.itemsets IF NOT list_contains(part.itemsets, item)] AS consequents
        FROM found whole JOIN found part USING (segment) WHERE list_has_all(whole.itemsets, part.itemsets)
    )
    SELECT splits.segment, antecedents, consequents, splits.baskets / splits.all_baskets AS support,
           splits.baskets / with_antecedents AS confidence,
           splits.baskets * splits.all_baskets / (with_antecedents * rest.baskets) AS lift
    FROM splits JOIN found rest ON rest.segment = splits.segment AND rest.itemsets = consequents
    WHERE splits.baskets * splits.all_baskets >= with_antecedents * rest.baskets
    """


INVOICE_BASKETS = f"""
SELECT invoice_no, min(customer_id) AS customer_id, list(description ORDER BY description) FILTER (units >= 1) AS items
FROM (
    SELECT invoice_no, description, sum(quantity) AS units, min(customer_id) AS customer_id
    FROM ({MODEL_READY_LINES}) WHERE customer_id <> 0 AND total_spend >= 0 AND {IS_PRODUCT} GROUP BY ALL
) GROUP BY invoice_no HAVING len(items) >= 2
"""

_OVERALL_FREQUENT_ITEMSETS = _frequent_itemsets_sql(
    f"SELECT 0 AS segment, * FROM ({INVOICE_BASKETS})", 1
)

FREQUENT_ITEMSETS = f"""
SELECT itemsets, len(itemsets)::INT AS nunique_items, baskets, baskets / all_baskets AS support
FROM ({_OVERALL_FREQUENT_ITEMSETS})
"""

ASSOCIATION_RULES = f"SELECT * EXCLUDE (segment) FROM ({_association_rules_sql(_OVERALL_FREQUENT_ITEMSETS)})"

TOP_BASKET_RULES = f"""
SELECT *, (row_number() OVER (ORDER BY lift DESC, confidence DESC, antecedents, consequents))::INT AS rank_no
FROM ({ASSOCIATION_RULES}) QUALIFY rank_no <= 20
"""

SEGMENT_BASKET_RULES = _association_rules_sql(
    _frequent_itemsets_sql(
        f"FROM ({INVOICE_BASKETS}) JOIN segment_labels USING (customer_id)", 10
    )
)

CROSS_SELL_SUGGESTIONS = f"""
SELECT invoice_no, item, count(*) AS rule_count, max(confidence) AS confidence
FROM (
    SELECT invoice_no, items, unnest(consequents) AS item, confidence
    FROM ({INVOICE_BASKETS}) JOIN ({ASSOCIATION_RULES}) ON list_has_all(items, antecedents)
) WHERE NOT list_contains(items, item) GROUP BY ALL
"""

_ITEM_PAIRS = f"""
WITH entries AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets
    FROM (SELECT invoice_no, unnest(items) AS item, count(*) OVER () AS all_baskets FROM ({INVOICE_BASKETS}))
)
SELECT own.item, other.item AS partner, count(*) AS shared_baskets, own.baskets AS item_baskets,
       other.baskets AS partner_baskets, own.all_baskets
FROM entries own JOIN entries other USING (invoice_no)
WHERE own.item <> other.item GROUP BY ALL HAVING count(*) >= 5
"""

PRODUCT_PAIR_AFFINITY = f"""
SELECT item, (row_number() OVER by_lift)::INT AS rank_no, partner, shared_baskets,
       shared_baskets / item_baskets AS confidence,
       shared_baskets * all_baskets / (item_baskets * partner_baskets) AS lift
FROM ({_ITEM_PAIRS})
WINDOW by_lift AS (PARTITION BY item ORDER BY shared_baskets / partner_baskets DESC, shared_baskets DESC, partner)
QUALIFY rank_no <= 5
"""

PRODUCT_BUNDLE_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT item, partner FROM ({_ITEM_PAIRS})
    WHERE shared_baskets * 2000 >= all_baskets AND shared_baskets * all_baskets >= 5 * item_baskets * partner_baskets
), reached AS (
    SELECT item, item AS other FROM links
    UNION
    SELECT reached.item, partner FROM reached JOIN links ON links.item = other
)
SELECT item, min(other) AS group_item, count(*) OVER (PARTITION BY min(other)) AS group_size FROM reached GROUP BY item
"""

PRICE_ELASTICITY = f"""
SELECT stock_code, lines, prices, CASE WHEN prices > 1 THEN if(abs(slope) < 1e-9, 0, slope) END AS elasticity
FROM (
    SELECT stock_code, count(*) AS lines, count(DISTINCT unit_price) AS prices,
           regr_slope(ln(quantity), ln(unit_price)) AS slope
    FROM ({COMPLETE_LINES}) WHERE quantity > 0 AND unit_price > 0 AND {IS_PRODUCT} GROUP BY stock_code
)
"""

PRODUCT_MARGINS = f"""
WITH costs AS (
    SELECT upper(stock_code) AS code, valid_from, max(unit_cost) AS unit_cost
    FROM product_costs WHERE unit_cost > 0 GROUP BY ALL
), sold AS (
    SELECT *, invoice_ts::DATE AS day FROM ({COMPLETE_LINES}) WHERE quantity > 0 AND unit_price > 0 AND {IS_PRODUCT}
)
SELECT stock_code, date_trunc('month', day)::DATE AS month, sum(sold.quantity)::BIGINT AS quantity,
       sum(total_spend)::DOUBLE AS sales, (sum(total_spend) FILTER (unit_cost IS NOT NULL))::DOUBLE AS costed_sales,
       sum(total_spend - sold.quantity * unit_cost)::DOUBLE AS gross_profit, gross_profit / costed_sales AS margin
FROM sold ASOF LEFT JOIN costs ON code = stock_code AND day >= valid_from
GROUP BY stock_code, month
"""
