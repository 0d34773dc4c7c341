"""DuckDB reference queries for the segment reports that require no model fitting."""

from tillwise.operators.profile import FEATURES
from tillwise.queries.customers_sql import (
    CUSTOMER_LINES,
    CUSTOMER_PROFILE,
    CUSTOMER_RFM,
    PURCHASE_GAPS,
    unpivot_profile_sql,
    customer_profile_sql,
)


def _robust_scale_sql(features_table: str) -> str:
    return f"SELECT customer_id, feature, (value - middle) / divisor AS value FROM {features_table} JOIN scale USING (feature)"


def _nearest_segment_sql(scaled_table: str) -> str:
    return f"""
    SELECT customer_id, coalesce(first(segment ORDER BY square, segment), -1) AS segment, sqrt(min(square)) AS distance
    FROM (
        SELECT customer_id, segment, sum(pow(value - centre, 2) ORDER BY feature) AS square
        FROM {scaled_table} LEFT JOIN centres USING (feature) GROUP BY ALL
    ) GROUP BY customer_id
    """


_CURRENT_PROFILE_CTES = f"""
WITH figures AS ({unpivot_profile_sql(CUSTOMER_PROFILE)}), scale AS (
    SELECT feature, median(value) AS middle,
           coalesce(nullif(quantile_cont(value, 0.75) - quantile_cont(value, 0.25), 0), 1) AS divisor
    FROM figures GROUP BY feature
), scaled AS ({_robust_scale_sql("figures")}), centres AS (
    SELECT segment, feature, favg(value) AS centre FROM scaled JOIN segment_labels USING (customer_id) GROUP BY ALL
)
"""

ROBUST_SCALED_PROFILE = f"""{_CURRENT_PROFILE_CTES}
SELECT * FROM scaled PIVOT (first(value) FOR feature IN {FEATURES} GROUP BY customer_id)
"""

NEAREST_SEGMENT_ASSIGNMENT = f"""{_CURRENT_PROFILE_CTES}
SELECT customer_id, segment_labels.segment AS current_segment, placed.segment AS nearest_segment,
       if(distance < 1e-6, 0, distance) AS distance
FROM ({_nearest_segment_sql("scaled")}) placed LEFT JOIN segment_labels USING (customer_id)
"""

_EARLIER_LINES = f"{CUSTOMER_LINES} AND invoice_ts <= (SELECT max(invoice_ts) - INTERVAL 90 DAY FROM ({PURCHASE_GAPS}))"

SEGMENT_MIGRATION = f"""{_CURRENT_PROFILE_CTES}, earlier AS ({_robust_scale_sql(f"({unpivot_profile_sql(customer_profile_sql(_EARLIER_LINES))})")})
SELECT coalesce(origin.segment, -1) AS from_segment, placed.segment AS to_segment, count(*) AS customers
FROM ({_nearest_segment_sql("scaled")}) placed LEFT JOIN ({_nearest_segment_sql("earlier")}) origin USING (customer_id) GROUP BY ALL
"""

SEGMENT_SUMMARY = f"""
SELECT *, CASE WHEN NOT is_set_aside THEN customers / sum(customers) FILTER (NOT is_set_aside) OVER () END AS kept_share
FROM (
    SELECT segment, count(*) AS customers, avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
           sum(monetary::DECIMAL(38, 3))::DOUBLE / count(*) AS mean_monetary, count(*) < 2 AS is_set_aside
    FROM ({CUSTOMER_RFM}) JOIN segment_labels USING (customer_id) GROUP BY segment
)
"""

SEGMENT_LOOKUP = """
SELECT DISTINCT request_id, customer_id, coalesce(segment, -1) AS segment
FROM segment_requests LEFT JOIN segment_labels USING (customer_id)
"""
