"""DuckDB reference SQL for the exploratory and sales reports."""

from tillwise.operators.profile import FEATURES
from tillwise.queries.customers_sql import CUSTOMER_PROFILE, unpivot_profile_sql
from tillwise.queries.loading_sql import (
    CLEAN_TRANSACTIONS,
    COMPLETE_LINES,
    MODEL_READY_LINES,
)
from tillwise.queries.statistics_sql import box_stats_sql


def _null_counts_sql(stage: str, source: str) -> str:
    return f"""
    SELECT '{stage}' AS stage, column_name, lines - non_nulls AS nulls, non_nulls
    FROM (SELECT count(*) AS lines, count(COLUMNS(*)) FROM {source})
    UNPIVOT (non_nulls FOR column_name IN (COLUMNS(* EXCLUDE (lines))))
    """


def _unpivot_amounts_sql(lines_sql: str) -> str:
    return f"""
    SELECT unnest(['quantity', 'unit_price', 'total_spend']) AS column_name,
           unnest([quantity, unit_price, total_spend]) AS value
    FROM ({lines_sql})
    """


COLUMN_NULL_PROFILE = f"""
{_null_counts_sql("raw", "invoice_lines")} UNION ALL {_null_counts_sql("clean", f"({CLEAN_TRANSACTIONS})")}
"""

NUMERIC_SUMMARY = f"""
SELECT column_name, count(value) AS n, favg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value
FROM (SELECT unnest({["quantity", "unit_price", "total_spend", *FEATURES]}) AS column_name)
LEFT JOIN (
    SELECT column_name, value::DOUBLE AS value FROM ({_unpivot_amounts_sql(COMPLETE_LINES)})
    UNION ALL
    SELECT feature, value FROM ({unpivot_profile_sql(CUSTOMER_PROFILE)})
) USING (column_name)
GROUP BY column_name
"""

BOX_PLOT_STATS = f"""
SELECT 'clean' AS stage, * FROM ({box_stats_sql(_unpivot_amounts_sql(COMPLETE_LINES))})
UNION ALL
SELECT 'model_ready', * FROM ({box_stats_sql(_unpivot_amounts_sql(MODEL_READY_LINES))})
"""

SALES_OVER_TIME = f"SELECT invoice_ts, sum(total_spend)::DOUBLE AS total_spend FROM ({COMPLETE_LINES}) GROUP BY ALL"

TOP_PRODUCTS = f"""
SELECT (row_number() OVER (ORDER BY spend DESC, description))::INT AS rank_no, description, spend::DOUBLE AS total_spend
FROM (SELECT description, sum(total_spend) AS spend FROM ({COMPLETE_LINES}) GROUP BY ALL)
QUALIFY rank_no <= 10
"""

TOP_COUNTRIES = f"""
WITH countries AS (
    SELECT country, count(*) AS lines, sum(total_spend) AS spend
    FROM ({COMPLETE_LINES}) WHERE country IS NOT NULL GROUP BY ALL
)
SELECT measure,
       (row_number() OVER (PARTITION BY measure ORDER BY if(measure = 'lines', lines, spend) DESC, country))::INT
           AS rank_no,
       country, lines, spend::DOUBLE AS total_spend
FROM countries, (VALUES ('lines'), ('sales')) measures(measure) QUALIFY rank_no <= 20
"""

HOURLY_TRADE = f"""
SELECT *, (sum(lines) OVER (PARTITION BY hour_of_day))::BIGINT AS all_country_lines
FROM (
    SELECT country, hour(invoice_ts)::INT AS hour_of_day, count(*) AS lines, sum(total_spend)::DOUBLE AS total_spend
    FROM ({COMPLETE_LINES}) GROUP BY ALL
)
"""

RARE_DESCRIPTIONS = """
SELECT (row_number() OVER (ORDER BY lines, description))::INT AS rank_no, description, lines
FROM (SELECT coalesce(description, 'No Description') AS description, count(*) AS lines FROM invoice_lines GROUP BY 1)
QUALIFY rank_no <= 20
"""

SHORT_STOCK_CODES = """
SELECT upper(stock_code) AS stock_code, count(*) AS lines
FROM invoice_lines WHERE length(upper(stock_code)) < 5 GROUP BY 1
"""

MONTHLY_SALES_GROWTH = f"""
WITH monthly AS (
    SELECT scope, member, month, sum(total_spend) AS spend
    FROM (
        SELECT unnest(['all', 'country', 'product']) AS scope, unnest(['all', country, stock_code]) AS member,
               date_trunc('month', invoice_ts)::DATE AS month, total_spend
        FROM ({COMPLETE_LINES})
    ) WHERE member IS NOT NULL GROUP BY ALL
)
SELECT own.scope, own.member, own.month, own.spend::DOUBLE AS sales, previous.spend::DOUBLE AS previous_sales,
       (own.spend - previous.spend)::DOUBLE / nullif(previous.spend, 0)::DOUBLE AS growth
FROM monthly own LEFT JOIN monthly previous
ON previous.scope = own.scope AND previous.member = own.member AND last_day(previous.month) + 1 = own.month
"""

SALES_DASHBOARD_ROLLUP = f"""
SELECT CASE grouping(month, country, stock_code)
           WHEN 7 THEN 'total' WHEN 3 THEN 'month' WHEN 1 THEN 'month_country' WHEN 2 THEN 'month_product'
           ELSE 'month_country_product' END AS grain,
       month, country, stock_code, count(*) AS lines, count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT nullif(customer_id, 0)) AS customers, sum(quantity)::BIGINT AS quantity,
       sum(total_spend)::DOUBLE AS sales
FROM (SELECT *, date_trunc('month', invoice_ts)::DATE AS month FROM ({COMPLETE_LINES}))
GROUP BY GROUPING SETS ((), (month), (month, country), (month, stock_code), (month, country, stock_code))
HAVING count(*) > 0
"""
