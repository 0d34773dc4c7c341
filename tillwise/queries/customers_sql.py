"""DuckDB reference queries for the customer reports."""

from tillwise.operators.profile import FEATURES
from tillwise.queries.loading_sql import IS_COMPLETE
from tillwise.queries.statistics_sql import (
    box_stats_sql,
    correlations_sql,
    divide_half_even_sql,
    mean_half_even_sql,
    unpivot_sql,
)


def unpivot_profile_sql(profile_sql: str) -> str:
    """Build SQL that unpivots a profile to one row per customer and ``feature``."""
    return unpivot_sql(profile_sql, "customer_id", FEATURES)


def _days_between_sql(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) // 86400000000"


def _purchase_gaps_sql(lines_sql: str) -> str:
    return f"""
    SELECT *, (row_number() OVER by_time)::INT AS invoice_seq,
           {_days_between_sql("lag(invoice_ts) OVER by_time", "invoice_ts")} AS gap_days
    FROM (
        SELECT invoice_no, customer_id, invoice_ts FROM ({lines_sql})
        QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY invoice_ts, customer_id) = 1
    )
    WINDOW by_time AS (PARTITION BY customer_id ORDER BY invoice_ts, invoice_no)
    """


def _rfm_sql(lines_sql: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT customer_id, coalesce(gap_days, {_days_between_sql("invoice_ts", "max(invoice_ts) OVER ()")}) AS recency
        FROM ({_purchase_gaps_sql(lines_sql)}) QUALIFY invoice_seq = max(invoice_seq) OVER (PARTITION BY customer_id)
    ) JOIN (
        SELECT customer_id, count(DISTINCT invoice_no) AS frequency, sum(total_spend)::DOUBLE AS monetary
        FROM ({lines_sql}) GROUP BY customer_id
    ) USING (customer_id)
    """


def customer_profile_sql(lines_sql: str, interval_fallback: str = "recency") -> str:
    """Build SQL for the ten profile features from a query returning complete invoice lines of identified customers."""
    return f"""
    WITH bought AS ({lines_sql}), intervals AS (
        SELECT customer_id, {divide_half_even_sql("sum(change)", "count(*)", 2)} AS mean_time_interval
        FROM (
            SELECT customer_id,
                   abs(gap_days - lag(gap_days) OVER (PARTITION BY customer_id ORDER BY invoice_seq)) AS change
            FROM ({_purchase_gaps_sql("FROM bought")})
        ) WHERE change IS NOT NULL GROUP BY customer_id
    ), tickets AS (
        SELECT customer_id, {divide_half_even_sql("sum(spend) * 1000", "count(*) * 1000", 2)} AS mean_ticket_size,
               {divide_half_even_sql("sum(units)", "count(*)", 2)} AS mean_quantity,
               {divide_half_even_sql("sum(codes)", "count(*)", 2)} AS mean_unique_item
        FROM (
            SELECT customer_id, sum(total_spend) AS spend, sum(quantity) AS units, count(DISTINCT stock_code) AS codes
            FROM bought GROUP BY customer_id, invoice_no
        ) GROUP BY customer_id
    ), seasons AS (
        SELECT customer_id, {divide_half_even_sql("sum(invoices)", "count(*)", 2)} AS freq_per_month,
               {mean_half_even_sql("spend * 1000", "lines * 1000", 2)} AS mean_spent_per_month
        FROM (
            SELECT customer_id, count(DISTINCT invoice_no) AS invoices, sum(total_spend) AS spend, count(*) AS lines
            FROM bought GROUP BY customer_id, month(invoice_ts)
        ) GROUP BY customer_id
    )
    SELECT customer_id, recency, frequency, monetary, 0 AS is_first_time_buyer,
           coalesce(mean_time_interval, {interval_fallback}) AS mean_time_interval, mean_ticket_size, mean_quantity,
           mean_unique_item, freq_per_month, mean_spent_per_month
    FROM ({_rfm_sql("FROM bought")})
    JOIN tickets USING (customer_id) JOIN seasons USING (customer_id) LEFT JOIN intervals USING (customer_id)
    """


CUSTOMER_LINES = f"""
SELECT invoice_no, upper(stock_code) AS stock_code, quantity, invoice_ts, customer_id, load_date,
       quantity * unit_price::DECIMAL(28, 3) AS total_spend
FROM invoice_lines WHERE {IS_COMPLETE} AND customer_id <> 0
"""

PURCHASE_GAPS = _purchase_gaps_sql(CUSTOMER_LINES)

CUSTOMER_RFM = _rfm_sql(CUSTOMER_LINES)

CUSTOMER_PROFILE = customer_profile_sql(CUSTOMER_LINES)

CORRECTED_PROFILE = f"""
WITH bought AS ({CUSTOMER_LINES}), totals AS (
    SELECT customer_id, {_days_between_sql("max(invoice_ts)", "max(max(invoice_ts)) OVER ()")} AS days_since_last,
           count(DISTINCT invoice_no) AS frequency,
           count(DISTINCT invoice_no) FILTER (contains(invoice_no, 'C')) AS refunds
    FROM bought GROUP BY customer_id
), months AS (
    SELECT customer_id, avg(invoices) AS freq_per_month, sum(spend)::DOUBLE / count(*) AS spend_per_month
    FROM (
        SELECT customer_id, count(DISTINCT invoice_no) AS invoices, sum(total_spend) AS spend
        FROM bought GROUP BY customer_id, date_trunc('month', invoice_ts)
    ) GROUP BY customer_id
), gaps AS (
    SELECT customer_id, avg(gap_days) AS mean_gap_days FROM ({PURCHASE_GAPS}) GROUP BY customer_id
)
SELECT customer_id, days_since_last, frequency, (frequency = 1)::INT AS is_first_time_buyer, mean_gap_days,
       freq_per_month, spend_per_month, refunds / frequency AS refund_rate
FROM totals JOIN months USING (customer_id) LEFT JOIN gaps USING (customer_id)
"""

RFM_BY_RUN_DATE = f"""
SELECT exec_date, known.*
FROM (SELECT DISTINCT last_day(load_date) + 1 AS exec_date FROM invoice_lines),
     LATERAL ({_rfm_sql(f"{CUSTOMER_LINES} AND load_date < exec_date")}) known
"""

RECENCY_CHURN_BANDS = f"""
WITH known AS (SELECT recency FROM ({CUSTOMER_RFM}) WHERE recency <> 999), cutoffs AS (
    SELECT band, mean + band * deviation AS cutoff
    FROM (VALUES (1), (2), (3)) bands(band), (SELECT avg(recency) AS mean, stddev_samp(recency) AS deviation FROM known)
)
SELECT *, (SELECT count(*) FROM known WHERE recency > cutoff) AS customers_above FROM cutoffs
"""

RECENCY_DENSITY = f"""
WITH customers AS ({CUSTOMER_RFM}), grid AS (
    SELECT point_no::INT AS point_no, ((low - extent / 2) * 999 + point_no * 2 * extent) / 999 AS x, width
    FROM range(1000) points(point_no), (
        SELECT min(recency) AS low, max(recency) - low AS extent, stddev_samp(recency) * pow(count(*), -0.2) AS width
        FROM customers
    ) WHERE extent > 0
), heights AS (
    SELECT point_no, x, avg(exp(-0.5 * pow((x - recency) / width, 2)) / (width * sqrt(2 * pi()))) AS height
    FROM grid, customers GROUP BY ALL
)
SELECT point_no, x, if(height < 1e-12, 0, height) AS density FROM heights
"""

PROFILE_BOX_STATS = box_stats_sql(
    f"SELECT feature AS column_name, value::DECIMAL(30, 3) AS value FROM ({unpivot_profile_sql(CUSTOMER_PROFILE)})"
)

PROFILE_CORRELATIONS = correlations_sql(CUSTOMER_PROFILE, "customer_id", FEATURES)

COHORT_RETENTION = f"""
WITH bought AS (
    SELECT customer_id, date_trunc('month', invoice_ts)::DATE AS month, total_spend,
           min(month) OVER (PARTITION BY customer_id) AS cohort
    FROM ({CUSTOMER_LINES}) WHERE quantity > 0
), active AS (
    SELECT cohort, date_diff('month', cohort, month)::INT AS months_since,
           count(DISTINCT customer_id) AS buyers, sum(total_spend) AS spend
    FROM bought GROUP BY ALL
), grid AS (
    SELECT cohort, unnest(generate_series(0, date_diff('month', cohort, (SELECT max(month) FROM bought))))::INT
           AS months_since, buyers AS customers
    FROM active WHERE active.months_since = 0
)
SELECT grid.*, coalesce(buyers, 0) AS active_customers, active_customers / customers AS retention,
       coalesce(spend, 0)::DOUBLE AS sales
FROM grid LEFT JOIN active USING (cohort, months_since)
"""
