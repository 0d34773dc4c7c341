"""DuckDB reference SQL for the demand reports that require no model fitting."""

from collections.abc import Sequence

from tillwise.operators.demand import SIGNALS
from tillwise.queries.loading_sql import MODEL_READY_LINES, TYPICAL_ADJUSTMENT_LINES
from tillwise.queries.statistics_sql import correlations_sql, unpivot_sql


def _daily_demand_sql(series_expr: str) -> str:
    return f"""
    WITH sold AS (
        SELECT {series_expr} AS series, invoice_ts::DATE AS day, count(DISTINCT stock_code) AS total_unique_item,
               sum(abs(quantity)) AS units, sum(abs(total_spend)) AS spend
        FROM ({MODEL_READY_LINES}) GROUP BY 1, 2
    ), adjusted AS (
        SELECT sold.*, coalesce(sum(total_spend) FILTER (is_refund), 0) AS refunded,
               coalesce(sum(quantity) FILTER (is_refund), 0) AS returned,
               coalesce(sum(total_spend) FILTER (is_discount), 0) AS discounted,
               coalesce(sum(quantity) FILTER (is_free), 0) AS given
        FROM sold LEFT JOIN (SELECT {series_expr} AS series, invoice_ts::DATE AS day, * FROM ({TYPICAL_ADJUSTMENT_LINES}))
        USING (series, day) GROUP BY ALL
    )
    SELECT series, day, total_unique_item, units::BIGINT AS all_qty, spend::DOUBLE AS all_sales,
           refunded::DOUBLE AS refund_sales, returned::BIGINT AS refund_qty, discounted::DOUBLE AS discount_sales,
           given::BIGINT AS free_qty, (spend + refunded + discounted)::DOUBLE AS total_sales,
           (units + returned + given)::BIGINT AS total_qty
    FROM adjusted
    """


def _zero_if_below_sql(expr: str, tolerance: str = "1e-9") -> str:
    return f"if(abs({expr}) < {tolerance}, 0, {expr})"


def _add_time_index_sql(series_sql: str) -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY day) - 1 AS t, count(*) OVER (PARTITION BY series) AS n
    FROM ({series_sql})
    """


def _autocorrelation_sql(indexed_sql: str, measures: Sequence[str]) -> str:
    return f"""
    WITH centred AS MATERIALIZED (
        SELECT series, feature AS measure, t, value - avg(value) OVER whole AS x,
               min(value) OVER whole < max(value) OVER whole AS varies
        FROM ({unpivot_sql(indexed_sql, "series, t", measures)}) WINDOW whole AS (PARTITION BY series, feature)
    ), products AS (
        SELECT series, measure, lag_rows::INT AS lag_rows, sum(own.x * earlier.x) FILTER (own.varies) AS total
        FROM (SELECT *, unnest(range(31)) AS lag_rows FROM centred) own JOIN centred earlier USING (series, measure)
        WHERE earlier.t = own.t - lag_rows GROUP BY ALL
    ), ratios AS (
        SELECT *, total / first(total) OVER (PARTITION BY series, measure ORDER BY lag_rows) AS ratio FROM products
    )
    SELECT series, measure, lag_rows, {_zero_if_below_sql("ratio")} AS autocorrelation FROM ratios
    """


def _spectrum_sql(indexed_sql: str) -> str:
    return f"""
    SELECT series, n, k::INT AS k, {_zero_if_below_sql("size", "1e-6")} AS amplitude
    FROM (
        SELECT series, n, k, sqrt(pow(fsum(total_sales * cos(2 * pi() * (k * t % n) / n)), 2)
                                  + pow(fsum(total_sales * sin(2 * pi() * (k * t % n) / n)), 2)) AS size
        FROM (SELECT series, n, t, total_sales, unnest(range(n // 2 + 1)) AS k FROM ({indexed_sql})) GROUP BY ALL
    )
    """


_OVERALL_DEMAND = _daily_demand_sql("'all'")
_PRODUCT_DEMAND = _daily_demand_sql("stock_code")
_ALL_SERIES = _add_time_index_sql(f"({_OVERALL_DEMAND}) UNION ALL ({_PRODUCT_DEMAND})")

_CALENDAR_COLUMNS = """
(isodow(day) - 1)::INT AS dayofweek, month(day)::INT AS month, year(day)::INT AS year,
dayofmonth(day)::INT AS dayofmonth, (day IN (SELECT holiday_date FROM holidays))::INT AS is_holiday
"""

DAILY_DEMAND = f"SELECT * EXCLUDE (series) FROM ({_OVERALL_DEMAND})"

PRODUCT_DAILY_DEMAND = f"SELECT series AS stock_code, * EXCLUDE (series, total_unique_item) FROM ({_PRODUCT_DEMAND})"

DAILY_SEGMENT_ACTIVITY = f"""
WITH placed AS (
    SELECT invoice_no, invoice_ts::DATE AS day, segment
    FROM ({MODEL_READY_LINES}) JOIN segment_labels USING (customer_id) WHERE customer_id <> 0
    QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY invoice_ts, customer_id) = 1
)
SELECT day, segment, count(invoice_no) AS invoices
FROM (SELECT DISTINCT day FROM placed) CROSS JOIN (SELECT DISTINCT segment FROM placed)
LEFT JOIN placed USING (day, segment) GROUP BY ALL
"""

_ACTIVITY_COLUMNS = ", ".join(
    f"coalesce(max(invoices) FILTER (segment = {i}), 0) AS segment_{i}"
    for i in range(10)
)
_LAGGED_ACTIVITY_COLUMNS = ", ".join(
    f"lag(segment_{i}, {12 if i == 3 else 6}) OVER by_day AS lag_segment_{i}"
    for i in range(1, 10)
)

_DAILY_SIGNALS = f"""
SELECT *, {_CALENDAR_COLUMNS}
FROM (SELECT days.*, {_ACTIVITY_COLUMNS} FROM ({_OVERALL_DEMAND}) days LEFT JOIN ({DAILY_SEGMENT_ACTIVITY}) USING (day) GROUP BY ALL)
"""

DEMAND_FEATURES = f"""
SELECT day, total_qty, refund_qty, discount_sales, dayofweek, month, year, dayofmonth, is_holiday,
       lag(total_sales, 6) OVER by_day AS lag_total_sales,
       lag(total_unique_item, 6) OVER by_day AS lag_total_unique_item,
       lag(refund_sales, 12) OVER by_day AS lag_refund_sales, lag(free_qty, 16) OVER by_day AS lag_free_qty,
       avg(total_sales) OVER (by_day ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING) AS lag_sma_sales,
       segment_0, {_LAGGED_ACTIVITY_COLUMNS}
FROM ({_DAILY_SIGNALS}) WINDOW by_day AS (ORDER BY day)
"""

PRODUCT_DEMAND_FEATURES = f"""
SELECT stock_code, day, total_qty, dayname(day) AS day_name, {_CALENDAR_COLUMNS},
       lag(refund_qty, 5) OVER by_day AS lag_refund_qty, lag(total_qty, 6) OVER by_day AS lag_total_qty,
       lag(total_sales, 6) OVER by_day AS lag_total_sales, lag(refund_sales, 12) OVER by_day AS lag_refund_sales,
       lag(free_qty, 16) OVER by_day AS lag_free_qty,
       avg(total_sales) OVER (by_day ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING) AS lag_sma_sales
FROM ({PRODUCT_DAILY_DEMAND}) WINDOW by_day AS (PARTITION BY stock_code ORDER BY day)
"""

MINMAX_SCALED_DEMAND = f"""
SELECT day, coalesce(
    (COLUMNS('_') - min(COLUMNS('_')) OVER ()) / nullif(max(COLUMNS('_')) OVER () - min(COLUMNS('_')) OVER (), 0), 0
)
FROM (SELECT day, all_qty, total_unique_item, all_sales FROM ({DAILY_DEMAND}))
"""

DEMAND_AUTOCORRELATION = _autocorrelation_sql(_ALL_SERIES, ["all_sales", "total_qty"])

DAILY_SIGNAL_AUTOCORRELATION = f"SELECT * EXCLUDE (series) FROM ({_autocorrelation_sql(_add_time_index_sql(_DAILY_SIGNALS), SIGNALS)})"

DAILY_SIGNAL_CORRELATIONS = correlations_sql(_DAILY_SIGNALS, "day", SIGNALS)

SALES_SPECTRUM = f"SELECT k, k / n AS frequency, amplitude FROM ({_spectrum_sql(_add_time_index_sql(_OVERALL_DEMAND))})"

DOMINANT_CYCLES = f"""
SELECT series, (row_number() OVER (PARTITION BY series ORDER BY round(amplitude, 6) DESC, k))::INT AS rank_no, k,
       n / nullif(k, 0) AS period_rows, amplitude
FROM ({_spectrum_sql(_ALL_SERIES)}) QUALIFY rank_no <= 10
"""

WEIGHTED_MOVING_AVERAGES = f"""
WITH days AS MATERIALIZED ({_ALL_SERIES}), history AS (
    SELECT series, own.day, own.all_sales, earlier.all_sales AS x, own.t - earlier.t AS back
    FROM days own JOIN days earlier USING (series) WHERE earlier.t <= own.t
)
SELECT series, day, all_sales, avg(x) FILTER (back < 7) AS sma,
       sum(x * greatest(7 - back, 0)) / sum(greatest(7 - back, 0)) AS lwma,
       sum(x * pow(0.7, back)) / sum(pow(0.7, back)) AS ema
FROM history GROUP BY ALL
"""

DEMAND_DECOMPOSITION = f"""
WITH smoothed AS (
    SELECT series, day, total_qty, t % 6 AS phase,
           (lag(total_qty, 3) OVER by_day + 2 * sum(total_qty) OVER (by_day ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
            + lead(total_qty, 3) OVER by_day) / 12 AS trend
    FROM ({_ALL_SERIES}) WHERE n >= 12 WINDOW by_day AS (PARTITION BY series ORDER BY day)
), phases AS (
    SELECT series, phase, avg(total_qty - trend) - avg(avg(total_qty - trend)) OVER (PARTITION BY series) AS swing
    FROM smoothed GROUP BY series, phase
)
SELECT series, day, total_qty, trend, {_zero_if_below_sql("swing")} AS seasonal,
       {_zero_if_below_sql("total_qty - trend - swing")} AS residual
FROM smoothed JOIN phases USING (series, phase)
"""

EXPANDING_FOLDS = f"""
WITH laid_out AS (
    SELECT series, list(day ORDER BY day) AS days, n, n * 4 // 5 AS m, m // 11 AS part, unnest(range(11)) AS fold
    FROM ({_ALL_SERIES}) GROUP BY series, n
)
SELECT series, fold::INT AS fold, m - (10 - fold) * part AS train_rows, if(fold = 10, n - m, part) AS test_rows,
       days[train_rows] AS train_end, days[train_rows + 1] AS test_start, days[train_rows + test_rows] AS test_end
FROM laid_out WHERE if(fold = 10, m, part) >= 1
"""

BASELINE_FORECAST_ERRORS = f"""
WITH days AS MATERIALIZED (
    SELECT series, total_qty, t >= n * 4 // 5 AS is_test FROM ({_ALL_SERIES}) WHERE n > 1
), forecasts AS (
    SELECT series, if(is_test, 'test_mean', 'train_mean') AS baseline, avg(total_qty) AS forecast FROM days GROUP BY ALL
), errors AS (
    SELECT series, baseline, count(*) AS test_rows, forecast, avg(pow(total_qty - forecast, 2)) AS mse,
           avg(abs(total_qty - forecast)) AS mae, var_pop(total_qty) AS spread,
           avg(abs(total_qty - forecast) / greatest(abs(total_qty), pow(2, -52))) AS mape
    FROM days JOIN forecasts USING (series) WHERE is_test GROUP BY ALL
)
SELECT series, baseline, test_rows, forecast, sqrt(mse) AS rmse, mae, mape,
       CASE WHEN test_rows = 1 THEN NULL WHEN spread = 0 THEN (mse = 0)::INT
            ELSE {_zero_if_below_sql("1 - mse / spread")} END AS r2
FROM errors
"""
