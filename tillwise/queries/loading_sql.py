"""DuckDB reference SQL for the cleaning and loading reports."""


def _clean_transactions_sql(source: str) -> str:
    return f"""
    WITH filled AS (
        SELECT invoice_no, upper(stock_code) AS stock_code, coalesce(description, 'No Description') AS description,
               quantity::BIGINT AS quantity, invoice_ts, unit_price, coalesce(customer_id, 0) AS customer_id, country,
               (quantity::DECIMAL(10, 0) * unit_price::DECIMAL(28, 3))::DECIMAL(28, 3) AS total_spend
        FROM {source}
    ), votes AS (
        SELECT stock_code, description, count(*) AS lines FROM filled GROUP BY ALL
    ), kept AS (
        SELECT stock_code, first(description ORDER BY lines DESC, description) AS description FROM votes GROUP BY ALL
    )
    SELECT filled.* REPLACE (kept.description AS description)
    FROM filled JOIN kept ON filled.stock_code IS NOT DISTINCT FROM kept.stock_code
    """


def _remove_outliers_sql(lines_sql: str) -> str:
    """Build SQL that removes quantity outliers by IQR, then price outliers by z-score.

    Prices are compared as squared deviations in integer thousandths, so the check is exact at the threshold.
    """
    return f"""
    WITH measured AS ({lines_sql}), quartiles AS (
        SELECT quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3 FROM measured
    ), usual AS (
        SELECT measured.*, (unit_price::DECIMAL(28, 3) * 1000)::HUGEINT AS price FROM measured, quartiles
        WHERE q1 = q3 OR (quantity > q1 - 1.5 * (q3 - q1) AND quantity < q3 + 1.5 * (q3 - q1))
    ), prices AS (
        SELECT count(*) AS n, sum(price) AS total, n * sum(price * price) - total * total AS spread FROM usual
    )
    SELECT usual.* EXCLUDE (price) FROM usual, prices
    WHERE spread = 0 OR (n * price - total) * (n * price - total) < 9 * spread
    """


def _adjustments_sql(lines_sql: str) -> str:
    return f"""
    SELECT *, unit_price > 0 AND description <> 'Discount' AS is_refund, description = 'Discount' AS is_discount,
           unit_price = 0 AS is_free
    FROM ({lines_sql}) WHERE quantity < 0
    """


SOURCE_LINES = "SELECT * EXCLUDE (load_date) FROM invoice_lines"

CLEAN_TRANSACTIONS = _clean_transactions_sql("invoice_lines")

IS_COMPLETE = """(
    invoice_no IS NOT NULL AND stock_code IS NOT NULL AND quantity IS NOT NULL
    AND invoice_ts IS NOT NULL AND unit_price IS NOT NULL
)"""

COMPLETE_LINES = f"SELECT * FROM ({CLEAN_TRANSACTIONS}) WHERE {IS_COMPLETE}"

MODEL_READY_LINES = _remove_outliers_sql(
    f"{COMPLETE_LINES} AND NOT (quantity < 0 AND unit_price = 0)"
)

ADJUSTMENT_LINES = _adjustments_sql(COMPLETE_LINES)

TYPICAL_ADJUSTMENT_LINES = _adjustments_sql(_remove_outliers_sql(COMPLETE_LINES))

AUDIT_LINES = f"""
SELECT * FROM (
    SELECT unnest([
        CASE WHEN description IS NULL THEN 'no_description' END,
        CASE WHEN customer_id IS NULL THEN 'no_customer' END,
        CASE WHEN NOT {IS_COMPLETE} THEN 'incomplete' END,
        CASE WHEN unit_price < 0 THEN 'negative_price' END,
        CASE WHEN quantity < 0 THEN 'negative_quantity' END,
        CASE WHEN quantity >= 60000 THEN 'huge_quantity' END,
        CASE WHEN unit_price >= 30000 THEN 'huge_price' END,
        CASE WHEN stock_code = 'm' THEN 'lower_case_manual' END,
        CASE WHEN contains(invoice_no, 'C') THEN 'refund_invoice' END
    ]) AS finding, * FROM ({SOURCE_LINES})
) WHERE finding IS NOT NULL
"""

DESCRIPTION_VARIANTS = """
SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY lines DESC, description) = 1 AS is_modal
FROM (
    SELECT upper(stock_code) AS stock_code, coalesce(description, 'No Description') AS description, count(*) AS lines
    FROM invoice_lines WHERE stock_code IS NOT NULL GROUP BY 1, 2
)
"""

PRODUCT_DESCRIPTION_HISTORY = """
WITH loaded AS (
    SELECT upper(stock_code) AS stock_code, coalesce(description, 'No Description') AS description, load_date,
           count(*) AS lines
    FROM invoice_lines WHERE stock_code IS NOT NULL GROUP BY 1, 2, 3
), votes AS (
    SELECT loads.stock_code, loads.load_date, description, sum(lines) AS lines
    FROM (SELECT DISTINCT stock_code, load_date FROM loaded) loads
    JOIN loaded ON loaded.stock_code = loads.stock_code AND loaded.load_date <= loads.load_date
    GROUP BY ALL
), standing AS (
    SELECT stock_code, load_date, first(description ORDER BY lines DESC, description) AS description
    FROM votes GROUP BY ALL
), changes AS (
    SELECT * FROM standing
    QUALIFY description IS DISTINCT FROM lag(description) OVER (PARTITION BY stock_code ORDER BY load_date)
)
SELECT stock_code, (row_number() OVER by_load)::INT AS version, description, load_date AS valid_from,
       lead(load_date) OVER by_load AS valid_to
FROM changes WINDOW by_load AS (PARTITION BY stock_code ORDER BY load_date)
"""

# The lookup string holds the 32 Windows-1252 characters for bytes 0x80 to 0x9F; a dot marks an unassigned byte.
PARSED_LANDED_INVOICES = r"""
WITH decoded AS (
    SELECT file_name, line_no, array_to_string([
        CASE WHEN byte BETWEEN 128 AND 159
             THEN coalesce(nullif('€.‚ƒ„…†‡ˆ‰Š‹Œ.Ž..‘’“”•–—˜™š›œ.žŸ'[byte - 127], '.'), chr(byte))
             ELSE chr(byte) END
        FOR byte IN [('0x' || digits)::INT FOR digits IN regexp_extract_all(hex(raw_line), '..')]
    ], '') AS line
    FROM landed_csv WHERE octet_length(raw_line) > 0
), split AS (
    SELECT file_name, line_no, line, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS parts
    FROM decoded WHERE line <> 'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country'
), unquoted AS (
    SELECT *, [nullif(if(part[1] = '"', replace(part[2:-2], '""', '"'), part), '') FOR part IN parts] AS field
    FROM split
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(field[4], '[+-]?\d+') THEN try_cast(field[4] AS INT) END AS quantity,
        CASE WHEN regexp_full_match(field[5], '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
             THEN try_strptime(field[5], '%m/%d/%Y %H:%M')
             WHEN regexp_full_match(field[5], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
             THEN try_strptime(field[5], '%Y-%m-%d %H:%M:%S') END AS invoice_ts,
        CASE WHEN regexp_full_match(field[6], '[+-]?\d{1,15}(\.\d{1,3})?')
             THEN try_cast(field[6] AS DECIMAL(18, 3)) END AS unit_price,
        CASE WHEN regexp_full_match(field[7], '\d{1,18}(\.0)?')
             THEN try_cast(split_part(field[7], '.', 1) AS BIGINT) END AS customer_id
    FROM unquoted
), judged AS (
    SELECT *, CASE WHEN len(parts) <> 8 OR array_to_string(parts, ',') <> line THEN 'field_count'
                   WHEN field[4] IS NOT NULL AND quantity IS NULL THEN 'quantity'
                   WHEN field[5] IS NOT NULL AND invoice_ts IS NULL THEN 'invoice_ts'
                   WHEN field[6] IS NOT NULL AND unit_price IS NULL THEN 'unit_price'
                   WHEN field[7] IS NOT NULL AND customer_id IS NULL THEN 'customer_id' END AS reject_reason
    FROM typed
)
SELECT file_name, line_no, field[1] AS invoice_no, field[2] AS stock_code, field[3] AS description, quantity,
       invoice_ts, unit_price, customer_id, field[8] AS country, reject_reason
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT file_name, line_no, reject_reason FROM judged WHERE reject_reason IS NOT NULL
"""

CLEAN_LANDED_TRANSACTIONS = _clean_transactions_sql(
    f"({PARSED_LANDED_INVOICES}) WHERE reject_reason IS NULL"
)

HISTORY_AND_LANDED_BATCHES = f"""
SELECT 'history' AS batch, * FROM ({CLEAN_TRANSACTIONS})
UNION ALL
SELECT 'landed', * FROM ({CLEAN_LANDED_TRANSACTIONS})
"""

MATCHED_REFUNDS = f"""
WITH refunds AS (
    SELECT invoice_no, stock_code, customer_id, invoice_ts, quantity, total_spend, row_number() OVER () AS refund_no
    FROM ({ADJUSTMENT_LINES}) WHERE is_refund
), purchases AS (
    SELECT stock_code, customer_id, invoice_no AS purchase_no, min(invoice_ts) AS purchase_ts,
           sum(quantity)::BIGINT AS purchased_qty
    FROM ({COMPLETE_LINES}) WHERE quantity > 0 AND customer_id <> 0 GROUP BY ALL
), matched AS (
    SELECT r.*, purchase_no, purchase_ts, purchased_qty
    FROM refunds r LEFT JOIN purchases p
      ON p.stock_code = r.stock_code AND p.customer_id = r.customer_id AND purchase_ts <= invoice_ts
    QUALIFY row_number() OVER (PARTITION BY refund_no ORDER BY purchase_ts DESC, purchase_no DESC) = 1
)
SELECT * EXCLUDE (refund_no), (epoch_us(invoice_ts) - epoch_us(purchase_ts)) // 86400000000 AS days_to_refund,
       -sum(quantity) OVER (PARTITION BY stock_code, customer_id, purchase_no) > purchased_qty AS is_excess
FROM matched
"""

SALES_WITH_DIMENSIONS = f"""
SELECT invoice_no, invoice_ts, quantity::BIGINT AS quantity, unit_price,
       (quantity::DECIMAL(10, 0) * unit_price::DECIMAL(28, 3))::DECIMAL(28, 3) AS total_spend,
       upper(line.stock_code) AS stock_code, version AS product_version, history.description,
       coalesce(line.customer_id, 0) AS customer_id, coalesce(segment, -1) AS segment, country, invoice_ts::DATE AS day,
       CASE WHEN day IS NOT NULL THEN (day IN (SELECT holiday_date FROM holidays))::INT END AS is_holiday
FROM invoice_lines line
LEFT JOIN ({PRODUCT_DESCRIPTION_HISTORY}) history ON history.stock_code = upper(line.stock_code)
     AND load_date >= valid_from AND load_date < coalesce(valid_to, 'infinity')
LEFT JOIN segment_labels label ON label.customer_id = nullif(line.customer_id, 0)
"""
