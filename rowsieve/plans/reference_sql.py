"""Reference SQL, in DuckDB's dialect, stating what the jobs return.

It is a second, independent statement of the cleaning rules, written with
window functions and plain SQL rather than the Spark operators, and is used by
the tests to check the Spark jobs row for row. The landing tables are expected
as views named ``raw_customers``, ``raw_order_lines`` and ``raw_order_items``,
with the session time zone set to UTC.

Each query is ``CLEANING`` (common table expressions for the scans, typed rows,
tags, clean and quarantine tables) followed by a final ``SELECT``.
"""

from __future__ import annotations

# Unicode white space as an RE2 character class body.
_WS = r"\t\n\x0B\f\r\x{85}\pZ"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


# Numeric text: optional sign, digits with an optional fraction, optional exponent.
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIME = r"([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)"
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(" + _TIME + r"(Z|[+-][0-9]{2}:?[0-9]{2})?)?"
_YMD = r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}" + _TIME + "?"
_MDY = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}" + _TIME + "?"


def _decimal(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{_NUM}') THEN try_cast({s} AS DECIMAL(38,18)) END)"


def _whole(x: str, t: str) -> str:
    d = _decimal(x)
    return f"(CASE WHEN {d} = floor({d}) THEN try_cast({d} AS {t}) END)"


def _time_ok(s: str) -> str:
    tp = f"regexp_extract({s}, '^[0-9/-]+[T ]([0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?)', 1)"
    return f"({tp} = '' OR try_cast({tp} AS TIME) IS NOT NULL)"


def _slash_date(s: str, y: int, m: int, d: int) -> str:
    g = f"regexp_extract({s}, '^([0-9]+)/([0-9]+)/([0-9]+)', ['a', 'b', 'c'])"
    parts = {1: f"{g}.a", 2: f"{g}.b", 3: f"{g}.c"}
    return (
        f"try_cast({parts[y]} || '-' || lpad({parts[m]}, 2, '0') || '-' || lpad({parts[d]}, 2, '0') AS DATE)"
    )


def _date(x: str) -> str:
    s = _strip(x)
    return f"""(CASE
        WHEN regexp_full_match({s}, '{_ISO}') AND {_time_ok(s)} THEN try_cast(substr({s}, 1, 10) AS DATE)
        WHEN regexp_full_match({s}, '{_YMD}') AND {_time_ok(s)} THEN {_slash_date(s, 1, 2, 3)}
        WHEN regexp_full_match({s}, '{_MDY}') AND {_time_ok(s)} THEN {_slash_date(s, 3, 1, 2)}
        WHEN regexp_full_match({s}, '[0-9]{{8}}')
            THEN try_cast(substr({s}, 1, 4) || '-' || substr({s}, 5, 2) || '-' || substr({s}, 7, 2) AS DATE)
    END)"""


def _timestamp(x: str) -> str:
    s = _strip(x)
    tp = f"regexp_extract({s}, '[T ](.*)$', 1)"
    ymd = _slash_date(s, 1, 2, 3)
    mdy = _slash_date(s, 3, 1, 2)
    return f"""(CASE
        WHEN regexp_full_match({s}, '{_ISO}') AND {_time_ok(s)} THEN CAST(try_cast({s} AS TIMESTAMPTZ) AS TIMESTAMP)
        WHEN regexp_full_match({s}, '{_YMD}') AND {_time_ok(s)}
            THEN {ymd} + coalesce(try_cast(nullif({tp}, '') AS TIME), TIME '00:00:00')
        WHEN regexp_full_match({s}, '{_MDY}') AND {_time_ok(s)}
            THEN {mdy} + coalesce(try_cast(nullif({tp}, '') AS TIME), TIME '00:00:00')
    END)"""


def _json_field(k: str) -> str:
    token = f"""regexp_extract(line, '"{k}"\\s*:\\s*(-?[0-9][0-9.eE+\\-]*)', 1)"""
    return f"coalesce(nullif({token}, ''), json_extract_string(line, '$.{k}')) AS {k}"


_SENTINELS = "('nan', 'none', 'nat', '<na>')"
_EMAIL = f"[^@{_WS}]+@[^@{_WS}]+\\.[^@{_WS}]+"

CLEANING = f"""
WITH
c_scan AS (
    SELECT coalesce(customer_id, '') AS customer_id, coalesce(email, '') AS email,
           coalesce(full_name, '') AS full_name, coalesce(signup_date, '') AS signup_date,
           coalesce(country_code, '') AS country_code, coalesce(is_active, '') AS is_active,
           source_file
    FROM raw_customers
),
c_typed AS (
    SELECT *,
        {_whole('customer_id', 'INTEGER')} AS t_customer_id,
        lower({_strip('email')}) AS t_email,
        {_date('signup_date')} AS t_signup_date,
        CASE WHEN upper({_strip('country_code')}) = '' OR lower({_strip('country_code')}) IN {_SENTINELS} THEN NULL
             ELSE upper({_strip('country_code')}) END AS t_country_code,
        NOT coalesce(lower({_strip('is_active')}) IN ('false', '0'), false) AS t_is_active
    FROM c_scan
),
c_pre AS (
    SELECT *,
        CASE WHEN NOT coalesce(regexp_full_match(t_email, '{_EMAIL}'), false) THEN 'invalid_email_format'
             WHEN t_signup_date IS NULL THEN 'invalid_signup_date' END AS pre_reason
    FROM c_typed
),
c_tagged AS (
    SELECT *,
        coalesce(pre_reason, CASE WHEN row_number() OVER (
            PARTITION BY pre_reason IS NULL, t_email
            ORDER BY t_signup_date, t_customer_id NULLS LAST, customer_id, email, full_name, signup_date,
                     country_code, is_active, source_file) > 1 THEN 'duplicate_email' END) AS reason
    FROM c_pre
),
clean_customers AS (
    SELECT t_customer_id AS customer_id, t_email AS email, full_name, t_signup_date AS signup_date,
           t_country_code AS country_code, t_is_active AS is_active
    FROM c_tagged WHERE reason IS NULL
),
quarantine_customers AS (
    SELECT customer_id, email, full_name, signup_date, country_code, is_active,
           reason AS quarantine_reason, source_file
    FROM c_tagged WHERE reason IS NOT NULL
),
o_scan AS (
    SELECT {_json_field('order_id')}, {_json_field('customer_id')}, {_json_field('order_ts')},
           {_json_field('status')}, {_json_field('total_amount')}, {_json_field('currency')}, source_file
    FROM raw_order_lines
),
o_typed AS (
    SELECT *,
        {_whole('order_id', 'BIGINT')} AS t_order_id,
        {_whole('customer_id', 'INTEGER')} AS t_customer_id,
        {_timestamp('order_ts')} AS t_order_ts,
        lower({_strip('status')}) AS t_status,
        {_decimal('total_amount')} AS amount_value,
        try_cast(round({_decimal('total_amount')}, 2) AS DECIMAL(12,2)) AS t_total_amount,
        coalesce(nullif(upper({_strip('currency')}), ''), 'ZAR') AS t_currency
    FROM o_scan
),
o_tagged AS (
    SELECT *,
        CASE WHEN t_order_ts IS NULL THEN 'invalid_order_ts'
             WHEN NOT coalesce(t_status IN ('placed', 'shipped', 'cancelled', 'refunded'), false) THEN 'invalid_status'
             WHEN t_customer_id IS NULL
                  OR t_customer_id NOT IN (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL)
                THEN 'missing_customer_fk'
             WHEN NOT coalesce(amount_value >= 0, false) THEN 'invalid_total_amount' END AS reason
    FROM o_typed
),
clean_orders AS (
    SELECT t_order_id AS order_id, t_customer_id AS customer_id, t_order_ts AS order_ts, t_status AS status,
           t_total_amount AS total_amount, t_currency AS currency
    FROM o_tagged WHERE reason IS NULL
),
quarantine_orders AS (
    SELECT order_id, customer_id, order_ts, status, total_amount, currency,
           reason AS quarantine_reason, source_file
    FROM o_tagged WHERE reason IS NOT NULL
),
i_scan AS (
    SELECT coalesce(order_id, '') AS order_id, coalesce(line_no, '') AS line_no, coalesce(sku, '') AS sku,
           coalesce(quantity, '') AS quantity, coalesce(unit_price, '') AS unit_price,
           coalesce(category, '') AS category, source_file
    FROM raw_order_items
),
i_typed AS (
    SELECT *,
        {_whole('order_id', 'BIGINT')} AS t_order_id,
        {_whole('line_no', 'INTEGER')} AS t_line_no,
        {_decimal('quantity')} AS quantity_value,
        {_decimal('unit_price')} AS price_value,
        try_cast(trunc({_decimal('quantity')}) AS INTEGER) AS t_quantity,
        try_cast(round_even({_decimal('unit_price')}, 2) AS DECIMAL(12,2)) AS t_unit_price,
        CASE WHEN lower(category) IN {_SENTINELS} THEN NULL ELSE category END AS t_category
    FROM i_scan
),
i_tagged AS (
    SELECT *,
        CASE WHEN NOT coalesce(quantity_value > 0, false) THEN 'non_positive_quantity'
             WHEN NOT coalesce(price_value > 0, false) THEN 'non_positive_unit_price'
             WHEN t_order_id IS NULL
                  OR t_order_id NOT IN (SELECT order_id FROM clean_orders WHERE order_id IS NOT NULL)
                THEN 'missing_order_fk' END AS reason
    FROM i_typed
),
clean_order_items AS (
    SELECT t_order_id AS order_id, t_line_no AS line_no, sku, t_quantity AS quantity,
           t_unit_price AS unit_price, t_category AS category
    FROM i_tagged WHERE reason IS NULL
),
quarantine_order_items AS (
    SELECT order_id, line_no, sku, quantity, unit_price, category, reason AS quarantine_reason, source_file
    FROM i_tagged WHERE reason IS NOT NULL
),
daily AS (
    SELECT CAST(order_ts AS DATE) AS order_date, count(*) AS orders_count,
           CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
    FROM clean_orders GROUP BY 1
),
daily_metrics AS (
    SELECT order_date, order_date AS date, orders_count, total_revenue,
           CAST(CAST((2 * CAST(total_revenue * 100 AS HUGEINT) + orders_count) // (2 * orders_count) AS DECIMAL(38,0))
                / 100 AS DECIMAL(22,2)) AS average_order_value
    FROM daily
),
customer_spend AS (
    SELECT c.customer_id, c.full_name, c.email, c.country_code,
           CAST(s.lifetime_spend AS DECIMAL(22,2)) AS lifetime_spend, s.order_count
    FROM clean_customers c
    JOIN (SELECT customer_id, sum(total_amount) AS lifetime_spend, count(*) AS order_count
          FROM clean_orders GROUP BY customer_id) s ON s.customer_id = c.customer_id
),
spend_ranked AS (
    SELECT *, rank() OVER (ORDER BY lifetime_spend DESC NULLS FIRST) AS spend_rank FROM customer_spend
),
sku_stats AS (
    SELECT sku, category, sum(quantity * unit_price) AS revenue, CAST(sum(quantity) AS BIGINT) AS units_sold,
           count(DISTINCT order_id) AS order_count
    FROM clean_order_items GROUP BY sku, category
),
sku_ranks AS (
    SELECT *, rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS revenue_rank,
           rank() OVER (ORDER BY units_sold DESC NULLS FIRST) AS units_rank
    FROM sku_stats
),
typed_orders AS (
    SELECT t_order_id AS order_id, t_customer_id AS customer_id, t_order_ts AS order_ts, t_status AS status,
           t_total_amount AS total_amount, t_currency AS currency
    FROM o_typed
),
typed_items AS (
    SELECT t_order_id AS order_id, t_line_no AS line_no, sku, t_quantity AS quantity, t_unit_price AS unit_price,
           t_category AS category
    FROM i_typed
),
breakdown AS (
    SELECT 'customers' AS entity, quarantine_reason, count(*) AS rejected_rows FROM quarantine_customers GROUP BY 2
    UNION ALL
    SELECT 'orders', quarantine_reason, count(*) FROM quarantine_orders GROUP BY 2
    UNION ALL
    SELECT 'order_items', quarantine_reason, count(*) FROM quarantine_order_items GROUP BY 2
),
not_null_audit AS (
    SELECT 'customers' AS table_name, c AS column_name, n AS null_count FROM (
        SELECT unnest(['customer_id', 'email', 'full_name', 'signup_date', 'is_active']) AS c,
               unnest([count_if(customer_id IS NULL), count_if(email IS NULL), count_if(full_name IS NULL),
                       count_if(signup_date IS NULL), count_if(is_active IS NULL)]) AS n
        FROM clean_customers)
    UNION ALL
    SELECT 'orders', c, n FROM (
        SELECT unnest(['order_id', 'customer_id', 'order_ts', 'status', 'total_amount', 'currency']) AS c,
               unnest([count_if(order_id IS NULL), count_if(customer_id IS NULL), count_if(order_ts IS NULL),
                       count_if(status IS NULL), count_if(total_amount IS NULL), count_if(currency IS NULL)]) AS n
        FROM clean_orders)
    UNION ALL
    SELECT 'order_items', c, n FROM (
        SELECT unnest(['order_id', 'line_no', 'sku', 'quantity', 'unit_price']) AS c,
               unnest([count_if(order_id IS NULL), count_if(line_no IS NULL), count_if(sku IS NULL),
                       count_if(quantity IS NULL), count_if(unit_price IS NULL)]) AS n
        FROM clean_order_items)
),
unique_audit AS (
    SELECT 'customers' AS table_name, 'customer_id' AS key_columns, CAST(customer_id AS VARCHAR) AS key_text,
           count(*) AS row_count
    FROM clean_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
    UNION ALL
    SELECT 'customers', 'email', email, count(*) FROM clean_customers
    WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
    UNION ALL
    SELECT 'orders', 'order_id', CAST(order_id AS VARCHAR), count(*) FROM clean_orders
    WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
    UNION ALL
    SELECT 'order_items', 'order_id,line_no', CAST(order_id AS VARCHAR) || ',' || CAST(line_no AS VARCHAR), count(*)
    FROM clean_order_items WHERE order_id IS NOT NULL AND line_no IS NOT NULL
    GROUP BY order_id, line_no HAVING count(*) > 1
),
foreign_key_audit AS (
    SELECT 'orders' AS table_name, CAST(customer_id AS BIGINT) AS key_value, count(*) AS row_count
    FROM clean_orders WHERE customer_id IS NOT NULL
      AND customer_id NOT IN (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL)
    GROUP BY customer_id
    UNION ALL
    SELECT 'order_items', order_id, count(*) FROM clean_order_items WHERE order_id IS NOT NULL
      AND order_id NOT IN (SELECT order_id FROM clean_orders WHERE order_id IS NOT NULL)
    GROUP BY order_id
),
check_audit AS (
    SELECT 'customers' AS table_name, 'email_lowercase' AS check_name, count_if(email <> lower(email)) AS violations
    FROM clean_customers
    UNION ALL
    SELECT 'orders', 'status_allowed', count_if(status NOT IN ('placed', 'shipped', 'cancelled', 'refunded'))
    FROM clean_orders
    UNION ALL
    SELECT 'order_items', 'quantity_positive', count_if(quantity <= 0) FROM clean_order_items
    UNION ALL
    SELECT 'order_items', 'unit_price_positive', count_if(unit_price <= 0) FROM clean_order_items
),
type_domain_audit AS (
    SELECT 'customers' AS table_name, 'country_code' AS column_name, 2 AS max_length,
           count_if(length(country_code) > 2) AS violations FROM clean_customers
    UNION ALL
    SELECT 'orders', 'currency', 3, count_if(length(currency) > 3) FROM clean_orders
),
audits_pass AS (
    SELECT (SELECT count(*) FROM not_null_audit WHERE null_count > 0) = 0
       AND (SELECT count(*) FROM unique_audit) = 0
       AND (SELECT count(*) FROM foreign_key_audit) = 0
       AND (SELECT count(*) FROM check_audit WHERE violations > 0) = 0
       AND (SELECT count(*) FROM type_domain_audit WHERE violations > 0) = 0 AS ok
),
run_report AS (
    SELECT t.table_name, t.row_count, (SELECT ok FROM audits_pass) AS published FROM (
        SELECT 'customers' AS table_name, (SELECT count(*) FROM clean_customers) AS row_count
        UNION ALL SELECT 'orders', (SELECT count(*) FROM clean_orders)
        UNION ALL SELECT 'order_items', (SELECT count(*) FROM clean_order_items)
        UNION ALL SELECT 'quarantine_customers', (SELECT count(*) FROM quarantine_customers)
        UNION ALL SELECT 'quarantine_orders', (SELECT count(*) FROM quarantine_orders)
        UNION ALL SELECT 'quarantine_order_items', (SELECT count(*) FROM quarantine_order_items)
    ) t
)
"""

SCAN_CUSTOMERS_CSV = CLEANING + "SELECT * FROM c_scan"
SCAN_ORDERS_JSONL = CLEANING + "SELECT * FROM o_scan"
SCAN_ORDER_ITEMS_CSV = CLEANING + "SELECT * FROM i_scan"
CLEAN_CUSTOMERS = CLEANING + "SELECT * FROM clean_customers"
CLEAN_ORDERS = CLEANING + "SELECT * FROM clean_orders"
CLEAN_ORDER_ITEMS = CLEANING + "SELECT * FROM clean_order_items"
DAILY_METRICS = CLEANING + "SELECT * FROM daily_metrics ORDER BY order_date"
RECENT_DAILY_METRICS = CLEANING + "SELECT * FROM daily_metrics ORDER BY order_date DESC LIMIT 7"
CUSTOMER_ORDERS = CLEANING + """
SELECT c.customer_id, c.email, c.full_name, c.country_code, o.order_id, o.order_ts, o.status, o.total_amount, o.currency
FROM clean_customers c JOIN clean_orders o ON o.customer_id = c.customer_id"""
CUSTOMER_SPEND = CLEANING + "SELECT * FROM customer_spend"
TOP_CUSTOMERS = CLEANING + "SELECT * FROM spend_ranked WHERE spend_rank <= 10 ORDER BY spend_rank, customer_id NULLS LAST, email"
TOP5_CUSTOMERS = CLEANING + (
    "SELECT * FROM spend_ranked WHERE spend_rank <= 10 ORDER BY spend_rank, customer_id NULLS LAST, email LIMIT 5"
)
SKU_STATS = CLEANING + "SELECT * FROM sku_stats"
SKU_RANKS = CLEANING + "SELECT * FROM sku_ranks"
TOP_SKUS = CLEANING + "SELECT * FROM sku_ranks ORDER BY revenue_rank, sku NULLS FIRST, category NULLS FIRST LIMIT 10"
TOP5_SKUS = CLEANING + "SELECT * FROM sku_ranks ORDER BY revenue_rank, sku NULLS FIRST, category NULLS FIRST LIMIT 5"
DQ_DUPLICATE_EMAILS = CLEANING + """
SELECT t_email AS email, count(*) AS duplicate_count,
       list(t_customer_id ORDER BY t_signup_date, t_customer_id NULLS LAST) AS customer_ids,
       min(t_signup_date) AS earliest_signup, max(t_signup_date) AS latest_signup
FROM c_tagged WHERE reason IS NULL OR reason = 'duplicate_email'
GROUP BY t_email HAVING count(*) > 1"""
DQ_ORDERS_MISSING_CUSTOMER = CLEANING + """
SELECT order_id, customer_id, order_ts, status, total_amount FROM typed_orders
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL)"""
DQ_INVALID_ORDER_ITEMS = CLEANING + "SELECT * FROM typed_items WHERE quantity <= 0 OR unit_price <= 0"
DQ_INVALID_ORDER_STATUS = CLEANING + """
SELECT * FROM typed_orders
WHERE status IS NOT NULL AND status NOT IN ('placed', 'shipped', 'cancelled', 'refunded')"""
QUARANTINE_BREAKDOWN = CLEANING + "SELECT * FROM breakdown ORDER BY entity, rejected_rows DESC, quarantine_reason"
AUDIT_NOT_NULL = CLEANING + "SELECT * FROM not_null_audit"
AUDIT_UNIQUE_KEY = CLEANING + "SELECT * FROM unique_audit"
AUDIT_FOREIGN_KEY = CLEANING + "SELECT * FROM foreign_key_audit"
AUDIT_CHECK = CLEANING + "SELECT * FROM check_audit"
AUDIT_TYPE_DOMAIN = CLEANING + "SELECT * FROM type_domain_audit"
CLEAN_CUSTOMERS_STRICT_COUNTRY = CLEANING.replace(
    "             WHEN t_signup_date IS NULL THEN 'invalid_signup_date' END AS pre_reason",
    "             WHEN t_signup_date IS NULL THEN 'invalid_signup_date'\n"
    "             WHEN t_country_code IS NULL THEN 'missing_country_code' END AS pre_reason",
) + "SELECT * FROM clean_customers"
ROW_FUNNEL = CLEANING + """
SELECT entity, rows_clean + rows_quarantined AS rows_in, rows_clean, rows_quarantined FROM (
    SELECT 0 AS pos, 'customers' AS entity, (SELECT count(*) FROM clean_customers) AS rows_clean,
           (SELECT count(*) FROM quarantine_customers) AS rows_quarantined
    UNION ALL SELECT 1, 'orders', (SELECT count(*) FROM clean_orders), (SELECT count(*) FROM quarantine_orders)
    UNION ALL SELECT 2, 'order_items', (SELECT count(*) FROM clean_order_items),
                     (SELECT count(*) FROM quarantine_order_items)
) ORDER BY pos"""
REJECTED_VALUES = CLEANING + """
SELECT 'customers' AS entity, quarantine_reason, email AS value, count(*) AS row_count
FROM quarantine_customers WHERE quarantine_reason = 'duplicate_email' GROUP BY quarantine_reason, email
UNION ALL
SELECT 'orders', quarantine_reason, status, count(*) FROM quarantine_orders
WHERE quarantine_reason = 'invalid_status' GROUP BY quarantine_reason, status
UNION ALL
SELECT 'orders', quarantine_reason, customer_id, count(*) FROM quarantine_orders
WHERE quarantine_reason = 'missing_customer_fk' GROUP BY quarantine_reason, customer_id"""
REVENUE_BY_COUNTRY = CLEANING + """
SELECT c.country_code, count(DISTINCT c.email) AS customers, count(*) AS orders_count,
       CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM clean_customers c JOIN clean_orders o ON o.customer_id = c.customer_id
GROUP BY c.country_code"""
CATEGORY_REVENUE = CLEANING + """
SELECT category, sum(quantity * unit_price) AS revenue, CAST(sum(quantity) AS BIGINT) AS units_sold,
       count(DISTINCT order_id) AS order_count, count(DISTINCT sku) AS sku_count
FROM clean_order_items GROUP BY category"""
DAILY_REVENUE_BY_STATUS = CLEANING + """
SELECT CAST(order_ts AS DATE) AS order_date, status, count(*) AS orders_count,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM clean_orders GROUP BY 1, 2"""
DAILY_REVENUE_BY_CURRENCY = CLEANING + """
SELECT CAST(order_ts AS DATE) AS order_date, currency, count(*) AS orders_count,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM clean_orders GROUP BY 1, 2"""
REJECTS_BY_SOURCE_FILE = CLEANING + """
SELECT entity, source_file, rows_read, rows_read - rows_quarantined AS rows_clean, rows_quarantined,
       CAST(rows_quarantined AS DOUBLE) / rows_read AS reject_share
FROM (
    SELECT 'customers' AS entity, source_file, count(*) AS rows_read, count(reason) AS rows_quarantined
    FROM c_tagged GROUP BY source_file
    UNION ALL
    SELECT 'orders', source_file, count(*), count(reason) FROM o_tagged GROUP BY source_file
    UNION ALL
    SELECT 'order_items', source_file, count(*), count(reason) FROM i_tagged GROUP BY source_file
)"""
ORDER_AMOUNT_RECONCILIATION = CLEANING + """
SELECT o.order_id, o.order_total, i.items_revenue, o.order_total - i.items_revenue AS difference
FROM (SELECT order_id, max(total_amount) AS order_total FROM clean_orders
      WHERE order_id IS NOT NULL GROUP BY order_id) o
JOIN (SELECT order_id, sum(quantity * unit_price) AS items_revenue FROM clean_order_items
      WHERE order_id IS NOT NULL GROUP BY order_id) i ON i.order_id = o.order_id
WHERE o.order_total - i.items_revenue <> 0"""
ORDERS_WITHOUT_ITEMS = CLEANING + """
SELECT order_id, count(*) AS order_rows, max(total_amount) AS total_amount, CAST(min(order_ts) AS DATE) AS order_date
FROM clean_orders
WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM clean_order_items WHERE order_id IS NOT NULL)
GROUP BY order_id"""
SKU_CATEGORY_CONFLICTS = CLEANING + """
SELECT sku, count(*) AS category_count, list(category ORDER BY category NULLS FIRST) AS categories,
       CAST(sum(n) AS BIGINT) AS item_rows
FROM (SELECT sku, category, count(*) AS n FROM clean_order_items GROUP BY sku, category)
GROUP BY sku HAVING count(*) >= 2"""
LOAD_TOTALS = CLEANING + """
SELECT (SELECT count(*) FROM clean_customers) AS total_customers, (SELECT count(*) FROM clean_orders) AS total_orders,
       (SELECT count(*) FROM clean_order_items) AS total_items,
       CAST(coalesce((SELECT sum(total_amount) FROM clean_orders), 0) AS DECIMAL(22,2)) AS total_revenue"""
DASHBOARD_TOTALS = CLEANING + """
SELECT (SELECT count(*) FROM clean_customers) AS clean_customers, (SELECT count(*) FROM clean_orders) AS clean_orders,
       (SELECT count(*) FROM clean_order_items) AS clean_items,
       (SELECT count(*) FROM quarantine_customers) AS q_customers,
       (SELECT count(*) FROM quarantine_orders) AS q_orders,
       (SELECT count(*) FROM quarantine_order_items) AS q_items,
       CAST(coalesce((SELECT sum(total_amount) FROM clean_orders), 0) AS DECIMAL(22,2)) AS total_revenue"""
ETL_RUN_REPORT = CLEANING + "SELECT * FROM run_report"
RUN_METRICS = CLEANING + """
SELECT entity, rows_clean + rows_quarantined AS rows_read, rows_clean AS rows_passed, rows_quarantined,
       CASE WHEN (SELECT ok FROM audits_pass) THEN rows_clean ELSE 0 END AS rows_loaded
FROM (
    SELECT 'customers' AS entity, (SELECT count(*) FROM clean_customers) AS rows_clean,
           (SELECT count(*) FROM quarantine_customers) AS rows_quarantined
    UNION ALL SELECT 'orders', (SELECT count(*) FROM clean_orders), (SELECT count(*) FROM quarantine_orders)
    UNION ALL SELECT 'order_items', (SELECT count(*) FROM clean_order_items),
                     (SELECT count(*) FROM quarantine_order_items)
)"""
READ_PUBLISHED_STATE = CLEANING + """
SELECT table_name, CASE WHEN published THEN row_count ELSE 0 END AS row_count FROM run_report"""
TRUNCATE_TABLES = CLEANING + "SELECT table_name, 0::BIGINT AS row_count FROM run_report"
RERUN_APPEND_CONFLICTS = CLEANING + """
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_text, count(*) AS new_rows
FROM clean_customers WHERE customer_id IS NOT NULL GROUP BY customer_id
UNION ALL
SELECT 'orders', CAST(order_id AS VARCHAR), count(*) FROM clean_orders WHERE order_id IS NOT NULL GROUP BY order_id
UNION ALL
SELECT 'order_items', CAST(order_id AS VARCHAR) || ',' || CAST(line_no AS VARCHAR), count(*)
FROM clean_order_items WHERE order_id IS NOT NULL AND line_no IS NOT NULL GROUP BY order_id, line_no"""
LATE_DELIVERIES = CLEANING + """
SELECT order_date, count(*) AS orders_count, count_if(lag_days >= 3) AS late_orders,
       max(CASE WHEN lag_days >= 3 THEN lag_days END) AS max_lag_days,
       CAST(coalesce(sum(CASE WHEN lag_days >= 3 THEN t_total_amount END), 0) AS DECIMAL(22,2)) AS late_revenue,
       CAST(count_if(lag_days >= 3) AS DOUBLE) / count(*) AS late_share
FROM (
    SELECT CAST(t_order_ts AS DATE) AS order_date, t_total_amount,
           date_diff('day', CAST(t_order_ts AS DATE),
                     try_cast(nullif(regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1), '') AS DATE))
               AS lag_days
    FROM o_tagged WHERE reason IS NULL
)
GROUP BY order_date HAVING count_if(lag_days >= 3) > 0"""
RESENT_ORDERS = CLEANING + """
SELECT t_order_id AS order_id, count(*) AS order_rows, min(delivery_date) AS first_delivery,
       max(delivery_date) AS last_delivery, list_sort(list_distinct(list(t_status))) AS statuses,
       count(DISTINCT t_total_amount) > 1 AS amount_changed
FROM (
    SELECT t_order_id, t_status, t_total_amount,
           try_cast(nullif(regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1), '') AS DATE)
               AS delivery_date
    FROM o_tagged WHERE reason IS NULL AND t_order_id IS NOT NULL
)
GROUP BY t_order_id HAVING count(*) > 1"""
CUSTOMER_ID_CONFLICTS = CLEANING + """
SELECT customer_id, count(*) AS row_count, list_sort(list(email)) AS emails,
       min(signup_date) AS earliest_signup, max(signup_date) AS latest_signup
FROM clean_customers WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) > 1"""

SIGNUP_COHORTS = CLEANING + """
, people AS (SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS signup_month FROM clean_customers),
bought AS (
    SELECT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS order_month, total_amount,
           CAST(date_trunc('month', min(order_ts) OVER (PARTITION BY customer_id)) AS DATE) AS first_month
    FROM clean_orders
),
active AS (
    SELECT signup_month, order_month, sum(coalesce(total_amount, 0)) AS revenue
    FROM people JOIN bought USING (customer_id) GROUP BY ALL
),
starts AS (
    SELECT signup_month, first_month AS order_month, count(*) AS n
    FROM people JOIN (SELECT DISTINCT customer_id, first_month FROM bought) USING (customer_id) GROUP BY ALL
),
cohorts AS (SELECT signup_month, count(*) AS cohort_customers FROM people GROUP BY ALL)
SELECT signup_month, a.order_month, cohort_customers, coalesce(n, 0) AS first_time_customers,
       CAST(coalesce(revenue, 0) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(sum(revenue) OVER (PARTITION BY signup_month ORDER BY a.order_month), 0) AS DECIMAL(32,2)) AS cumulative_revenue
FROM cohorts LEFT JOIN active a USING (signup_month)
LEFT JOIN starts s USING (signup_month, order_month)"""

FREQUENT_SKU_PAIRS = CLEANING + f""",
baskets AS (
    SELECT DISTINCT order_id, sku FROM clean_order_items WHERE order_id IS NOT NULL AND {_strip('sku')} <> ''
),
skus AS (SELECT sku, count(*) AS n FROM baskets GROUP BY sku),
total AS (SELECT count(DISTINCT order_id) AS n FROM baskets)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS order_count,
       CAST(count(*) AS DOUBLE) * any_value(total.n) / (CAST(any_value(sa.n) AS DOUBLE) * any_value(sb.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku < b.sku
JOIN skus sa ON sa.sku = a.sku JOIN skus sb ON sb.sku = b.sku CROSS JOIN total
GROUP BY a.sku, b.sku HAVING count(*) * 1000 >= any_value(total.n)"""

RECOVER_DUPLICATE_CUSTOMER_ORDERS = CLEANING + """,
survivors AS (
    SELECT d.t_customer_id AS duplicate_id, min((c.customer_id, c.email)) AS best
    FROM c_tagged d JOIN clean_customers c ON c.email = d.t_email
    WHERE d.reason = 'duplicate_email' AND c.customer_id IS NOT NULL AND d.t_customer_id IS NOT NULL
    GROUP BY 1
)
SELECT t_order_id AS order_id, best[1] AS customer_id, t_order_ts AS order_ts, t_status AS status,
       t_total_amount AS total_amount, t_currency AS currency, t_customer_id AS original_customer_id, best[2] AS email,
       (SELECT count(*) FROM i_tagged i WHERE i.reason = 'missing_order_fk' AND i.t_order_id = o.t_order_id) AS item_rows
FROM o_tagged o JOIN survivors ON duplicate_id = t_customer_id
WHERE reason = 'missing_customer_fk' AND amount_value >= 0"""

_MONTH = "date_trunc('month', try_cast(nullif(regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1), '') AS DATE))"

KEY_BITMAPS = CLEANING + f""",
m_orders AS (SELECT {_MONTH} AS m, t_order_id AS id FROM o_tagged WHERE reason IS NULL AND t_order_id IS NOT NULL),
m_items AS (SELECT {_MONTH} AS m, t_order_id AS id FROM i_tagged WHERE reason IS NULL AND t_order_id IS NOT NULL),
firsts AS (SELECT id, min(m) AS m FROM m_orders WHERE m IS NOT NULL GROUP BY id),
months AS (SELECT m FROM m_orders UNION SELECT m FROM m_items)
SELECT CAST(m AS DATE) AS delivery_month,
       (SELECT count(DISTINCT id) FROM m_orders o WHERE o.m = months.m) AS distinct_orders,
       (SELECT count(DISTINCT o.id) FROM m_orders o JOIN firsts f ON f.id = o.id AND f.m < o.m WHERE o.m = months.m) AS clashing_orders,
       (SELECT count(*) FROM firsts f WHERE f.m <= months.m) AS orders_so_far,
       (SELECT count(*) FROM m_items i LEFT JOIN firsts f ON f.id = i.id AND f.m <= i.m WHERE i.m = months.m AND f.id IS NULL)
           AS waiting_items
FROM months WHERE m IS NOT NULL"""


def _one_row_per_key(cleaning: str, tags: str, constraint: str, key: str, order: str) -> str:
    """``cleaning`` with a clean table that keeps one publishable row for each key."""
    plain = f"FROM {tags} WHERE reason IS NULL\n"
    kept = f"FROM {tags} WHERE reason IS NULL AND {constraint}\n    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1\n"
    return cleaning.replace(plain, kept, 1)


def _greatest(*columns: str) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in columns)


_DAY = "try_cast(nullif(regexp_extract(source_file, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1), '') AS DATE)"
_SETTLED = _one_row_per_key(
    CLEANING, "c_tagged", "t_customer_id IS NOT NULL AND coalesce(length(t_country_code), 0) <= 2", "t_customer_id",
    "t_signup_date, " + _greatest("t_email", "full_name", "t_country_code", "t_is_active"),
)
_SETTLED = _one_row_per_key(
    _SETTLED, "o_tagged", "t_order_id IS NOT NULL AND t_total_amount IS NOT NULL AND length(t_currency) <= 3", "t_order_id",
    _greatest(_DAY, "t_customer_id", "t_order_ts", "t_status", "t_total_amount", "t_currency"),
)
_SETTLED = _one_row_per_key(
    _SETTLED, "i_tagged", "t_order_id IS NOT NULL AND t_line_no IS NOT NULL AND t_quantity > 0 AND t_unit_price > 0",
    "t_order_id, t_line_no", _greatest(_DAY, "sku", "t_quantity", "t_unit_price", "t_category"),
)

# The orders published after all files were loaded, in however many steps.
ETL_INCREMENTAL = _SETTLED + """
SELECT o.*, (SELECT count(*) FROM clean_order_items i WHERE i.order_id = o.order_id) AS item_rows FROM clean_orders o"""

# What taking in all files one by one counts for each of them.
FILES_TAKEN_IN = f"SELECT entity, source_file, rows_read, rows_clean, rows_quarantined FROM ({REJECTS_BY_SOURCE_FILE})"

# Versions of orders by comparing each delivery with the one before it.
ORDER_HISTORY = CLEANING + f""",
deliveries AS (
    SELECT t_order_id AS order_id, {_DAY} AS day,
           (t_customer_id, t_order_ts, t_status, t_total_amount, t_currency) AS version
    FROM o_tagged WHERE reason IS NULL AND t_order_id IS NOT NULL AND {_DAY} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t_order_id, {_DAY}
        ORDER BY {_greatest("t_customer_id", "t_order_ts", "t_status", "t_total_amount", "t_currency")}) = 1
),
starts AS (
    SELECT * FROM deliveries WINDOW w AS (PARTITION BY order_id ORDER BY day)
    QUALIFY row_number() OVER w = 1 OR lag(version) OVER w IS DISTINCT FROM version
),
versions AS (SELECT *, lead(day) OVER (PARTITION BY order_id ORDER BY day) AS until FROM starts)
SELECT order_id, version[1] AS customer_id, version[2] AS order_ts, version[3] AS status, version[4] AS total_amount,
       version[5] AS currency, day AS valid_from, until AS valid_to,
       (SELECT count(*) FROM (SELECT t_order_id, {_DAY} AS item_day FROM i_tagged WHERE reason IS NULL) i
        WHERE i.t_order_id = v.order_id AND item_day >= v.day AND item_day < coalesce(v.until, DATE '9999-12-31')) AS item_rows
FROM versions v"""
