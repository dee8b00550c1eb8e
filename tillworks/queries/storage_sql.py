"""Reference SQL for the expected output of the loads, exports and incremental updates."""

from tillworks.queries.shop_sql import ARCHIVED_SALES_LINES, LIVE_SALES_LINES

_CSV_ROW_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 5)

ORDER_CSV_INGEST = f"""
WITH split AS (
    SELECT file_name, raw_line, regexp_full_match(raw_line, '{_CSV_ROW_PATTERN}') AS has_five,
           [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN [raw.a, raw.b, raw.c, raw.d, raw.e]] AS texts
    FROM (SELECT *, regexp_extract(raw_line, '^{_CSV_ROW_PATTERN}$', ['a', 'b', 'c', 'd', 'e']) AS raw FROM order_csv_lines)
    WHERE raw_line NOT IN ('', 'order_id,customer_id,order_date,status,total_amount')
), typed AS (
    SELECT *, try_cast(regexp_extract(texts[1], '^-?[0-9]+$') AS BIGINT) AS id,
           try_cast(regexp_extract(texts[2], '^-?[0-9]+$') AS BIGINT) AS buyer,
           if(try_cast(texts[3] AS TIMESTAMP_S)::VARCHAR = texts[3], try_cast(texts[3] AS TIMESTAMP), NULL) AS placed,
           try_cast(regexp_extract(texts[5], '^-?[0-9]+([.][0-9]+)?$') AS DECIMAL(14,4)) AS amount,
           has_five AND (texts[1] IS NULL OR id IS NOT NULL) AND (texts[2] IS NULL OR buyer IS NOT NULL)
               AND (texts[3] IS NULL OR placed IS NOT NULL) AND (texts[5] IS NULL OR amount IS NOT NULL) AS good
    FROM split
)
SELECT file_name, id AS order_id, buyer AS customer_id, placed AS order_date, texts[4] AS status, amount AS total_amount
FROM typed WHERE good
UNION ALL BY NAME
SELECT file_name, raw_line AS bad_line FROM typed WHERE NOT good
"""

TICKET_EXPORT = "SELECT ticket_id, customer_id, opened_at, resolved_at, issue.* FROM support_tickets"

LOGINS_PER_DAY = """
SELECT login_date::DATE AS login_day, count(*) AS row_count, count(DISTINCT login_id) AS login_count,
       count(DISTINCT customer_id) AS customer_count
FROM login_history GROUP BY login_day
"""

ORDERS_AFTER_CHANGES = """
SELECT * FROM shop_orders ANTI JOIN order_changes USING (order_id)
UNION ALL
SELECT order_id, customer_id, order_date, status, total_amount
FROM (SELECT DISTINCT ON (order_id) * FROM order_changes ORDER BY order_id, changed_at DESC, change_id DESC)
WHERE change_type <> 'D'
"""

MONTHLY_SPEND = f"""
SELECT customer_id, strftime(order_date, '%Y-%m') AS year_month, count(order_id) AS order_count,
       coalesce(sum(total_amount), 0) AS total_spent
FROM ({ORDERS_AFTER_CHANGES}) WHERE order_date IS NOT NULL GROUP BY customer_id, year_month
"""

ARCHIVE_AFTER_ROLLOVER = f"""
WITH closed AS (FROM ({LIVE_SALES_LINES}) WHERE order_date < TIMESTAMP '2024-01-01')
SELECT order_year, order_month, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(sales_amount) AS total_sales
FROM (FROM closed UNION ALL FROM ({ARCHIVED_SALES_LINES}) ANTI JOIN closed USING (order_id))
GROUP BY order_year, order_month
"""

ORDER_STATUS_HISTORY = """
WITH states AS (
    SELECT DISTINCT order_id, changed_at, change_id, change_type = 'D' AS is_deleted,
           CASE WHEN change_type <> 'D' THEN status END AS state
    FROM order_changes
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS place,
           place - row_number() OVER (PARTITION BY order_id, is_deleted, state ORDER BY changed_at, change_id) AS run
    FROM states
)
SELECT order_id, row_number() OVER in_order AS version_no, state AS status, is_deleted, min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER in_order AS valid_to, count(*) AS change_count
FROM numbered GROUP BY order_id, is_deleted, state, run
WINDOW in_order AS (PARTITION BY order_id ORDER BY min(place))
"""
