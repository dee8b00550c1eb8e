"""SQL definitions of the cleaning and data quality results."""

from tillworks.operators.quality import SHOP_FOREIGN_KEYS
from tillworks.queries.shop_sql import PLAUSIBLE_EMAIL
from tillworks.sources.schemas import INPUT_KEYS

_LENIENT_EMAIL = "regexp_full_match(email, '[^@]+@[^@]+.[^@]+')"

_NORMALIZED_CUSTOMERS = """
SELECT DISTINCT * REPLACE (
    trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, trim(address, ' ') AS address,
    lower(trim(email, ' ')) AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone, zip_code::VARCHAR AS zip_code
)
FROM shop_customers WHERE customer_id IS NOT NULL
"""

CLEAN_CUSTOMERS = f"{_NORMALIZED_CUSTOMERS} AND {PLAUSIBLE_EMAIL}"

CLEAN_CUSTOMERS_LENIENT = f"{_NORMALIZED_CUSTOMERS} AND {_LENIENT_EMAIL}"

CLEAN_ORDERS = f"""
SELECT DISTINCT o.* REPLACE (try_cast(round(total_amount, 2) AS DECIMAL(10,2)) AS total_amount)
FROM shop_orders o SEMI JOIN ({CLEAN_CUSTOMERS}) USING (customer_id)
WHERE order_id IS NOT NULL AND total_amount > 0 AND order_date <= TIMESTAMP '2025-06-30'
"""

CUSTOMER_QUARANTINE = f"""
SELECT customer_id, email,
       CASE WHEN customer_id IS NULL THEN 'missing_id'
            WHEN email IS NULL THEN 'missing_email'
            WHEN NOT {PLAUSIBLE_EMAIL} THEN 'bad_email' END AS reason,
       coalesce(customer_id IS NOT NULL AND {_LENIENT_EMAIL}, false) AS lenient_accepts
FROM shop_customers WHERE reason IS NOT NULL
"""

ORDER_QUARANTINE = f"""
SELECT * FROM (
    SELECT *,
           CASE WHEN order_id IS NULL THEN 'missing_order_id'
                WHEN customer_id IS NULL THEN 'missing_customer_id'
                WHEN total_amount IS NULL OR total_amount <= 0 THEN 'bad_amount'
                WHEN order_date IS NULL OR order_date > TIMESTAMP '2025-06-30' THEN 'bad_date'
                WHEN NOT EXISTS (FROM shop_customers c WHERE c.customer_id = o.customer_id) THEN 'unknown_customer'
                WHEN NOT EXISTS (FROM shop_customers c WHERE c.customer_id = o.customer_id AND {PLAUSIBLE_EMAIL})
                    THEN 'rejected_customer' END AS reason
    FROM shop_orders o
) WHERE reason IS NOT NULL
"""

QUALITY_GATE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {repr(key) if key else "NULL"} AS key_column, count(*) AS record_count,
           count(*) - count({key or "*"}) AS null_keys,
           CASE WHEN record_count = 0 THEN 'empty' WHEN null_keys > 0 THEN 'null_keys' ELSE 'ok' END AS verdict
    FROM {table}
    """ for table, key in INPUT_KEYS.items())

KEY_INTEGRITY_REPORT = " UNION ALL ".join(f"""
    SELECT '{child}' AS child_table, '{key}' AS key_column, count(*) AS child_rows, count(*) - count(id) AS null_rows,
           count(id) FILTER (matches = 0) AS orphan_rows, count(DISTINCT id) FILTER (matches = 0) AS orphan_keys,
           count(*) FILTER (matches > 1) AS multiplied_rows, coalesce(sum(matches), 0)::BIGINT AS joined_rows
    FROM (SELECT c.{key} AS id, (SELECT count(*) FROM {parent} p WHERE p.{key} = c.{key}) AS matches FROM {child} c)
    """ for child, key, parent in SHOP_FOREIGN_KEYS)

ORDER_TOTAL_RECONCILIATION = """
WITH headers AS (
    SELECT order_id, max(total_amount) AS header_total, count(DISTINCT total_amount) AS amounts
    FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id
), lines AS (
    SELECT order_id, count(*) AS n, sum(quantity::DECIMAL(19,0) * unit_price)::DECIMAL(31,2) AS line_total
    FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id, header_total, coalesce(n, 0) AS line_count, line_total, header_total - line_total AS difference,
       CASE WHEN amounts IS NULL THEN 'no_header'
            WHEN line_count = 0 THEN 'no_lines'
            WHEN amounts > 1 THEN 'conflicting_headers'
            WHEN difference IS NULL THEN 'missing_amount'
            WHEN abs(difference) >= 0.01 THEN 'mismatch' END AS finding
FROM headers FULL JOIN lines USING (order_id) WHERE finding IS NOT NULL
"""

ARCHIVE_AUDIT = """
WITH checked AS (
    SELECT *, try_cast(unit_price::VARCHAR AS DECIMAL(10,2)) AS price,
           try_cast(sales_amount::VARCHAR AS DECIMAL(21,2)) AS amount,
           EXISTS (FROM products p WHERE p.product_id = a.product_id) AS listed,
           EXISTS (FROM shop_orders o WHERE o.order_id = a.order_id) AS live
    FROM sales_archive a
)
SELECT year(order_date) AS date_year, count(*) AS line_count,
       count(order_date) FILTER (
           order_year IS DISTINCT FROM year(order_date) OR order_month IS DISTINCT FROM month(order_date)
       ) AS wrong_period,
       count(*) FILTER (price IS NULL OR amount IS NULL OR quantity IS NULL) AS unusable_numbers,
       count(*) FILTER (amount <> quantity::DECIMAL(20,0) * price) AS wrong_amount,
       count(*) FILTER (NOT listed) AS unknown_product, count(*) FILTER (live) AS also_live
FROM checked GROUP BY date_year
"""

# DuckDB computes Levenshtein distance on bytes, so first re-encode each name pair with one byte per code point.
SIMILAR_CUSTOMER_RECORDS = """
WITH named AS (
    SELECT customer_id, zip_code,
           regexp_extract_all(lower(trim(first_name, ' ')) || ' ' || lower(trim(last_name, ' ')), '(?s).') AS letters
    FROM shop_customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL
), pairs AS (
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.letters AS one, b.letters AS other,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM named a JOIN named b ON a.zip_code = b.zip_code AND a.customer_id < b.customer_id
)
SELECT customer_a, customer_b,
       min(levenshtein(
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')
       )) AS edit_distance
FROM pairs GROUP BY customer_a, customer_b HAVING edit_distance <= 2
"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(trim(email, ' ')) AS contact FROM shop_customers WHERE {PLAUSIBLE_EMAIL}
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM shop_customers
    WHERE length(contact) >= 10
), reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM shop_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN contacts a ON a.customer_id = reach.other JOIN contacts b USING (contact)
    WHERE b.customer_id IS NOT NULL
)
SELECT customer_id, min(other) AS person_id, count(*) AS account_count FROM reach GROUP BY customer_id
"""
