"""DuckDB reference SQL for the customer reports."""

from tillworks.queries.shop_sql import (
    INTERACTIONS,
    LIVE_SALES_LINES,
    PAID_ORDERS,
    PLAUSIBLE_EMAIL,
)

CUSTOMER_SPEND = """
SELECT customer_id, sum(total_amount) AS total_spent, count(order_id) AS total_orders,
       max(order_date) AS last_purchase_date
FROM shop_orders WHERE order_date >= TIMESTAMP '2024-06-30' GROUP BY ALL
"""

_TOP_SPENDERS_BY_COUNTRY = f"""
WITH buyers AS (FROM ({CUSTOMER_SPEND}) JOIN shop_customers USING (customer_id))
SELECT *, rank() OVER by_spend AS spending_rank FROM buyers
WINDOW by_spend AS (PARTITION BY country ORDER BY total_spent DESC NULLS LAST)
QUALIFY spending_rank <= 10
"""

TOP_CUSTOMERS_BY_COUNTRY = f"""
SELECT country, customer_id, first_name || ' ' || last_name AS full_name, email, total_spent, total_orders,
       last_purchase_date, spending_rank
FROM ({_TOP_SPENDERS_BY_COUNTRY})
"""

TOP_CUSTOMERS_MATCHING_COUNTRY = (
    f"SELECT * FROM ({_TOP_SPENDERS_BY_COUNTRY}) WHERE starts_with(country, 'United ')"
)

ORDER_CADENCE = """
WITH histories AS (
    SELECT customer_id, count(order_id) AS total_orders, max(order_date) AS last_order_date,
           list(order_date::DATE ORDER BY order_date) FILTER (order_date IS NOT NULL) AS dates
    FROM shop_orders GROUP BY ALL
)
SELECT * EXCLUDE (dates), DATE '2025-06-30' - dates[-1] AS days_since_last_purchase,
       list_avg([dates[i + 1] - dates[i] FOR i IN range(1, len(dates))]) AS avg_order_gap
FROM histories
"""

FLAGGED_CADENCE = f"""
SELECT *, coalesce(days_since_last_purchase > 2 * avg_order_gap, false) AS churn_risk FROM ({ORDER_CADENCE})
"""

CHURN_RISK = f"SELECT * EXCLUDE (churn_risk) FROM ({FLAGGED_CADENCE}) WHERE churn_risk"

CHURN_RULE_BACKTEST = """
WITH cutoffs AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-04-01', INTERVAL 1 MONTH))::DATE AS cutoff_date
), pasts AS (
    SELECT cutoff_date, customer_id,
           (cutoff_date - max(order_date)::DATE) * (count(*) - 1)
               > 2 * (max(order_date)::DATE - min(order_date)::DATE) AS is_flagged
    FROM cutoffs JOIN shop_orders ON order_date < cutoff_date AND customer_id IS NOT NULL
    GROUP BY cutoff_date, customer_id HAVING count(*) >= 2
), outcomes AS (
    SELECT *, NOT EXISTS (
        FROM shop_orders o
        WHERE o.customer_id = pasts.customer_id AND o.order_date >= cutoff_date AND o.order_date < cutoff_date + 90
    ) AS has_lapsed
    FROM pasts
)
SELECT cutoff_date, count(customer_id) AS assessed, count(*) FILTER (is_flagged) AS flagged,
       count(*) FILTER (has_lapsed) AS lapsed, count(*) FILTER (is_flagged AND has_lapsed) AS flagged_and_lapsed,
       flagged_and_lapsed / nullif(flagged, 0) AS flag_precision, flagged_and_lapsed / nullif(lapsed, 0) AS flag_recall
FROM cutoffs LEFT JOIN outcomes USING (cutoff_date) GROUP BY cutoff_date
"""

CUSTOMER_OVERVIEW = f"""
WITH logins AS (
    SELECT customer_id, count(*) AS attempts, count(DISTINCT ip_address) AS addresses
    FROM login_history WHERE login_date >= TIMESTAMP '2025-05-31' GROUP BY ALL
), clicking AS (
    SELECT customer_id, count(*) AS clicked FROM ({INTERACTIONS})
    WHERE occurred_at >= TIMESTAMP '2025-04-01' AND action = 'Clicked' GROUP BY ALL
), tickets AS (
    SELECT customer_id, count(*) AS waiting FROM support_tickets
    WHERE opened_at >= TIMESTAMP '2025-04-01' AND issue.status = 'Open' GROUP BY ALL
)
SELECT customer_id, coalesce(total_spent, 0) AS spent_365d, coalesce(spend.total_orders, 0) AS orders_365d,
       last_order_date, avg_order_gap, coalesce(churn_risk, false) AS churn_risk, coalesce(attempts, 0) AS logins_30d,
       coalesce(addresses, 0) AS addresses_30d, coalesce(clicked, 0) AS clicks_90d,
       coalesce(waiting, 0) AS open_tickets_90d
FROM (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
LEFT JOIN ({CUSTOMER_SPEND}) spend USING (customer_id)
LEFT JOIN ({FLAGGED_CADENCE}) USING (customer_id)
LEFT JOIN logins USING (customer_id) LEFT JOIN clicking USING (customer_id) LEFT JOIN tickets USING (customer_id)
"""

_SEGMENT = """
CASE WHEN count(*) >= 10 AND sum(sales_amount) >= 1000 THEN 'High-Value Customer'
     WHEN count(*) >= 5 AND sum(sales_amount) >= 500 THEN 'Regular Customer'
     ELSE 'Occasional Buyer' END
"""

CUSTOMER_SEGMENTS = f"""
SELECT customer_id, count(*) AS purchase_count, sum(sales_amount) AS total_spent, max(order_date) AS last_order_date,
       {_SEGMENT} AS customer_segment
FROM ({LIVE_SALES_LINES}) GROUP BY customer_id
"""

WINBACK_LIST = f"""
WITH emails AS (
    SELECT customer_id, min(lower(trim(email, ' '))) AS email FROM shop_customers WHERE {PLAUSIBLE_EMAIL} GROUP BY ALL
)
SELECT customer_id, email, customer_segment, total_spent, days_since_last_purchase
FROM ({CHURN_RISK}) JOIN ({CUSTOMER_SEGMENTS}) USING (customer_id) JOIN emails USING (customer_id)
ANTI JOIN (FROM ({INTERACTIONS}) WHERE action = 'Unsubscribed') USING (customer_id)
WHERE purchase_count >= 5 AND total_spent >= 500
"""

SEGMENT_MIGRATION = f"""
WITH years AS (
    SELECT customer_id, order_year, sum(sales_amount) AS spend, {_SEGMENT} AS segment
    FROM ({LIVE_SALES_LINES}) WHERE customer_id IS NOT NULL GROUP BY customer_id, order_year
)
SELECT coalesce(a.segment, 'No Purchases') AS from_segment, coalesce(b.segment, 'No Purchases') AS to_segment,
       count(*) AS customer_count, coalesce(sum(a.spend), 0) AS spent_before, coalesce(sum(b.spend), 0) AS spent_after
FROM (FROM years WHERE order_year = 2023) a FULL JOIN (FROM years WHERE order_year = 2024) b USING (customer_id)
GROUP BY from_segment, to_segment
"""

RFM_SCORES = f"""
WITH buyers AS (
    SELECT customer_id, DATE '2025-06-30' - max(order_date)::DATE AS recency_days,
           count(DISTINCT order_id) AS order_count, sum(total_amount) AS total_spent
    FROM ({PAID_ORDERS}) WHERE order_date BETWEEN TIMESTAMP '2024-06-30' AND TIMESTAMP '2025-06-30'
    GROUP BY customer_id
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS spend_score
FROM buyers
"""

COHORT_RETENTION = """
WITH purchases AS (
    FROM (SELECT customer_id, order_date FROM shop_orders UNION SELECT customer_id, order_date FROM sales_archive)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), members AS (
    SELECT customer_id, date_trunc('month', min(order_date)) AS cohort FROM purchases GROUP BY customer_id
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM members GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, order_date) AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention_share
FROM purchases JOIN members USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort_month, months_since, cohort_size
"""
