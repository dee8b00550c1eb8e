"""DuckDB reference SQL for the fraud reports."""

LOGINS_SUSPICIOUS = "(unique_ips > 3 OR total_attempts > 10)"
ORDERS_RISKY = "(total_spent > 5000 OR order_count > 5)"

EVENTS = """
SELECT customer_id, login_date AS happened, login_id, ip_address FROM login_history
UNION ALL BY NAME
SELECT customer_id, order_date AS happened, order_id, total_amount FROM shop_orders
"""

SIGNALS = """
count(DISTINCT ip_address) AS unique_ips, count(login_id) AS total_attempts, count(order_id) AS order_count,
coalesce(sum(total_amount), 0) AS total_spent
"""

_RECENT_SIGNALS = f"""
SELECT customer_id, {SIGNALS}, sum(total_amount) AS spent_or_null
FROM ({EVENTS}) WHERE happened >= TIMESTAMP '2025-05-31' GROUP BY customer_id
"""

SUSPICIOUS_LOGINS = f"SELECT customer_id, unique_ips, total_attempts FROM ({_RECENT_SIGNALS}) WHERE {LOGINS_SUSPICIOUS}"

HIGH_RISK_ORDERS = f"""
SELECT customer_id, order_count, spent_or_null AS total_spent FROM ({_RECENT_SIGNALS}) WHERE {ORDERS_RISKY}
"""

FRAUD_SIGNAL_EVIDENCE = f"""
SELECT * EXCLUDE (spent_or_null), {LOGINS_SUSPICIOUS} AS suspicious_logins, {ORDERS_RISKY} AS high_risk_orders
FROM ({_RECENT_SIGNALS}) WHERE customer_id IS NOT NULL AND (suspicious_logins OR high_risk_orders)
"""

HIGH_RISK_CUSTOMERS = f"SELECT customer_id FROM ({FRAUD_SIGNAL_EVIDENCE}) WHERE suspicious_logins AND high_risk_orders"

FRAUD_FLAG_BACKFILL = f"""
WITH judged AS (
    SELECT customer_id, happened::DATE + later::INTEGER AS day, {SIGNALS}
    FROM ({EVENTS}), range(31) offsets(later)
    WHERE customer_id IS NOT NULL AND day BETWEEN DATE '2025-02-01' AND DATE '2025-06-30'
    GROUP BY customer_id, day
), flagged AS (
    SELECT customer_id, day, day - (row_number() OVER (PARTITION BY customer_id ORDER BY day))::INTEGER AS episode
    FROM judged WHERE {LOGINS_SUSPICIOUS} AND {ORDERS_RISKY}
)
SELECT customer_id, min(day) AS first_day, max(day) AS last_day, count(*) AS flagged_days
FROM flagged GROUP BY customer_id, episode
"""

FRAUD_THRESHOLD_SWEEP = f"""
WITH reviewed AS (
    SELECT review_id, is_fraud, {SIGNALS}
    FROM fraud_reviews r LEFT JOIN ({EVENTS}) e
        ON e.customer_id = r.customer_id AND happened >= reviewed_at - INTERVAL 30 DAY AND happened < reviewed_at
    WHERE is_fraud IS NOT NULL GROUP BY review_id, is_fraud
), limits AS (
    FROM unnest([2, 3, 5]) a(ip_limit), unnest([5, 10, 20]) b(attempt_limit),
         unnest([1000, 2500, 5000]) c(spend_limit), unnest([3, 5, 8]) d(order_limit)
), trials AS (
    SELECT *, (unique_ips > ip_limit OR total_attempts > attempt_limit)
              AND (total_spent > spend_limit OR order_count > order_limit) AS flagged
    FROM limits LEFT JOIN reviewed ON true
)
SELECT ip_limit, attempt_limit, spend_limit, order_limit,
       count(*) FILTER (flagged AND is_fraud) AS true_positives,
       count(*) FILTER (flagged AND NOT is_fraud) AS false_positives,
       count(*) FILTER (NOT flagged AND is_fraud) AS false_negatives,
       count(*) FILTER (NOT flagged AND NOT is_fraud) AS true_negatives
FROM trials GROUP BY ALL
"""

ORDER_LOGIN_CONTEXT = """
WITH placed AS (
    SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
), context AS (
    SELECT placed.*, count(*) FILTER (NOT succeeded) AS failed_attempts,
           last(l ORDER BY login_date, login_id) FILTER (succeeded) AS chosen
    FROM placed LEFT JOIN (SELECT DISTINCT * FROM login_history) l
        ON l.customer_id = placed.customer_id AND login_date BETWEEN order_date - INTERVAL 24 HOUR AND order_date
    GROUP BY ALL
)
SELECT order_id, customer_id, order_date, chosen.login_id, chosen.ip_address, chosen.device_id,
       CASE WHEN chosen.device_id IS NOT NULL THEN NOT EXISTS (
           FROM login_history e
           WHERE e.succeeded AND e.customer_id = context.customer_id AND e.device_id = chosen.device_id
               AND e.login_date < chosen.login_date
       ) END AS new_device,
       failed_attempts
FROM context
"""

_CONFIRMED_FRAUD_CUSTOMERS = "SELECT customer_id FROM fraud_reviews WHERE is_fraud"

FRAUD_RINGS = f"""
WITH RECURSIVE used AS (
    SELECT DISTINCT customer_id, device_id FROM login_history WHERE succeeded
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM used a JOIN used b ON a.device_id = b.device_id AND a.customer_id <> b.customer_id
), reach(customer_id, member, hops) USING KEY (customer_id, member) AS (
    SELECT DISTINCT one, one, 0 FROM links
    UNION ALL
    SELECT DISTINCT reach.customer_id, links.other, reach.hops + 1
    FROM reach JOIN links ON links.one = reach.member
    ANTI JOIN recurring.reach seen ON seen.customer_id = reach.customer_id AND seen.member = links.other
)
SELECT customer_id, min(member) AS ring_id, count(*) AS ring_size, count(*) FILTER (confirmed) AS confirmed_count,
       min(hops) FILTER (confirmed) AS hops_to_fraud
FROM (SELECT *, member IN ({_CONFIRMED_FRAUD_CUSTOMERS}) AS confirmed FROM reach) GROUP BY customer_id
"""

FRAUD_RISK_SPREAD = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id, ip_address, customer_id IN ({_CONFIRMED_FRAUD_CUSTOMERS}) AS confirmed
    FROM login_history WHERE customer_id IS NOT NULL AND ip_address IS NOT NULL
), spread(step, customer_id, confirmed, risk) AS (
    SELECT DISTINCT 0, customer_id, confirmed, confirmed::DOUBLE FROM links
    UNION ALL
    SELECT step + 1, customer_id, confirmed, CASE WHEN confirmed THEN 1 ELSE 0.85 * avg(address_risk) END
    FROM (SELECT step, ip_address, avg(risk) AS address_risk FROM spread JOIN links USING (customer_id) GROUP BY ALL)
    JOIN links USING (ip_address)
    WHERE step < 10 GROUP BY step, customer_id, confirmed
)
SELECT customer_id, confirmed, risk FROM spread WHERE step = 10
"""
