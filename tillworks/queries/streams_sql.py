"""Reference SQL for the expected output of the streaming jobs once all input has been processed."""

from tillworks.queries.engagement_sql import CHANNEL_COUNTS
from tillworks.queries.fraud_sql import EVENTS, LOGINS_SUSPICIOUS, ORDERS_RISKY, SIGNALS
from tillworks.queries.shop_sql import DISTINCT_INTERACTIONS

LOGIN_BURSTS = f"""
SELECT customer_id, time_bucket(INTERVAL 15 MINUTE, login_date) - quarters * INTERVAL 15 MINUTE AS period_start,
       count(*) AS total_attempts, count(*) FILTER (NOT succeeded) AS failed_attempts,
       count(DISTINCT ip_address) AS unique_ips
FROM (SELECT DISTINCT * FROM login_history), range(4) back(quarters)
WHERE customer_id IS NOT NULL AND login_date IS NOT NULL
GROUP BY customer_id, period_start HAVING {LOGINS_SUSPICIOUS}
"""

FRAUD_ALERTS = f"""
WITH events AS (FROM ({EVENTS}) WHERE happened >= TIMESTAMP '2025-05-31'), moments AS (
    SELECT m.customer_id, flagged_at, {SIGNALS}
    FROM (SELECT DISTINCT customer_id, happened AS flagged_at FROM events) m
    JOIN events e ON e.customer_id = m.customer_id AND e.happened <= m.flagged_at
    GROUP BY m.customer_id, flagged_at
)
SELECT DISTINCT ON (customer_id) * FROM moments WHERE {LOGINS_SUSPICIOUS} AND {ORDERS_RISKY}
ORDER BY customer_id, flagged_at
"""

DAILY_ENGAGEMENT = f"""
SELECT occurred_at::DATE AS activity_day, campaign_id, {CHANNEL_COUNTS},
       count(*) FILTER (
           (channel IN ('Email', 'Web', 'App') AND action IN ('Opened', 'Clicked')) IS NOT TRUE
       ) AS other_interactions
FROM ({DISTINCT_INTERACTIONS}) WHERE occurred_at IS NOT NULL GROUP BY activity_day, campaign_id
"""
