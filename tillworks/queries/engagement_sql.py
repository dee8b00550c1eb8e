"""DuckDB reference SQL for the campaign, support and usage reports."""

from tillworks.queries.shop_sql import DISTINCT_INTERACTIONS, INTERACTIONS, PAID_ORDERS

CHANNEL_COUNTS = """
count(*) FILTER (channel = 'Email' AND action = 'Opened') AS emails_opened,
count(*) FILTER (channel = 'Email' AND action = 'Clicked') AS emails_clicked,
count(*) FILTER (channel IN ('Web', 'App') AND action = 'Opened') AS ad_views,
count(*) FILTER (channel IN ('Web', 'App') AND action = 'Clicked') AS ad_clicks
"""

FLAT_TICKETS = "SELECT * EXCLUDE (issue), issue.* FROM support_tickets"

_CHANNEL_ENGAGEMENT = f"""
SELECT customer_id, {CHANNEL_COUNTS} FROM ({INTERACTIONS}) WHERE occurred_at >= TIMESTAMP '2025-04-01' GROUP BY ALL
"""

EMAIL_ENGAGEMENT = (
    f"SELECT customer_id, emails_opened, emails_clicked FROM ({_CHANNEL_ENGAGEMENT})"
)

AD_ENGAGEMENT = f"SELECT customer_id, ad_clicks, ad_views FROM ({_CHANNEL_ENGAGEMENT})"

PURCHASE_ACTIVITY = """
SELECT customer_id, count(order_id) AS purchases, sum(total_amount) AS total_spent
FROM shop_orders WHERE order_date >= TIMESTAMP '2025-04-01' GROUP BY ALL
"""

SUPPORT_ACTIVITY = """
SELECT customer_id, count(ticket_id) AS total_ticket, count(*) FILTER (issue.status = 'Open') AS open_ticket,
       count(*) FILTER (issue.status = 'Resolved') AS resolved_ticket
FROM support_tickets WHERE opened_at >= TIMESTAMP '2025-04-01' GROUP BY ALL
"""

_METRIC_GROUPS = " UNION ALL BY NAME ".join(
    f"SELECT *, {index} AS block FROM ({query})"
    for index, query in enumerate(
        (EMAIL_ENGAGEMENT, AD_ENGAGEMENT, PURCHASE_ACTIVITY, SUPPORT_ACTIVITY)
    )
)

ENGAGEMENT_PROFILE = f"""
SELECT customer_id, coalesce(max(COLUMNS(* EXCLUDE (customer_id, block))), 0) FROM ({_METRIC_GROUPS}) GROUP BY customer_id
"""

ENGAGEMENT_PROFILE_NULLABLE = f"""
SELECT customer_id, max(COLUMNS(* EXCLUDE (customer_id, block)))
FROM (
    SELECT * REPLACE (CASE WHEN customer_id IN (SELECT customer_id FROM ({_CHANNEL_ENGAGEMENT})) THEN 0 ELSE block END AS block)
    FROM ({_METRIC_GROUPS})
)
GROUP BY customer_id, block
"""

ENGAGEMENT_PROFILE_CHAINED = f"""
SELECT CASE WHEN purchases IS NOT NULL THEN customer_id END AS customer_id,
       coalesce(COLUMNS(* EXCLUDE (customer_id)), 0)
FROM ({ENGAGEMENT_PROFILE_NULLABLE})
"""

CAMPAIGN_PERFORMANCE = f"""
SELECT campaign_id, channel, count(*) AS interaction_count, count(*) FILTER (action = 'Opened') AS open_count,
       count(*) FILTER (action = 'Clicked') AS click_count,
       count(*) FILTER (action = 'Unsubscribed') AS unsubscribe_count,
       count(DISTINCT customer_id) AS reached_customers,
       count(DISTINCT customer_id) FILTER (action = 'Clicked') AS clicking_customers,
       clicking_customers / nullif(reached_customers, 0) AS click_rate
FROM ({DISTINCT_INTERACTIONS}) GROUP BY campaign_id, channel
"""

LAST_CLICK_ATTRIBUTION = f"""
SELECT campaign_id, channel, count(*) AS order_count, sum(total_amount) AS revenue
FROM ({PAID_ORDERS}) o LEFT JOIN LATERAL (
    SELECT campaign_id, channel FROM ({INTERACTIONS}) i
    WHERE i.customer_id = o.customer_id AND action = 'Clicked' AND campaign_id IS NOT NULL AND channel IS NOT NULL
        AND occurred_at BETWEEN o.order_date - INTERVAL 7 DAY AND o.order_date
    ORDER BY occurred_at DESC, campaign_id, channel LIMIT 1
) ON true
GROUP BY campaign_id, channel
"""

TICKET_BACKLOG_DAILY = """
WITH tickets AS (
    SELECT min(opened_at) AS began, CASE WHEN max(resolved_at) >= began THEN max(resolved_at) END AS ended,
           min(issue.category) AS category
    FROM support_tickets WHERE ticket_id IS NOT NULL AND opened_at IS NOT NULL GROUP BY ticket_id
), calendar AS (
    SELECT unnest(generate_series(DATE '2024-07-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS report_day
)
SELECT category, report_day, count(*) FILTER (began::DATE = report_day) AS opened,
       count(*) FILTER (ended::DATE = report_day) AS resolved,
       count(*) FILTER (began::DATE <= report_day AND (ended IS NULL OR ended::DATE > report_day)) AS backlog,
       median((epoch_us(ended) - epoch_us(began)) / 3.6e9) FILTER (ended::DATE = report_day) AS median_hours
FROM tickets, calendar GROUP BY category, report_day
"""

USAGE_FUNNEL = """
WITH actions AS (
    SELECT customer_id, used_at, used_at::DATE AS usage_day, platform, feature FROM usage_history
    WHERE customer_id IS NOT NULL AND used_at IS NOT NULL
), viewing AS (
    SELECT *, min(used_at) FILTER (feature = 'view') OVER (PARTITION BY usage_day, platform, customer_id) AS view_at
    FROM actions
), carting AS (
    SELECT *, min(used_at) FILTER (feature = 'cart' AND used_at > view_at)
                  OVER (PARTITION BY usage_day, platform, customer_id) AS cart_at
    FROM viewing
)
SELECT usage_day, platform, count(DISTINCT customer_id) AS visitors,
       count(DISTINCT customer_id) FILTER (view_at IS NOT NULL) AS viewed,
       count(DISTINCT customer_id) FILTER (cart_at IS NOT NULL) AS carted,
       count(DISTINCT customer_id) FILTER (feature = 'checkout' AND used_at > cart_at) AS checked_out
FROM carting GROUP BY usage_day, platform
"""

USAGE_SESSIONS = """
WITH marked AS (
    SELECT *, used_at > lag(used_at) OVER (PARTITION BY customer_id ORDER BY used_at) + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM usage_history WHERE customer_id IS NOT NULL AND used_at IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY used_at) AS visit FROM marked
)
SELECT customer_id, min(used_at) AS session_start, max(used_at) AS session_end, count(*) AS action_count,
       count(DISTINCT product_id) FILTER (feature = 'view') AS products_viewed,
       count(*) FILTER (feature = 'checkout') > 0 AS checked_out
FROM numbered GROUP BY customer_id, visit
"""

ABANDONED_CARTS = """
SELECT DISTINCT usage_id, customer_id, product_id, used_at FROM usage_history u
WHERE feature = 'cart' AND customer_id IS NOT NULL AND used_at <= TIMESTAMP '2025-06-29' AND NOT EXISTS (
    FROM shop_orders o
    WHERE o.customer_id = u.customer_id AND o.order_date BETWEEN u.used_at AND u.used_at + INTERVAL 24 HOUR
)
"""

CAMPAIGN_LIFT_REPORT = """
WITH trials AS (
    SELECT customer_id, campaign_id, min(assigned_at) AS drawn, min(contacted) AS arm FROM campaign_holdouts
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL HAVING count(DISTINCT contacted) = 1 AND drawn <= TIMESTAMP '2025-06-16'
), spending AS (
    SELECT customer_id, campaign_id, arm,
           coalesce(sum(total_amount) FILTER (order_date >= drawn AND order_date < drawn + INTERVAL 14 DAY), 0) AS x,
           coalesce(sum(total_amount) FILTER (order_date < drawn AND order_date >= drawn - INTERVAL 14 DAY), 0) AS p
    FROM trials LEFT JOIN (SELECT DISTINCT * FROM shop_orders WHERE total_amount > 0 AND total_amount < 100000000)
    USING (customer_id) GROUP BY customer_id, campaign_id, arm
)
SELECT campaign_id, count(*) FILTER (arm) AS contacted_customers, count(*) FILTER (NOT arm) AS held_out_customers,
       avg(x) FILTER (arm) AS contacted_mean, avg(x) FILTER (NOT arm) AS held_out_mean,
       contacted_mean - held_out_mean AS lift,
       sqrt(var_samp(x) FILTER (arm) / contacted_customers + var_samp(x) FILTER (NOT arm) / held_out_customers)
           AS lift_std_error,
       avg(p) FILTER (arm) - avg(p) FILTER (NOT arm) AS prior_lift, lift * contacted_customers AS extra_revenue
FROM spending GROUP BY campaign_id
"""
