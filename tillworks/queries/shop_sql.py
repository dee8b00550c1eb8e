"""Subqueries shared by the SQL definitions."""

PLAUSIBLE_EMAIL = "regexp_full_match(email, '[^@]+@[^@]+[.][^@]+')"

LIVE_SALES_LINES = """
SELECT order_id, customer_id, order_date, product_id, quantity, unit_price,
       (quantity::DECIMAL(19,0) * unit_price)::DECIMAL(21,2) AS sales_amount,
       year(order_date) AS order_year, month(order_date) AS order_month
FROM shop_orders JOIN order_items USING (order_id) JOIN products USING (product_id)
"""

# Cast doubles to VARCHAR first so they are rounded from their shortest decimal representation.
ARCHIVED_SALES_LINES = """
SELECT order_id, customer_id, order_date::TIMESTAMP AS order_date, product_id,
       try_cast(quantity AS INTEGER) AS quantity,
       try_cast(unit_price::VARCHAR AS DECIMAL(10,2)) AS unit_price,
       try_cast(sales_amount::VARCHAR AS DECIMAL(21,2)) AS sales_amount,
       order_year, order_month
FROM sales_archive
"""

ALL_SALES_LINES = f"{LIVE_SALES_LINES} UNION ALL {ARCHIVED_SALES_LINES}"

INTERACTIONS = """
SELECT customer_id, campaign_id, engagement.opens, engagement.clicks,
       element.interaction_id, element.occurred_at, element.channel, element.action
FROM (SELECT *, unnest(interactions) AS element FROM campaign_responses)
"""

DISTINCT_INTERACTIONS = """
SELECT DISTINCT customer_id, campaign_id, element.interaction_id, element.occurred_at, element.channel, element.action
FROM (SELECT *, unnest(interactions) AS element FROM campaign_responses)
WHERE element IS NOT NULL
"""

PAID_ORDERS = """
SELECT DISTINCT * FROM shop_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND total_amount > 0
"""

CATEGORIES = (
    "SELECT product_id, min(category) AS category FROM products GROUP BY product_id"
)
