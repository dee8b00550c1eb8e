"""SQL definitions of the pricing and market basket analysis reports."""

from tillworks.queries.shop_sql import CATEGORIES

_PRICED_ITEMS = "SELECT * FROM order_items WHERE product_id IS NOT NULL AND quantity > 0 AND unit_price > 0"

_MONTHLY_PRICES = f"""
SELECT product_id, date_trunc('month', placed) AS period, sum(quantity)::BIGINT AS units, min(unit_price) AS min_price,
       max(unit_price) AS max_price, sum(quantity::DECIMAL(19,0) * unit_price) / units AS price
FROM ({_PRICED_ITEMS}) JOIN (SELECT order_id, min(order_date) AS placed FROM shop_orders GROUP BY ALL) USING (order_id)
WHERE placed IS NOT NULL GROUP BY product_id, period
"""

PRODUCT_PRICE_TRENDS = f"""
WITH prices AS ({_MONTHLY_PRICES})
SELECT m.product_id, strftime(m.period, '%Y-%m') AS year_month, m.units, m.min_price, m.max_price, m.price AS avg_price,
       max(m.price / e.price) FILTER (e.period = m.period - INTERVAL 1 MONTH) AS price_ratio,
       sum(e.price * e.units) / sum(e.units) AS avg_price_3m
FROM prices m JOIN prices e ON e.product_id = m.product_id AND e.period BETWEEN m.period - INTERVAL 2 MONTH AND m.period
GROUP BY ALL
"""

CATEGORY_PRICE_INDEX = f"""
WITH prices AS (
    FROM ({_MONTHLY_PRICES}) JOIN ({CATEGORIES}) USING (product_id) WHERE category IS NOT NULL
), links AS (
    SELECT m.category, strftime(m.period, '%Y-%m') AS year_month, count(e.product_id) AS matched_products,
           coalesce(sum(m.price * e.units) / sum(e.price * e.units), 1) AS price_link
    FROM prices m LEFT JOIN prices e ON e.product_id = m.product_id AND e.period = m.period - INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, 100 * product(price_link) OVER (PARTITION BY category ORDER BY year_month) AS price_index FROM links
"""

PRICE_ELASTICITY = f"""
SELECT product_id, line_count, price_count, if(abs(slope) < 1e-6, 0, slope) AS elasticity,
       if(abs(constant) < 1e-6, 0, constant) AS intercept
FROM (
    SELECT product_id, count(*) AS line_count, count(DISTINCT unit_price) AS price_count,
           regr_slope(ln(quantity), ln(unit_price)) AS slope, regr_intercept(ln(quantity), ln(unit_price)) AS constant
    FROM ({_PRICED_ITEMS}) GROUP BY product_id
    HAVING line_count >= 30 AND price_count >= 3 AND count(DISTINCT quantity) >= 2
)
"""

_BASKETS = """
SELECT DISTINCT order_id, product_id FROM order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
"""

BOUGHT_TOGETHER = f"""
WITH baskets AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holding FROM ({_BASKETS}))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets, a.holding AS baskets_a,
       b.holding AS baskets_b, pair_baskets / baskets_a AS confidence,
       confidence / (baskets_b / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b HAVING pair_baskets >= 5
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE baskets AS ({_BASKETS}), total AS (
    SELECT count(DISTINCT order_id) AS n FROM baskets
), occurrences(ids, order_id) AS (
    SELECT [product_id], order_id FROM baskets
    UNION ALL
    SELECT list_append(ids, product_id), order_id FROM occurrences JOIN baskets USING (order_id), total
    WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= greatest(10, n / 10000)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids) AS set_size, count(*) AS basket_count,
       basket_count / n AS support
FROM occurrences, total WHERE len(ids) > 1 GROUP BY ids, n
"""

LOOKALIKE_CUSTOMERS = """
WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS size
    FROM (SELECT DISTINCT customer_id, product_id FROM shop_orders JOIN order_items USING (order_id))
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL QUALIFY size >= 5
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS shared_products,
       shared_products / (a.size + b.size - shared_products) AS similarity
FROM owned a JOIN owned b ON a.product_id = b.product_id AND a.customer_id < b.customer_id
GROUP BY customer_a, customer_b, a.size, b.size HAVING similarity >= 0.5
"""
