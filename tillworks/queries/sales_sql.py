"""SQL definitions of the sales reports. DuckDB divides decimals as floats, so division uses integer arithmetic."""

from tillworks.queries.shop_sql import ALL_SALES_LINES, CATEGORIES


def _divide_amounts_sql(dividend: str, divisor: str) -> str:
    """Build SQL that divides two whole-cent amounts, rounding half away from zero to six decimal places."""
    numer = f"(({dividend}) * 100)::HUGEINT"
    denom = f"nullif((({divisor}) * 100)::HUGEINT, 0)"
    scaled_quotient = f"sign({numer}) * sign({denom}) * ((2000000 * abs({numer}) + abs({denom})) // (2 * abs({denom})))"
    return f"(({scaled_quotient})::DECIMAL(28,0) * 0.000001)"


PEAK_SALES_MONTHS = f"""
SELECT strftime(order_date, '%Y-%m') AS year_month, sum(sales_amount) AS monthly_product_sales
FROM ({ALL_SALES_LINES}) GROUP BY ALL
"""

TOP_SPENDERS = f"""
SELECT customer_id, sum(sales_amount) AS total_sales FROM ({ALL_SALES_LINES})
GROUP BY ALL ORDER BY total_sales DESC NULLS LAST, customer_id NULLS FIRST LIMIT 5
"""

_TOP_SPENDER_MONTHLY_SALES = f"""
SELECT customer_id, product_id, name AS product_name, category, date_trunc('month', order_date) AS period,
       count(*) AS line_count, sum(sales_amount) AS monthly_sales
FROM ({ALL_SALES_LINES}) JOIN products USING (product_id) SEMI JOIN ({TOP_SPENDERS}) USING (customer_id)
GROUP BY ALL
"""

TOP_SPENDER_PURCHASES = f"""
SELECT customer_id, strftime(period, '%Y-%m') AS year_month, line_count, product_name, category, monthly_sales
FROM ({_TOP_SPENDER_MONTHLY_SALES})
"""

TOP_SPENDER_YOY = f"""
WITH months AS ({_TOP_SPENDER_MONTHLY_SALES}), compared AS (
    SELECT customer_id, product_id, product_name, category, year(period) AS sales_year, month(period) AS sales_month,
           monthly_sales, (
               SELECT e.monthly_sales FROM months e
               WHERE e.customer_id = m.customer_id AND e.product_id = m.product_id
                   AND e.product_name IS NOT DISTINCT FROM m.product_name AND e.category IS NOT DISTINCT FROM m.category
                   AND month(e.period) = month(m.period) AND e.period < m.period
               ORDER BY e.period DESC LIMIT 1
           ) AS prev_year_sales
    FROM months m
)
SELECT *, round({_divide_amounts_sql("monthly_sales - prev_year_sales", "prev_year_sales")} * 100, 2) AS yoy_growth_percent
FROM compared
"""

_ORDER_BY_PERIOD = "ORDER BY order_year NULLS FIRST, order_month NULLS FIRST"

_MONTHLY_SALES_TEMPLATE = f"""
SELECT {{key}}, order_year, order_month, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
       sum(sales_amount) AS amount, {_divide_amounts_sql("sum(sales_amount)", "count(sales_amount)")} AS mean_amount,
       lag(sum(sales_amount)) OVER (PARTITION BY {{key}} {_ORDER_BY_PERIOD}) AS earlier
FROM ({ALL_SALES_LINES}) GROUP BY {{key}}, order_year, order_month
"""

_GROWTH_PCT = f"round({_divide_amounts_sql('100 * (amount - earlier)', 'earlier')}, 2)"

CUSTOMER_MONTHLY_TREND = f"""
SELECT customer_id, order_year, order_month, orders AS orders_per_month, amount AS monthly_spent,
       earlier AS previous_month_spent, {_GROWTH_PCT} AS spending_growth_pct, mean_amount AS avg_order_value
FROM ({_MONTHLY_SALES_TEMPLATE.format(key="customer_id")})
"""

PRODUCT_MONTHLY_GROWTH = f"""
SELECT order_year, order_month, product_id, name AS product_name, category, units AS total_quantity_sold,
       amount AS total_sales_amount, earlier AS previous_month_sales, {_GROWTH_PCT} AS month_over_month_growth_pct
FROM ({_MONTHLY_SALES_TEMPLATE.format(key="product_id")}) JOIN products USING (product_id)
"""

YEARLY_RETENTION = f"""
WITH years AS (
    SELECT order_year AS current_year, list_distinct(list(customer_id)) AS buyers FROM ({ALL_SALES_LINES}) GROUP BY ALL
)
SELECT this.current_year, len(this.buyers) AS total_customers_current_year,
       len(list_intersect(this.buyers, coalesce(prior.buyers, []))) AS retained_customers,
       ((20000 * retained_customers + total_customers_current_year) // nullif(2 * total_customers_current_year, 0)
           * 0.01)::DECIMAL(5,2) AS retention_rate_pct
FROM years this LEFT JOIN years prior ON prior.current_year = this.current_year - 1
"""

SALES_ROLLUP = f"""
SELECT 3 - grouping(sales_year) - grouping(country) - grouping(category) AS detail_level, sales_year, country, category,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(sales_amount) AS total_sales
FROM (SELECT *, year(order_date) AS sales_year FROM ({ALL_SALES_LINES}))
LEFT JOIN (SELECT customer_id, min(country) AS country FROM shop_customers GROUP BY ALL) USING (customer_id)
LEFT JOIN ({CATEGORIES}) USING (product_id)
GROUP BY ROLLUP (sales_year, country, category) HAVING line_count > 0
"""

PRODUCT_REVENUE_CLASSES = f"""
WITH ranked AS (
    SELECT product_id, sum(sales_amount) AS total_sales, row_number() OVER best_first AS sales_rank,
           sum(sum(sales_amount)) OVER best_first AS so_far, sum(sum(sales_amount)) OVER () AS whole
    FROM ({ALL_SALES_LINES}) WHERE product_id IS NOT NULL GROUP BY product_id HAVING total_sales > 0
    WINDOW best_first AS (ORDER BY sum(sales_amount) DESC, product_id)
)
SELECT product_id, total_sales, sales_rank, so_far / whole AS cumulative_share,
       CASE WHEN so_far - total_sales < whole * 0.8 THEN 'A' WHEN so_far - total_sales < whole * 0.95 THEN 'B'
            ELSE 'C' END AS revenue_class
FROM ranked
"""
