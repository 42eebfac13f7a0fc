"""DuckDB reference queries for the observed (non-predicted) columns of :mod:`shoplens.plans.learning`."""

from shoplens.plans.customers_sql import RFM_SCORES
from shoplens.plans.shop_sql import CLEAN_TABLES, SALES

CLUSTERED_MEASURES = (
    f"SELECT customer_id, recency_days, frequency, monetary FROM ({RFM_SCORES})"
)

CHURN_OUTCOMES = """
SELECT customer_id, min(age) FILTER (age >= 0)::INT AS recency_days, NOT bool_or(age BETWEEN -91 AND -1) AS churned
FROM (SELECT customer_id, DATE '2024-03-31' - purchase_date AS age FROM purchases WHERE quantity > 0)
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING recency_days IS NOT NULL
"""

QUARTERLY_REVENUE = f"""
WITH {SALES}
SELECT customer_id,
    sum(if(purchase_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31', amount, 0))::DOUBLE AS past_revenue,
    sum(if(purchase_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30', amount, 0))::DOUBLE AS actual_revenue
FROM product_sales WHERE customer_id IS NOT NULL GROUP BY ALL HAVING min(purchase_date) <= DATE '2024-03-31'
"""

VIEW_DAY_OUTCOMES = f"""
WITH {CLEAN_TABLES}
SELECT *, EXISTS (
    FROM purchases l WHERE l.customer_id = v.customer_id AND l.product_id = v.product_id
        AND quantity > 0 AND purchase_date BETWEEN view_date AND view_date + 7
) AS bought
FROM (
    SELECT customer_id, product_id, view_timestamp::DATE AS view_date, count(*) AS views FROM clean_browsing
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
) v
WHERE view_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-23'
"""

EMBEDDED_PRODUCTS = """
SELECT product_id, count(DISTINCT session_id) AS sessions, min(category) AS category
FROM browsing LEFT JOIN products USING (product_id)
WHERE product_id IS NOT NULL AND view_timestamp IS NOT NULL GROUP BY product_id HAVING sessions >= 5
"""

DAILY_DEMAND = f"""
WITH {SALES},
spread AS (SELECT category, purchase_date, quantity, unnest(range(28))::INT AS step FROM product_sales)
SELECT category, DATE '2024-06-03' + step AS forecast_date,
    sum(if(purchase_date = DATE '2024-06-03' + step, quantity, 0))::BIGINT AS actual_units,
    sum(if(purchase_date = DATE '2024-05-27' + step % 7, quantity, 0))::BIGINT AS naive_units
FROM spread WHERE category IS NOT NULL GROUP BY category, step HAVING min(purchase_date) <= DATE '2024-06-02'
"""

LISTED_CATEGORIES = """
SELECT product_id, min(category) AS listed_category FROM products WHERE product_id IS NOT NULL GROUP BY ALL
"""
