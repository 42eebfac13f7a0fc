"""DuckDB SQL equivalents of the jobs in :mod:`shoplens.plans.segments`."""

from shoplens.plans.shop_sql import AGE_BRACKET, CLEAN_TABLES, SALES

AGE_BRACKETS = (
    f"WITH {CLEAN_TABLES} SELECT *, {AGE_BRACKET} AS age_bracket FROM clean_customers"
)

PURCHASE_LINE_VALUES = f"""
WITH {SALES}
SELECT purchase_id, customer_id, product_id, name, age, city, age_bracket, quantity, amount::DOUBLE AS purchase_value
FROM sales
"""

CUSTOMER_SEGMENTATION = f"""
WITH {SALES}
SELECT city, age_bracket, sum(amount)::DOUBLE / count(*) AS avg_purchase_value,
    sum(quantity)::BIGINT AS total_quantity, count(DISTINCT customer_id) AS num_customers
FROM sales GROUP BY ALL
"""

SEGMENT_PURCHASE_COUNTS = f"""
WITH {SALES}
SELECT city, age_bracket, count(DISTINCT purchase_id) AS num_purchases FROM sales GROUP BY ALL
"""

SEGMENT_BASKET_VALUES = f"""
WITH {SALES},
totals AS (
    SELECT city, age_bracket, purchase_id, sum(amount) AS total FROM sales WHERE purchase_id IS NOT NULL GROUP BY ALL
)
SELECT city, age_bracket, count(*) AS baskets, sum(total)::DOUBLE / count(*) AS avg_basket_value,
    list(total ORDER BY total)[(count(*) + 1) // 2]::DOUBLE AS median_basket_value,
    list(total ORDER BY total)[(9 * count(*) + 9) // 10]::DOUBLE AS p90_basket_value
FROM totals GROUP BY city, age_bracket
"""

SEGMENT_REVENUE_CUBE = f"""
WITH {SALES}
SELECT grouping(city, age_bracket, category)::INT AS rolled_up, city, age_bracket, category,
    sum(amount)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units, count(DISTINCT customer_id) AS buyers
FROM sales GROUP BY CUBE (city, age_bracket, category) HAVING count(*) > 0
"""

TOP_PRODUCTS_PER_SEGMENT = f"""
WITH {SALES}
SELECT city, age_bracket,
    row_number() OVER (PARTITION BY city, age_bracket ORDER BY sum(quantity) DESC, product_id)::INT AS rank,
    product_id, sum(quantity)::BIGINT AS total_sold
FROM sales GROUP BY city, age_bracket, product_id QUALIFY rank <= 10
"""
