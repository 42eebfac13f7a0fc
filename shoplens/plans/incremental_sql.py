"""DuckDB reference queries for :mod:`shoplens.plans.incremental`, each computed as a full refresh."""

from shoplens.plans.shop_sql import CLEAN_TABLES, SALES

CUSTOMERS_UPSERT = f"""
WITH {CLEAN_TABLES},
winners AS (
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT customer_id, name, coalesce(age, -1) AS age, city, signup_date, update_id FROM winners WHERE NOT is_deleted
UNION ALL
SELECT *, NULL FROM clean_customers ANTI JOIN winners USING (customer_id)
"""

CLV_INCREMENTAL_REFRESH = f"""
WITH {SALES}
SELECT customer_id, name, sum(amount)::DOUBLE AS revenue_generated, count(*) AS num_sales,
    max(purchase_date) AS last_purchase_date
FROM sales GROUP BY ALL
"""

DAILY_SALES_BACKFILL = f"""
WITH {SALES}
SELECT purchase_date, category, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue,
    count(DISTINCT purchase_id) AS baskets
FROM product_sales GROUP BY ALL
"""
