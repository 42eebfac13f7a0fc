"""DuckDB SQL equivalents of the jobs in :mod:`shoplens.plans.streams`, each as one batch query over all the data."""

from shoplens.plans.baskets_sql import FREQUENT_PAIRS
from shoplens.plans.shop_sql import CLEAN_TABLES, SALES

STREAM_BROWSING_INGEST = f"""
WITH {CLEAN_TABLES}
SELECT view_timestamp::DATE AS view_date, count(*) AS views, count(*) - count(customer_id) AS anonymous_views,
    count(DISTINCT session_id) AS sessions, min(view_timestamp) AS first_view, max(view_timestamp) AS last_view
FROM clean_browsing GROUP BY ALL
"""

STREAM_TRENDING_WINDOWS = f"""
WITH {CLEAN_TABLES}
SELECT window_end, product_id, count(*) FILTER (view_timestamp >= window_end - INTERVAL 24 HOUR) AS views_recent,
    count(*) - views_recent AS views_past
FROM generate_series(TIMESTAMP '2024-04-03', TIMESTAMP '2024-07-01', INTERVAL 6 HOUR) ends(window_end)
JOIN clean_browsing ON view_timestamp >= window_end - INTERVAL 48 HOUR AND view_timestamp < window_end
WHERE product_id IS NOT NULL GROUP BY window_end, product_id
HAVING views_recent >= 10 AND views_recent >= 2 * views_past
"""

STREAM_CUSTOMER_VISITS = f"""
WITH {CLEAN_TABLES},
marked AS (
    SELECT *, coalesce(view_timestamp > lag(view_timestamp) OVER timeline + INTERVAL 30 MINUTE, true) AS opens
    FROM clean_browsing
    WHERE customer_id IS NOT NULL AND view_timestamp::DATE BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY view_timestamp)
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY view_timestamp) AS visit FROM marked)
SELECT customer_id, min(view_timestamp) AS started_at, max(view_timestamp) AS ended_at, count(*) AS views,
    count(DISTINCT product_id) AS num_products
FROM numbered GROUP BY customer_id, visit
"""

STREAM_RECENTLY_VIEWED = """
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY max(view_timestamp) DESC, product_id)::INT AS rank,
    product_id, max(view_timestamp) AS last_view
FROM browsing WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND view_timestamp::DATE <= DATE '2024-06-30'
GROUP BY customer_id, product_id QUALIFY rank <= 5
"""

STREAM_BEST_SELLERS = f"""
WITH {SALES},
monthly AS (
    SELECT date_trunc('month', purchase_date)::DATE AS sales_month, product_id, sum(quantity)::BIGINT AS total_sold
    FROM product_sales WHERE purchase_date IS NOT NULL GROUP BY ALL
)
SELECT sales_month, row_number() OVER (PARTITION BY sales_month ORDER BY total_sold DESC, product_id)::INT AS rank,
    product_id, total_sold
FROM monthly QUALIFY rank <= 10
"""

STREAM_FREQUENT_PAIRS = FREQUENT_PAIRS

STREAM_VIEW_OUTCOMES = """
SELECT v.customer_id, v.product_id, view_date, min(l.purchase_date) AS purchase_date,
    CASE WHEN count(l.purchase_date) > 0 THEN 'bought' WHEN view_date >= DATE '2024-06-24' THEN 'open'
        ELSE 'lapsed' END AS outcome
FROM (SELECT DISTINCT customer_id, product_id, view_timestamp::DATE AS view_date FROM browsing) v
LEFT JOIN purchases l ON l.customer_id = v.customer_id AND l.product_id = v.product_id
    AND quantity > 0 AND l.purchase_date BETWEEN view_date AND least(view_date + 7, DATE '2024-06-30')
WHERE v.customer_id IS NOT NULL AND v.product_id IS NOT NULL
    AND view_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
GROUP BY v.customer_id, v.product_id, view_date
"""
