"""DuckDB reference queries for :mod:`shoplens.plans.browsing`."""

from shoplens.plans.shop_sql import CLEAN_TABLES

SESSION_SUMMARY = f"""
WITH {CLEAN_TABLES}
SELECT session_id,
    last(v.customer_id ORDER BY view_timestamp, v.customer_id) FILTER (v.customer_id IS NOT NULL) AS customer_id,
    min(view_timestamp) AS started_at, max(view_timestamp) AS ended_at, count(*) AS views,
    count(*) - count(v.customer_id) AS anonymous_views, count(DISTINCT product_id) AS num_products,
    first(product_id ORDER BY view_timestamp, product_id) FILTER (product_id IS NOT NULL) AS entry_product,
    last(product_id ORDER BY view_timestamp, product_id) FILTER (product_id IS NOT NULL) AS exit_product
FROM clean_browsing v WHERE session_id IS NOT NULL AND view_timestamp IS NOT NULL GROUP BY session_id
"""

PRODUCT_MOVES = """
SELECT product_id, next_product, count(*) AS moves
FROM (
    SELECT *, lead(product_id) OVER (PARTITION BY session_id ORDER BY view_timestamp, product_id) AS next_product
    FROM (SELECT DISTINCT session_id, view_timestamp, product_id FROM browsing) WHERE COLUMNS(*) IS NOT NULL
)
WHERE product_id <> next_product GROUP BY ALL
"""

NEXT_VIEWED_PRODUCTS = f"""
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY moves DESC, next_product)::INT AS rank,
    next_product, moves, moves / sum(moves) OVER (PARTITION BY product_id) AS share
FROM ({PRODUCT_MOVES}) QUALIFY rank <= 5
"""

SIMILAR_PRODUCTS_BY_VIEWS = """
WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS sessions
    FROM (SELECT DISTINCT session_id, product_id FROM browsing) WHERE COLUMNS(*) IS NOT NULL
),
scored AS (
    SELECT x.product_id, y.product_id AS similar_product, count(*) AS shared_sessions,
        count(*) / sqrt(min(x.sessions) * min(y.sessions)) AS similarity
    FROM seen x JOIN seen y ON x.session_id = y.session_id AND x.product_id <> y.product_id
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY round(similarity, 9) DESC, similar_product)::INT AS rank,
    similar_product, shared_sessions, similarity
FROM scored QUALIFY rank <= 5
"""

FREQUENT_VIEW_PATHS = """
WITH RECURSIVE firsts AS (
    SELECT session_id, product_id, min(view_timestamp) AS seen FROM browsing
    WHERE session_id IS NOT NULL AND product_id IS NOT NULL AND view_timestamp IS NOT NULL GROUP BY ALL
),
followed AS (
    SELECT session_id, [product_id] AS steps, seen FROM firsts
    UNION ALL
    SELECT session_id, list_append(followed.steps, product_id), firsts.seen FROM followed JOIN firsts USING (session_id)
    WHERE firsts.seen > followed.seen AND len(followed.steps) < 4
    QUALIFY count(*) OVER (PARTITION BY followed.steps, product_id) >= 10
)
SELECT array_to_string(steps, ',') AS view_path, len(steps)::INT AS num_items, count(*) AS sessions
FROM followed WHERE len(steps) > 1 GROUP BY steps
"""

VIEW_TO_PURCHASE_CONVERSION = """
SELECT v.product_id, count(DISTINCT v.customer_id) AS viewers, count(DISTINCT l.customer_id) AS buyers,
    buyers / viewers AS conversion_rate
FROM browsing v LEFT JOIN purchases l ON l.customer_id = v.customer_id AND l.product_id = v.product_id
    AND quantity > 0 AND purchase_date BETWEEN view_timestamp::DATE AND view_timestamp::DATE + 7
WHERE v.customer_id IS NOT NULL AND v.product_id IS NOT NULL AND view_timestamp IS NOT NULL GROUP BY v.product_id
"""

LAST_VIEW_ATTRIBUTION = f"""
WITH {CLEAN_TABLES}
SELECT l.*, count(v.view_timestamp) AS matching_views, max(v.view_timestamp) AS view_timestamp,
    last(v.session_id ORDER BY v.view_timestamp, v.session_id NULLS FIRST) AS session_id
FROM clean_purchases l LEFT JOIN clean_browsing v ON l.customer_id = v.customer_id AND l.product_id = v.product_id
    AND v.view_timestamp::DATE BETWEEN purchase_date - 7 AND purchase_date
WHERE quantity > 0 GROUP BY ALL
"""

ABANDONED_VIEWS = f"""
WITH {CLEAN_TABLES},
interests AS (
    SELECT customer_id, product_id, count(*) AS views, count(DISTINCT session_id) AS sessions,
        min(view_timestamp) AS first_view, max(view_timestamp) AS last_view
    FROM clean_browsing WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
        AND view_timestamp::DATE BETWEEN DATE '2024-06-17' AND DATE '2024-06-30'
    GROUP BY ALL
)
SELECT * FROM interests v WHERE sessions >= 2 AND NOT EXISTS (
    FROM purchases l WHERE l.customer_id = v.customer_id AND l.product_id = v.product_id
        AND quantity > 0 AND purchase_date BETWEEN first_view::DATE AND DATE '2024-06-30'
)
"""

SUBSTITUTE_PRODUCTS = f"""
WITH {CLEAN_TABLES},
listed AS (SELECT product_id, min(category) AS category FROM products GROUP BY ALL),
bought AS (
    SELECT customer_id, product_id, purchase_date AS day, sum(quantity) AS units FROM clean_purchases
    WHERE quantity > 0 GROUP BY ALL
),
chosen AS (
    SELECT customer_id, day, category, first(product_id ORDER BY units DESC, product_id) AS substitute
    FROM bought JOIN listed USING (product_id) GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, substitute)::INT AS rank,
    substitute, count(*) AS switches
FROM (SELECT DISTINCT customer_id, product_id, view_timestamp::DATE AS day FROM browsing)
ANTI JOIN bought USING (customer_id, product_id, day)
JOIN listed USING (product_id) JOIN chosen USING (customer_id, day, category)
GROUP BY product_id, substitute QUALIFY rank <= 3
"""

DAILY_ENGAGEMENT = """
WITH activity AS (
    SELECT customer_id, view_timestamp::DATE AS day, 'view' AS kind FROM browsing
    UNION SELECT customer_id, purchase_date, 'sale' FROM purchases WHERE quantity > 0
)
SELECT activity_date,
    count(DISTINCT customer_id) FILTER (day = activity_date AND kind = 'view') AS viewers,
    count(DISTINCT customer_id) FILTER (day = activity_date AND kind = 'sale') AS buyers,
    count(DISTINCT customer_id) FILTER (day = activity_date) AS daily_active,
    count(DISTINCT customer_id) FILTER (day > activity_date - 7) AS weekly_active,
    count(DISTINCT customer_id) AS monthly_active, daily_active / nullif(monthly_active, 0) AS stickiness
FROM (SELECT DATE '2024-04-01' + range::INT AS activity_date FROM range(91))
    LEFT JOIN activity ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
"""

STITCH_ANONYMOUS_VIEWS = """
SELECT v.*,
    coalesce(v.customer_id, first(g.customer_id ORDER BY
        abs(epoch_us(g.view_timestamp) - epoch_us(v.view_timestamp)), g.view_timestamp, g.customer_id
    )) AS resolved_customer_id,
    CASE WHEN v.customer_id NOT NULL THEN 'given' WHEN resolved_customer_id NOT NULL THEN 'stitched'
        ELSE 'anonymous' END AS id_source
FROM browsing v LEFT JOIN (FROM browsing WHERE customer_id NOT NULL AND view_timestamp NOT NULL) g
    ON g.session_id = if(v.customer_id IS NULL AND v.view_timestamp NOT NULL, v.session_id, NULL)
GROUP BY v.session_id, v.customer_id, v.product_id, v.view_timestamp
"""
