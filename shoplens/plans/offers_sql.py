"""DuckDB reference queries for :mod:`shoplens.plans.offers`."""

from shoplens.plans.products_sql import CATEGORY_POPULARITY, TOP_PRODUCTS
from shoplens.plans.shop_sql import BASKETS, CLEAN_TABLES

CUSTOMER_PRODUCTS = "SELECT DISTINCT customer_id, product_id FROM purchases"

BROWSED_CATEGORIES = """
SELECT DISTINCT customer_id, category FROM browsing JOIN products USING (product_id) WHERE category IS NOT NULL
"""

RECOMMEND_FROM_PAIRS = f"""
WITH {CLEAN_TABLES}, {BASKETS}
SELECT customer_id, recommended_product, product_name, category, pair_count
FROM owned o JOIN partners ON base_product = o.product_id
LEFT JOIN clean_products p ON p.product_id = recommended_product
WHERE NOT EXISTS (FROM owned x WHERE x.customer_id = o.customer_id AND x.product_id = recommended_product)
"""

RECOMMEND_FROM_BROWSING = f"""
SELECT customer_id, product_id, product_name, category, times_bought
FROM ({BROWSED_CATEGORIES}) JOIN ({CATEGORY_POPULARITY}) USING (category)
ANTI JOIN purchases USING (customer_id, product_id)
"""

RECOMMEND_UNPURCHASED_CATEGORIES = f"""
SELECT customer_id, product_id, product_name, category, times_bought
FROM ({BROWSED_CATEGORIES}) JOIN ({CATEGORY_POPULARITY}) USING (category)
ANTI JOIN (SELECT customer_id, category FROM purchases JOIN products USING (product_id)) USING (customer_id, category)
"""

RECOMMEND_FROM_BROWSING_TOP = f"""
SELECT *, row_number() OVER (
    PARTITION BY customer_id ORDER BY times_bought DESC, product_id, category, product_name NULLS FIRST
)::INT AS rank
FROM ({RECOMMEND_FROM_BROWSING}) WHERE customer_id IS NOT NULL QUALIFY rank <= 10
"""

MULTI_HOP_RECOMMENDATIONS = f"""
WITH RECURSIVE {BASKETS},
routes AS (
    SELECT customer_id, product_id, 0 AS hops FROM owned WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT customer_id, recommended_product, hops + 1 FROM routes JOIN partners ON base_product = product_id
    WHERE hops < 3
),
shortest AS (
    SELECT customer_id, product_id, hops, count(*) AS paths FROM routes GROUP BY customer_id, product_id, hops
    QUALIFY hops = min(hops) OVER (PARTITION BY customer_id, product_id)
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY hops, paths DESC, product_id)::INT AS rank,
    product_id, hops, paths
FROM shortest WHERE hops > 0 QUALIFY rank <= 20
"""

BLENDED_RECOMMENDATIONS = f"""
WITH known AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
candidates AS (
    SELECT customer_id, recommended_product AS product_id, pair_count AS score, 1 AS preference
    FROM ({RECOMMEND_FROM_PAIRS})
    UNION ALL
    SELECT customer_id, product_id, times_bought, 2 FROM ({RECOMMEND_FROM_BROWSING})
    UNION ALL
    SELECT customer_id, best.product_id, best.total_sold, 3
    FROM (SELECT customer_id, unnest((SELECT list(t) FROM ({TOP_PRODUCTS}) t)) AS best FROM known)
),
offers AS (
    FROM candidates SEMI JOIN known USING (customer_id) ANTI JOIN purchases USING (customer_id, product_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id, product_id ORDER BY preference, score DESC) = 1
)
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY preference, score DESC, product_id)::INT AS rank,
    product_id, ['pairs', 'browsing', 'best_seller'][preference] AS source, score
FROM offers QUALIFY rank <= 10
"""

OFFER_COVERAGE = f"""
WITH exposure AS (
    SELECT source, product_id, count(*) AS shown FROM ({BLENDED_RECOMMENDATIONS}) GROUP BY product_id, ROLLUP (source)
)
SELECT source, sum(shown)::BIGINT AS offers, count(*) AS num_products,
    count(*) FILTER (product_id IN (SELECT product_id FROM products)) AS listed_products,
    max(shown) / sum(shown) AS top_product_share, sum(shown) * sum(shown) / sum(shown * shown) AS effective_products,
    count(*) FILTER (product_id IN (SELECT product_id FROM products))
        / (SELECT nullif(count(DISTINCT product_id), 0) FROM products) AS catalogue_share
FROM exposure GROUP BY source
"""

PAIR_OFFER_BACKTEST = f"""
WITH lines AS (FROM purchases WHERE quantity > 0 AND COLUMNS(*) IS NOT NULL),
history AS (FROM lines WHERE purchase_date <= DATE '2024-05-31'),
bought AS (SELECT DISTINCT customer_id, product_id FROM history),
links AS (WITH purchases AS (FROM history), {BASKETS} FROM partners),
targets AS (
    SELECT DISTINCT customer_id, product_id, true AS is_target
    FROM lines SEMI JOIN bought USING (customer_id) ANTI JOIN history USING (customer_id, product_id)
    WHERE purchase_date <= DATE '2024-06-30'
),
ranked AS (
    SELECT customer_id, recommended_product AS product_id,
        row_number() OVER (PARTITION BY customer_id ORDER BY sum(pair_count) DESC, recommended_product) AS place
    FROM bought o JOIN links ON base_product = o.product_id
    WHERE NOT EXISTS (FROM bought x WHERE x.customer_id = o.customer_id AND x.product_id = recommended_product)
    GROUP BY customer_id, recommended_product
),
judged AS (
    SELECT k, customer_id, wanted, count(*) FILTER (place <= k) AS made, count(is_target) FILTER (place <= k) AS found
    FROM (SELECT customer_id, count(*) AS wanted, unnest([1, 5, 10]) AS k FROM targets GROUP BY customer_id)
    LEFT JOIN (FROM ranked LEFT JOIN targets USING (customer_id, product_id)) USING (customer_id) GROUP BY ALL
)
SELECT k, count(customer_id) AS num_customers, coalesce(sum(made), 0)::BIGINT AS offers,
    coalesce(sum(found), 0)::BIGINT AS hits, avg((found > 0)::INT) AS hit_rate, avg(found / wanted) AS mean_recall
FROM (SELECT unnest([1, 5, 10]) AS k) LEFT JOIN judged USING (k) GROUP BY k
"""

_OLD_LISTS, _NEW_LISTS = (f"""
    WITH purchases AS (FROM main.purchases WHERE coalesce(purchase_date <= DATE '{day}', true)),
    browsing AS (FROM main.browsing WHERE coalesce(view_timestamp::DATE <= DATE '{day}', true))
    FROM ({BLENDED_RECOMMENDATIONS})""" for day in ("2024-06-23", "2024-06-30"))

OFFER_CHANGE_FEED = f"""
WITH served AS ({_OLD_LISTS}), wanted AS ({_NEW_LISTS})
SELECT customer_id, product_id,
    CASE WHEN x.rank IS NULL THEN 'insert' WHEN y.rank IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    x.rank AS old_rank, x.source AS old_source, y.rank AS new_rank, y.source AS new_source
FROM served x FULL JOIN wanted y USING (customer_id, product_id)
WHERE x.rank IS DISTINCT FROM y.rank OR x.source <> y.source
"""
