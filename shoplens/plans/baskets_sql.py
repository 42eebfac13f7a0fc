"""DuckDB reference queries for :mod:`shoplens.plans.baskets`."""

from shoplens.plans.shop_sql import BASKETS

BASKET_ITEMS = f"WITH {BASKETS} FROM items"

PAIR_COUNTS = f"""
WITH {BASKETS}
SELECT base_product AS prod_a, recommended_product AS prod_b, pair_count FROM pairs WHERE prod_a < prod_b
"""

FREQUENT_PAIRS = f"WITH {BASKETS} FROM partners"

ASSOCIATION_RULES = f"""
WITH {BASKETS},
rules AS (
    SELECT base_product AS antecedent, recommended_product AS consequent, pair_count, x.baskets AS with_antecedent,
        y.baskets AS with_consequent, (SELECT count(DISTINCT purchase_id) FROM items) AS total
    FROM pairs JOIN item_counts x ON x.product_id = base_product
    JOIN item_counts y ON y.product_id = recommended_product
)
SELECT antecedent, consequent, pair_count, pair_count / total AS support, pair_count / with_antecedent AS confidence,
    confidence / (with_consequent / total) AS lift
FROM rules
WHERE pair_count >= 5 AND 10 * pair_count >= with_antecedent AND pair_count * total > with_antecedent * with_consequent
"""

CATEGORY_RULES = f"""
WITH lines AS (
    SELECT purchase_id, quantity, (SELECT min(category) FROM products p WHERE p.product_id = l.product_id) AS category
    FROM purchases l
),
purchases AS (SELECT purchase_id, category AS product_id, quantity FROM lines)
FROM ({ASSOCIATION_RULES})
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {BASKETS},
held AS (
    SELECT purchase_id, [product_id] AS members FROM items
    UNION ALL
    SELECT purchase_id, list_append(held.members, product_id) FROM held JOIN items USING (purchase_id)
    WHERE product_id > held.members[-1] AND len(held.members) < 5
    QUALIFY count(*) OVER (PARTITION BY held.members, product_id) >= 10
)
SELECT array_to_string(members, ',') AS itemset, len(members)::INT AS num_items, count(*) AS baskets
FROM held WHERE len(members) > 1 GROUP BY members
"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE {BASKETS},
links AS (
    SELECT base_product, recommended_product FROM pairs
    JOIN item_counts x ON x.product_id = base_product JOIN item_counts y ON y.product_id = recommended_product
    WHERE pair_count >= 3 AND 50 * pair_count >= greatest(x.baskets, y.baskets)
),
reach AS (
    SELECT product_id, product_id AS relative FROM item_counts
    UNION
    SELECT product_id, recommended_product FROM reach JOIN links ON base_product = relative
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size FROM reach GROUP BY ALL
"""
