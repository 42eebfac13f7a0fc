"""Common table expressions (CTEs) over the raw tables, shared by the SQL queries."""

AGE_BRACKET = """CASE WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
    WHEN age BETWEEN 36 AND 50 THEN '36-50' ELSE 'unclassified' END"""

CLEAN_TABLES = """
clean_customers AS (SELECT * REPLACE (coalesce(age, -1) AS age) FROM (SELECT DISTINCT * FROM customers)),
clean_products AS (
    SELECT * REPLACE (coalesce(price, 0)::DECIMAL(12, 2) AS price) FROM (SELECT DISTINCT * FROM products)
),
clean_purchases AS (SELECT * REPLACE (coalesce(quantity, 0) AS quantity) FROM (SELECT DISTINCT * FROM purchases)),
clean_browsing AS (SELECT DISTINCT * FROM browsing)"""

SALES = f"""{CLEAN_TABLES},
product_sales AS (
    SELECT *, quantity * price::DECIMAL(25, 2) AS amount
    FROM clean_purchases JOIN clean_products USING (product_id) WHERE quantity > 0
),
sales AS (SELECT *, {AGE_BRACKET} AS age_bracket FROM product_sales JOIN clean_customers USING (customer_id)),
buyers AS (SELECT customer_id, name, sum(amount) AS revenue FROM sales GROUP BY ALL)"""

BASKETS = """
items AS (
    SELECT DISTINCT purchase_id, product_id FROM purchases
    WHERE quantity > 0 AND purchase_id IS NOT NULL AND product_id IS NOT NULL
),
item_counts AS (SELECT product_id, count(*) AS baskets FROM items GROUP BY ALL),
pairs AS (
    SELECT x.product_id AS base_product, y.product_id AS recommended_product, count(*) AS pair_count
    FROM items x JOIN items y ON x.purchase_id = y.purchase_id AND x.product_id <> y.product_id GROUP BY ALL
),
partners AS (
    SELECT *, row_number() OVER (PARTITION BY base_product ORDER BY pair_count DESC, recommended_product)::INT AS rank
    FROM pairs QUALIFY rank <= 5
),
owned AS (SELECT DISTINCT customer_id, product_id FROM purchases)"""
