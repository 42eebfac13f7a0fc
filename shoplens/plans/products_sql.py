"""DuckDB SQL equivalents of the jobs in :mod:`shoplens.plans.products`."""

from shoplens.plans.shop_sql import CLEAN_TABLES, SALES

TOP_PRODUCTS = f"""
WITH {SALES}
SELECT product_id, product_name, sum(quantity)::BIGINT AS total_sold FROM product_sales
GROUP BY ALL ORDER BY total_sold DESC, product_id, product_name NULLS FIRST LIMIT 10
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {SALES}
SELECT category, product_id, product_name, sum(quantity)::BIGINT AS total_sold, row_number() OVER (
    PARTITION BY category ORDER BY sum(quantity) DESC, product_id, product_name NULLS FIRST
)::INT AS rank
FROM product_sales GROUP BY category, product_id, product_name QUALIFY rank <= 10
"""

CATEGORY_POPULARITY = f"""
WITH {CLEAN_TABLES}
SELECT category, product_id, product_name, count(*) AS times_bought
FROM clean_purchases JOIN clean_products USING (product_id) GROUP BY ALL
"""

CATEGORY_MONTHLY_REVENUE = f"""
WITH {SALES},
spread AS (
    SELECT category, purchase_date, amount,
        unnest(generate_series(DATE '2023-07-01', DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS sales_month
    FROM product_sales WHERE purchase_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'
),
monthly AS (
    SELECT category, sales_month, sum(if(date_trunc('month', purchase_date) = sales_month, amount, 0)) AS earned
    FROM spread GROUP BY ALL
)
SELECT category, sales_month, earned::DOUBLE AS revenue,
    (earned - lag(earned) OVER months)::DOUBLE / nullif(lag(earned) OVER months, 0)::DOUBLE AS growth_rate,
    earned::DOUBLE / nullif(sum(earned) OVER (PARTITION BY sales_month), 0)::DOUBLE AS month_share,
    (sum(earned) OVER months)::DOUBLE AS running_revenue
FROM monthly WINDOW months AS (PARTITION BY category ORDER BY sales_month)
"""

PRODUCT_ABC_CLASSES = f"""
WITH {SALES},
ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(earned) OVER best AS so_far, sum(earned) OVER () AS total
    FROM (SELECT product_id, sum(amount) AS earned FROM product_sales GROUP BY ALL) WHERE earned > 0
    WINDOW best AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, earned::DOUBLE AS revenue, revenue_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN (so_far - earned) * 100 < total * 80 THEN 'A' WHEN (so_far - earned) * 100 < total * 95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
"""

PRODUCT_RETURN_RATES = f"""
WITH {CLEAN_TABLES},
per_basket AS (
    SELECT purchase_id, product_id, sum(greatest(quantity, 0)) AS sold, -sum(least(quantity, 0)) AS returned
    FROM clean_purchases WHERE purchase_id IS NOT NULL AND product_id IS NOT NULL AND quantity <> 0 GROUP BY ALL
)
SELECT product_id, sum(sold)::BIGINT AS units_sold, sum(least(sold, returned))::BIGINT AS units_returned,
    (sum(returned) - units_returned)::BIGINT AS unmatched_returns, units_returned / nullif(units_sold, 0) AS return_rate
FROM per_basket GROUP BY product_id
"""

PRICE_HISTORY = """
WITH changes AS (
    SELECT product_id, changed_at, arg_max(c.price, change_id) AS price FROM price_changes c
    WHERE c.price IS NOT NULL GROUP BY ALL
),
starts AS (FROM changes QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY changed_at))
SELECT product_id, (row_number() OVER timeline)::INT AS version, price, changed_at AS valid_from,
    lead(changed_at) OVER timeline AS valid_to
FROM starts WINDOW timeline AS (PARTITION BY product_id ORDER BY changed_at)
"""

PRICE_CHANGE_IMPACT = f"""
WITH {CLEAN_TABLES},
changes AS (
    SELECT product_id, changed_at::DATE + (changed_at > changed_at::DATE)::INT AS day,
        last(price ORDER BY changed_at, change_id) AS new_price,
        lag(new_price) OVER (PARTITION BY product_id ORDER BY day) AS old_price
    FROM price_changes WHERE price IS NOT NULL GROUP BY product_id, day QUALIFY new_price IS DISTINCT FROM old_price
),
measured AS (
    SELECT c.product_id, c.day, (new_price - old_price)::DOUBLE / old_price::DOUBLE AS step,
        sum(if(purchase_date < c.day, quantity, 0)) AS earlier, sum(if(purchase_date >= c.day, quantity, 0)) AS later
    FROM changes c LEFT JOIN clean_purchases l
        ON l.product_id = c.product_id AND quantity > 0 AND purchase_date BETWEEN c.day - 14 AND c.day + 13
    WHERE new_price > 0 AND old_price > 0 AND c.day BETWEEN DATE '2023-07-15' AND DATE '2024-06-17'
        AND NOT EXISTS (FROM changes o WHERE o.product_id = c.product_id AND abs(o.day - c.day) BETWEEN 1 AND 14)
    GROUP BY ALL
)
SELECT category, if(step < 0, 'cut', 'rise') AS direction, count(*) AS changes, avg(step) AS price_change,
    sum(earlier)::BIGINT AS units_before, sum(later)::BIGINT AS units_after,
    (units_after - units_before) / nullif(units_before, 0) AS unit_change, unit_change / price_change AS elasticity,
    sqrt(greatest(units_after, 1) * (units_before + units_after)::DOUBLE / nullif(units_before, 0) ** 3)
        / abs(price_change) AS elasticity_error
FROM measured JOIN (SELECT product_id, min(category) AS category FROM products GROUP BY ALL) USING (product_id)
GROUP BY category, direction
"""

PRODUCT_VIEWS_IN_WINDOW = f"""
WITH {CLEAN_TABLES}
SELECT product_id, count(*) AS views FROM clean_browsing
WHERE view_timestamp::DATE BETWEEN DATE '2024-06-24' AND DATE '2024-06-30' GROUP BY ALL
"""

TRENDING_PRODUCTS = f"""
WITH {CLEAN_TABLES},
counts AS (
    SELECT product_id, count(*) FILTER (view_timestamp >= DATE '2024-06-24') AS views_recent,
        count(*) FILTER (view_timestamp < DATE '2024-06-24') AS views_past
    FROM clean_browsing WHERE view_timestamp::DATE BETWEEN DATE '2024-06-17' AND DATE '2024-06-30' GROUP BY ALL
)
SELECT product_id, views_recent, views_past, product_name, category, price,
    views_recent - views_past AS view_difference, view_difference / nullif(views_past, 0) AS growth_rate
FROM counts LEFT JOIN clean_products USING (product_id) ORDER BY view_difference DESC
"""

TRENDING_HISTORY = f"""
WITH {CLEAN_TABLES},
aged AS (
    SELECT product_id, view_timestamp::DATE AS view_date, unnest(range(14))::INT AS age FROM clean_browsing
    WHERE product_id IS NOT NULL
),
counts AS (
    SELECT view_date + age AS as_of, product_id, count(*) FILTER (age < 7) AS views_recent,
        count(*) FILTER (age >= 7) AS views_past, views_recent - views_past AS view_difference
    FROM aged WHERE as_of BETWEEN DATE '2024-04-14' AND DATE '2024-06-30' GROUP BY as_of, product_id
)
SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY view_difference DESC, product_id)::INT AS rank,
    product_id, views_recent, views_past, view_difference, view_difference / nullif(views_past, 0) AS growth_rate
FROM counts WHERE view_difference > 0 QUALIFY rank <= 10
"""
