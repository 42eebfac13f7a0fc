"""DuckDB reference queries for :mod:`shoplens.plans.customers`."""

from shoplens.plans.shop_sql import CLEAN_TABLES, SALES

CUSTOMER_LIFETIME_VALUE = f"WITH {SALES} SELECT customer_id, name, revenue::DOUBLE AS revenue_generated FROM buyers"

CLV_RANK = f"""
WITH {SALES}
SELECT customer_id, name, revenue::DOUBLE AS revenue_generated, rank() OVER (ORDER BY revenue DESC) AS clv_rank
FROM buyers
"""

CLV_TOP_PERCENT = f"{CLV_RANK} QUALIFY clv_rank <= (5 * count(*) OVER () + 99) // 100"

REVENUE_AT_SALE_PRICE = f"""
WITH {CLEAN_TABLES},
changes AS (
    SELECT product_id, changed_at, arg_max(price, change_id) AS new_price FROM price_changes
    WHERE price IS NOT NULL GROUP BY ALL
),
priced AS (
    SELECT customer_id, quantity, coalesce(highest, 0)::DECIMAL(25, 2) AS today, coalesce(new_price, today) AS paid
    FROM clean_purchases l
    LEFT JOIN (SELECT product_id, max(price) AS highest FROM products GROUP BY ALL) USING (product_id)
    ASOF LEFT JOIN changes c ON c.product_id = l.product_id AND l.purchase_date::TIMESTAMP >= c.changed_at
    WHERE quantity > 0 AND customer_id IS NOT NULL AND l.product_id IS NOT NULL
)
SELECT customer_id, count(*) AS num_lines, count(*) FILTER (paid <> today) AS repriced_lines,
    sum(quantity * paid)::DOUBLE AS revenue_at_sale, sum(quantity * today)::DOUBLE AS revenue_at_catalogue
FROM priced GROUP BY ALL
"""

CUSTOMER_PROFILE = f"""
WITH {SALES},
buying AS (
    SELECT customer_id, count(DISTINCT purchase_id) AS baskets, sum(quantity) AS units, sum(amount) AS revenue,
        min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase
    FROM product_sales GROUP BY ALL
),
favourites AS (
    SELECT customer_id, category AS top_category FROM product_sales WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(quantity) DESC, category) = 1
),
viewing AS (
    SELECT customer_id, count(*) AS views, count(DISTINCT session_id) AS sessions, max(view_timestamp) AS last_view
    FROM clean_browsing GROUP BY ALL
)
SELECT customer_id, coalesce(baskets, 0) AS baskets, coalesce(units, 0)::BIGINT AS units,
    coalesce(revenue, 0)::DOUBLE AS revenue, first_purchase, last_purchase, top_category,
    coalesce(views, 0) AS views, coalesce(sessions, 0) AS sessions, last_view
FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)
LEFT JOIN buying USING (customer_id) LEFT JOIN favourites USING (customer_id) LEFT JOIN viewing USING (customer_id)
"""

RFM_SCORES = f"""
WITH {SALES},
measures AS (
    SELECT customer_id, (DATE '2024-06-30' - max(purchase_date))::INT AS recency_days,
        count(DISTINCT purchase_id) AS frequency, sum(amount) AS spent
    FROM product_sales WHERE customer_id IS NOT NULL AND purchase_date <= DATE '2024-06-30' GROUP BY ALL
)
SELECT customer_id, recency_days, frequency, spent::DOUBLE AS monetary,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS m_score
FROM measures
"""

SIGNUP_COHORT_RETENTION = """
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(signup_date))::DATE AS cohort_month FROM customers
    WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT *, unnest(generate_series(DATE '2023-07-01', DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS activity_month
    FROM cohorts
),
active AS (
    SELECT DISTINCT customer_id, date_trunc('month', purchase_date)::DATE AS activity_month, true AS bought
    FROM purchases WHERE quantity > 0
)
SELECT cohort_month, activity_month, date_diff('month', cohort_month, activity_month)::INT AS months_since,
    count(*) AS cohort_size, count(bought) AS buyers, count(bought) / count(*) AS retention
FROM months LEFT JOIN active USING (customer_id, activity_month)
WHERE activity_month >= cohort_month GROUP BY cohort_month, activity_month
"""

COHORT_VALUE_CURVES = f"""
WITH {SALES},
members AS (
    SELECT customer_id, date_trunc('month', min(signup_date))::DATE AS cohort_month FROM customers
    WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING cohort_month >= DATE '2023-07-01'
),
months AS (
    SELECT *, unnest(generate_series(cohort_month, DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS activity_month
    FROM members
)
SELECT cohort_month, activity_month, date_diff('month', cohort_month, activity_month)::INT AS months_since,
    count(DISTINCT m.customer_id) AS cohort_size, sum(if(purchase_date >= activity_month, amount, 0))::DOUBLE revenue,
    coalesce(sum(amount), 0)::DOUBLE / cohort_size AS value_per_customer
FROM months m LEFT JOIN product_sales s
    ON s.customer_id = m.customer_id AND purchase_date BETWEEN cohort_month AND last_day(activity_month)
GROUP BY cohort_month, activity_month
"""

VALUE_TIER_MIGRATION = f"""
WITH {SALES},
tiers AS (
    SELECT customer_id, quarter(purchase_date) AS part, sum(amount) AS spent,
        1 + 5 * (rank() OVER (PARTITION BY part ORDER BY spent) - 1) // count(*) OVER (PARTITION BY part) AS tier
    FROM product_sales WHERE customer_id IS NOT NULL AND purchase_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
    GROUP BY customer_id, part
)
SELECT coalesce(x.tier, 0)::INT AS tier_before, coalesce(y.tier, 0)::INT AS tier_after, count(*) AS customers,
    coalesce(sum(x.spent), 0)::DOUBLE AS revenue_before, coalesce(sum(y.spent), 0)::DOUBLE AS revenue_after,
    count(*) / sum(count(*)) OVER (PARTITION BY tier_before) AS share_of_tier
FROM (FROM tiers WHERE part = 1) x FULL JOIN (FROM tiers WHERE part = 2) y USING (customer_id)
GROUP BY tier_before, tier_after
"""

REVENUE_BRIDGE = f"""
WITH {SALES},
aged AS (
    SELECT *, date_diff('month', purchase_date, sales_month) AS months_ago
    FROM (
        SELECT *, unnest(generate_series(DATE '2023-07-01', DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS sales_month
        FROM product_sales WHERE customer_id IS NOT NULL
    )
),
compared AS (
    SELECT sales_month, customer_id, sum(amount) FILTER (months_ago = 0) AS spent,
        sum(amount) FILTER (months_ago = 1) AS earlier, max(months_ago) AS tenure
    FROM aged GROUP BY ALL
)
SELECT sales_month,
    CASE WHEN spent IS NULL THEN 'lost' WHEN tenure = 0 THEN 'new' WHEN earlier IS NULL THEN 'returning'
        WHEN spent > earlier THEN 'expansion' WHEN spent < earlier THEN 'contraction' ELSE 'steady' END AS movement,
    count(*) AS customers, sum(coalesce(spent, 0) - coalesce(earlier, 0))::DOUBLE AS revenue_change
FROM compared WHERE coalesce(spent, earlier) IS NOT NULL GROUP BY ALL
"""

BUY_AGAIN_REMINDERS = """
WITH gaps AS (
    SELECT *, purchase_date - lag(purchase_date) OVER (PARTITION BY customer_id, product_id ORDER BY purchase_date) gap
    FROM (
        SELECT DISTINCT customer_id, product_id, purchase_date FROM purchases
        WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL AND purchase_date <= DATE '2024-06-30'
    )
),
regulars AS (
    SELECT customer_id, product_id, count(*) AS purchase_days, max(purchase_date) AS last_purchase,
        quantile_disc(gap, 0.5)::INT AS typical_gap
    FROM gaps GROUP BY ALL HAVING count(*) >= 3
)
SELECT *, last_purchase + typical_gap AS due_date, due_date <= DATE '2024-06-30' AS is_due FROM regulars
"""

APPROX_SIMILAR_CUSTOMERS = """
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS size
    FROM (SELECT DISTINCT customer_id, product_id FROM purchases WHERE quantity > 0) WHERE COLUMNS(*) IS NOT NULL
    QUALIFY size >= 5
)
SELECT x.customer_id AS customer_a, y.customer_id AS customer_b, count(*) AS shared_products,
    count(*) / (min(x.size + y.size) - count(*)) AS similarity
FROM bought x JOIN bought y ON x.product_id = y.product_id AND x.customer_id < y.customer_id
GROUP BY ALL HAVING similarity >= 0.5
"""
