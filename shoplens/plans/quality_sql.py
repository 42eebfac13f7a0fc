"""DuckDB SQL equivalents of the jobs in :mod:`shoplens.plans.quality`."""

from shoplens.plans.loading_sql import SPLIT_LINES, TYPED_FIELDS
from shoplens.plans.shop_sql import AGE_BRACKET, CLEAN_TABLES
from shoplens.sources.schemas import COLUMNS, EVENT_TIME_COLUMNS, MAIN_TABLES

_KEYS = {"customers": "customer_id", "products": "product_id"}

DATA_QUALITY_REPORT = "\nUNION ALL ".join(
    [
        """SELECT 'purchases' AS table_name, 'non_positive' AS check_name, 'quantity' AS column_name,
        count(*) AS failing_rows FROM purchases WHERE quantity <= 0""",
        *(
            f"""SELECT '{table}', 'duplicate_rows', '*',
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) FROM {table}"""
            for table in MAIN_TABLES
        ),
        *(
            f"""SELECT '{table}', 'conflicting_keys', '{key}', count({key}) - count(DISTINCT {key})
            FROM (SELECT DISTINCT * FROM {table})"""
            for table, key in _KEYS.items()
        ),
        *(
            f"SELECT '{table}', 'null_values', '{column}', count(*) FROM {table} WHERE {column} IS NULL"
            for table in MAIN_TABLES
            for column in COLUMNS[table]
        ),
        *(
            f"""SELECT '{fact}', 'orphan_keys', '{key}', count({key}) FROM {fact} ANTI JOIN {dimension} USING ({key})"""
            for fact in ("purchases", "browsing")
            for dimension, key in _KEYS.items()
        ),
    ]
)

_DAILY_ROWS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, day::DATE AS day, count({time_col}) AS num_rows,
    num_rows - count(DISTINCT t) FILTER ({time_col} IS NOT NULL) AS repeated_rows,
    count({time_col}) FILTER ({" OR ".join(f"{column} IS NULL" for column in COLUMNS[table])}) AS incomplete_rows
FROM generate_series(DATE '2024-03-04', DATE '2024-06-30', INTERVAL 1 DAY) days(day)
LEFT JOIN {table} t ON {time_col}::DATE = day::DATE GROUP BY day"""
    for table, time_col in EVENT_TIME_COLUMNS.items()
)

DAILY_FEED_HEALTH = f"""
WITH daily AS ({_DAILY_ROWS}),
compared AS (
    SELECT d.*, median(e.num_rows) AS usual_rows
    FROM daily d
    LEFT JOIN daily e ON e.table_name = d.table_name AND d.day - e.day IN (7, 14, 21, 28) AND e.num_rows > 0
    WHERE d.day >= DATE '2024-04-01' GROUP BY ALL
)
SELECT *, CASE WHEN num_rows = 0 THEN 'missing' WHEN usual_rows IS NULL THEN 'unknown'
    WHEN 2 * num_rows < usual_rows THEN 'low' WHEN num_rows > 2 * usual_rows THEN 'high' ELSE 'ok' END AS status
FROM compared
"""

_FIRST_BAD_COLUMN = {
    table: " ".join(
        f"WHEN fields[{position}] IS NOT NULL AND {field} IS NULL THEN '{column}'"
        for position, (column, field) in enumerate(fields.items(), start=1)
    )
    for table, fields in TYPED_FIELDS.items()
}

CSV_QUARANTINE = f"WITH {SPLIT_LINES}" + " UNION ALL ".join(f"""
SELECT line_id, feed, file_name, line_no, raw_line,
    CASE WHEN surplus < 0 THEN 'too_few_fields' WHEN surplus > 0 THEN 'too_many_fields' ELSE 'bad_value' END AS reason,
    CASE WHEN surplus = 0 THEN first_bad END AS bad_column
FROM (
    SELECT *, len(fields) - {len(COLUMNS[table])} AS surplus, CASE {_FIRST_BAD_COLUMN[table]} END AS first_bad
    FROM split_lines WHERE feed = '{table}'
)
WHERE surplus <> 0 OR first_bad IS NOT NULL""" for table in MAIN_TABLES)

PURCHASE_QUARANTINE = """
SELECT * FROM (
    SELECT *, concat_ws(',',
        CASE WHEN purchase_id IS NULL OR customer_id IS NULL OR product_id IS NULL THEN 'missing_id' END,
        CASE WHEN customer_id IS NOT NULL AND NOT EXISTS (FROM customers c WHERE c.customer_id = l.customer_id)
            THEN 'unknown_customer' END,
        CASE WHEN product_id IS NOT NULL AND NOT EXISTS (FROM products p WHERE p.product_id = l.product_id)
            THEN 'unknown_product' END,
        CASE WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity' END,
        CASE WHEN purchase_date IS NULL OR purchase_date > DATE '2024-06-30' THEN 'bad_date' END,
        CASE WHEN purchase_date < (SELECT min(signup_date) FROM customers c WHERE c.customer_id = l.customer_id)
            THEN 'before_signup' END
    ) AS reasons
    FROM (SELECT *, count(*) AS copies FROM purchases GROUP BY ALL) l
)
WHERE reasons <> ''
"""

CRAWLER_QUARANTINE = f"""
WITH {CLEAN_TABLES},
paced AS (
    SELECT *, date_trunc('minute', view_timestamp) AS tick, count(*) OVER (PARTITION BY session_id, tick) AS pace
    FROM clean_browsing WHERE session_id IS NOT NULL AND view_timestamp IS NOT NULL
)
SELECT session_id, min(view_timestamp) AS started_at, count(DISTINCT tick) AS active_minutes, count(*) AS views,
    max(pace) AS peak_pace
FROM paced GROUP BY session_id HAVING peak_pace > 20
"""

RESOLVE_CUSTOMER_CONFLICTS = """
SELECT customer_id,
    first(name ORDER BY c.signup_date DESC NULLS LAST, c.name DESC) FILTER (c.name IS NOT NULL) AS name,
    first(age ORDER BY c.signup_date DESC NULLS LAST, c.age DESC) FILTER (c.age <> -1) AS age,
    first(city ORDER BY c.signup_date DESC NULLS LAST, c.city DESC) FILTER (c.city IS NOT NULL) AS city,
    min(signup_date) AS signup_date, count(*) AS versions
FROM (SELECT DISTINCT * FROM customers) c WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

IMPUTE_MISSING_AGES = f"""
WITH people AS (
    SELECT customer_id, city, CASE WHEN age BETWEEN 1 AND 110 THEN age END AS usable
    FROM (SELECT DISTINCT * FROM customers)
),
medians AS (
    SELECT *, quantile_disc(usable, 0.5) OVER () AS overall,
        CASE WHEN city IS NOT NULL THEN quantile_disc(usable, 0.5) OVER (PARTITION BY city) END AS of_city
    FROM people
),
filled AS (
    SELECT customer_id, city, coalesce(usable, of_city, overall, -1) AS age,
        CASE WHEN usable IS NOT NULL THEN 'given' WHEN of_city IS NOT NULL THEN 'city'
            WHEN overall IS NOT NULL THEN 'overall' ELSE 'none' END AS age_source
    FROM medians
)
SELECT *, {AGE_BRACKET} AS age_bracket FROM filled
"""

DUPLICATE_ACCOUNT_GROUPS = """
WITH RECURSIVE people AS (
    SELECT DISTINCT customer_id, age, trim(regexp_replace(lower(city), ' +', ' ', 'g'), ' ') AS town,
        trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') AS person
    FROM customers WHERE age > 0 AND town <> '' AND person <> ''
),
close AS (
    SELECT x.customer_id AS a, y.customer_id AS b FROM people x JOIN people y USING (age, town)
    WHERE a <> b AND CASE length(x.person) - length(y.person)
        WHEN 0 THEN len(list_filter(range(1, length(x.person) + 1), lambda i: x.person[i] <> y.person[i])) <= 1
        WHEN 1 THEN y.person IN list_transform(range(length(x.person)), lambda i: x.person[:i] || x.person[i + 2:])
    END
),
links AS (SELECT a, b FROM close UNION SELECT b, a FROM close),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
SELECT a AS customer_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a
"""

DELETED_ACCOUNTS = """deleted AS (
    SELECT customer_id FROM customer_updates GROUP BY customer_id HAVING last(is_deleted ORDER BY changed_at, update_id)
)"""

ERASE_DELETED_CUSTOMERS = f"WITH {CLEAN_TABLES}, {DELETED_ACCOUNTS}" + " UNION ALL ".join(
    f"""
SELECT '{table.removeprefix("clean_")}' AS table_name, count(d.customer_id) AS erased_rows, 0::BIGINT AS missed_rows,
    count(*) - {dropped_count} AS stored_rows
FROM {table} t LEFT JOIN deleted d ON d.customer_id = t.customer_id"""
    for table, dropped_count in (
        ("clean_customers", "erased_rows"),
        ("customer_updates", "erased_rows"),
        ("clean_purchases", 0),
        ("clean_browsing", 0),
    )
)

REVENUE_RECONCILIATION = f"""
WITH {CLEAN_TABLES},
lines AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line,
        row_number() OVER (PARTITION BY purchase_id, customer_id, product_id, purchase_date, quantity) AS copy
    FROM purchases
),
sold AS (
    SELECT line, count(*) AS sales, sum(quantity * price::DECIMAL(25, 2)) AS amount
    FROM lines JOIN clean_products USING (product_id) JOIN clean_customers USING (customer_id)
    WHERE copy = 1 AND quantity > 0 GROUP BY line
)
SELECT date_trunc('month', purchase_date)::DATE AS sales_month,
    CASE WHEN copy > 1 THEN 'duplicate' WHEN quantity < 0 THEN 'return'
        WHEN coalesce(quantity, 0) = 0 THEN 'no_quantity' WHEN listed IS NULL THEN 'unknown_product'
        WHEN customer_id IS NULL THEN 'guest' WHEN sales IS NULL THEN 'unknown_customer'
        WHEN sales > 1 THEN 'multiplied' ELSE 'counted' END AS treatment,
    count(*) AS num_lines, coalesce(sum(quantity * top::DECIMAL(25, 2)), 0)::DOUBLE AS face_value,
    coalesce(sum(amount), 0)::DOUBLE AS reported_revenue
FROM lines LEFT JOIN sold USING (line)
    LEFT JOIN (SELECT product_id AS listed, max(price) AS top FROM products GROUP BY ALL) ON listed = product_id
GROUP BY sales_month, treatment
"""
