"""DuckDB reference queries for :mod:`shoplens.plans.batch`."""

from shoplens.plans import (
    customers_sql,
    offers_sql,
    products_sql,
    quality_sql,
    segments_sql,
)
from shoplens.plans.loading_sql import PARSED_FEEDS

_REVENUE_CENTS = "revenue_generated::DECIMAL(30, 2) * 100"

BATCH_RESUME_AND_PUBLISH = " UNION ALL ".join(
    f"""
SELECT '{dataset}' AS dataset, count(*) AS row_count, coalesce(sum({measure}), 0)::BIGINT AS control_total
FROM ({query})"""
    for dataset, query, measure in (
        ("purchases_per_segment", segments_sql.CUSTOMER_SEGMENTATION, "total_quantity"),
        ("top10_products", products_sql.TOP_PRODUCTS, "total_sold"),
        ("top10_per_category", products_sql.TOP_PRODUCTS_PER_CATEGORY, "total_sold"),
        ("trending_products", products_sql.TRENDING_PRODUCTS, "views_recent"),
        ("revenue_per_customer", customers_sql.CUSTOMER_LIFETIME_VALUE, _REVENUE_CENTS),
        ("top5perc_clv", customers_sql.CLV_TOP_PERCENT, _REVENUE_CENTS),
        ("rec_freq_together", offers_sql.RECOMMEND_FROM_PAIRS, "pair_count"),
        ("rec_browsing", offers_sql.RECOMMEND_FROM_BROWSING, "times_bought"),
    )
)

BATCH_RUN = f"WITH {PARSED_FEEDS} {BATCH_RESUME_AND_PUBLISH}"

_NULLIFY_DELETED_CUSTOMERS = (
    "REPLACE (if(customer_id IN (FROM deleted), NULL, customer_id) AS customer_id)"
)

REPAIR_AND_REPORT = f"""
WITH {quality_sql.DELETED_ACCOUNTS},
sound AS (FROM purchases EXCEPT SELECT * EXCLUDE (copies, reasons) FROM ({quality_sql.PURCHASE_QUARANTINE})),
merged AS (SELECT * EXCLUDE (versions) FROM ({quality_sql.RESOLVE_CUSTOMER_CONFLICTS})),
views AS (SELECT DISTINCT * FROM browsing),
crawlers AS (
    SELECT session_id FROM views WHERE view_timestamp NOT NULL
    GROUP BY session_id, date_trunc('minute', view_timestamp) HAVING count(*) >= 20
)
FROM (
    WITH customers AS (FROM merged ANTI JOIN deleted USING (customer_id)),
    purchases AS (SELECT * {_NULLIFY_DELETED_CUSTOMERS} FROM sound),
    browsing AS (SELECT * {_NULLIFY_DELETED_CUSTOMERS} FROM views ANTI JOIN crawlers USING (session_id))
    {BATCH_RESUME_AND_PUBLISH}
    UNION ALL SELECT 'customers', count(*), count(DISTINCT customer_id) FROM customers
    UNION ALL SELECT 'purchases', count(*), count(DISTINCT customer_id) FROM purchases
    UNION ALL SELECT 'browsing', count(*), count(DISTINCT customer_id) FROM browsing
)
"""
