"""Data quality checks for inconsistencies that cleaning does not remove. All functions take raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    date_add,
    inline,
    lit,
    nullifzero,
    percentile,
    struct,
    weekday,
    when,
    zeroifnull,
)

from shoplens.functions.dates import Period, day_of
from shoplens.functions.nulls import all_not_null
from shoplens.primitives.joins import lookup, union_all
from shoplens.sources.schemas import EVENT_TIME_COLUMNS
from shoplens.sources.workspace import materialize

DIMENSION_KEYS = {"customers": "customer_id", "products": "product_id"}


def data_quality_report(
    customers: DataFrame, products: DataFrame, purchases: DataFrame, browsing: DataFrame
) -> DataFrame:
    """Return ``failing_rows`` for every table, check and column, including checks with no failures.

    The checks are ``duplicate_rows`` (extra identical rows), ``conflicting_keys`` (extra distinct rows with the same
    id), ``null_values``, ``non_positive`` (quantities) and ``orphan_keys`` (ids missing from their dimension table).
    """
    tables = {
        "customers": customers,
        "products": products,
        "purchases": purchases,
        "browsing": browsing,
    }
    reports = [_run_row_checks(name, df) for name, df in tables.items()]
    for dimension, key in DIMENSION_KEYS.items():
        dimension_ids = tables[dimension].select(key).distinct()
        for fact in ("purchases", "browsing"):
            orphans = (
                tables[fact]
                .filter(all_not_null(key))
                .groupBy(key)
                .count()
                .join(dimension_ids, key, "anti")
            )
            reports.append(
                _build_check_report(
                    fact, orphans, {("orphan_keys", key): F.sum("count")}
                )
            )
    return union_all(reports)


def audit_purchases(
    purchases: DataFrame, customers: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Return each distinct purchase row with its number of ``copies`` and its validation failure ``reasons``.

    ``reasons`` is a comma-separated list of the failed rules, and is empty for a valid row.
    """
    signups = customers.groupBy("customer_id").agg(
        F.min("signup_date").alias("signup"), lit(True).alias("known")
    )
    # Unknown products are usually few enough to broadcast; joining the full catalogue would shuffle the lines.
    listing_counts = products.groupBy("product_id").count()
    purchased_products = (
        purchases.select("product_id")
        .distinct()
        .join(listing_counts, "product_id", "left")
    )
    unknown_products = materialize(
        purchased_products.filter(~all_not_null("count")).select(
            "product_id", lit(True).alias("unlisted")
        )
    )
    lines = purchases.groupBy(*purchases.columns).agg(count("*").alias("copies"))
    rules = {
        "missing_id": ~all_not_null("purchase_id", "customer_id", "product_id"),
        "unknown_customer": all_not_null("customer_id") & ~all_not_null("known"),
        "unknown_product": all_not_null("unlisted"),
        "bad_quantity": ~all_not_null("quantity") | (col("quantity") <= 0),
        "bad_date": ~all_not_null("purchase_date") | (col("purchase_date") > as_of),
        "before_signup": col("purchase_date") < col("signup"),
    }
    reasons = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    enriched_lines = lookup(
        lookup(lines, signups, "customer_id", "left"),
        unknown_products,
        "product_id",
        "left",
    )
    return enriched_lines.select(*purchases.columns, "copies", reasons.alias("reasons"))


def daily_feed_health(
    purchases: DataFrame,
    browsing: DataFrame,
    period: Period,
    lookback_weeks: int = 4,
    factor: float = 2,
) -> DataFrame:
    """Return total, duplicate and incomplete row counts and a ``status`` for both tables on each day of ``period``.

    The baseline ``usual_rows`` is the same-weekday median over ``lookback_weeks``, excluding empty days. A day is
    ``missing`` if empty, ``unknown`` with no baseline, ``low`` or ``high`` if off by more than ``factor``, else ``ok``.
    """
    extended_period = Period(
        period.first - timedelta(weeks=lookback_weeks), period.last
    )
    daily_counts = _count_daily_rows("purchases", purchases, extended_period).union(
        _count_daily_rows("browsing", browsing, extended_period)
    )
    baseline_window = (
        Window.partitionBy("table_name", weekday("day"))
        .orderBy("day")
        .rowsBetween(-lookback_weeks, -1)
    )
    row_count = col("num_rows")
    baseline = col("usual_rows")
    status = (
        when(row_count == 0, "missing")
        .when(baseline.isNull(), "unknown")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("ok")
    )
    with_baseline = daily_counts.withColumn(
        "usual_rows", percentile(nullifzero(row_count), 0.5).over(baseline_window)
    )
    return with_baseline.filter(period.holds("day")).withColumn("status", status)


def _count_daily_rows(table: str, df: DataFrame, period: Period) -> DataFrame:
    distinct_rows = (
        df.filter(period.holds(EVENT_TIME_COLUMNS[table])).groupBy(*df.columns).count()
    )
    counts = distinct_rows.groupBy(day_of(EVENT_TIME_COLUMNS[table]).alias("day")).agg(
        F.sum("count").alias("num_rows"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        F.sum(when(~all_not_null(*df.columns), col("count"))).alias("incomplete_rows"),
    )
    date_spine = df.sparkSession.range(period.days).select(
        date_add(lit(period.first), col("id").cast("int"))
    )
    return (
        date_spine.toDF("day")
        .join(counts, "day", "left")
        .fillna(0)
        .select(lit(table).alias("table_name"), "*")
    )


def _run_row_checks(table: str, df: DataFrame) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    checks = {("duplicate_rows", "*"): F.sum(col("count") - 1)}
    checks |= {
        ("null_values", column): count_rows_where(col(column).isNull())
        for column in df.columns
    }
    if key := DIMENSION_KEYS.get(table):
        checks["conflicting_keys", key] = count(key) - count_distinct(key)
    if table == "purchases":
        checks["non_positive", "quantity"] = count_rows_where(col("quantity") <= 0)
    return _build_check_report(table, df.groupBy(*df.columns).count(), checks)


def _build_check_report(
    table: str, df: DataFrame, checks: Mapping[tuple[str, str], Column]
) -> DataFrame:
    results = [
        struct(
            lit(table).alias("table_name"),
            lit(check).alias("check_name"),
            lit(column).alias("column_name"),
            zeroifnull(failure_count).alias("failing_rows"),
        )
        for (check, column), failure_count in checks.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))
