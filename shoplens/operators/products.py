"""Product sales metrics: best sellers, revenue by product and category, and return rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from shoplens.functions.dates import Period, month_of
from shoplens.functions.nulls import all_not_null
from shoplens.functions.numbers import as_double, decimal_literal, safe_divide
from shoplens.operators.sales import product_sales
from shoplens.primitives.ordering import running_totals, top_k


def best_seller_order() -> list[Column]:
    """Return the best seller sort order. Ties are broken by ascending id and name to keep the top N deterministic."""
    return [desc("total_sold"), asc("product_id"), asc("product_name")]


def top_products(
    purchases: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products with the most units sold, highest first."""
    sales = product_sales(purchases, products, "product_name")
    totals = sales.select(
        "product_id", "product_name", col("units").alias("total_sold")
    )
    return totals.orderBy(best_seller_order()).limit(top_n)


def top_products_per_category(
    purchases: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank the ``top_n`` best sellers in each category, including the null category."""
    sales = product_sales(purchases, products, "category", "product_name")
    totals = sales.select(
        "category", "product_id", "product_name", col("units").alias("total_sold")
    )
    return top_k(totals, ["category"], best_seller_order(), top_n)


def category_popularity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Count purchase lines per category, product and name as ``times_bought``, regardless of quantity."""
    listing_counts = products.groupBy("category", "product_id", "product_name").agg(
        count("*").alias("listings")
    )
    line_counts = purchases.groupBy("product_id").agg(count("*").alias("lines"))
    return listing_counts.join(line_counts, "product_id").select(
        "category",
        "product_id",
        "product_name",
        (col("listings") * col("lines")).alias("times_bought"),
    )


def product_categories(products: DataFrame) -> DataFrame:
    """Return the distinct non-null product-category pairs in the catalogue."""
    return (
        products.filter(all_not_null("product_id", "category"))
        .select("product_id", "category")
        .distinct()
    )


def main_categories(products: DataFrame) -> DataFrame:
    """Return one ``category`` per catalogue product: the minimum if it has several, or null if it has none."""
    return (
        products.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(F.min("category").alias("category"))
    )


def category_monthly_revenue(
    purchases: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Return revenue, growth, share and running total for each category with sales, for every month of ``period``."""
    month = month_of("purchase_date").alias("sales_month")
    monthly_revenue = (
        product_sales(
            purchases.filter(period.holds("purchase_date")),
            products,
            "category",
            per=[month],
        )
        .groupBy("category", "sales_month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    revenue_by_month = map_from_entries(
        collect_list(struct("sales_month", "revenue"))
    ).alias("by_month")
    monthly_totals = (
        monthly_revenue.groupBy("sales_month")
        .agg(F.sum("revenue").alias("revenue"))
        .agg(revenue_by_month)
        .scalar()
    )
    category_window = Window.partitionBy("category").orderBy("sales_month")
    previous_revenue = lag("revenue").over(category_window)
    return (
        monthly_revenue.groupBy("category")
        .agg(revenue_by_month)
        .withColumn("sales_month", explode(period.month_starts()))
        .withColumn("revenue", zeroifnull(try_element_at("by_month", "sales_month")))
        .select(
            "category",
            "sales_month",
            as_double("revenue"),
            safe_divide(col("revenue") - previous_revenue, previous_revenue).alias(
                "growth_rate"
            ),
            safe_divide("revenue", try_element_at(monthly_totals, "sales_month")).alias(
                "month_share"
            ),
            F.sum("revenue")
            .over(category_window)
            .cast("double")
            .alias("running_revenue"),
        )
    )


def product_abc_classes(
    purchases: DataFrame,
    products: DataFrame,
    a_share: float = 0.8,
    b_share: float = 0.95,
) -> DataFrame:
    """Classify products with positive revenue by cumulative share: A until ``a_share``, B until ``b_share``, then C."""
    product_revenue = (
        product_sales(purchases, products)
        .filter(col("revenue") > 0)
        .select("product_id", "revenue")
    )
    ranked = running_totals(
        product_revenue,
        [desc("revenue"), "product_id"],
        {"rows": lit(1), "earned": col("revenue")},
    )
    preceding_total = col("earned_so_far") - col("revenue")
    return ranked.select(
        "product_id",
        as_double("revenue"),
        col("rows_so_far").alias("revenue_rank"),
        safe_divide("earned_so_far", "earned_total").alias("cumulative_share"),
        when(preceding_total < col("earned_total") * decimal_literal(a_share), "A")
        .when(preceding_total < col("earned_total") * decimal_literal(b_share), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def product_return_rates(purchases: DataFrame) -> DataFrame:
    """Compute units sold and returned per product. Returns are capped at the units sold in the same basket."""
    basket_totals = (
        purchases.filter(
            all_not_null("purchase_id", "product_id") & (col("quantity") != 0)
        )
        .withColumn("quantity", col("quantity").cast("long"))
        .groupBy("purchase_id", "product_id")
        .agg(
            F.sum(greatest("quantity", lit(0))).alias("sold"),
            F.sum(greatest(-col("quantity"), lit(0))).alias("returned"),
        )
    )
    matched_returns = least("sold", "returned")
    return (
        basket_totals.groupBy("product_id")
        .agg(
            F.sum("sold").alias("units_sold"),
            F.sum(matched_returns).alias("units_returned"),
            F.sum(col("returned") - matched_returns).alias("unmatched_returns"),
        )
        .withColumn("return_rate", safe_divide("units_returned", "units_sold"))
    )
