"""Customer segment reports. A segment is a city and an age bracket; a null city is treated as a separate group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    lit,
    when,
)

from shoplens.functions.brackets import AGE_BRACKETS, Brackets, age_bracket
from shoplens.functions.nulls import all_not_null
from shoplens.functions.numbers import as_double, decimal_literal, safe_divide
from shoplens.operators.sales import (
    join_customer_accounts,
    customer_sales,
    line_sales,
    filter_sold_lines,
    sum_measures,
)
from shoplens.primitives.crowded import fan_out
from shoplens.primitives.ordering import cumulative_counts, top_k

SEGMENT_KEYS = ("city", "age_bracket")


def with_age_bracket(
    customers: DataFrame, brackets: Brackets = AGE_BRACKETS
) -> DataFrame:
    """Add each customer's ``age_bracket``."""
    return customers.withColumn("age_bracket", age_bracket(col("age"), brackets))


def purchase_line_values(
    customers: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    brackets: Brackets = AGE_BRACKETS,
) -> DataFrame:
    """List every sale with its buyer and ``purchase_value``: one row per line, product row and customer row."""
    priced_lines = fan_out(filter_sold_lines(purchases), products, "product_id")
    return fan_out(
        priced_lines, with_age_bracket(customers, brackets), "customer_id"
    ).select(
        *(
            "purchase_id",
            "customer_id",
            "product_id",
            "name",
            "age",
            *SEGMENT_KEYS,
            "quantity",
        ),
        (col("quantity") * col("price")).cast("double").alias("purchase_value"),
    )


def customer_segmentation(
    customers: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    brackets: Brackets = AGE_BRACKETS,
) -> DataFrame:
    """Return each segment's average sale value, units sold and number of buyers."""
    buyers = join_customer_accounts(
        customer_sales(purchases, products),
        with_age_bracket(customers, brackets),
        *SEGMENT_KEYS,
    )
    return buyers.groupBy(*SEGMENT_KEYS).agg(
        safe_divide(F.sum("revenue"), F.sum("sales")).alias("avg_purchase_value"),
        F.sum("units").alias("total_quantity"),
        count("*").alias("num_customers"),
    )


def segment_purchase_counts(
    customers: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    brackets: Brackets = AGE_BRACKETS,
) -> DataFrame:
    """Count each segment's distinct baskets with at least one sale."""
    sales = _segment_sales(customers, purchases, products, brackets)
    return sales.groupBy(*SEGMENT_KEYS).agg(
        count_distinct("purchase_id").alias("num_purchases")
    )


def top_products_per_segment(
    customers: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    top_n: int = 10,
    brackets: Brackets = AGE_BRACKETS,
) -> DataFrame:
    """Rank each segment's ``top_n`` best sellers by units, breaking ties by lowest product id."""
    sales = _segment_sales(customers, purchases, products, brackets)
    units_sold = sales.groupBy(*SEGMENT_KEYS, "product_id").agg(
        F.sum("units").alias("total_sold")
    )
    ranked = top_k(units_sold, SEGMENT_KEYS, [desc("total_sold"), "product_id"], top_n)
    return ranked.select(*SEGMENT_KEYS, "rank", "product_id", "total_sold")


def segment_basket_values(
    customers: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    brackets: Brackets = AGE_BRACKETS,
) -> DataFrame:
    """Return each segment's number of baskets and their mean, exact median and exact 90th percentile value."""

    def quantile(probability: float) -> Column:
        reaches_quantile = col("below") + col("equal") >= col(
            "total"
        ) * decimal_literal(probability)
        return F.min(when(reaches_quantile, col("value"))).cast("double")

    sales = _segment_sales(
        customers, purchases.filter(all_not_null("purchase_id")), products, brackets
    )
    baskets = sales.groupBy(*SEGMENT_KEYS, "purchase_id").agg(
        F.sum("revenue").alias("value")
    )
    return (
        cumulative_counts(baskets, "value", SEGMENT_KEYS)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.sum("equal").alias("baskets"),
            safe_divide(F.sum(col("value") * col("equal")), F.sum("equal")).alias(
                "avg_basket_value"
            ),
            quantile(0.5).alias("median_basket_value"),
            quantile(0.9).alias("p90_basket_value"),
        )
    )


def segment_revenue_cube(
    customers: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    brackets: Brackets = AGE_BRACKETS,
) -> DataFrame:
    """Return revenue, units and distinct buyers by city, age bracket and category, with every subtotal.

    ``rolled_up`` is a grouping bitmask (city 4, bracket 2, category 1) that distinguishes subtotals from null values.
    Pre-aggregating per customer avoids a distinct count of buyers and an eightfold expansion of the purchase lines.
    """
    customer_totals = (
        customer_sales(purchases, products, "category")
        .groupingSets(
            [["customer_id", "category"], ["customer_id"]], "customer_id", "category"
        )
        .agg(*sum_measures(), grouping("category").alias("category_level"))
    )
    level = col("segment_level")
    customer_segments = (
        with_age_bracket(customers, brackets)
        .withColumn("segment_level", explode(lit([0, 2, 4, 6])))
        .withColumn("city", when(level.bitwiseAND(4) == 0, col("city")))
        .withColumn("age_bracket", when(level.bitwiseAND(2) == 0, col("age_bracket")))
    )
    return (
        join_customer_accounts(
            customer_totals,
            customer_segments,
            "segment_level",
            *SEGMENT_KEYS,
            join=fan_out,
        )
        .groupBy(
            (level + col("category_level")).alias("rolled_up"),
            *SEGMENT_KEYS,
            "category",
        )
        .agg(*sum_measures(), count("*").alias("buyers"))
        .select(
            "rolled_up",
            *SEGMENT_KEYS,
            "category",
            as_double("revenue"),
            "units",
            "buyers",
        )
    )


def _segment_sales(
    customers: DataFrame, purchases: DataFrame, products: DataFrame, brackets: Brackets
) -> DataFrame:
    return join_customer_accounts(
        line_sales(purchases, products),
        with_age_bracket(customers, brackets),
        *SEGMENT_KEYS,
        join=fan_out,
    )
