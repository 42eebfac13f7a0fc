"""View-to-purchase conversion and attribution.

Purchases are first reduced to distinct dates per customer and product, so the matches per view are bounded by the
number of calendar days, even for high-volume customers or products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    exists,
    explode,
    floor,
    lit,
    sequence,
    sort_array,
    struct,
    unix_date,
    zeroifnull,
)

from shoplens.functions.dates import Period, day_of
from shoplens.functions.nulls import all_not_null
from shoplens.functions.numbers import safe_divide
from shoplens.operators.products import main_categories
from shoplens.operators.sales import filter_sold_lines
from shoplens.primitives.joins import lookup
from shoplens.primitives.ordering import top_k

CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]
CONVERSION_DAYS = 7


def buying_days(purchases: DataFrame) -> DataFrame:
    """Collect the distinct purchase dates per customer and product into the sorted array ``buying_days``."""
    lines = filter_sold_lines(purchases).filter(
        all_not_null(*CUSTOMER_PRODUCT_KEYS, "purchase_date")
    )
    return lines.groupBy(CUSTOMER_PRODUCT_KEYS).agg(
        sort_array(collect_set("purchase_date")).alias("buying_days")
    )


def with_next_purchase(
    view_days: DataFrame, purchases: DataFrame, window_days: int = CONVERSION_DAYS
) -> DataFrame:
    """Add the customer's first ``purchase_date`` for the product 0 to ``window_days`` after ``view_date``, or null."""
    joined = view_days.join(buying_days(purchases), CUSTOMER_PRODUCT_KEYS, "left")
    dates_in_window = F.filter(
        "buying_days",
        lambda purchase_date: _in_conversion_window(
            purchase_date, col("view_date"), window_days
        ),
    )
    return joined.select(
        *view_days.columns, array_min(dates_in_window).alias("purchase_date")
    )


def view_to_purchase_conversion(
    browsing: DataFrame, purchases: DataFrame, window_days: int = CONVERSION_DAYS
) -> DataFrame:
    """Count each product's identified viewers and those who bought it within ``window_days`` of a view."""
    viewers = (
        browsing.filter(all_not_null(*CUSTOMER_PRODUCT_KEYS, "view_timestamp"))
        .groupBy(CUSTOMER_PRODUCT_KEYS)
        .agg(collect_set(day_of("view_timestamp")).alias("viewing_days"))
        .join(buying_days(purchases), CUSTOMER_PRODUCT_KEYS, "left")
    )
    converted = exists(
        "buying_days",
        lambda purchase_date: exists(
            "viewing_days",
            lambda view_date: _in_conversion_window(
                purchase_date, view_date, window_days
            ),
        ),
    )
    return (
        viewers.groupBy("product_id")
        .agg(count("*").alias("viewers"), count_if(converted).alias("buyers"))
        .withColumn("conversion_rate", safe_divide("buyers", "viewers"))
    )


def last_view_attribution(
    purchases: DataFrame, browsing: DataFrame, window_days: int = CONVERSION_DAYS
) -> DataFrame:
    """Attribute each sold line to the buyer's last view of the product within ``window_days``, and count those views.

    The range join uses date bins as wide as the lookback window. Each purchase date joins to at most its own bin and
    the previous one, which bounds the fan-out per view regardless of how often the product is bought.
    """
    sale_keys = [*CUSTOMER_PRODUCT_KEYS, "purchase_date"]

    def to_date_bin(day: Column) -> Column:
        return floor(unix_date(day) / (window_days + 1))

    lines = filter_sold_lines(purchases)
    purchase_date = col("purchase_date")
    view_date = day_of("view_timestamp")
    bins = explode(
        sequence(
            to_date_bin(date_sub(purchase_date, window_days)),
            to_date_bin(purchase_date),
        )
    )
    binned_sales = (
        lines.filter(all_not_null(*sale_keys))
        .select(sale_keys)
        .distinct()
        .withColumn("bin", bins)
    )
    attributed_views = (
        lookup(
            browsing.withColumn("bin", to_date_bin(view_date)),
            binned_sales,
            [*CUSTOMER_PRODUCT_KEYS, "bin"],
        )
        .filter(_in_conversion_window(purchase_date, view_date, window_days))
        .groupBy(sale_keys)
        .agg(
            count("*").alias("views"),
            F.max(struct("view_timestamp", "session_id")).alias("last"),
        )
    )
    joined = lookup(lines, attributed_views, sale_keys, "left")
    return joined.select(
        *purchases.columns, zeroifnull("views").alias("matching_views"), "last.*"
    )


def abandoned_views(
    browsing: DataFrame, purchases: DataFrame, period: Period, min_sessions: int = 2
) -> DataFrame:
    """Find products a customer viewed in at least ``min_sessions`` sessions and has not bought since the first view.

    Only views and purchases within ``period`` are considered.
    """
    view_stats = (
        browsing.filter(
            all_not_null(*CUSTOMER_PRODUCT_KEYS) & period.holds("view_timestamp")
        )
        .groupBy(CUSTOMER_PRODUCT_KEYS)
        .agg(
            count("*").alias("views"),
            count_distinct("session_id").alias("sessions"),
            F.min("view_timestamp").alias("first_view"),
            F.max("view_timestamp").alias("last_view"),
        )
        .filter(col("sessions") >= min_sessions)
    )
    sales = filter_sold_lines(purchases).filter(period.holds("purchase_date"))
    return (
        view_stats.join(
            sales.groupBy(CUSTOMER_PRODUCT_KEYS).agg(
                F.max("purchase_date").alias("bought")
            ),
            CUSTOMER_PRODUCT_KEYS,
            "left",
        )
        .filter(~all_not_null("bought") | (col("bought") < day_of("first_view")))
        .drop("bought")
    )


def substitute_products(
    browsing: DataFrame, purchases: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Rank the ``top_n`` products most often bought instead of each viewed product.

    A switch occurs when a customer views a product and, that same day, buys from its category without buying the
    product itself. The ``substitute`` is the product with the most units bought in that category, with ties broken by
    the lowest id, so each view has at most one substitute.
    """
    group_keys = ["customer_id", "day", "category"]
    views = browsing.select(
        *CUSTOMER_PRODUCT_KEYS,
        day_of("view_timestamp").alias("day"),
        lit(0).alias("quantity"),
    )
    interactions = (
        views.union(
            filter_sold_lines(purchases).select(
                *CUSTOMER_PRODUCT_KEYS, "purchase_date", "quantity"
            )
        )
        .filter(all_not_null(*CUSTOMER_PRODUCT_KEYS, "day"))
        .groupBy(*CUSTOMER_PRODUCT_KEYS, "day")
        .agg(F.sum("quantity").alias("units"))
    )
    interactions = lookup(
        interactions,
        main_categories(products).filter(all_not_null("category")),
        "product_id",
    )
    substitutes = top_k(
        interactions.filter(col("units") > 0),
        group_keys,
        [desc("units"), "product_id"],
        1,
    )
    substitutes = substitutes.select(*group_keys, col("product_id").alias("substitute"))
    switches = lookup(interactions.filter(col("units") == 0), substitutes, group_keys)
    switch_counts = switches.groupBy("product_id", "substitute").agg(
        count("*").alias("switches")
    )
    ranked = top_k(
        switch_counts, ["product_id"], [desc("switches"), "substitute"], top_n
    )
    return ranked.select("product_id", "rank", "substitute", "switches")


def _in_conversion_window(
    purchase_date: Column, view_date: Column, window_days: int
) -> Column:
    return datediff(purchase_date, view_date).between(0, window_days)
