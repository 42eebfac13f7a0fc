"""Recommendations based on products that are frequently bought together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from shoplens.functions.dates import Period
from shoplens.functions.nulls import all_not_null
from shoplens.operators.baskets import frequent_pairs
from shoplens.operators.sales import filter_sold_lines
from shoplens.primitives.crowded import fan_out
from shoplens.primitives.joins import lookup, union_all
from shoplens.primitives.ordering import top_k
from shoplens.sources.workspace import materialize, materialize_concurrently

CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


def customer_products(purchases: DataFrame) -> DataFrame:
    """Return the distinct products each customer owns. All lines count, even returns and those with no quantity."""
    return purchases.select(CUSTOMER_PRODUCT_KEY).distinct()


def expand_to_partners(df: DataFrame, product_pairs: DataFrame) -> DataFrame:
    """Expand each row to one row per paired product, replacing ``product_id`` and adding ``pair_count``."""
    edges = product_pairs.select(
        "base_product", col("recommended_product").alias("product_id"), "pair_count"
    )
    return lookup(
        df.withColumnRenamed("product_id", "base_product"), edges, "base_product"
    ).drop("base_product")


def recommend_from_pairs(
    owned: DataFrame, product_pairs: DataFrame, products: DataFrame
) -> DataFrame:
    """Recommend products paired with those a customer owns, excluding any they already own.

    A product paired with several owned products is recommended once for each. Guests (null id) are treated as one
    customer with no exclusions. Products missing from the catalogue get a null name and category.

    Args:
        owned: the result of :func:`customer_products`.
        product_pairs: the result of :func:`shoplens.operators.baskets.frequent_pairs`.
    """
    materialized_owned, materialized_pairs = materialize_concurrently(
        owned.sparkSession, lambda: owned, lambda: product_pairs
    )
    # Join product names last: shuffling only ids twice is cheaper than shuffling rows with names once.
    recommendations = expand_to_partners(materialized_owned, materialized_pairs).join(
        materialized_owned, CUSTOMER_PRODUCT_KEY, "anti"
    )
    return fan_out(recommendations, products, "product_id", "left").select(
        "customer_id",
        col("product_id").alias("recommended_product"),
        "product_name",
        "category",
        "pair_count",
    )


def multi_hop_recommendations(
    owned: DataFrame, product_pairs: DataFrame, max_hops: int = 3, top_n: int = 20
) -> DataFrame:
    """Rank unowned products within ``max_hops`` in the pair graph, by fewest ``hops``, then most shortest ``paths``.

    Uses breadth-first search, stopping for a customer at ``top_n`` candidates since more distant ones rank lower.
    """
    product_pairs = materialize(product_pairs)
    seeds = owned.filter(all_not_null(*CUSTOMER_PRODUCT_KEY)).withColumns(
        {"hops": lit(0), "paths": lit(1).cast("long")}
    )
    levels = [materialize(seeds)]
    for hops in range(1, max_hops + 1):
        frontier, visited = levels[-1], union_all(levels)
        if hops > 1:
            pending_customers = (
                union_all(levels[1:])
                .groupBy("customer_id")
                .count()
                .filter(col("count") < top_n)
            )
            pending_customers = materialize(pending_customers.select("customer_id"))
            frontier, visited = (
                lookup(df, pending_customers, "customer_id", "semi")
                for df in (frontier, visited)
            )
        next_level = expand_to_partners(frontier, product_pairs).groupBy(
            CUSTOMER_PRODUCT_KEY
        )
        next_level = next_level.agg(
            lit(hops).alias("hops"), F.sum("paths").alias("paths")
        )
        levels.append(
            materialize(next_level.join(visited, CUSTOMER_PRODUCT_KEY, "anti"))
        )
    ranked = top_k(
        union_all(levels[1:]),
        ["customer_id"],
        ["hops", desc("paths"), "product_id"],
        top_n,
    )
    return ranked.select("customer_id", "rank", "product_id", "hops", "paths")


def pair_offer_backtest(
    purchases: DataFrame,
    holdout: Period,
    list_sizes: Sequence[int] = (1, 5, 10),
    pairs_per_product: int = 5,
) -> DataFrame:
    """Evaluate recommendations built from data before ``holdout`` against products customers first bought during it.

    Returns one row per list size ``k``, over customers with both prior purchases and a new product in ``holdout``.
    """
    lines = filter_sold_lines(purchases).filter(
        all_not_null(*purchases.columns) & (col("purchase_date") <= holdout.last)
    )
    is_history = col("purchase_date") < holdout.first
    purchased = materialize(
        lines.groupBy(CUSTOMER_PRODUCT_KEY).agg(bool_or(is_history).alias("owned"))
    )
    product_pairs = frequent_pairs(lines.filter(is_history), pairs_per_product)
    recommendations = (
        expand_to_partners(purchased.filter("owned").drop("owned"), product_pairs)
        .groupBy(CUSTOMER_PRODUCT_KEY)
        .agg(F.sum("pair_count").alias("score"))
        .join(purchased, CUSTOMER_PRODUCT_KEY, "left")
        .filter(~col("owned").eqNullSafe(True))
    )
    is_target = col("owned").isNotNull()
    customer_hits = (
        top_k(
            recommendations,
            ["customer_id"],
            [desc("score"), "product_id"],
            max(list_sizes),
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("length"),
            collect_list(when(is_target, col("rank"))).alias("hit_ranks"),
        )
    )
    evaluation_set = (
        purchased.groupBy("customer_id")
        .agg(
            bool_or("owned").alias("has_history"),
            count_if(~col("owned")).alias("targets"),
        )
        .filter(col("has_history") & (col("targets") > 0))
        .join(customer_hits, "customer_id", "left")
    )
    return evaluation_set.agg(
        array(*map(_metrics_at_k, list_sizes)).alias("rows")
    ).select(inline("rows"))


def _metrics_at_k(k: int) -> Column:
    hits = zeroifnull(array_size(F.filter("hit_ranks", lambda rank: rank <= k)))
    return struct(
        lit(k).alias("k"),
        count("*").alias("num_customers"),
        zeroifnull(F.sum(least(zeroifnull("length"), lit(k)))).alias("offers"),
        zeroifnull(F.sum(hits)).alias("hits"),
        avg((hits > 0).cast("int")).alias("hit_rate"),
        avg(hits / col("targets")).alias("mean_recall"),
    )
