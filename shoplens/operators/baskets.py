"""Market basket analysis. A basket is the set of products sold under one purchase id, so raw input is supported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    size,
    sort_array,
)

from shoplens.functions.nulls import all_not_null
from shoplens.functions.numbers import decimal_literal, safe_divide
from shoplens.graph.components import connected_components, assign_group_ids
from shoplens.operators.products import main_categories
from shoplens.operators.sales import filter_sold_lines
from shoplens.primitives.cooccurrence import Cooccurrence
from shoplens.primitives.itemsets import find_frequent_occurrences
from shoplens.primitives.joins import to_directed_pairs, lookup, join_pair_attributes
from shoplens.sources.workspace import materialize


def basket_lines(purchases: DataFrame) -> DataFrame:
    """Return the purchase id and product id of sold lines where both are non-null. May contain duplicates."""
    return (
        filter_sold_lines(purchases)
        .filter(all_not_null("purchase_id", "product_id"))
        .select("purchase_id", "product_id")
    )


def basket_items(purchases: DataFrame) -> DataFrame:
    """Return the distinct products in each basket."""
    return basket_lines(purchases).distinct()


def build_basket_cooccurrence(purchases: DataFrame) -> Cooccurrence:
    """Build a :class:`Cooccurrence` of products within baskets."""
    return Cooccurrence.of(basket_lines(purchases), "purchase_id", "product_id")


def pair_counts(purchases: DataFrame) -> DataFrame:
    """Count the baskets containing each product pair, with ``prod_a`` < ``prod_b``."""
    return (
        build_basket_cooccurrence(purchases)
        .pairs()
        .toDF("prod_a", "prod_b", "pair_count")
    )


def frequent_pairs(purchases: DataFrame, top_k: int = 5) -> DataFrame:
    """Rank the ``top_k`` products most often bought with each product, breaking ties by the lowest id."""
    return basket_partners(build_basket_cooccurrence(purchases), top_k)


def basket_partners(cooccurrence: Cooccurrence, top_k: int = 5) -> DataFrame:
    """Compute :func:`frequent_pairs` from an existing :class:`Cooccurrence`."""
    top_pairs = cooccurrence.top_partners(top_k).select(
        "item", "partner", "shared", "rank"
    )
    return top_pairs.toDF("base_product", "recommended_product", "pair_count", "rank")


def association_rules(
    purchases: DataFrame, min_baskets: int = 5, min_confidence: float = 0.1
) -> DataFrame:
    """Find ``antecedent`` -> ``consequent`` rules with lift above 1 that meet the support and confidence thresholds."""
    total_baskets = basket_lines(purchases).agg(count_distinct("purchase_id")).scalar()
    pairs = to_directed_pairs(
        build_basket_cooccurrence(purchases).pairs(min_baskets), "a", "b"
    )
    pair_stats = join_pair_attributes(
        pairs, _basket_counts(purchases), "product_id"
    ).withColumn("all_baskets", total_baskets)
    observed = col("shared").cast("decimal(19,0)") * col("all_baskets")
    expected = col("baskets_a").cast("decimal(19,0)") * col("baskets_b")
    meets_confidence = col("shared") >= col("baskets_a") * decimal_literal(
        min_confidence
    )
    return pair_stats.filter(meets_confidence & (observed > expected)).select(
        col("a").alias("antecedent"),
        col("b").alias("consequent"),
        col("shared").alias("pair_count"),
        safe_divide("shared", "all_baskets").alias("support"),
        safe_divide("shared", "baskets_a").alias("confidence"),
        safe_divide(observed, expected).alias("lift"),
    )


def category_rules(
    purchases: DataFrame,
    products: DataFrame,
    min_baskets: int = 5,
    min_confidence: float = 0.1,
) -> DataFrame:
    """Find category-level :func:`association_rules`, which also cover products too rare or new to have rules."""
    lines = lookup(purchases, main_categories(products), "product_id")
    category_lines = lines.select(
        "purchase_id", col("category").alias("product_id"), "quantity"
    )
    return association_rules(
        materialize(filter_sold_lines(category_lines)), min_baskets, min_confidence
    )


def find_frequent_itemsets(
    purchases: DataFrame, min_baskets: int = 10, max_items: int = 5
) -> DataFrame:
    """Find all itemsets of 2 to ``max_items`` products that occur in at least ``min_baskets`` baskets."""
    occurrences = find_frequent_occurrences(
        basket_items(purchases).toDF("group", "item"), min_baskets, max_items
    )
    return (
        occurrences.groupBy(sort_array("held.item").alias("items"))
        .agg(count("*").alias("baskets"))
        .select(
            array_join(col("items").cast("array<string>"), ",").alias("itemset"),
            size("items").alias("num_items"),
            "baskets",
        )
    )


def product_families(
    purchases: DataFrame, min_baskets: int = 3, min_share: float = 0.02
) -> DataFrame:
    """Group sold products by connected component of the co-purchase graph; an isolated product is its own family.

    An edge requires at least ``min_baskets`` shared baskets, and at least ``min_share`` of each product's baskets.
    """
    counts = _basket_counts(purchases)
    edges = join_pair_attributes(
        build_basket_cooccurrence(purchases).pairs(min_baskets), counts, "product_id"
    ).filter(
        col("shared") >= greatest("baskets_a", "baskets_b") * decimal_literal(min_share)
    )
    labels = (
        counts.select(col("product_id").alias("node"))
        .join(connected_components(edges), "node", "left")
        .withColumn("label", coalesce("label", "node"))
    )
    return assign_group_ids(labels).toDF("product_id", "family_id", "family_size")


def build_product_edges(purchases: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Build edges (``a``, ``b``) for products sharing at least ``min_baskets`` baskets; ``weight`` is that count."""
    return (
        build_basket_cooccurrence(purchases)
        .pairs(min_baskets)
        .withColumnRenamed("shared", "weight")
    )


def _basket_counts(purchases: DataFrame) -> DataFrame:
    return (
        basket_items(purchases).groupBy("product_id").agg(count("*").alias("baskets"))
    )
