"""Predict a product's category from other products that share its name words, baskets or price band.

A product's own label is excluded from every count used to predict it. Agreement with the listed categories is
therefore a leave-one-out accuracy, and a high-confidence mismatch suggests a mislabelled product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    log2,
    struct,
    transform,
)

from shoplens.functions.nulls import all_not_null
from shoplens.functions.numbers import safe_divide
from shoplens.functions.text import distinct_words
from shoplens.operators.baskets import basket_items
from shoplens.operators.products import main_categories
from shoplens.primitives.joins import lookup, union_all
from shoplens.primitives.ordering import top_k
from shoplens.sources.workspace import materialize

# Sum votes as decimals so that totals don't depend on aggregation order.
_VOTE_TYPE = "decimal(18,15)"
# Added to the denominator so that a single weak vote doesn't yield high confidence.
_CONFIDENCE_SMOOTHING = 0.1
_PRICE_BANDS_PER_DOUBLING = 4


def predict_categories(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each product's ``listed_category``, ``predicted_category`` and prediction ``confidence``."""
    labels = materialize(
        main_categories(products).withColumnRenamed("category", "listed_category")
    )
    votes = union_all(
        [
            _name_votes(products, labels),
            _basket_votes(purchases, labels),
            _price_votes(products, labels),
        ]
    )
    predictions = (
        votes.groupBy("product_id", "category")
        .agg(F.sum(col("vote").cast(_VOTE_TYPE)).alias("votes"))
        .groupBy("product_id")
        .agg(
            F.min(struct(-col("votes"), "category"))["category"].alias(
                "predicted_category"
            ),
            safe_divide(F.max("votes"), F.sum("votes") + _CONFIDENCE_SMOOTHING).alias(
                "confidence"
            ),
        )
    )
    return labels.join(predictions, "product_id", "left")


def quality(predictions: DataFrame) -> DataFrame:
    """Return the number of products with a listed category and the prediction accuracy on them."""
    is_correct = (col("listed_category") == col("predicted_category")).eqNullSafe(True)
    return predictions.filter(all_not_null("listed_category")).agg(
        F.count("*").alias("listed_products"),
        avg(is_correct.cast("int")).alias("agreement"),
    )


def _name_votes(products: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a vote per name word, weighted by squared share. An empty word added to every name acts as a fallback."""
    word = explode(array_append(distinct_words(coalesce("product_name", lit(""))), ""))
    return _shares_to_votes(
        _leave_one_out_top_categories(
            products.select("product_id", word.alias("group")).distinct(), labels
        )
    )


def _price_votes(products: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a vote from the band of each product's highest positive price, weighted by squared share."""
    band = floor(log2(F.max("price")) * _PRICE_BANDS_PER_DOUBLING).alias("group")
    return _shares_to_votes(
        _leave_one_out_top_categories(
            products.filter("price > 0").groupBy("product_id").agg(band), labels
        )
    )


def _basket_votes(purchases: DataFrame, labels: DataFrame) -> DataFrame:
    """Return votes from each product's baskets, normalized so that together they count as roughly one vote."""
    top_categories = _leave_one_out_top_categories(
        basket_items(purchases).toDF("group", "product_id"), labels
    )
    totals = F.sum(col("share").cast(_VOTE_TYPE)).cast("double").alias(
        "shares"
    ), F.count("*").alias("baskets")
    votes = materialize(top_categories.groupBy("product_id", "category").agg(*totals))
    basket_counts = votes.groupBy("product_id").agg(F.sum("baskets").alias("voters"))
    vote = col("shares") / (col("voters") + 1)
    return lookup(votes, basket_counts, "product_id").select(
        "product_id", "category", vote.alias("vote")
    )


def _shares_to_votes(top_categories: DataFrame) -> DataFrame:
    return top_categories.select(
        "product_id", "category", (col("share") ** 2).alias("vote")
    )


def _leave_one_out_top_categories(members: DataFrame, labels: DataFrame) -> DataFrame:
    """For each product in each ``group``, return the most common ``category`` among the others and its ``share``.

    Excluding one product can only promote the second-ranked category, so the top two per group give an exact result
    without a pairwise self-join, regardless of group size.
    """
    members = materialize(lookup(members, labels, "product_id"))
    counts = (
        members.filter(all_not_null("listed_category"))
        .groupBy("group", col("listed_category").alias("category"))
        .agg(F.count("*").alias("uses"))
    )
    top_categories = (
        top_k(counts, ["group"], [desc("uses"), "category"], 2)
        .join(counts.groupBy("group").agg(F.sum("uses").alias("all_uses")), "group")
        .groupBy("group", "all_uses")
        .agg(collect_list(struct("uses", "category")).alias("leaders"))
    )
    own_label = col("listed_category")

    def exclude_own_label(candidate: Column) -> Column:
        count = candidate.uses - own_label.eqNullSafe(candidate.category).cast("int")
        return struct((-count).alias("negated"), candidate.category.alias("category"))

    share = -col("best.negated") / (
        col("all_uses") - own_label.isNotNull().cast("int") + 1
    )
    return (
        lookup(members, top_categories, "group")
        .withColumn("best", array_min(transform("leaders", exclude_own_label)))
        .filter(col("best.negated") < 0)
        .select("product_id", "best.category", share.alias("share"))
    )
