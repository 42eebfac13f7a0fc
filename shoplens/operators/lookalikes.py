"""Lookalike customers, based on the Jaccard similarity of their purchased products."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_xor, col, expr, greatest, least, lit

from shoplens.functions.nulls import all_not_null
from shoplens.functions.numbers import safe_divide, integer_divide
from shoplens.operators.pair_offers import CUSTOMER_PRODUCT_KEY, customer_products
from shoplens.operators.sales import filter_sold_lines
from shoplens.primitives.cooccurrence import Cooccurrence
from shoplens.primitives.joins import lookup, join_pair_attributes
from shoplens.primitives.ordering import with_row_number
from shoplens.sources.workspace import materialize


@dataclass(frozen=True)
class _JaccardBounds:
    """Overlap bounds implied by a Jaccard ``threshold`` for sets with at least ``min_size`` elements."""

    threshold: Fraction
    min_size: int

    @property
    def meetings(self) -> int:
        """The minimum prefix overlap for a candidate pair: two, or one if that can satisfy the threshold."""
        return 2 if 2 * self.min_size * self.threshold > 1 + self.threshold else 1

    def needed(self, size_sum: Column) -> Column:
        """Return the minimum overlap two sets need to reach the threshold."""
        return _ceil_fraction(size_sum, self.threshold / (1 + self.threshold))

    def spare(self, size: Column) -> Column:
        """Return the suffix length: how many products can be dropped while keeping the required prefix overlap."""
        return (
            greatest(
                _ceil_fraction(size, self.threshold), self.needed(size + self.min_size)
            )
            - self.meetings
        )


def find_similar_customers(
    purchases: DataFrame, min_similarity: float = 0.5, min_products: int = 5
) -> DataFrame:
    """Find the pairs of customers with ``min_products`` or more whose Jaccard similarity reaches ``min_similarity``.

    Candidates come from prefix filtering (Wang, Li and Feng, 2012). If two sets must share n products, two of those
    remain after dropping each set's n - 2 most popular products. Only customers who share two of their rarer
    products are compared, which keeps best sellers from generating candidates and causes no false negatives.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, got {min_similarity}"
        )
    bounds = _JaccardBounds(Fraction(str(min_similarity)), min_products)
    purchased = materialize(
        customer_products(filter_sold_lines(purchases)).filter(
            all_not_null(*CUSTOMER_PRODUCT_KEY)
        )
    )
    prefix_products = materialize(_select_prefix_products(purchased, bounds))
    candidates = Cooccurrence.of(prefix_products, "product_id", "customer_id").pairs(
        bounds.meetings
    )
    size_sum = col("size_a") + col("size_b")
    return (
        _with_overlap(_prune_candidates(candidates, purchased, bounds), purchased)
        .filter(col("shared_products") >= bounds.needed(size_sum))
        .select(
            col("a").alias("customer_a"),
            col("b").alias("customer_b"),
            "shared_products",
            safe_divide("shared_products", size_sum - col("shared_products")).alias(
                "similarity"
            ),
        )
    )


def _select_prefix_products(purchased: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    popularity = purchased.groupBy("product_id").agg(F.count("*").alias("buyers"))
    ranked = with_row_number(
        lookup(purchased, popularity, "product_id"),
        ["buyers", "product_id"],
        ["customer_id"],
    )
    size = col("places")
    return ranked.filter(
        (size >= bounds.min_size) & (col("place") <= size - bounds.spare(size))
    ).select(CUSTOMER_PRODUCT_KEY)


def _prune_candidates(
    candidates: DataFrame, purchased: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Drop pairs that cannot reach the minimum overlap, without comparing their full product sets.

    The overlap is at most the prefix overlap plus the longer suffix length. In addition, each differing bit in the
    64-bit bitmap signatures implies a product that is in only one of the two sets.
    """
    product_bit = expr("shiftleft(1L, pmod(hash(product_id), 64))")
    signatures = purchased.groupBy("customer_id").agg(
        F.count("*").alias("size"), bit_xor(product_bit).alias("bits")
    )
    size_sum = col("size_a") + col("size_b")
    max_overlap = least(
        "size_a",
        "size_b",
        col("shared") + bounds.spare(greatest("size_a", "size_b")),
        (size_sum - bit_count(col("bits_a").bitwiseXOR(col("bits_b")))) / 2,
    )
    return join_pair_attributes(candidates, signatures, "customer_id").filter(
        max_overlap >= bounds.needed(size_sum)
    )


def _with_overlap(candidates: DataFrame, purchased: DataFrame) -> DataFrame:
    products_a = lookup(
        candidates, purchased.withColumnRenamed("customer_id", "a"), "a"
    )
    shared_products = lookup(
        products_a,
        purchased.withColumnRenamed("customer_id", "b"),
        ["b", "product_id"],
        "semi",
    )
    return shared_products.groupBy("a", "b", "size_a", "size_b").agg(
        F.count("*").alias("shared_products")
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    return integer_divide(
        count * fraction.numerator + fraction.denominator - 1, lit(fraction.denominator)
    )
