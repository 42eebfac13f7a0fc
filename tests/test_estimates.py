"""Test sketches against exact counts, and lookalikes against a brute-force all-pairs comparison."""

import bisect
import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, length, lit, rand, randn

from shoplens.operators import lookalikes, sketches
from shoplens.plans import customers, customers_sql, products
from shoplens.plans.shop import REPORTING_DAY, quarter_ending
from tests.comparing import assert_same_rows, query, collect_rows

QUARTER = quarter_ending(REPORTING_DAY)
IN_QUARTER = f"view_timestamp::DATE BETWEEN '{QUARTER.first}' AND '{QUARTER.last}'"


def assert_heavy_hitters(actual, exact):
    """Assert that heavy hitters are within error bounds. ``exact`` has the same columns but covers every product."""
    estimates = {
        (week, product_id): (views, total) for week, product_id, views, total in actual
    }
    assert 0 < len(estimates) == len(actual)
    for week, product_id, views, total in exact:
        if (week, product_id) in estimates:
            assert 2000 * views >= total
            assert estimates.pop((week, product_id)) == (
                pytest.approx(views, abs=total / 2000),
                total,
            )
        else:
            assert 1000 * views < total
    assert not estimates


def assert_percentiles(actual, revenues):
    revenues, rank_tolerance = sorted(revenues), len(revenues) / 1000 + 1
    assert [percentile for percentile, _, _ in actual] == list(range(1, 100))
    assert [revenue for *_, revenue in actual] == sorted(
        revenue for *_, revenue in actual
    )
    for percentile, buyer_count, revenue in actual:
        min_rank = bisect.bisect_left(revenues, revenue) + 1
        max_rank = bisect.bisect_right(revenues, revenue)
        assert buyer_count == len(revenues) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= buyer_count * percentile / 100
            <= max_rank + rank_tolerance
        )


def test_category_reach(spark, data_dir):
    exact = query(
        data_dir,
        f"""SELECT category, date_trunc('month', view_timestamp)::DATE AS view_month, count(DISTINCT customer_id)
        FROM browsing JOIN products USING (product_id) WHERE category NOT NULL AND customer_id NOT NULL AND {IN_QUARTER}
        GROUP BY CUBE (category, view_month)""",
    )
    actual = collect_rows(products.approx_category_reach(spark, data_dir))
    assert len(actual) == len(exact)
    assert {row[:2]: row[2] for row in actual} == pytest.approx(
        {row[:2]: row[2] for row in exact}, rel=0.05, abs=2
    )


def test_reach_sketch_size_is_bounded_at_high_cardinality(spark, frame):
    views_df = spark.range(1_000_000).selectExpr(
        "id AS customer_id", "1L AS product_id", "'2024-05-01' AS view_timestamp"
    )
    sketches_df = sketches.daily_reach_sketches(
        views_df, frame("products", [(1, "saw", "tools", 1)]), QUARTER
    )
    register_bytes, header_bytes = 2**14, 40
    assert (
        sketches_df.select(length("sketch")).first()[0] == register_bytes + header_bytes
    )
    assert [
        viewers for *_, viewers in collect_rows(sketches.category_reach(sketches_df))
    ] == pytest.approx([1e6] * 4, rel=0.03)


def test_most_viewed(spark, data_dir):
    exact = query(
        data_dir,
        f"""SELECT date_trunc('week', view_timestamp)::DATE AS monday, product_id, count(*),
            sum(count(*)) OVER (PARTITION BY monday)
        FROM browsing WHERE product_id NOT NULL AND {IN_QUARTER} GROUP BY monday, product_id""",
    )
    assert_heavy_hitters(
        collect_rows(products.approx_most_viewed(spark, data_dir)), exact
    )


def test_most_viewed_with_far_more_products_than_counters(spark):
    product_id_col = floor(F.pow(1e7, rand(seed=1))).alias("product_id")
    views_df = spark.range(600_000, numPartitions=8).select(
        product_id_col, lit(QUARTER.first).alias("view_timestamp")
    )
    exact_df = (
        views_df.groupBy("view_timestamp", "product_id")
        .count()
        .withColumn("total", lit(600_000))
    )
    assert_heavy_hitters(
        collect_rows(sketches.most_viewed(views_df, QUARTER)), collect_rows(exact_df)
    )


def test_clv_percentiles(spark, data_dir):
    revenues = [
        revenue
        for *_, revenue in query(data_dir, customers_sql.CUSTOMER_LIFETIME_VALUE)
    ]
    assert_percentiles(
        collect_rows(customers.approx_clv_percentiles(spark, data_dir)), revenues
    )


def test_clv_percentiles_on_large_input_with_ties(spark):
    revenue_col = greatest(F.round(randn(seed=1) * 100, 2), lit(-43.0)).alias(
        "revenue_generated"
    )
    buyers_df = spark.range(400_000, numPartitions=16).select(revenue_col)
    assert_percentiles(
        collect_rows(sketches.clv_percentiles(buyers_df)),
        [value for (value,) in collect_rows(buyers_df)],
    )


@pytest.mark.parametrize(
    ("min_similarity", "min_products"), [(0.5, 5), (0.3, 1), (1, 2)]
)
def test_similar_customers_match_brute_force_jaccard(
    frame, min_similarity, min_products
):
    rng = random.Random(1)
    product_sets = {
        customer_id: {0, *rng.sample(range(18), rng.randint(0, 14))}
        for customer_id in range(70)
    }
    product_sets |= {70: product_sets[3], 71: set(range(400)), 72: set(range(200))}
    purchases = [
        (1, customer_id, product_id, None, 1)
        for customer_id, product_ids in product_sets.items()
        for product_id in product_ids
    ]
    purchases += purchases[:50] + [
        (1, None, 1, None, 1),
        (1, 1, None, None, 1),
        (1, 1, 999, None, 0),
    ]
    pairs = [
        (
            a,
            b,
            len(product_sets[a] & product_sets[b]),
            len(product_sets[a] | product_sets[b]),
        )
        for a, b in itertools.combinations(product_sets, 2)
    ]
    expected = [
        (a, b, intersection_size, intersection_size / union_size)
        for a, b, intersection_size, union_size in pairs
        if intersection_size / union_size >= min_similarity
        and min(len(product_sets[a]), len(product_sets[b])) >= min_products
    ]
    assert expected
    actual_df = lookalikes.find_similar_customers(
        frame("purchases", purchases), min_similarity, min_products
    )
    assert_same_rows(collect_rows(actual_df), expected)
