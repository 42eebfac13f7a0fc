"""Physical plan tests that catch scalability regressions which checking results alone would miss."""

import re

import pytest

from shoplens.operators import baskets, lifetime_value, products, sessions, trends
from shoplens.operators.pair_offers import customer_products, recommend_from_pairs
from shoplens.plans.shop import REPORTING_DAY, Shop
from tests.comparing import final_plan


@pytest.fixture
def shop(spark, sample_dir, as_if_large, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return Shop(spark, sample_dir)


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def shuffle_keys(plan):
    """Return the partitioning columns of each hash shuffle, in reverse execution order."""
    return [
        re.findall(r"(\w+)#\d+", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


def test_trends_scan_views_once_and_push_down_two_week_filter(shop):
    plan = final_plan(
        trends.trending_products(
            shop.clean("browsing"), shop.clean("products"), as_of=REPORTING_DAY
        )
    )
    (scan,) = find_file_scans(plan, "browsing")
    assert (
        "GreaterThanOrEqual(view_timestamp,2024-06-17" in scan
        and "LessThan(view_timestamp,2024-07-01" in scan
    )


def test_top_products_apply_limit_before_shuffle(shop):
    tables = shop.clean("purchases"), shop.clean("products")
    assert "TakeOrderedAndProject" in final_plan(products.top_products(*tables))
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        final_plan(products.top_products_per_category(*tables)),
    )


def test_frequent_pairs_use_one_pruned_scan_and_no_join(shop):
    plan = final_plan(baskets.frequent_pairs(shop.raw("purchases")))
    (scan,) = find_file_scans(plan, "purchases")
    assert (
        "GreaterThan(quantity,0)" in scan
        and "customer_id" not in scan
        and "Join" not in plan
    )


def test_transitions_shuffle_normal_sized_sessions_once(shop):
    plan = final_plan(sessions.count_product_transitions(shop.raw("browsing")))
    assert shuffle_keys(plan) == [["origin", "product_id"], ["session_id"]]


def test_clv_avoids_forced_broadcasts_and_python_udfs(shop):
    plan = final_plan(
        lifetime_value.customer_lifetime_value(
            *map(shop.clean, ("purchases", "products", "customers"))
        )
    )
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)
