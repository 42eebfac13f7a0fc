"""High fan-out jobs must limit data movement and return the same results when hot keys are split across tasks."""

import re
from datetime import date

import numpy as np
import pytest
from shoplens.operators.sessions import customer_visits
from shoplens.operators.trends import trending_history
from shoplens.plans.batch import repair_and_report
from shoplens.plans.browsing import frequent_view_paths
from shoplens.plans.offers import (
    blended_recommendations,
    offer_change_feed,
    recommend_from_browsing_top,
)
from shoplens.plans.shop import Shop
from shoplens.sources import workspace
from tests.comparing import final_plan


@pytest.fixture
def shop(spark, odd_dir, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return Shop(spark, odd_dir)


@pytest.fixture
def stored(monkeypatch):
    """Capture the physical plan and DataFrame of every intermediate result materialized during the test."""
    results, original_store = [], workspace._store

    def store_spy(df, *args):
        materialized_df = original_store(df, *args)
        results.append(
            (df._jdf.queryExecution().executedPlan().toString(), materialized_df)
        )
        return materialized_df

    monkeypatch.setattr(workspace, "_store", store_spy)
    return results


def test_repair_does_not_materialize_extra_copy_of_views(spark, odd_dir, stored):
    repair_and_report(spark, odd_dir)
    materialized_count = sum(
        df.count() for _, df in stored if "view_timestamp" in df.columns
    )
    assert materialized_count < Shop(spark, odd_dir).clean("browsing").count()


def test_offer_change_feed_cleans_purchases_once_for_both_snapshots(shop, stored):
    offer_change_feed(shop.spark, shop.data_dir)
    assert sum("purchases.parquet" in plan for plan, _ in stored) == 1


def test_top_recommendations_are_ranked_without_name_or_category_columns(shop):
    plan = final_plan(recommend_from_browsing_top(shop.spark, shop.data_dir))
    ranking_nodes = [line for line in plan.splitlines() if "row_number()" in line]
    assert ranking_nodes and not any(
        "product_name" in line or "category" in line for line in ranking_nodes
    )
