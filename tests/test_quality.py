"""Tests for feed monitoring, crawler quarantine and account erasure. All names are fictional."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from shoplens.functions.dates import Period
from shoplens.operators.quality import daily_feed_health
from shoplens.plans import batch, browsing, customers, offers, products, quality
from shoplens.plans.shop import Shop
from tests.comparing import collect_multiset, collect_rows
from tests.shops import odd_shop, write_shop

DAY = date(2024, 1, 1)


def test_outage_is_flagged_and_excluded_from_baseline(frame):
    monday_counts = [10, 20, 0, 7, 21]
    purchases = [
        (n, 1, 7, DAY + timedelta(weeks=week), 1)
        for week, count in enumerate(monday_counts)
        for n in range(count)
    ]
    health = daily_feed_health(
        frame("purchases", purchases),
        frame("browsing", []),
        Period(DAY, date(2024, 1, 29)),
    )
    actual = (
        health.filter("table_name = 'purchases' AND weekday(day) = 0")
        .orderBy("day")
        .select("usual_rows", "status")
    )
    assert collect_rows(actual) == [
        (None, "unknown"),
        (10, "ok"),
        (15, "missing"),
        (15, "low"),
        (10, "high"),
    ]


def test_crawler_quarantine_accepts_all_non_crawler_views(spark, odd_dir, tmp_path):
    crawlers = quality.crawler_quarantine(spark, odd_dir, str(tmp_path))
    assert collect_rows(crawlers.select("session_id")) == [(998,)]
    accepted = Shop(spark, f"{tmp_path}/accepted").clean("browsing")
    assert collect_multiset(accepted) == Counter(
        {view for view in odd_shop()["browsing"] if view[0] != 998}
    )


@pytest.fixture
def faulty_dir(tmp_path):
    """Data with one defect per repair job: conflicting customer, null date, crawler, deleted account, anonymous view."""
    day = date(2024, 6, 30)
    noon = datetime(2024, 6, 30, 12)
    crawler_views = [
        (1, 2, 7, noon + timedelta(seconds=second)) for second in range(21)
    ]
    return write_shop(
        tmp_path / "data",
        customers=[
            (1, "Ann", 30, "Ulm", None),
            (1, "Ann", 31, "Ulm", None),
            (2, "Bo", 40, "Ulm", None),
        ],
        products=[(7, "saw", "tools", 10), (8, "tea", "food", 2)],
        purchases=[
            (1, 1, 7, day, 1),
            (2, 1, 7, None, 5),
            (3, 2, 7, day, 1),
            (4, 2, 7, day, 0),
        ],
        browsing=[*crawler_views, (2, 1, 7, noon), (2, None, 8, noon)],
        customer_updates=[(1, 2, noon, True, None, None, None, None)],
    )


def test_chained_repairs_produce_valid_input_for_downstream_jobs(
    spark, faulty_dir, tmp_path
):
    data_dir = faulty_dir
    output_dir = f"{tmp_path}/out"
    for repair_job, subdir in (
        (quality.crawler_quarantine, "accepted"),
        (quality.purchase_quarantine, "audited"),
        (quality.resolve_customer_conflicts, "resolved"),
        (browsing.stitch_anonymous_views, "stitched"),
        (quality.erase_deleted_customers, "erased"),
    ):
        repair_job(spark, data_dir, output_dir)
        data_dir = f"{output_dir}/{subdir}"
    trends = products.trending_products(spark, f"{output_dir}/accepted")
    assert collect_rows(trends.select("product_id", "views_recent")) == [(7, 1), (8, 1)]
    assert collect_rows(customers.customer_lifetime_value(spark, data_dir)) == [
        (1, "Ann", 10.0)
    ]
    assert set(collect_rows(offers.browsed_categories(spark, data_dir))) == {
        (1, "tools"),
        (1, "food"),
    }
    with pytest.raises(ValueError, match="would replace tables"):
        quality.crawler_quarantine(spark, f"{output_dir}/audited", output_dir)


def test_repair_and_report_erases_deleted_customer_ids_from_quarantine(
    spark, faulty_dir, tmp_path
):
    totals = set(
        collect_rows(batch.repair_and_report(spark, faulty_dir, f"{tmp_path}/out"))
    )
    assert {
        ("customers", 1, 1),
        ("purchases", 2, 1),
        ("browsing", 2, 1),
        ("revenue_per_customer", 1, 1000),
    } < totals
    quarantine = Shop(spark, f"{tmp_path}/out/quarantine")
    assert collect_multiset(quarantine.raw("purchases").select("customer_id")) == {
        (1,): 1,
        (None,): 1,
    }
    assert collect_multiset(quarantine.raw("browsing").select("customer_id")) == {
        (None,): 21
    }
    assert (
        set(collect_rows(batch.repair_and_report(spark, faulty_dir, f"{tmp_path}/out")))
        == totals
    )


def test_erasure_preserves_sales_and_skips_reactivated_accounts(spark, tmp_path):
    def make_update(update_id, customer_id, name):
        return (
            update_id,
            customer_id,
            datetime(2024, 7, update_id),
            name is None,
            name,
            None,
            None,
            None,
        )

    changes = [(1, 1, "Ida"), (2, 1, None), (3, 2, None), (4, 3, None), (5, 3, "Cy")]
    data_dir = write_shop(
        tmp_path / "data",
        customers=[
            (key, name, 30, "Ulm", DAY)
            for key, name in ((1, "Ida"), (2, "Bo"), (3, "Cy"))
        ],
        customer_updates=[make_update(*row) for row in changes],
        purchases=[(1, customer_id, 7, DAY, 1) for customer_id in (1, 2, 3)],
        browsing=[(1, 1, 7, None)],
    )
    quality.erase_deleted_customers(spark, data_dir, str(tmp_path))
    erased = Shop(spark, f"{tmp_path}/erased")
    assert collect_rows(erased.clean("customers").select("name")) == [("Cy",)]
    assert set(collect_rows(erased.raw("customer_updates").select("customer_id"))) == {
        (3,)
    }
    assert collect_multiset(erased.clean("purchases").select("customer_id")) == {
        (None,): 2,
        (3,): 1,
    }
    assert collect_rows(erased.clean("browsing")) == [(1, None, 7, None)]
