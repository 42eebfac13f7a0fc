"""Unit tests for the core operators, using datasets small enough to verify by hand."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from types import SimpleNamespace

import pytest

from shoplens.functions.dates import Period
from shoplens.operators import (
    accounts,
    baskets,
    cleaning,
    lifetime_value,
    pair_offers,
    prices,
)
from shoplens.operators import products as product_reports
from shoplens.operators import segments, sessions, trends
from shoplens.plans import browsing_sql
from shoplens.plans.shop import Shop
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_multiset,
    collect_rows,
)

DAY = date(2024, 1, 1)


@pytest.fixture(scope="module")
def shop(frame):
    """Cleaned tables built from raw data with duplicates, nulls, a return, and orphan keys (customer 9, product 99)."""
    customers = [
        (1, 25, "X"),
        (1, 25, "X"),
        (2, 26, "X"),
        (3, None, "Y"),
        (4, 51, "Y"),
        (5, 18, "X"),
    ]
    products = [
        (10, "a", 10),
        (20, "a", 5),
        (30, "b", None),
        (40, "a", 7),
        (50, "b", 2),
    ]
    purchases = [
        (100, 1, 10, 2),
        (100, 1, 10, 2),
        (100, 1, 20, 1),
        (101, 2, 10, 1),
        (101, 2, 20, 2),
        (101, 2, 30, 3),
    ]
    purchases += [
        (102, 3, 10, None),
        (102, 3, 50, -1),
        (103, 4, 20, 1),
        (103, 4, 99, 1),
        (104, 9, 10, 1),
    ]
    views = [
        (1, 5, 10, datetime(2024, 1, 14, 23, 59, 59)),
        (2, 5, 10, datetime(2024, 1, 8)),
        (3, 5, 10, datetime(2024, 1, 7, 23, 59, 59)),
        (4, 1, 30, datetime(2024, 1, 1)),
        (5, 3, 20, datetime(2024, 1, 10, 12)),
        (6, 1, 30, datetime(2023, 12, 31, 23, 59, 59)),
        (7, 1, 99, datetime(2024, 1, 9, 12)),
        (8, 5, 10, datetime(2024, 1, 15)),
    ]
    raw_tables = {
        "customers": [(key, f"c{key}", age, city, DAY) for key, age, city in customers],
        "products": [
            (key, f"p{key}", category, price) for key, category, price in products
        ],
        "purchases": [(*ids, DAY, quantity) for *ids, quantity in purchases],
        "browsing": views,
    }
    return SimpleNamespace(
        **{
            table: cleaning.CLEANERS[table](frame(table, rows))
            for table, rows in raw_tables.items()
        }
    )


def test_deduplicates_before_filling_nulls(frame):
    rows = [(1, "Ida", age, "Ulm", DAY) for age in (None, None, -1)]
    assert (
        collect_rows(cleaning.clean_customers(frame("customers", rows)))
        == [(1, "Ida", -1, "Ulm", DAY)] * 2
    )


def test_date_and_timestamp_strings_are_parsed_or_set_to_null(frame):
    purchases = frame(
        "purchase_date string, quantity int", [("2024-01-01", None), ("2024-02-30", 1)]
    )
    browsing = frame(
        "view_timestamp string", [("2024-09-29T02:30:00.000001",), ("soon",)]
    )
    assert set(collect_rows(cleaning.clean_purchases(purchases))) == {
        (DAY, 0),
        (None, 1),
    }
    assert set(collect_rows(cleaning.clean_browsing(browsing))) == {
        (datetime(2024, 9, 29, 2, 30, 0, 1),),
        (None,),
    }


def test_operators_accept_double_prices_long_quantities_and_string_dates(frame):
    customers = frame(
        "customer_id bigint, name string, age bigint, city string",
        [(1, "Ida", 24, "Ulm")],
    )
    products = frame(
        "product_id int, product_name string, category string, price double",
        [(7, "saw", "tools", 12.5)],
    )
    purchases = frame(
        "purchase_id bigint, customer_id bigint, product_id bigint, purchase_date string, quantity bigint",
        [(1, 1, 7, "2024-01-01", 2), (2, 1, 7, "2024-01-02", 4)],
    )
    assert collect_rows(
        segments.customer_segmentation(customers, purchases, products)
    ) == [("Ulm", "18-25", 37.5, 6, 1)]
    assert collect_rows(product_reports.top_products(purchases, products)) == [
        (7, "saw", 6)
    ]
    clv_df = lifetime_value.customer_lifetime_value(purchases, products, customers)
    assert collect_rows(lifetime_value.clv_top_percent(clv_df)) == [(1, "Ida", 75.0, 1)]


def test_segmentation_averages_line_items_and_counts_only_buyers(shop):
    assert_same_rows(
        collect_rows(
            segments.customer_segmentation(
                shop.customers, shop.purchases, shop.products
            )
        ),
        [
            ("X", "18-25", 12.5, 3, 1),
            ("X", "26-35", 20 / 3, 6, 1),
            ("Y", "unclassified", 5.0, 1, 1),
        ],
    )


def test_age_brackets_are_configurable(shop):
    labelled = segments.with_age_bracket(shop.customers, [(0, 25), (51, 120)]).select(
        "age", "age_bracket"
    )
    assert dict(collect_rows(labelled)) == {
        -1: "unclassified",
        18: "0-25",
        25: "0-25",
        26: "unclassified",
        51: "51-120",
    }


def test_top_products_are_sorted_with_ties_broken_by_lowest_id(shop):
    overall = product_reports.top_products(shop.purchases, shop.products)
    per_category = product_reports.top_products_per_category(
        shop.purchases, shop.products, top_n=1
    )
    assert collect_rows(overall) == [(10, "p10", 4), (20, "p20", 4), (30, "p30", 3)]
    assert set(collect_rows(per_category)) == {
        ("a", 10, "p10", 4, 1),
        ("b", 30, "p30", 3, 1),
    }


def test_trends_compare_calendar_days_and_include_unmatched_and_declining_products(
    shop,
):
    trending = trends.trending_products(
        shop.browsing, shop.products, as_of=date(2024, 1, 14)
    )
    assert collect_rows(
        trending.select("product_id", "views_recent", "views_past", "growth_rate")
    ) == [
        (10, 2, 1, 1.0),
        (20, 1, 0, None),
        (99, 1, 0, None),
        (30, 0, 1, -1.0),
    ]


def test_trends_default_to_today_and_reject_zero_day_window(shop, frame):
    views = frame(
        "browsing",
        [(1, 1, 10, datetime.now() - timedelta(days)) for days in (2, 3, 10, 20)],
    )
    assert collect_rows(
        trends.trending_products(views, shop.products).select(
            "views_recent", "views_past"
        )
    ) == [(2, 1)]
    with pytest.raises(ValueError, match="at least one day"):
        trends.trending_products(views, shop.products, days=0)


def test_clv_is_ranked_and_top_percent_cutoff_rounds_up(shop):
    clv_df = lifetime_value.customer_lifetime_value(
        shop.purchases, shop.products, shop.customers
    )
    assert set(collect_rows(lifetime_value.clv_rank(clv_df))) == {
        (1, "c1", 25, 1),
        (2, "c2", 20, 2),
        (4, "c4", 5, 3),
    }
    assert collect_rows(lifetime_value.clv_top_percent(clv_df)) == [(1, "c1", 25, 1)]


def test_top_percent_cutoff_is_exact_and_includes_ties(frame):
    schema = "customer_id bigint, revenue_generated decimal(12,2)"
    assert (
        lifetime_value.clv_top_percent(
            frame(schema, [(n, n) for n in range(100)]), 7
        ).count()
        == 7
    )
    assert (
        lifetime_value.clv_top_percent(
            frame(schema, [(n, n // 4) for n in range(100)]), 5
        ).count()
        == 8
    )


def test_pair_counts_include_only_positive_quantities(shop):
    assert set(collect_rows(baskets.pair_counts(shop.purchases))) == {
        (10, 20, 2),
        (10, 30, 1),
        (20, 30, 1),
        (20, 99, 1),
    }


def test_pair_offers_keep_duplicates_and_exclude_purchased_products_regardless_of_quantity(
    shop,
):
    purchased = pair_offers.customer_products(shop.purchases)
    pairs = baskets.frequent_pairs(shop.purchases)
    offers = pair_offers.recommend_from_pairs(purchased, pairs, shop.products)
    expected = [
        (1, 30, 1),
        (1, 30, 1),
        (1, 99, 1),
        (2, 99, 1),
        (3, 20, 2),
        (3, 30, 1),
        (4, 10, 2),
        (4, 30, 1),
    ]
    assert collect_multiset(offers.drop("product_name", "category")) == Counter(
        [*expected, (9, 20, 2), (9, 30, 1)]
    )


def test_duplicate_accounts_match_transitively_on_single_code_point_edits(frame):
    names = [
        "  ANNA   b",
        "anna b",
        "anxa b",
        "anxa",
        "😀",
        "😁",
        "😁z",
        "naan b",
        "nxa b",
    ]
    rows = [(key, name, 30, "Ulm ", DAY) for key, name in enumerate(names)]
    rows += [
        (20, "anna b", 31, "ulm", DAY),
        (21, "anna b", 30, "ulm2", DAY),
        (22, "anna bc", 30, "ULM", None),
    ]
    groups = accounts.find_duplicate_account_groups(frame("customers", rows))
    assert set(collect_rows(groups)) == {
        *((key, 0, 5) for key in (0, 1, 2, 8, 22)),
        *((key, 4, 3) for key in (4, 5, 6)),
    }


def test_price_takes_effect_at_first_midnight_at_or_after_change(frame):
    changes = [
        (1, 7, datetime(2024, 1, 2), 10),
        (2, 7, datetime(2024, 1, 2), 11),
        (3, 7, datetime(2024, 1, 5), None),
    ]
    changes.append((0, 7, datetime(2024, 1, 3, 0, 0, 0, 1), 12))
    purchases = frame(
        "product_id bigint, purchase_date date",
        [(7, None), *((7, DAY + timedelta(n)) for n in range(5))],
    )
    priced = prices.with_sale_price(purchases, frame("price_changes", changes)).orderBy(
        "purchase_date"
    )
    assert [price for *_, price in collect_rows(priced)] == [
        None,
        None,
        *map(Decimal, (11, 11, 12, 12)),
    ]


@pytest.mark.parametrize("max_sorted", [0, 6])
def test_transitions_match_sql_when_sessions_span_partitions(
    spark, odd_dir, as_if_large, max_sorted
):
    transitions = sessions.count_product_transitions(
        Shop(spark, odd_dir).raw("browsing"), max_sorted
    )
    assert_matches_sql(transitions, browsing_sql.PRODUCT_MOVES, odd_dir)


def test_gap_equal_to_inactivity_timeout_does_not_start_new_visit(frame):
    start = datetime(2024, 4, 7, 2, 15)
    times = [
        start,
        start + timedelta(minutes=30),
        start + timedelta(minutes=60, microseconds=1),
    ]
    visits = sessions.customer_visits(
        frame("browsing", [(n, 1, 7, time) for n, time in enumerate(times)])
    )
    assert set(collect_rows(visits)) == {
        (1, times[0], times[1], 2, 1),
        (1, times[2], times[2], 1, 1),
    }


def test_periods_handle_year_boundaries_and_leap_days():
    assert Period.months_ending(date(2024, 2, 10), 3) == Period(
        date(2023, 12, 1), date(2024, 2, 10)
    )
    assert Period.days_ending(date(2024, 3, 3), 3).previous() == Period(
        date(2024, 2, 27), date(2024, 2, 29)
    )
