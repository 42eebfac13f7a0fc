"""Test jobs against small, hand-computed datasets that cover ties, nulls and boundaries. All names are fictional."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from shoplens.plans.catalog import all_jobs
from tests.comparing import assert_same_rows, collect_rows
from tests.shops import write_shop


class Example(NamedTuple):
    """A job's input tables and its expected output rows after applying the ``shown`` filter."""

    tables: dict[str, list[tuple]]
    expected: list[tuple]
    shown: str = "true"
    settings: dict = {}


def may(day):
    return date(2024, 5, day)


def june(day):
    return date(2024, 6, day)


def at(day, hour=0, minute=0):
    return datetime(2024, 6, day, hour, minute)


def baskets(*item_lists):
    """Build guest purchase rows, with one basket per list and one unit of each product."""
    return [
        (basket_id, None, product, june(1), 1)
        for basket_id, items in enumerate(item_lists)
        for product in items
    ]


def catalogue(*categories):
    """Build product rows with sequential IDs starting at 1 and a price of 10."""
    return [
        (product_id, f"p{product_id}", category, 10)
        for product_id, category in enumerate(categories, 1)
    ]


SHOP = {
    "customers": [
        *[(1, "Ann", 25, "Ulm", may(10))] * 2,
        (2, "Bo", 26, "Ulm", may(20)),
        (3, "Cy", None, None, june(1)),
        (4, "Di", 51, "Ulm", None),
    ],
    "products": [
        (7, "saw", "tools", 10),
        (8, "tea", "food", 2),
        (9, "cup", None, None),
    ],
    "purchases": [
        *[(100, 1, 7, may(15), 1)] * 2,
        (100, 1, 8, may(15), 3),
        (100, 2, 8, may(15), 1),
        (101, 1, 7, june(30), 2),
        (None, 3, 9, june(2), 4),
        (102, 2, 7, june(3), -1),
        (103, None, 8, june(4), 5),
        (104, 1, 99, None, None),
    ],
    "browsing": [*[(1, 1, 7, at(1, 10))] * 2, (None, 1, None, None), (2, 5, 8, at(2))],
}

RECOMMENDATION_SHOP = {
    "customers": [(1, "Ann", 25, "Ulm", None), (2, "Bo", 26, "Ulm", None)],
    "products": catalogue("a", "a", "b", "b"),
    "purchases": [*baskets([1, 2], [3], [3], [4]), (9, 1, 1, None, -1)],
    "browsing": [(1, 1, 4, at(24))],
}

EXAMPLES = {
    "data_quality_report": Example(
        SHOP,
        [
            *(
                (table, "duplicate_rows", "*", 1)
                for table in ("customers", "purchases", "browsing")
            ),
            *(
                ("customers", "null_values", column, 1)
                for column in ("age", "city", "signup_date")
            ),
            *(
                ("products", "null_values", column, 1)
                for column in ("category", "price")
            ),
            *(
                ("purchases", "null_values", column, 1)
                for column in ("purchase_id", "customer_id")
            ),
            *(
                ("purchases", "null_values", column, 1)
                for column in ("purchase_date", "quantity")
            ),
            *(
                ("browsing", "null_values", column, 1)
                for column in ("session_id", "product_id", "view_timestamp")
            ),
            ("purchases", "non_positive", "quantity", 1),
            ("purchases", "orphan_keys", "product_id", 1),
            ("browsing", "orphan_keys", "customer_id", 1),
        ],
        "failing_rows > 0",
    ),
    "clean_shop_tables": Example(
        SHOP,
        [
            ("customers", 5, 4, 1, 1, 2),
            ("products", 3, 3, 0, 1, 1),
            ("purchases", 9, 8, 1, 1, 3),
            ("browsing", 4, 3, 1, 0, 3),
        ],
    ),
    "revenue_reconciliation": Example(
        {**SHOP, "products": [*SHOP["products"], (8, "tea", "food", 3)]},
        [
            (may(1), "counted", 1, 10.0, 10.0),
            (may(1), "duplicate", 1, 10.0, 0.0),
            (may(1), "multiplied", 2, 12.0, 20.0),
            (june(1), "counted", 2, 20.0, 20.0),
            (june(1), "return", 1, -10.0, 0.0),
            (june(1), "guest", 1, 15.0, 0.0),
            (None, "no_quantity", 1, 0.0, 0.0),
        ],
    ),
    "resolve_customer_conflicts": Example(
        {
            "customers": [
                *[(1, "Ann", 30, "Ulm", may(1))] * 2,
                (1, "Anne", -1, None, june(1)),
                (1, "Anna", None, "", june(1)),
                (1, "Zoe", 99, "Zug", None),
                (2, None, -1, None, None),
                (None, "Bo", 30, "Ulm", None),
            ]
        },
        [(1, "Anne", 30, "", may(1), 4), (2, None, None, None, None, 1)],
    ),
    "impute_missing_ages": Example(
        {
            "customers": [
                (key, "Ann", age, city, None)
                for key, (age, city) in enumerate(
                    [(1, "Ulm"), (110, "Ulm"), (111, "Ulm"), (0, "Zug"), (36, None)]
                )
            ]
        },
        [
            (0, "Ulm", 1, "given", "unclassified"),
            (1, "Ulm", 110, "given", "unclassified"),
            (2, "Ulm", 1, "city", "unclassified"),
            (3, "Zug", 36, "overall", "36-50"),
            (4, None, 36, "given", "36-50"),
        ],
    ),
    "purchase_line_values": Example(
        SHOP,
        [
            (100, 1, 7, "Ann", 25, "Ulm", "18-25", 1, 10.0),
            (100, 1, 8, "Ann", 25, "Ulm", "18-25", 3, 6.0),
            (101, 1, 7, "Ann", 25, "Ulm", "18-25", 2, 20.0),
            (100, 2, 8, "Bo", 26, "Ulm", "26-35", 1, 2.0),
            (None, 3, 9, "Cy", -1, None, "unclassified", 4, 0.0),
        ],
    ),
    "segment_purchase_counts": Example(
        SHOP, [("Ulm", "18-25", 2), ("Ulm", "26-35", 1), (None, "unclassified", 0)]
    ),
    "segment_basket_values": Example(
        SHOP,
        [("Ulm", "18-25", 2, 18.0, 16.0, 20.0), ("Ulm", "26-35", 1, 2.0, 2.0, 2.0)],
    ),
    "segment_revenue_cube": Example(
        SHOP,
        [
            (3, "Ulm", None, None, 38.0, 7, 2),
            (3, None, None, None, 0.0, 4, 1),
            (6, None, None, "tools", 30.0, 3, 1),
            (6, None, None, "food", 8.0, 4, 2),
            (6, None, None, None, 0.0, 4, 1),
            (7, None, None, None, 38.0, 11, 3),
        ],
        "rolled_up IN (3, 6, 7)",
    ),
    "top_products_per_segment": Example(
        SHOP,
        [
            ("Ulm", "18-25", 1, 7, 3),
            ("Ulm", "18-25", 2, 8, 3),
            ("Ulm", "26-35", 1, 8, 1),
            (None, "unclassified", 1, 9, 4),
        ],
    ),
    "customer_profile": Example(
        SHOP,
        [
            (1, 2, 6, 36.0, may(15), june(30), "food", 2, 1, at(1, 10)),
            (2, 1, 1, 2.0, may(15), may(15), "food", 0, 0, None),
            (3, 0, 4, 0.0, june(2), june(2), None, 0, 0, None),
            (4, 0, 0, 0.0, None, None, None, 0, 0, None),
        ],
    ),
    "rfm_scores": Example(
        SHOP,
        [(1, 0, 2, 36.0, 4, 4, 4), (2, 46, 1, 2.0, 1, 2, 2), (3, 28, 0, 0.0, 2, 1, 1)],
    ),
    "signup_cohort_retention": Example(
        SHOP,
        [
            (may(1), may(1), 0, 2, 2, 1.0),
            (may(1), june(1), 1, 2, 1, 0.5),
            (june(1), june(1), 0, 1, 1, 1.0),
        ],
    ),
    "cohort_value_curves": Example(
        SHOP,
        [
            (may(1), may(1), 0, 2, 18.0, 9.0),
            (may(1), june(1), 1, 2, 20.0, 19.0),
            (june(1), june(1), 0, 1, 0.0, 0.0),
        ],
    ),
    "revenue_bridge": Example(
        SHOP,
        [
            (may(1), "new", 2, 18.0),
            (june(1), "new", 1, 0.0),
            (june(1), "expansion", 1, 4.0),
            (june(1), "lost", 1, -2.0),
        ],
    ),
    "value_tier_migration in March": Example(
        {
            "products": catalogue("a"),
            "purchases": [
                (1, 1, 1, date(2023, 10, 1), 1),
                (2, 1, 1, date(2024, 3, 31), 2),
                (3, 2, 1, date(2023, 9, 30), 1),
                (4, 3, 1, date(2023, 12, 31), 2),
            ],
        },
        [(1, 1, 1, 10.0, 20.0, 1.0), (3, 0, 1, 20.0, 0.0, 1.0)],
        settings={"as_of": date(2024, 3, 31)},
    ),
    "value_tier_migration in September": Example(
        {
            "products": catalogue("a"),
            "purchases": [
                (1, 1, 1, date(2024, 3, 31), 1),
                (2, 1, 1, date(2024, 7, 1), 1),
                (3, 2, 1, date(2024, 4, 1), 1),
            ],
        },
        [(0, 1, 1, 0.0, 10.0, 1.0), (1, 0, 1, 10.0, 0.0, 1.0)],
        settings={"as_of": date(2024, 9, 30)},
    ),
    "buy_again_reminders": Example(
        {
            "purchases": [
                *((1, 1, 7, june(day), 1) for day in (10, 14, 14, 26)),
                *((2, 1, 8, june(day), 1) for day in (1, 11, 21)),
                *(
                    (3, 1, 9, purchase_date, 1)
                    for purchase_date in (june(1), june(2), date(2024, 7, 1), None)
                ),
            ]
        },
        [
            (1, 7, 3, june(26), 4, june(30), True),
            (1, 8, 3, june(21), 10, date(2024, 7, 1), False),
        ],
    ),
    "category_monthly_revenue": Example(
        SHOP,
        [
            ("tools", may(1), 10.0, None, 10 / 18, 10.0),
            ("tools", june(1), 20.0, 1.0, 20 / 30, 30.0),
            ("food", may(1), 8.0, None, 8 / 18, 8.0),
            ("food", june(1), 10.0, 0.25, 10 / 30, 18.0),
            (None, may(1), 0.0, None, 0.0, 0.0),
            (None, june(1), 0.0, None, 0.0, 0.0),
        ],
        "sales_month >= '2024-05-01'",
    ),
    "product_abc_classes": Example(
        {
            "products": [
                (product, "tea", None, price)
                for product, price in enumerate([5, 40, 40, 15, None])
            ],
            "purchases": baskets(range(5)),
        },
        [
            (1, 40.0, 1, 0.4, "A"),
            (2, 40.0, 2, 0.8, "A"),
            (3, 15.0, 3, 0.95, "B"),
            (0, 5.0, 4, 1.0, "C"),
        ],
    ),
    "product_return_rates": Example(
        {
            "purchases": [
                (basket, 1, product, None, quantity)
                for basket, product, quantity in [
                    (1, 7, 2),
                    (1, 7, -3),
                    (2, 7, 2),
                    (3, 8, -1),
                    (None, 9, 1),
                    (4, 9, 0),
                ]
            ]
        },
        [(7, 4, 2, 1, 0.5), (8, 0, 0, 1, None)],
    ),
    "price_history": Example(
        {
            "price_changes": [
                (change_id, 7, at(day), price)
                for change_id, (day, price) in enumerate(
                    [(1, 5), (2, 5), (3, 6), (3, 4), (4, None)]
                )
            ]
        },
        [(7, 1, 5, at(1), at(3)), (7, 2, 4, at(3), None)],
    ),
    "price_change_impact": Example(
        {
            "products": catalogue("three days after the first price", "alone"),
            "price_changes": [
                (1, 1, datetime(2024, 3, 1), 10),
                (2, 1, datetime(2024, 3, 4), 8),
                (3, 2, datetime(2024, 1, 1), 10),
                (4, 2, datetime(2024, 3, 1), 5),
            ],
            "purchases": [
                (1, 1, 2, date(2024, month, day), quantity)
                for month, day, quantity in [
                    (2, 15, 99),
                    (2, 16, 4),
                    (3, 14, 12),
                    (3, 15, 99),
                ]
            ],
        },
        [("alone", "cut", 1, -0.5, 4, 12, 2.0, -4.0, 2 * 3**0.5)],
    ),
    "trending_history": Example(
        {
            "browsing": [
                (1, 1, 7, at(23, 23, 59)),
                (2, None, 7, at(30)),
                (3, 1, 7, at(30)),
                *[(3, 1, 8, at(30))] * 2,
            ]
        },
        [
            (june(29), 1, 7, 1, 0, 1, None),
            (june(30), 1, 7, 2, 1, 1, 1.0),
            (june(30), 2, 8, 1, 0, 1, None),
        ],
        "as_of >= '2024-06-29'",
    ),
    "association_rules": Example(
        {
            "purchases": baskets(
                *[[7, 8]] * 5, *[[7]] * 45, *[[5, 6]] * 4, *[[9]] * 46, [None]
            )
        },
        [(7, 8, 5, 0.05, 0.1, 2.0), (8, 7, 5, 0.05, 1.0, 2.0)],
    ),
    "category_rules": Example(
        {
            "products": catalogue("a", "a", "b", None, "c"),
            "purchases": baskets(*[[1, 3]] * 3, *[[1, 2, 3, 4]] * 2, *[[5]] * 5, [4]),
        },
        [("a", "b", 5, 0.5, 1.0, 2.0), ("b", "a", 5, 0.5, 1.0, 2.0)],
    ),
    "product_families": Example(
        {
            "purchases": baskets(
                *[[1, 2], [2, 3], [5, 6]] * 3, *[[3, 4]] * 2, *[[1]] * 147, *[[5]] * 148
            )
        },
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)],
    ),
    "multi_hop_recommendations": Example(
        {
            "purchases": [
                *baskets([1, 2], [1, 3], [2, 4], [3, 4], [4, 5], [5, 6]),
                (9, 1, 1, None, -1),
            ]
        },
        [(1, 1, 2, 1, 1), (1, 2, 3, 1, 1), (1, 3, 4, 2, 2), (1, 4, 5, 3, 2)],
    ),
    "blended_recommendations": Example(
        RECOMMENDATION_SHOP,
        [
            (1, 1, 2, "pairs", 1),
            (1, 2, 3, "browsing", 2),
            (1, 3, 4, "browsing", 1),
            (2, 1, 3, "best_seller", 2),
            (2, 2, 1, "best_seller", 1),
            (2, 3, 2, "best_seller", 1),
            (2, 4, 4, "best_seller", 1),
        ],
    ),
    "offer_change_feed": Example(
        {
            **RECOMMENDATION_SHOP,
            "purchases": [*RECOMMENDATION_SHOP["purchases"], (10, 2, 2, june(30), 0)],
        },
        [
            (1, 3, "update", 2, "best_seller", 2, "browsing"),
            (1, 4, "update", 3, "best_seller", 3, "browsing"),
            (2, 1, "update", 2, "best_seller", 1, "pairs"),
            (2, 2, "delete", 3, "best_seller", None, None),
            (2, 3, "update", 1, "best_seller", 2, "best_seller"),
            (2, 4, "update", 4, "best_seller", 3, "best_seller"),
        ],
    ),
    "offer_coverage": Example(
        RECOMMENDATION_SHOP,
        [
            ("pairs", 1, 1, 1, 1.0, 1.0, 0.25),
            ("browsing", 2, 2, 2, 0.5, 2.0, 0.5),
            ("best_seller", 4, 4, 4, 0.25, 4.0, 1.0),
            (None, 7, 4, 4, 2 / 7, 49 / 13, 1.0),
        ],
    ),
    "pair_offer_backtest": Example(
        {
            "purchases": [
                *(
                    (basket, 9, product, may(31), 1)
                    for basket, product in [(1, 1), (1, 2), (2, 1), (2, 3)]
                ),
                (3, 1, 1, may(31), 1),
                *((4, 1, product, june(1), 1) for product in (1, 3, 4, None)),
            ]
        },
        [(1, 1, 1, 0, 0.0, 0.0), (5, 1, 2, 1, 1.0, 0.5), (10, 1, 2, 1, 1.0, 0.5)],
    ),
    "session_summary": Example(
        {
            "browsing": [
                *[
                    (1, None, 8, at(1)),
                    (1, None, 7, at(1)),
                    (1, 5, None, at(2)),
                    (1, 4, 9, at(3)),
                ]
                * 2,
                *[
                    (1, 3, 6, at(3)),
                    (1, 6, 1, None),
                    (2, None, None, at(1)),
                    (None, 1, 1, at(1)),
                ],
            ]
        },
        [
            (1, 4, at(1), at(3), 5, 2, 4, 7, 9),
            (2, None, at(1), at(1), 1, 1, 0, None, None),
        ],
    ),
    "stitch_anonymous_views": Example(
        {
            "browsing": [
                *[
                    (1, 6, 7, at(2)),
                    (1, 5, 7, at(2)),
                    (1, 4, 7, at(6)),
                    (2, 3, 7, at(30)),
                    (3, 2, 7, None),
                ],
                *(
                    (1, None, 7, timestamp)
                    for timestamp in (
                        at(1),
                        at(4),
                        at(4),
                        at(4, 0, 1),
                        at(6),
                        at(9),
                        None,
                    )
                ),
                *[(2, None, 7, at(1)), (3, None, 7, at(1))],
            ]
        },
        [
            *((1, None, 7, timestamp, 5, "stitched") for timestamp in (at(1), at(4))),
            *(
                (1, None, 7, timestamp, 4, "stitched")
                for timestamp in (at(4, 0, 1), at(6), at(9))
            ),
            (1, None, 7, None, None, "anonymous"),
            (2, None, 7, at(1), 3, "stitched"),
            (3, None, 7, at(1), None, "anonymous"),
        ],
        "id_source != 'given'",
    ),
    "daily_engagement": Example(
        {
            "browsing": [
                (1, 1, None, at(30, 23, 59)),
                (2, 2, 7, at(24)),
                (3, 3, 7, at(23)),
                (4, None, 7, at(30)),
            ],
            "purchases": [
                (1, 1, 7, june(30), 1),
                (2, 4, 7, june(1), 1),
                (3, 5, 7, may(31), 1),
                (4, 6, 7, june(30), 0),
            ],
        },
        [
            (date(2024, 4, 1), 0, 0, 0, 0, 0, None),
            (june(29), 0, 0, 0, 2, 4, 0.0),
            (june(30), 1, 1, 1, 2, 4, 0.25),
        ],
        "activity_date NOT BETWEEN '2024-04-02' AND '2024-06-28'",
    ),
    "next_viewed_products": Example(
        {
            "browsing": [
                (1, 1, item, at(day))
                for item, day in [(8, 1), (7, 1), (8, 2), (7, 3), (None, 4), (9, 5)]
            ]
        },
        [(7, 1, 8, 1, 0.5), (7, 2, 9, 1, 0.5), (8, 1, 7, 1, 1.0)],
    ),
    "similar_products_by_views": Example(
        {
            "browsing": [
                (session, None, product, None)
                for session, viewed_products in enumerate(
                    [*[[1, 2, 3]] * 3, *[[1]] * 9, *[[4, 5]] * 2]
                )
                for product in viewed_products
            ]
        },
        [(1, 1, 2, 3, 0.5), (1, 2, 3, 3, 0.5), (2, 1, 3, 3, 1.0), (2, 2, 1, 3, 0.5)],
        "product_id != 3",
    ),
    "frequent_view_paths": Example(
        {
            "browsing": [
                *(
                    (key, 1, product, at(day))
                    for key in range(10)
                    for product, day in [(3, 1), (1, 2), (2, 2), (3, 5)]
                ),
                *((key, 1, 4, at(9)) for key in range(9)),
            ]
        },
        [("3,1", 2, 10), ("3,2", 2, 10)],
    ),
    "view_to_purchase_conversion": Example(
        {
            "browsing": [
                (1, customer, 7, at(1, 23, 59)) for customer in (1, 2, 3, 4, None)
            ],
            "purchases": [
                (1, 1, 7, june(8), 1),
                (2, 2, 7, june(9), 1),
                (3, 3, 7, may(31), 1),
                (4, 4, 7, june(1), 0),
            ],
        },
        [(7, 4, 1, 0.25)],
    ),
    "last_view_attribution": Example(
        {
            "browsing": [
                *[
                    (1, 1, 7, at(1, 23, 59)),
                    (1, 1, 7, at(2)),
                    (None, 1, 7, at(9, 23)),
                    (2, 1, 7, at(9, 23)),
                ],
                *[(3, 1, 7, at(10)), (4, None, 7, at(9))],
            ],
            "purchases": [(1, 1, 7, june(9), 1), (2, None, 7, june(9), 1)],
        },
        [
            (1, 1, 7, june(9), 1, 3, at(9, 23), 2),
            (2, None, 7, june(9), 1, 0, None, None),
        ],
    ),
    "abandoned_views": Example(
        {
            "browsing": [
                (day, 1, product, at(day))
                for product, first in [(7, 17), (8, 16), (9, 20)]
                for day in (first, 30)
            ],
            "purchases": [
                (1, 1, 7, june(16), 1),
                (2, 1, 7, None, 1),
                (3, 1, 9, june(20), 1),
            ],
        },
        [(1, 7, 2, 2, at(17), at(30))],
    ),
    "substitute_products": Example(
        {
            "products": catalogue("a", "a", "a", "b"),
            "browsing": [
                (1, 1, 1, at(1)),
                (1, 1, 2, at(1)),
                (1, 1, 4, at(1)),
                (2, 2, 1, at(1)),
            ],
            "purchases": [
                (1, 1, 2, june(1), 1),
                (1, 1, 3, june(1), 1),
                (2, 2, 3, june(2), 1),
            ],
        },
        [(1, 1, 2, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since query planning dominates the runtime of small jobs."""

    def run_example(name, data_dir):
        tables, _, predicate, settings = EXAMPLES[name]
        return collect_rows(
            all_jobs()[name.split()[0]](
                spark, write_shop(data_dir, **tables), **settings
            ).filter(predicate)
        )

    example_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_example
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp("shop"))
        for name in example_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_example(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)
