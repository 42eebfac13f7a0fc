"""Incremental and streaming tables under shuffled batches, repeated delivery and crashes."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoplens.__main__ import main
from shoplens.functions.numbers import cast_column_to_double
from shoplens.incremental import daily_sales
from shoplens.incremental.customer_table import CustomerTable
from shoplens.incremental.lifetime_value import LifetimeValueTable
from shoplens.incremental.served_offers import ServedOffers
from shoplens.operators.baskets import frequent_pairs, pair_counts
from shoplens.operators.sessions import customer_visits
from shoplens.plans import incremental, incremental_sql, offers, streams, streams_sql
from shoplens.plans.live import LIVE_TABLES, update_live_table
from shoplens.plans.shop import REPORTING_DAY, Shop, quarter_ending
from shoplens.sources.deliveries import read_table_stream
from shoplens.sources.store import Snapshot
from shoplens.streaming.basket_partners import BasketPartners
from shoplens.streaming.best_sellers import MonthlyBestSellers
from shoplens.streaming.outcomes import ViewOutcomes, union_views_and_purchases
from shoplens.streaming.recently_viewed import RecentlyViewed
from shoplens.streaming.runner import process_available, start_stream
from shoplens.streaming.surges import ViewCounts, detect_surges
from shoplens.streaming.view_archive import ViewArchive
from shoplens.streaming.visits import Visits
from tests.comparing import assert_matches_sql, collect_multiset, collect_rows
from tests.shops import arrow_table, odd_shop, write_shop

QUARTER = quarter_ending(REPORTING_DAY)


@pytest.fixture
def stream_with_crashes(spark, tmp_path, monkeypatch):
    """Stream an odd table in two overlapping files; the first run dies before its commit and a later one after."""
    commit = Snapshot.commit

    def die_before(_):
        raise OSError("crashed")

    def die_after(snapshot):
        commit(snapshot)
        raise OSError("crashed")

    def run(source, table, prepare=lambda stream: stream):
        rows = odd_shop()[source]
        inbox = tmp_path / "inbox"
        inbox.mkdir()
        stream = prepare(read_table_stream(spark, str(inbox), source))
        for part, crash in (
            (rows[len(rows) // 3 :], die_before),
            (rows[: len(rows) // 2], die_after),
        ):
            pq.write_table(
                arrow_table(source, part), inbox / f"{crash.__name__}.parquet"
            )
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="crashed"
            ):
                patch.setattr(Snapshot, "commit", crash)
                process_available(stream, table, str(tmp_path / "checkpoint"))
        process_available(stream, table, str(tmp_path / "checkpoint"))
        return table.read()

    return run


def test_customers_survive_crashes(spark, odd_dir, tmp_path, stream_with_crashes):
    table = CustomerTable(spark, str(tmp_path / "table"))
    table.start_from(Shop(spark, odd_dir).raw("customers"))
    stream_with_crashes("customer_updates", table)
    table.start_from(Shop(spark, odd_dir).raw("customers"))
    assert_matches_sql(table.read(), incremental_sql.CUSTOMERS_UPSERT, odd_dir)


def test_lifetime_value_survives_crashes(spark, odd_dir, tmp_path, stream_with_crashes):
    shop = Shop(spark, odd_dir)
    table = LifetimeValueTable(
        spark, str(tmp_path / "table"), shop.clean("products"), shop.clean("customers")
    )
    totals = cast_column_to_double(
        stream_with_crashes("purchases", table), "revenue_generated"
    )
    assert_matches_sql(totals, incremental_sql.CLV_INCREMENTAL_REFRESH, odd_dir)


def test_best_sellers_survive_crashes(spark, odd_dir, tmp_path, stream_with_crashes):
    table = MonthlyBestSellers(
        spark, str(tmp_path / "table"), Shop(spark, odd_dir).clean("products")
    )
    assert_matches_sql(
        stream_with_crashes("purchases", table),
        streams_sql.STREAM_BEST_SELLERS,
        odd_dir,
    )


def test_basket_partners_survive_crashes(spark, odd_dir, tmp_path, stream_with_crashes):
    partners = stream_with_crashes(
        "purchases", BasketPartners(spark, str(tmp_path / "table"))
    )
    assert_matches_sql(partners, streams_sql.STREAM_FREQUENT_PAIRS, odd_dir)


def test_view_counts_survive_crashes(spark, odd_dir, tmp_path, stream_with_crashes):
    counts = stream_with_crashes(
        "browsing", ViewCounts(spark, str(tmp_path / "table"), grain="month")
    )
    assert_matches_sql(
        detect_surges(counts, QUARTER), streams_sql.STREAM_TRENDING_WINDOWS, odd_dir
    )


def test_visits_survive_crashes(spark, odd_dir, tmp_path, stream_with_crashes):
    table = Visits(spark, str(tmp_path / "table"))
    visits = stream_with_crashes(
        "browsing", table, lambda views: views.filter(QUARTER.holds("view_timestamp"))
    )
    assert_matches_sql(visits, streams_sql.STREAM_CUSTOMER_VISITS, odd_dir)


def test_recently_viewed_survives_crashes(
    spark, odd_dir, tmp_path, stream_with_crashes
):
    lists = stream_with_crashes(
        "browsing", RecentlyViewed(spark, str(tmp_path / "table"), as_of=REPORTING_DAY)
    )
    assert_matches_sql(lists, streams_sql.STREAM_RECENTLY_VIEWED, odd_dir)


def test_continuing_a_backfill_live_lets_no_future_view_in(spark, odd_dir, tmp_path):
    backfilled = collect_multiset(
        streams.stream_recently_viewed(spark, odd_dir, str(tmp_path))
    )
    views = [*odd_shop()["browsing"], (1, 1, 7, datetime(2024, 7, 1))]
    (tmp_path / "inbox" / "browsing").mkdir(parents=True)
    pq.write_table(
        arrow_table("browsing", views),
        tmp_path / "inbox" / "browsing" / "views.parquet",
    )
    assert (
        collect_multiset(
            update_live_table(
                "recently_viewed",
                Shop(spark, odd_dir),
                f"{tmp_path}/inbox",
                str(tmp_path),
            )
        )
        == backfilled
    )


def test_a_live_stream_is_followed(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    table = RecentlyViewed(spark, str(tmp_path / "table"), top_n=1)
    running = start_stream(
        read_table_stream(spark, f"{tmp_path}/inbox", "browsing"),
        table,
        f"{tmp_path}/state",
        "0 seconds",
    )
    try:
        for product, day, latest in ((7, 2, 7), (8, 1, 7), (9, 3, 9)):
            pq.write_table(
                arrow_table("browsing", [(1, 1, product, datetime(2024, 5, day))]),
                tmp_path / "next",
            )
            (tmp_path / "next").rename(tmp_path / "inbox" / f"{product}.parquet")
            running.processAllAvailable()
            assert collect_rows(table.read().select("product_id")) == [(latest,)]
    finally:
        running.stop()


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_the_stream_command_takes_up_only_what_is_new(spark, tmp_path, name):
    noon = datetime(2024, 5, 1, 12)
    arrivals = {
        "browsing": [(1, 1, 7, noon)],
        "purchases": [(1, 1, product, noon.date(), 1) for product in (7, 8)],
        "customer_updates": [(1, 2, noon, False, "new", 30, "Ulm", None)],
    }
    data_dir = write_shop(
        tmp_path / "data",
        customers=[(1, "old", 30, "Ulm", None)],
        products=[(7, "saw", "tools", 2)],
    )
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "out")

    def deliver(file_name):
        for feed, rows in arrivals.items():
            (inbox / feed).mkdir(parents=True, exist_ok=True)
            pq.write_table(arrow_table(feed, rows), inbox / feed / file_name)

    deliver("first.parquet")
    main(
        ["stream", name, "--data", data_dir, "--inbox", str(inbox), "--output", output]
    )
    first = collect_multiset(
        update_live_table(name, Shop(spark, data_dir), str(inbox), output)
    )
    deliver("again.parquet")
    assert (
        first
        and collect_multiset(
            update_live_table(name, Shop(spark, data_dir), str(inbox), output)
        )
        == first
    )


def test_a_stream_leaves_no_intermediate_results_behind(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        arrow_table("browsing", [(1, 1, 7, datetime(2024, 5, 1))]),
        tmp_path / "inbox" / "views.parquet",
    )
    shared = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(shared.glob("*/*"))
    table = Visits(spark, str(tmp_path / "table"))
    process_available(
        read_table_stream(spark, f"{tmp_path}/inbox", "browsing"),
        table,
        f"{tmp_path}/state",
    )
    assert table.read().count() == 1 and set(shared.glob("*/*")) == before


def test_updates_are_in_effect_before_they_are_folded_into_a_large_table(
    spark, frame, tmp_path
):
    table = CustomerTable(spark, str(tmp_path))
    people = spark.range(20_000).selectExpr(
        "id", "md5(string(id))", "30", "'Ulm'", "DATE '2024-01-01'"
    )
    table.start_from(people.toDF("customer_id", "name", "age", "city", "signup_date"))
    (starting_rows,) = tmp_path.glob("customers/*/part=*")
    for update, customer, day, name in (
        (1, 1, 5, None),
        (2, 1, 4, "late"),
        (3, 2, 4, "renamed"),
    ):
        change = (
            update,
            customer,
            datetime(2024, 7, day),
            name is None,
            name,
            None,
            None,
            None,
        )
        table.apply(frame("customer_updates", [change]))
    assert collect_rows(table.read().filter("customer_id IN (1, 2)")) == [
        (2, "renamed", -1, None, None, 3)
    ]
    assert table.read().count() == 19_999
    assert str(starting_rows) not in Snapshot(spark, str(tmp_path)).unused_folders()


def test_a_late_older_update_does_not_undo_a_deletion(spark, frame, tmp_path):
    table = CustomerTable(spark, str(tmp_path))
    table.start_from(frame("customers", [(1, "first", 30, "Ulm", None)]))
    for update, day, name, names in (
        (2, 5, None, []),
        (3, 4, "late", []),
        (1, 6, "back", [("back",)]),
    ):
        change = (
            update,
            1,
            datetime(2024, 7, day),
            name is None,
            name,
            None,
            None,
            None,
        )
        table.apply(frame("customer_updates", [change]))
        assert collect_rows(table.read().select("name")) == names


def test_a_late_view_unites_visits_across_partitions(spark, frame, tmp_path):
    midnight = datetime(2024, 5, 6)
    table = Visits(spark, str(tmp_path), grain="day")
    for minutes in ([-2000, -40, -20, 30, 55], [5], [80]):
        table.apply(
            frame(
                "browsing",
                [
                    (1, 1, minute % 2, midnight + timedelta(minutes=minute))
                    for minute in minutes
                ],
            )
        )
    early, start, end = (
        midnight + timedelta(minutes=minute) for minute in (-2000, -40, 80)
    )
    assert sorted(collect_rows(table.read())) == [
        (1, early, early, 1, 1),
        (1, start, end, 6, 2),
    ]


def test_a_visit_of_many_days_is_found_from_either_end(spark, frame, tmp_path):
    table = Visits(spark, str(tmp_path), gap_minutes=600, grain="day")
    views = []
    for hours in ([1, *range(12, 150, 10), 165], [150], [5, 80], [156]):
        batch = [
            (1, 1, hour, datetime(2024, 5, 6) + timedelta(hours=hour)) for hour in hours
        ]
        table.apply(frame("browsing", batch))
        views += batch
        assert collect_multiset(table.read()) == collect_multiset(
            customer_visits(frame("browsing", views), 600)
        )


def test_a_misdated_view_leaves_unrelated_partitions_of_visits_alone(
    spark, frame, tmp_path
):
    table = Visits(spark, str(tmp_path))
    table.apply(
        frame(
            "browsing",
            [(1, 1, 7, datetime(2024, 5, day, 12)) for day in (1, 8, 15, 22)],
        )
    )
    before = set(table.read().inputFiles())
    table.apply(
        frame(
            "browsing",
            [(1, 1, 7, datetime(2001, 1, 3, 12)), (1, 1, 8, datetime(2024, 5, 22, 12))],
        )
    )
    assert [
        Path(file).parent.name for file in before - set(table.read().inputFiles())
    ] == ["part=2024-05-20"]
    assert table.read().count() == 5


def test_late_views_disprove_a_surge(spark, frame, tmp_path):
    table = ViewCounts(spark, str(tmp_path))
    for day, surging in ((10, 1), (9, 0)):
        table.apply(
            frame(
                "browsing",
                [(session, 1, 7, datetime(2024, 5, day, 23)) for session in range(10)],
            )
        )
        assert (
            detect_surges(table.read(), QUARTER)
            .filter("window_end = TIMESTAMP_NTZ '2024-05-11'")
            .count()
            == surging
        )


@pytest.mark.parametrize("views_first", [True, False])
def test_outcomes_match_whichever_side_comes_first(spark, frame, tmp_path, views_first):
    views = [(1, 1, 7, datetime(2024, 6, day, 12)) for day in (1, 2, 23, 24)]
    sales = [(1, 1, 7, day, 1) for day in (date(2024, 6, 9), date(2024, 7, 1))]
    table = ViewOutcomes(spark, str(tmp_path), grain="day")
    for seen, sold in [(views, []), ([], sales), (views, [])][not views_first :]:
        table.apply(
            union_views_and_purchases(frame("browsing", seen), frame("purchases", sold))
        )
    assert collect_rows(
        table.as_of(REPORTING_DAY)
        .orderBy("view_date")
        .select("purchase_date", "outcome")
    ) == [
        (None, "lapsed"),
        (date(2024, 6, 9), "bought"),
        (None, "lapsed"),
        (None, "open"),
    ]


def test_stored_counts_and_partners_are_complete_after_every_batch_as_baskets_outgrow_a_block(
    spark, frame, tmp_path
):
    pick = random.Random(1)
    lines = [(0, 1, product, None, 1) for product in range(7)]
    lines += [
        (
            pick.choice([0, -(2**40), pick.randrange(30) << 19]),
            1,
            pick.randrange(25),
            None,
            1,
        )
        for _ in range(90)
    ]
    table = BasketPartners(spark, str(tmp_path), block_size=6)
    for start, end in ((0, 6), (6, 7), (7, 7), (7, 50), (40, 97)):
        table.apply(frame("purchases", lines[start:end]))
        assert collect_multiset(table.pair_counts()) == collect_multiset(
            pair_counts(frame("purchases", lines[:end]))
        )
        assert collect_multiset(table.read()) == collect_multiset(
            frequent_pairs(frame("purchases", lines[:end]))
        )
    assert all("/partners/" in file for file in table.read().inputFiles())


def test_the_archive_completes_an_append_that_was_killed(spark, frame, tmp_path):
    views = [
        (1, 1, 7, datetime(2024, 5, 1)),
        (1, None, 7, datetime(2024, 5, 2)),
        (None, None, None, None),
    ]
    in_place = "view_date=2024-05-01"
    staged = "_temporary/0/task_202405010000_0001_m_000000/view_date=2024-05-02"
    for folder, view in zip((in_place, staged), views):
        (tmp_path / folder).mkdir(parents=True)
        pq.write_table(
            arrow_table("browsing", [view]), tmp_path / folder / "part-0.parquet"
        )
    archive = ViewArchive(spark, str(tmp_path))
    for _ in range(2):
        archive.apply(frame("browsing", views * 2))
        assert collect_multiset(archive.read().drop("view_date")) == Counter(views)


def test_rebuilding_a_month_touches_no_other_and_can_empty_it(spark, odd_dir, tmp_path):
    purchases, products = map(Shop(spark, odd_dir).clean, ("purchases", "products"))
    path = str(tmp_path / "daily")

    def other_files():
        return {
            file: file.stat().st_mtime_ns
            for file in Path(path).glob("*/part-*")
            if "2024-06" not in str(file)
        }

    daily_sales.build_daily_sales(purchases, products, path)
    before = other_files()
    daily_sales.rebuild_month(purchases.limit(0), products, path, REPORTING_DAY)
    assert (
        daily_sales.read_daily_sales(spark, path)
        .filter("sales_month = '2024-06-01'")
        .isEmpty()
    )
    for _ in range(2):
        daily_sales.rebuild_month(purchases, products, path, date(2024, 6, 11))
        stored = daily_sales.read_daily_sales(spark, path).drop("sales_month")
        assert_matches_sql(stored, incremental_sql.DAILY_SALES_BACKFILL, odd_dir)
    assert len(before) > 12 and other_files() == before


def test_a_later_backfill_rewrites_only_the_open_month(spark, tmp_path):
    lines = [(1, 1, 7, date(2024, 5, 1), 1), (2, 1, 7, date(2024, 6, 25), 1)]
    products = [(7, "saw", "tools", 2)]
    output = str(tmp_path / "out")
    incremental.daily_sales_backfill(
        spark,
        write_shop(tmp_path / "early", purchases=lines, products=products),
        output,
    )
    may = set(tmp_path.glob("out/daily_sales/*2024-05-01/part-*"))
    later = write_shop(
        tmp_path / "later",
        purchases=[*lines, (3, 1, 7, date(2024, 6, 25), 4)],
        products=products,
    )
    assert sorted(
        collect_rows(
            incremental.daily_sales_backfill(spark, later, output).select("units")
        )
    ) == [(1,), (5,)]
    assert may and may == set(tmp_path.glob("out/daily_sales/*2024-05-01/part-*"))


def test_served_offers_follow_their_changes_however_often_these_come(
    spark, frame, tmp_path
):
    schema = "customer_id bigint, product_id bigint, rank int, source string"
    days = [
        [(1, 7, 1, "pairs")],
        [(1, 8, 1, "pairs"), (1, 7, 2, "browsing")],
        [(1, 7, 1, "browsing")],
    ]
    served = ServedOffers(spark, str(tmp_path))
    sent = []
    served.load(frame(schema, days[0]))
    for lists in days[1:]:
        sent.append(served.changes_to(frame(schema, lists)))
        for version in (len(sent), 1):
            served.apply(sent[version - 1], version)
            assert collect_multiset(served.read()) == Counter(lists)


def test_the_change_feed_leaves_the_new_lists_served(spark, odd_dir, tmp_path):
    offers.offer_change_feed(spark, odd_dir, f"{tmp_path}/stepped")
    assert offers.offer_change_feed(
        spark, odd_dir, f"{tmp_path}/direct", days=0
    ).isEmpty()
    stepped, direct = (
        ServedOffers(spark, f"{tmp_path}/{run}/served_offers").read()
        for run in ("stepped", "direct")
    )
    assert collect_multiset(stepped) == collect_multiset(direct)
