"""Sessionization and clickstream analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    lag,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from shoplens.functions.dates import minutes_interval, time_bucket_start, time_bucket
from shoplens.functions.nulls import all_not_null
from shoplens.functions.numbers import safe_divide
from shoplens.primitives.cooccurrence import Cooccurrence
from shoplens.primitives.itemsets import find_frequent_occurrences
from shoplens.primitives.joins import to_directed_pairs, lookup, join_pair_attributes
from shoplens.primitives.lanes import LANE, Lanes
from shoplens.primitives.ordering import MAX_SORTED, top_k, with_lag

VIEW_COLUMNS = ("session_id", "view_timestamp", "product_id")
VISIT_GAP_MINUTES = 30


def session_summary(browsing: DataFrame) -> DataFrame:
    """Summarise each session's timestamped views: time span, counts, entry and exit product and last known customer."""

    def timestamped_value(column: str) -> Column:
        return when(all_not_null(column), struct("view_timestamp", column))

    return (
        browsing.filter(all_not_null("session_id", "view_timestamp"))
        .groupBy("session_id")
        .agg(
            F.max(timestamped_value("customer_id"))["customer_id"].alias("customer_id"),
            F.min("view_timestamp").alias("started_at"),
            F.max("view_timestamp").alias("ended_at"),
            count("*").alias("views"),
            count_if(~all_not_null("customer_id")).alias("anonymous_views"),
            count_distinct("product_id").alias("num_products"),
            F.min(timestamped_value("product_id"))["product_id"].alias("entry_product"),
            F.max(timestamped_value("product_id"))["product_id"].alias("exit_product"),
        )
    )


def crawler_sessions(browsing: DataFrame, max_views_per_minute: int = 20) -> DataFrame:
    """Detect crawler sessions: those with more than ``max_views_per_minute`` views in any clock minute."""
    per_minute = (
        browsing.filter(all_not_null("session_id", "view_timestamp"))
        .groupBy("session_id", time_bucket("view_timestamp", 1))
        .agg(count("*").alias("views"), F.min("view_timestamp").alias("first"))
    )
    sessions = per_minute.groupBy("session_id").agg(
        F.min("first").alias("started_at"),
        count("*").alias("active_minutes"),
        F.sum("views").alias("views"),
        F.max("views").alias("peak_pace"),
    )
    return sessions.filter(col("peak_pace") > max_views_per_minute)


def count_product_transitions(
    browsing: DataFrame, max_sort_rows: int = MAX_SORTED
) -> DataFrame:
    """Count direct transitions (``moves``) from ``product_id`` to a different ``next_product`` within a session.

    Timestamp ties are broken by product id. The input needs no deduplication, as self-transitions are excluded.
    Sessions with more than ``max_sort_rows`` views are sorted across multiple tasks.
    """
    views = browsing.filter(all_not_null(*VIEW_COLUMNS)).select(*VIEW_COLUMNS)
    lagged = with_lag(
        views,
        "session_id",
        ["view_timestamp", "product_id"],
        "product_id",
        "origin",
        max_sort_rows,
    )
    transitions = (
        lagged.filter(col("origin") != col("product_id"))
        .groupBy("origin", "product_id")
        .count()
    )
    return transitions.toDF("product_id", "next_product", "moves")


def next_viewed_products(browsing: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the ``top_n`` products most often viewed after each product, with their ``share`` of its transitions."""
    transitions = count_product_transitions(browsing)
    outgoing_totals = transitions.groupBy("product_id").agg(
        F.sum("moves").alias("leaving")
    )
    return (
        top_k(transitions, ["product_id"], [desc("moves"), "next_product"], top_n)
        .join(outgoing_totals, "product_id")
        .select(
            "product_id",
            "rank",
            "next_product",
            "moves",
            safe_divide("moves", "leaving").alias("share"),
        )
    )


def count_sessions_per_product(browsing: DataFrame) -> DataFrame:
    """Count the distinct ``sessions`` in which each product was viewed."""
    views = browsing.filter(all_not_null("session_id", "product_id"))
    return views.groupBy("product_id").agg(
        count_distinct("session_id").alias("sessions")
    )


def similar_products_by_views(
    browsing: DataFrame, min_sessions: int = 3, top_n: int = 5
) -> DataFrame:
    """Rank each product's ``top_n`` most similar products, among those co-viewed in at least ``min_sessions`` sessions.

    Uses the cosine similarity of the two session sets, which corrects for popularity bias.
    Scores are ranked at nine decimals, so ties are broken by product id rather than floating-point noise.
    """
    pairs = Cooccurrence.of(browsing, "session_id", "product_id").pairs(min_sessions)
    scored = join_pair_attributes(
        pairs, count_sessions_per_product(browsing), "product_id"
    ).select(
        "a",
        "b",
        col("shared").alias("shared_sessions"),
        safe_divide(
            "shared", sqrt(col("sessions_a").cast("double") * col("sessions_b"))
        ).alias("similarity"),
    )
    order = [F.round("similarity", 9).desc(), "similar_product"]
    ranked = top_k(
        to_directed_pairs(scored, "product_id", "similar_product"),
        ["product_id"],
        order,
        top_n,
    )
    return ranked.select(
        "product_id", "rank", "similar_product", "shared_sessions", "similarity"
    )


def frequent_view_paths(
    browsing: DataFrame, min_sessions: int = 10, max_items: int = 4
) -> DataFrame:
    """Find first-view sequences of 2 to ``max_items`` products that occur in at least ``min_sessions`` sessions.

    A frequent path's products form a frequent itemset, and a session matches at most one permutation of an itemset.
    The itemsets are therefore mined first, and each occurrence is then sorted by time.
    """
    return (
        find_frequent_occurrences(_rank_first_views(browsing), min_sessions, max_items)
        .select("held.seen", "held.item")
        .filter(size(array_distinct("seen")) == size("seen"))
        .groupBy(sort_array(arrays_zip("seen", "item"))["item"].alias("path"))
        .agg(count("*").alias("sessions"))
        .filter(col("sessions") >= min_sessions)
        .select(
            array_join(col("path").cast("array<string>"), ",").alias("view_path"),
            size("path").alias("num_items"),
            "sessions",
        )
    )


def customer_visits(
    browsing: DataFrame,
    gap_minutes: int = VISIT_GAP_MINUTES,
    partitioner: Lanes | None = None,
) -> DataFrame:
    """Group each customer's views, across sessions, into visits that end after more than ``gap_minutes`` of inactivity.

    A customer's views are shuffled once and sorted. Skewed customers (hot keys) are sessionized across multiple tasks.

    Args:
        partitioner: the ``Lanes`` already used to partition the views by customer, if any.
    """
    views = browsing.filter(all_not_null("customer_id", "view_timestamp"))
    view_time = col("view_timestamp")
    if partitioner is None:
        partitioner = Lanes.of("customer_id", (views, 1))
        views = partitioner.deal(views, "view_timestamp")
    customer_window = Window.partitionBy("customer_id", LANE).orderBy(view_time)
    within_gap = view_time <= lag(view_time).over(customer_window) + minutes_interval(
        gap_minutes
    )
    visits = (
        views.filter(~partitioner.is_heavy)
        .withColumn("opening", when(~within_gap.eqNullSafe(True), view_time))
        .withColumn("started_at", F.max("opening").over(customer_window))
        .groupBy("customer_id", LANE, "started_at")
        .agg(
            F.max(view_time).alias("ended_at"),
            count("*").alias("views"),
            size(collect_set("product_id")).cast("long").alias("num_products"),
        )
        .drop(LANE)
    )
    return (
        visits.unionByName(
            _sessionize_by_time_bucket(views.filter(partitioner.is_heavy), gap_minutes)
        )
        if partitioner.heavy
        else visits
    )


def _sessionize_by_time_bucket(views: DataFrame, gap_minutes: int) -> DataFrame:
    """Group views into visits using time buckets, which scales to skewed customers.

    Buckets are as wide as the gap, so views in one bucket always belong to the same visit. Only a customer's buckets
    are sorted, and their number is bounded by the time range regardless of the view count.
    """
    bucketed_views = (
        views.withColumn("slot", time_bucket("view_timestamp", gap_minutes))
        .groupBy("customer_id", "slot", "product_id")
        .agg(
            F.min("view_timestamp").alias("first"),
            F.max("view_timestamp").alias("last"),
            count("*").alias("views"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    within_gap = col("first") <= lag("last").over(customer_window) + minutes_interval(
        gap_minutes
    )
    visit_starts = (
        bucketed_views.groupBy("customer_id", "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opening", when(~within_gap.eqNullSafe(True), col("first")))
        .select(
            "customer_id",
            "slot",
            F.max("opening").over(customer_window).alias("started_at"),
        )
    )
    return (
        lookup(bucketed_views, visit_starts, ["customer_id", "slot"])
        .groupBy("customer_id", "started_at")
        .agg(
            F.max("last").alias("ended_at"),
            F.sum("views").alias("views"),
            count_distinct("product_id").alias("num_products"),
        )
    )


def _rank_first_views(browsing: DataFrame) -> DataFrame:
    """Return each session's products as ``group`` and ``item``, with a sort key ``seen`` for their first views.

    The sort key is a rank, which is more compact than a timestamp. Sessions split across tasks use microseconds.
    """
    views = browsing.filter(all_not_null(*VIEW_COLUMNS)).select(*VIEW_COLUMNS)
    partitioner = Lanes.of("session_id", (views, 1))
    grouped_views = partitioner.deal(views, "product_id").groupBy(
        "session_id", LANE, "product_id"
    )
    microseconds = (
        (col("first") - time_bucket_start(lit(0), 1)).cast("decimal(19,6)") * 1_000_000
    ).cast("long")
    rank = dense_rank().over(Window.partitionBy("session_id", LANE).orderBy("first"))
    return (
        grouped_views.agg(F.min("view_timestamp").alias("first"))
        .select(
            "session_id",
            "product_id",
            when(partitioner.is_heavy, microseconds).otherwise(rank),
        )
        .toDF("group", "item", "seen")
    )
