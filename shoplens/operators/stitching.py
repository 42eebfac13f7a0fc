"""Identity stitching: attribute anonymous views to a signed-in customer from the same session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from shoplens.functions.nulls import all_not_null
from shoplens.primitives.joins import lookup
from shoplens.primitives.ordering import running_totals
from shoplens.sources.workspace import materialize

SESSION_TIMESTAMP_KEYS = ["session_id", "view_timestamp"]


def stitch_anonymous_views(browsing: DataFrame) -> DataFrame:
    """Add ``resolved_customer_id`` and ``id_source`` (``given``, ``stitched`` or ``anonymous``) to each view.

    An anonymous view gets the customer id of the nearest signed-in view in its session, with no time limit; ties are
    broken by earliest view, then lowest id. Views with a null session or timestamp are excluded from matching. Nearly
    all sessions have a single customer and need no sorting. Scans ``browsing`` several times.
    """
    valid_views = browsing.filter(all_not_null(*SESSION_TIMESTAMP_KEYS))
    is_signed_in = all_not_null("customer_id")
    id_bounds = F.min("customer_id").alias("lowest"), F.max("customer_id").alias(
        "highest"
    )
    session_customers = materialize(
        valid_views.filter(is_signed_in).groupBy("session_id").agg(*id_bounds)
    )
    nearest = _nearest_customers(
        lookup(
            valid_views,
            session_customers.filter("lowest < highest"),
            "session_id",
            "semi",
        )
    )
    resolved_id = when(all_not_null("view_timestamp"), coalesce("nearest", "lowest"))
    source = when(resolved_id.isNull(), "anonymous").otherwise("stitched")
    signed_out = lookup(
        lookup(browsing.filter(~is_signed_in), session_customers, "session_id", "left"),
        nearest,
        SESSION_TIMESTAMP_KEYS,
        "left",
    )
    resolved = signed_out.select(
        *browsing.columns,
        resolved_id.alias("resolved_customer_id"),
        source.alias("id_source"),
    )
    return resolved.union(
        browsing.filter(is_signed_in).select("*", "customer_id", lit("given"))
    )


def _nearest_customers(views: DataFrame) -> DataFrame:
    """Find the ``nearest`` customer per session and timestamp via a distributed running count of signed-in events."""
    events = views.groupBy(SESSION_TIMESTAMP_KEYS).agg(
        F.min("customer_id").alias("customer_id")
    )
    measures = {"signed": all_not_null("customer_id").cast("long")}
    events = indexed_events = materialize(
        running_totals(events, ["view_timestamp"], measures, ["session_id"])
    )
    signed_in = indexed_events.filter(all_not_null("customer_id"))
    for side, offset in (("before", 0), ("after", 1)):
        join_index = (col("signed_so_far") - offset).alias("signed_so_far")
        neighbours = signed_in.select(
            "session_id",
            join_index,
            struct("view_timestamp", "customer_id").alias(side),
        )
        events = lookup(events, neighbours, ["session_id", "signed_so_far"], "left")
    view_time = col("view_timestamp")
    next_is_closer = col("after.view_timestamp") - view_time < view_time - col(
        "before.view_timestamp"
    )
    nearest_event = when(next_is_closer, col("after")).otherwise(
        coalesce("before", "after")
    )
    return events.select(
        *SESSION_TIMESTAMP_KEYS, nearest_event["customer_id"].alias("nearest")
    )
