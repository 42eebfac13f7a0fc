"""Apply all data quality repairs to the raw tables before the batch runs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when, xxhash64

from shoplens.functions.dates import time_bucket
from shoplens.functions.nulls import all_not_null
from shoplens.operators.accounts import resolve_customer_conflicts
from shoplens.operators.erasure import get_deleted_customers, erased
from shoplens.operators.quality import audit_purchases
from shoplens.operators.sessions import crawler_sessions
from shoplens.primitives.joins import lookup
from shoplens.primitives.lanes import task_count
from shoplens.sources.workspace import materialize, materialize_concurrently

_SCREENING_MINUTES = 10


class RepairResult(NamedTuple):
    """The ``repaired`` tables and their ``quarantined`` rows, keyed by table name."""

    repaired: dict[str, DataFrame]
    quarantined: dict[str, DataFrame]


def repair_tables(
    raw_tables: Mapping[str, DataFrame], as_of: date, crawler_threshold: int = 20
) -> RepairResult:
    """Quarantine invalid purchases and crawler views, merge conflicting customers, and erase deleted accounts.

    Each repair is evaluated independently against the raw tables. Erasure runs last and also covers quarantined rows.

    Args:
        crawler_threshold: Minimum number of views in one clock minute that flags a session as a crawler.
    """
    audited_purchases, candidate_sessions, deleted_customers = materialize_concurrently(
        raw_tables["customers"].sparkSession,
        lambda: audit_purchases(
            raw_tables["purchases"],
            raw_tables["customers"],
            raw_tables["products"],
            as_of,
        ),
        lambda: _find_crawler_candidates(raw_tables["browsing"], crawler_threshold),
        lambda: get_deleted_customers(raw_tables["customer_updates"]),
    )
    candidate_views = materialize(
        lookup(
            raw_tables["browsing"], candidate_sessions, "session_id", "semi"
        ).distinct()
    )
    crawlers = materialize(crawler_sessions(candidate_views, crawler_threshold - 1))
    is_valid = col("reasons") == ""

    def apply_erasure(**tables: DataFrame) -> dict[str, DataFrame]:
        return {
            table: erased(df, table, deleted_customers) for table, df in tables.items()
        }

    return RepairResult(
        repaired=apply_erasure(
            customers=resolve_customer_conflicts(raw_tables["customers"]).drop(
                "versions"
            ),
            purchases=audited_purchases.filter(is_valid).drop("copies", "reasons"),
            browsing=_drop_crawler_views(raw_tables["browsing"], crawlers),
        ),
        quarantined=apply_erasure(
            purchases=audited_purchases.filter(~is_valid),
            browsing=lookup(candidate_views, crawlers, "session_id", "semi"),
        ),
    )


def _find_crawler_candidates(browsing: DataFrame, min_views: int) -> DataFrame:
    """Return sessions with at least ``min_views`` raw views in a multi-minute bucket, a superset of crawler sessions.

    Raw views are stored in arrival order, so partial aggregation combines most of a session before the shuffle.
    """
    valid_views = browsing.filter(all_not_null("session_id", "view_timestamp"))
    bucket_counts = valid_views.groupBy(
        "session_id", time_bucket("view_timestamp", _SCREENING_MINUTES)
    ).count()
    return (
        bucket_counts.filter(col("count") >= min_views).select("session_id").distinct()
    )


def _drop_crawler_views(browsing: DataFrame, crawlers: DataFrame) -> DataFrame:
    """Drop views from the sessions in ``crawlers`` and deduplicate the rest.

    Non-crawler sessions have few views per hour, so it is safe to partition by session and hour. Co-locating these
    rows improves compression.
    """
    hour_bucket = when(all_not_null("session_id"), time_bucket("view_timestamp", 60))
    partition_key = coalesce(hour_bucket, xxhash64(*browsing.columns))
    views = lookup(browsing, crawlers, "session_id", "anti").withColumn(
        "_stretch", partition_key
    )
    repartitioned = views.repartition(
        task_count(browsing.sparkSession, browsing.count()), "session_id", "_stretch"
    )
    return repartitioned.distinct().drop("_stretch")
