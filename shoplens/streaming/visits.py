"""Incremental sessionization of page views into customer visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    exists,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from shoplens.functions.dates import day_of, minutes_interval
from shoplens.functions.nulls import all_not_null
from shoplens.incremental.base import IncrementalTable
from shoplens.operators.sessions import VISIT_GAP_MINUTES, customer_visits
from shoplens.primitives.lanes import Lanes
from shoplens.sources.schemas import get_schema_ddl
from shoplens.sources.store import Snapshot, TableSpec, date_partition_expr, updating
from shoplens.sources.workspace import materialize

_VISITS_SCHEMA = "customer_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, views bigint, num_products bigint"
_CUSTOMER_DAY_KEY = ["customer_id", "day"]


class Visits(IncrementalTable):
    """Incrementally maintain the result of :func:`shoplens.operators.sessions.customer_visits` on deduplicated views.

    A late view can extend a stored visit or merge two, so it reopens the customer's visits on any day within
    ``gap_minutes`` of it. Only the views of those visits are re-sessionized. Each visit is stored once per day it
    spans, so lookups do not scan other partitions and a view with a bad timestamp does not affect them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_minutes: int = VISIT_GAP_MINUTES,
        grain: str = "week",
    ) -> None:
        super().__init__(spark, path)
        self._gap_minutes = gap_minutes
        self._views = TableSpec(
            "views",
            get_schema_ddl("browsing"),
            date_partition_expr("view_timestamp", grain),
        )
        self._visits = TableSpec(
            "visits", f"{_VISITS_SCHEMA}, day date", date_partition_expr("day", grain)
        )

    def apply(self, batch: DataFrame) -> None:
        with updating(self.spark, self.path) as tables:
            new_views = tables.append_unseen(
                self._views, batch.filter(all_not_null("customer_id", "view_timestamp"))
            )
            reopened_days = materialize(self._reopened_days(tables, new_views))
            # The views and visits tables use the same partition values, so these apply to both.
            partitions = self._visits.partitions_of(reopened_days)

            recomputed_visits = _explode_by_day(
                self._regrouped(tables.read(self._views, partitions), reopened_days)
            )
            stored_visits = tables.read(self._visits, partitions).join(
                reopened_days, _CUSTOMER_DAY_KEY, "left"
            )
            unchanged_visits = stored_visits.filter(~_is_reopened("started_at")).select(
                recomputed_visits.columns
            )
            tables.replace(
                self._visits,
                partitions,
                unchanged_visits.unionByName(recomputed_visits),
            )

    def read(self) -> DataFrame:
        visits = Snapshot(self.spark, self.path).read(self._visits)
        return visits.filter(col("day") == day_of("started_at")).drop("day")

    def _reopened_days(self, tables: Snapshot, new_views: DataFrame) -> DataFrame:
        """Return the customer-days to recompute, in full (``whole``) or within the ``spans`` of reopened visits."""
        view_ts = col("view_timestamp")
        gap = minutes_interval(self._gap_minutes)
        affected_days = materialize(
            new_views.select(
                "customer_id",
                _explode_date_range(view_ts - gap, view_ts + gap).alias("day"),
            ).distinct()
        )
        visits = tables.read(
            self._visits, self._visits.partitions_of(affected_days)
        ).join(affected_days, _CUSTOMER_DAY_KEY, "semi")
        spans = _explode_by_day(
            visits.select("customer_id", "started_at", "ended_at").distinct()
        )
        return (
            spans.unionByName(
                affected_days.withColumn("whole", lit(True)), allowMissingColumns=True
            )
            .groupBy(_CUSTOMER_DAY_KEY)
            .agg(
                bool_or("whole").alias("whole"),
                collect_list(struct("started_at", "ended_at")).alias("spans"),
            )
        )

    def _regrouped(self, views: DataFrame, reopened_days: DataFrame) -> DataFrame:
        """Sessionize the views covered by ``reopened_days``. The join and the grouping share a single shuffle."""
        days = map_from_entries(
            collect_list(struct("day", struct("whole", "spans")))
        ).alias("days")
        lanes = Lanes.of("customer_id", (views, 1))
        joined = lanes.join(
            views.drop("session_id"),
            reopened_days.groupBy("customer_id").agg(days),
            "view_timestamp",
        )
        with_spans = joined.withColumn(
            "days", try_element_at("days", day_of("view_timestamp"))
        ).select("*", "days.*")
        return customer_visits(
            with_spans.filter(_is_reopened("view_timestamp")), self._gap_minutes, lanes
        )


def _explode_by_day(visits: DataFrame) -> DataFrame:
    return visits.withColumn("day", _explode_date_range("started_at", "ended_at"))


def _explode_date_range(start: Column | str, end: Column | str) -> Column:
    return explode(sequence(day_of(start), day_of(end)))


def _is_reopened(timestamp_col: str) -> Column:
    in_span = exists(
        "spans",
        lambda span: col(timestamp_col).between(span["started_at"], span["ended_at"]),
    )
    return (col("whole") | in_span).eqNullSafe(True)
