"""Incremental view-to-purchase conversion tracking for events that may arrive out of order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, date_sub, explode, lit, sequence, when

from shoplens.functions.dates import day_of
from shoplens.functions.nulls import all_not_null
from shoplens.incremental.base import IncrementalTable
from shoplens.operators.conversion import (
    CONVERSION_DAYS,
    CUSTOMER_PRODUCT_KEYS,
    with_next_purchase,
)
from shoplens.operators.sales import filter_sold_lines
from shoplens.sources.store import Snapshot, TableSpec, date_partition_expr, updating

_SALES_SCHEMA = (
    "customer_id bigint, product_id bigint, purchase_date date, quantity int"
)
_MATCHES_SCHEMA = (
    "customer_id bigint, product_id bigint, view_date date, purchase_date date"
)


def union_views_and_purchases(browsing: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union the two streams into the input for :class:`ViewOutcomes`, so that one checkpoint covers both."""
    views = browsing.select(
        *CUSTOMER_PRODUCT_KEYS, day_of("view_timestamp").alias("view_date")
    )
    return views.unionByName(
        purchases.select(*CUSTOMER_PRODUCT_KEYS, "purchase_date", "quantity"),
        allowMissingColumns=True,
    )


class ViewOutcomes(IncrementalTable):
    """Track the first ``purchase_date`` in the conversion window, if any, per customer, product and ``view_date``.

    The window runs from the view date to ``days`` days later, so a batch can only affect its own view dates and
    those up to ``days`` days before its purchases. Those partitions are recomputed against the stored sales in their
    conversion windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        days: int = CONVERSION_DAYS,
        grain: str = "week",
    ) -> None:
        super().__init__(spark, path)
        self._days = days
        self._sales = TableSpec(
            "sales", _SALES_SCHEMA, date_partition_expr("purchase_date", grain)
        )
        self._matches = TableSpec(
            "outcomes", _MATCHES_SCHEMA, date_partition_expr("view_date", grain)
        )

    def apply(self, batch: DataFrame) -> None:
        views = batch.filter(all_not_null(*CUSTOMER_PRODUCT_KEYS, "view_date")).select(
            *CUSTOMER_PRODUCT_KEYS, "view_date"
        )
        lag = explode(sequence(lit(0), lit(self._days))).alias("lag")
        with updating(self.spark, self.path) as tables:
            new_sales = tables.append_unseen(
                self._sales,
                filter_sold_lines(batch).filter(
                    all_not_null(*CUSTOMER_PRODUCT_KEYS, "purchase_date")
                ),
            )
            lookback_dates = (
                new_sales.select("purchase_date").distinct().select("*", lag)
            )
            lookback_dates = lookback_dates.select(
                date_sub("purchase_date", "lag").alias("view_date")
            )
            partitions = self._matches.partitions_of(
                views.select("view_date").union(lookback_dates)
            )

            affected_views = (
                tables.read(self._matches, partitions)
                .drop("purchase_date")
                .unionByName(views)
            )
            lookahead_dates = (
                affected_views.select("view_date").distinct().select("*", lag)
            )
            lookahead_dates = lookahead_dates.select(
                date_add("view_date", "lag").alias("purchase_date")
            )
            sales = tables.read(self._sales, self._sales.partitions_of(lookahead_dates))
            tables.replace(
                self._matches,
                partitions,
                with_next_purchase(affected_views.distinct(), sales, self._days),
            )

    def read(self) -> DataFrame:
        return Snapshot(self.spark, self.path).read(self._matches)

    def as_of(self, day: date) -> DataFrame:
        """Return each view with its ``outcome`` as of the end of ``day``: ``bought``, ``open`` or ``lapsed``."""
        views = self.read().withColumn(
            "purchase_date", when(col("purchase_date") <= day, col("purchase_date"))
        )
        outcome = (
            when(all_not_null("purchase_date"), "bought")
            .when(date_add("view_date", self._days) > day, "open")
            .otherwise("lapsed")
        )
        return views.withColumn("outcome", outcome)
