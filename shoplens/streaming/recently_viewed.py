"""Incremental lists of each customer's most recently viewed products."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from shoplens.functions.dates import day_of
from shoplens.functions.nulls import all_not_null
from shoplens.incremental.base import IncrementalTable
from shoplens.primitives.ordering import top_k
from shoplens.sources.store import Snapshot, TableSpec, updating

_RECENT_VIEWS_SCHEMA = (
    "customer_id bigint, rank int, product_id bigint, last_view timestamp_ntz"
)


class RecentlyViewed(IncrementalTable):
    """Maintain each customer's ``top_n`` most recently viewed distinct products.

    The top-N lists are the only state, because an evicted product can only re-enter through a newer view. Views
    dated after ``as_of`` (default: the processing date) are ignored, as they would permanently evict valid ones.
    """

    def __init__(
        self, spark: SparkSession, path: str, top_n: int = 5, as_of: date | None = None
    ) -> None:
        super().__init__(spark, path)
        self._top_n = top_n
        self._as_of = as_of
        self._lists = TableSpec(
            "lists", _RECENT_VIEWS_SCHEMA, combine=self._most_recent
        )

    def apply(self, batch: DataFrame) -> None:
        is_within_cutoff = day_of("view_timestamp") <= (self._as_of or date.today())
        views = batch.filter(
            all_not_null("customer_id", "product_id") & is_within_cutoff
        )
        with updating(self.spark, self.path) as tables:
            tables.merge(
                self._lists, views.withColumnRenamed("view_timestamp", "last_view")
            )

    def read(self) -> DataFrame:
        return Snapshot(self.spark, self.path).read(self._lists)

    def _most_recent(self, views: DataFrame) -> DataFrame:
        latest = views.groupBy("customer_id", "product_id").agg(
            F.max("last_view").alias("last_view")
        )
        return top_k(
            latest, ["customer_id"], [desc("last_view"), "product_id"], self._top_n
        )
