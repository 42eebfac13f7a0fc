"""Detection of day-over-day surges in product views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from shoplens.functions.dates import (
    MINUTES_PER_DAY,
    Period,
    minutes_interval,
    time_bucket_start,
    time_bucket,
)
from shoplens.functions.nulls import all_not_null
from shoplens.incremental.base import IncrementalTable
from shoplens.sources.schemas import get_schema_ddl
from shoplens.sources.store import Snapshot, TableSpec, date_partition_expr, updating

SLOT_MINUTES = 6 * 60
_SLOTS_PER_DAY = MINUTES_PER_DAY // SLOT_MINUTES
_COUNTS_SCHEMA = "slot timestamp_ntz, product_id bigint, views bigint"


class ViewCounts(IncrementalTable):
    """Maintain deduplicated view counts per product and six-hour time bucket (``slot``).

    Sliding windows are computed by summing slots, so they are not stored.
    """

    def __init__(self, spark: SparkSession, path: str, grain: str = "week") -> None:
        super().__init__(spark, path)
        self._counted = TableSpec(
            "counted_views",
            get_schema_ddl("browsing"),
            date_partition_expr("view_timestamp", grain),
        )
        self._counts = TableSpec(
            "view_counts",
            _COUNTS_SCHEMA,
            date_partition_expr("slot", grain),
            _sum_views,
        )

    def apply(self, batch: DataFrame) -> None:
        with updating(self.spark, self.path) as tables:
            new_views = tables.append_unseen(
                self._counted,
                batch.filter(all_not_null("product_id", "view_timestamp")),
            )
            slot = time_bucket_start(
                time_bucket("view_timestamp", SLOT_MINUTES), SLOT_MINUTES
            )
            tables.merge(
                self._counts,
                new_views.select(
                    slot.alias("slot"), "product_id", lit(1).alias("views")
                ),
            )

    def read(self) -> DataFrame:
        return Snapshot(self.spark, self.path).read(self._counts)


def detect_surges(
    counts: DataFrame, period: Period, min_views: int = 10, factor: int = 2
) -> DataFrame:
    """Find 24-hour windows where a product's views reach both ``min_views`` and ``factor`` times the prior 24 hours'.

    Windows slide by one slot, and both the current and prior window must lie within ``period``. Most products have
    little traffic, so a slot is filtered out early if the current windows of all the comparisons it contributes to
    cover fewer than ``min_views`` views in total.
    """
    product_window = Window.partitionBy("product_id").orderBy(
        time_bucket("slot", SLOT_MINUTES)
    )
    prefilter_window = product_window.rangeBetween(
        1 - _SLOTS_PER_DAY, 2 * _SLOTS_PER_DAY - 1
    )
    is_recent = col("age") <= _SLOTS_PER_DAY
    end = col("window_end")
    return (
        counts.filter(period.holds("slot"))
        .withColumn("views_in_reach", F.sum("views").over(prefilter_window))
        .filter(col("views_in_reach") >= min_views)
        .withColumn("age", explode(sequence(lit(1), lit(2 * _SLOTS_PER_DAY))))
        .groupBy(
            (col("slot") + col("age") * minutes_interval(SLOT_MINUTES)).alias(
                "window_end"
            ),
            "product_id",
        )
        .agg(
            F.sum(when(is_recent, col("views")).otherwise(0)).alias("views_recent"),
            F.sum(when(is_recent, 0).otherwise(col("views"))).alias("views_past"),
        )
        .filter(
            (col("views_recent") >= min_views)
            & (col("views_recent") >= factor * col("views_past"))
        )
        .filter(
            period.holds(end - minutes_interval(2 * MINUTES_PER_DAY))
            & period.holds(end - minutes_interval(SLOT_MINUTES))
        )
    )


def _sum_views(counts: DataFrame) -> DataFrame:
    return counts.groupBy("slot", "product_id").agg(F.sum("views").alias("views"))
