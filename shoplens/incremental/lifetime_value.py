"""Customer lifetime value, updated incrementally from each new batch of purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.incremental.base import IncrementalTable
from shoplens.operators.sales import (
    join_customer_accounts,
    line_sales,
    filter_sold_lines,
    sum_measures,
)
from shoplens.sources.schemas import get_schema_ddl
from shoplens.sources.store import Snapshot, TableSpec, date_partition_expr, updating


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("customer_id", "name").agg(
        F.sum("revenue_generated").alias("revenue_generated"),
        F.sum("num_sales").alias("num_sales"),
        F.max("last_purchase_date").alias("last_purchase_date"),
    )


_TOTALS_TABLE = TableSpec(
    "lifetime_value",
    "customer_id bigint, name string, revenue_generated decimal(38,2), num_sales bigint, last_purchase_date date",
    combine=_merge_totals,
)


class LifetimeValueTable(IncrementalTable):
    """Revenue, sales count and last purchase date per customer, using static, cleaned product and customer tables.

    Processed purchase lines are partitioned by date. Each batch is deduplicated only against the partitions for its
    own months (or other ``grain``), and its new lines are added to the totals in the same commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        products: DataFrame,
        customers: DataFrame,
        grain: str = "month",
    ) -> None:
        super().__init__(spark, path)
        self._products = products
        self._customers = customers
        self._counted = TableSpec(
            "counted_lines",
            get_schema_ddl("purchases"),
            date_partition_expr("purchase_date", grain),
        )

    def apply(self, batch: DataFrame) -> None:
        with updating(self.spark, self.path) as tables:
            new_lines = tables.append_unseen(self._counted, filter_sold_lines(batch))
            customer_sales = (
                line_sales(new_lines, self._products)
                .groupBy("customer_id")
                .agg(
                    *sum_measures(), F.max("purchase_date").alias("last_purchase_date")
                )
            )
            deltas = join_customer_accounts(customer_sales, self._customers, "name")
            tables.merge(
                _TOTALS_TABLE,
                deltas.withColumnsRenamed(
                    {"revenue": "revenue_generated", "sales": "num_sales"}
                ),
            )

    def read(self) -> DataFrame:
        return Snapshot(self.spark, self.path).read(_TOTALS_TABLE)
