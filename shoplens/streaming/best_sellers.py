"""Incremental monthly best-seller rankings from a stream of purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from shoplens.functions.dates import month_of
from shoplens.functions.nulls import all_not_null
from shoplens.incremental.base import IncrementalTable
from shoplens.operators.sales import product_sales, filter_sold_lines
from shoplens.primitives.ordering import top_k
from shoplens.sources.schemas import get_schema_ddl
from shoplens.sources.store import Snapshot, TableSpec, date_partition_expr, updating


def _sum_units(units: DataFrame) -> DataFrame:
    return units.groupBy("sales_month", "product_id").agg(
        F.sum("total_sold").alias("total_sold")
    )


_UNITS_TABLE = TableSpec(
    "units",
    "sales_month date, product_id bigint, total_sold bigint",
    "sales_month",
    _sum_units,
)
_RANKING_TABLE = TableSpec(
    "ranking",
    "sales_month date, rank int, product_id bigint, total_sold bigint",
    "sales_month",
)


class MonthlyBestSellers(IncrementalTable):
    """Maintain each month's ``top_n`` products by units sold, using a static, cleaned product catalogue.

    Each batch adds its new purchase lines to the monthly totals and re-ranks only the affected months.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        products: DataFrame,
        top_n: int = 10,
        grain: str = "month",
    ) -> None:
        super().__init__(spark, path)
        self._products = products
        self._top_n = top_n
        self._counted = TableSpec(
            "counted_lines",
            get_schema_ddl("purchases"),
            date_partition_expr("purchase_date", grain),
        )

    def apply(self, batch: DataFrame) -> None:
        with updating(self.spark, self.path) as tables:
            lines = filter_sold_lines(batch).filter(
                all_not_null("product_id", "purchase_date")
            )
            new_lines = tables.append_unseen(self._counted, lines).withColumn(
                "sales_month", month_of("purchase_date")
            )
            sales_deltas = product_sales(new_lines, self._products, per=["sales_month"])
            affected_months = tables.merge(
                _UNITS_TABLE, sales_deltas.withColumnRenamed("units", "total_sold")
            )
            units = tables.read(_UNITS_TABLE, affected_months)
            ranking = top_k(
                units, ["sales_month"], [desc("total_sold"), "product_id"], self._top_n
            )
            tables.replace(_RANKING_TABLE, affected_months, ranking)

    def read(self) -> DataFrame:
        return Snapshot(self.spark, self.path).read(_RANKING_TABLE)
