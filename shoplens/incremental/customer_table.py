"""Customer table maintained from a change log that may contain late-arriving or duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shoplens.functions.nulls import all_not_null
from shoplens.incremental.base import IncrementalTable
from shoplens.operators.accounts import get_latest_updates
from shoplens.operators.cleaning import fill_missing
from shoplens.primitives.joins import lookup
from shoplens.sources.schemas import COLUMNS, get_schema_ddl
from shoplens.sources.store import Snapshot, TableSpec, updating


def _get_latest_records(rows: DataFrame) -> DataFrame:
    latest_updates = get_latest_updates(rows.filter(all_not_null("update_id")))
    return lookup(
        rows.filter(~all_not_null("update_id")), latest_updates, "customer_id", "anti"
    ).unionByName(latest_updates)


_CUSTOMERS_TABLE = TableSpec(
    "customers", get_schema_ddl("customer_updates"), combine=_get_latest_records
)


class CustomerTable(IncrementalTable):
    """The latest state of each customer, determined by ``changed_at`` and then ``update_id``.

    Each row stores the timestamp and id of its latest update, and deletes are retained as tombstones, so a
    late-arriving older update cannot overwrite a newer row or restore a deleted one.
    """

    def start_from(self, customers: DataFrame) -> None:
        """Initialize the table with the distinct raw customer rows. No-op if it is already initialized."""
        with updating(self.spark, self.path) as tables:
            if not tables.partitions(_CUSTOMERS_TABLE):
                cdc_defaults = {
                    "update_id": lit(None),
                    "changed_at": lit(None),
                    "is_deleted": lit(False),
                }
                tables.append(
                    _CUSTOMERS_TABLE, customers.distinct().withColumns(cdc_defaults)
                )

    def apply(self, batch: DataFrame) -> None:
        with updating(self.spark, self.path) as tables:
            tables.merge(_CUSTOMERS_TABLE, batch)

    def read(self) -> DataFrame:
        active_customers = (
            Snapshot(self.spark, self.path)
            .read(_CUSTOMERS_TABLE)
            .filter(~col("is_deleted"))
        )
        return fill_missing(active_customers, "customers").select(
            *COLUMNS["customers"], "update_id"
        )
