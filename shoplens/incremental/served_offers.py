"""Offer lists served by the storefront, kept in sync through incremental changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from shoplens.functions.nulls import all_not_null
from shoplens.operators.pair_offers import CUSTOMER_PRODUCT_KEY
from shoplens.sources.store import Snapshot, TableSpec, updating


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    latest = F.max(struct("version", "rank", "source")).alias("newest")
    return (
        entries.groupBy(CUSTOMER_PRODUCT_KEY)
        .agg(latest)
        .select(*CUSTOMER_PRODUCT_KEY, "newest.*")
    )


# Deleted entries are kept as tombstones (null rank), so replaying an older change can't restore them.
_ENTRIES_TABLE = TableSpec(
    "entries",
    "customer_id bigint, product_id bigint, version int, rank int, source string",
    combine=_get_latest_entries,
)


class ServedOffers:
    """Each customer's offered products with their ``rank`` and ``source``, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def load(self, offers: DataFrame) -> None:
        """Replace all served offers with ``offers``, as version 0."""
        with updating(self._spark, self._path) as tables:
            tables.replace(
                _ENTRIES_TABLE,
                list(tables.partitions(_ENTRIES_TABLE)),
                offers.withColumn("version", lit(0)),
            )

    def read(self) -> DataFrame:
        """Return the currently served offers."""
        return (
            Snapshot(self._spark, self._path)
            .read(_ENTRIES_TABLE)
            .filter(all_not_null("rank"))
            .drop("version")
        )

    def changes_to(self, offers: DataFrame) -> DataFrame:
        """Return the entries to ``insert``, ``update`` or ``delete`` so that the served offers match ``offers``."""

        def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
            return df.select(
                *CUSTOMER_PRODUCT_KEY,
                col("rank").alias(f"{prefix}_rank"),
                col("source").alias(f"{prefix}_source"),
            )

        change_type = (
            when(~all_not_null("old_rank"), "insert")
            .when(~all_not_null("new_rank"), "delete")
            .when(expr("old_rank != new_rank OR old_source != new_source"), "update")
        )
        joined = prefix_columns(self.read(), "old").join(
            prefix_columns(offers, "new"), CUSTOMER_PRODUCT_KEY, "full"
        )
        value_cols = "old_rank", "old_source", "new_rank", "new_source"
        return joined.select(
            *CUSTOMER_PRODUCT_KEY, change_type.alias("change_type"), *value_cols
        ).filter(all_not_null("change_type"))

    def apply(self, changes: DataFrame, version: int) -> None:
        """Apply ``changes`` as ``version``. This is idempotent, even when replayed after later versions."""
        entries = changes.withColumnsRenamed(
            {"new_rank": "rank", "new_source": "source"}
        )
        with updating(self._spark, self._path) as tables:
            tables.merge(_ENTRIES_TABLE, entries.withColumn("version", lit(version)))
