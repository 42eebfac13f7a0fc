"""Incremental frequently-bought-together recommendations, with support for baskets that span batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, desc, lit

from shoplens.incremental.base import IncrementalTable
from shoplens.operators.baskets import basket_lines
from shoplens.primitives.cooccurrence import (
    BLOCK_SIZE,
    generate_incremental_pairs,
    sum_pairs,
)
from shoplens.primitives.joins import to_directed_pairs, lookup, union_all
from shoplens.primitives.ordering import top_k
from shoplens.sources.store import Snapshot, TableSpec, updating
from shoplens.sources.workspace import materialize

# Basket IDs tend to increase over time, so bucketing by ID range means a batch touches few of the 16 buckets.
_ITEMS_TABLE = TableSpec(
    "basket_items", "group bigint, item bigint", "pmod(shiftright(`group`, 20), 16)"
)
_PAIR_COUNTS_TABLE = TableSpec(
    "pair_counts", "a bigint, b bigint, shared bigint", combine=sum_pairs
)
_PARTNERS_SCHEMA = (
    "base_product bigint, recommended_product bigint, pair_count bigint, rank int"
)


class BasketPartners(IncrementalTable):
    """Incrementally maintain the result of :func:`shoplens.operators.baskets.frequent_pairs`.

    Each batch adds the pairs formed by its new items to the stored counts, for baskets of any size. Counts never
    decrease, so only a product's stored top-k recommendations and the pairs whose counts changed need to be
    re-ranked.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        top_k: int = 5,
        block_size: int = BLOCK_SIZE,
    ) -> None:
        super().__init__(spark, path)
        self._top_k = top_k
        self._block_size = block_size
        self._partners = TableSpec("partners", _PARTNERS_SCHEMA, combine=self._best)

    def apply(self, batch: DataFrame) -> None:
        with updating(self.spark, self.path) as tables:
            items = materialize(
                _get_affected_baskets(basket_lines(batch).toDF("group", "item"), tables)
            )
            count_deltas = materialize(
                sum_pairs(generate_incremental_pairs(items, self._block_size))
            )
            totals = sum_pairs(
                tables.read(_PAIR_COUNTS_TABLE)
                .join(count_deltas, ["a", "b"], "semi")
                .unionByName(count_deltas)
            )
            updated_pairs = to_directed_pairs(
                totals, "base_product", "recommended_product"
            )
            tables.merge(
                self._partners, updated_pairs.withColumnRenamed("shared", "pair_count")
            )
            tables.merge(_PAIR_COUNTS_TABLE, count_deltas)
            tables.append(_ITEMS_TABLE, items.filter("new"))

    def read(self) -> DataFrame:
        return Snapshot(self.spark, self.path).read(self._partners)

    def pair_counts(self) -> DataFrame:
        """Return the stored result of :func:`shoplens.operators.baskets.pair_counts` over all processed lines."""
        return (
            Snapshot(self.spark, self.path)
            .read(_PAIR_COUNTS_TABLE)
            .toDF("prod_a", "prod_b", "pair_count")
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        latest = candidates.groupBy("base_product", "recommended_product").agg(
            F.max("pair_count").alias("pair_count")
        )
        return top_k(
            latest,
            ["base_product"],
            [desc("pair_count"), "recommended_product"],
            self._top_k,
        )


def _get_affected_baskets(batch_items: DataFrame, tables: Snapshot) -> DataFrame:
    """Return all stored and incoming items of the baskets in the batch, flagging unseen items as ``new``.

    Each bucket is filtered on its own ID range, so Parquet min/max statistics can skip historical data. An outlier
    ID only widens the range of its own bucket.
    """
    id_ranges = (
        batch_items.groupBy(_ITEMS_TABLE.partition())
        .agg(F.min("group"), F.max("group"))
        .collect()
    )
    scans = [
        tables.read(_ITEMS_TABLE, [bucket]).filter(col("group").between(low, high))
        for bucket, low, high in id_ranges
    ]
    stored_items = lookup(
        union_all(scans or [batch_items]),
        batch_items.select("group").distinct(),
        "group",
        "semi",
    )
    flagged_items = stored_items.withColumn("new", lit(False)).unionByName(
        batch_items.withColumn("new", lit(True))
    )
    return flagged_items.groupBy("group", "item").agg(bool_and("new").alias("new"))
