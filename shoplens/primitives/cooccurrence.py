"""Exact co-occurrence counts of item pairs within groups (baskets, sessions) of any size.

* A small group has at most ``block_size`` rows. Its pairs are generated directly, at a bounded cost per row.
* A large group is split into blocks of about that size, and each pair of blocks is processed as a separate tile.
* The few largest groups skip pair generation when only frequent pairs or each item's top partners are needed.
  Each item gets a bitmask of its membership in these groups, from which their contribution to any count is computed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shoplens.functions.nulls import all_not_null
from shoplens.primitives.crowded import split_by_size
from shoplens.primitives.joins import (
    to_directed_pairs,
    join_tiles,
    lookup,
    join_pair_attributes,
)
from shoplens.primitives.ordering import top_k
from shoplens.sources.workspace import materialize

BLOCK_SIZE = 1024
MASK_BITS = 10


def split_groups(
    members: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of the small groups and the deduplicated rows of the large groups (None if there are none)."""
    small_groups, large_groups = split_by_size(members, "group", block_size)
    return small_groups, (
        None if large_groups is None else materialize(large_groups.distinct())
    )


def sum_pairs(pairs: DataFrame) -> DataFrame:
    """Aggregate partial counts into one row per pair."""
    return pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def generate_incremental_pairs(
    members: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``a``, ``b`` and ``shared`` = 1 for each item pair in a group where at least one item is ``new``.

    New items and all items are each split into blocks and joined in tiles, so the cost depends only on the number
    of new pairs, regardless of group size. ``members`` must be deduplicated and should be materialized.
    """
    group_sizes = materialize(
        members.groupBy("group").agg(count_if("new").alias("x"), count("*").alias("y"))
    )
    members_with_sizes = lookup(members, group_sizes, "group")

    def build_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block_id = pmod(xxhash64("item"), ceil(col(side) / block_size)).alias(
            f"block_{side}"
        )
        other_block_id = explode(
            sequence(lit(0), ceil(col(other_side) / block_size) - 1)
        ).alias(f"block_{other_side}")
        blocks = df.groupBy("group", other_side, block_id).agg(
            collect_list(struct("item", "new")).alias(f"{side}s")
        )
        return blocks.select("*", other_block_id).drop(other_side)

    estimated_pairs = group_sizes.agg(F.sum(col("x") * col("y"))).first()[0] or 0
    join_sides = build_blocks(members_with_sizes.filter("new"), "x", "y"), build_blocks(
        members_with_sizes.filter("x > 0"), "y", "x"
    )
    item_cols = col("x.item"), col("y.item")
    return (
        join_tiles(*join_sides, ["group", "block_x", "block_y"], estimated_pairs)
        .withColumn("x", explode("xs"))
        .withColumn("y", explode("ys"))
        .filter("NOT y.new OR x.item < y.item")
        .select(
            least(*item_cols).alias("a"),
            greatest(*item_cols).alias("b"),
            lit(1).alias("shared"),
        )
    )


@dataclass(frozen=True)
class Cooccurrence:
    """Counts how often items occur in the same group.

    Attributes:
        ordinary: ``group`` and ``item`` rows of the small groups, which may contain duplicates.
        large: distinct ``group`` and ``item`` rows of the large groups, or None if there are none.
    """

    ordinary: DataFrame
    large: DataFrame | None
    block_size: int = BLOCK_SIZE

    @classmethod
    def of(
        cls, df: DataFrame, group_col: str, item_col: str, block_size: int = BLOCK_SIZE
    ) -> Cooccurrence:
        """Build from a DataFrame that may contain duplicates. Rows with a null group or item are ignored."""
        members = df.filter(all_not_null(group_col, item_col)).select(
            col(group_col).alias("group"), col(item_col).alias("item")
        )
        return cls(*split_groups(members, block_size), block_size)

    def pairs(self, min_shared: int = 1) -> DataFrame:
        """Return ``a``, ``b`` and ``shared`` for the pairs that co-occur in at least ``min_shared`` groups.

        Any such pair must also occur in a group outside the ``min_shared - 1`` largest, so pair generation can skip
        those groups. Infrequent items are also pruned from the large groups.
        """
        pruned = self._without_rare_items(min_shared)
        masked_groups = pruned._largest(min(min_shared - 1, MASK_BITS))
        counts = pruned._counts_without(masked_groups).filter(
            col("shared") >= min_shared - len(masked_groups)
        )
        if not masked_groups:
            return counts
        return _add_bitmask_counts(counts, pruned._masks(masked_groups)).filter(
            col("shared") >= min_shared
        )

    def top_partners(self, k: int) -> DataFrame:
        """Return ``item``, ``partner``, ``shared`` and ``rank`` for each item's ``k`` most frequent partners.

        Ties are broken by the lower partner id.
        """
        masked_groups = self._largest(MASK_BITS)
        counts = self._counts_without(masked_groups)
        if not masked_groups:
            return _best(to_directed_pairs(counts, "item", "partner"), "item", k)
        masks = self._masks(masked_groups)
        top_pairs = _best(
            to_directed_pairs(_add_bitmask_counts(counts, masks), "item", "partner"),
            "item",
            k,
        ).drop("rank")
        candidates = top_pairs.unionByName(
            _top_partners_by_bitmask(masks, len(masked_groups), k)
        )
        return _best(
            candidates.groupBy("item", "partner").agg(F.max("shared").alias("shared")),
            "item",
            k,
        )

    def _without_rare_items(self, min_groups: int) -> Cooccurrence:
        if self.large is None or min_groups < 2:
            return self
        item_counts = self.ordinary.unionByName(self.large).groupBy("item").count()
        frequent_members = lookup(
            self.large, item_counts.filter(col("count") >= min_groups), "item", "semi"
        )
        return replace(self, large=materialize(frequent_members))

    def _largest(self, num_groups: int) -> list:
        if self.large is None or num_groups < 1:
            return []
        group_sizes = (
            self.large.groupBy("group").count().filter(col("count") > self.block_size)
        )
        return [
            row.group
            for row in group_sizes.orderBy(desc("count"), "group").take(num_groups)
        ]

    def _masks(self, groups: list) -> DataFrame:
        group_bit = coalesce(
            *(
                when(col("group") == group, 1 << position)
                for position, group in enumerate(groups)
            )
        )
        masked_members = self.large.filter(col("group").isin(groups))
        return materialize(
            masked_members.groupBy("item").agg(bit_or(group_bit).alias("mask"))
        )

    def _counts_without(self, excluded_groups: list) -> DataFrame:
        if self.large is None:
            return sum_pairs(_generate_small_group_pairs(self.ordinary))
        tiled_pairs = _generate_tiled_pairs(
            self.large.filter(~col("group").isin(excluded_groups)), self.block_size
        )
        return sum_pairs(
            _generate_small_group_pairs(self.ordinary).unionByName(tiled_pairs)
        )


def _generate_small_group_pairs(members: DataFrame) -> DataFrame:
    """Return ``a``, ``b`` and ``shared`` = 1 for each item pair in a group. No group may exceed the block size."""
    groups = members.groupBy("group").agg(collect_set("item").alias("items"))
    return (
        groups.select("items", explode("items").alias("a"))
        .select("a", explode("items").alias("b"), lit(1).cast("long").alias("shared"))
        .filter(col("a") < col("b"))
    )


def _generate_tiled_pairs(members: DataFrame, block_size: int) -> DataFrame:
    block_counts = members.groupBy("group").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    estimated_pairs = (
        (block_counts.agg(F.sum(col("blocks") * col("blocks"))).first()[0] or 0)
        * block_size**2
        // 2
    )
    blocks = (
        lookup(members, block_counts, "group")
        .groupBy("group", "blocks", pmod(xxhash64("item"), "blocks").alias("block"))
        .agg(collect_list("item").alias("items"))
    )
    upper_block_id = explode(sequence("block", col("blocks") - 1))
    lower_block_id = explode(sequence(lit(0), "block"))
    tiles = join_tiles(
        blocks.select(
            "group",
            col("block").alias("i"),
            upper_block_id.alias("j"),
            col("items").alias("xs"),
        ),
        blocks.select(
            "group",
            lower_block_id.alias("i"),
            col("block").alias("j"),
            col("items").alias("ys"),
        ),
        ["group", "i", "j"],
        estimated_pairs,
    )
    return (
        tiles.withColumn("x", explode("xs"))
        .withColumn("y", explode("ys"))
        .filter((col("i") < col("j")) | (col("x") < col("y")))
        .select(
            least("x", "y").alias("a"),
            greatest("x", "y").alias("b"),
            lit(1).alias("shared"),
        )
    )


def _add_bitmask_counts(counts: DataFrame, masks: DataFrame) -> DataFrame:
    masked_count = zeroifnull(bit_count(col("mask_a").bitwiseAND(col("mask_b"))))
    return join_pair_attributes(counts, masks, "item", "left").select(
        "a", "b", (col("shared") + masked_count).alias("shared")
    )


def _top_partners_by_bitmask(masks: DataFrame, num_bits: int, k: int) -> DataFrame:
    """Return each item's top partners, counting only the masked groups.

    Items with the same mask differ only by id, so only the ``k + 1`` lowest ids per mask can appear in any item's
    top ``k``. The cost of ranking these candidates depends on the number of distinct masks, not on group size.
    """
    candidates = (
        top_k(masks, ["mask"], ["item"], k + 1)
        .withColumn("bit", explode(sequence(lit(0), lit(num_bits - 1))))
        .filter(bit_get("mask", "bit") == 1)
    )
    overlaps = (
        candidates.filter(col("rank") == 1)
        .select("bit", "mask")
        .join(candidates.select("bit", col("item").alias("partner")), "bit")
        .groupBy("mask", "partner")
        .agg(count("*").alias("shared"))
    )
    partners = lookup(masks, _best(overlaps, "mask", k + 1), "mask")
    return partners.filter(col("item") != col("partner")).select(
        "item", "partner", "shared"
    )


def _best(partners: DataFrame, partition_col: str, k: int) -> DataFrame:
    return top_k(partners, [partition_col], [desc("shared"), "partner"], k)
