"""Level-wise frequent itemset mining, implemented as joins on itemset occurrences.

Itemsets grow one item at a time, by joining two frequent itemsets of the same group that differ only in their last
item (Zaki, "Scalable Algorithms for Association Mining", 2000). Items are ordered by degree, the number of frequent
pairs they appear in. A hot item therefore sorts last and is never extended, and no itemset has more extensions than
the square root of twice the number of frequent pairs, regardless of group size.

Itemsets that differ only in their last item are stored as one row: their common prefix (``stem``) and its sorted
extension items (``tails``). They are then joined within that row, and only looked up by prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    arrays_overlap,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
)

from shoplens.primitives.cooccurrence import BLOCK_SIZE, Cooccurrence, split_groups
from shoplens.primitives.joins import to_directed_pairs, lookup, union_all
from shoplens.sources.workspace import materialize


def find_frequent_occurrences(
    group_items: DataFrame,
    min_groups: int,
    max_items: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find all occurrences of itemsets with 2 to ``max_items`` items that appear in at least ``min_groups`` groups.

    Args:
        group_items: one row per non-null ``group`` and ``item``. Additional columns are passed through.

    Returns:
        ``group`` and ``held``: an array with one struct per item, containing its columns from ``group_items``.
    """
    if max_items < 2:
        raise ValueError(f"a set has at least two items, got a limit of {max_items}")
    levels = [
        materialize(
            _find_pair_occurrences(materialize(group_items), min_groups, block_size)
        )
    ]
    while len(levels) + 1 < max_items and not levels[-1].isEmpty():
        candidates = _extend_prefixes(levels[-1])
        itemsets = candidates.select(
            col("stem.item").alias("items"), explode("tails.item").alias("other")
        )
        frequent_itemsets = (
            itemsets.groupBy("items", "other")
            .count()
            .filter(col("count") >= min_groups)
        )
        levels.append(
            materialize(_prune_infrequent_extensions(candidates, frequent_itemsets))
        )
    occurrences = union_all(levels).withColumn("tail", explode("tails"))
    return occurrences.select("group", array_append("stem", col("tail")).alias("held"))


def _find_pair_occurrences(
    group_items: DataFrame, min_groups: int, block_size: int
) -> DataFrame:
    small_groups, large_groups = split_groups(group_items, block_size)
    frequent_pairs = Cooccurrence(small_groups, large_groups, block_size).pairs(
        min_groups
    )
    edges = materialize(
        to_directed_pairs(frequent_pairs.drop("shared"), "item", "other")
    )
    degrees = materialize(edges.groupBy("item").agg(count("*").alias("degree")))
    oriented = lookup(
        lookup(edges, degrees, "item"), degrees.toDF("other", "other_degree"), "other"
    )
    oriented = oriented.filter(
        "degree < other_degree OR degree = other_degree AND item < other"
    ).select("item", "other")
    item_struct = struct(*group_items.drop("group").columns).alias("entry")
    sorted_items = sort_array(collect_list(struct("degree", "item", item_struct)))[
        "entry"
    ].alias("tails")

    groups = (
        lookup(small_groups, degrees, "item")
        .repartition("group")
        .groupBy("group")
        .agg(sorted_items)
    )
    candidates = _extend_prefixes(groups.withColumn("stem", F.slice("tails", 1, 0)))
    occurrences = _prune_infrequent_extensions(
        candidates, oriented.select(array("item").alias("items"), "other")
    )
    if large_groups is None:
        return occurrences
    # Avoid a full self-join of large groups by probing them for the frequent pairs only.
    probes = lookup(
        large_groups.select("group", "item", array(item_struct).alias("stem")),
        oriented,
        "item",
    )
    probes = probes.select("group", "stem", col("other").alias("item"))
    matched = probes.join(lookup(large_groups, degrees, "item"), ["group", "item"])
    return occurrences.unionByName(matched.groupBy("group", "stem").agg(sorted_items))


def _extend_prefixes(occurrences: DataFrame) -> DataFrame:
    """Append each extension except the last to the prefix, keeping the items after it as the new extensions."""
    num_extensions = size("tails")
    exploded = occurrences.select(
        "*", posexplode(F.slice("tails", 1, num_extensions - 1)).alias("place", "tail")
    )
    remaining = F.slice("tails", col("place") + 2, num_extensions)
    return exploded.select(
        "group",
        array_append("stem", col("tail")).alias("stem"),
        remaining.alias("tails"),
    )


def _prune_infrequent_extensions(
    candidates: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Keep only the extensions (``other``) that ``frequent_itemsets`` lists for each prefix (``items``)."""
    extensions_by_prefix = frequent_itemsets.groupBy("items").agg(
        collect_list("other").alias("others")
    )
    extensions = F.filter(
        "tails", lambda extension: array_contains("others", extension["item"])
    )
    matched = lookup(
        candidates.withColumn("items", col("stem.item")), extensions_by_prefix, "items"
    )
    return matched.filter(arrays_overlap("tails.item", "others")).select(
        "group", "stem", extensions.alias("tails")
    )
