"""Compare the primitives with brute-force results, using sizes and settings that force the large-group code paths."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lit,
    nullif,
    spark_partition_id,
    when,
    xxhash64,
)

from shoplens.primitives.cooccurrence import Cooccurrence
from shoplens.primitives.crowded import fan_out
from shoplens.primitives.itemsets import find_frequent_occurrences
from shoplens.primitives.joins import MAX_BROADCAST_HASHES, lookup, find_new_rows
from shoplens.primitives.ordering import (
    cumulative_counts,
    join_top_n,
    with_row_number,
    running_totals,
    top_k,
    with_lag,
)
from tests.comparing import collect_multiset, final_plan, collect_rows

MEMBERS_SCHEMA = "group bigint, item bigint"


def random_groups(seed, num_large):
    """Generate 60 small groups and ``num_large`` large groups, each large one containing 12-35 of the 40 items."""
    rng = random.Random(seed)
    sizes = [rng.randint(1, 4) for _ in range(60)] + [
        rng.randint(12, 35) for _ in range(num_large)
    ]
    return {
        group: sorted(rng.sample(range(-5, 35), size))
        for group, size in enumerate(sizes)
    }


def member_rows(groups):
    return [(group, item) for group, items in groups.items() for item in items]


def dirty_member_rows(groups):
    rows = member_rows(groups)
    return rows + rows[:1] * 30 + rows[::7] + [(None, 1), (None, 2), (3, None)]


def subset_counts(groups, size):
    return Counter(
        subset
        for items in groups.values()
        for subset in itertools.combinations(items, size)
    )


@pytest.mark.parametrize(
    ("large", "min_shared"), [(0, 1), (3, 1), (1, 3), (4, 3), (14, 12)]
)
def test_pair_counts_match_brute_force(frame, large, min_shared):
    groups = random_groups(1, large)
    pairs = Cooccurrence.of(
        frame(MEMBERS_SCHEMA, dirty_member_rows(groups)), "group", "item", block_size=6
    ).pairs(min_shared)
    assert collect_multiset(pairs) == Counter(
        (*pair, n) for pair, n in subset_counts(groups, 2).items() if n >= min_shared
    )


@pytest.mark.parametrize(("large", "k"), [(0, 2), (1, 1), (1, 8), (3, 3), (14, 3)])
def test_top_partners_match_brute_force(frame, large, k):
    groups = random_groups(2, large)
    partners = defaultdict(list)
    for (a, b), pair_count in subset_counts(groups, 2).items():
        partners[a].append((-pair_count, b))
        partners[b].append((-pair_count, a))
    expected = Counter(
        (item, partner, -negated_count, rank)
        for item, candidates in partners.items()
        for rank, (negated_count, partner) in enumerate(sorted(candidates)[:k], start=1)
    )
    actual = Cooccurrence.of(
        frame(MEMBERS_SCHEMA, dirty_member_rows(groups)), "group", "item", block_size=6
    ).top_partners(k)
    assert collect_multiset(actual) == expected


def test_very_large_group_avoids_full_self_join(spark, frame):
    """Enumerating all 45 billion pairs in this group would be too slow for the test to finish."""
    large_group = spark.range(300_000).select(
        lit(0).cast("long").alias("group"), col("id").alias("item")
    )
    members = large_group.union(frame(MEMBERS_SCHEMA, [(1, 700), (1, 900), (1, 950)]))
    cooccurrence = Cooccurrence.of(members, "group", "item")
    assert set(collect_rows(cooccurrence.pairs(2))) == {
        (700, 900, 2),
        (700, 950, 2),
        (900, 950, 2),
    }
    top_partners = cooccurrence.top_partners(3).filter("item = 900")
    assert set(collect_rows(top_partners)) == {
        (900, 700, 2, 1),
        (900, 950, 2, 2),
        (900, 0, 1, 3),
    }
    assert (
        find_frequent_occurrences(members, min_groups=2, max_items=5).count() == 2 * 4
    )


@pytest.mark.parametrize(
    ("large", "min_groups", "max_items"), [(0, 2, 5), (4, 4, 4), (2, 3, 2)]
)
def test_frequent_itemsets_match_brute_force(frame, large, min_groups, max_items):
    groups = random_groups(3, large)
    occurrences = find_frequent_occurrences(
        frame(MEMBERS_SCHEMA, member_rows(groups)), min_groups, max_items, block_size=6
    )
    actual = Counter(
        tuple(sorted(items))
        for (items,) in collect_rows(occurrences.select("held.item"))
    )
    counts = sum(
        (subset_counts(groups, size) for size in range(2, max_items + 1)), Counter()
    )
    assert actual and actual == {
        subset: count for subset, count in counts.items() if count >= min_groups
    }


@pytest.fixture
def skewed(frame):
    rng = random.Random(4)
    rows = [
        (rng.choice(["hot", "hot", "hot", "a", "b", None]), n, rng.randint(-3, 6))
        for n in range(400)
    ]
    return frame(
        "key string, position bigint, amount bigint", rng.sample(rows, len(rows))
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_match_window_sum(skewed, as_if_large, by):
    window = Window.partitionBy(*by)
    expected = skewed.select(
        "*",
        F.sum("amount").over(window.orderBy(desc("position"))),
        F.sum("amount").over(window),
    )
    assert collect_multiset(
        running_totals(skewed, [desc("position")], {"sum": col("amount")}, by)
    ) == collect_multiset(expected)


def test_cumulative_counts_collapse_ties(skewed, as_if_large):
    rows = [(key, amount) for key, _, amount in collect_rows(skewed)]
    expected = {
        (
            key,
            amount,
            tie_count,
            sum(k == key and a < amount for k, a in rows),
            sum(k == key for k, _ in rows),
        )
        for (key, amount), tie_count in Counter(rows).items()
    }
    assert collect_multiset(cumulative_counts(skewed, "amount", ["key"])) == Counter(
        expected
    )


@pytest.mark.parametrize("max_sorted", [1, 100, 1000])
def test_with_lag_matches_window_lag_for_any_group_size_threshold(
    skewed, as_if_large, max_sorted
):
    df = skewed.union(skewed.filter("position % 7 = 0")).withColumn(
        "amount", nullif("amount", lit(0))
    )
    actual = with_lag(df, "key", ["position"], "amount", "before", max_sorted)
    assert collect_multiset(actual) == collect_multiset(
        df.select(
            "*", lag("amount").over(Window.partitionBy("key").orderBy("position"))
        )
    )


def test_join_top_n_respects_per_row_limit(spark, frame, as_if_large):
    depths = [1, 31, 32, 33, 64, 65, 128, 129, 500]
    joined = join_top_n(
        frame("depth bigint", [(depth,) for depth in depths]),
        with_row_number(spark.range(200), ["id"]),
    )
    assert collect_multiset(joined.select("depth", "id")) == Counter(
        (depth, n) for depth in depths for n in range(min(depth, 200))
    )


def test_top_k_rejects_zero_k(skewed):
    with pytest.raises(ValueError, match="at least one place"):
        top_k(skewed, ["key"], ["position"], 0)


@pytest.mark.parametrize("nullable", [True, False])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_triggers_aqe_skew_join_when_plain_join_does_not(
    spark, as_if_large, configure, how, nullable
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    join_key = (
        when(col("id") % 10 < 8, 7).when(col("id") > 9, col("id") % 500).alias("key")
    )
    df = spark.range(50_000, numPartitions=8).select(
        join_key, xxhash64("id").alias("value")
    )
    lookup_df = (
        spark.range(400)
        .groupBy(nullif("id", lit(9)).alias("key"))
        .count()
        .filter("count = 1")
    )
    if not nullable:
        df, lookup_df = df.fillna(-1), spark.range(400).groupBy(
            col("id").alias("key")
        ).count().filter("count = 1")
    actual, baseline = (
        joined.groupBy("key").agg(*map(F.max, joined.columns[1:]))
        for joined in (
            lookup(df, lookup_df, "key", how),
            df.join(lookup_df, "key", how),
        )
    )
    assert "skew=true" in final_plan(actual)
    assert "skew=true" not in final_plan(baseline)
    assert collect_multiset(actual) == collect_multiset(baseline)


def test_fan_out_matches_join_and_distributes_key_skewed_on_both_sides(
    skewed, as_if_large
):
    right_df = skewed.filter("key = 'hot' OR position < 30").toDF(
        "key", "number", "value"
    )
    joined = fan_out(skewed, right_df, "key")
    assert collect_multiset(joined) == collect_multiset(skewed.join(right_df, "key"))
    partition_sizes = Counter(collect_rows(joined.select(spark_partition_id())))
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_left_fan_out_adds_no_rows_for_empty_salt_buckets(frame):
    left_df = frame("group bigint", [(1,), (2,), (3,), (None,)])
    right_df = frame(MEMBERS_SCHEMA, [(1, 5)] * 100 + [(2, None)])
    assert collect_multiset(
        fan_out(left_df, right_df, "group", "left")
    ) == collect_multiset(left_df.join(right_df, "group", "left"))


@pytest.mark.parametrize("row_count", [MAX_BROADCAST_HASHES, MAX_BROADCAST_HASHES + 1])
def test_find_new_rows_handles_hash_collisions(frame, row_count):
    incoming_df = frame(
        MEMBERS_SCHEMA, [(1, None), (None, 1), (None, 1), (None, None), (2, 2), (3, 3)]
    )
    existing_df = frame(MEMBERS_SCHEMA, [(1, None), (None, None), (2, 2), (4, 4)])
    new_df = find_new_rows(incoming_df, existing_df, row_count)
    assert collect_multiset(new_df) == Counter([(None, 1), (3, 3)])
    assert ("Broadcast" in final_plan(new_df)) == (row_count <= MAX_BROADCAST_HASHES)
