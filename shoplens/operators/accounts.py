"""Customer data repair: conflict resolution, age imputation and duplicate account detection.

All functions take raw tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    left,
    length,
    lit,
    nullif,
    overlay,
    right,
    sequence,
    struct,
    when,
    xxhash64,
)

from shoplens.functions.brackets import age_bracket
from shoplens.functions.nulls import all_not_null
from shoplens.functions.text import normalize_text
from shoplens.graph.components import connected_components, assign_group_ids
from shoplens.operators.cleaning import UNKNOWN_AGE
from shoplens.primitives.joins import lookup
from shoplens.primitives.ordering import top_k
from shoplens.sources.workspace import materialize

PLAUSIBLE_AGES = (1, 110)


def resolve_customer_conflicts(customers: DataFrame) -> DataFrame:
    """Merge records into one row per customer id, with the number of distinct records as ``versions``.

    Name, age and city each take the latest non-null value by signup date, breaking ties by the greatest value. The
    earliest signup date is kept.
    """

    def latest_non_null(value: Column) -> Column:
        return F.max(
            when(value.isNotNull(), struct("signup_date", value.alias("value")))
        )["value"]

    return (
        customers.filter(all_not_null("customer_id"))
        .distinct()
        .groupBy("customer_id")
        .agg(
            latest_non_null(col("name")).alias("name"),
            latest_non_null(nullif("age", lit(UNKNOWN_AGE))).alias("age"),
            latest_non_null(col("city")).alias("city"),
            F.min("signup_date").alias("signup_date"),
            count("*").alias("versions"),
        )
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each customer's latest update by ``changed_at``, breaking ties by the highest ``update_id``."""
    return top_k(
        updates, ["customer_id"], [desc("changed_at"), desc("update_id")], 1
    ).drop("rank")


def impute_missing_ages(customers: DataFrame) -> DataFrame:
    """Deduplicate rows and impute missing or implausible ages with the city median, or else the overall median.

    ``age_source`` is ``given``, ``city``, ``overall`` or ``none``. The exact median keeps one counter per plausible
    age, so memory use does not grow with city size.
    """
    accounts = customers.distinct().withColumn(
        "given", when(col("age").between(*PLAUSIBLE_AGES), col("age"))
    )
    lower_median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY given)").cast(
        "int"
    )
    city_medians = accounts.groupBy("city").agg(lower_median.alias("city_median"))
    age_by_source = {
        "given": col("given"),
        "city": col("city_median"),
        "overall": col("overall_median"),
        "none": lit(UNKNOWN_AGE),
    }
    return (
        lookup(accounts, city_medians, "city", "left")
        .withColumn("overall_median", accounts.agg(lower_median).scalar())
        .select(
            "customer_id",
            "city",
            coalesce(*age_by_source.values()).alias("age"),
            coalesce(
                *(
                    when(age.isNotNull(), source)
                    for source, age in age_by_source.items()
                )
            ).alias("age_source"),
        )
        .withColumn("age_bracket", age_bracket(col("age")))
    )


def find_duplicate_account_groups(customers: DataFrame) -> DataFrame:
    """Transitively group customer ids with the same age and city whose names are within edit distance 1.

    Two names are within that distance if and only if they share a deletion pattern: a position and the text left
    after deleting zero or one character there. All ids with the same pattern match, so each is linked to the minimum
    id. This finds every match without pairwise name comparisons.

    A deletion in one half of a name leaves the other half intact, so that half serves as a blocking key: patterns are
    only generated for blocks with multiple ids. They are shuffled as 128-bit fingerprints regardless of name length.
    """
    accounts = customers.select(
        "customer_id",
        "age",
        normalize_text("city").alias("city"),
        normalize_text("name").alias("name"),
    )
    accounts = materialize(
        accounts.distinct().filter(
            all_not_null("customer_id", "city", "name") & (col("age") > 0)
        )
    )

    pattern_length = length("name") - col("gap")
    in_first_half = col("in_front")
    midpoint = floor(pattern_length / 2).cast("int")
    intact_half = when(
        in_first_half, right("name", pattern_length - midpoint)
    ).otherwise(left("name", midpoint))
    blocks = (
        accounts.withColumn("gap", explode(lit([0, 1])))
        .withColumn("in_front", explode(lit([True, False])))
        .withColumn(
            "half", xxhash64("age", "city", pattern_length, in_first_half, intact_half)
        )
    )

    positions = when(in_first_half, sequence(lit(0), midpoint)).otherwise(
        sequence(midpoint, pattern_length)
    )
    name_variant = overlay("name", lit(""), col("place") + 1, col("gap"))
    fingerprint = {
        f"pattern_{seed}": xxhash64(lit(seed), "age", "city", "place", name_variant)
        for seed in (1, 2)
    }
    patterns = (
        _filter_shared_keys(blocks, "half")
        .withColumn("place", explode(positions))
        .withColumns(fingerprint)
    )
    edges = _filter_shared_keys(
        patterns.select("customer_id", *fingerprint), *fingerprint
    ).select("customer_id", "lowest")
    return assign_group_ids(connected_components(edges.toDF("a", "b"))).toDF(
        "customer_id", "group_id", "group_size"
    )


def _filter_shared_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose ``keys`` are shared by multiple customer ids, and add the minimum id as ``lowest``."""
    id_ranges = df.groupBy(*keys).agg(
        F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
    )
    return lookup(
        df, id_ranges.filter(col("lowest") < col("highest")).drop("highest"), keys
    )
