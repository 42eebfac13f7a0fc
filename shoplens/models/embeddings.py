"""Product embeddings from iterative averaging over sessions (Rychalska et al., "Cleora", 2021).

Product vectors are randomly initialized. Each iteration sets a session's vector to the mean of its products and a
product's vector to the mean of its sessions, so co-viewed products end up with similar embeddings.

A vector is much larger than a view record, so vectors are not shuffled per view or per session. Instead, sessions are
partitioned by topic into blocks of bounded size. In each iteration, a block receives one copy of each of its product
vectors and emits one partial sum per product. Block assignment affects only the shuffle, not the result, and no node
holds the full embedding table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    max_by,
    mode,
    pmod,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shoplens.functions.nulls import all_not_null
from shoplens.operators.sessions import VIEW_COLUMNS
from shoplens.primitives.joins import lookup
from shoplens.primitives.lanes import Lanes
from shoplens.sources.workspace import materialize

# Products in more than this fraction of sessions are too common to indicate a topic.
_FREQUENT_PRODUCT_THRESHOLD = 0.02


def product_embeddings(
    browsing: DataFrame,
    dimensions: int = 32,
    iterations: int = 3,
    min_sessions: int = 5,
) -> DataFrame:
    """Return the ``sessions`` count and a unit-length ``embedding`` for products in at least ``min_sessions`` sessions.

    Each product is weighted by the inverse square root of its session count, so that promoted products don't dominate
    the embeddings. More than a few ``iterations`` cause oversmoothing, merging nearby product clusters.
    """
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    norm = sqrt(expr(" + ".join(f"{dim} * {dim}" for dim in dim_cols)))
    views = browsing.filter(all_not_null(*VIEW_COLUMNS)).select(
        "session_id", "product_id"
    )
    salting = Lanes.of("session_id", (views, 1))
    blocks = _assign_session_blocks(views.filter(~salting.is_heavy), salting.tasks)
    skewed_views = materialize(views.filter(salting.is_heavy).distinct())

    def with_initial_vectors(df: DataFrame) -> DataFrame:
        """Initialize missing vector columns from a hash of the product id, so they can be generated where needed."""
        missing_cols = sorted(set(dim_cols).difference(df.columns))
        return df.select(
            "*",
            *(
                (xxhash64("product_id", lit(dim)) / 2.0**63).alias(dim)
                for dim in missing_cols
            ),
        )

    def with_weights(df: DataFrame) -> DataFrame:
        return (
            with_initial_vectors(df)
            .withColumn("pull", 1 / (norm * sqrt("sessions")))
            .drop("sessions")
        )

    block_products = blocks.select("block", explode("products").alias("product_id"))
    grouped = block_products.unionByName(
        skewed_views, allowMissingColumns=True
    ).groupBy("product_id", "block")
    vectors = _merge_partial_sums(
        grouped.agg(count("*").alias("sessions")), [], salting.tasks
    )
    for _ in range(iterations):
        if salting.heavy:
            vectors = materialize(vectors)
        replicas = (
            vectors.withColumn("block", explode("blocks"))
            .drop("blocks")
            .repartition(salting.tasks, "block")
        )
        sums = _sum_by_block(
            blocks.repartition(salting.tasks, "block"), with_weights(replicas), dim_cols
        )
        if salting.heavy:
            sums = sums.unionByName(
                _sum_via_joins(skewed_views, with_weights(vectors), dim_cols),
                allowMissingColumns=True,
            )
        vectors = _merge_partial_sums(sums, dim_cols, salting.tasks)
    unit_vector = array(*((col(dim) / col("length")).cast("float") for dim in dim_cols))
    eligible = (
        with_initial_vectors(vectors)
        .filter(col("sessions") >= min_sessions)
        .withColumn("length", norm)
    )
    return eligible.select("product_id", "sessions", unit_vector.alias("embedding"))


def _assign_session_blocks(views: DataFrame, num_partitions: int) -> DataFrame:
    """Return each session's distinct ``products`` and its ``block``, assigned so that each product spans few blocks.

    A session's initial topic is the minimum hash of its products. Each product takes the most common topic among its
    sessions, and each session then takes the most common topic among its products.
    """
    sessions = materialize(
        views.groupBy("session_id").agg(collect_set("product_id").alias("products"))
    )
    distinct_views = sessions.select(
        "session_id", explode("products").alias("product_id")
    )
    frequent = (
        distinct_views.groupBy("product_id")
        .count()
        .filter(col("count") > _FREQUENT_PRODUCT_THRESHOLD * sessions.count())
    )
    frequent_ids = [
        row.product_id
        for row in frequent.orderBy(desc("count")).take(
            round(1 / _FREQUENT_PRODUCT_THRESHOLD)
        )
    ]
    filtered = sessions.select(
        F.filter("products", lambda product: ~product.isin(frequent_ids)).alias(
            "products"
        )
    )
    topics = (
        filtered.withColumn(
            "topic", array_min(transform("products", lambda product: F.hash(product)))
        )
        .select("topic", explode("products").alias("product_id"))
        .groupBy("product_id", "topic")
        .count()
        .groupBy("product_id")
        .agg(max_by("topic", "count").alias("topic"))
    )
    by_session = (
        lookup(distinct_views, topics, "product_id", "left")
        .repartition(num_partitions, "session_id")
        .groupBy("session_id")
    )
    session_topics = by_session.agg(
        collect_list("product_id").alias("products"),
        zeroifnull(mode("topic")).alias("topic"),
    )
    session_topics = materialize(session_topics)
    salting = Lanes.of("topic", (session_topics, size("products")))
    salted_hash = xxhash64(
        "topic", when(salting.is_heavy, pmod(xxhash64("session_id"), salting.width))
    )
    return session_topics.select(
        pmod(salted_hash, salting.tasks).alias("block"), "products"
    )


def _sum_by_block(
    blocks: DataFrame, weighted_vectors: DataFrame, dim_cols: list[str]
) -> DataFrame:
    """Count ``sessions`` and sum their centroids per block and product."""

    def sum_centroids(sessions: pa.Table, vectors: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(sessions["products"]).to_numpy()
        session_idx = np.repeat(np.arange(len(sizes)), sizes)
        product_idx = pc.index_in(
            pc.list_flatten(sessions["products"]),
            vectors["product_id"].combine_chunks(),
        ).to_numpy()
        weights = vectors["pull"].to_numpy()
        sums = {
            "product_id": vectors["product_id"],
            "block": vectors["block"],
            "sessions": np.bincount(product_idx),
        }
        for dim in dim_cols:
            centroids = (
                np.bincount(
                    session_idx, (vectors[dim].to_numpy() * weights)[product_idx]
                )
                / sizes
            )
            sums[dim] = np.bincount(product_idx, centroids[session_idx])
        return pa.table(sums)

    schema = weighted_vectors.select(
        "product_id", "block", lit(None).cast("long").alias("sessions"), *dim_cols
    ).schema.toNullable()
    # Both sides of the cogroup share lineage, so re-alias the key to avoid an ambiguous column reference.
    aliased_blocks = blocks.select(col("block").alias("block"), "products")
    return (
        aliased_blocks.groupBy("block")
        .cogroup(weighted_vectors.groupBy("block"))
        .applyInArrow(sum_centroids, schema)
    )


def _sum_via_joins(
    views: DataFrame, weighted_vectors: DataFrame, dim_cols: list[str]
) -> DataFrame:
    """Compute the same sums as :func:`_sum_by_block` using joins, for sessions too large to fit in a block."""

    def weighted_sums(weight: Column) -> list[Column]:
        return [F.sum(col(dim) * weight).alias(dim) for dim in dim_cols]

    by_session = lookup(views, weighted_vectors, "product_id").groupBy("session_id")
    centroids = by_session.agg(
        count("*").alias("products"), *weighted_sums(col("pull"))
    )
    by_product = lookup(views, centroids, "session_id").groupBy("product_id")
    return by_product.agg(
        count("*").alias("sessions"), *weighted_sums(1 / col("products"))
    )


def _merge_partial_sums(
    sums: DataFrame, dim_cols: list[str], num_partitions: int
) -> DataFrame:
    """Aggregate each product's partial sums and collect their source ``blocks``."""
    totals = (F.sum(column).alias(column) for column in ("sessions", *dim_cols))
    by_product = sums.repartition(num_partitions, "product_id").groupBy("product_id")
    return by_product.agg(collect_list("block").alias("blocks"), *totals)
