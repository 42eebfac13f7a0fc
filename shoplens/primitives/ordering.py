"""Window calculations that avoid sorting an entire table or skewed group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lag,
    lit,
    log2,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from shoplens.functions.numbers import integer_divide
from shoplens.primitives.crowded import split_by_size
from shoplens.primitives.joins import lookup
from shoplens.sources.workspace import materialize

Order = Sequence[Column | str]

MAX_SORTED = 10_000
_FIRST_PAGE_SIZE = 32


def top_k(df: DataFrame, by: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``rank``.

    Spark limits each group to ``k`` rows per task before the shuffle, so a skewed group costs nothing extra. This
    applies for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, which defaults to 1000.
    """
    if k < 1:
        raise ValueError(f"a list needs at least one place, got {k}")
    return df.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(*order))
    ).filter(col("rank") <= k)


def running_totals(
    df: DataFrame, order: Order, measures: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add each measure's inclusive cumulative sum (``<name>_so_far``) and total (``<name>_total``) per group.

    The rows are range-partitioned into equal sizes. Each partition is summed independently and then offset by the
    totals of the preceding ones; only those totals, one per shuffle partition and group, go through a single task.
    ``order`` must be unique within a group. Range boundaries are sampled, so the partitions are materialized first.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn(
            "_range", struct(spark_partition_id().alias("_id"), *by)
        )
    )
    group_window = Window.partitionBy(*(col("_range")[key] for key in by))
    preceding_window = group_window.orderBy("_range._id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
        .select(
            "_range",
            *(
                zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_so_far")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumsums = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(expr).over(window)
        for name, expr in measures.items()
    }
    return partitioned.join(offsets, "_range").withColumns(cumsums).drop("_range")


def with_row_number(df: DataFrame, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add the 1-based row number within each group (``place``) and the group's row count (``places``)."""
    with_counts = running_totals(df, order, {"rows": lit(1)}, by)
    return with_counts.withColumnsRenamed(
        {"rows_so_far": "place", "rows_total": "places"}
    )


def join_top_n(df: DataFrame, rankings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Join each row of ``df`` to the rows of its group in ``rankings`` whose ``place`` is at most its ``depth``.

    Rankings are split into pages that double in size, which makes this an equi-join on a few keys per row.
    The cost is proportional to the depths, regardless of the length of the rankings.
    """

    def get_page_index(rank_col: str) -> Column:
        return greatest(ceil(log2(col(rank_col) / _FIRST_PAGE_SIZE)), lit(0))

    with_pages = df.withColumn(
        "_page", explode(sequence(lit(0), get_page_index("depth")))
    )
    joined = lookup(
        with_pages,
        rankings.withColumn("_page", get_page_index("place")),
        [*by, "_page"],
    )
    return joined.filter(col("place") <= col("depth")).drop("_page")


def cumulative_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """For each distinct value of ``column`` in a group, count the rows ``equal`` to it, ``below`` it and in ``total``.

    Exact ranks and quantiles can be derived from these counts. Ties are aggregated before sorting.
    """
    histogram = df.groupBy(*by, column).agg(count("*").alias("equal"))
    return running_totals(histogram, [column], {"rows": col("equal")}, by).select(
        *by,
        column,
        "equal",
        (col("rows_so_far") - col("equal")).alias("below"),
        col("rows_total").alias("total"),
    )


def quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], num_buckets: int
) -> dict[str, Column]:
    """Return an expression per metric that scores it from 1 to ``num_buckets`` by the exact fraction of lower rows.

    All metrics are ranked together to find the lower bound of each score, and only those thresholds are collected.
    Null values are excluded from the ranking and get a null score.
    """
    values = (
        df.withColumns(dict(metrics))
        .unpivot([], list(metrics), "merit", "value")
        .dropna()
    )
    thresholds = (
        cumulative_counts(values, "value", ["merit"])
        .groupBy(
            "merit",
            (integer_divide(col("below") * num_buckets, col("total")) + 1).alias(
                "score"
            ),
        )
        .agg(F.min("value"))
    )
    scores = {metric: lit(None).cast("int") for metric in metrics}
    for metric, score, lower_bound in sorted(thresholds.collect()):
        scores[metric] = when(metrics[metric] >= lit(lower_bound), score).otherwise(
            scores[metric]
        )
    return scores


def with_lag(
    df: DataFrame,
    by: str,
    order: Order,
    value_col: str,
    output_col: str,
    max_sort_rows: int = MAX_SORTED,
) -> DataFrame:
    """Add ``output_col`` with the previous row's ``value_col`` in each group: a ``lag`` for groups of any size.

    A group of up to ``max_sort_rows`` rows is sorted in one task. A larger one is numbered across tasks by
    :func:`with_row_number`, with the same result. ``order`` must break all ties between distinct rows of a group.
    """
    small_groups, large_groups = split_by_size(df, by, max_sort_rows)
    lagged = small_groups.withColumn(
        output_col, lag(value_col).over(Window.partitionBy(by).orderBy(*order))
    )
    if large_groups is None:
        return lagged
    return lagged.unionByName(
        with_offset_value(
            with_row_number(large_groups, order, [by]), by, -1, value_col, output_col
        ).drop("place", "places")
    )


def with_offset_value(
    ranked: DataFrame, by: str, offset: int, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` to the result of :func:`with_row_number`, with ``value_col`` from ``offset`` rows ahead."""
    ranked = materialize(ranked)
    shifted = ranked.select(
        by, (col("place") - offset).alias("place"), col(value_col).alias(output_col)
    )
    return ranked.join(shifted, [by, "place"], "left")
