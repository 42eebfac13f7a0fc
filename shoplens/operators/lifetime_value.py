"""Customer lifetime value (CLV): total spend per buyer at catalogue prices, and buyer rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoplens.functions.numbers import decimal_literal
from shoplens.operators.sales import join_customer_accounts, customer_sales
from shoplens.primitives.joins import lookup
from shoplens.primitives.ordering import cumulative_counts


def customer_lifetime_value(
    purchases: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return ``revenue_generated`` per buyer (id and name in ``customers``). Decimal prices give exact sums."""
    buyers = join_customer_accounts(
        customer_sales(purchases, products), customers, "name"
    )
    return buyers.select(
        "customer_id", "name", col("revenue").alias("revenue_generated")
    )


def clv_rank(buyers: DataFrame) -> DataFrame:
    """Add ``clv_rank``: one plus the number of buyers with higher revenue. Reads ``buyers`` twice."""
    return lookup(buyers, _rank_by_revenue(buyers), "revenue_generated").select(
        *buyers.columns, "clv_rank"
    )


def clv_top_percent(buyers: DataFrame, percent: float = 5) -> DataFrame:
    """Return the top ``percent`` of buyers by revenue, with their rank. Reads ``buyers`` twice.

    The number of buyers is rounded up, and all ties at the cutoff are included.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, got {percent}")
    top_ranks = _rank_by_revenue(buyers).filter(
        (col("clv_rank") - 1) * 100 < col("total") * decimal_literal(percent)
    )
    return lookup(buyers, top_ranks, "revenue_generated").select(
        *buyers.columns, "clv_rank"
    )


def _rank_by_revenue(buyers: DataFrame) -> DataFrame:
    higher_count = col("total") - col("below") - col("equal")
    return cumulative_counts(buyers, "revenue_generated").withColumn(
        "clv_rank", higher_count + 1
    )
