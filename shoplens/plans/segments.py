"""Jobs that report on customer segments, defined by city and age bracket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import segments
from shoplens.plans.shop import Shop
from shoplens.sources.parquet import save_dataset


def age_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer with an age bracket."""
    return segments.with_age_bracket(Shop(spark, data_dir).clean("customers"))


def purchase_line_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each sale with its value, buyer and age bracket for downstream analysis."""
    return save_dataset(
        segments.purchase_line_values(*_load_inputs(spark, data_dir)),
        output_dir,
        "purchase_line_values",
    )


def customer_segmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mean sale value, total units and distinct buyer count of each segment."""
    return save_dataset(
        segments.customer_segmentation(*_load_inputs(spark, data_dir)),
        output_dir,
        "purchases_per_segment",
    )


def segment_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct purchases (baskets) in each segment."""
    return segments.segment_purchase_counts(*_load_inputs(spark, data_dir))


def segment_basket_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean, median and 90th percentile basket value in each segment."""
    return segments.segment_basket_values(*_load_inputs(spark, data_dir))


def segment_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, units and buyers by city, age bracket and category, with all subtotals."""
    return segments.segment_revenue_cube(*_load_inputs(spark, data_dir))


def top_products_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten products in each segment by units sold."""
    return segments.top_products_per_segment(*_load_inputs(spark, data_dir))


def _load_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        Shop(spark, data_dir).clean(table)
        for table in ("customers", "purchases", "products")
    ]
