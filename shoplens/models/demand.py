"""Daily demand forecasts per category: an exponentially smoothed weekly level with shop-wide weekday seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    nth_value,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from shoplens.functions.dates import Period
from shoplens.functions.nulls import all_not_null
from shoplens.operators.sales import product_sales
from shoplens.sources.workspace import materialize

# Cap each category's top sales days at the next highest value, so that a flash sale doesn't inflate the level.
OUTLIER_DAYS = 3


def forecast_demand(
    purchases: DataFrame,
    products: DataFrame,
    horizon: Period,
    half_life_weeks: float = 4,
    outlier_days: int = OUTLIER_DAYS,
) -> DataFrame:
    """Return ``forecast_units`` for each day of ``horizon`` and each category with prior sales.

    The forecast uses only sales before the horizon. For evaluation, the result also includes ``actual_units``, where
    known, and ``naive_units``, a seasonal naive baseline from the same weekday in the week before the horizon.
    """
    lines = purchases.filter(col("purchase_date") <= horizon.last)
    is_history = col("day") < horizon.first
    units_desc_window = Window.partitionBy("category", is_history).orderBy(
        desc("units")
    )
    full_window = units_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_sales = materialize(
        product_sales(
            lines,
            products.filter(all_not_null("category")),
            "category",
            per=["purchase_date"],
        )
        .groupBy("category", col("purchase_date").alias("day"))
        .agg(F.sum("units").alias("units"))
        .withColumn(
            "usual_units",
            least("units", nth_value("units", outlier_days + 1).over(full_window)),
        )
    )
    weekday_shares = _weekday_shares(daily_sales.filter(is_history))

    decay = 0.5 ** (1 / half_life_weeks)
    weeks_ago = when(is_history, floor(datediff(lit(horizon.eve), "day") / 7))
    # Include every week since the category's first sale, even zero-sales weeks, which have no rows.
    total_weight = (1 - F.pow(decay, F.max(weeks_ago) + 1)) / (1 - decay)
    last_week = Period.days_ending(horizon.eve, 7)
    recent_sales = collect_list(
        when(col("day") >= last_week.first, struct("day", "units"))
    )
    categories = daily_sales.groupBy("category").agg(
        (F.sum(col("usual_units") * F.pow(decay, weeks_ago)) / total_weight).alias(
            "weekly_level"
        ),
        map_from_entries(recent_sales).alias("units_on"),
    )
    step = col("step")
    day = date_add(lit(horizon.first), step)
    same_weekday = date_add(lit(last_week.first), step % 7)
    return (
        categories.filter(all_not_null("weekly_level"))
        .withColumn("step", explode(sequence(lit(0), lit(horizon.days - 1))))
        .select(
            "category",
            day.alias("forecast_date"),
            zeroifnull(try_element_at("units_on", day)).alias("actual_units"),
            zeroifnull(try_element_at("units_on", same_weekday)).alias("naive_units"),
            (col("weekly_level") * lit(weekday_shares)[F.weekday(day)]).alias(
                "forecast_units"
            ),
        )
    )


def quality(forecasts: DataFrame) -> DataFrame:
    """Compare the forecast's total squared error with that of the seasonal naive baseline."""
    return forecasts.agg(
        count_distinct("category").alias("categories"),
        F.sum((col("forecast_units") - col("actual_units")) ** 2).alias(
            "squared_error"
        ),
        F.sum((col("naive_units") - col("actual_units")) ** 2).alias(
            "baseline_squared_error"
        ),
    )


def _weekday_shares(history: DataFrame) -> list[float]:
    """Return each weekday's share of units sold, starting with Monday, using add-one smoothing."""
    units_by_weekday = dict(
        history.groupBy(F.weekday("day")).agg(F.sum("usual_units")).collect()
    )
    return [
        (units_by_weekday.get(weekday, 0) + 1) / (sum(units_by_weekday.values()) + 7)
        for weekday in range(7)
    ]
