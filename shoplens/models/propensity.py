"""Purchase propensity model: the probability that a customer buys a product within a week of viewing it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    date_from_unix_date,
    lit,
    log1p,
    unix_date,
    zeroifnull,
)

from shoplens.functions.dates import day_of
from shoplens.functions.nulls import all_not_null
from shoplens.models.evaluation import area_under_curve
from shoplens.models.linear import LinearModel
from shoplens.operators.conversion import CONVERSION_DAYS, CUSTOMER_PRODUCT_KEYS
from shoplens.operators.sales import filter_sold_lines
from shoplens.primitives.joins import lookup
from shoplens.primitives.lanes import task_count
from shoplens.sources.workspace import materialize

_UNBOUNDED_PRECEDING = Window.unboundedPreceding

# Partition keys -> feature name -> (column to sum, frame start, frame end), in days relative to the view. View
# features may include the view date; sales features end the day before.
_WINDOW_FEATURE_SPECS = {
    ("customer_id", "product_id"): {
        "views_today": ("views", 0, 0),
        "sessions_today": ("sessions", 0, 0),
        "views_last_week": ("views", -7, -1),
        "sales_last_week": ("sold", -7, -1),
        "sales_ever": ("sold", _UNBOUNDED_PRECEDING, -1),
    },
    ("customer_id",): {
        "customer_viewed_today": ("viewed", 0, 0),
        "customer_viewed_lately": ("viewed", -27, 0),
        "customer_sales_lately": ("sold", -28, -1),
        "customer_sales_ever": ("sold", _UNBOUNDED_PRECEDING, -1),
    },
    ("product_id",): {
        "product_viewed_lately": ("viewed", -27, 0),
        "product_sales_lately": ("sold", -28, -1),
        "product_sales_ever": ("sold", _UNBOUNDED_PRECEDING, -1),
    },
}
FEATURES = [feature for specs in _WINDOW_FEATURE_SPECS.values() for feature in specs]


def label_cutoff_date(as_of: date) -> date:
    """Return the latest view date whose conversion window is complete by ``as_of``."""
    return as_of - timedelta(CONVERSION_DAYS)


def build_view_examples(
    browsing: DataFrame, purchases: DataFrame, as_of: date
) -> DataFrame:
    """Return ``views``, ``bought`` and the features per customer, product and ``view_date`` up to the label cutoff.

    Activity is aggregated by day before applying window functions, so each window partition has at most one row per
    day. These rows are much larger in memory than in a shuffle, so the partition count is based on the row count.
    """
    activity = materialize(_aggregate_daily_activity(browsing, purchases, as_of))
    num_partitions = task_count(activity.sparkSession, activity.count())
    view_date = date_from_unix_date("day_number")
    label = (_rolling_sum(CUSTOMER_PRODUCT_KEYS, "sold", 0, CONVERSION_DAYS) > 0).alias(
        "bought"
    )
    is_eligible_view = (view_date <= label_cutoff_date(as_of)) & (col("views") > 0)
    examples = (
        activity.repartition(num_partitions, *CUSTOMER_PRODUCT_KEYS)
        .select("*", label, *_build_window_features(*CUSTOMER_PRODUCT_KEYS))
        .filter(is_eligible_view)
    )
    for key in CUSTOMER_PRODUCT_KEYS:
        join_keys = [key, "day_number"]
        grouped = activity.repartition(num_partitions, *join_keys).groupBy(join_keys)
        daily_totals = grouped.agg(
            F.sum("viewed").alias("viewed"), F.sum("sold").alias("sold")
        ).repartition(num_partitions, key)
        examples = lookup(
            examples,
            daily_totals.select(*join_keys, *_build_window_features(key)),
            join_keys,
        )
    return examples.select(
        *CUSTOMER_PRODUCT_KEYS,
        view_date.alias("view_date"),
        "views",
        "bought",
        *FEATURES,
    )


def train(examples: DataFrame, as_of: date) -> LinearModel:
    """Fit on all stored examples up to the label cutoff, using no data after ``as_of``."""
    training_examples = examples.filter(col("view_date") <= label_cutoff_date(as_of))
    return LinearModel.fit(training_examples, FEATURES, "bought", logistic=True)


def predict(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of ``bought`` and drop the feature columns."""
    return examples.withColumn("probability", model.prediction()).drop(*FEATURES)


def quality(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the model and of a baseline that ranks by same-day view count."""
    return area_under_curve(
        predictions, {"auc": "probability", "baseline_auc": "views"}, "bought"
    )


def _aggregate_daily_activity(
    browsing: DataFrame, purchases: DataFrame, as_of: date
) -> DataFrame:
    day = day_of("view_timestamp").alias("day")
    views = browsing.select(
        *CUSTOMER_PRODUCT_KEYS, day, "session_id", lit(True).alias("is_view")
    )
    sales = filter_sold_lines(purchases).select(
        *CUSTOMER_PRODUCT_KEYS, "purchase_date", lit(None), lit(False)
    )
    valid_events = views.union(sales).filter(
        all_not_null(*CUSTOMER_PRODUCT_KEYS) & (col("day") <= as_of)
    )
    events = materialize(
        valid_events.withColumn("day_number", unix_date("day")).drop("day")
    )
    # Double the row count: the distinct session count keeps each row in two aggregation stages at once.
    num_partitions = task_count(events.sparkSession, 2 * events.count())
    return (
        events.repartition(num_partitions, *CUSTOMER_PRODUCT_KEYS, "day_number")
        .groupBy(*CUSTOMER_PRODUCT_KEYS, "day_number")
        .agg(
            count_if("is_view").alias("views"),
            count_distinct("session_id").alias("sessions"),
            bool_or("is_view").cast("int").alias("viewed"),
            bool_or(~col("is_view")).cast("int").alias("sold"),
        )
    )


def _build_window_features(*keys: str) -> list[Column]:
    return [
        log1p(_rolling_sum(list(keys), *spec)).alias(feature)
        for feature, spec in _WINDOW_FEATURE_SPECS[keys].items()
    ]


def _rolling_sum(
    keys: list[str], column: str, start_offset: int, end_offset: int
) -> Column:
    window = (
        Window.partitionBy(keys)
        .orderBy("day_number")
        .rangeBetween(start_offset, end_offset)
    )
    return zeroifnull(F.sum(column).over(window))
