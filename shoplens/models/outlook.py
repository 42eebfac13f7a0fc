"""Churn and future revenue models that predict customer behaviour in the next quarter.

Both models train on the last complete quarter before the cutoff: features are computed as of the day before that
quarter, and labels from the purchases within it. No data after the cutoff leaks into training or scoring.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    log1p,
    var_pop,
    when,
)

from shoplens.functions.dates import Period
from shoplens.functions.nulls import all_not_null
from shoplens.functions.numbers import safe_divide
from shoplens.models.linear import LinearModel
from shoplens.operators.sales import line_sales, filter_sold_lines
from shoplens.primitives.joins import union_all
from shoplens.sources.workspace import materialize

CHURN_FEATURES = (
    "silence",
    "log_silence",
    "log_tenure",
    "log_latest",
    "log_recent",
    "log_earlier",
    "log_overdue",
)
VALUE_FEATURES = (
    "latest_revenue",
    "past_revenue",
    "earlier_revenue",
    "recent_days",
    "earlier_days",
)


def aggregate_customer_days(
    purchases: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``revenue`` by non-null customer and purchase date. Revenue is 0 if ``products`` is omitted."""
    lines = purchases.filter(all_not_null("customer_id", "purchase_date"))
    sales = (
        filter_sold_lines(lines).withColumn("revenue", lit(0))
        if products is None
        else line_sales(lines, products)
    )
    return sales.groupBy("customer_id", "purchase_date").agg(
        F.sum("revenue").alias("revenue")
    )


def train_churn(
    customer_days: DataFrame, horizon: Period, num_cutoffs: int = 1
) -> LinearModel:
    """Fit the probability of no purchase in ``horizon``, using earlier rows of :func:`aggregate_customer_days`."""
    return LinearModel.fit(
        _build_training_examples(customer_days, horizon, num_cutoffs),
        CHURN_FEATURES,
        "churned",
        logistic=True,
    )


def predict_churn(
    model: LinearModel, customer_days: DataFrame, horizon: Period
) -> DataFrame:
    """Return each existing buyer's ``churn_probability`` and the ``churned`` label observed so far."""
    probability = model.prediction().alias("churn_probability")
    return _build_features_and_labels(customer_days, horizon).select(
        "customer_id", "recency_days", "churned", probability
    )


def evaluate_churn(predictions: DataFrame) -> DataFrame:
    """Compute the mean squared error of the model and of the best constant baseline."""
    churned = col("churned").cast("double")
    return predictions.agg(
        count("*").alias("customers"),
        avg((col("churn_probability") - churned) ** 2).alias("squared_error"),
        var_pop(churned).alias("baseline_squared_error"),
    )


def train_future_value(
    customer_days: DataFrame, horizon: Period, num_cutoffs: int = 1
) -> LinearModel:
    """Fit a revenue model for ``horizon``, using earlier rows of :func:`aggregate_customer_days` built with prices.

    Variance grows with spend, so high spenders are downweighted to keep them from dominating the fit.
    """
    examples = _build_training_examples(customer_days, horizon, num_cutoffs)
    spend = greatest(col("past_revenue") + col("earlier_revenue"), lit(0))
    mean_spend = examples.agg(avg(spend)).first()[0] or 1.0
    return LinearModel.fit(
        examples,
        VALUE_FEATURES,
        "actual_revenue",
        logistic=False,
        weight=1 / (1 + spend / mean_spend),
    )


def predict_future_value(
    model: LinearModel, customer_days: DataFrame, horizon: Period
) -> DataFrame:
    """Return each existing buyer's ``predicted_revenue``, actual revenue and previous-period revenue.

    The model shrinks predictions towards the mean, which suits occasional buyers but not daily buyers, whose history
    is far less noisy. The prediction is therefore blended with the customer's previous-period revenue, weighted by
    the fraction of days with a purchase.
    """
    purchase_day_ratio = col("recent_days") / horizon.days
    blended_revenue = (
        purchase_day_ratio * col("past_revenue")
        + (1 - purchase_day_ratio) * model.prediction()
    )
    predicted_revenue = greatest(blended_revenue, lit(0.0)).alias("predicted_revenue")
    return _build_features_and_labels(customer_days, horizon).select(
        "customer_id", "past_revenue", "actual_revenue", predicted_revenue
    )


def evaluate_future_value(predictions: DataFrame) -> DataFrame:
    """Compare mean absolute error with a previous-period baseline, and total predicted revenue with the actual."""
    return predictions.agg(
        count("*").alias("customers"),
        avg(F.abs(col("predicted_revenue") - col("actual_revenue"))).alias(
            "absolute_error"
        ),
        avg(F.abs(col("past_revenue") - col("actual_revenue"))).alias(
            "baseline_absolute_error"
        ),
        safe_divide(F.sum("predicted_revenue"), F.sum("actual_revenue")).alias(
            "predicted_to_actual"
        ),
    )


def _build_training_examples(
    customer_days: DataFrame, horizon: Period, num_cutoffs: int
) -> DataFrame:
    """Build features and labels for each of the ``num_cutoffs`` equal-length periods before ``horizon``."""
    if num_cutoffs < 1:
        raise ValueError(
            f"a model needs at least one earlier cut-off, got {num_cutoffs}"
        )
    periods = [horizon]
    for _ in range(num_cutoffs):
        periods.append(periods[-1].previous())
    return materialize(
        union_all(
            _build_features_and_labels(customer_days, period) for period in periods[1:]
        )
    )


def _build_features_and_labels(customer_days: DataFrame, horizon: Period) -> DataFrame:
    """Compute each buyer's features as of the day before ``horizon``, and the churn and revenue labels within it.

    The lookback is capped at two horizons so that features are comparable regardless of how much history exists.
    """
    recent_period = horizon.previous()
    latest_period = Period.days_ending(horizon.eve, max(horizon.days // 3, 1))
    earlier_period = recent_period.previous()
    prior_purchase_date = when(
        col("purchase_date") < horizon.first, col("purchase_date")
    )
    totals = (
        customer_days.filter(col("purchase_date") <= horizon.last)
        .groupBy("customer_id")
        .agg(
            _days_until(F.max(prior_purchase_date), horizon.eve).alias("recency_days"),
            _days_until(F.min(prior_purchase_date), horizon.eve).alias("tenure_days"),
            count_if(latest_period.holds("purchase_date")).alias("latest_days"),
            count_if(recent_period.holds("purchase_date")).alias("recent_days"),
            count_if(earlier_period.holds("purchase_date")).alias("earlier_days"),
            _revenue_in(latest_period).alias("latest_revenue"),
            _revenue_in(recent_period).alias("past_revenue"),
            _revenue_in(earlier_period).alias("earlier_revenue"),
            _revenue_in(horizon).alias("actual_revenue"),
            (~bool_or(horizon.holds("purchase_date"))).alias("churned"),
        )
    )
    recency, tenure = (
        least(column, lit(2 * horizon.days))
        for column in ("recency_days", "tenure_days")
    )
    # Expected purchases since the last one at the buyer's usual rate; adding 14 days smooths the rate for new buyers.
    missed_purchases = (
        (col("recent_days") + col("earlier_days")) * recency / (tenure + 14)
    )
    return totals.filter(all_not_null("recency_days")).withColumns(
        {
            "silence": recency / horizon.days,
            "log_silence": log1p(recency),
            "log_tenure": log1p(tenure),
            "log_latest": log1p("latest_days"),
            "log_recent": log1p("recent_days"),
            "log_earlier": log1p("earlier_days"),
            "log_overdue": log1p(missed_purchases),
        }
    )


def _days_until(start_date: Column, end_date: date) -> Column:
    return datediff(lit(end_date), start_date)


def _revenue_in(period: Period) -> Column:
    return F.sum(when(period.holds("purchase_date"), col("revenue")).otherwise(0)).cast(
        "double"
    )
