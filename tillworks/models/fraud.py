"""Fraud scoring, trained on manual review labels and the customer activity preceding each review."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import union_by_name
from tillworks.core.scratch import materialize
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import days
from tillworks.models.classifier import (
    MAX_ITERATIONS,
    fit_classifier,
    predict_probability,
)
from tillworks.operators.timeline import (
    filter_to_lookback,
    aggregate_as_of,
    to_timeline,
)

LOOKBACK_DAYS = (2, 7, 30)
MEASURES = (
    "logins",
    "failures",
    "night_logins",
    "new_addresses",
    "new_devices",
    "orders",
    "spend",
)
FEATURES = tuple(
    f"{measure}_{period}d" for measure in MEASURES for period in LOOKBACK_DAYS
)
NIGHT_END_HOUR = 6


def build_review_features(
    reviews: DataFrame, logins: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add ``FEATURES`` to each review: log-transformed measure totals over lookback windows ending just before it.

    Each window total is the difference between the customer's running totals at the window's end and start.
    """
    review_times = reviews.withColumn("at", F.col("reviewed_at"))
    events = materialize(
        filter_to_lookback(
            _build_events(logins, orders), review_times, max(LOOKBACK_DAYS)
        )
    )
    window_bounds = review_times.withColumn(
        "days_back", F.explode(F.lit([0, *LOOKBACK_DAYS]))
    )
    window_bounds = window_bounds.withColumn(
        "at", F.col("at") - days(1) * F.col("days_back")
    )
    running_totals = aggregate_as_of(
        window_bounds, events, dict.fromkeys(MEASURES, F.sum), inclusive=False
    )
    signs = {
        period: F.when(F.col("days_back") == 0, 1).when(
            F.col("days_back") == period, -1
        )
        for period in LOOKBACK_DAYS
    }
    return running_totals.groupBy(*reviews.columns).agg(
        *(
            F.log1p(F.zeroifnull(F.sum(F.col(measure) * sign))).alias(
                f"{measure}_{period}d"
            )
            for measure in MEASURES
            for period, sign in signs.items()
        )
    )


def fit_fraud_model(
    features: DataFrame, *, max_iterations: int = MAX_ITERATIONS
) -> PipelineModel:
    """Fit the fraud model on the labelled reviews from ``build_review_features``."""
    labelled_reviews = features.where(all_not_null("is_fraud"))
    return fit_classifier(
        labelled_reviews,
        FEATURES,
        "is_fraud",
        penalty=0.02,
        max_iterations=max_iterations,
    )


def score_reviews(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return the fraud probability and ``is_fraud`` label for each row from ``build_review_features``."""
    return features.select(
        "review_id",
        "customer_id",
        "is_fraud",
        predict_probability(model).alias("fraud_score"),
    )


def _build_events(logins: DataFrame, orders: DataFrame) -> DataFrame:
    """Build a timeline of login and order events with their contributions to ``MEASURES``."""
    login_events = to_timeline(
        logins,
        "login_date",
        F.lit(1).alias("logins"),
        F.when(~F.col("succeeded"), 1).alias("failures"),
        F.when(F.hour("login_date") < NIGHT_END_HOUR, 1).alias("night_logins"),
    )
    spend = F.greatest("total_amount", F.lit(0)).alias("spend")
    order_events = to_timeline(orders, "order_date", F.lit(1).alias("orders"), spend)
    first_seen_events = (
        _build_first_seen_events(logins, "ip_address", "new_addresses"),
        _build_first_seen_events(logins, "device_id", "new_devices"),
    )
    return union_by_name([login_events, order_events, *first_seen_events])


def _build_first_seen_events(logins: DataFrame, column: str, measure: str) -> DataFrame:
    grouped_logins = to_timeline(
        logins.where(all_not_null(column)), "login_date", column
    ).groupBy("customer_id", column)
    return grouped_logins.agg(F.min("at").alias("at"), F.lit(1).alias(measure)).drop(
        column
    )
