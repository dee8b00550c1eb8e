"""Fit models as of a given date and use the saved models for batch scoring on later dates."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.core.scratch import materialize
from tillworks.models import churn, clusters, fraud, tickets
from tillworks.operators.support import deduplicate_tickets

log = logging.getLogger(__name__)

Tables = Sequence[DataFrame]


class ModelSpec(NamedTuple):
    """A model's input table names and its fit and score functions, both of which take an as-of date."""

    inputs: tuple[str, ...]
    fit: Callable[[Tables, date], PipelineModel]
    score: Callable[[PipelineModel, Tables, date], DataFrame]


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted model, overwriting any existing model at ``path``."""
    model.write().overwrite().save(path)
    log.info("Saved the fitted model to %s", path)


def _fit_churn(inputs: Tables, day: date) -> PipelineModel:
    return churn.fit_churn_model(*inputs, day)


def _score_churn(model: PipelineModel, inputs: Tables, day: date) -> DataFrame:
    return churn.score_churn(model, *inputs, day).drop("lapsed")


def _fit_fraud(inputs: Tables, day: date) -> PipelineModel:
    reviews_df, *activity_dfs = inputs
    return fraud.fit_fraud_model(
        fraud.build_review_features(
            reviews_df.where(F.col("reviewed_at") < day), *activity_dfs
        )
    )


def _score_undecided_reviews(
    model: PipelineModel, inputs: Tables, _: date
) -> DataFrame:
    reviews_df, *activity_dfs = inputs
    features_df = fraud.build_review_features(
        reviews_df.where(F.isnull("is_fraud")), *activity_dfs
    )
    return fraud.score_reviews(model, features_df).drop("is_fraud")


def _fit_clusters(inputs: Tables, day: date) -> PipelineModel:
    return clusters.fit_clusters(
        materialize(clusters.build_cluster_features(*inputs, as_of=day))
    )


def _assign_clusters(model: PipelineModel, inputs: Tables, day: date) -> DataFrame:
    return clusters.assign_clusters(
        model, clusters.build_cluster_features(*inputs, as_of=day)
    )


def _fit_ticket_categories(inputs: Tables, day: date) -> PipelineModel:
    return tickets.fit_category_model(
        materialize(deduplicate_tickets(*inputs).where(F.col("opened_at") < day))
    )


def _fill_ticket_categories(model: PipelineModel, inputs: Tables, _: date) -> DataFrame:
    uncategorized_df = deduplicate_tickets(*inputs).where(F.isnull("category"))
    return tickets.predict_categories(model, uncategorized_df).select(
        "ticket_id", "predicted_category"
    )


MODELS = {
    "churn": ModelSpec(
        ("shop_orders", "support_tickets", "campaign_responses"),
        _fit_churn,
        _score_churn,
    ),
    "fraud": ModelSpec(
        ("fraud_reviews", "login_history", "shop_orders"),
        _fit_fraud,
        _score_undecided_reviews,
    ),
    "clusters": ModelSpec(("shop_orders",), _fit_clusters, _assign_clusters),
    "ticket_categories": ModelSpec(
        ("support_tickets",), _fit_ticket_categories, _fill_ticket_categories
    ),
}
