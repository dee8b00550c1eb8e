"""Customer segmentation by clustering on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import AMOUNT_SANITY_LIMIT
from tillworks.operators.cleaning import filter_paid_orders
from tillworks.operators.segments import compute_rfm_metrics

log = logging.getLogger(__name__)

FEATURES = ("recency_days", "order_count", "total_spent")


def build_cluster_features(
    orders: DataFrame, *, as_of: date | None = None
) -> DataFrame:
    """Compute each customer's ``FEATURES`` from paid orders below the amount sanity limit, up to the run date."""
    return compute_rfm_metrics(
        filter_paid_orders(orders, below=AMOUNT_SANITY_LIMIT), as_of=as_of
    )


def fit_clusters(
    features: DataFrame, *, clusters: int = 5, seed: int = 1, max_iterations: int = 200
) -> PipelineModel:
    """Fit k-means on the log-transformed, standardised features, numbering clusters by ascending mean spend.

    The pipeline includes the scaler, centroids and cluster ID mapping, so a saved model can assign new customers.
    Logs a warning if the fit reaches ``max_iterations``.
    """
    log_cols = [f"log_{name}" for name in FEATURES]
    log_exprs = ", ".join(f"log1p({name}) AS log_{name}" for name in FEATURES)
    model = Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
            VectorAssembler(inputCols=log_cols, outputCol="point"),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
            KMeans(k=clusters, seed=seed, maxIter=max_iterations, tol=0.01),
        ]
    ).fit(features)
    if model.stages[-1].summary.numIter >= max_iterations:
        log.warning("The clusters had not settled after %d iterations", max_iterations)
    cluster_means = (
        model.transform(features)
        .groupBy("prediction")
        .agg(F.avg("total_spent").alias("spend"))
        .collect()
    )
    ids_by_spend = [
        row.prediction
        for row in sorted(cluster_means, key=lambda row: (row.spend, row.prediction))
    ]
    ordered_ids = ", ".join(
        map(str, [*ids_by_spend, *sorted(set(range(clusters)) - set(ids_by_spend))])
    )
    relabel_sql = f"SELECT *, int(array_position(array({ordered_ids}), prediction)) - 1 AS cluster_id FROM __THIS__"
    return PipelineModel([*model.stages, SQLTransformer(statement=relabel_sql)])


def assign_clusters(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add each customer's ``cluster_id``."""
    return model.transform(features).select(*features.columns, "cluster_id")
