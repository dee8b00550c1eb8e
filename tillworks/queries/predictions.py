"""Model queries that train on historical data and score a holdout period, returning predictions with actuals."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.core.scratch import materialize, materialize_observed
from tillworks.functions.conditions import all_not_null
from tillworks.models import (
    anomalies,
    churn,
    clusters,
    demand,
    fraud,
    recommendations,
    spend,
    tickets,
    uplift,
)
from tillworks.operators.support import deduplicate_tickets
from tillworks.plans.scoring import save_model
from tillworks.queries.shop import (
    RUN_DATE,
    Workspace,
    load_live_sales_lines,
    table,
    tables,
)

# Holdout start dates: 90 days before the run date by default, 60 for fraud reviews and 28 for daily demand.
CUTOFF = RUN_DATE - timedelta(90)
REVIEW_CUTOFF = RUN_DATE - timedelta(60)
DEMAND_CUTOFF = RUN_DATE - timedelta(28)


def churn_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each customer's probability of placing no order in the 90 days from the cutoff."""
    input_dfs = tables(
        spark, data_dir, "shop_orders", "support_tickets", "campaign_responses"
    )
    model = churn.fit_churn_model(*input_dfs, cutoff)
    _save(spark, model, model_path)
    return churn.score_churn(model, *input_dfs, cutoff)


def fraud_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = REVIEW_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train a fraud model on review verdicts before the cutoff and score the reviews on or after it."""
    input_dfs = tables(spark, data_dir, "fraud_reviews", "login_history", "shop_orders")
    features = materialize(fraud.build_review_features(*input_dfs))
    is_training = F.col("reviewed_at") < cutoff
    model = fraud.fit_fraud_model(features.where(is_training))
    _save(spark, model, model_path)
    return fraud.score_reviews(model, features.where(~is_training))


def customer_spend_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each existing customer's spend in the 90 days from the cutoff."""
    return spend.forecast_spend(table(spark, data_dir, "shop_orders"), cutoff)


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Assign each buyer to one of five clusters, numbered by ascending mean spend."""
    features, metrics = materialize_observed(
        clusters.build_cluster_features(
            table(spark, data_dir, "shop_orders"), as_of=run_date
        ),
        buyers=F.count("*"),
    )
    if not metrics["buyers"]:
        return features.withColumn("cluster_id", F.lit(0))
    model = clusters.fit_clusters(features)
    _save(spark, model, model_path)
    return clusters.assign_clusters(model, features)


def product_recommendations(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten new products to each customer based on purchases before the cutoff."""
    return recommendations.recommend_products(
        load_live_sales_lines(spark, data_dir).where(F.col("order_date") < cutoff)
    )


def category_sales_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: date = DEMAND_CUTOFF
) -> DataFrame:
    """Forecast daily units sold per category for the 28 days from the cutoff."""
    daily_units = demand.aggregate_daily_category_units(
        *tables(spark, data_dir, "shop_orders", "order_items", "products")
    )
    return demand.forecast_units(daily_units, cutoff)


def ticket_category_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict a category for tickets that are unlabeled or opened on or after the cutoff, training on the rest."""
    is_training = all_not_null("category") & (F.col("opened_at") < cutoff)
    deduplicated_tickets, metrics = materialize_observed(
        deduplicate_tickets(table(spark, data_dir, "support_tickets")),
        examples=F.count_if(is_training),
    )
    predictions = deduplicated_tickets.where(~is_training).withColumn(
        "predicted_category", F.lit(None).cast("string")
    )
    if metrics["examples"]:
        model = tickets.fit_category_model(deduplicated_tickets.where(is_training))
        _save(spark, model, model_path)
        predictions = tickets.predict_categories(
            model, deduplicated_tickets.where(~is_training)
        )
    return predictions.select(
        "ticket_id", F.col("category").alias("known_category"), "predicted_category"
    )


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each login's time, address and device are for that customer."""
    return anomalies.score_login_anomalies(table(spark, data_dir, "login_history"))


def predict_campaign_uplift(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate each customer's incremental spend from a campaign over the next 14 days and identify whom to target."""
    input_dfs = tables(
        spark,
        data_dir,
        "campaign_holdouts",
        "campaign_responses",
        "shop_orders",
        "shop_customers",
    )
    return uplift.estimate_campaign_uplift(*input_dfs, run_date)


def _save(spark: SparkSession, model: PipelineModel, path: str | None) -> None:
    save_model(model, path or Workspace(spark).path("model"))
