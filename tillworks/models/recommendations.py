"""Product recommendations based on co-purchase affinity and popularity."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join, union_by_name
from tillworks.core.ordered import with_running_aggregates
from tillworks.core.scratch import materialize, materialize_observed
from tillworks.functions.conditions import all_not_null
from tillworks.operators.baskets import Baskets, find_frequent_pairs

# Weight of co-purchase affinity relative to popularity.
COMPANION_WEIGHT = 0.4

# Affinities (the `pull` column) are fixed-point integers scaled by this factor, so their sums are exact.
PULL_UNITS = 10**9

# Performance tuning only. These values do not affect the results.
FAINT_PULL = 0.003
MANY_PRODUCTS = 1024
PURCHASES_PER_TASK = 125_000
RANKS_PER_ROW = 1024


def recommend_products(
    purchases: DataFrame,
    *,
    top_k: int = 10,
    min_shared_baskets: int = 3,
    min_lift: float = 5,
    faint_pull: float = FAINT_PULL,
) -> DataFrame:
    """Return the ``top_k`` products that each customer has not purchased, or fewer if not enough exist.

    ``purchases`` has ``customer_id``, ``order_id`` and ``product_id``. A product's score is its share of all purchases
    plus its weighted affinity: the increase in its probability of appearing in a basket with the customer's products.
    Only associated products and best sellers can rank in the top k, which avoids a cross join with the catalogue.

    Two products are associated if they co-occur in at least ``min_shared_baskets`` baskets with lift above
    ``min_lift``. Other co-occurrences are treated as noise; those products are still ranked on popularity.

    Popular products have both many buyers and many associations, nearly all weak (affinity of ``faint_pull`` or less).
    Weak associations are joined only where they could affect the top k, which gives the same result as summing all.
    """
    history, metrics = materialize_observed(
        purchases.where(all_not_null("customer_id", "order_id", "product_id"))
        .select("customer_id", "order_id", "product_id")
        .distinct(),
        purchases=F.count("*"),
    )
    shares = history.groupBy("product_id").agg(
        (F.count("*") / metrics["purchases"]).alias("share"),
        F.lit(1).alias("sales_rank"),
    )
    popularity = materialize(
        with_running_aggregates(
            shares, {"sales_rank": F.sum}, order=[F.desc("share"), "product_id"]
        )
    )
    associations = _find_associated_products(history, min_shared_baskets, min_lift)
    associations = materialize(
        skew_join(
            associations,
            popularity.select(F.col("product_id").alias("companion"), "share"),
            "companion",
        )
    )
    is_weak = F.col("pull").between(0, faint_pull * PULL_UNITS)
    weak_associations = associations.where(is_weak)
    strong_associations = associations.where(~is_weak)

    upper_bounds = weak_associations.groupBy("product_id").agg(
        F.max("pull").alias("faint_pull"), F.max("share").alias("faint_share")
    )
    purchased = history.groupBy("customer_id", "product_id").agg(
        F.count("*").alias("times")
    )
    purchased = materialize(
        skew_join(purchased, materialize(upper_bounds), "product_id", "left")
    )
    customers = materialize(
        purchased.groupBy("customer_id").agg(
            F.count("*").alias("products"),
            F.sum("times").alias("purchases"),
            F.zeroifnull(F.sum(F.col("times") * F.col("faint_pull"))).alias(
                "faint_pull"
            ),
            F.zeroifnull(F.max("faint_share")).alias("faint_share"),
        )
    )

    typical_customers = customers.where(F.col("products") <= MANY_PRODUCTS)
    num_partitions = math.ceil(metrics["purchases"] / PURCHASES_PER_TASK) or 1
    shortlists = materialize(
        _prune_candidates(
            _build_candidate_signals(
                typical_customers, purchased, strong_associations, popularity, top_k
            ),
            typical_customers,
            top_k,
            num_partitions,
        )
    )
    fallback_customers = materialize(
        customers.join(
            shortlists.select("customer_id").distinct(), "customer_id", "left_anti"
        )
    )
    candidates = [
        _aggregate_signals(
            union_by_name(
                [
                    shortlists,
                    _build_weak_signals(shortlists, purchased, weak_associations),
                ]
            ),
            "purchases",
        ),
        skew_join(
            _aggregate_unpurchased(
                _build_candidate_signals(
                    fallback_customers, purchased, associations, popularity, top_k
                )
            ),
            fallback_customers,
            "customer_id",
        ),
    ]
    return (
        union_by_name(candidates)
        .select(
            "customer_id",
            "product_id",
            _compute_score(F.col("share"), F.col("pull")).alias("score"),
        )
        .select(
            "customer_id",
            F.row_number().over(_build_ranking_window()).alias("offer_rank"),
            "product_id",
            "score",
        )
        .where(F.col("offer_rank") <= top_k)
    )


def _compute_score(share: Column, affinity: Column) -> Column:
    return share + COMPANION_WEIGHT * (affinity / PULL_UNITS) / F.col("purchases")


def _build_ranking_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")


def _build_candidate_signals(
    customers: DataFrame,
    purchased: DataFrame,
    associations: DataFrame,
    popularity: DataFrame,
    top_k: int,
) -> DataFrame:
    """Union each customer's purchased products, their associated products and the best-seller candidates."""
    customer_products = skew_join(
        purchased.select("customer_id", "product_id", "times"),
        customers,
        "customer_id",
        "left_semi",
    )
    affinities = _select_affinities(
        skew_join(customer_products, associations, "product_id")
    )
    return union_by_name(
        [
            customer_products,
            affinities,
            _get_best_seller_candidates(customers, popularity, top_k),
        ]
    )


def _build_weak_signals(
    shortlists: DataFrame, purchased: DataFrame, weak_associations: DataFrame
) -> DataFrame:
    """Return the weak affinities from each customer's purchased products to their shortlisted candidates."""
    targets = shortlists.select("customer_id", F.col("product_id").alias("companion"))
    targets = skew_join(
        targets,
        weak_associations.select("companion").distinct(),
        "companion",
        "left_semi",
    )
    sources = purchased.where(all_not_null("faint_pull")).select(
        "customer_id", "product_id", "times"
    )
    return _select_affinities(
        skew_join(
            skew_join(sources, targets, "customer_id"),
            weak_associations,
            ["product_id", "companion"],
        )
    )


def _select_affinities(matches: DataFrame) -> DataFrame:
    affinity = F.col("times") * F.col("pull")
    return matches.select(
        "customer_id",
        F.col("companion").alias("product_id"),
        "share",
        affinity.alias("pull"),
    )


def _aggregate_signals(signals: DataFrame, passthrough_col: str) -> DataFrame:
    return signals.groupBy("customer_id", "product_id").agg(
        F.max("share").alias("share"),
        F.zeroifnull(F.sum("pull")).alias("pull"),
        F.max(passthrough_col).alias(passthrough_col),
    )


def _aggregate_unpurchased(signals: DataFrame) -> DataFrame:
    return _aggregate_signals(signals, "times").where(F.isnull("times")).drop("times")


def _prune_candidates(
    strong_signals: DataFrame, customers: DataFrame, top_k: int, num_partitions: int
) -> DataFrame:
    """Keep the candidates that could rank in a customer's top k once weak affinities are added.

    Weak affinities only increase scores and total at most the customer's ``faint_pull``, so the k-th score without them
    is a safe pruning threshold. A customer is omitted if a product with only weak affinities could reach it.
    """
    share, affinity, max_weak_affinity, threshold = map(
        F.col, ("share", "pull", "faint_pull", "bar")
    )
    full_window = _build_ranking_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _aggregate_unpurchased(
            strong_signals.repartition(num_partitions, "customer_id")
        )
        .join(
            customers.repartition(num_partitions, "customer_id").hint("shuffle_hash"),
            "customer_id",
        )
        .withColumn("score", _compute_score(share, affinity))
        .withColumn("bar", F.nth_value("score", top_k).over(full_window))
        .where(
            (_compute_score(F.col("faint_share"), max_weak_affinity) < threshold)
            & (_compute_score(share, affinity + max_weak_affinity) >= threshold)
        )
        .select("customer_id", "product_id", "share", "pull", "purchases")
    )


def _find_associated_products(
    history: DataFrame, min_shared_baskets: int, min_lift: float
) -> DataFrame:
    """Find pairwise association rules. Affinity (``pull``) is confidence minus consequent support, in ``PULL_UNITS``."""
    baskets = Baskets.of(history, min_shared_baskets)
    expected_count = F.col("baskets_a") / baskets.count * F.col("baskets_b")
    directed_pairs = F.stack(
        F.lit(2),
        "product_a",
        "product_b",
        "baskets_a",
        "product_b",
        "product_a",
        "baskets_b",
    )
    affinity = (F.col("excess") / F.col("baskets")).cast("decimal(10,9)") * PULL_UNITS
    return (
        find_frequent_pairs(baskets)
        .where(F.col("pair_baskets") > min_lift * expected_count)
        .withColumn("excess", F.col("pair_baskets") - expected_count)
        .select("excess", directed_pairs.alias("product_id", "companion", "baskets"))
        .select("product_id", "companion", affinity.cast("long").alias("pull"))
    )


def _get_best_seller_candidates(
    customers: DataFrame, popularity: DataFrame, top_k: int
) -> DataFrame:
    """Return enough best sellers per customer that ``top_k`` remain after excluding purchased products."""
    max_rank = F.col("products") + top_k
    ranks = (
        customers.withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_ROW)))
        )
        .repartition("customer_id", "first")
        .withColumn(
            "sales_rank",
            F.explode(
                F.sequence(
                    "first", F.least(F.col("first") + RANKS_PER_ROW - 1, max_rank)
                )
            ),
        )
    )
    return skew_join(ranks, popularity, "sales_rank").select(
        "customer_id", "product_id", "share"
    )
