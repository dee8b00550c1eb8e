"""Market basket analysis. All counts are exact and include baskets of every size."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from numbers import Rational

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join, union_by_name
from tillworks.core.scratch import materialize, materialize_observed
from tillworks.functions.conditions import all_not_null

# Tuning parameters: these control how the work is distributed and do not affect results.
LARGE_BASKET_THRESHOLD = 32
MAX_SET_ASIDE = 8
PRODUCTS_PER_SHARD = 256
PAIR_COLUMNS = ("product_a", "product_b")


@dataclass(frozen=True)
class Baskets:
    """Materialized distinct frequent products per order. Only baskets of bounded size are collected into arrays."""

    count: int
    threshold: int  # minimum support, as a basket count
    small: DataFrame  # order_id, sorted products, and the subset that also occurs in large baskets (also_in_large)
    large: DataFrame  # one row per order_id and product_id, with the order's line count
    popularity: DataFrame  # product_id and the number of baskets that contain it

    @classmethod
    def of(
        cls,
        purchases: DataFrame,
        min_baskets: int,
        *,
        min_share: Rational = 0,
        large_basket: int = LARGE_BASKET_THRESHOLD,
    ) -> Baskets:
        """Build baskets from ``order_id`` and ``product_id`` rows. Those with over ``large_basket`` products are large.

        A product is frequent if it occurs in at least ``min_baskets`` baskets and ``min_share`` of all baskets. Other
        products cannot be in a frequent itemset and are pruned, but their orders still count towards the basket total.
        """
        lines = purchases.where(all_not_null("order_id", "product_id")).select(
            "order_id", "product_id"
        )
        lines = materialize(lines.distinct())
        basket_sizes, metrics = materialize_observed(
            lines.groupBy("order_id").agg(F.count("*").alias("lines")),
            baskets=F.count("*"),
        )
        threshold = max(min_baskets, math.ceil(metrics["baskets"] * min_share))
        lines_with_size = skew_join(
            lines,
            materialize(basket_sizes.where(F.col("lines") > large_basket)),
            "order_id",
            "left",
        )
        frequent_products = materialize(
            lines_with_size.groupBy("product_id")
            .agg(
                F.count("*").alias("baskets"), (F.count("lines") > 0).alias("in_large")
            )
            .where(F.col("baskets") >= threshold)
        )
        frequent_lines = skew_join(lines_with_size, frequent_products, "product_id")
        large = materialize(
            frequent_lines.where(all_not_null("lines")).select(
                "order_id", "product_id", "lines"
            )
        )
        small = materialize(
            frequent_lines.where(F.isnull("lines"))
            .groupBy("order_id")
            .agg(
                F.sort_array(F.collect_list("product_id")).alias("products"),
                F.collect_list(F.when(F.col("in_large"), F.col("product_id"))).alias(
                    "also_in_large"
                ),
            )
        )
        return cls(
            metrics["baskets"],
            threshold,
            small,
            large,
            frequent_products.drop("in_large"),
        )


def find_frequent_pairs(baskets: Baskets) -> DataFrame:
    """Return frequent product pairs with their co-occurrence count and each product's basket count.

    Small baskets yield a bounded number of pairs per line. Enumerating all pairs in a very large basket is quadratic,
    but a frequent pair must also occur outside any ``threshold - 1`` baskets. Each product's largest baskets are
    therefore deferred: pairs are generated from the rest, and only candidates that could still reach the threshold are
    looked up in the deferred baskets.
    """
    min_baskets = baskets.threshold
    large = baskets.large
    size_window = Window.partitionBy("product_id").orderBy(F.desc("lines"), "order_id")
    deferred_baskets = materialize(
        large.withColumn("place", F.row_number().over(size_window))
        .where(F.col("place") <= min(min_baskets - 1, MAX_SET_ASIDE))
        .groupBy("product_id")
        .agg(F.collect_list("order_id").alias("aside"))
    )
    is_deferred = F.array_contains("aside", F.col("order_id")).eqNullSafe(True)
    lines_to_pair = skew_join(large, deferred_baskets, "product_id", "left").where(
        ~is_deferred
    )
    # A pair can be undercounted only if both products occur in large baskets. All other counts are final.
    counts = materialize(
        union_by_name(
            [
                _generate_small_basket_pairs(baskets.small),
                _generate_large_basket_pairs(lines_to_pair).withColumn(
                    "may_rise", F.lit(True)
                ),
            ]
        )
        .groupBy(*PAIR_COLUMNS, "may_rise")
        .agg(F.count("*").alias("pair_baskets"))
        .where(
            F.col("pair_baskets")
            + F.when(F.col("may_rise"), MAX_SET_ASIDE).otherwise(0)
            >= min_baskets
        )
    )
    candidates = counts.where("may_rise")
    for side in "ab":
        candidates = skew_join(
            candidates,
            deferred_baskets.toDF(f"product_{side}", f"aside_{side}"),
            f"product_{side}",
        )
    # The largest baskets are deferred for both products, so the shorter of the two lists bounds the undercount.
    max_undercount = F.least(F.array_size("aside_a"), F.array_size("aside_b"))
    candidates = candidates.where(F.col("pair_baskets") + max_undercount >= min_baskets)

    uncounted_pairs = candidates.select(
        *PAIR_COLUMNS, F.explode(F.array_union("aside_a", "aside_b")).alias("order_id")
    )
    for product_column in PAIR_COLUMNS:
        product_lines = baskets.large.withColumnRenamed("product_id", product_column)
        uncounted_pairs = skew_join(
            uncounted_pairs, product_lines, ["order_id", product_column], "left_semi"
        )
    pairs = (
        union_by_name([counts, uncounted_pairs.withColumn("pair_baskets", F.lit(1))])
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("pair_baskets").alias("pair_baskets"))
        .where(F.col("pair_baskets") >= min_baskets)
    )
    for side in "ab":
        pairs = skew_join(
            pairs,
            baskets.popularity.toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
        )
    return pairs.select(*PAIR_COLUMNS, "pair_baskets", "baskets_a", "baskets_b")


def bought_together(
    items: DataFrame,
    *,
    min_baskets: int = 5,
    large_basket: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders, with confidence and lift."""
    baskets = Baskets.of(
        items.where(F.col("quantity") > 0), min_baskets, large_basket=large_basket
    )
    return (
        find_frequent_pairs(baskets)
        .withColumn("confidence", F.col("pair_baskets") / F.col("baskets_a"))
        .withColumn("lift", F.col("confidence") / (F.col("baskets_b") / baskets.count))
    )


def frequent_product_sets(
    items: DataFrame,
    *,
    min_baskets: int = 10,
    min_share: Fraction = Fraction(1, 10_000),
    large_basket: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find all itemsets of two or more products in at least ``min_baskets`` baskets and ``min_share`` of all baskets.

    Itemsets grow from their least frequent product. For each such product, a basket is projected onto the more frequent
    products that form a frequent pair with it. These extension lists are short even for very large baskets, and
    identical lists are aggregated. Each iteration adds one product from the list and prunes infrequent itemsets.
    """
    sold_items = items.where(F.col("quantity") > 0)
    baskets = Baskets.of(
        sold_items, min_baskets, min_share=min_share, large_basket=large_basket
    )
    threshold = baskets.threshold
    pairs = materialize(find_frequent_pairs(baskets))
    frequent_itemsets = [
        pairs.select(
            F.array(*PAIR_COLUMNS).alias("ids"),
            F.col("pair_baskets").alias("basket_count"),
        )
    ]

    itemsets = _extend_itemsets(_build_extension_lists(baskets, pairs))
    while True:
        candidates = (
            _extend_itemsets(itemsets)
            .groupBy("ids", "rest")
            .agg(F.sum("weight").alias("weight"))
        )
        counts = candidates.groupBy("ids").agg(F.sum("weight").alias("basket_count"))
        itemsets, metrics = materialize_observed(
            skew_join(
                candidates, counts.where(F.col("basket_count") >= threshold), "ids"
            ),
            can_grow=F.sum(F.when(F.size("rest") > 0, F.col("weight"))),
        )
        frequent_itemsets.append(itemsets.select("ids", "basket_count"))
        if (metrics["can_grow"] or 0) < threshold:
            break
    return (
        union_by_name(frequent_itemsets)
        .distinct()
        .select(
            F.array_join(F.sort_array("ids").cast("array<string>"), ",").alias(
                "product_ids"
            ),
            F.size("ids").alias("set_size"),
            "basket_count",
            (F.col("basket_count") / baskets.count).alias("support"),
        )
    )


def _flatten_baskets(small: DataFrame, large: DataFrame) -> DataFrame:
    return union_by_name(
        [
            small.select("order_id", F.explode("products").alias("product_id")),
            large.drop("lines"),
        ]
    )


def _generate_small_basket_pairs(small: DataFrame) -> DataFrame:
    a_in_large, b_in_large = (
        F.array_contains("also_in_large", F.col(column)) for column in PAIR_COLUMNS
    )
    return (
        small.select("*", F.posexplode("products").alias("lower", "product_b"))
        .withColumn("product_a", F.explode(F.slice("products", 1, F.col("lower"))))
        .select(*PAIR_COLUMNS, (a_in_large & b_in_large).alias("may_rise"))
    )


def _generate_large_basket_pairs(large: DataFrame) -> DataFrame:
    """Generate product pairs with a salted self-join that shards each large basket across tasks."""
    shard_counts = large.groupBy("order_id").agg(
        F.ceil(F.count("*") / PRODUCTS_PER_SHARD).alias("shards")
    )
    lines = skew_join(large, shard_counts, "order_id")
    replicated = lines.select(
        "order_id", "product_id", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    salted = lines.select(
        "order_id", "product_id", F.pmod(F.xxhash64("product_id"), F.col("shards"))
    )
    return (
        replicated.toDF("order_id", "product_a", "shard")
        .join(
            salted.toDF("order_id", "product_b", "shard").hint("merge"),
            ["order_id", "shard"],
        )
        .where(F.col("product_a") < F.col("product_b"))
        .select(*PAIR_COLUMNS)
    )


def _build_extension_lists(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Return single-product itemsets (``ids``), their per-basket extension lists (``rest``) and occurrence counts.

    An extension list holds the basket's more frequent products that form a frequent pair with the product. Its length
    is bounded by the number of frequent products, which is at most the mean basket size divided by ``min_share``.
    """
    a_is_rarer = F.col("baskets_a") <= F.col("baskets_b")
    extensions = pairs.select(
        F.when(a_is_rarer, F.col("product_a"))
        .otherwise(F.col("product_b"))
        .alias("product_id"),
        F.when(a_is_rarer, F.col("product_b"))
        .otherwise(F.col("product_a"))
        .alias("partner"),
    )
    lines = _flatten_baskets(baskets.small.where(F.size("products") > 2), baskets.large)
    return (
        skew_join(
            skew_join(lines, extensions, "product_id"),
            lines.toDF("order_id", "partner"),
            ["order_id", "partner"],
        )
        .groupBy("order_id", "product_id")
        .agg(F.sort_array(F.collect_list("partner")).alias("rest"))
        .groupBy(F.array("product_id").alias("ids"), "rest")
        .agg(F.count("*").alias("weight"))
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one product from ``rest``, keeping only later products to avoid duplicate itemsets."""
    return itemsets.select(
        "ids", "rest", "weight", F.posexplode("rest").alias("position", "added")
    ).select(
        F.array_append("ids", F.col("added")).alias("ids"),
        F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest"),
        "weight",
    )
