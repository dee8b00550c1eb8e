"""Set-similarity join for finding customers who purchased largely the same products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join
from tillworks.core.ordered import with_running_aggregates
from tillworks.core.scratch import materialize
from tillworks.functions.conditions import all_not_null

FINGERPRINT = tuple(f"bits_{word_index}" for word_index in range(4))
RAREST_FIRST = ("buyers", "product_id")
SET_COLUMNS = ("customer_id", "size", *FINGERPRINT)
ROUNDING_ROOM = 1e-6
MAX_PAIRED_SET = 32


def lookalike_customers(
    orders: DataFrame,
    items: DataFrame,
    *,
    min_similarity: float = 0.5,
    min_products: int = 5,
    cell_side: int = 512,
) -> DataFrame:
    """Find all customer pairs whose product sets have a Jaccard similarity of at least ``min_similarity``.

    This is an exact prefix-filter join (Xiao et al., 2008): similar sets must share some of their rarest products,
    so only those are used as join keys, which avoids joining on best sellers. Small sets join on product pairs, which
    stay selective in a small catalogue. Hot keys are salted into cells of about ``cell_side`` customers per side.
    Large sets are never collected into a single row; candidate overlap is counted with joins.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1.")
    order_customers = (
        orders.where(all_not_null("customer_id"))
        .select("order_id", "customer_id")
        .distinct()
    )
    purchases = skew_join(
        items.where(all_not_null("product_id")).select("order_id", "product_id"),
        order_customers,
        "order_id",
    )
    customer_products = materialize(
        purchases.select("customer_id", "product_id").distinct()
    )

    prefix_products = materialize(
        _select_prefix_products(customer_products, min_similarity, min_products)
    )
    candidates = _generate_candidate_pairs(prefix_products, min_similarity, cell_side)
    candidate_products = skew_join(
        candidates,
        customer_products.toDF("customer_id_x", "product_id"),
        "customer_id_x",
    )
    return (
        skew_join(
            candidate_products,
            customer_products.toDF("customer_id_y", "product_id"),
            ["customer_id_y", "product_id"],
            "left_semi",
        )
        .groupBy(
            F.least("customer_id_x", "customer_id_y").alias("customer_a"),
            F.greatest("customer_id_x", "customer_id_y").alias("customer_b"),
        )
        .agg(
            F.count("*").alias("shared_products"),
            (
                F.count("*") / (F.max(F.col("size_x") + F.col("size_y")) - F.count("*"))
            ).alias("similarity"),
        )
        .where(F.col("similarity") >= min_similarity)
    )


def _select_prefix_products(
    customer_products: DataFrame, similarity: float, min_products: int
) -> DataFrame:
    """Return each customer's prefix products with their rarest-first position, set size and set fingerprint."""
    product_hash = F.xxhash64("product_id")
    word_index = F.pmod(F.shiftright(product_hash, 6), len(FINGERPRINT))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(product_hash, 64).cast("int")
    )
    set_summaries = (
        customer_products.groupBy("customer_id")
        .agg(
            F.count("*").alias("size"),
            *(
                F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0)).alias(name)
                for i, name in enumerate(FINGERPRINT)
            ),
        )
        .where(F.col("size") >= min_products)
    )
    with_buyer_counts = skew_join(
        customer_products,
        customer_products.groupBy("product_id").agg(F.count("*").alias("buyers")),
        "product_id",
    )
    ranked = with_running_aggregates(
        with_buyer_counts.withColumn("position", F.lit(1)),
        {"position": F.sum},
        keys=["customer_id"],
        order=RAREST_FIRST,
    )
    return skew_join(ranked.drop("buyers"), set_summaries, "customer_id").where(
        _is_in_prefix(similarity, similarity)
    )


def _generate_candidate_pairs(
    rarest: DataFrame, similarity: float, cell_side: int
) -> DataFrame:
    """Return pairs of a smaller set x and a larger set y that pass the size, fingerprint and prefix filters."""
    size_x, size_y = F.col("size_x"), F.col("size_y")
    # Each product in the symmetric difference flips one bit, so the Hamming distance is a lower bound on its size.
    hamming_distance = sum(
        F.bit_count(F.col(f"{name}_x").bitwiseXOR(F.col(f"{name}_y")))
        for name in FINGERPRINT
    )
    return (
        _meetings(rarest, similarity, cell_side)
        .where(
            (size_x < size_y)
            | ((size_x == size_y) & (F.col("customer_id_x") < F.col("customer_id_y")))
        )
        .where(size_x + ROUNDING_ROOM >= similarity * size_y)
        .where(
            hamming_distance
            <= (size_x + size_y) * ((1 - similarity) / (1 + similarity)) + ROUNDING_ROOM
        )
        .groupBy("customer_id_x", "customer_id_y", "size_x", "size_y")
        .agg(F.count("*").alias("meetings"))
        .where(
            _uses_pair_keys(size_x, similarity)
            | (F.col("meetings") >= _get_min_prefix_matches(size_x, similarity))
        )
    )


def _meetings(rarest: DataFrame, similarity: float, cell_side: int) -> DataFrame:
    """Return one row per join key shared by sets x and y. Hot keys are salted into cells spread across tasks."""
    size = F.col("size")
    uses_pairs = _uses_pair_keys(F.col("size"), similarity)
    x_prefix = rarest.where(
        _is_in_prefix(2 * similarity / (1 + similarity), similarity)
    )
    min_candidate_size = F.ceil(size * similarity - ROUNDING_ROOM)
    candidates_use_pairs = uses_pairs & _uses_pair_keys(min_candidate_size, similarity)
    x = _keys(x_prefix.where(uses_pairs), x_prefix.where(~uses_pairs)).withColumn(
        "is_x", F.lit(True)
    )
    y = _keys(
        rarest.where(size <= MAX_PAIRED_SET), rarest.where(~candidates_use_pairs)
    ).withColumn("is_x", F.lit(False))
    keys = materialize(x.unionByName(y))

    side_filters = {"x": F.col("is_x"), "y": ~F.col("is_x")}
    cell_counts = keys.groupBy("key").agg(
        *(
            F.ceil(F.count_if(side_filters[side]) / cell_side).alias(f"cells_{side}")
            for side in side_filters
        )
    )
    shared_keys = skew_join(
        keys, cell_counts.where("cells_x > 0 and cells_y > 0"), "key"
    )
    # The join input is small but its output is large, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = int(rarest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["key", "cell_x", "cell_y"]
    x, y = (
        shared_keys.where(side_filters[side])
        .select(
            "key",
            F.pmod(F.xxhash64("customer_id"), f"cells_{side}").alias(f"cell_{side}"),
            F.explode(F.sequence(F.lit(0), F.col(f"cells_{other_side}") - 1)).alias(
                f"cell_{other_side}"
            ),
            *(F.col(name).alias(f"{name}_{side}") for name in SET_COLUMNS),
        )
        .repartition(num_partitions, *join_keys)
        for side, other_side in ("xy", "yx")
    )
    return y.join(x.hint("merge"), join_keys)


def _keys(pair_key_products: DataFrame, single_key_products: DataFrame) -> DataFrame:
    """Build join keys per customer: one per pair in ``pair_key_products``, one per row in ``single_key_products``."""
    pair_keys = (
        pair_key_products.groupBy(*SET_COLUMNS)
        .agg(F.sort_array(F.collect_list("product_id")).alias("products"))
        .select("*", F.posexplode("products").alias("lower", "second"))
        .withColumn("first", F.explode(F.slice("products", 1, F.col("lower"))))
        .select(*SET_COLUMNS, F.xxhash64("first", "second").alias("key"))
    )
    return pair_keys.unionByName(
        single_key_products.select(*SET_COLUMNS, F.xxhash64("product_id").alias("key"))
    )


def _uses_pair_keys(size: Column, similarity: float) -> Column:
    return _requires_two_shared_products(size, similarity) & (
        size <= MAX_PAIRED_SET * similarity
    )


def _requires_two_shared_products(size: Column, similarity: float) -> Column:
    return size * (2 * similarity / (1 + similarity)) > 1 + ROUNDING_ROOM


def _get_min_prefix_matches(size: Column, similarity: float) -> Column:
    """Return the required match count. Large sets saturate fingerprints, so need a longer prefix and more matches."""
    return F.greatest(
        1 + F.floor(size * (similarity / 8)),
        F.when(_requires_two_shared_products(size, similarity), 2),
    )


def _is_in_prefix(min_overlap_ratio: float, similarity: float) -> Column:
    max_unmatched = F.col("size") * (1 - min_overlap_ratio) + ROUNDING_ROOM
    return F.col("position") <= max_unmatched + _get_min_prefix_matches(
        F.col("size"), similarity
    )
