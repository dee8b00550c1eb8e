"""Check that similarity joins and frequent itemset mining return exact results without all-pairs comparison."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, sorted_column_values, write_shop
from tillworks.operators import lookalikes
from tillworks.operators.baskets import Baskets, bought_together, frequent_product_sets
from tillworks.operators.identity import find_similar_records
from tillworks.operators.lookalikes import lookalike_customers
from tillworks.queries import products_sql, quality_sql
from tillworks.queries.shop import table, tables


def add_typos(rng, name):
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(name) + 1)
        name = (
            name[:position]
            + rng.choice(["", "a", "é", "𝒳"])
            + name[position + rng.randrange(2) :]
        )
    return name


@pytest.mark.parametrize("crowded_postcode", [0, 10_000])
def test_fuzzy_matching_finds_all_similar_names_of_any_length(
    spark, tmp_path, crowded_postcode
):
    # Names are random strings with deliberate typos.
    rng = random.Random(0)
    base_names = [
        ["".join(rng.choices("abé李𝒳", k=length)) for _ in range(2)]
        for length in [*range(14), 40, 150]
    ]
    customers = [
        {
            "customer_id": rng.randrange(900),
            "zip_code": 1,
            "first_name": add_typos(rng, first),
            "last_name": last,
        }
        for first, original_last in base_names
        for last in [original_last] * 8
        + [add_typos(rng, original_last) for _ in range(16)]
    ]
    shop = write_shop(tmp_path, shop_customers=customers)
    pairs = find_similar_records(
        table(spark, shop, "shop_customers"), crowded_postcode=crowded_postcode
    )
    assert_matches_sql(pairs, shop, quality_sql.SIMILAR_CUSTOMER_RECORDS)


@pytest.mark.parametrize("large_basket", [1, 5, 64])
def test_pairs_and_itemsets_are_independent_of_large_basket_threshold(
    spark, tmp_path, large_basket
):
    rng = random.Random(1)
    baskets = [
        [int(rng.paretovariate(0.5)) for _ in range(rng.randrange(1, 12))]
        for _ in range(300)
    ]
    baskets += [
        range(150),
        range(100),
        range(0, 150, 2),
        range(70),
        *[range(200, 207)] * 10,
    ]
    lines = [
        (order, product, 1, 1)
        for order, products in enumerate(baskets)
        for product in products
    ]
    shop = write_shop(tmp_path, order_items=lines)
    items = table(spark, shop, "order_items")
    assert_matches_sql(
        bought_together(items, large_basket=large_basket),
        shop,
        products_sql.BOUGHT_TOGETHER,
    )
    itemsets = frequent_product_sets(items, large_basket=large_basket)
    assert_matches_sql(itemsets, shop, products_sql.FREQUENT_PRODUCT_SETS)


def test_large_basket_is_counted_without_generating_all_pairs(spark, frame):
    large_df = spark.range(200_000).selectExpr(
        "0L AS order_id", "id AS product_id", "1 AS quantity"
    )
    small_df = frame(
        "order_id bigint, product_id bigint, quantity int",
        *((o, p, 1) for o in range(1, 5) for p in (7, 8)),
    )
    assert bought_together(large_df.union(small_df)).collect() == [
        (7, 8, 5, 5, 5, 1.0, 1.0)
    ]


def test_infrequent_products_are_pruned_before_pair_generation(frame):
    lines = [
        (order, product) for order in range(6) for product in (1, 2, 100 + order)
    ] + [(5, 200), (6, 300)]
    baskets = Baskets.of(
        frame("order_id bigint, product_id bigint", *lines), 5, large_basket=3
    )
    assert baskets.count == 7
    assert sorted_column_values(baskets.small, "products") == [
        [1, 2]
    ] * 5 and sorted_column_values(baskets.large, "product_id") == [1, 2]


def test_lookalike_candidate_pairs_are_bounded_and_balanced_for_small_catalog(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    cells = []
    original_candidate_pairs = lookalikes._meetings
    product_sets = [
        rng.sample(range(200), rng.randrange(5, 12)) for _ in range(1500)
    ] + [range(6)] * 100

    def spy_candidate_pairs(*args):
        candidates = original_candidate_pairs(*args)
        cells.extend(
            candidates.groupBy(
                "key", "cell_x", "cell_y", F.spark_partition_id().alias("task")
            )
            .count()
            .collect()
        )
        return candidates

    monkeypatch.setattr(lookalikes, "_meetings", spy_candidate_pairs)
    shop = write_shop(
        tmp_path,
        shop_orders=[
            (customer, customer, None, None, None)
            for customer in range(len(product_sets))
        ],
        order_items=[
            (customer, product, 1, None)
            for customer, products in enumerate(product_sets)
            for product in products
        ],
    )
    pairs = lookalike_customers(
        *tables(spark, shop, "shop_orders", "order_items"), cell_side=20
    )
    assert_matches_sql(pairs, shop, products_sql.LOOKALIKE_CUSTOMERS)
    pairs_per_task = [
        sum(cell["count"] for cell in cells if cell.task == task) for task in range(4)
    ]
    assert max(cell["count"] for cell in cells) <= 35**2
    assert sum(pairs_per_task) < 60 * len(product_sets) and max(
        pairs_per_task
    ) < 0.35 * sum(pairs_per_task)


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.8])
def test_lookalikes_are_exact_for_small_and_large_sets(spark, tmp_path, similarity):
    rng = random.Random(2)
    product_pools = [
        [0, 1, *rng.sample(range(2, 1500), size)]
        for size in (4, 5, 6, 8, 12, 20, 40, 100, 600)
    ]
    product_sets = [
        rng.sample(pool, int(len(pool) * rng.uniform(0.4, 1)))
        for pool in product_pools
        for _ in range(14)
    ]
    shop = write_shop(
        tmp_path,
        shop_orders=[
            (customer, customer, None, None, None)
            for customer in range(len(product_sets))
        ],
        order_items=[
            (customer, product, 0, None)
            for customer, products in enumerate(product_sets)
            for product in products
        ],
    )
    pairs = lookalike_customers(
        *tables(spark, shop, "shop_orders", "order_items"), min_similarity=similarity
    )
    assert_matches_sql(
        pairs,
        shop,
        products_sql.LOOKALIKE_CUSTOMERS.replace(">= 0.5", f">= {similarity}"),
    )
