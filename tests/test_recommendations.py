"""Check recommendations against a brute-force reference and verify that join sizes stay bounded."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tests.support import assert_same_rows
from tillworks.models import recommendations
from tillworks.models.recommendations import COMPANION_WEIGHT, recommend_products

PURCHASE_SCHEMA = "customer_id int, order_id int, product_id int"


def brute_force_offers(purchases, min_lift):
    baskets = defaultdict(set)
    counts_by_customer = defaultdict(Counter)
    for customer, order, product in purchases:
        baskets[order].add(product)
        counts_by_customer[customer][product] += 1
    sales_counts = Counter(product for *_, product in purchases)
    affinities = Counter()
    for (source, target), pair_count in Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    ).items():
        expected_count = (
            sales_counts[min(source, target)]
            / len(baskets)
            * sales_counts[max(source, target)]
        )
        if pair_count >= 3 and pair_count > min_lift * expected_count:
            affinities[source, target] = round(
                (pair_count - expected_count) / sales_counts[source] * 1e9
            )
    for customer, purchase_counts in counts_by_customer.items():
        scores = {}
        for product in sorted(sales_counts.keys() - purchase_counts.keys()):
            affinity = (
                sum(
                    count * affinities[source, product]
                    for source, count in purchase_counts.items()
                )
                / 1e9
            )
            scores[product] = (
                sales_counts[product] / len(purchases)
                + COMPANION_WEIGHT * affinity / purchase_counts.total()
            )
        for rank, product in enumerate(
            sorted(scores, key=scores.get, reverse=True)[:10], start=1
        ):
            yield customer, rank, product, scores[product]


@pytest.mark.parametrize("faint_pull", [0.05, 1])
def test_recommendations_are_independent_of_weak_affinity_threshold(frame, faint_pull):
    rng, purchases = random.Random(3), set()
    for order in range(2500):
        customer, products = rng.randrange(300), rng.choices(
            range(150), [1 / n for n in range(2, 152)], k=4
        )
        purchases.update((customer, order, product) for product in products)
    offers = recommend_products(
        frame(PURCHASE_SCHEMA, *purchases), min_lift=1.3, faint_pull=faint_pull
    )
    assert_same_rows(offers.collect(), brute_force_offers(purchases, 1.3))


def test_popular_product_does_not_cause_join_explosion(frame, monkeypatch):
    purchases = [
        (order, order, product)
        for order in range(1200)
        for product in (0, 100 + order // 3)
    ]
    purchases += [
        (-1 - order % 20, order, 1 + order % 20) for order in range(1200, 7200)
    ]
    joined_dfs = []
    original_join = recommendations.skew_join
    monkeypatch.setattr(
        recommendations,
        "skew_join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    offers = recommend_products(frame(PURCHASE_SCHEMA, *purchases))
    assert_same_rows(offers.collect(), brute_force_offers(purchases, 5))
    assert max(df.count() for df in joined_dfs) < 3 * len(purchases)
