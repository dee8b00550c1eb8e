"""Tests for connected components and hop distances on long chains, high-degree nodes and random graphs."""

import random
from collections import defaultdict

import pytest

from tests.support import assert_matches_sql, rows_of, write_shop
from tillworks.core import graph
from tillworks.core.graph import connected_components, hops_from_sources
from tillworks.operators.fraud_network import fraud_rings
from tillworks.queries import fraud_sql
from tillworks.queries.shop import tables


def make_chain_links(members):
    return [
        (member, f"link {members[0]} {i + offset}")
        for i, member in enumerate(members)
        for offset in (0, 1)
    ]


def test_connected_components_handles_chains_cliques_and_stars(frame):
    shuffled = random.Random(0).sample(range(1000, 1200), 200)
    clique = [(member, "kiosk") for member in range(2000, 2500)]
    star = [
        (member, f"device {leaf}")
        for leaf in range(3001, 3100)
        for member in (3000, leaf)
    ]
    links = frame(
        "member bigint, group string",
        *make_chain_links(range(300)),
        *make_chain_links(shuffled),
        *clique,
        *star,
        (-1, "alone"),
    )
    members_by_component = defaultdict(list)
    for member, component in rows_of(connected_components(links)):
        members_by_component[component].append(member)
    expected = (range(300), range(1000, 1200), range(2000, 2500), range(3000, 3100))
    assert sorted(members_by_component.values()) == [
        list(members) for members in expected
    ]


@pytest.mark.parametrize("links_per_task", [300, 10_000])
def test_hops_on_long_chain_are_measured_from_nearest_source(frame, links_per_task):
    links = frame(
        "component int, member bigint, group string, is_source boolean",
        *(
            (0, member, group, member in (0, 700))
            for member, group in make_chain_links(range(1000))
        ),
    )
    hops = hops_from_sources(links, links_per_task=links_per_task)
    assert rows_of(hops) == [
        (member, min(member, abs(member - 700))) for member in range(1000)
    ]


def test_chain_far_above_task_limit_needs_few_contraction_passes(frame, monkeypatch):
    passes, original_fn = [], graph._shrunk
    monkeypatch.setattr(
        graph, "_shrunk", lambda *args: passes.append(1) or original_fn(*args)
    )
    links = frame(
        "component int, member bigint, group string, is_source boolean",
        *(
            (0, member, group, member == 0)
            for member, group in make_chain_links(range(5000))
        ),
    )
    assert rows_of(hops_from_sources(links, links_per_task=200)) == [
        (member, member) for member in range(5000)
    ]
    assert len(passes) <= 11


@pytest.mark.parametrize("links_per_task", [0, 40])
def test_fraud_rings_above_task_limit_match_reference_sql(
    spark, tmp_path, links_per_task
):
    rng = random.Random(2)
    logins = [
        (i, rng.randrange(90), None, None, f"d{rng.randrange(110)}", True)
        for i in range(170)
    ]
    reviews = [(i, i, "2025-06-01", True) for i in range(10)]
    shop_dir = write_shop(tmp_path, login_history=logins, fraud_reviews=reviews)
    rings = fraud_rings(
        *tables(spark, shop_dir, "login_history", "fraud_reviews"),
        links_per_task=links_per_task,
    )
    assert_matches_sql(rings, shop_dir, fraud_sql.FRAUD_RINGS)
