"""Tests for engagement profiles and channel attribution."""

import numpy as np
import pytest

from tests.messy_shop import generate_messy_shop
from tests.support import RUN_DATE, assert_same_rows, rows_of, run_sql, write_shop
from tillworks.models.attribution import compute_removal_effects
from tillworks.operators import engagement
from tillworks.operators.marketing import count_channel_transitions
from tillworks.queries.shop import tables
from tillworks.queries.shop_sql import INTERACTIONS
from tillworks.sources.schemas import CAMPAIGN_RESPONSES, ORDERS, SUPPORT_TICKETS

DAY = "2025-06-01"


@pytest.fixture
def sources(frame):
    """Build inputs for customers 1 to 7. Each ID is a bitmask: has interactions (1), orders (2), tickets (4)."""
    interactions = [("i", DAY, "Email", "Opened")]
    return (
        frame(
            CAMPAIGN_RESPONSES,
            *((key, "C", (9, 9), interactions) for key in (1, 3, 5, 7)),
        ),
        frame(ORDERS, *((key, key, DAY, "New", key) for key in (2, 3, 6, 7))),
        frame(
            SUPPORT_TICKETS,
            *(("T", key, DAY, {"status": "Open"}, None) for key in (4, 5, 6, 7)),
        ),
    )


@pytest.fixture(scope="module")
def messy(spark, tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("messy"), **generate_messy_shop(seed=2))


def summary(profile):
    return rows_of(profile, "customer_id", "emails_opened", "purchases", "open_ticket")


def test_profile_has_one_row_per_customer_sorted_by_spend_descending(sources):
    profile = engagement.engagement_profile(*sources, as_of=RUN_DATE)
    assert summary(profile) == [
        (key, key & 1, key >> 1 & 1, key >> 2) for key in range(1, 8)
    ]
    assert [row.total_spent for row in profile.collect()] == [7, 6, 3, 2, 0, 0, 0]


def test_nullable_profile_does_not_merge_rows_for_customers_without_interactions(
    sources,
):
    assert summary(
        engagement.engagement_profile_nullable(*sources, as_of=RUN_DATE)
    ) == [
        (1, 1, None, None),
        (2, None, 1, None),
        (3, 1, 1, None),
        (4, None, None, 1),
        (5, 1, None, 1),
        (6, None, 1, None),
        (6, None, None, 1),
        (7, 1, 1, 1),
    ]


def test_chained_profile_has_null_id_for_customers_without_orders(sources):
    assert summary(engagement.engagement_profile_chained(*sources, as_of=RUN_DATE)) == [
        (2, 0, 1, 0),
        (3, 1, 1, 0),
        (6, 0, 1, 0),
        (7, 1, 1, 1),
        (None, 0, 0, 1),
        (None, 0, 0, 1),
        (None, 1, 0, 0),
        (None, 1, 0, 1),
    ]


def test_empty_arrays_are_dropped_and_other_channels_yield_zero_counts(frame):
    sms_interactions = [None, ("i", DAY, "SMS", "Clicked")]
    campaigns = frame(
        CAMPAIGN_RESPONSES,
        (1, "C", None, None),
        (2, "C", None, []),
        (3, "C", (4, 5), sms_interactions),
    )
    flattened_df = engagement.flatten_interactions(campaigns)
    assert rows_of(flattened_df, "customer_id", "opens", "channel") == [
        (3, 4, "SMS"),
        (3, 4, None),
    ]
    assert rows_of(engagement.channel_engagement(flattened_df, as_of=RUN_DATE)) == [
        (3, 0, 0, 0, 0)
    ]


@pytest.mark.parametrize("max_matrix_channels", [0, 100])
def test_removal_effects_match_per_channel_markov_chain_solution(
    spark, messy, max_matrix_channels
):
    _, journeys = run_sql(
        messy,
        f"""
        SELECT list(channel ORDER BY happened, channel NULLS LAST) FROM (
            SELECT customer_id, occurred_at AS happened, channel FROM ({INTERACTIONS}) WHERE channel IS NOT NULL
            UNION SELECT customer_id, order_date, NULL FROM shop_orders
        ) WHERE customer_id IS NOT NULL AND happened IS NOT NULL GROUP BY customer_id
        """,
    )
    channels = sorted(
        {channel for (journey,) in journeys for channel in journey} - {None}
    )
    states = [*channels, "start", "won", "lost"]
    transition_counts = np.zeros((len(states), len(states)))
    for (journey,) in journeys:
        state = "start"
        for next_state in [*(channel or "won" for channel in journey), "lost"]:
            if state != "start" or next_state in channels:
                transition_counts[states.index(state), states.index(next_state)] += 1
            state = next_state if next_state in channels else "start"

    def conversion_prob(removed_indices):
        transition_matrix = transition_counts / np.maximum(
            transition_counts.sum(axis=1, keepdims=True), 1
        )
        transition_matrix[:, removed_indices] = 0
        return np.linalg.inv(np.eye(len(states)) - transition_matrix)[
            states.index("start"), states.index("won")
        ]

    effects = np.array(
        [
            1 - conversion_prob([index]) / conversion_prob([])
            for index in range(len(channels))
        ]
    )
    expected = zip(
        channels, transition_counts.sum(axis=0), effects, effects / effects.sum()
    )
    transitions = count_channel_transitions(
        *tables(spark, messy, "campaign_responses", "shop_orders")
    )
    assert_same_rows(
        compute_removal_effects(
            transitions, max_matrix_channels=max_matrix_channels
        ).collect(),
        expected,
    )


def test_removal_effects_are_null_without_conversions(frame):
    campaigns = frame(CAMPAIGN_RESPONSES, (1, "C", None, [("i", DAY, "Web", "Opened")]))
    assert rows_of(
        compute_removal_effects(count_channel_transitions(campaigns, frame(ORDERS)))
    ) == [("Web", 1, None, None)]
