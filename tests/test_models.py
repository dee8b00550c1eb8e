"""Tests that models outperform simple baselines on holdout data without leakage from the holdout period.

All addresses, emails and text in these tests are synthetic.
"""

from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests.messy_shop import generate_messy_shop
from tests.support import RUN_DATE, assert_same_rows, rows_of, run_sql, write_shop
from tillworks.models import churn, clusters, tickets
from tillworks.models.anomalies import score_login_anomalies
from tillworks.models.classifier import fit_classifier
from tillworks.models.demand import forecast_units
from tillworks.models.recommendations import recommend_products
from tillworks.models.uplift import estimate_campaign_uplift
from tillworks.queries import predictions
from tillworks.queries.shop import tables
from tillworks.queries.shop_sql import CATEGORIES, LIVE_SALES_LINES, PAID_ORDERS
from tillworks.sources.schemas import (
    CAMPAIGN_HOLDOUTS,
    CAMPAIGN_RESPONSES,
    CUSTOMERS,
    LOGINS,
    ORDERS,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def shop(request, sample):
    return sample(request.param)


def query_to_pandas(data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=columns)


def join_with_expected(result, expected, *join_keys):
    """Join the result to the expected rows on ``join_keys``, asserting that no row on either side is unmatched."""
    joined = pd.DataFrame(result.collect(), columns=result.columns).merge(
        expected, "outer", list(join_keys), indicator=True
    )
    assert len(joined) == len(expected) and (joined["_merge"] == "both").all()
    return joined


def roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_churn_probabilities_rank_well_and_are_calibrated(spark, shop, tmp_path):
    result = predictions.churn_model(spark, shop, model_path=str(tmp_path / "model"))
    expected = query_to_pandas(
        shop,
        """
        SELECT customer_id, DATE '2025-04-01' - max(order_date::DATE) FILTER (order_date < '2025-04-01') AS idle,
               count(*) FILTER (order_date >= '2025-04-01' AND order_date < '2025-06-30') = 0 AS lapsed
        FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING idle IS NOT NULL
        """,
    )
    rows = join_with_expected(result, expected, "customer_id", "lapsed")
    assert rows.churn_probability.between(0, 1).all()
    assert roc_auc(rows.churn_probability, rows.lapsed) > roc_auc(
        rows.idle, rows.lapsed
    )
    assert ((rows.churn_probability - rows.lapsed) ** 2).mean() < 0.8 * rows.lapsed.var(
        ddof=0
    )

    inputs = tables(spark, shop, "shop_orders", "support_tickets", "campaign_responses")
    rescored = churn.score_churn(
        PipelineModel.load(str(tmp_path / "model")), *inputs, predictions.CUTOFF
    )
    assert_same_rows(rescored.collect(), result.collect())


def test_fraud_scores_outperform_login_count_baseline(spark, shop):
    expected = query_to_pandas(
        shop,
        """
        SELECT review_id, count(login_id) AS logins FROM fraud_reviews r LEFT JOIN login_history l
            ON l.customer_id = r.customer_id
            AND login_date < reviewed_at AND login_date >= reviewed_at - INTERVAL 30 DAY
        WHERE reviewed_at >= '2025-05-01' GROUP BY review_id
        """,
    )
    rows = join_with_expected(
        predictions.fraud_model(spark, shop), expected, "review_id"
    )
    assert rows.fraud_score.between(0, 1).all()
    labelled = rows.dropna(subset="is_fraud").astype({"is_fraud": bool})
    assert (
        roc_auc(labelled.fraud_score, labelled.is_fraud)
        > roc_auc(labelled.logins, labelled.is_fraud) + 0.05
    )


def test_spend_forecast_outperforms_previous_period_baseline(spark, shop):
    expected = query_to_pandas(
        shop,
        f"""
        SELECT customer_id, coalesce(sum(total_amount) FILTER (age BETWEEN 1 AND 90), 0) AS previous_spend,
               coalesce(sum(total_amount) FILTER (age BETWEEN -89 AND 0), 0) AS actual_spend
        FROM (SELECT *, DATE '2025-04-01' - order_date::DATE AS age FROM ({PAID_ORDERS}) WHERE total_amount < 1e8)
        GROUP BY customer_id HAVING max(age) > 0
        """,
    )
    rows = join_with_expected(
        predictions.customer_spend_forecast(spark, shop), expected, *expected.columns
    )
    previous = rows.previous_spend.astype(float)
    actual = rows.actual_spend.astype(float)
    assert (rows.predicted_spend >= 0).all()
    assert 0.7 < rows.predicted_spend.sum() / actual.sum() < 1.3
    assert (rows.predicted_spend - actual).abs().mean() < 0.9 * (
        previous - actual
    ).abs().mean()


def test_clusters_are_compact_ordered_by_spend_and_match_saved_model(
    spark, shop, tmp_path
):
    result = predictions.customer_clusters(
        spark, shop, model_path=str(tmp_path / "model")
    )
    rows = pd.DataFrame(result.collect(), columns=result.columns).astype(
        {"total_spent": float}
    )
    log_features = np.log1p(rows[list(clusters.FEATURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(rows.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert rows.groupby("cluster_id").total_spent.mean().is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == rows.cluster_id).mean() > 0.98
    assert (
        squared_distances[rows.index, rows.cluster_id].sum()
        < 0.3 * (scaled_features**2).to_numpy().sum()
    )

    saved_model = PipelineModel.load(str(tmp_path / "model"))
    assert rows_of(
        clusters.assign_clusters(saved_model, result.drop("cluster_id"))
    ) == rows_of(result)


def test_recommendations_outperform_popularity_baseline(spark, shop):
    _, purchases = run_sql(
        shop,
        f"""
        SELECT DISTINCT customer_id, product_id, order_date < '2025-04-01' FROM ({LIVE_SALES_LINES})
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
        """,
    )
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, is_history in purchases:
        (train_purchases if is_history else holdout_purchases)[customer].add(product)
    for customer, *recommendation in rows_of(
        predictions.product_recommendations(spark, shop)
    ):
        recommendations[customer].append(recommendation)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    hits = baseline_hits = 0
    assert recommendations.keys() == train_purchases.keys()
    for customer, purchased in train_purchases.items():
        ranks, recommended, scores = zip(*recommendations[customer])
        assert ranks == tuple(range(1, min(10, len(buyer_counts) - len(purchased)) + 1))
        assert list(scores) == sorted(scores, reverse=True) and len(
            set(recommended) - purchased
        ) == len(recommended)
        if new_products := holdout_purchases[customer] - purchased:
            hits += bool(new_products & set(recommended))
            baseline_hits += bool(
                new_products
                & set(
                    [
                        p
                        for p in best_sellers[: len(purchased) + 10]
                        if p not in purchased
                    ][:10]
                )
            )
    assert hits > 1.1 * baseline_hits


def test_recommends_remaining_products_when_nearly_all_are_purchased(frame):
    purchases = [(1, product, product) for product in range(2500)] + [
        (2, 9000, 9000),
        (2, 9001, 9001),
    ]
    recommendations = recommend_products(
        frame("customer_id int, order_id int, product_id int", *purchases)
    )
    assert rows_of(recommendations, "customer_id", "product_id") == [
        (1, 9000),
        (1, 9001),
        *((2, n) for n in range(10)),
    ]


def test_demand_forecast_outperforms_seasonal_naive_baseline(spark, shop):
    _, daily_sales = run_sql(
        shop,
        f"""
        SELECT (category, placed::DATE), sum(quantity) FROM order_items JOIN ({CATEGORIES}) USING (product_id)
        JOIN (SELECT order_id, min(order_date) AS placed FROM shop_orders GROUP BY ALL) USING (order_id)
        WHERE quantity > 0 AND category IS NOT NULL AND placed IS NOT NULL GROUP BY ALL
        """,
    )
    units = Counter(dict(daily_sales))
    start = date(2025, 6, 2)
    categories = {category for category, day in units if day < start}
    expected = pd.DataFrame(
        [
            (
                name,
                start + timedelta(n),
                units[name, start + timedelta(n)],
                units[name, start + timedelta(n % 7 - 7)],
            )
            for name in categories
            for n in range(28)
        ],
        columns=["category", "forecast_day", "actual_units", "last_week"],
    )
    rows = join_with_expected(
        predictions.category_sales_forecast(spark, shop),
        expected,
        *expected.columns[:3],
    )
    assert (rows.forecast_units >= 0).all()
    mae = (
        rows[["forecast_units", "last_week"]]
        .sub(rows.actual_units, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_units < 0.9 * mae.last_week


def test_demand_forecast_is_robust_to_single_outlier(frame):
    start = date(2025, 6, 2)
    days = [start + timedelta(offset) for offset in range(-200, 28)]
    units = {day: 200 if day.weekday() >= 5 else 100 for day in days} | {
        start - timedelta(10): 1_000_000
    }
    daily_sales = frame(
        "category string, day date, units bigint",
        *(("Toys", *entry) for entry in units.items()),
    )
    forecast = forecast_units(daily_sales, start).collect()
    assert [row.forecast_units for row in forecast] == pytest.approx(
        [row.actual_units for row in forecast], rel=0.2
    )


@pytest.mark.parametrize(
    ("days_since_change", "factor"), [(60, 10), (10, 10), (20, 0.1)]
)
def test_demand_forecast_adapts_to_level_shift(frame, days_since_change, factor):
    rng = np.random.default_rng(0)
    start = date(2025, 6, 2)
    means = {
        offset: 100 * (factor if offset >= -days_since_change else 1)
        for offset in range(-900, 28)
    }
    units = {
        (name, offset): int(rng.normal(mean, mean / 10))
        for name in "ABCD"
        for offset, mean in means.items()
    }
    daily_sales = (
        (name, start + timedelta(offset), count)
        for (name, offset), count in units.items()
    )
    forecast = forecast_units(
        frame("category string, day date, units bigint", *daily_sales), start
    ).collect()
    baseline_errors = [
        units[row.category, (row.forecast_day - start).days % 7 - 7] - row.actual_units
        for row in forecast
    ]
    assert sum(abs(row.forecast_units - row.actual_units) for row in forecast) < sum(
        map(abs, baseline_errors)
    )


def test_classifier_logs_non_convergence_and_adds_no_synthetic_examples(frame, caplog):
    train_df = frame(
        "x double, y boolean",
        *[(0.0, True)] * 3,
        (0.0, False),
        (1.0, True),
        *[(1.0, False)] * 2,
    )
    assert fit_classifier(train_df, ["x"], "y", penalty=0).stages[
        -1
    ].intercept == pytest.approx(np.log(3), abs=0.01)
    assert not caplog.records
    fit_classifier(train_df, ["x"], "y", max_iterations=1)
    assert "had not converged" in caplog.text


def test_ticket_classifier_outperforms_majority_class_and_ignores_case(
    spark, frame, shop, tmp_path
):
    ticket_labels = query_to_pandas(
        shop,
        """
        SELECT ticket_id, min(issue.category) AS known_category,
               min(opened_at) < '2025-04-01' AND known_category IS NOT NULL AS is_example
        FROM support_tickets WHERE ticket_id IS NOT NULL AND opened_at IS NOT NULL GROUP BY ticket_id
        """,
    )
    result = predictions.ticket_category_model(
        spark, shop, model_path=str(tmp_path / "model")
    )
    rows = join_with_expected(
        result, ticket_labels[~ticket_labels.is_example], "ticket_id", "known_category"
    )
    labelled = rows.dropna(subset="known_category")
    majority_class = ticket_labels[ticket_labels.is_example].known_category.mode()[0]
    assert rows.predicted_category.isin(
        ticket_labels[ticket_labels.is_example].known_category
    ).all()
    assert (labelled.predicted_category == labelled.known_category).mean() > (
        labelled.known_category == majority_class
    ).mean() + 0.25

    # Synthetic ticket descriptions.
    descriptions = frame(
        "id int, description string",
        (1, "invoice charged twice"),
        (2, "INVOICE Charged TWICE"),
        (3, None),
    )
    predicted = tickets.predict_categories(
        PipelineModel.load(str(tmp_path / "model")), descriptions
    )
    assert rows_of(predicted, "id", "predicted_category") == [
        (1, "Billing"),
        (2, "Billing"),
        (3, majority_class),
    ]


def filter_shop_before_cutoff(shop_data, cutoff):
    """Return the shop data without orders, tickets and interactions that are undated or on or after ``cutoff``."""

    def is_before_cutoff(timestamp):
        return timestamp is not None and timestamp < datetime.combine(cutoff, time())

    return shop_data | {
        "shop_orders": [
            row for row in shop_data["shop_orders"] if is_before_cutoff(row[2])
        ],
        "support_tickets": [
            row for row in shop_data["support_tickets"] if is_before_cutoff(row[2])
        ],
        "campaign_responses": [
            (
                *row[:3],
                [
                    interaction
                    for interaction in row[3] or []
                    if interaction and is_before_cutoff(interaction[1])
                ],
            )
            for row in shop_data["campaign_responses"]
        ],
    }


@pytest.mark.parametrize(
    ("query", "cutoff", "outcome"),
    [
        (predictions.churn_model, predictions.CUTOFF, "lapsed"),
        (predictions.customer_spend_forecast, predictions.CUTOFF, "actual_spend"),
        (predictions.product_recommendations, predictions.CUTOFF, "none"),
        (
            predictions.category_sales_forecast,
            predictions.DEMAND_CUTOFF,
            "actual_units",
        ),
    ],
)
def test_holdout_rows_do_not_leak_into_predictions(
    spark, tmp_path, query, cutoff, outcome
):
    full_data = generate_messy_shop(seed=6)
    pre_cutoff_data = filter_shop_before_cutoff(full_data, cutoff)
    shops = (
        write_shop(tmp_path / "whole", **full_data),
        write_shop(tmp_path / "past", **pre_cutoff_data),
    )
    assert_same_rows(*(query(spark, shop).drop(outcome).collect() for shop in shops))


def test_fraud_scores_ignore_holdout_labels_and_future_activity(spark, tmp_path):
    full_data = generate_messy_shop(seed=7)
    reviews = full_data["fraud_reviews"]
    flipped_reviews = [
        row if row[2].date() < predictions.REVIEW_CUTOFF else (*row[:3], not row[3])
        for row in reviews
    ]
    future_logins = [
        (9000 + n, n, max(row[2] for row in reviews), "192.0.2.99", "new", False)
        for n in range(20)
    ]
    altered_data = full_data | {
        "fraud_reviews": flipped_reviews,
        "login_history": full_data["login_history"] + future_logins,
    }
    shops = (
        write_shop(tmp_path / "whole", **full_data),
        write_shop(tmp_path / "altered", **altered_data),
    )
    assert_same_rows(
        *(
            predictions.fraud_model(spark, shop).drop("is_fraud").collect()
            for shop in shops
        )
    )


def test_login_burst_from_new_ip_at_unusual_hour_scores_highest(frame):
    normal_logins = [
        (day, 1, f"2025-06-{day:02d} 09:00", "192.0.2.1", "phone", True)
        for day in range(1, 16)
    ]
    new_ip_login = (16, 1, "2025-06-16 09:00", "192.0.2.2", "phone", True)
    burst_logins = [
        (100 + n, 1, f"2025-06-16 03:{n:02d}", "198.51.100.7", "other", False)
        for n in range(30)
    ]
    edge_cases = [
        (200, 2, "2025-06-16 03:00", None, None, None),
        (201, None, "2025-06-16", None, None, None),
        normal_logins[0],
    ]
    logins = frame(LOGINS, *normal_logins, new_ip_login, *burst_logins, *edge_cases)
    rows = rows_of(score_login_anomalies(logins), "login_id", "anomaly_score")
    scores = dict(rows)
    assert [login_id for login_id, _ in rows] == [
        *range(1, 17),
        *range(100, 130),
        200,
        201,
    ]
    # Of the 48 logins with a timestamp, 32 are at night and 16 are in the morning.
    assert [scores[100 + n] for n in range(30)] == pytest.approx(
        [np.log2(16 * 48 / 32) + 8 + 10] * 30
    )
    assert scores[15] < 1 < scores[1] < scores[16] < scores[100]
    assert [scores[1], scores[200], scores[201]] == pytest.approx(
        [np.log2(48 / 16), np.log2(48 / 32), 0]
    )


def test_first_day_logins_score_below_new_device_unless_device_changes(frame):
    logins = [
        (1, "01 09:00", "phone"),
        (1, "01 09:30", "phone"),
        (1, "02 09:00", "tablet"),
    ]
    logins += [(2, "01 09:00", "phone"), (2, "01 09:01", "other")]
    rows = (
        (login_id, customer, f"2025-06-{login_time}", None, device, True)
        for login_id, (customer, login_time, device) in enumerate(logins)
    )
    scores = [
        score
        for _, score in rows_of(
            score_login_anomalies(frame(LOGINS, *rows)), "login_id", "anomaly_score"
        )
    ]
    assert scores == pytest.approx([0, 0, 7, 0, 7])


def test_logins_before_confirmed_fraud_score_higher_than_others(spark, sample):
    expected = query_to_pandas(
        sample("sf0.1"),
        """
        SELECT login_id, count(review_id) > 0 AS before_fraud FROM login_history l LEFT JOIN fraud_reviews r
            ON is_fraud AND r.customer_id = l.customer_id
            AND login_date BETWEEN reviewed_at - INTERVAL 7 DAY AND reviewed_at
        GROUP BY login_id
        """,
    )
    rows = join_with_expected(
        predictions.login_anomaly_scores(spark, sample("sf0.1")), expected, "login_id"
    )
    assert roc_auc(rows.anomaly_score, rows.before_fraud) > 0.8


def simulate_campaign_uplift(frame, effect, held_out_share=0.4):
    """Estimate uplift for a simulated always-on campaign that enrols customers just as they become active.

    Only customers with odd IDs respond to the treatment.
    """
    rng = np.random.default_rng(0)
    orders = []
    assignments = []
    responses = [(1, None, None, [("i", "2020-01-01", "Email", "Unsubscribed")])]
    for customer in range(2000):
        is_responsive = customer % 2
        is_treated = bool(rng.random() >= held_out_share)
        assignment_date = RUN_DATE - timedelta(20 + int(rng.integers(10)))
        assignments.append((customer, "always", str(assignment_date), is_treated))
        responses += [
            (customer, "always", None, [("i", str(assignment_date), "Email", "Opened")])
        ] * is_treated
        prior_orders = [(-offset, 50) for offset in range(30, 39)] * is_responsive + [
            (-60, 20),
            (-61, 20),
        ] * (1 - is_responsive)
        for offset, amount in (
            *prior_orders,
            (
                2,
                rng.normal(100 + 100 * is_responsive, 5)
                + effect * is_treated * is_responsive,
            ),
        ):
            orders.append(
                (
                    len(orders),
                    customer,
                    str(assignment_date + timedelta(offset)),
                    "New",
                    f"{amount:.2f}",
                )
            )
    customers = frame(
        CUSTOMERS,
        *(
            {"customer_id": customer, "email": "a@shop.example"}
            for customer in range(2000)
        ),
    )
    inputs = (
        frame(CAMPAIGN_HOLDOUTS, *assignments),
        frame(CAMPAIGN_RESPONSES, *responses),
        frame(ORDERS, *orders),
        customers,
    )
    result = estimate_campaign_uplift(*inputs, RUN_DATE)
    return pd.DataFrame(result.collect(), columns=result.columns)


@pytest.mark.parametrize("effect", [0, 30])
def test_uplift_recovers_true_effect_when_treatment_coincides_with_reactivation(
    frame, effect
):
    rows = simulate_campaign_uplift(frame, effect)
    assert list(rows.groupby(rows.customer_id % 2).uplift.mean()) == pytest.approx(
        [0, effect], abs=2
    )
    assert set(rows.customer_id[rows.contact]) == (
        set(range(3, 2000, 2)) if effect else set()
    )


def test_uplift_recommends_no_contacts_without_control_group(frame):
    rows = simulate_campaign_uplift(frame, 30, held_out_share=0)
    assert len(rows) == 2000 and not (
        rows.contact.any() or rows.uplift.any() or rows.comparable_controls.any()
    )
