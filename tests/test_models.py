"""Test models for holdout accuracy, data leakage and edge-case handling."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, pmod

from shoptrail.models import queries, recommendations, segments
from shoptrail.models.cart_purchase import predict_cart_purchase
from shoptrail.models.departments import predict_departments
from shoptrail.models.forecast import forecast_category_activity
from shoptrail.models.oddness import score_sessions
from shoptrail.models.queries import CUTOFF
from shoptrail.models.returning_users import predict_returning_users
from shoptrail.operators import skew
from shoptrail.sources.tables import shop_events
from tests.comparing import (
    query_duckdb,
    assert_rows,
    load_events,
    get_query_plan,
    to_rows,
)
from tests.made_up import UTC, at, make_event, make_dataframe


@pytest.fixture(params=["awkward_shop", "large_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def assert_deterministic_columns_match(result, data_dir: str, sql: str) -> None:
    """Assert that the leading, model-independent columns match the DuckDB query result."""
    expected = query_duckdb(data_dir, sql)
    assert_rows(result.select(range(expected.num_columns)), to_rows(expected))


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def test_cart_predictions(spark, shop, large_shop):
    result = queries.predict_cart_purchase(spark, shop).toArrow()
    expected_sql = f"""
        SELECT DISTINCT user_id, product_id, event_time, EXISTS (
            FROM shop_events AS later
            WHERE later.event_type = 'purchase' AND later.user_id = cart.user_id
              AND later.product_id = cart.product_id
              AND later.event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 24 HOUR)
        FROM shop_events AS cart
        WHERE event_type = 'cart' AND user_id IS NOT NULL AND product_id IS NOT NULL
          AND event_time >= '{CUTOFF} 00:00:00+00'"""
    assert_deterministic_columns_match(result, shop, expected_sql)
    carts = result.to_pandas()
    assert carts.probability.between(0, 1).all()
    if shop == large_shop:
        assert compute_roc_auc(carts.probability, carts.purchased) >= 0.63
        assert abs(carts.probability.mean() - carts.purchased.mean()) <= 0.07


def test_cart_score_ignores_events_at_or_after_cart_time(
    spark, small_shop, monkeypatch
):
    events = shop_events(spark, small_shop)
    cart_time = at("2023-10-27 12:00:00")
    user, product = events.dropna().select("user_id", "product_id").first()
    cart_keys = {"user_id": user, "product_id": product}
    known_rows = [
        make_event(cart_time - timedelta(seconds=5), **cart_keys),
        make_event(cart_time, "cart", **cart_keys),
    ]
    concurrent_rows = [
        make_event(cart_time, **cart_keys),
        make_event(cart_time, "purchase", **cart_keys),
    ]

    def score_cart(base_df, extra_rows: list[dict]) -> float:
        scored_df = predict_cart_purchase(
            base_df.unionByName(make_dataframe(spark, extra_rows)), CUTOFF
        )
        return scored_df.filter(col("carted_at") == cart_time).first().probability

    full_history_score = score_cart(events, known_rows + concurrent_rows)
    monkeypatch.setattr("shoptrail.operators.skew.MOST_ORDINARY_ROWS", 50)
    point_in_time_score = score_cart(
        events.filter(col("event_time") < cart_time), known_rows
    )
    assert point_in_time_score == pytest.approx(full_history_score)


def test_returning_user_predictions(spark, shop, large_shop):
    result = queries.predict_returning_users(spark, shop).toArrow()
    expected_sql = f"""
        SELECT user_id, max(event_time) FILTER (days < 0), bool_or(days >= 0 AND days < 7)
        FROM (SELECT *, (epoch(event_time) - epoch(DATE '{CUTOFF}')) / 86400 AS days
              FROM shop_events WHERE user_id IS NOT NULL)
        GROUP BY ALL HAVING min(days) < 0"""
    assert_deterministic_columns_match(result, shop, expected_sql)
    users = result.to_pandas()
    assert users.probability.between(0, 1).all()
    if shop == large_shop:
        recency_auc = compute_roc_auc(users.last_seen, users.came_back)
        assert compute_roc_auc(users.probability, users.came_back) > recency_auc
        assert abs(users.probability.mean() - users.came_back.mean()) <= 0.1


def test_forecasts(spark, shop, large_shop):
    events = load_events(shop, "category_code", "event_time")
    counts = Counter(
        (row.category_code, row.event_time.astimezone(UTC).date()) for row in events
    )
    forecast_dates = [
        date.fromisoformat(CUTOFF) + timedelta(days=days) for days in range(7)
    ]
    keys = sorted(
        {
            (code, day)
            for code, event_date in counts
            if event_date < forecast_dates[0]
            for day in forecast_dates
        }
    )

    rows = sorted(to_rows(queries.forecast_category_activity(spark, shop)))

    assert [row[:3] for row in rows] == [
        (code, str(day), counts[code, day]) for code, day in keys
    ]
    assert all(0 <= forecast < math.inf for *_, forecast in rows)
    if shop == large_shop:
        prior_week_counts = {
            (code, day): counts[code, day - timedelta(days=7)] for code, day in keys
        }
        baseline_error = sum(abs(counts[key] - prior_week_counts[key]) for key in keys)
        assert (
            sum(abs(actual - forecast) for *_, actual, forecast in rows)
            <= 0.9 * baseline_error
        )


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (recommendations.recommend_products, "none"),
        (predict_returning_users, "came_back"),
        (forecast_category_activity, "actual_count"),
    ],
)
def test_holdout_events_do_not_leak_into_predictions(
    spark, awkward_shop, model, outcome
):
    events = shop_events(spark, awkward_shop)
    train_df = events.filter(col("event_time") < at(CUTOFF))
    assert_rows(
        model(events, CUTOFF).drop(outcome),
        to_rows(model(train_df, CUTOFF).drop(outcome)),
    )


def split_interactions_at_cutoff(data_dir: str) -> tuple[dict[int, set], set[tuple]]:
    """Return each user's products before the cutoff and the (user, product) pairs at or after it."""
    history, holdout = defaultdict(set), set()
    for row in load_events(data_dir, "user_id", "product_id", "event_time"):
        if row.event_time < at(CUTOFF):
            history[row.user_id].add(row.product_id)
        else:
            holdout.add((row.user_id, row.product_id))
    return history, holdout


def test_recommendations_beat_popularity_baseline(spark, large_shop):
    history, holdout = split_interactions_at_cutoff(large_shop)
    user_counts = Counter(
        product for products in history.values() for product in products
    )
    popular_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    baseline = {
        (user, product)
        for user, seen in history.items()
        for product in islice(
            (product for product in popular_products if product not in seen), 10
        )
    }
    result = queries.recommend_products(spark, large_shop).select(
        "user_id", "product_id"
    )
    recommended = set(to_rows(result))
    assert len(recommended) == len(baseline)
    assert len(recommended & holdout) >= 1.1 * len(baseline & holdout)


@pytest.mark.parametrize(
    ("places", "has_hot_keys"), [(2, False), (10, False), (10, True)]
)
def test_recommendations_match_brute_force_scoring(
    spark, awkward_shop, monkeypatch, places, has_hot_keys
):
    if has_hot_keys:
        monkeypatch.setattr(skew, "MOST_ORDINARY_ROWS", 3)
    history, _ = split_interactions_at_cutoff(awkward_shop)
    user_counts = Counter(
        product for products in history.values() for product in products
    )
    category_totals = Counter(product % 3 for product in user_counts.elements())
    global_weight = recommendations.SHOP_WEIGHT / user_counts.total()
    expected = []
    for user, seen in history.items():
        affinity = Counter(product % 3 for product in seen)
        scores = {
            product: user_counts[product]
            * (affinity[product % 3] / category_totals[product % 3] + global_weight)
            for product in user_counts.keys() - seen
        }
        top_k = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:places]
        expected += [(user, rank, *entry) for rank, entry in enumerate(top_k, start=1)]

    events = shop_events(spark, awkward_shop).withColumn(
        "category_id", pmod("product_id", 3)
    )
    result = recommendations.recommend_products(events, CUTOFF, places)
    assert_rows(result, expected)
    assert ("_fact__salt" in get_query_plan(result)) == has_hot_keys


def test_segments(spark, shop, large_shop):
    result = queries.segment_users(spark, shop).toArrow()
    expected_sql = """
        SELECT user_id,
               count(*) FILTER (event_type = 'view'), count(*) FILTER (event_type = 'cart'),
               count(*) FILTER (event_type = 'purchase'), count(DISTINCT user_session)
        FROM shop_events WHERE user_id IS NOT NULL GROUP BY ALL"""
    assert_deterministic_columns_match(result, shop, expected_sql)
    users = result.to_pandas()
    assert set(users.segment) == set(range(5))
    assert users.groupby(list(segments.COUNT_COLUMNS)).segment.nunique().max() == 1
    if shop == large_shop:
        features = np.log1p(users[list(segments.COUNT_COLUMNS)])
        within_cluster_sse = (
            ((features - features.groupby(users.segment).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )
        assert (
            within_cluster_sse
            <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
        )


@pytest.mark.parametrize("kinds", [3, 6])
def test_rare_user_profiles_populate_segments(spark, kinds):
    common_events = [make_event(user_id=user) for user in range(100, 2000)]
    rare_events = [
        make_event(user_id=views) for views in range(2, kinds + 1) for _ in range(views)
    ]
    segments_df = (
        segments.segment_users(make_dataframe(spark, common_events + rare_events))
        .select("segment")
        .distinct()
    )
    assert_rows(segments_df, [(segment,) for segment in range(min(kinds, 5))])


def test_department_predictions(spark, shop, large_shop):
    result = queries.predict_product_department(spark, shop).toArrow()
    expected_sql = """
        SELECT product_id, first(name ORDER BY name IS NULL, events DESC, name)
        FROM (SELECT product_id, nullif(split_part(category_code, '.', 1), '') AS name,
                     count(*) AS events
              FROM shop_events WHERE product_id IS NOT NULL GROUP BY ALL)
        GROUP BY ALL"""
    assert_deterministic_columns_match(result, shop, expected_sql)
    products = result.to_pandas()
    labelled = products.dropna(subset="known_department")
    assert products.predicted_department.isin(labelled.known_department).all()
    if shop == large_shop:
        assert (
            labelled.predicted_department == labelled.known_department
        ).mean() >= 0.7


def test_product_label_does_not_leak_into_its_prediction(spark):
    codes = {2: "toys.cars", 3: "pets"}
    other_events = [
        make_event(product_id=product, category_code=code)
        for product, code in codes.items()
    ]
    predictions = set()
    for target_code in ("toys", "pets", "tools", None):
        events = make_dataframe(
            spark,
            other_events + [make_event(product_id=1, category_code=target_code)] * 9,
        )
        predictions.add(
            predict_departments(events).filter("product_id = 1").first()[-1]
        )
    assert predictions == {"pets"}


@pytest.mark.parametrize(
    ("clue", "values"), [("price", (2.0, 900.0)), ("user_id", (1, 2))]
)
def test_predicts_department_from_price_or_user_alone(spark, clue, values):
    null_features = dict.fromkeys(("brand", "price", "user_id", "user_session"))
    codes = ("pets", "toys")
    events = [
        make_event(
            product_id=product, category_code=codes[product % 2], **null_features
        )
        | {clue: values[product % 2]}
        for product in range(20)
    ]
    expected = [
        (product, codes[product % 2], codes[product % 2]) for product in range(20)
    ]
    assert_rows(predict_departments(make_dataframe(spark, events)), expected)


def test_sole_labelled_product_has_null_prediction(spark):
    events = make_dataframe(
        spark,
        [
            make_event(category_code="toys"),
            make_event(product_id=2, category_code=None),
        ],
    )
    assert_rows(predict_departments(events), [(1, "toys", None), (2, None, "toys")])


def test_forecast_weights_all_prior_weeks(spark):
    # The three weeks with a count of 9 have a total weight of 1.60. The remaining weeks total
    # 1.38 with six weeks of history and 1.70 with ten.
    totals = [9, 5, 5, 9, 9, 5, 5, 5, 5, 5]
    days = [at(CUTOFF) - timedelta(weeks=weeks) for weeks in range(1, 11)]
    events = [[make_event(day)] * total for day, total in zip(days, totals)]
    for weeks, expected in ((6, 9.0), (10, 5.0)):
        history = make_dataframe(spark, sum(events[:weeks], []))
        forecast = forecast_category_activity(history, CUTOFF, days=1)
        assert_rows(forecast, [("garden.hoses", CUTOFF, 0, expected)])


def test_embeddings(spark, shop, large_shop):
    viewed_products_sql = """
        SELECT product_id, count(*) AS view_count, max(category_id) FROM shop_events
        WHERE event_type = 'view' AND COLUMNS(['user_session', 'product_id', 'event_time']) NOT NULL
        GROUP BY ALL HAVING view_count >= 5 ORDER BY view_count DESC, product_id"""
    products = to_rows(query_duckdb(shop, viewed_products_sql))
    vectors = {
        row[:2]: row[2] for row in to_rows(queries.product_embeddings(spark, shop))
    }
    matrix = np.array([vectors[row[:2]] for row in products])
    assert matrix.shape == (len(vectors), 32)
    np.testing.assert_allclose((matrix**2).sum(axis=1), 1)
    if shop == large_shop:
        similarities = np.einsum("ik,jk", matrix[:200], matrix[:200]) - 3 * np.eye(200)
        categories = [category for *_, category in products]
        nearest_categories = [
            categories[index] for index in similarities.argmax(axis=1)
        ]
        matches = [
            category is not None and category == nearest
            for category, nearest in zip(categories, nearest_categories)
        ]
        assert np.mean(matches) >= 0.4


def test_injected_anomalies_are_flagged_with_expected_trait(spark, small_shop):
    # Synthetic sessions that simulate abuse.
    anomalies = {
        "many_products": [make_event(product_id=i) for i in range(3000)],
        "several_accounts": [make_event(user_id=i) for i in range(12)],
        "high_revenue": [
            make_event(),
            make_event(kind="cart"),
            make_event(kind="purchase", price=1e8),
        ],
    }
    rows = [
        row | {"user_session": trait}
        for trait, rows in anomalies.items()
        for row in rows
    ]
    events = shop_events(spark, small_shop).unionByName(make_dataframe(spark, rows))
    sessions = score_sessions(events).toArrow().to_pandas().set_index("user_session")
    injected_sessions = sessions.loc[list(anomalies)]
    assert list(injected_sessions.rarest_trait) == list(anomalies)
    assert injected_sessions.is_unusual.all()
    assert (injected_sessions.oddness > sessions.oddness.quantile(0.9)).all()
    assert sessions.is_unusual.mean() < 0.01


def test_normal_length_abusive_sessions_score_above_p99(spark, small_shop):
    # Synthetic sessions with a plausible human pace: twelve events, one minute apart.
    times = [
        at("2023-10-05 12:00:00") + timedelta(minutes=minute) for minute in range(12)
    ]
    product_rows = to_rows(
        query_duckdb(small_shop, "SELECT product_id FROM shop_events")
    )
    popular_products = [
        product for (product,), _ in Counter(product_rows).most_common(4)
    ]
    funnel_stages = ["view", "cart", "purchase"]
    anomalies = {
        "script": [
            make_event(time, product_id=-step) for step, time in enumerate(times)
        ],
        "fraud": [
            make_event(
                time,
                funnel_stages[step % 3],
                product_id=popular_products[step // 3],
                user_id=step // 6,
            )
            for step, time in enumerate(times)
        ],
        "tracker": [
            make_event(time, product_id=product)
            for time, product in zip(times, popular_products)
        ]
        * 3,
    }
    rows = [
        row | {"user_session": name} for name, rows in anomalies.items() for row in rows
    ]
    events = shop_events(spark, small_shop).unionByName(make_dataframe(spark, rows))
    sessions = score_sessions(events).toArrow().to_pandas().set_index("user_session")
    script_trait, fraud_trait, tracker_trait = sessions.rarest_trait[list(anomalies)]
    assert script_trait in ("catalog_paging", "obscure_products")
    assert (fraud_trait, tracker_trait) == ("several_buyers", "copied_rows")
    assert sessions.is_unusual[list(anomalies)].all()
    assert (sessions.oddness[list(anomalies)] > sessions.oddness.quantile(0.99)).all()


def test_top_anomalies_are_mostly_unfiltered_app_sessions(spark, large_shop):
    sessions = (
        queries.unusual_sessions_with_app(spark, large_shop).toArrow().to_pandas()
    )
    assert sessions.user_session.is_unique and sessions.in_app.mean() < 0.3
    assert sessions.nlargest(sessions.in_app.sum() // 50, "oddness").in_app.mean() > 0.5


def test_edge_case_sessions_get_finite_anomaly_scores(spark, awkward_shop):
    result = queries.unusual_sessions(spark, awkward_shop)
    scores = to_rows(result.select("user_session", "oddness"))
    sessions = {row.user_session for row in load_events(awkward_shop, "user_session")}
    assert sorted(session for session, _ in scores) == sorted(sessions)
    assert all(0 <= score < math.inf for _, score in scores)
