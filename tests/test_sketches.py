"""Test that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from shoptrail.analytics import queries, sketches
from tests.comparing import query_duckdb, to_rows


@pytest.fixture(params=["awkward_shop", "large_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def index_rows_by_key(table, num_key_columns: int) -> dict[tuple, tuple]:
    return {row[:num_key_columns]: row[num_key_columns:] for row in to_rows(table)}


def assert_close_counts(estimated: dict, exact: dict) -> None:
    """Assert that keys match, at least 95% of estimates are within 5%, and all are within 15%."""
    assert estimated.keys() == exact.keys()
    pairs = [
        pair for key in exact for pair in zip(estimated[key], exact[key], strict=True)
    ]
    within_tolerance = [
        abs(estimate - actual) <= max(2, 0.05 * actual) for estimate, actual in pairs
    ]
    assert sum(within_tolerance) >= 0.95 * len(pairs)
    assert all(
        abs(estimate - actual) <= max(3, 0.15 * actual) for estimate, actual in pairs
    )
    assert all(estimate == 0 for estimate, actual in pairs if actual == 0)


def test_brand_reach(spark, shop):
    exact_sql = """
        SELECT brand, count(*), count(DISTINCT user_id), count(DISTINCT user_session)
        FROM shop_events WHERE brand IS NOT NULL GROUP BY ALL"""
    estimated = index_rows_by_key(queries.approx_brand_reach(spark, shop), 2)
    assert_close_counts(estimated, index_rows_by_key(query_duckdb(shop, exact_sql), 2))


def test_weekly_reach_deduplicates_users_across_days(spark, shop):
    exact_sql = """
        SELECT category_code, strftime(date_trunc('week', day), '%Y-%m-%d'), count(DISTINCT day),
               count(DISTINCT user_id)
        FROM (SELECT category_code, user_id, timezone('UTC', event_time)::DATE AS day
              FROM shop_events)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""
    estimated = index_rows_by_key(queries.approx_weekly_category_reach(spark, shop), 3)
    assert_close_counts(estimated, index_rows_by_key(query_duckdb(shop, exact_sql), 3))


def test_price_quantiles_are_observed_values_within_rank_error(spark, shop):
    exact_sql = """
        SELECT category_code, event_type, count(*), list(price ORDER BY price)
        FROM shop_events
        WHERE category_code IS NOT NULL AND price > 0 AND isfinite(price)
          AND event_type IN ('view', 'cart', 'purchase')
        GROUP BY ALL"""
    groups = index_rows_by_key(query_duckdb(shop, exact_sql), 3)
    estimated = index_rows_by_key(queries.approx_price_quantiles(spark, shop), 3)
    assert estimated.keys() == groups.keys()
    for key, (prices,) in groups.items():
        assert list(estimated[key]) == sorted(estimated[key])
        for quantile, estimate in zip(
            (0.25, 0.5, 0.75, 0.95), estimated[key], strict=True
        ):
            assert estimate in prices
            assert bisect_left(prices, estimate) <= (quantile + 0.01) * len(prices) + 1
            assert bisect_right(prices, estimate) >= (quantile - 0.01) * len(prices) - 1


def assert_heavy_hitters(result, exact_counts: dict[int, int]) -> None:
    total = sum(exact_counts.values())
    reported = index_rows_by_key(result, 1)
    assert {
        (product,) for product, n in exact_counts.items() if n > 0.002 * total
    } <= reported.keys()
    for (product,), (estimate, total_count) in reported.items():
        assert (
            exact_counts[product]
            >= 0.001 * total
            >= abs(estimate - exact_counts[product])
        )
        assert total_count == total


def test_heavy_hitter_products(spark, shop):
    exact_sql = "SELECT product_id, count(*) FROM shop_events WHERE product_id NOT NULL GROUP BY ALL"
    assert_heavy_hitters(
        queries.approx_heavy_products(spark, shop),
        dict(to_rows(query_duckdb(shop, exact_sql))),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    product = when(row_id % 490 < 5, -1 - row_id % 490).when(row_id % 1100 == 7, -9)
    events = spark.range(400_000).select(product.otherwise(row_id).alias("product_id"))
    exact_counts = dict(to_rows(events.groupBy("product_id").count()))
    assert_heavy_hitters(sketches.find_heavy_hitter_products(events), exact_counts)


def assert_overlap_estimates(result, audiences: dict[str, set]) -> None:
    estimated = index_rows_by_key(result, 2)
    assert sorted(estimated) == list(combinations(sorted(audiences), 2))
    for (a, b), (union_estimate, intersection_estimate) in estimated.items():
        union_size = len(audiences[a] | audiences[b])
        assert abs(union_estimate - union_size) <= max(2, 0.05 * union_size)
        assert abs(intersection_estimate - len(audiences[a] & audiences[b])) <= max(
            2, 0.03 * union_size
        )
        assert 0 <= intersection_estimate <= union_estimate


def test_audience_overlap(spark, shop):
    exact_sql = """
        SELECT brand, list(DISTINCT user_id) FROM shop_events WHERE brand IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, brand LIMIT 15"""
    audiences = {
        brand: set(users) - {None}
        for brand, users in to_rows(query_duckdb(shop, exact_sql))
    }
    assert_overlap_estimates(
        queries.approx_brand_audience_overlap(spark, shop), audiences
    )


def test_overlap_handles_high_cardinality_and_empty_audiences(spark):
    id_ranges = {"a": (0, 400_000), "b": (300_000, 600_000)}
    a_df, b_df = (
        spark.range(*bounds).select(lit(brand), "id")
        for brand, bounds in id_ranges.items()
    )
    events = (
        a_df.union(b_df).union(spark.sql("SELECT 'c', NULL")).toDF("brand", "user_id")
    )
    audiences = {brand: set(range(*bounds)) for brand, bounds in id_ranges.items()} | {
        "c": set()
    }
    assert_overlap_estimates(
        sketches.estimate_brand_audience_overlap(events), audiences
    )
