"""Boundary tests for the analyses, with hand-computed expected results."""

from datetime import timedelta

from shoptrail import schema
from shoptrail.analytics import brands, categories, funnels, products
from shoptrail.maintenance import health
from shoptrail.timings import diagnostics
from tests.comparing import assert_rows
from tests.made_up import NAN, at, make_delivery, make_event, make_dataframe


def day(day_number: int, seconds: float = 0):
    return at("2023-10-01") + timedelta(days=day_number - 1, seconds=seconds)


def timings(spark, *rows: tuple):
    columns = ("run_id", "implementation", "seconds")
    records = [dict(zip(columns, row), analysis="trend") for row in rows]
    return make_dataframe(spark, records, schema.TAGGED_TIMINGS)


def test_revenue_classes_change_at_exactly_80_and_95_percent(spark):
    prices = {1: 0.5, 2: 0.3, 3: 0.125, 4: 0.02, 5: 0.02, 6: 0.02, 7: 0.01, 8: 0.004}
    events = [
        make_event(kind="purchase", product_id=product_id, price=price)
        for product_id, price in prices.items()
    ]
    expected = [(1, 50, 1, 0.5, "A"), (2, 30, 2, 0.8, "A"), (3, 13, 3, 0.93, "B")]
    expected += [(4, 2, 4, 0.95, "B"), (5, 2, 5, 0.97, "C"), (6, 2, 6, 0.99, "C")]
    assert_rows(
        products.classify_by_revenue(make_dataframe(spark, events)),
        [*expected, (7, 1, 7, 1.0, "C")],
    )


def test_price_history_versions_reverted_prices_and_uses_max_per_timestamp(spark):
    observations = [(1, 5.0), (2, 5.0), (3, 5.0), (3, 6.0), (4, -1.0), (5, 5.0)]
    events_df = make_dataframe(
        spark, [make_event(day(n), price=price) for n, price in observations]
    )
    expected = [
        (1, 1, 5.0, day(1), day(3)),
        (1, 2, 6.0, day(3), day(5)),
        (1, 3, 5.0, day(5), None),
    ]
    assert_rows(products.build_price_history(events_df), expected)


def test_previous_brand_rank_can_be_outside_top_n(spark):
    events = [make_event(day(1), brand=f"b{i:02}") for i in range(1, 18)]
    events += [
        make_event(day(2), brand="b17"),
        make_event(day(2), brand="new"),
        make_event(day(4), brand="b17"),
    ]
    top_brands_df = brands.rank_daily_top_brands(make_dataframe(spark, events)).drop(
        "interaction_count"
    )
    expected = [("2023-10-01", rank, f"b{rank:02}", None) for rank in range(1, 16)]
    expected += [("2023-10-02", 1, "b17", 17), ("2023-10-02", 2, "new", None)]
    assert_rows(top_brands_df, [*expected, ("2023-10-04", 1, "b17", None)])


def test_brand_switching_pairs_all_brands_of_consecutive_purchases(spark):
    purchases = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "c")]
    events_df = make_dataframe(
        spark, [make_event(day(n), "purchase", brand=brand) for n, brand in purchases]
    )
    expected = [("a", "a", 1, 0.5), ("a", "c", 1, 0.5), ("b", "a", 1, 1.0)]
    assert_rows(
        brands.compute_brand_switching(events_df).drop("category_code"), expected
    )


def test_median_gap_averages_middle_values_for_even_count(spark):
    days_by_user = {1: (1, 1, 2, 4), 2: (1, 6, 26), 3: (9, 9)}
    events = [
        make_event(day(n), "purchase", user_id=user_id)
        for user_id, days in days_by_user.items()
        for n in days
    ]
    repeat_purchases_df = categories.compute_repeat_purchases(
        make_dataframe(spark, events)
    )
    assert_rows(repeat_purchases_df, [("garden.hoses", 3, 2, 2 / 3, 3.5)])


def test_category_rollup_counts_distinct_users_per_level(spark):
    events = [
        make_event(category_code="a..b."),
        make_event(kind="purchase", category_code="a.c"),
    ]
    events += [make_event(category_code="a", user_id=2), make_event(category_code="..")]
    expected = [
        ("a", None, 1, 3, 1, 2),
        ("a.b", "a", 2, 1, 0, 1),
        ("a.c", "a", 2, 1, 1, 1),
    ]
    assert_rows(
        categories.roll_up_category_tree(make_dataframe(spark, events)), expected
    )


def test_funnel_steps_with_equal_timestamps_count_as_ordered(spark):
    # Each journey is (view days, cart days, purchase days, expected carted, expected purchased).
    journeys = {
        "all at once": ([1], [1], [1], 1, 1),
        "cart too early": ([2], [1], [3], 0, 0),
        "purchase too early": ([1], [3], [2], 1, 0),
        "only the last cart fits": ([2], [1, 3], [3], 1, 1),
        "only a middle cart fits": ([2], [1, 2, 3], [2], 1, 1),
        "carts on either side": ([2], [1, 4], [3], 1, 0),
    }
    events = [make_event(kind="cart", category_code="never viewed")] + [
        make_event(day(n), event_type, category_code=name, user_session=name)
        for name, journey in journeys.items()
        for event_type, days in zip(("view", "cart", "purchase"), journey)
        for n in days
    ]
    funnel_df = funnels.ordered_funnel(make_dataframe(spark, events)).drop(
        *funnels.FUNNEL_RATES
    )
    assert_rows(
        funnel_df, [(name, 1, *journey[3:]) for name, journey in journeys.items()]
    )


def test_journey_uses_min_category_code_of_its_views(spark):
    events = [make_event(category_code=code) for code in ("é", "z", None)]
    events += [
        make_event(kind="cart", category_code="a"),
        make_event(product_id=2, category_code=None),
    ]
    expected = [("z", 1, 1, 0, 1.0, 0.0), (None, 1, 0, 0, 0.0, None)]
    assert_rows(funnels.ordered_funnel(make_dataframe(spark, events)), expected)


def test_cart_is_abandoned_at_exactly_24_hours(spark):
    carts = {1: day(2), 2: day(2, 1e-6), 3: day(1), 4: day(1)}
    purchases = {3: day(1), 4: day(1, -1e-6)}
    events = [
        make_event(timestamp, "cart", product_id=product_id)
        for product_id, timestamp in carts.items()
    ]
    events += [
        make_event(timestamp, "purchase", product_id=product_id)
        for product_id, timestamp in purchases.items()
    ]
    abandoned_df = funnels.find_abandoned_carts(
        make_dataframe(spark, [*events, make_event(day(3))])
    )
    assert_rows(abandoned_df, [(1, 1, day(2), 1, 10.0), (1, 4, day(1), 1, 10.0)])


def test_views_before_purchase_includes_view_at_first_purchase_time(spark):
    views = [(0.25, "s"), (0.25, "s"), (5, None), (10, "t"), (10.000001, "u")]
    events = [
        make_event(day(1, seconds), user_session=session) for seconds, session in views
    ]
    events += [make_event(day(1, seconds), "purchase") for seconds in (10, 20)]
    events += [make_event(day(1), "purchase", product_id=2)]
    expected = [(1, 1, day(1, 10), 4, 2, 9, 0), (1, 2, day(1), 0, 0, None, None)]
    assert_rows(funnels.views_before_purchase(make_dataframe(spark, events)), expected)


def test_delay_on_bucket_boundary_falls_in_next_bucket(spark):
    delays = (-0.001, 0, 59.999, 60, 3600, 86400)
    feed = [
        make_delivery(i, "2023-11-01 10:00:00", delay=delay)
        for i, delay in enumerate(delays)
    ]
    lateness_df = health.compute_feed_lateness(
        make_dataframe(spark, feed, schema.RAW_DELIVERIES)
    )
    expected = [
        ("early", 1, 0, -0.001),
        ("under_1m", 2, 2, 59.999),
        ("under_1h", 1, 1, 60.0),
    ]
    expected += [("under_1d", 1, 1, 3600.0), ("day_or_more", 1, 1, 86400.0)]
    assert_rows(lateness_df.drop("received_date"), expected)


def test_profile_distinguishes_blank_from_null_but_not_signed_zeros(spark):
    values = [(0.0, ""), (-0.0, " "), (NAN, None), (NAN, None), (NAN, None)]
    profile_df = health.profile_columns(
        make_dataframe(spark, [make_event(price=p, brand=b) for p, b in values])
    )
    filtered_df = profile_df.filter("column_name IN ('price', 'brand')")
    assert_rows(filtered_df, [("price", 5, 0, 2, 3), ("brand", 5, 3, 2, 1)])


def test_duplicate_measurement_is_invalid_regardless_of_duration(spark):
    measurements = [(1, "local_df", 1.0), (1, "local_sql", 0.0), (2, "other", 1.0)]
    invalid_df = diagnostics.find_invalid_measurements(
        timings(spark, *measurements, *[(1, "hosted_df", None)] * 2)
    )
    expected = [("local_sql", "unusable", 1), ("hosted_df", "repeated", 2)]
    assert_rows(
        invalid_df.drop("run_id", "analysis"), [*expected, ("hosted_sql", "missing", 0)]
    )


def test_ratio_of_exactly_one_is_not_a_speedup(spark):
    local = [
        (run_id, "local_df", seconds)
        for run_id, seconds in enumerate((0.5, 1.0, 4.0, 8.0, 0.0))
    ]
    hosted = [(run_id, "hosted_df", 1.0) for run_id in range(5)]
    summary_df = diagnostics.summarize_speedups(timings(spark, *local, *hosted))
    assert_rows(summary_df, [("trend", "speedup_local_to_hosted_df", 4, 2, 2.0, 2.5)])
