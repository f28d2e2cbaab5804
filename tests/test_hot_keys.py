"""Test that skew handling preserves results and distributes hot keys across tasks."""

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from shoptrail import catalog, scratch
from shoptrail.analytics import customers, products
from shoptrail.operators import skew
from shoptrail.operators.joins import apply_bloom_filter, with_group_totals
from tests.comparing import assert_matches_sql, assert_rows, get_query_plan
from tests.made_up import INFINITY, NAN, at, make_event, make_dataframe, table


@pytest.mark.parametrize(
    "name",
    [
        "session_paths",
        "category_transitions",
        "also_viewed_products",
        "views_before_purchase",
        "ordered_funnel",
        "product_price_history",
    ],
)
def test_result_is_independent_of_skew_split(spark, awkward_shop, any_skew, name):
    result = catalog.queries()[name](spark, awkward_shop)
    assert_matches_sql(result, awkward_shop, catalog.get_duckdb_statements()[name])


def test_price_history_ignores_duplicate_and_invalid_rows(spark, any_skew):
    first, second, third, fourth = (
        at(f"2023-10-01 12:{minute}") for minute in (10, 11, 19, 20)
    )
    observations = [
        (first, 5.0),
        (first, 4.0),
        (second, 4.0),
        (second, 5.0),
        (third, 4.0),
        (fourth, 5.0),
    ]
    rows = [make_event(time, price=price) for time, price in observations * 2] + [
        make_event(first, product_id=2)
    ]
    invalid_rows = [
        make_event(third, price=price) for price in (None, NAN, INFINITY, 0.0)
    ]
    invalid_rows += [make_event(None), make_event(product_id=None)] * 9

    expected = [
        (1, 1, 5.0, first, third),
        (1, 2, 4.0, third, fourth),
        (1, 3, 5.0, fourth, None),
    ]
    expected.append((2, 1, 10.0, first, None))
    assert_rows(
        products.build_price_history(make_dataframe(spark, rows + invalid_rows)),
        expected,
    )
    assert_rows(products.build_price_history(make_dataframe(spark, invalid_rows)), [])


@pytest.mark.parametrize(
    ("most_hot_keys", "job_of_small_key"),
    [(2, "ordinary"), (1, "hot")],
    ids=["few", "too_many"],
)
def test_skew_split_never_routes_hot_keys_to_ordinary_job(
    spark, monkeypatch, most_hot_keys, job_of_small_key
):
    monkeypatch.setattr(skew, "MOST_ORDINARY_ROWS", 2)
    monkeypatch.setattr(skew, "MOST_HOT_KEYS", most_hot_keys)
    df = table(spark, "key STRING", [("a",)] * 2 + [("b",)] * 3 + [(None,)] * 3)

    def make_job(name):
        return lambda subset_df: subset_df.groupBy(
            "key", lit(name).alias("job")
        ).count()

    result = skew.apply_with_skew_split(
        df, ["key"], ordinary=make_job("ordinary"), hot=make_job("hot")
    )
    assert_rows(result, [("a", job_of_small_key, 2), ("b", "hot", 3), (None, "hot", 3)])


def test_group_totals_distribute_hot_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10kb"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10kb")
    session.conf.set("spark.sql.shuffle.partitions", 40)
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = session.range(0, 90_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("load")
    )

    joined_df = with_group_totals(df, ["key"], count("*").alias("size"))
    result = joined_df.withColumn("task", spark_partition_id())
    hot_key_rows = result.toPandas().query("key == 0")

    assert set(hot_key_rows["size"]) == {30_000}
    assert hot_key_rows["task"].nunique() >= 4, get_query_plan(result)


def test_salted_lookup_join_distributes_hot_key_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    lookup_df = session.range(90_000).select(
        col("id").alias("key"), (-col("id")).alias("fact")
    )

    joined_df = skew.salted_lookup_join(
        session.range(90_000).select(key, "id"), lookup_df, ["key"]
    )
    result = joined_df.withColumn("task", spark_partition_id()).toPandas()

    assert len(result) == 90_000 and (result["fact"] == -result["key"]).all()
    assert result.query("key == 0")["task"].value_counts().max() < 30_000 / 6


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(300_000)
    filtered_df = apply_bloom_filter(df, df.filter("id % 3 = 0"), ["id"])
    true_positives, total = filtered_df.agg(
        count_if(col("id") % 3 == 0), count("*")
    ).first()
    assert true_positives == 100_000 and total < 100_100


def test_crawler_anti_join_runs_once_for_all_five_reports(
    spark, small_shop, monkeypatch
):
    materialize, plans = scratch.materialize, []

    def record_plan_and_materialize(df, purpose):
        plans.append(get_query_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(scratch, "materialize", record_plan_and_materialize)
    plans.append(
        get_query_plan(catalog.queries()["reports_without_crawlers"](spark, small_shop))
    )
    assert "".join(plans).count("Join type: LeftAnti") == 1


@pytest.mark.parametrize(
    "most_broadcast", [0, 10], ids=["many_crawlers", "few_crawlers"]
)
def test_excludes_only_crawler_events(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(customers, "MOST_BROADCAST_CRAWLERS", most_broadcast)
    fast_buyer_events = [make_event(user_id=2)] * 20 + [
        make_event(kind="purchase", user_id=2)
    ]
    human_events = (
        fast_buyer_events
        + [make_event(user_id=3)] * 19
        + [make_event(user_id=None)] * 20
    )
    filtered_df = customers.exclude_crawlers(
        make_dataframe(spark, [make_event(user_id=1)] * 20 + human_events)
    )
    assert_rows(filtered_df, [tuple(row.values()) for row in human_events])
