"""Test that jobs minimize shuffles and scale their partition count with the input size."""

import pytest

from shoptrail import catalog, scratch
from shoptrail.operators import tasks
from tests.comparing import assert_rows, get_query_plan, to_rows
from tests.made_up import make_event, write_data_folder


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the query plan of each intermediate table written during a test."""
    original_write = scratch._write_and_read
    plans = []

    def write_spy(df, path):
        plans.append(get_query_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_write_and_read", write_spy)
    return plans


def assert_partitions_scale_with_rows(
    spark, monkeypatch, query_name: str, data_dir: str
) -> None:
    """Assert that the query scales beyond two shuffle partitions at ten rows per task."""
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    sc.setLocalProperty("spark.jobGroup.id", query_name)
    try:
        catalog.queries()[query_name](session, data_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query_name))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= 16


@pytest.fixture(scope="module")
def tiny_shop(tmp_path_factory) -> str:
    """Create a data directory with 200 synthetic events across ten sessions."""
    rows = [
        make_event(
            kind="view" if i % 19 else "cart",
            product_id=i % 31,
            user_id=i // 20,
            user_session=str(i // 20),
        )
        for i in range(200)
    ]
    return write_data_folder(tmp_path_factory.mktemp("tiny"), shop_events=rows)


def test_session_scoring_scans_events_once(spark, tiny_shop, stored_plans):
    catalog.queries()["unusual_sessions"](spark, tiny_shop)
    assert "".join(stored_plans).count("shop_events.parquet") == 1
    assert "Expand" not in "".join(stored_plans)


def test_session_scores_are_unaffected_by_skew_handling(
    spark, awkward_shop, monkeypatch
):
    query = catalog.queries()["unusual_sessions"]
    expected = to_rows(query(spark, awkward_shop))
    monkeypatch.setattr("shoptrail.operators.skew.MOST_ORDINARY_ROWS", 8)
    monkeypatch.setattr("shoptrail.operators.skew.MOST_BROADCAST_FACTS", 0)
    assert_rows(query(spark, awkward_shop), expected)


def test_price_changes_are_computed_once_with_one_shuffle(
    spark, tiny_shop, stored_plans
):
    catalog.queries()["product_price_history"](spark, tiny_shop)
    (plan,) = [plan for plan in stored_plans if "shop_events.parquet" in plan]
    assert plan.count(") Exchange") == plan.count(") Sort") == 1


def test_cart_history_partitions_scale_with_rows(spark, monkeypatch, tiny_shop):
    assert_partitions_scale_with_rows(
        spark, monkeypatch, "predict_cart_purchase", tiny_shop
    )


def test_activity_cube_partitions_scale_with_rows(spark, monkeypatch, tiny_shop):
    assert_partitions_scale_with_rows(spark, monkeypatch, "activity_cube", tiny_shop)


def test_also_viewed_partitions_scale_with_product_pairs(spark, monkeypatch, tiny_shop):
    assert_partitions_scale_with_rows(
        spark, monkeypatch, "also_viewed_products", tiny_shop
    )


def test_session_with_any_app_event_is_flagged_in_app(spark, tmp_path, any_skew):
    shop_rows = [
        make_event(user_session=session_id)
        for session_id in ["shop", None, *["both"] * 9]
    ]
    app_rows = [
        make_event(user_session=session_id)
        for session_id in ("app", "app", "both", None)
    ]
    data_dir = write_data_folder(tmp_path, shop_events=shop_rows, app_events=app_rows)
    result = catalog.queries()["unusual_sessions_with_app"](spark, data_dir)
    expected = [("shop", False), ("both", True), ("app", True)]
    assert_rows(result.select("user_session", "in_app"), expected)
    assert "app_events.parquet" not in get_query_plan(result)


def test_pagerank_iterations_do_not_shuffle_edges(
    spark, monkeypatch, tmp_path, stored_plans
):
    monkeypatch.setattr("shoptrail.graph.links.MOST_BROADCAST_NODES", 10)
    events = [make_event(product_id=i, user_session=str(i // 2)) for i in range(30)]
    catalog.queries()["product_pagerank"](
        spark, write_data_folder(tmp_path, shop_events=events)
    )
    iteration_plans = [
        plan for plan in stored_plans if "pagerank-edges" in plan and "Join" in plan
    ]
    assert iteration_plans and all(
        "BroadcastHashJoin" in plan for plan in iteration_plans
    )
    assert not any(
        "REPARTITION" in plan or "SortMergeJoin" in plan for plan in iteration_plans
    )


def test_embeddings_use_tiled_join_above_broadcast_threshold(
    spark, monkeypatch, tiny_shop
):
    query = catalog.queries()["product_embeddings"]
    broadcast_rows = to_rows(query(spark, tiny_shop))
    expected = {
        product: pytest.approx(embedding) for product, _, embedding in broadcast_rows
    }
    monkeypatch.setattr("shoptrail.graph.links.MOST_BROADCAST_NODES", 0)
    monkeypatch.setattr("shoptrail.graph.links.TILE_NODES", 8)
    result = query(spark, tiny_shop)
    assert "ShuffledHashJoin" in get_query_plan(
        result
    ) and "hashpartitioning(src" not in get_query_plan(result)
    assert (
        expected
        and {product: embedding for product, _, embedding in to_rows(result)}
        == expected
    )


def test_department_vote_partitions_scale_with_rows(spark, monkeypatch, tiny_shop):
    assert_partitions_scale_with_rows(
        spark, monkeypatch, "predict_product_department", tiny_shop
    )
