"""Test compaction, user erasure and the drift report against hand-computed results."""

import math

import pytest

from shoptrail import catalog, schema, scratch
from shoptrail.maintenance import rewrites
from shoptrail.maintenance.drift import compute_feed_drift
from shoptrail.sources.tables import (
    event_feed,
    read_events,
    shop_events,
    with_parsed_time,
)
from tests.comparing import assert_rows, get_query_plan, to_rows
from tests.interruptions import get_parquet_mtimes, stopping
from tests.made_up import NAN, make_delivery, make_event, make_dataframe, write_parquet

LONG_AGO = "2023-09-01 12:00:00"
LATELY = "2023-10-15 12:00:00"


@pytest.fixture
def count_plans(spark, monkeypatch) -> list[str]:
    """Capture the query plan of each ``count()`` call on a Parquet table during a test."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_count = dataframe_cls.count

    def count_spy(df):
        if "binaryFile" not in (plan := get_query_plan(df.groupBy().count())):
            plans.append(plan)
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", count_spy)
    return plans


def test_compaction_writes_balanced_sorted_files_despite_skew(spark, tmp_path):
    input_path = tmp_path / "table"
    output_path = str(tmp_path / "output")
    for file_index in range(20):
        rows = [make_event(product_id=7)] * 300 + [
            make_event(product_id=n or None) for n in range(200)
        ]
        write_parquet(input_path / f"{file_index}.parquet", rows, schema.EVENTS)
    original_mtimes = get_parquet_mtimes(input_path)

    with stopping(rewrites, "_file_count"):
        rewrites.compact(spark, str(input_path), output_path)
    assert rewrites.compact(spark, str(input_path), output_path) == (10_000, 20, 16)

    rows = (
        rewrites.read_with_file_numbers(spark, output_path)
        .toPandas()
        .fillna({"product_id": -1})
    )
    assert rows.sort_values(["file_no", "product_id"])[
        "product_id"
    ].is_monotonic_increasing
    assert sorted(set(rows["file_no"])) == list(range(1, 17))
    assert rows["file_no"].value_counts().between(500, 750).all()
    assert get_parquet_mtimes(input_path) == original_mtimes


def test_compaction_preserves_events(spark, awkward_shop):
    feed_df = with_parsed_time(event_feed(spark, awkward_shop)).select(
        *schema.EVENT_COLUMNS
    )
    compacted_df = catalog.queries()["compact_event_files"](spark, awkward_shop)
    assert_rows(
        compacted_df.drop("file_no"),
        to_rows(shop_events(spark, awkward_shop).union(feed_df)),
    )


def test_input_and_output_counts_use_aggregate_pushdown(spark, tmp_path, count_plans):
    write_parquet(tmp_path / "a" / "part-0.parquet", [make_event()], schema.EVENTS)
    original_conf = spark.conf.getAll
    rewrites.compact(spark, f"{tmp_path}/a", f"{tmp_path}/b")
    assert ["PushedAggregation: [COUNT(*)]" in plan for plan in count_plans] == [
        True,
        True,
    ]
    assert spark.conf.getAll == original_conf


def test_compaction_counts_null_rows_duplicates_and_empty_files(spark, tmp_path):
    rows = [dict.fromkeys(schema.EVENT_COLUMNS), make_event()] * 2
    write_parquet(tmp_path / "a" / "hour=1" / "part-0.parquet", rows, schema.EVENTS)
    write_parquet(tmp_path / "a" / "hour=2" / "part-0.parquet", [], schema.EVENTS)
    assert rewrites.compact(spark, f"{tmp_path}/a", f"{tmp_path}/b", files=1) == (
        4,
        2,
        1,
    )
    assert rewrites.compact(spark, f"{tmp_path}/a/hour=2", f"{tmp_path}/c") == (0, 1, 1)


@pytest.mark.parametrize(
    ("changed", "message"),
    [
        ("a", "has 2 rows, but its new version 1"),
        ("b", "has 1 rows, but its new version 2"),
    ],
)
def test_rewrite_fails_on_concurrent_append(
    spark, tmp_path, monkeypatch, changed, message
):
    write_parquet(tmp_path / "a" / "part-0.parquet", [make_event()], schema.EVENTS)
    original_replace_table = rewrites.replace_table

    def replace_then_append(df, path):
        written_df = original_replace_table(df, path)
        write_parquet(
            tmp_path / changed / "late.parquet", [make_event()], schema.EVENTS
        )
        return spark.read.schema(written_df.schema).parquet(path)

    monkeypatch.setattr(rewrites, "replace_table", replace_then_append)
    with pytest.raises(RuntimeError, match=message):
        rewrites.compact(spark, f"{tmp_path}/a", f"{tmp_path}/b")


def test_rewrite_fails_on_concurrent_column_drop(spark, tmp_path, monkeypatch):
    input_file = tmp_path / "a" / "part-0.parquet"
    write_parquet(input_file, [make_event()], schema.EVENTS)
    original_replace_table = rewrites.replace_table

    def replace_then_drop_column(df, path):
        written_df = original_replace_table(df, path)
        write_parquet(input_file, [make_event()], schema.EVENTS[:-1])
        return written_df

    monkeypatch.setattr(rewrites, "replace_table", replace_then_drop_column)
    with pytest.raises(ValueError, match="lacks the columns user_session"):
        rewrites.compact(spark, f"{tmp_path}/a", f"{tmp_path}/b")


def test_compaction_and_erasure_preserve_extra_columns(spark, tmp_path):
    write_parquet(
        tmp_path / "a" / "shop=north" / "part-0.parquet", [make_event()], schema.EVENTS
    )
    input_path, compacted_path, erased_path = (str(tmp_path / name) for name in "abc")
    rewrites.compact(spark, input_path, compacted_path)
    rewrites.erase_inactive_users(spark, compacted_path, erased_path)
    assert_rows(spark.read.parquet(erased_path), [(*make_event().values(), "north")])


@pytest.mark.parametrize("output", ["", "/table", "/table/new"])
def test_rewrite_rejects_overlapping_input_and_output_paths(spark, tmp_path, output):
    write_parquet(tmp_path / "table" / "part-0.parquet", [make_event()], schema.EVENTS)
    with pytest.raises(ValueError, match="must lie apart"):
        rewrites.compact(spark, f"{tmp_path}/table", f"{tmp_path}{output}")


def test_erasure_retains_user_active_at_cutoff_and_is_idempotent(spark, tmp_path):
    # (event time, user, session, expected user, expected session)
    rows = [
        ("2023-10-15 12:00:00", None, "shared", None, None),
        ("2023-10-01 12:00:00", 1, "own", 1, "own"),
        ("2023-09-01 12:00:00", 1, "shared", 1, None),
        ("2023-10-01 11:59:59", 2, "shared", None, None),
        (None, 3, None, None, None),
    ]
    events = [
        make_event(time, user_id=user, user_session=session_id)
        for time, user, session_id, *_ in rows
    ]
    write_parquet(tmp_path / "a" / "part-0.parquet", events, schema.EVENTS)
    input_path, erased_path, rerun_path = (str(tmp_path / name) for name in "abc")

    assert rewrites.erase_inactive_users(spark, input_path, erased_path) == (2, 1, 4)
    assert rewrites.erase_inactive_users(spark, erased_path, rerun_path) == (0, 0, 0)

    expected = [
        make_event(time, user_id=user, user_session=session_id)
        for time, *_, user, session_id in rows
    ]
    assert_rows(
        read_events(spark, rerun_path), [tuple(row.values()) for row in expected]
    )


def test_erasure_finds_and_counts_users_in_one_scan(
    spark, tmp_path, monkeypatch, count_plans
):
    original_materialized = scratch.materialized
    plans = {}

    def materialized_spy(df, purpose):
        df.collect()
        plans[purpose] = get_query_plan(df)
        return original_materialized(df, purpose)

    monkeypatch.setattr(scratch, "materialized", materialized_spy)
    events = [make_event(LATELY), make_event(LONG_AGO, user_id=2)]
    write_parquet(tmp_path / "a" / "part-0.parquet", events, schema.EVENTS)

    assert rewrites.erase_inactive_users(spark, f"{tmp_path}/a", f"{tmp_path}/b") == (
        1,
        1,
        2,
    )
    assert "ReusedExchange" in plans["users"]
    assert all("PushedAggregation: [COUNT(*)]" in plan for plan in count_plans)


@pytest.mark.parametrize("adaptive", [True, False])
@pytest.mark.parametrize(
    ("rows", "done"),
    [
        ([], (0, 0, 0)),
        ([(LATELY, 1, "a", 1, "a")], (0, 0, 0)),
        ([(LONG_AGO, None, "a", None, "a"), (LATELY, 1, "a", 1, "a")], (0, 0, 0)),
        ([(LONG_AGO, 2, None, None, None), (LATELY, 1, None, 1, None)], (1, 0, 1)),
        ([(None, 1, "a", None, None), (None, None, "b", None, "b")] * 2, (1, 1, 2)),
    ],
    ids=[
        "no_events",
        "all_active",
        "old_without_user",
        "no_sessions",
        "copies_without_time",
    ],
)
def test_erasure_handles_edge_cases(spark, tmp_path, rows, done, adaptive):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    events = [
        make_event(time, user_id=user, user_session=session_id)
        for time, user, session_id, *_ in rows
    ]
    write_parquet(tmp_path / "a" / "part-0.parquet", events, schema.EVENTS)

    assert (
        rewrites.erase_inactive_users(session, f"{tmp_path}/a", f"{tmp_path}/b") == done
    )

    expected = [
        make_event(time, user_id=user, user_session=session_id)
        for time, *_, user, session_id in rows
    ]
    assert_rows(
        read_events(spark, f"{tmp_path}/b"), [tuple(row.values()) for row in expected]
    )


def test_drift_is_zero_for_identical_and_one_for_disjoint_distributions(spark):
    baseline_df = make_dataframe(
        spark, [make_event(price=10.0, brand=None), make_event(price=-1.0)]
    )
    time = "2023-11-01 10:00:00"
    feed = [make_delivery(1, time, price=price, product_id=2) for price in (19.99, NAN)]
    report = compute_feed_drift(
        baseline_df, make_dataframe(spark, feed, schema.RAW_DELIVERIES)
    )
    expected = [
        (name, 0, 0.0, 0.0, 0.0) for name in ("event_type", "category_code", "price")
    ]
    expected.append(("product_id", 2, 0.0, 0.0, 1.0))
    expected.append(("brand", 0, 0.0, 0.5, 1.5 - 0.75 * math.log2(3)))
    assert_rows(report.drop("received_date", "row_count"), expected)
