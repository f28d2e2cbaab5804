"""Tests for incremental table maintenance with late, duplicate and interrupted batches."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from shoptrail import catalog, filesystem, schema
from shoptrail.maintenance.event_tables import (
    DatePartitionedEventTable,
    DeduplicatedEventTable,
    sample_by_user,
)
from shoptrail.maintenance.summaries import DailyCounts, ProductCatalog
from shoptrail.sinks import layers
from shoptrail.sinks.tables import PartitionedTable
from shoptrail.sources.tables import with_parsed_time
from tests.comparing import query_duckdb, assert_rows, to_rows
from tests.interruptions import get_parquet_mtimes, stopping
from tests.made_up import at, make_delivery, make_event, make_dataframe

FIRST, SECOND, THIRD = (f"2023-10-0{day} 12:00:00" for day in (1, 2, 3))


def make_parsed_deliveries(spark, *rows: dict):
    return with_parsed_time(make_dataframe(spark, list(rows), schema.RAW_DELIVERIES))


@pytest.mark.parametrize(
    "most_hashes", [0, 100], ids=["large_batches", "small_batches"]
)
def test_overlapping_merges_add_each_new_event_once(
    spark, tmp_path, monkeypatch, most_hashes
):
    monkeypatch.setattr(
        "shoptrail.maintenance.event_tables.MOST_BROADCAST_HASHES", most_hashes
    )
    table = DeduplicatedEventTable(spark, str(tmp_path))
    table.build(make_dataframe(spark, [make_event(FIRST, brand=None, price=0.0)] * 2))
    replayed_row = make_delivery(1, FIRST, brand=None, price=-0.0)
    new_row = make_delivery(2, SECOND)
    bad_time_row = make_delivery(3, SECOND, event_time="soon")
    for batch in (
        [replayed_row, new_row],
        [new_row, bad_time_row, bad_time_row | {"event_time": None}],
        [bad_time_row],
    ):
        table.add(make_parsed_deliveries(spark, *batch))
    expected = [(at(FIRST), "stored")] * 2 + [(at(SECOND), "feed"), (None, "feed")]
    assert_rows(table.read().select("event_time", "origin"), expected)


def test_backfill_preserves_existing_files_and_is_idempotent(spark, tmp_path):
    table = DatePartitionedEventTable(spark, str(tmp_path))
    table.build(make_dataframe(spark, [make_event(FIRST), make_event(SECOND)]))
    initial_mtimes = get_parquet_mtimes(tmp_path)
    feed = [
        make_delivery(1, SECOND),
        make_delivery(2, SECOND),
        make_delivery(3, THIRD, event_time=None),
    ]

    table.add(make_parsed_deliveries(spark, feed[0]))
    table.add(make_parsed_deliveries(spark, *feed))
    backfilled_mtimes = get_parquet_mtimes(tmp_path)
    table.add(make_parsed_deliveries(spark, *feed))

    assert (
        initial_mtimes.items()
        < backfilled_mtimes.items()
        == get_parquet_mtimes(tmp_path).items()
    )
    assert not any(
        "2023-10-01" in str(path)
        for path in backfilled_mtimes.keys() - initial_mtimes.keys()
    )
    expected = [
        ("2023-10-01", 1, 0, 1, "untouched"),
        ("2023-10-02", 1, 2, 3, "extended"),
    ]
    assert_rows(table.changes(), [*expected, (None, 0, 1, 1, "created")])


@pytest.mark.parametrize("kind", [DeduplicatedEventTable, DatePartitionedEventTable])
def test_append_does_not_commit_orphaned_files_from_failed_append(
    spark, tmp_path, kind
):
    table = kind(spark, str(tmp_path))
    batch = make_parsed_deliveries(spark, make_delivery(1, SECOND))
    table.build(make_dataframe(spark, [make_event(FIRST)]))
    table.add(batch)
    # Simulate a crash between task commit and job commit, which leaves the output in _temporary.
    committed_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202310020000_0001_m_000000"
    )
    committed_task_dir.mkdir(parents=True)
    (tmp_path / "event_date=2023-10-02").rename(
        committed_task_dir / "event_date=2023-10-02"
    )

    table.add(batch)

    assert_rows(table.read().select("event_time"), [(at(FIRST),), (at(SECOND),)])


@pytest.mark.parametrize(
    "stop",
    [
        (filesystem, "touch"),
        (PartitionedTable, "replace_partitions"),
        (filesystem, "touch", 2),
    ],
    ids=["while_staging", "before_replacing", "after_replacing"],
)
def test_interrupted_upsert_is_applied_exactly_once_on_retry(spark, tmp_path, stop):
    summary = DailyCounts(spark, str(tmp_path))
    counts = PartitionedTable(spark, str(tmp_path), summary.COLUMNS)
    counts.replace(
        summary.summarize(
            make_dataframe(spark, [make_event(FIRST), make_event(SECOND)])
        )
    )
    first_day_mtimes = get_parquet_mtimes(tmp_path / "event_date=2023-10-01")
    batch = summary.summarize(
        make_dataframe(
            spark, [make_event(SECOND), make_event(None, None, product_id=None)]
        )
    )

    with stopping(*stop):
        counts.upsert(batch, "monday", summary.combine)
    counts.upsert(batch, "monday", summary.combine)
    counts.upsert(batch, "monday", summary.combine)

    expected = [
        ("2023-10-01", "view", 1, 1),
        ("2023-10-02", "view", 1, 2),
        (None, None, None, 1),
    ]
    assert_rows(counts.read(), expected)
    assert (
        first_day_mtimes
        and get_parquet_mtimes(tmp_path / "event_date=2023-10-01") == first_day_mtimes
    )


def test_batches_apply_exactly_once_across_failures_replays_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layers, "LAYERS_PER_MERGE", 2)
    counts = DailyCounts(spark, str(tmp_path))
    batch = make_dataframe(spark, [make_event(FIRST)])
    counts.build(batch)
    for batch_id in range(1, 6):
        with stopping(filesystem, "touch"):
            counts.apply(batch, batch_id)
        assert_rows(counts.read(), [("2023-10-01", "view", 1, batch_id)])
        counts.apply(batch, batch_id)
    counts.apply(batch, 2)
    assert_rows(counts.read(), [("2023-10-01", "view", 1, 6)])

    counts.build(batch)
    counts.apply(batch, 2)
    assert_rows(counts.read(), [("2023-10-01", "view", 1, 2)])


def test_reusing_batch_id_for_different_events_raises(spark, tmp_path):
    counts = DailyCounts(spark, str(tmp_path))
    counts.apply(make_dataframe(spark, [make_event(FIRST)]), "latest")
    with pytest.raises(
        ValueError, match="already has a batch 'latest' with other rows"
    ):
        counts.apply(make_dataframe(spark, [make_event(SECOND)]), "latest")


@pytest.mark.parametrize("kind", [DailyCounts, ProductCatalog])
def test_small_batch_writes_only_its_own_rows(spark, tmp_path, kind):
    summary = kind(spark, str(tmp_path))
    summary.build(
        make_dataframe(
            spark,
            [make_event(FIRST, product_id=product_id) for product_id in range(20_000)],
        )
    )
    initial_mtimes = get_parquet_mtimes(tmp_path)

    summary.apply(
        make_dataframe(
            spark,
            [make_event(FIRST, product_id=product_id) for product_id in range(10)],
        ),
        1,
    )

    written_files = get_parquet_mtimes(tmp_path).items() - initial_mtimes.items()
    assert sum(pq.read_metadata(path).num_rows for path, _ in written_files) == 10
    assert summary.read().count() == 20_000


def test_late_event_fills_nulls_without_overwriting_newer_values(spark, tmp_path):
    products = ProductCatalog(spark, str(tmp_path))
    products.build(make_dataframe(spark, [make_event(SECOND, brand=None, price=20.0)]))
    products.apply(
        make_dataframe(
            spark, [make_event(THIRD, category_code="new", brand=None, price=-1.0)]
        ),
        1,
    )
    products.apply(
        make_dataframe(
            spark, [make_event(FIRST, category_code="old", brand="old", price=5.0)]
        ),
        2,
    )
    assert_rows(products.read(), [(1, 1, "new", "old", 20.0, at(FIRST), at(THIRD))])


@pytest.mark.parametrize("shop", ["awkward_shop", "large_shop"])
def test_sample_contains_full_histories_for_ten_percent_of_users(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    user_counts_sql = """
        SELECT user_id, count(*), count(*) FILTER (event_type = 'purchase')
        FROM shop_events WHERE user_id IS NOT NULL GROUP BY ALL"""
    population = to_rows(query_duckdb(data_dir, user_counts_sql))
    sample = to_rows(catalog.queries()["sample_users"](spark, data_dir))
    assert Counter(sample) <= Counter(population)
    assert (
        abs(len(sample) - len(population) / 10) <= 1.2 * math.sqrt(len(population)) + 1
    )


def test_sampling_depends_only_on_user_id_and_seed(spark):
    def sample_user_ids(num_users: int, seed: int) -> set[int]:
        events = spark.range(num_users).select(col("id").alias("user_id"))
        return {user_id for (user_id,) in to_rows(sample_by_user(events, seed=seed))}

    assert sample_user_ids(500, seed=1) == sample_user_ids(2000, seed=1) & set(
        range(500)
    )
    assert sample_user_ids(500, seed=1) != sample_user_ids(500, seed=2)
