"""Test that streaming results are consistent across restarts, replays and out-of-order events."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest

from shoptrail import schema
from shoptrail.sinks.layers import LayeredTable
from shoptrail.sources.feed import stream_deliveries
from shoptrail.streaming.alerts import RecordLowPrices
from shoptrail.streaming.counters import DailyPurchaseTrend, HourlyActivity
from shoptrail.streaming.events import DistinctEvents, TypedDeliveries
from shoptrail.streaming.journeys import CartConversions, UserVisits
from shoptrail.streaming.rankings import Leaderboards, TrendingProducts
from tests.comparing import assert_rows
from tests.interruptions import get_parquet_mtimes, stopping
from tests.made_up import (
    NAN,
    at,
    make_delivery,
    make_event,
    make_dataframe,
    write_parquet,
)

JOBS = {
    "stream_ingest_events": TypedDeliveries,
    "stream_deduplicate_events": DistinctEvents,
    "stream_hourly_activity": HourlyActivity,
    "stream_daily_purchase_trend": DailyPurchaseTrend,
    "stream_leaderboards": Leaderboards,
    "stream_trending_products": TrendingProducts,
    "stream_user_visits": UserVisits,
    "stream_cart_conversions": CartConversions,
    "stream_record_low_prices": RecordLowPrices,
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes deliveries to a new landing file and runs a new job instance."""

    def write_and_run(make_job, *deliveries: dict):
        landing_dir = tmp_path / "landing"
        file_path = landing_dir / f"{len(get_parquet_mtimes(landing_dir))}.parquet"
        write_parquet(file_path, list(deliveries), schema.RAW_DELIVERIES)
        job = make_job(spark, str(tmp_path / "output"), str(tmp_path / "progress"))
        job.run(stream_deliveries(spark, str(landing_dir), files_per_batch=1))
        return job

    return write_and_run


def test_late_event_merges_two_visits_after_failure_recovery(run):
    start = "2023-11-01 23:20:00"
    end = "2023-11-02 00:20:00"
    assert (
        run(UserVisits, make_delivery(1, start), make_delivery(2, end)).read().count()
        == 2
    )
    with stopping(LayeredTable, "_checksum"):
        run(
            UserVisits,
            make_delivery(3, "2023-11-01 23:50:00", "purchase", delay=900_000),
        )
    assert_rows(run(UserVisits).read(), [(1, at(start), at(end), 3, 1)])


@pytest.mark.parametrize("make_job", [UserVisits, CartConversions, RecordLowPrices])
def test_incremental_batch_writes_only_changed_rows(spark, run, tmp_path, make_job):
    def make_cart_deliveries(ids: range) -> list[dict]:
        event_time = "2023-11-01 10:00:00"
        return [
            make_delivery(i, event_time, "cart", user_id=i % 5000, price=1.0 + i % 5000)
            for i in ids
        ]

    if make_job is RecordLowPrices:
        make_job = partial(
            RecordLowPrices, history=make_dataframe(spark, [make_event(price=1e6)])
        )
    run(make_job, *make_cart_deliveries(range(5000)))
    mtimes_before = get_parquet_mtimes(tmp_path / "output")

    run(make_job, *make_cart_deliveries(range(5000, 5010)))

    written_files = (
        get_parquet_mtimes(tmp_path / "output").items() - mtimes_before.items()
    )
    assert sum(pq.read_metadata(path).num_rows for path, _ in written_files) == 10


@pytest.mark.parametrize("make_job", [UserVisits, DistinctEvents])
def test_rejects_mismatched_output_and_checkpoint(spark, run, tmp_path, make_job):
    job = run(make_job, make_delivery(1, "2023-11-01 10:00:00"))
    stream_df = stream_deliveries(spark, str(tmp_path / "landing"))
    other_dir = str(tmp_path / "other")
    for job_dirs in ((job.output, other_dir), (other_dir, job.progress)):
        with pytest.raises(ValueError, match="is not the output of the stream"):
            make_job(spark, *job_dirs).run(stream_df)
    assert job.read().count() == 1


def test_late_purchase_overwrites_only_its_date_partition(run, tmp_path):
    days = ("2023-11-01", "2023-11-02")
    day1_purchase, day2_purchase = (
        make_delivery(1, f"{day} 10:00:00", "purchase") for day in days
    )
    run(DailyPurchaseTrend, day1_purchase, day2_purchase)
    day2_mtimes = get_parquet_mtimes(tmp_path / "output" / f"event_date={days[1]}")
    assert_rows(
        run(DailyPurchaseTrend, day1_purchase).read(), [(days[0], 2), (days[1], 1)]
    )
    assert (
        day2_mtimes
        and day2_mtimes.items() < get_parquet_mtimes(tmp_path / "output").items()
    )


def test_quarantines_late_deliveries_and_invalid_timestamps(run):
    event_time = "2023-11-01 10:59:59"
    on_time = make_delivery(1, event_time, delay=3600)
    late = make_delivery(2, event_time, delay=3600.001)
    job = run(
        HourlyActivity, on_time, late, make_delivery(3, event_time, event_time="soon")
    )
    assert_rows(job.read(), [(at("2023-11-01 10:00:00"), "view", 1, 1)])
    assert_rows(job.read_set_aside().select("delivery_id"), [(2,), (3,)])


def test_running_job_ingests_new_files_and_preserves_session_config(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    original_conf = spark.conf.getAll
    landing_dir.mkdir()
    job = DistinctEvents(spark, str(tmp_path / "output"), str(tmp_path / "progress"))
    (query,) = job.start(
        stream_deliveries(spark, str(landing_dir)), every="1 second", partitions=2
    )
    try:
        for batch_id, prices in enumerate([[0.0, 0.0], [-0.0, NAN, NAN]]):
            rows = [
                make_delivery(batch_id, "2023-11-01 10:00:00", price=price)
                for price in prices
            ]
            write_parquet(tmp_path / "next.parquet", rows, schema.RAW_DELIVERIES)
            (tmp_path / "next.parquet").rename(landing_dir / f"{batch_id}.parquet")
            query.processAllAvailable()
            assert job.read().count() == batch_id + 1
    finally:
        query.stop()
    assert len(list(tmp_path.glob("progress/events/state/0/[0-9]*"))) == 2
    assert spark.conf.getAll == original_conf
