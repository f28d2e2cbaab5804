"""Run the streaming jobs by replaying the archived ``event_feed`` table in a data directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail import scratch
from shoptrail.sources.feed import replay_as_stream, estimate_tasks_per_batch
from shoptrail.sources.tables import event_feed, shop_events
from shoptrail.streaming.alerts import RecordLowPrices
from shoptrail.streaming.counters import DailyPurchaseTrend, HourlyActivity
from shoptrail.streaming.events import DistinctEvents, TypedDeliveries
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.journeys import CartConversions, UserVisits
from shoptrail.streaming.rankings import Leaderboards, TrendingProducts

REPLAY_BATCHES = 3


def _replay(
    spark: SparkSession, data_dir: str, job_factory: Callable[..., StreamJob]
) -> DataFrame:
    feed = event_feed(spark, data_dir)
    work_dir = scratch.new_scratch_path(spark, "replay")
    job = job_factory(spark, f"{work_dir}/output", f"{work_dir}/progress")
    deliveries = replay_as_stream(feed, f"{work_dir}/landing", REPLAY_BATCHES)
    job.run(deliveries, partitions=estimate_tasks_per_batch(feed))
    return job.read()


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming delivery to a typed table exactly once."""
    return _replay(spark, data_dir, TypedDeliveries)


def stream_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming events across all batches."""
    return _replay(spark, data_dir, DistinctEvents)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts by event type and write late deliveries to a side output."""
    return _replay(spark, data_dir, HourlyActivity)


def stream_daily_purchase_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily purchase counts, updating past days when purchases arrive late."""
    return _replay(spark, data_dir, DailyPurchaseTrend)


def stream_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain leaderboards of the top products, categories and brands."""
    return _replay(spark, data_dir, Leaderboards)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten products by interaction count in each six-hour sliding window."""
    return _replay(spark, data_dir, TrendingProducts)


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events into user visits, extending and merging them on out-of-order events."""
    return _replay(spark, data_dir, UserVisits)


def stream_cart_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming cart events to purchases in the following hour."""
    return _replay(spark, data_dir, CartConversions)


def stream_record_low_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming price below the product's historical minimum."""
    return _replay(
        spark, data_dir, partial(RecordLowPrices, history=shop_events(spark, data_dir))
    )
