"""Maintenance jobs for the ``shop_events`` and ``event_feed`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shoptrail import scratch
from shoptrail.functions.clock import HOUR, time_bucket
from shoptrail.functions.events import PURCHASE, count_event_type
from shoptrail.maintenance import drift, event_tables, health, rewrites
from shoptrail.maintenance.summaries import (
    DailyCounts,
    ProductCatalog,
    IncrementalSummary,
)
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.feed import split_by_arrival_time
from shoptrail.sources.tables import (
    event_feed,
    read_events,
    shop_events,
    with_parsed_time,
)

FEED_BATCHES = 2


def event_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts and skew for each column of the stored events."""
    return health.profile_columns(shop_events(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices at least 10x above or below their product's median, with purchase counts."""
    return health.find_price_outliers(shop_events(spark, data_dir))


def product_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with conflicting categories or brands, which split them across report rows."""
    return health.find_attribute_conflicts(shop_events(spark, data_dir))


def feed_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and duplicate deliveries to help determine when daily counts are final."""
    return health.compute_feed_lateness(event_feed(spark, data_dir))


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's daily drift from the stored events to detect tracking changes."""
    return drift.compute_feed_drift(
        shop_events(spark, data_dir), event_feed(spark, data_dir)
    )


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated events with their occurrence counts."""
    deduplicated = event_tables.deduplicate(shop_events(spark, data_dir))
    return replace_table(
        deduplicated, scratch.new_scratch_path(spark, "distinct-events")
    )


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events for a deterministic 10% sample of users and return per-user counts."""
    sample = event_tables.sample_by_user(shop_events(spark, data_dir))
    written = replace_table(sample, scratch.new_scratch_path(spark, "user-sample"))
    return written.groupBy("user_id").agg(
        count("*").alias("event_count"), count_event_type(PURCHASE)
    )


def merge_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a copy of the stored events, inserting only new events."""
    table = event_tables.DeduplicatedEventTable(
        spark, scratch.new_scratch_path(spark, "merged-events")
    )
    table.build(shop_events(spark, data_dir))
    table.add(with_parsed_time(event_feed(spark, data_dir)))
    return table.read()


def backfill_day_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the events by date, backfill from the feed, and report changes per partition."""
    table = event_tables.DatePartitionedEventTable(
        spark, scratch.new_scratch_path(spark, "day-folders")
    )
    table.build(shop_events(spark, data_dir))
    table.add(with_parsed_time(event_feed(spark, data_dir)))
    return table.changes()


def compact_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact stored events and hourly feed files into 16 evenly sized files sorted by product."""
    feed = with_parsed_time(event_feed(spark, data_dir))
    hourly_feed = feed.withColumn("hour", time_bucket("received_at", HOUR)).hint(
        "rebalance", "hour"
    )
    output_path = scratch.new_scratch_path(spark, "compacted-events")
    with scratch.temporary_folder(spark, "scattered-events") as staging_path:
        hourly_feed.drop("delivery_id", "received_at").write.parquet(
            staging_path, partitionBy="hour"
        )
        shop_events(spark, data_dir).write.parquet(f"{staging_path}/hour=earlier")
        rewrites.compact(spark, staging_path, output_path)
    return rewrites.read_with_file_numbers(spark, output_path)


def erase_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the IDs and session tokens of users inactive for 14 days from a copy of the events."""
    output_path = scratch.new_scratch_path(spark, "erased-events")
    with scratch.temporary_folder(spark, "stored-events") as staging_path:
        shop_events(spark, data_dir).write.parquet(staging_path)
        rewrites.erase_inactive_users(spark, staging_path, output_path)
    return read_events(spark, output_path)


def _upsert_feed_batches(
    summary: IncrementalSummary, spark: SparkSession, data_dir: str
) -> DataFrame:
    summary.build(shop_events(spark, data_dir))
    for batch_id, batch in enumerate(
        split_by_arrival_time(event_feed(spark, data_dir), FEED_BATCHES)
    ):
        summary.apply(batch, batch_id)
    return summary.read()


def upsert_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events by day, type and product, then upsert the feed in batches."""
    return _upsert_feed_batches(
        DailyCounts(spark, scratch.new_scratch_path(spark, "daily-counts")),
        spark,
        data_dir,
    )


def upsert_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product catalog from the stored events, then upsert the feed in batches."""
    return _upsert_feed_batches(
        ProductCatalog(spark, scratch.new_scratch_path(spark, "catalog")),
        spark,
        data_dir,
    )
