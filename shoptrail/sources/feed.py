"""Read the collector's feed as a Parquet file stream, or replay an archived feed in batches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from shoptrail import filesystem, schema
from shoptrail.sources.tables import with_parsed_time


def stream_deliveries(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream deliveries from ``source_dir`` and parse their event times."""
    reader = spark.readStream.schema(schema.RAW_DELIVERIES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_parsed_time(reader.parquet(source_dir))


def estimate_tasks_per_batch(feed: DataFrame) -> int:
    """Estimate the task count needed to use every core and keep each task's input small."""
    return max(
        feed.sparkSession.sparkContext.defaultParallelism, feed.rdd.getNumPartitions()
    )


def replay_as_stream(feed: DataFrame, landing_dir: str, num_batches: int) -> DataFrame:
    """Write an archived feed to ``landing_dir`` by arrival time and replay it in micro-batches."""
    spark = feed.sparkSession
    num_partitions = num_batches * estimate_tasks_per_batch(feed)
    partitioned = feed.repartitionByRange(num_partitions, "received_at", "delivery_id")
    partitioned.write.parquet(landing_dir)
    num_files = filesystem.count(spark, f"{landing_dir}/*.parquet")
    return stream_deliveries(spark, landing_dir, math.ceil(num_files / num_batches))


def split_by_arrival_time(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split an archived feed into equal arrival-time intervals and parse the event times."""
    arrival_micros = unix_micros("received_at")
    first, last = feed.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    if first is None:
        return []
    interval = (last - first) // num_batches + 1
    bounds = [
        timestamp_micros(lit(first + i * interval)) for i in range(num_batches + 1)
    ]
    received_at = col("received_at")
    return [
        with_parsed_time(feed.filter((received_at >= start) & (received_at < end)))
        for start, end in zip(bounds, bounds[1:])
    ]
