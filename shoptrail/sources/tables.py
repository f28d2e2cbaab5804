"""Read Parquet tables by path, or by name from ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shoptrail import filesystem, schema
from shoptrail.functions.clock import parse_utc_time


def read_table(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Read the declared columns of a Parquet table, failing fast if any are missing.

    Timestamps stored without a time zone are read as UTC.
    """
    actual_columns = spark.read.parquet(path).columns
    missing = [name for name in columns.names if name not in actual_columns]
    if missing:
        raise ValueError(f"The table at {path} lacks the columns {', '.join(missing)}.")
    return spark.read.schema(columns).parquet(path).select(*columns.names)


def read_table_or_empty(
    spark: SparkSession, path: str, columns: StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not filesystem.exists(spark, path):
        return spark.createDataFrame([], columns).limit(0)
    return spark.read.schema(columns).parquet(path).select(*columns.names)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed event table at ``path``."""
    return read_table(spark, path, schema.EVENTS)


def with_parsed_time(raw_events: DataFrame) -> DataFrame:
    """Parse the ``event_time`` string of exported or delivered events into a timestamp."""
    return raw_events.withColumn("event_time", parse_utc_time(col("event_time")))


def _read_named_table(
    spark: SparkSession, data_dir: str, name: str, columns: StructType
) -> DataFrame:
    return spark.read.schema(columns).parquet(f"{data_dir}/{name}.parquet")


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop events, one row per logged action."""
    return _read_named_table(spark, data_dir, "shop_events", schema.EVENTS)


def app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events from the shop's app, which has its own sessions and no abuse filter."""
    return _read_named_table(spark, data_dir, "app_events", schema.EVENTS)


def event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collector's raw deliveries, leaving ``event_time`` as a string."""
    return _read_named_table(spark, data_dir, "event_feed", schema.RAW_DELIVERIES)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of raw export files, one row per line."""
    return _read_named_table(spark, data_dir, "export_lines", schema.EXPORT_LINES)


def run_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the duration of each analysis per benchmark run and implementation."""
    return _read_named_table(spark, data_dir, "run_timings", schema.TAGGED_TIMINGS)
