"""Rewrite an event table to compact its files or erase the IDs of inactive users.

The output is written to a separate path and its row count is validated against the source, which
is never modified. An interrupted job is therefore safe to rerun. Once it completes, the table's
owner can point readers at the new path and drop the old one.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from shoptrail import filesystem, schema, scratch
from shoptrail.functions.clock import DAY, seconds_between
from shoptrail.functions.events import all_not_null
from shoptrail.operators.joins import apply_bloom_filter, lookup_join
from shoptrail.operators.skew import hash_row_location
from shoptrail.session import overriding
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.tables import read_events, read_table

log = logging.getLogger(__name__)

COMPACT_FILES = 16
RETENTION_DAYS = 14

# Use 10x Spark's default sample size to keep file sizes within a few percent of each other.
_RANGE_SAMPLING_SETTINGS = {
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "1000"
}
# Only the DataSource V2 Parquet reader can compute a count from file footers alone.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class CompactionStats(NamedTuple):
    """The row count and the file counts before and after a compaction."""

    rows: int
    files_before: int
    files_after: int


class ErasureStats(NamedTuple):
    """Counts of users, sessions and rows affected by an erasure. Contains no identifiers."""

    users: int
    sessions: int
    rows: int


def _read_all_columns(spark: SparkSession, table: str) -> DataFrame:
    """Read the events, including any columns outside the event schema."""
    extra_fields = spark.read.parquet(table).drop(*schema.EVENT_COLUMNS).schema
    return read_table(spark, table, StructType([*schema.EVENTS, *extra_fields]))


def _write_and_verify_count(df: DataFrame, table: str, output: str) -> int:
    """Write ``df`` to ``output`` and raise if its row count differs from that of ``table``."""
    spark = df.sparkSession
    if filesystem.is_within(spark, table, output) or filesystem.is_within(
        spark, output, table
    ):
        raise ValueError(
            f"The new version at {output} must lie apart from the table at {table}."
        )
    with overriding(spark, _AGGREGATE_PUSHDOWN_SETTINGS):
        output_count = replace_table(df, output).count()
        source_count = read_events(spark, table).count()
    if output_count != source_count:
        raise RuntimeError(
            f"{table} has {source_count} rows, but its new version {output_count}."
        )
    return output_count


def _file_count(spark: SparkSession, table: str) -> int:
    return spark.read.load(table, format="binaryFile", recursiveFileLookup=True).count()


def compact(
    spark: SparkSession, table: str, output: str, files: int = COMPACT_FILES
) -> CompactionStats:
    """Compact the events into at most ``files`` evenly sized files, sorted by product and time.

    A hash of each row's source location breaks ties, so even heavily duplicated keys are spread
    across partitions.
    """
    sort_keys = ("product_id", "event_time")
    events = _read_all_columns(spark, table).withColumn(
        "stored_at", hash_row_location()
    )
    sorted_events = events.repartitionByRange(
        files, *sort_keys, "stored_at"
    ).sortWithinPartitions(*sort_keys)
    with overriding(spark, _RANGE_SAMPLING_SETTINGS):
        row_count = _write_and_verify_count(
            sorted_events.drop("stored_at"), table, output
        )
    stats = CompactionStats(
        row_count, _file_count(spark, table), _file_count(spark, output)
    )
    log.info("Compacted %d events from %d files into %d", *stats)
    return stats


def read_with_file_numbers(spark: SparkSession, compacted: str) -> DataFrame:
    """Read a compacted table, adding the 1-based index of each row's file as ``file_no``."""
    file_names = [
        name
        for name in filesystem.list_child_names(spark, compacted)
        if name.endswith(".parquet")
    ]
    file_no = array_position(lit(file_names), col("_metadata.file_name")).cast("int")
    return read_events(spark, compacted).withColumn("file_no", file_no)


def _observe_non_null_count(
    df: DataFrame, column: Column | str
) -> tuple[DataFrame, Observation]:
    """Attach an observation of the column's non-null ``count``, available after the write."""
    observation = Observation()
    return df.observe(observation, count(column).alias("count")), observation


def erase_inactive_users(
    spark: SparkSession, table: str, output: str, retention_days: float = RETENTION_DAYS
) -> ErasureStats:
    """Copy the events, nulling the IDs of users inactive in the table's last ``retention_days``.

    Their session tokens are nulled in every row, since a shared token could link the rows to
    another account. No rows are dropped, so counts by product, brand, category or day are
    unchanged.
    """
    events = _read_all_columns(spark, table)
    # Keep null user IDs for now, so the same scan and shuffle also yield the latest event time.
    user_activity = events.groupBy("user_id").agg(
        F.max("event_time").alias("last_seen")
    )
    idle_seconds = seconds_between(
        "last_seen", user_activity.agg(F.max("last_seen")).scalar()
    )
    inactive_users = user_activity.filter(
        isnull("last_seen") | (idle_seconds > retention_days * DAY)
    )
    erase_flag = lit(True)
    inactive_users, user_observation = _observe_non_null_count(
        inactive_users.select("user_id", erase_flag.alias("by_user")), "user_id"
    )
    with scratch.materialized(inactive_users, "users") as materialized_users:
        users_to_erase = materialized_users.filter(all_not_null("user_id"))
        tokens = apply_bloom_filter(
            events.filter(all_not_null("user_session")), users_to_erase, ["user_id"]
        )
        tokens = lookup_join(
            tokens.select("user_id", "user_session").distinct(),
            users_to_erase,
            ["user_id"],
        )
        tokens = tokens.select(
            "user_session", erase_flag.alias("by_session")
        ).distinct()
        tokens, session_observation = _observe_non_null_count(tokens, "user_session")
        with scratch.materialized(tokens, "sessions") as sessions_to_erase:
            flagged = lookup_join(events, users_to_erase, ["user_id"], "left")
            flagged = lookup_join(flagged, sessions_to_erase, ["user_session"], "left")
            flagged, row_observation = _observe_non_null_count(
                flagged, coalesce("by_user", "by_session")
            )
            redacted = flagged.withColumns(
                {
                    "user_id": when(isnull("by_user"), col("user_id")),
                    "user_session": when(isnull("by_session"), col("user_session")),
                }
            )
            row_count = _write_and_verify_count(
                redacted.select(*events.columns), table, output
            )
    observations = (user_observation, session_observation, row_observation)
    stats = ErasureStats(
        *(row_count and observation.get["count"] for observation in observations)
    )
    log.info("Erased %d users and %d sessions from %d events", *stats)
    return stats
