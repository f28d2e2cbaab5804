"""Copy, merge and backfill event tables.

Merges and backfills only append rows missing from the table. They read only the date partitions
that a batch touches, never rewrite files, and are safe to rerun after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
    xxhash64,
)

from shoptrail import schema
from shoptrail.functions.clock import format_utc_date
from shoptrail.functions.events import all_not_null
from shoptrail.operators.counting import count_by
from shoptrail.schema import EVENT_COLUMNS
from shoptrail.sinks.tables import PartitionedTable

# Broadcasting this many hashes uses about 50 MB per executor.
MOST_BROADCAST_HASHES = 1_000_000


def deduplicate(events: DataFrame) -> DataFrame:
    """Deduplicate events, recording each event's occurrence count in ``copies``."""
    return count_by(events, *EVENT_COLUMNS, name="copies")


def sample_by_user(
    events: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all events for about ``fraction`` of users, deterministic by user ID and seed."""
    normalized_hash = xxhash64(lit(seed), "user_id") / 2.0**64 + 0.5
    return events.filter(all_not_null("user_id") & (normalized_hash < fraction))


def _build_date_partitioned_table(
    spark: SparkSession, path: str, extra_column_ddl: str
) -> PartitionedTable:
    schema_ddl = f"{schema.EVENTS.toDDL()}, {extra_column_ddl}, event_date STRING"
    return PartitionedTable(spark, path, schema_ddl)


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", format_utc_date())


class DeduplicatedEventTable:
    """An event table that deduplicates incoming events on insert."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = _build_date_partitioned_table(spark, path, "origin STRING")

    def build(self, events: DataFrame) -> None:
        """Initialize the table with a copy of the stored events, including duplicates."""
        self._table.replace(
            _with_event_date(events).withColumn("origin", lit("stored"))
        )

    def add(self, deliveries: DataFrame) -> None:
        """Insert events that do not match an existing row on all nine event columns.

        A union and group-by needs one shuffle and collapses duplicates map-side; an anti join
        would send all stored duplicates of an event to one task. For small batches, the row hashes
        are broadcast so that only existing rows that might match are shuffled.
        """
        incoming = _with_event_date(deliveries.select(*EVENT_COLUMNS))
        existing = self._table.read_partitions_of(incoming)
        if incoming.count() <= MOST_BROADCAST_HASHES:
            row_hash = xxhash64(*EVENT_COLUMNS)
            incoming_hashes = broadcast(incoming.select(row_hash.alias("offered_hash")))
            existing = existing.join(
                incoming_hashes, row_hash == col("offered_hash"), "left_semi"
            )
        new_events = (
            existing.unionByName(incoming, allowMissingColumns=True)
            .groupBy(*incoming.columns)
            .agg(count("origin").alias("held_copies"))
            .filter(col("held_copies") == 0)
        )
        self._table.append(new_events.withColumn("origin", lit("feed")))

    def read(self) -> DataFrame:
        """Return the events with their ``origin``: ``stored`` or ``feed``."""
        return self._table.read().drop("event_date")


class DatePartitionedEventTable:
    """An event table partitioned by UTC date that accepts every delivery, however late."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = _build_date_partitioned_table(spark, path, "delivery_id BIGINT")

    def build(self, events: DataFrame) -> None:
        """Write the stored events partitioned by date, with a null ``delivery_id``."""
        self._table.replace(
            _with_event_date(events).withColumn("delivery_id", lit(None).cast("long"))
        )

    def add(self, deliveries: DataFrame) -> None:
        """Append deliveries to their event date partitions, skipping existing delivery IDs."""
        incoming = _with_event_date(deliveries)
        existing = self._table.read_partitions_of(incoming).filter(
            all_not_null("delivery_id")
        )
        self._table.append(incoming.join(existing, "delivery_id", "left_anti"))

    def read(self) -> DataFrame:
        """Return the events with their ``delivery_id`` and ``event_date``."""
        return self._table.read()

    def changes(self) -> DataFrame:
        """Return the initial and appended row counts per partition, computed from its files."""
        rows_before = col("rows_before")
        rows_added = col("rows_added")
        change_type = (
            when(rows_before == 0, "created")
            .when(rows_added == 0, "untouched")
            .otherwise("extended")
        )
        return (
            self.read()
            .groupBy("event_date")
            .agg(
                count_if(isnull("delivery_id")).alias("rows_before"),
                count("delivery_id").alias("rows_added"),
                count("*").alias("rows_after"),
            )
            .withColumn("change", change_type)
        )
