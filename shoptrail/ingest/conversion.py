"""Convert raw exports to Parquet once, so queries avoid repeated decompression and CSV parsing."""

import logging
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, spark_partition_id

from shoptrail import filesystem
from shoptrail.plans.publishing import publish_reports
from shoptrail.sinks.tables import replace_table
from shoptrail.sources import exports
from shoptrail.sources.tables import read_events, with_parsed_time

log = logging.getLogger(__name__)

DEFAULT_FILE_COUNT = 16
RAW_BYTES_PER_FILE = 256 * 2**20
SMALL_EXPORT_BYTES = 8 * 2**20
HANDS_PER_FILE = 256
# Approximate gzip-compressed size of one line.
RAW_BYTES_PER_ROW = 40


def compute_file_count(
    raw_bytes: int, files: int | None = None, raw_bytes_per_file: int | None = None
) -> int:
    """Return ``files`` (default 16), increased as needed to stay within ``raw_bytes_per_file``."""
    min_files = math.ceil(raw_bytes / raw_bytes_per_file) if raw_bytes_per_file else 0
    return max(files or DEFAULT_FILE_COUNT, min_files)


def _repartition_round_robin(
    scan_df: DataFrame, partitions: int, raw_bytes: int
) -> DataFrame:
    """Repartition a direct file scan round-robin, deterministically across task retries.

    ``repartition`` would first sort all of a file's rows in the single task that reads it. With
    many partitions, rows are assigned in chunks to avoid tiny shuffle blocks.
    """
    chunk_size = 1
    if partitions > HANDS_PER_FILE:
        chunk_size += raw_bytes // (RAW_BYTES_PER_ROW * HANDS_PER_FILE * partitions)
    chunk_id = expr(f"monotonically_increasing_id() DIV {chunk_size}")
    partition_id = pmod(chunk_id + F.hash(spark_partition_id()), partitions).cast("int")
    return (
        scan_df.withColumn("_turn", partition_id)
        .repartitionById(partitions, "_turn")
        .drop("_turn")
    )


def read_typed_events(
    spark: SparkSession,
    paths: exports.Paths,
    files_for: Callable[[int], int],
    with_uri: bool = False,
) -> DataFrame:
    """Read exports as typed events partitioned for writing, optionally with the source ``uri``.

    Rows are spread evenly over ``files_for(raw bytes)`` partitions regardless of file size skew.
    Each partition is sorted by type and time, so a scan for purchases can skip pages of views.
    Gzip files are not splittable, so if one would cause a straggler, the read only decompresses
    and parsing is deferred until after the shuffle.
    """
    total_bytes, max_file_bytes = exports.export_bytes(spark, paths)
    defer_parsing = max_file_bytes > max(
        SMALL_EXPORT_BYTES, total_bytes / spark.sparkContext.defaultParallelism
    )
    raw_df = (exports.read_data_lines if defer_parsing else exports.read_raw_events)(
        spark, paths
    )
    if with_uri:
        raw_df = raw_df.withColumn("uri", col(exports.FILE_URI))
    raw_df = _repartition_round_robin(raw_df, files_for(total_bytes), total_bytes)
    events = with_parsed_time(
        exports.parse_data_lines(raw_df) if defer_parsing else raw_df
    )
    return events.sortWithinPartitions("event_type", "event_time")


def convert_exports(
    spark: SparkSession,
    raw: str,
    table: str,
    files: int | None = None,
    raw_bytes_per_file: int | None = None,
) -> int:
    """Overwrite ``table`` with typed events from the exports at ``raw`` and return its row count.

    Writes ``files`` evenly sized Parquet files (default 16). Pass ``raw_bytes_per_file`` to scale
    the file count with input size, so large exports do not underutilize the cluster. The row count
    is taken from the written table.
    """
    if filesystem.is_within(spark, raw, table):
        raise ValueError(
            f"Replacing the table at {table} would destroy the exports at {raw}."
        )
    events = read_typed_events(
        spark, raw, lambda size: compute_file_count(size, files, raw_bytes_per_file)
    )
    row_count = replace_table(events, table).count()
    log.info("Stored %d events in %s", row_count, table)
    return row_count


def convert_and_publish_reports(
    spark: SparkSession,
    raw: str,
    table: str,
    results: str,
    files: int | None = None,
    raw_bytes_per_file: int | None = None,
) -> DataFrame:
    """Convert the exports, publish the five reports and return the report rows.

    A successful conversion writes a marker that fingerprints the exports' paths, sizes and
    modification times. A rerun skips conversion if the marker exists, and otherwise rebuilds the
    table.
    """
    marker = f"{table}/_CONVERTED_{exports.compute_exports_fingerprint(spark, raw)}"
    if filesystem.exists(spark, marker):
        log.info("Reusing the events in %s", table)
    else:
        convert_exports(spark, raw, table, files, raw_bytes_per_file)
        filesystem.touch(spark, marker)
    return publish_reports(read_events(spark, table), results)
