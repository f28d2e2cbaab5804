"""Incrementally load exports from a landing directory into an event table, exactly once.

Each load writes its events to ``load=<n>`` and its export names to a manifest in ``_loads``, then
creates a commit marker. The next run overwrites an uncommitted load, so a failure at any point
neither loses nor duplicates rows. Concurrent runs on the same table are not supported.
"""

import logging
import re
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_if,
    isnull,
    length,
    substring_index,
)

from shoptrail import filesystem, schema, scratch
from shoptrail.functions.events import PURCHASE, is_type
from shoptrail.ingest.conversion import (
    RAW_BYTES_PER_FILE,
    compute_file_count,
    read_typed_events,
)
from shoptrail.operators.counting import checksum
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.sinks.tables import PartitionedTable, replace_table
from shoptrail.sources.exports import FILE_URI, list_exports

log = logging.getLogger(__name__)

EXPORTS_PER_LOAD = 10_000

_MANIFEST_SCHEMA = "file_name STRING, stamp STRING, content STRING"


def _count_committed_loads(spark: SparkSession, table: str) -> int:
    return filesystem.count(spark, f"{table}/_finished/*")


def _read_committed(
    spark: SparkSession, table: str, path: str, schema_ddl: str
) -> DataFrame:
    loads = PartitionedTable(spark, path, f"{schema_ddl}, load INT", partition="load")
    return loads.read().filter(col("load") < _count_committed_loads(spark, table))


def read_manifest(spark: SparkSession, table: str) -> DataFrame:
    """Read the manifest: one row per loaded export, with its checksums and load ID."""
    return _read_committed(spark, table, f"{table}/_loads/exports", _MANIFEST_SCHEMA)


def read_loaded_events(spark: SparkSession, table: str) -> DataFrame:
    """Read the events of all committed loads, with their ``file_name`` and ``load``."""
    return _read_committed(
        spark, table, table, f"{schema.EVENTS.toDDL()}, file_name STRING"
    )


def _escape_glob_paths(exports: list[Row]) -> list[str]:
    paths = (file.path for export in exports for file in export.files)
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def _build_file_listing(spark: SparkSession, exports: list[Row]) -> DataFrame:
    files = [
        {"uri": file.uri, "file_name": export.file_name, "stamp": export.stamp}
        for export in exports
        for file in export.files
    ]
    return spark.createDataFrame(pa.Table.from_pylist(files))


def _file_count(raw_bytes: int) -> int:
    """Return the output file count, capped at one per megabyte to avoid small files."""
    return min(
        compute_file_count(raw_bytes, raw_bytes_per_file=RAW_BYTES_PER_FILE),
        1 + raw_bytes // 2**20,
    )


def _with_checksums(spark: SparkSession, exports: list[Row]) -> DataFrame:
    """Build a manifest entry for each export, with a checksum of its lines."""
    files = _build_file_listing(spark, exports)
    lines_by_uri = spark.read.text(_escape_glob_paths(exports)).groupBy(
        col(FILE_URI).alias("uri")
    )
    file_checksums = files.join(
        lines_by_uri.agg(checksum("value").alias("lines")), "uri", "left"
    )
    return file_checksums.groupBy("file_name", "stamp").agg(
        checksum("lines").alias("content")
    )


def _filter_new_exports(candidates: DataFrame, manifest: DataFrame) -> DataFrame:
    """Deduplicate the candidate exports and drop those already in the manifest."""
    loaded = manifest.select("file_name", col("content").alias("earlier"))
    changed = candidates.join(loaded, "file_name").filter(
        col("content") != col("earlier")
    )
    if example := changed.first():
        raise ValueError(
            f"The export {example.file_name} has changed since it was loaded."
        )
    dedup_key = concat(col("content"), substring_index("file_name", "/", -1)).alias(
        "identity"
    )
    new_exports = candidates.select("*", dedup_key).join(
        manifest.select(dedup_key), "identity", "left_anti"
    )
    new_exports = new_exports.join(loaded, "file_name", "left_anti")
    shortest_first = [length("file_name"), col("file_name")]
    return top_k_per_group(new_exports, ["identity"], shortest_first, 1).select(
        *candidates.columns
    )


def _load_batch(spark: SparkSession, exports: list[Row], table: str) -> int:
    """Load the new exports in a batch and return the number loaded."""
    load_id = _count_committed_loads(spark, table)
    with scratch.materialized(
        _with_checksums(spark, exports), "export-contents"
    ) as candidates:
        manifest_entries = _filter_new_exports(candidates, read_manifest(spark, table))
        file_names = {row.file_name for row in manifest_entries.collect()}
        if not file_names:
            return 0
        replace_table(manifest_entries, f"{table}/_loads/exports/load={load_id}")
    new_exports = [export for export in exports if export.file_name in file_names]
    events = read_typed_events(
        spark, _escape_glob_paths(new_exports), _file_count, with_uri=True
    )
    events_with_file_name = events.join(
        broadcast(_build_file_listing(spark, new_exports)), "uri", "left"
    ).drop("uri", "stamp")
    replace_table(events_with_file_name, f"{table}/load={load_id}")
    filesystem.touch(spark, f"{table}/_finished/{load_id}")
    return len(new_exports)


def load_new_exports(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    exports_per_load: int = EXPORTS_PER_LOAD,
) -> int:
    """Load all new exports in ``landing_dir`` and return the number loaded.

    An export is identified by its path relative to ``landing_dir``. One with the same base name
    and lines as a loaded export is skipped as a duplicate, regardless of its directory. Changed
    content at an already loaded path is an error. A backlog is processed in batches of
    ``exports_per_load``, which bounds both the in-memory path list and the work lost on failure.
    """
    join_keys = ["file_name", "stamp"]
    pending = list_exports(spark, landing_dir).join(
        read_manifest(spark, table), join_keys, "anti"
    )
    loaded_count = 0
    with scratch.materialized(pending, "landing") as pending:
        pending_iter = pending.orderBy(
            length("file_name"), "file_name"
        ).toLocalIterator()
        while exports := list(islice(pending_iter, exports_per_load)):
            loaded_count += _load_batch(spark, exports, table)
    log.info("Loaded %d new exports into %s", loaded_count, table)
    return loaded_count


def count_rows_per_export(spark: SparkSession, table: str) -> DataFrame:
    """Count the events, purchases and null timestamps in each loaded export."""
    counts = (
        read_loaded_events(spark, table)
        .groupBy("file_name")
        .agg(
            count("*").alias("stored_rows"),
            count_if(is_type(PURCHASE)).alias("purchase_rows"),
            count_if(isnull("event_time")).alias("untimed_rows"),
        )
    )
    exports = read_manifest(spark, table).select("file_name")
    return exports.join(counts, "file_name", "left").fillna(0)
