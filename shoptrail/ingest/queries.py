"""Ingest jobs over the exports archived in the ``export_lines`` table of a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from shoptrail import scratch
from shoptrail.ingest import conversion, new_files, validation
from shoptrail.sinks.exports import restore_exports
from shoptrail.sources.tables import export_lines, read_events

# Split very large exports so that no single task has to compress, decompress or write one.
LINES_PER_VOLUME = 1_000_000
SIZE_BASED_FILE_OPTIONS = {"raw_bytes_per_file": conversion.RAW_BYTES_PER_FILE}


def _stage_exports(spark: SparkSession, data_dir: str) -> str:
    work_dir = scratch.new_scratch_path(spark, "ingest")
    lines = export_lines(spark, data_dir)
    restore_exports(lines, f"{work_dir}/raw", LINES_PER_VOLUME, with_names=False)
    return work_dir


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the gzip CSV exports to a typed Parquet event table and return its rows."""
    work_dir = _stage_exports(spark, data_dir)
    conversion.convert_exports(
        spark, f"{work_dir}/raw", f"{work_dir}/events", **SIZE_BASED_FILE_OPTIONS
    )
    return read_events(spark, f"{work_dir}/events")


def raw_files_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the gzip CSV exports, publish the five reports and return the report rows."""
    work_dir = _stage_exports(spark, data_dir)
    paths = (f"{work_dir}/raw", f"{work_dir}/events", f"{work_dir}/results")
    return conversion.convert_and_publish_reports(
        spark, *paths, **SIZE_BASED_FILE_OPTIONS
    )


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's header validity, anomalous lines and time range for pre-load review."""
    return validation.audit_files(export_lines(spark, data_dir))


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid export lines, quarantine invalid ones, and return each line's verdict."""
    work_dir = scratch.new_scratch_path(spark, "ingest")
    lines = export_lines(spark, data_dir)
    return validation.load_with_quarantine(
        lines, f"{work_dir}/events", f"{work_dir}/quarantine"
    )


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports incrementally in two batches and return row counts per export."""
    work_dir = scratch.new_scratch_path(spark, "ingest")
    lines = export_lines(spark, data_dir)
    in_first_batch = xxhash64("file_name") < 0
    for batch in (lines.filter(in_first_batch), lines.filter(~in_first_batch)):
        restore_exports(batch, f"{work_dir}/landing", LINES_PER_VOLUME)
        new_files.load_new_exports(spark, f"{work_dir}/landing", f"{work_dir}/events")
    return new_files.count_rows_per_export(spark, f"{work_dir}/events")
