"""Readers for raw exports: CSV files with headers, usually gzipped, discovered recursively.

An export is either a single file, identified by its path relative to the input directory, or an
``export=<hash>`` directory of volumes that each repeat the header, named in a sidecar table.
Spark infers the codec from the extension, so gzip files must end in ``.gz``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    from_csv,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    url_decode,
)
from pyspark.sql.types import StringType, StructType

from shoptrail import filesystem, schema, scratch
from shoptrail.operators.counting import checksum
from shoptrail.operators.joins import lookup_join
from shoptrail.sources.tables import read_table_or_empty

HEADER = ",".join(schema.EVENT_COLUMNS)
FILE_URI = "_metadata.file_path"
NAMES_TABLE = "_archive/names"

# The parser fails the whole file if any line has more than maxColumns fields.
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE", "maxColumns": "1000000"}
_FILE_READ_OPTIONS = {"header": True, "recursiveFileLookup": True}
_VOLUME_PATH_PATTERN = r"^export=([0-9a-f]{64})/volume=[^/]+/[^/]+$"

Paths = str | list[str]


def _relative_file_path(spark: SparkSession, path: str) -> Column:
    """Return each row's file path relative to the base of ``path`` (a file, directory or glob)."""
    root = rf"^[^/]*(//[^/]*)?(/[^/]+){{{filesystem.folder_depth(spark, path)}}}/"
    return url_decode(replace(regexp_replace(FILE_URI, root, ""), lit("+"), lit("%2B")))


def read_raw_events(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one row per data line, leaving ``event_time`` as a string.

    Blank lines and each file's first line are skipped, and fields are mapped by position. Malformed
    lines are kept: missing, empty or unparseable fields become null, and extra fields are dropped.
    """
    return spark.read.csv(
        paths, schema.RAW_EVENTS, **_FILE_READ_OPTIONS, **_CSV_OPTIONS
    )


def read_data_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the same lines as :func:`read_raw_events` into an unparsed ``line`` column.

    The separator and quote characters are line terminators, so they never occur within a line.
    """
    return spark.read.csv(
        paths, "line STRING", sep="\r", quote="\n", **_FILE_READ_OPTIONS
    )


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its parsed fields, matching :func:`read_raw_events`."""
    # from_csv treats U+FFFF as a record terminator and leaks the remainder into the next row.
    terminator = lit("\uffff")
    placeholder = lit("<\r>")
    record = replace("line", terminator, placeholder)
    parsed = lines.withColumn(
        "line", from_csv(record, schema.RAW_EVENTS.toDDL(), _CSV_OPTIONS)
    )
    string_columns = [
        field.name for field in schema.RAW_EVENTS if field.dataType == StringType()
    ]
    restored = {name: replace(name, placeholder, terminator) for name in string_columns}
    return parsed.select("line.*", "*").drop("line").withColumns(restored)


def _list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    return spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)


def export_bytes(spark: SparkSession, paths: Paths) -> tuple[int, int]:
    """Return the total and maximum file size under ``paths``, in bytes."""
    total, largest = (
        _list_files(spark, paths).agg(F.sum("length"), F.max("length")).first()
    )
    return total or 0, largest or 0


def _file_metadata_fingerprint() -> Column:
    """Return an aggregate checksum that changes when a file is added, moved or rewritten."""
    return checksum("path", "length", "modificationTime").alias("stamp")


def compute_exports_fingerprint(spark: SparkSession, paths: Paths) -> str:
    """Fingerprint the paths, sizes and modification times of all files under ``paths``."""
    return _list_files(spark, paths).agg(_file_metadata_fingerprint()).first().stamp


def list_exports(spark: SparkSession, path: str) -> DataFrame:
    """List each export's ``file_name``, ``stamp`` and ``files`` (path, URI) without reading it."""
    columns = StructType.fromDDL("export STRING, file_name STRING")
    export_names = read_table_or_empty(
        spark, f"{path}/{NAMES_TABLE}", columns
    ).distinct()
    export_hash = nullif(regexp_extract("below", _VOLUME_PATH_PATTERN, 1), lit(""))
    return (
        _list_files(spark, path)
        .withColumns({"uri": col(FILE_URI), "below": _relative_file_path(spark, path)})
        .withColumn("export", export_hash)
        .join(export_names, "export", "left")
        .groupBy(coalesce("file_name", "export", "below").alias("file_name"))
        .agg(
            _file_metadata_fingerprint(),
            collect_list(struct("path", "uri")).alias("files"),
        )
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Lines are numbered within each file block, then offset by the line count of the preceding
    blocks. This avoids sorting a file or moving it into a single partition.
    """
    lines = scratch.materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            _relative_file_path(spark, path).alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        ),
        "lines",
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("block")
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn(
            "shift", F.sum("lines").over(cumulative_window) - col("last_serial")
        )
    )
    return lookup_join(lines, block_offsets, ["file_name", "block"]).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )
