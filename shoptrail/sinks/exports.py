"""Restore gzip export files from an archive table of their lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, floor, lit, sha2

from shoptrail.functions.csv_lines import is_blank
from shoptrail.sources.exports import HEADER, NAMES_TABLE


def _split_into_volumes(lines: DataFrame, lines_per_volume: int) -> DataFrame:
    """Assign each line a ``volume`` and add a header to each non-blank volume after the first."""
    volume_lines = lines.withColumn("volume", floor(col("line_no") / lines_per_volume))
    non_blank_volumes = volume_lines.filter(~is_blank(col("line_text"))).select(
        "export", "volume"
    )
    extra_headers = (
        non_blank_volumes.distinct()
        .withColumn("first_volume", F.min("volume").over(Window.partitionBy("export")))
        .filter(col("volume") > col("first_volume"))
        .select(
            "export",
            "volume",
            lit(None).alias("line_no"),
            lit(HEADER).alias("line_text"),
        )
    )
    return volume_lines.unionByName(extra_headers)


def restore_exports(
    lines: DataFrame,
    folder: str,
    lines_per_volume: int | None = None,
    with_names: bool = True,
) -> None:
    """Write one gzip file per ``file_name`` to ``folder``, with its lines in ``line_no`` order.

    Gzip is not splittable, so each file is written and read by one task. Set ``lines_per_volume``
    to split longer exports into volumes that each start with a header. Export folders are named by
    a hash of the file name, so any name is safe; ``with_names`` writes the original names to a
    lookup table alongside them, for jobs that report by file. Restoring an export again
    overwrites it.
    """
    export_hash = sha2("file_name", 256).alias("export")
    if with_names:
        name_lookup = (
            lines.select("file_name").distinct().select(export_hash, "file_name")
        )
        name_lookup.write.parquet(f"{folder}/{NAMES_TABLE}", mode="append")
    volume_lines = lines.select(
        export_hash, lit(0).alias("volume"), "line_no", "line_text"
    )
    if lines_per_volume:
        volume_lines = _split_into_volumes(volume_lines, lines_per_volume)
    (
        volume_lines.repartition("export", "volume")
        .sortWithinPartitions("export", "volume", asc_nulls_first("line_no"))
        .drop("line_no")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        .partitionBy("export", "volume")
        .text(folder, compression="gzip")
    )
