"""CSV writers that include a header and preserve whitespace, quotes, empty strings and nulls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from shoptrail import filesystem, scratch


def write_csv_folder(
    frame: DataFrame, folder: str, split_by: str | None = None
) -> None:
    """Write a DataFrame of any size as a folder of CSV part files, overwriting existing output.

    For a sorted DataFrame, reading the part files in name order preserves the sort. ``split_by``
    partitions the output into ``<column>=<value>`` subfolders and omits that column from the rows.
    """
    filesystem.require_replaceable(frame.sparkSession, folder)
    writer = frame.write.partitionBy(split_by) if split_by else frame.write
    writer.option("partitionOverwriteMode", "static").csv(
        folder,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_csv_file(
    report: DataFrame, path: str, order_by: Sequence[Column | str]
) -> None:
    """Write a small report as a single sorted CSV file, overwriting any existing file."""
    spark = report.sparkSession
    staging_dir = scratch.new_scratch_path(spark, "report")
    write_csv_folder(report.repartition(1).sortWithinPartitions(*order_by), staging_dir)
    filesystem.copy_file(spark, f"{staging_dir}/part-*", path)
