"""Pivot benchmark timings by implementation and compute their ratios."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shoptrail import schema, scratch
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.reshaping import pivot_wide, union_tagged, with_ratios
from shoptrail.sinks.csv_files import write_csv_file, write_csv_folder
from shoptrail.sources.csv_files import find_existing_sources, read_csv

log = logging.getLogger(__name__)

IMPLEMENTATIONS = ("hosted_df", "hosted_sql", "local_df", "local_sql")

# Maps each ratio column to its (numerator, denominator) columns.
RATIOS = {
    "speedup_local_to_hosted_df": ("local_df", "hosted_df"),
    "speedup_local_to_hosted_sql": ("local_sql", "hosted_sql"),
    "ratio_local_df_to_sql": ("local_df", "local_sql"),
    "ratio_hosted_df_to_sql": ("hosted_df", "hosted_sql"),
}

DISPLAY_DECIMALS = 3
ROW_KEY = ("run_id", "analysis")


class Comparison(NamedTuple):
    """The pivoted table of valid runs and the ``run_id`` of each rejected run."""

    table: DataFrame
    rejected_runs: DataFrame


def export_sources(
    timings: DataFrame, output_dir: str, labels: Sequence[str]
) -> dict[str, str]:
    """Write one CSV source per implementation that has rows; return the paths for all labels."""
    selected = timings.filter(col("implementation").isin(*labels))
    columns = [*schema.MANY_RUN_TIMINGS.names, "implementation"]
    write_csv_folder(selected.select(*columns), output_dir, split_by="implementation")
    return {label: f"{output_dir}/implementation={label}" for label in labels}


def load_sources(
    spark: SparkSession,
    paths: Mapping[str, str],
    columns: StructType = schema.MANY_RUN_TIMINGS,
) -> DataFrame:
    """Union the existing CSV sources, tagging each row with its label in ``implementation``."""
    existing_paths = find_existing_sources(spark, paths)
    source_dfs = {
        label: read_csv(spark, path, columns) for label, path in existing_paths.items()
    }
    return union_tagged(source_dfs, "implementation")


def compare_runs(
    timings: DataFrame, labels: Sequence[str] = IMPLEMENTATIONS
) -> Comparison:
    """Pivot to one row per run and analysis, with a column per label and the available ratios.

    If an implementation has duplicate timings for an analysis, the whole run is rejected because
    it is ambiguous which measurement to compare.
    """
    pivoted = scratch.materialize(
        pivot_wide(timings, ROW_KEY, "implementation", "seconds", sorted(labels)),
        "timings",
    )
    rejected_runs = pivoted.filter("repeated").select("run_id").distinct()
    valid_runs = lookup_join(pivoted, rejected_runs, ["run_id"], "left_anti").drop(
        "repeated"
    )
    return Comparison(with_ratios(valid_runs, RATIOS), rejected_runs)


def publish_comparison(
    spark: SparkSession, paths: Mapping[str, str], output: str
) -> DataFrame:
    """Compare CSV sources of ``run_id, analysis, seconds``; return the published table.

    The table goes to the CSV folder ``output``, sorted by run and analysis, and the rejected runs
    to ``<output>_rejected_runs``. A rerun replaces both.
    """
    existing_paths = find_existing_sources(spark, paths)
    table, rejected_runs = compare_runs(
        load_sources(spark, existing_paths), list(existing_paths)
    )
    write_csv_folder(table.orderBy(*ROW_KEY), output)
    report_dir = f"{output.rstrip('/')}_rejected_runs"
    write_csv_folder(rejected_runs.orderBy("run_id"), report_dir)
    if rejected_count := rejected_runs.count():
        log.warning(
            "%d runs were rejected for a repeated cell; see %s",
            rejected_count,
            report_dir,
        )
    return read_csv(spark, output, table.schema)


def publish_single_run(
    spark: SparkSession, paths: Mapping[str, str], output: str
) -> DataFrame:
    """Compare the ``analysis, seconds`` files that publishing the reports leaves behind.

    The table goes to the CSV file ``output`` and is returned. A repeated cell is an error.
    """
    existing_paths = find_existing_sources(spark, paths)
    timings = load_sources(spark, existing_paths, schema.SINGLE_RUN_TIMINGS)
    pivoted = pivot_wide(
        timings, ["analysis"], "implementation", "seconds", sorted(existing_paths)
    )
    if duplicate := pivoted.filter("repeated").first():
        raise ValueError(
            f"A source lists the analysis {duplicate.analysis!r} more than once."
        )
    table = with_ratios(pivoted.drop("repeated"), RATIOS)
    write_csv_file(table, output, ["analysis"])
    return read_csv(spark, output, table.schema)


def with_all_columns(table: DataFrame) -> DataFrame:
    """Align the comparison to the full schema, with nulls for missing sources and their ratios."""
    metric_columns = [
        col(name) if name in table.columns else lit(None).cast("double").alias(name)
        for name in (*IMPLEMENTATIONS, *RATIOS)
    ]
    return table.select(*ROW_KEY, *metric_columns)
