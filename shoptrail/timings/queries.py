"""Timing comparison queries over the ``run_timings`` table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail import scratch
from shoptrail.operators.reshaping import rounded
from shoptrail.sources.tables import run_timings
from shoptrail.timings import comparison, diagnostics
from shoptrail.timings.comparison import IMPLEMENTATIONS


def _export_timing_sources(
    spark: SparkSession, data_dir: str, labels: Sequence[str]
) -> dict[str, str]:
    export_dir = scratch.new_scratch_path(spark, "timing-sources")
    return comparison.export_sources(run_timings(spark, data_dir), export_dir, labels)


def load_tagged_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the timing files of all implementations, including archived timings if present."""
    sources = _export_timing_sources(spark, data_dir, [*IMPLEMENTATIONS, "archived_df"])
    return comparison.load_sources(spark, sources)


def compare_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a comparison table of timings and speedups for the four implementations."""
    sources = _export_timing_sources(spark, data_dir, IMPLEMENTATIONS)
    output_path = f"{scratch.new_scratch_path(spark, 'comparison')}/table"
    return comparison.with_all_columns(
        comparison.publish_comparison(spark, sources, output_path)
    )


def compare_timings_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare timings, excluding hosted SQL and the ratios that depend on it."""
    implementations = ["local_df", "local_sql", "hosted_df"]
    return comparison.compare_runs(run_timings(spark, data_dir), implementations).table


def compare_timings_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comparison rounded to three decimal places for display."""
    comparison_df = comparison.compare_runs(run_timings(spark, data_dir)).table
    return rounded(comparison_df, comparison.DISPLAY_DECIMALS)


def timing_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate or invalid measurements."""
    return diagnostics.find_invalid_measurements(run_timings(spark, data_dir))


def speedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each speedup across all runs to limit the effect of a single noisy run."""
    return diagnostics.summarize_speedups(run_timings(spark, data_dir))
