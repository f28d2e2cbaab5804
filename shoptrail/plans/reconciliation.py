"""Reconciliation checks for the five reports: DataFrame/SQL parity and event coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from shoptrail.operators.counting import row_count
from shoptrail.operators.reshaping import union_tagged
from shoptrail.plans.analyses import ANALYSES, Analysis
from shoptrail.plans.statements import sql_report


def _total(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def compare_implementations(
    analysis: Analysis, api_df: DataFrame, sql_df: DataFrame
) -> DataFrame:
    """Return one row with each result's row count and total, and the number of unmatched rows."""
    api_rows = col("api")
    sql_rows = col("sql")
    event_count = col(analysis.count_name)
    return (
        union_tagged({"api": api_df, "sql": sql_df}, "form")
        .groupBy(analysis.key, analysis.count_name)
        .agg(*(count_if(col("form") == form).alias(form) for form in ("api", "sql")))
        .agg(
            _total(api_rows).alias("api_rows"),
            _total(sql_rows).alias("sql_rows"),
            _total(api_rows * event_count).alias("api_total"),
            _total(sql_rows * event_count).alias("sql_total"),
            _total(F.abs(api_rows - sql_rows)).alias("differing_rows"),
        )
    )


def check_analysis_parity(events: DataFrame) -> DataFrame:
    """Compare the DataFrame and SQL implementations, returning one row per analysis."""
    comparisons = {
        analysis.label: compare_implementations(
            analysis, analysis(events), sql_report(events, analysis)
        )
        for analysis in ANALYSES
    }
    return union_tagged(comparisons, "analysis").select(
        "analysis", "api_rows", "sql_rows", "api_total", "sql_total", "differing_rows"
    )


def _count_used_and_listed(events: DataFrame, analysis: Analysis) -> DataFrame:
    """Count a report's groups, and its events before and after the limit.

    Both union branches share the same aggregation, which Spark computes once.
    """
    group_counts = analysis.groups(events)
    report = group_counts if analysis.limit is None else analysis(events)
    is_listed = col("part") == "listed"
    event_count = col(analysis.count_name)
    return union_tagged({"used": group_counts, "listed": report}, "part").agg(
        _total(when(~is_listed, event_count)).alias("used_rows"),
        _total(when(is_listed, event_count)).alias("listed_rows"),
        count_if(~is_listed).alias("group_count"),
    )


def compute_report_coverage(events: DataFrame) -> DataFrame:
    """For each analysis, count the events filtered out, reported and dropped by the limit."""
    coverage = {
        analysis.label: _count_used_and_listed(events, analysis)
        for analysis in ANALYSES
    }
    return (
        union_tagged(coverage, "analysis")
        .withColumn("table_rows", row_count(events).scalar())
        .select(
            "analysis",
            "table_rows",
            (col("table_rows") - col("used_rows")).alias("excluded_rows"),
            "listed_rows",
            (col("used_rows") - col("listed_rows")).alias("cut_rows"),
            "group_count",
        )
    )
