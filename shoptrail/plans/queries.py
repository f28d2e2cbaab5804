"""The standard reports over the ``shop_events`` table of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import scratch
from shoptrail.operators.counting import row_count
from shoptrail.plans import analyses, reconciliation
from shoptrail.plans.publishing import publish_reports
from shoptrail.plans.statements import sql_report
from shoptrail.sources.tables import shop_events


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type, such as views, carts and purchases."""
    return analyses.activity_distribution(shop_events(spark, data_dir))


def top_purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by purchase count."""
    return analyses.top_purchased_products(shop_events(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 categories by event count, across all event types."""
    return analyses.top_categories(shop_events(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 brands by event count, across all event types."""
    return analyses.top_brands(shop_events(spark, data_dir))


def daily_purchase_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per UTC day."""
    return analyses.daily_purchase_trend(shop_events(spark, data_dir))


def activity_distribution_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type using Spark SQL."""
    return sql_report(shop_events(spark, data_dir), analyses.activity_distribution)


def top_purchased_products_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by purchase count using Spark SQL."""
    return sql_report(shop_events(spark, data_dir), analyses.top_purchased_products)


def top_categories_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 categories by event count using Spark SQL."""
    return sql_report(shop_events(spark, data_dir), analyses.top_categories)


def top_brands_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 brands by event count using Spark SQL."""
    return sql_report(shop_events(spark, data_dir), analyses.top_brands)


def daily_purchase_trend_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per UTC day using Spark SQL."""
    return sql_report(shop_events(spark, data_dir), analyses.daily_purchase_trend)


def event_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of the event table."""
    return row_count(shop_events(spark, data_dir))


def run_all_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five reports as CSV files and return their rows."""
    results_dir = f"{scratch.new_scratch_path(spark, 'reports')}/results"
    return publish_reports(shop_events(spark, data_dir), results_dir, form="dataframe")


def run_all_analyses_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five reports using Spark SQL and return their rows."""
    results_dir = f"{scratch.new_scratch_path(spark, 'reports')}/results"
    return publish_reports(shop_events(spark, data_dir), results_dir, form="sql")


def analysis_parity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the DataFrame and SQL implementations of each report return the same rows."""
    return reconciliation.check_analysis_parity(shop_events(spark, data_dir))


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events each report includes, drops through its limit or filters out."""
    return reconciliation.compute_report_coverage(shop_events(spark, data_dir))
