"""The five standard analyses as Spark SQL over a view of the events."""

from pyspark.sql import DataFrame

from shoptrail.plans import analyses
from shoptrail.plans.analyses import Analysis

DEFAULT_VIEW = "shoptrail_events"

STATEMENTS = {
    analyses.activity_distribution: """
        SELECT event_type, count(*) AS event_count
        FROM IDENTIFIER(:view)
        GROUP BY ALL
        ORDER BY event_count DESC, event_type NULLS FIRST
    """,
    analyses.top_purchased_products: """
        SELECT product_id, count(*) AS purchase_count
        FROM IDENTIFIER(:view)
        WHERE event_type = 'purchase'
        GROUP BY ALL
        ORDER BY purchase_count DESC, product_id NULLS FIRST
        LIMIT :places
    """,
    analyses.top_categories: """
        SELECT category_code, count(*) AS interaction_count
        FROM IDENTIFIER(:view)
        WHERE category_code IS NOT NULL
        GROUP BY ALL
        ORDER BY interaction_count DESC, category_code
        LIMIT :places
    """,
    analyses.top_brands: """
        SELECT brand, count(*) AS interaction_count
        FROM IDENTIFIER(:view)
        WHERE brand IS NOT NULL
        GROUP BY ALL
        ORDER BY interaction_count DESC, brand
        LIMIT :places
    """,
    analyses.daily_purchase_trend: """
        WITH utc_days AS (
            SELECT int(floor(unix_seconds(event_time) / 86400)) AS day, count(*) AS purchase_count
            FROM IDENTIFIER(:view)
            WHERE event_type = 'purchase'
            GROUP BY ALL
        )
        SELECT string(date_from_unix_date(day)) AS event_date, purchase_count
        FROM utc_days
        ORDER BY event_date NULLS FIRST
    """,
}


def sql_report(
    events: DataFrame, analysis: Analysis, view: str = DEFAULT_VIEW
) -> DataFrame:
    """Register the events as the temporary view ``view`` and build one report from it."""
    events.createOrReplaceTempView(view)
    query_params = {"view": view, "places": analysis.limit}
    return events.sparkSession.sql(STATEMENTS[analysis], args=query_params)


def sql_reports(
    events: DataFrame, view: str = DEFAULT_VIEW
) -> dict[Analysis, DataFrame]:
    """Build the five reports with Spark SQL."""
    return {analysis: sql_report(events, analysis, view) for analysis in STATEMENTS}
