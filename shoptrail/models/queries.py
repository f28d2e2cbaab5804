"""Entry points that run the models on the events stored in a data directory.

Models that predict future behavior train on events before the UTC date ``cutoff``, leaving events
from that date onward as a holdout set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.models import (
    cart_purchase,
    departments,
    embeddings,
    forecast,
    oddness,
    recommendations,
    returning_users,
    segments,
)
from shoptrail.sources.tables import app_events, shop_events

CUTOFF = "2023-10-25"


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Recommend the top ten unseen products for each user."""
    return recommendations.recommend_products(shop_events(spark, data_dir), cutoff)


def predict_cart_purchase(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict, at add-to-cart time, the probability that the product is purchased within a day."""
    return cart_purchase.predict_cart_purchase(shop_events(spark, data_dir), cutoff)


def predict_returning_users(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict the probability that each existing user returns in the next week."""
    return returning_users.predict_returning_users(shop_events(spark, data_dir), cutoff)


def forecast_category_activity(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Forecast daily event counts per category for the next week."""
    return forecast.forecast_category_activity(shop_events(spark, data_dir), cutoff)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by browsing, cart and purchase activity."""
    return segments.segment_users(shop_events(spark, data_dir))


def predict_product_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a top-level category for every product, including those with no category code."""
    return departments.predict_departments(shop_events(spark, data_dir))


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product embeddings in which substitute products are close together."""
    return embeddings.product_embeddings(shop_events(spark, data_dir))


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's anomaly score and most anomalous feature."""
    return oddness.score_sessions(shop_events(spark, data_dir))


def unusual_sessions_with_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for shop and app sessions against their combined baseline."""
    shop_df = shop_events(spark, data_dir).withColumn("in_app", lit(False))
    app_df = app_events(spark, data_dir).withColumn("in_app", lit(True))
    return oddness.score_sessions(shop_df.unionByName(app_df), flags=["in_app"])
