"""Query entry points that run the additional analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import scratch
from shoptrail.analytics import (
    baskets,
    brands,
    categories,
    customers,
    funnels,
    products,
    sessions,
    sketches,
)
from shoptrail.plans.analyses import compute_reports_single_pass, union_reports
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.tables import event_feed, shop_events, with_parsed_time


def product_conversion_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who view, cart and buy each product, with conversion ratios."""
    return products.compute_conversion_ratios(shop_events(spark, data_dir))


def product_week_over_week(
    spark: SparkSession, data_dir: str, week_start: str = "2023-11-01"
) -> DataFrame:
    """Compare each product's purchases in the incoming week with the previous stored week."""
    incoming = with_parsed_time(event_feed(spark, data_dir))
    return products.compare_week_over_week(
        shop_events(spark, data_dir), incoming, week_start
    )


def product_revenue_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return products.classify_by_revenue(shop_events(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history with validity intervals."""
    return products.build_price_history(shop_events(spark, data_dir))


def cleaned_brand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all brands after normalizing their names and imputing missing values."""
    return brands.rank_normalized_brands(shop_events(spark, data_dir))


def daily_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 15 brands by event count, with their prior-day rank."""
    return brands.rank_daily_top_brands(shop_events(spark, data_dir))


def brand_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's share of events and revenue within each category."""
    return brands.compute_shares_by_category(shop_events(spark, data_dir))


def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count brand transitions between consecutive purchases in a category."""
    return brands.compute_brand_switching(shop_events(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most purchased products in each category."""
    return categories.rank_best_sellers(shop_events(spark, data_dir))


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, purchases and users at every level of the category tree."""
    return categories.roll_up_category_tree(shop_events(spark, data_dir))


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users by day, event type and category, with all subtotals."""
    return categories.activity_cube(shop_events(spark, data_dir))


def category_repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's repeat purchase rate and median days between purchases."""
    return categories.compute_repeat_purchases(shop_events(spark, data_dir))


def category_price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how the cart rate in each category responds to price changes."""
    return categories.compute_price_sensitivity(shop_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active users, plus new users, for each day."""
    return customers.count_rolling_active_users(shop_events(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and buyer counts for cohorts based on first active week."""
    return customers.compute_weekly_retention(shop_events(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(shop_events(spark, data_dir))


def crawler_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's peak event rate and flag high-rate non-buyers as crawlers."""
    return customers.crawlers(shop_events(spark, data_dir))


def reports_without_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five standard reports with crawler events excluded."""
    non_crawler_events = customers.exclude_crawlers(shop_events(spark, data_dir))
    return union_reports(compute_reports_single_pass(non_crawler_events))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its duration, activity and revenue."""
    return sessions.summarize(shop_events(spark, data_dir))


def inactivity_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, splitting on inactivity gaps over 30 minutes."""
    return sessions.visits(shop_events(spark, data_dir))


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by their sequence of view, cart and purchase events."""
    return sessions.count_session_paths(shop_events(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visitor transitions between categories, including exits."""
    return sessions.category_transitions(shop_events(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered view, cart and purchase funnel for each category."""
    return funnels.ordered_funnel(shop_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products last carted at least a day before the latest event and not bought since."""
    return funnels.find_abandoned_carts(shop_events(spark, data_dir))


def views_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view counts and time to first purchase for each user and product."""
    return funnels.views_before_purchase(shop_events(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought in the same sessions, for cross-selling."""
    return baskets.find_co_purchased_products(shop_events(spark, data_dir))


def also_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's top ten co-viewed products by Jaccard similarity."""
    return baskets.find_co_viewed_products(shop_events(spark, data_dir))


def frequent_purchase_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size in purchase baskets, as candidate bundles."""
    return baskets.find_frequent_itemsets(shop_events(spark, data_dir))


def approx_brand_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions for each brand."""
    return sketches.estimate_brand_reach(shop_events(spark, data_dir))


def approx_weekly_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily audience sketches per category and estimate weekly users from them alone."""
    daily_sketches = sketches.build_daily_audience_sketches(
        shop_events(spark, data_dir)
    )
    return sketches.estimate_weekly_reach(
        replace_table(daily_sketches, scratch.new_scratch_path(spark, "audiences"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles for view, cart and purchase events in each category."""
    return sketches.estimate_price_quantiles(shop_events(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products by share of all events, with estimated counts."""
    return sketches.find_heavy_hitter_products(shop_events(spark, data_dir))


def approx_brand_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise audience overlap among the top 15 brands."""
    return sketches.estimate_brand_audience_overlap(shop_events(spark, data_dir))
