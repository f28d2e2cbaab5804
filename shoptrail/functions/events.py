"""Event type definitions and price rules shared by all jobs."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

VIEW = "view"
CART = "cart"
PURCHASE = "purchase"
FUNNEL_STAGES = (VIEW, CART, PURCHASE)

MIN_BOOKED_PRICE = 0.01
MAX_BOOKED_PRICE = 1e9


def is_type(*event_types: str) -> Column:
    """Check whether the event has one of the given types. Case and whitespace must match."""
    return col("event_type").isin(*event_types)


def all_not_null(*columns: str) -> Column:
    """Check that all given columns are non-null, in a form that allows Parquet filter pushdown."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def count_event_type(event_type: str) -> Column:
    """Return an aggregate that counts events of one type, aliased as ``<event_type>_count``."""
    return count_if(is_type(event_type)).alias(f"{event_type}_count")


def stage_counts() -> list[Column]:
    """Return the ``view_count``, ``cart_count`` and ``purchase_count`` aggregates."""
    return [count_event_type(stage) for stage in FUNNEL_STAGES]


def is_positive_finite(column: str) -> Column:
    """Check that a number is positive and finite. NaN fails, as Spark orders it above infinity."""
    return (col(column) > 0) & (col(column) < float("inf"))


def valid_price() -> Column:
    """Return the price if it is positive and finite, otherwise null."""
    return when(is_positive_finite("price"), col("price"))


def revenue() -> Column:
    """Return an aggregate that sums valid purchase prices, defaulting to 0."""
    return coalesce(F.sum(when(is_type(PURCHASE), valid_price())), lit(0.0)).alias(
        "revenue"
    )


def has_booked_price() -> Column:
    """Check whether the price is in the range accepted for conversion to integer cents."""
    return col("price").between(MIN_BOOKED_PRICE, MAX_BOOKED_PRICE)


def price_cents() -> Column:
    """Return the price in cents, rounded half up, or null if it is out of range.

    Integer cents keep sums and equality comparisons exact.
    """
    return when(has_booked_price(), F.round(col("price") * 100).cast("long"))
