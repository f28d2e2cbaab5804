"""Predict each product's top-level category by a weighted vote of related products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    floor,
    inline,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from shoptrail import scratch
from shoptrail.functions.events import all_not_null, valid_price
from shoptrail.functions.text import department
from shoptrail.operators.counting import count_by, most_common
from shoptrail.operators.skew import salted_lookup_join
from shoptrail.operators.tasks import use_small_partitions

# Vote weight per group type. Integers keep the sums independent of aggregation order. The
# shop-wide group is a fallback for products that share no other group with a labelled product.
GROUP_VOTE_WEIGHTS = {
    "user_session": 10**6,
    "brand": 10**6,
    "user_id": 5 * 10**5,
    "price_band": 2 * 10**5,
    "shop": 10**3,
}
# Prices within a band differ by less than this factor.
PRICE_BAND_RATIO = 1.25


def predict_departments(events: DataFrame) -> DataFrame:
    """Return each product's known department and the department predicted from other products.

    Each session, brand, user and price band forms a group, which splits its vote for a product by
    the departments of its other members. Departments are counted once per group and the product's
    own label is subtracted (leave-one-out), which avoids both label leakage and a pairwise join.
    The prediction is null only if no other product has a department.
    """
    with use_small_partitions(events.sparkSession, events.count()):
        return scratch.materialize(
            _compute_predictions(events.filter(all_not_null("product_id"))),
            "predictions",
        )


def _compute_predictions(events: DataFrame) -> DataFrame:
    department_counts = count_by(
        events,
        "product_id",
        department(col("category_code")).alias("department"),
        name="rows",
    )
    products = scratch.materialize(
        department_counts.groupBy("product_id").agg(
            most_common("department", "rows").alias("known_department")
        ),
        "departments",
    )
    predictions = (
        _aggregate_votes(events, products)
        .groupBy("product_id")
        .agg(most_common("department", "votes").alias("predicted_department"))
    )
    return products.join(predictions, "product_id", "left")


def _aggregate_votes(events: DataFrame, products: DataFrame) -> DataFrame:
    groups = [
        struct(
            when(all_not_null(group_type), xxhash64(lit(group_type), group_type)).alias(
                "circle"
            ),
            lit(weight).alias("circle_votes"),
        )
        for group_type, weight in GROUP_VOTE_WEIGHTS.items()
    ]
    price_band = floor(log(PRICE_BAND_RATIO, valid_price()))
    memberships = scratch.materialize(
        events.withColumns({"price_band": price_band, "shop": lit(True)})
        .select("product_id", inline(array(*groups)))
        .filter(all_not_null("circle"))
        .distinct()
        .join(products, "product_id"),
        "circles",
    )
    known_department = col("known_department")
    labels = memberships.filter(known_department.isNotNull()).select(
        "circle", known_department.alias("department")
    )
    # Each window partition has one row per department, regardless of the group's size.
    label_counts = count_by(labels, "circle", "department", name="alike").withColumn(
        "labelled", F.sum("alike").over(Window.partitionBy("circle"))
    )
    peers_in_department = col("alike") - known_department.eqNullSafe(
        col("department")
    ).cast("int")
    labelled_peers = col("labelled") - known_department.isNotNull().cast("int")
    votes = ceil(col("circle_votes") * (peers_in_department / (labelled_peers + 1)))
    return (
        salted_lookup_join(memberships, label_counts, ["circle"])
        .filter(peers_in_department > 0)
        .groupBy("product_id", "department")
        .agg(F.sum(votes).alias("votes"))
    )
