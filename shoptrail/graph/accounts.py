"""Groups of accounts that share sessions, such as one shopper's logins or a household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail import scratch
from shoptrail.functions.events import all_not_null
from shoptrail.graph.components import connected_components
from shoptrail.operators.joins import lookup_join


def find_linked_accounts(events: DataFrame) -> DataFrame:
    """Assign each user to a connected component of accounts linked by shared sessions.

    Each user in a shared session gets an edge to its minimum user ID, avoiding all-pairs edges.
    """
    session_users = events.filter(
        all_not_null("user_session", "user_id")
    ).withColumnRenamed("user_id", "src")
    shared_sessions = scratch.materialize(
        session_users.groupBy("user_session")
        .agg(F.min("src").alias("dst"), F.max("src").alias("greatest"))
        .filter(col("dst") < col("greatest")),
        "shared-sessions",
    )
    edges = lookup_join(
        session_users.select("user_session", "src").distinct(),
        shared_sessions,
        ["user_session"],
    )
    nodes = (
        events.filter(all_not_null("user_id"))
        .select(col("user_id").alias("node"))
        .distinct()
    )
    components = connected_components(nodes, edges)
    return components.toDF("user_id", "group_id", "group_size")
