"""Scale the task count with table size to keep task size bounded.

Spark sizes tasks by their compressed input. Narrow rows need many times that much memory in a sort
or hash table, and more still when a task fans out its rows.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from shoptrail import session

ROWS_PER_TASK = 250_000
# Below this size a task is not worth its overhead, even if a core is idle.
MIN_ROWS_PER_TASK = 10_000
SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks to use for ``row_count`` rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    return max(1, parallelism, math.ceil(row_count / ROWS_PER_TASK))


def use_small_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Use small scan and shuffle partitions, sized for ``row_count``, inside a ``with`` block.

    The settings only affect actions run inside the block, so materialize the result there.
    """
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = max(
        int(spark.conf.get(conf_key)), estimate_task_count(spark, row_count)
    )
    return session.overriding(
        spark, SMALL_PARTITION_SETTINGS | {conf_key: str(num_partitions)}
    )
