"""Running totals, ranks, medians and top-k lists over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
)

from shoptrail import scratch
from shoptrail.operators.counting import count_by
from shoptrail.operators.joins import lookup_join


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered in ``row_no``.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles
    at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("row_no", row_number).filter(col("row_no") <= k)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """For each ``name=amount``, add its running total ``name`` and group total ``name_total``.

    ``order_by`` must be unique within a group; ``keys`` may be empty. Rows are range-partitioned
    by the sort order. Running totals are computed per partition and then offset by the totals of
    the preceding partitions, so the group-wide window processes only one row per partition.
    The partitions are materialized because their bounds are sampled and may change on recompute.
    """
    partitioned_df = scratch.materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    group_window = Window.partitionBy(*keys)
    preceding = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *keys,
            "_range",
            *(
                coalesce(F.sum(name).over(preceding), lit(0)).alias(name)
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: col(name) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        lookup_join(partitioned_df, offsets, [*keys, "_range"])
        .withColumns(totals)
        .drop("_range")
    )


def with_rows_below(df: DataFrame, **measures: Column) -> DataFrame:
    """For each ``name=measure``, add the number of rows whose measure is strictly smaller.

    Measures must be integers; a null measure yields null and is not counted. Only distinct values
    are ranked, so any number of ties reduces to one row. ``df`` is read twice.
    """
    entries = [
        struct(lit(name).alias("measure"), measure.cast("long").alias("value"))
        for name, measure in measures.items()
    ]
    values = df.select(inline(array(*entries))).filter(col("value").isNotNull())
    histogram = count_by(values, "measure", "value", name="rows")
    cumulative_df = with_running_totals(
        histogram, ["measure"], ["value"], through=col("rows")
    )
    rank_lookup = scratch.materialize(
        cumulative_df.withColumn("below", col("through") - col("rows")), "ranks"
    )
    for name, measure in measures.items():
        ranks = rank_lookup.filter(col("measure") == name).select(
            col("value").alias("_value"), col("below").alias(name)
        )
        df = df.join(ranks, measure == col("_value"), "left").drop("_value")
    return df


def with_ranks(df: DataFrame, **count_cols: str) -> DataFrame:
    """For each ``rank=count``, add the descending rank: 1 plus the rows with a higher count."""
    ranked_df = with_rows_below(
        df, **{rank: -col(count) for rank, count in count_cols.items()}
    )
    return ranked_df.withColumns({rank: col(rank) + 1 for rank in count_cols})


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Return the exact median per group, using ``weight`` as a frequency column if given.

    Avoids Spark's built-in ``median``, which holds all values of a group in a single buffer.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    histogram = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(frequency.alias("rows"))
    )
    cumulative_df = with_running_totals(
        histogram, keys, [value_col], through=col("rows")
    )
    running_count = col("through")
    group_size = col("through_total")
    spans_midpoint = group_size.between(
        2 * (running_count - col("rows")), 2 * running_count
    )
    return (
        cumulative_df.filter(spans_midpoint)
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )
