"""Grouped counts and top-k lists. Map-side partial aggregation keeps hot keys from causing skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    md5,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shoptrail.functions.clock import format_epoch_day, utc_day


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with ``row_count``, without reading any columns."""
    return df.agg(count("*").alias("row_count"))


def count_by(df: DataFrame, *keys: Column | str, name: str) -> DataFrame:
    """Count rows grouped by ``keys``. Null is treated as a regular key value."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def count_by_day(df: DataFrame, time_col: str, name: str) -> DataFrame:
    """Count rows per UTC day (``event_date``), formatting each date once after aggregation."""
    daily_counts = count_by(df, utc_day(time_col).alias("day"), name=name)
    return daily_counts.select(format_epoch_day("day").alias("event_date"), name)


def order_by_count_desc(count_col: str, key: str) -> list[Column]:
    """Return a descending count sort order, with ascending ``key`` as deterministic tiebreaker."""
    return [desc(count_col), asc_nulls_first(key)]


def top_k_by_count(df: DataFrame, key: str, k: int, name: str) -> DataFrame:
    """Return the ``k`` most frequent ``key`` values. Each task emits only its local top ``k``."""
    return (
        count_by(df, key, name=name).orderBy(*order_by_count_desc(name, key)).limit(k)
    )


def set_size(value: Column | str) -> Column:
    """Build an aggregate counting distinct non-null values. Each group must fit in memory."""
    return size(collect_set(value)).cast("long")


def most_common(value: str, weight: str) -> Column:
    """Build an aggregate selecting the non-null ``value`` with the highest ``weight``.

    Ties are broken by the smallest value.
    """
    candidate = struct((-col(weight)).alias("against"), col(value).alias("value"))
    return F.min(when(isnotnull(value), candidate))["value"]


def checksum(*columns: Column | str) -> Column:
    """Build an aggregate checksum string that ignores row order but is sensitive to duplicates."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *(isnull(column) for column in columns))
    return md5(concat_ws(" ", count("*"), F.sum(row_hash.cast("decimal(28, 0)"))))


def count_row_differences(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return one row with both row counts and the missing and extra counts for ``actual_df``."""
    combined_df = expected_df.withColumn("_found", lit(False)).unionByName(
        actual_df.withColumn("_found", lit(True))
    )
    expected_count = col("_due")
    actual_count = col("_seen")
    counts = (count_if(~col("_found")).alias("_due"), count_if("_found").alias("_seen"))
    metrics = {
        "expected_rows": expected_count,
        "found_rows": actual_count,
        "lost_rows": greatest(expected_count - actual_count, lit(0)),
        "extra_rows": greatest(actual_count - expected_count, lit(0)),
    }
    counts_df = combined_df.groupBy(*expected_df.columns).agg(*counts)
    return counts_df.agg(
        *(zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items())
    )
