"""Skew-aware operators that handle hot keys separately and shuffle ordinary keys only once."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from shoptrail.operators.counting import count_by
from shoptrail.operators.joins import lookup_join

MOST_ORDINARY_ROWS = 20_000
MOST_HOT_KEYS = 5_000
NUM_SALTS = 16_384
# A lookup table with this many rows and a few numeric columns takes about 100 MB.
MOST_BROADCAST_FACTS = 1_000_000

Transform = Callable[[DataFrame], DataFrame]


def apply_with_skew_split(
    df: DataFrame, keys: Sequence[str], ordinary: Transform, hot: Transform
) -> DataFrame:
    """Route each key to one of two equivalent transforms by row count, and union the results.

    ``ordinary`` receives only keys with at most ``MOST_ORDINARY_ROWS`` rows, so it may process a
    key in a single task. ``hot`` receives the rest and must distribute each key across tasks; with
    more than ``MOST_HOT_KEYS`` hot keys, it receives all rows. Keys are counted eagerly, so ``df``
    should be cheap to recompute.
    """
    key_hash = xxhash64(*keys)
    key_counts = count_by(df, key_hash.alias("key"), name="rows")
    hot_key_counts = key_counts.filter(col("rows") > MOST_ORDINARY_ROWS).orderBy("key")
    hot_keys = [row.key for row in hot_key_counts.take(MOST_HOT_KEYS + 1)]
    if not hot_keys:
        return ordinary(df)
    if len(hot_keys) > MOST_HOT_KEYS:
        return hot(df)
    is_hot = key_hash.isin(hot_keys)
    return ordinary(df.filter(~is_hot)).unionByName(hot(df.filter(is_hot)))


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread: Column | None = None,
    fact_count: int | None = None,
) -> DataFrame:
    """Run a :func:`lookup_join` that salts hot keys to handle skew even without AQE.

    Hot-key rows are salted by ``spread``, which defaults to a hash of all columns; deduplicate
    first when using the default. Lookup rows are replicated only for the salts that occur.
    Both DataFrames are read more than once. If ``fact_count``, the row count of ``lookup_df``, is
    at most ``MOST_BROADCAST_FACTS``, a broadcast join is used instead and ``df`` is not shuffled.
    """
    if fact_count is not None and fact_count <= MOST_BROADCAST_FACTS:
        return lookup_join(df, broadcast(lookup_df), keys, how)
    salt = pmod(xxhash64(*df.columns) if spread is None else spread, lit(NUM_SALTS))

    def join_with_salt(hot_df: DataFrame) -> DataFrame:
        salted_df = hot_df.withColumn("_salt", salt)
        salted_lookup_df = lookup_join(
            salted_df.select(*keys, "_salt").distinct(), lookup_df, keys
        )
        return lookup_join(salted_df, salted_lookup_df, [*keys, "_salt"], how).drop(
            "_salt"
        )

    return apply_with_skew_split(
        df,
        keys,
        ordinary=lambda rows: lookup_join(rows, lookup_df, keys, how),
        hot=join_with_salt,
    )


def hash_row_location() -> Column:
    """Hash a row's Parquet file path and row index, which distinguishes even duplicate rows."""
    return xxhash64("_metadata.file_path", "_metadata.row_index")
