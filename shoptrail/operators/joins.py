"""Skew-safe joins that add per-group values without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    try_divide,
    xxhash64,
)

# 134 million bits, which take about 70 MB as a broadcast table.
BLOOM_FILTER_WORDS = 1 << 21


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``keys`` using null-safe equality.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small at runtime, and otherwise
    splits skewed partitions. Splitting requires both join inputs to come directly from a shuffle,
    which is not the case for a plain join to an aggregate on the same keys. A null-safe join
    partitions on derived expressions, which forces the required shuffle.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it. May keep false positives.

    The Bloom filter has ``BLOOM_FILTER_WORDS`` words and is stored as a table of the nonzero ones.
    It is sized for about 20 million distinct keys; far beyond that, most rows pass the filter.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(BLOOM_FILTER_WORDS))
    one = lit(1).cast("long")
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", one, shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        )
        for offset in (40, 48, 56)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this scales to any group size."""
    return lookup_join(df, df.groupBy(*keys).agg(*aggregates), keys)


def with_shares(df: DataFrame, keys: Sequence[str], **amounts: str) -> DataFrame:
    """For each ``share=amount``, add ``amount`` divided by its group total (null if that is 0)."""
    totals = [F.sum(amount).alias(share) for share, amount in amounts.items()]
    return with_group_totals(df, keys, *totals).withColumns(
        {share: try_divide(amount, share) for share, amount in amounts.items()}
    )
