"""Deterministic, size-bounded sampling for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_BUCKETS = 1 << 52


def hash_to_unit_interval(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random value in [0, 1)."""
    return pmod(xxhash64(*keys), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample about ``max_rows`` rows, never more. Inputs within the limit are returned in full.

    Rows are prefiltered by hash, so the final sort and limit stay small for any table size.
    """
    sample_key = hash_to_unit_interval(*df.columns)
    fraction = 1.1 * max_rows / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)
