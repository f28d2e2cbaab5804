"""Content-defined chunking: identical passages are split the same way regardless of offset."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col
from xxhash import xxh3_64_intdigest

from shoptrail import scratch
from shoptrail.llm.arrays import (
    split_at_bytes,
    mix64,
    is_utf8_start_byte,
    to_utf8_buffers,
)
from shoptrail.llm.batches import flat_map_batches

CHUNK_BYTES = 512
FILTER_BITS_PER_CHUNK = 16
# 64 MB.
MAX_FILTER_WORDS = 1 << 23

# The gear hash shifts one bit per byte, so its bit width equals its window size in bytes.
_HASH_WINDOW_BYTES = 16
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


def split_into_chunks(texts: pa.Array, chunk_bytes: int) -> pa.ListArray:
    """Split texts at character boundaries where the 16-byte rolling hash is below a threshold."""
    data, offsets = to_utf8_buffers(texts)
    rolling_hashes = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        rolling_hashes[shift:] += rolling_hashes[:-shift] << shift
    cut_points = (
        np.flatnonzero(rolling_hashes[:-1] < (1 << _HASH_WINDOW_BYTES) // chunk_bytes)
        + 1
    )
    relative_offsets = (
        cut_points - offsets[np.searchsorted(offsets, cut_points, side="right") - 1]
    )
    is_valid = (relative_offsets >= _HASH_WINDOW_BYTES) & is_utf8_start_byte(
        data[cut_points]
    )
    cut_points = cut_points[is_valid]
    relative_offsets = relative_offsets[is_valid]
    meets_min_size = (
        np.minimum(np.diff(cut_points, prepend=0), relative_offsets) >= chunk_bytes // 8
    )
    return split_at_bytes(data, offsets, cut_points[meets_min_size])


def _hash_chunks(chunks: pa.ListArray) -> np.ndarray:
    contents = chunks.flatten().cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, contents), np.uint64).view(np.int64)


def _get_bloom_bits(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's Bloom filter word index and a bitmask with up to four bits set."""
    bits = [1 << ((hashes >> shift) & 63) for shift in (40, 46, 52, 58)]
    return hashes % n_words, np.bitwise_or.reduce(bits)


def build_shared_chunk_filter(
    texts_df: DataFrame, chunk_bytes: int, max_words: int = MAX_FILTER_WORDS
) -> np.ndarray:
    """Build a Bloom filter of the duplicate chunks in a DataFrame with a single text column.

    Its size is capped at ``max_words`` 64-bit words. Saturation only adds false positives.
    """
    hashes_df = flat_map_batches(
        texts_df,
        "hash long",
        lambda batch: [_hash_chunks(split_into_chunks(batch, chunk_bytes))],
    )
    duplicates_df = (
        hashes_df.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    with scratch.materialized(duplicates_df, "shared-chunks") as shared_df:
        n_words = min(FILTER_BITS_PER_CHUNK * shared_df.count() // 64 + 1, max_words)
        bitmasks_df = flat_map_batches(
            shared_df,
            "word long, bits long",
            lambda hashes: _get_bloom_bits(hashes.to_numpy(), n_words),
        )
        nonzero_words = (
            bitmasks_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def may_be_shared(chunks: pa.ListArray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return a mask of the flattened chunks that match the filter, with no false negatives."""
    word_indices, bitmasks = _get_bloom_bits(_hash_chunks(chunks), len(bloom_filter))
    return bloom_filter[word_indices] & bitmasks == bitmasks
