"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated, then matched on Golay-code blocking keys, which are guaranteed to
find all pairs within three bits. Every candidate pair is verified. Each task emits only a spanning
forest of its matches rather than every matching pair.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shoptrail import scratch
from shoptrail.graph.components import connected_components
from shoptrail.llm.arrays import sum_by_group, get_list_offsets, offsets_to_group_ids
from shoptrail.llm.batches import flat_map_batches, with_batch_columns
from shoptrail.llm.columns import (
    packed,
    row_key,
    with_result_columns,
    unique_column_name,
    sanitize_text,
)
from shoptrail.llm.golay import GUARANTEED_DISTANCE, compute_blocking_keys
from shoptrail.llm.words import NON_WHITESPACE, TokenizedTexts
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.skew import salted_lookup_join, hash_row_location

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
BLOCK_FINGERPRINTS = 1024


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = TokenizedTexts(texts, NON_WHITESPACE)
    (text, word_offsets), (starts, lengths, offsets) = words.joined(), words.windows(
        shingle_words
    )
    spans = zip(
        memoryview(word_offsets[starts]), memoryview(word_offsets[starts + lengths] - 1)
    )
    hashes = np.fromiter(
        (xxh64_intdigest(text[a:b], SEED) for a, b in spans), np.uint64
    )
    majority_thresholds = np.diff(offsets) // 2
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        bit_counts = sum_by_group((hashes.view(np.int64) >> bit) & 1, offsets)
        fingerprints |= (bit_counts > majority_thresholds).astype(np.int64) << bit
    return fingerprints


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint`` of the bits set in more than half of a text's shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is
    treated as a single shingle. Texts without words, including nulls, have a fingerprint of zero.
    """

    def fingerprint_batch(texts: pa.Array):
        return [_fingerprints(texts, shingle_words)]

    return with_batch_columns(
        docs, [sanitize_text()], "fingerprint long", fingerprint_batch
    )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each node pair in place (union-find with full path compression)."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_spanning_edges(
    buckets: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare fingerprints within each bucket and link each match to its component's root."""
    members = buckets.flatten().to_numpy()
    offsets = get_list_offsets(buckets)
    nodes, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = members.view(np.uint64)
    left = np.arange(len(members))
    bucket_ends = offsets[offsets_to_group_ids(offsets) + 1]
    step = 1
    while len(left := left[left + step < bucket_ends[left]]):
        matches = left[np.bitwise_count(bits[left] ^ bits[left + step]) <= max_distance]
        _union_components(roots, node_ids[matches], node_ids[matches + step])
        step += 1
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def fingerprint_links(
    distinct_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_FINGERPRINTS,
) -> DataFrame:
    """Return ``src``/``dst`` edges with the same connectivity as all matching fingerprint pairs.

    Hot keys with more than ``block_size`` fingerprints are split into blocks. Each pair of blocks
    forms its own bucket, so no task holds more than about two blocks of a key.
    """
    if not 0 <= max_distance <= GUARANTEED_DISTANCE:
        raise ValueError(
            f"The keys find all pairs up to {GUARANTEED_DISTANCE} bits apart only."
        )

    def explode_blocking_keys(fingerprints: pa.Array):
        keys = compute_blocking_keys(fingerprints.to_numpy())
        return keys.flatten(), fingerprints.take(keys.value_parent_indices())

    # Repartition first: the keys expand the data 50x, so the input partitions would be too few.
    num_partitions = int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = distinct_df.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    keyed_df = flat_map_batches(
        partitioned_df, "key long, fingerprint long", explode_blocking_keys
    )
    sizes_df = keyed_df.groupBy("key").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    hot_keys_df = scratch.materialize(
        sizes_df.filter(col("blocks") > 1), "crowded-keys"
    )
    n_blocks = coalesce("blocks", lit(1))
    block = pmod(xxhash64("fingerprint"), n_blocks)
    other_block = col("other")
    salted_df = lookup_join(keyed_df, hot_keys_df, ["key"], "left")
    salted_df = salted_df.withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
    buckets = salted_df.groupBy(
        "key", least(block, other_block) * n_blocks + greatest(block, other_block)
    )
    buckets = buckets.agg(collect_list("fingerprint").alias("members")).filter(
        size("members") > 1
    )
    edges_df = flat_map_batches(
        buckets.select("members"),
        "src long, dst long",
        lambda members: _find_spanning_edges(members, max_distance),
    )
    # A retried task may produce a different forest, so materialize the edges before any shuffle.
    return scratch.materialize(edges_df, "fingerprint-links")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``carry`` columns (default: all) with each row's near-duplicate group.

    Groups are the connected components of fingerprints within ``max_distance`` bits of each other.
    Adds or overwrites ``fingerprint``, ``component_fingerprint`` (the group's minimum fingerprint)
    and ``component_id`` (its minimum ``doc_id``, or null if all its IDs are null).
    Texts without words form one group. All rows are preserved, including duplicates.
    Texts are never truncated, and empty input produces an empty result.
    """
    df = with_fingerprints(
        docs.select(packed(docs, carry), "doc_id", "text"), shingle_words
    )
    df = scratch.materialize(df.drop("text"), "fingerprints")
    distinct_df = df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct_df = scratch.materialize(distinct_df, "distinct-fingerprints")
    nodes_df = distinct_df.select(col("fingerprint").alias("node"))
    components_df = connected_components(
        nodes_df, fingerprint_links(distinct_df, max_distance)
    )
    components_df = components_df.select("node", "component").toDF(
        "fingerprint", "component_fingerprint"
    )
    members_df = scratch.materialize(
        distinct_df.join(components_df, "fingerprint"), "fingerprint-groups"
    )
    min_ids_df = members_df.groupBy("component_fingerprint").agg(
        F.min("first_id").alias("component_id")
    )
    lookup_df = salted_lookup_join(members_df, min_ids_df, ["component_fingerprint"])
    grouped_df = salted_lookup_join(
        df, lookup_df, ["fingerprint"], spread=hash_row_location()
    )
    return with_result_columns(
        grouped_df, "fingerprint", "component_fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` (nulls last) from each group, unchanged.

    Exact duplicates are reduced to one row. Ties on ``doc_id`` are broken by a hash of the text.
    """
    key = unique_column_name(docs, "row_key")
    keyed_df = docs.withColumn(key, row_key())
    groups_df = group_near_duplicates(
        keyed_df, shingle_words, max_distance, carry=[key]
    )
    sort_key = struct(col(key).doc_id.isNull(), key)
    canonical_df = groups_df.groupBy("component_fingerprint").agg(
        min_by(key, sort_key).alias(key)
    )
    return keyed_df.dropDuplicates([key]).join(canonical_df, key, "left_semi").drop(key)
