"""Deduplicate lines shared by many documents, such as menus and footers.

Lines are counted by a 128-bit hash. Duplicate lines go into a sharded index, where each shard is a
minimal perfect hash over three flat arrays, using about 20 bytes per line. Documents then probe
the index, so line text is never shuffled or used as a join key.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from shoptrail import scratch
from shoptrail.llm.arrays import to_list_array, get_list_offsets, offsets_to_group_ids
from shoptrail.llm.batches import flat_map_batches, with_batch_columns
from shoptrail.llm.columns import bind, row_key, unique_column_name, sanitize_text
from shoptrail.llm.perfect_hash import PerfectHash
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.skew import hash_row_location

MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3
LINES_PER_SHARD = 200_000
PROBES_PER_GROUP = 500_000
# About 80 MB of arrays.
MAX_BROADCAST_LINES = 4_000_000

_MIN_DOC_ID = -(2**63)
_SHARD_ARRAY_DTYPES = {
    "words": np.uint64,
    "level_sizes": np.int64,
    "fingerprints": np.uint64,
    "counts": np.uint32,
    "keepers": np.int64,
}


class LineIndex(NamedTuple):
    """An index of lines found in two or more documents, with one row of arrays per shard."""

    shards: DataFrame
    n_shards: int
    n_lines: int
    min_characters: int


def _non_null_doc_id() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_MIN_DOC_ID)).alias("doc_id")


def _shard_id(n_shards: int) -> Column:
    return pmod("hash", lit(n_shards)).alias("shard")


def _hash_lines(texts: pa.Array, min_characters: int) -> tuple[np.ndarray, ...]:
    """Hash the lines that have at least ``min_characters`` after normalization.

    Returns arrays of row indices, line positions, hashes and fingerprints.
    """
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    keys = pc.ascii_trim_whitespace(lines.flatten())
    offsets = get_list_offsets(lines)
    eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_characters)
    keys = keys.take(eligible).cast(pa.binary()).to_numpy(zero_copy_only=False)
    digest_halves = np.frombuffer(b"".join(map(xxh3_128_digest, keys)), "<i8")
    row_indices = offsets_to_group_ids(offsets)[eligible]
    return (
        row_indices,
        (eligible - offsets[row_indices]).astype(np.int32),
        digest_halves[::2].copy(),
        digest_halves[1::2].copy(),
    )


def _build_shard(key: tuple, lines: pa.Table) -> pa.Table:
    hashes, fingerprints = (
        lines[name].to_numpy().view(np.uint64) for name in ("hash", "fingerprint")
    )
    perfect_hash = PerfectHash.build(hashes, fingerprints)
    order = np.argsort(perfect_hash.places(hashes, fingerprints))
    counts = lines["documents"].to_numpy().clip(max=np.iinfo(np.uint32).max)
    value_arrays = (fingerprints, counts, lines["keeper"].to_numpy())
    arrays = (
        perfect_hash.words,
        perfect_hash.level_sizes,
        *(values[order] for values in value_arrays),
    )
    serialized = {
        name: [array.astype(dtype).tobytes()]
        for (name, dtype), array in zip(_SHARD_ARRAY_DTYPES.items(), arrays)
    }
    return pa.table({"shard": [key[0].as_py()], **serialized})


class _Shard:
    """An index shard, deserialized for lookups."""

    def __init__(self, serialized: dict[str, bytes]):
        arrays = [
            np.frombuffer(serialized[name], dtype)
            for name, dtype in _SHARD_ARRAY_DTYPES.items()
        ]
        self._function = PerfectHash(*arrays[:2])
        self._fingerprints, self._counts, self._keepers = arrays[2:]

    def must_go(
        self,
        hashes: np.ndarray,
        fingerprints: np.ndarray,
        ids: np.ndarray,
        min_documents: int,
    ):
        """Return a boolean mask of the lines to drop from their documents."""
        slots = self._function.places(
            hashes.view(np.uint64), fingerprints.view(np.uint64)
        )
        is_indexed = (slots >= 0) & (
            self._fingerprints[slots] == fingerprints.view(np.uint64)
        )
        return (
            is_indexed
            & (self._counts[slots] >= min_documents)
            & (self._keepers[slots] != ids)
        )


def build_line_index(
    docs: DataFrame,
    min_characters: int = MIN_CHARACTERS,
    lines_per_shard: int = LINES_PER_SHARD,
) -> LineIndex:
    """Index each duplicate line with its document count and largest ``doc_id``.

    Lines missing from the index occur in only one document, so one index works for any threshold.
    """

    def hash_distinct_lines(ids: pa.Array, texts: pa.Array):
        row_indices, _, hashes, fingerprints = _hash_lines(texts, min_characters)
        row_indices, hashes, fingerprints = np.unique(
            np.stack((row_indices, hashes, fingerprints)), axis=1
        )
        return ids.take(row_indices), hashes, fingerprints

    lines_df = flat_map_batches(
        docs.select(_non_null_doc_id(), sanitize_text()),
        "doc_id long, hash long, fingerprint long",
        hash_distinct_lines,
    )
    counts_df = lines_df.groupBy("hash", "fingerprint").agg(
        count("*").alias("documents"), F.max("doc_id").alias("keeper")
    )
    duplicates_df = scratch.materialize(
        counts_df.filter(col("documents") > 1), "repeated-lines"
    )
    n_lines = duplicates_df.count()
    n_shards = max(math.ceil(n_lines / lines_per_shard), 1)
    schema = ", ".join(
        ["shard long", *(f"{name} binary" for name in _SHARD_ARRAY_DTYPES)]
    )
    by_shard = duplicates_df.select("*", _shard_id(n_shards)).groupBy("shard")
    shards_df = by_shard.applyInArrow(_build_shard, schema)
    return LineIndex(shards_df, n_shards, n_lines, min_characters)


def _probe_with_broadcast(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Add ``dropped_lines`` by probing a broadcast copy of the index."""
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    n_shards = index.n_shards
    min_characters = index.min_characters
    shards = {}

    def find_lines_to_drop(ids: pa.Array, texts: pa.Array):
        if not shards:
            shards.update((row["shard"], _Shard(row)) for row in broadcast_shards.value)
        row_indices, positions, hashes, fingerprints = _hash_lines(
            texts, min_characters
        )
        line_doc_ids = ids.to_numpy()[row_indices]
        shard_ids = hashes % n_shards
        drop_mask = np.zeros(len(row_indices), bool)
        for shard_id, shard in shards.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            drop_mask[indices] = shard.must_go(
                hashes[indices],
                fingerprints[indices],
                line_doc_ids[indices],
                min_documents,
            )
        return [
            to_list_array(
                positions[drop_mask],
                np.searchsorted(row_indices[drop_mask], np.arange(len(texts) + 1)),
            )
        ]

    inputs = [_non_null_doc_id(), sanitize_text()]
    return with_batch_columns(
        docs, inputs, "dropped_lines array<int>", find_lines_to_drop
    )


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Add ``dropped_lines`` by shuffling line hashes to their index shards.

    Hot shards are replicated and salted to mitigate skew.
    """
    min_characters = index.min_characters
    key_col = unique_column_name(docs, "row_key")

    def build_probes(keys: pa.Array, ids: pa.Array, texts: pa.Array):
        row_indices, *line_fields = _hash_lines(texts, min_characters)
        return keys.take(row_indices), ids.take(row_indices), *line_fields

    def probe_shard(probes: pa.Table, shard_table: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(probes), bool)
        for row in shard_table.to_pylist():
            line_fields = (
                probes[name].to_numpy() for name in ("hash", "fingerprint", "doc_id")
            )
            drop_mask = _Shard(row).must_go(*line_fields, min_documents)
        return probes.select([key_col, "place"]).filter(drop_mask)

    keyed_df = docs.withColumn(key_col, row_key())
    key_ddl = f"{key_col} {keyed_df.schema[key_col].dataType.simpleString()}"
    probes_df = flat_map_batches(
        keyed_df.select(key_col, _non_null_doc_id(), sanitize_text()),
        f"{key_ddl}, doc_id long, place int, hash long, fingerprint long",
        build_probes,
    )
    probes_df = scratch.materialize(
        probes_df.select("*", _shard_id(index.n_shards)), "line-probes"
    )
    salt_counts_df = probes_df.groupBy("shard").agg(
        ceil(count("*") / PROBES_PER_GROUP).alias("salts")
    )
    salt_counts_df = scratch.materialize(salt_counts_df, "shard-loads")
    salted_df = lookup_join(
        probes_df.withColumn("salt", hash_row_location()), salt_counts_df, ["shard"]
    )
    salted_df = salted_df.withColumn("salt", pmod("salt", "salts")).drop("salts")
    replicas_df = lookup_join(index.shards, salt_counts_df, ["shard"])
    replicas_df = replicas_df.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    cogrouped = salted_df.groupBy("shard", "salt").cogroup(
        replicas_df.groupBy("shard", "salt")
    )
    dropped_df = cogrouped.applyInArrow(probe_shard, f"{key_ddl}, place int").groupBy(
        key_col
    )
    dropped_df = dropped_df.agg(sort_array(collect_set("place")).alias("dropped_lines"))
    joined_df = lookup_join(
        keyed_df.drop("dropped_lines"), dropped_df, [key_col], "left"
    ).drop(key_col)
    return joined_df.withColumn("dropped_lines", coalesce("dropped_lines", F.array()))


def drop_shared_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_documents: int = MIN_DOCUMENTS,
    most_broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Remove lines found in ``min_documents`` or more documents, except in the largest ``doc_id``.

    Text is split on line feeds, and lines are compared after ASCII trimming and lowercasing. Short
    lines are always kept. Replaces ``text`` and adds ``n_lines`` (before removal),
    ``dropped_lines`` (zero-based positions) and ``n_dropped``, overwriting columns of those names.

    ``index`` is built from ``docs`` by default. It is broadcast if it has at most
    ``most_broadcast_lines`` lines; otherwise probes are shuffled by shard, with the same result.

    All rows are preserved, even if every line is dropped. A null or empty text counts as one empty
    line and is unchanged. Duplicate rows are counted separately, and a null ``doc_id`` sorts first.
    Texts are never truncated, and empty input returns no rows.
    """
    if min_documents < 2:
        raise ValueError("A shared line is in two documents at least.")
    index = index or build_line_index(docs)
    probe = (
        _probe_with_broadcast
        if index.n_lines <= most_broadcast_lines
        else _probe_with_shuffle
    )
    all_lines = split(sanitize_text(), "\n")
    n_dropped = size("dropped_lines")

    def join_remaining_lines(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), "dropped_lines")
        return array_join(transform(positions, lambda i: lines[i]), "\n")

    return probe(docs, index, min_documents).withColumns(
        {
            "n_lines": size(all_lines).cast("long"),
            "n_dropped": n_dropped.cast("long"),
            "text": when(
                n_dropped > 0, bind(all_lines, join_remaining_lines)
            ).otherwise(col("text")),
        }
    )
