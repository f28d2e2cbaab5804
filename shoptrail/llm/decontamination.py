"""Detect and remove corpus passages that also appear in a benchmark.

The benchmark's word windows (n-grams) are hashed into a broadcast index. Documents are scanned
map-side and each hash match is verified against the actual words, so no shuffle is needed.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from shoptrail import scratch
from shoptrail.llm.arrays import HashSet, to_list_array, offsets_to_group_ids
from shoptrail.llm.batches import BatchFunction, with_batch_columns
from shoptrail.llm.columns import packed, with_result_columns, sanitize_text
from shoptrail.llm.words import LETTERS_AND_DIGITS, TokenizedTexts

WINDOW_WORDS = 10
# Maximum benchmark text per broadcast. Its hash set is about five times this size.
MOST_BROADCAST_BYTES = 16 << 20

_HASH_BASE = 0x9E3779B97F4A7C15
_FINDINGS_SCHEMA = (
    "n_words long, hit_words array<int>, item_ids array<string>, clean_text string"
)


class _RollingHash:
    """Compute the polynomial hash of any span of words using prefix sums."""

    def __init__(self, words: TokenizedTexts):
        hashes = words.hashes()
        powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
        self._sums = np.cumsum(np.insert(hashes * powers, 0, 0))
        self._inverse_powers = np.cumprod(
            np.full(len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._inverse_powers[starts]


def _index_windows(items: pa.Table, window_words: int) -> dict:
    """Build the constructor arguments for a :class:`_WindowIndex` as plain arrays."""
    words = TokenizedTexts(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
    (text, word_offsets), (starts, lengths, item_offsets) = (
        words.joined(),
        words.windows(window_words),
    )
    hashes = _RollingHash(words).of(starts, lengths)
    order = np.argsort(hashes)
    locations = (
        offsets_to_group_ids(item_offsets),
        word_offsets[starts],
        word_offsets[starts + lengths] - 1,
    )
    return {
        "hashes": hashes[order],
        "places": np.stack(locations, axis=1, dtype=np.int32)[order],
        "lengths": np.unique(lengths).tolist(),
        "text": text,
        "item_ids": items["item_id"].to_pylist(),
    }


class _WindowIndex:
    """Sorted window hashes. ``places`` holds each window's item index and byte span in ``text``."""

    def __init__(
        self,
        hashes: np.ndarray,
        places: np.ndarray,
        lengths: list,
        text: bytes,
        item_ids: list,
    ):
        self._set = HashSet(hashes)
        self._places = places
        self._lengths = lengths
        self._text, self._item_ids = text, item_ids

    def _items_with(self, window: bytes, hash_index: int) -> list[str]:
        end = np.searchsorted(
            self._set.hashes, self._set.hashes[hash_index], side="right"
        )
        candidates = self._places[hash_index:end].tolist()
        return [
            self._item_ids[item_index]
            for item_index, start, stop in candidates
            if self._text[start:stop] == window
        ]

    def scan(
        self, texts: pa.Array, prev_hits: pa.ListArray, prev_item_ids: pa.ListArray
    ):
        """Find matches in each text and merge them with those from earlier benchmark partitions."""
        words = TokenizedTexts(texts, LETTERS_AND_DIGITS)
        rolling_hash = _RollingHash(words)
        word_to_row = offsets_to_group_ids(words.bounds)
        is_hit = np.zeros(len(word_to_row), bool)
        prev_hit_rows = prev_hits.value_parent_indices().to_numpy()
        is_hit[words.bounds[prev_hit_rows] + prev_hits.flatten().to_numpy()] = True
        matched_item_ids = [set(ids) for ids in prev_item_ids.to_pylist()]
        words_remaining = words.bounds[word_to_row + 1] - np.arange(len(word_to_row))
        for length in self._lengths:
            starts = np.flatnonzero(words_remaining >= length)
            matches, hash_indices = self._set.find(rolling_hash.of(starts, length))
            match_cache: dict[tuple[int, bytes], bool] = {}
            for start, hash_index in zip(
                starts[matches].tolist(), hash_indices.tolist()
            ):
                passage = words.data[
                    words.starts[start] : words.ends[start + length - 1]
                ]
                row, window = int(word_to_row[start]), b" ".join(passage.split())
                if (row, window) not in match_cache:
                    window_item_ids = self._items_with(window, hash_index)
                    matched_item_ids[row].update(window_item_ids)
                    match_cache[row, window] = bool(window_item_ids)
                is_hit[start : start + length] |= match_cache[row, window]
        hits = np.flatnonzero(is_hit)
        hit_words = (hits - words.bounds[word_to_row[hits]]).astype(np.int32)
        return (
            np.diff(words.bounds),
            to_list_array(hit_words, np.searchsorted(hits, words.bounds)),
            [sorted(ids) for ids in matched_item_ids],
            [
                _remove_matched_spans(texts, words, is_hit, row) if ids else None
                for row, ids in enumerate(matched_item_ids)
            ],
        )


def _remove_matched_spans(
    texts: pa.Array, words: TokenizedTexts, is_hit: np.ndarray, row: int
) -> str:
    """Remove each span of matched words from a text, including the separators within the span."""
    first_word = words.bounds[row]
    text = texts[row].as_py().encode()
    transitions = np.diff(
        is_hit[first_word : words.bounds[row + 1]], prepend=False, append=False
    )
    span_boundaries = first_word + np.flatnonzero(transitions)
    span_starts = words.starts[span_boundaries[::2]] - words.text_starts[row]
    span_ends = words.ends[span_boundaries[1::2] - 1] - words.text_starts[row]
    return b"".join(
        text[start:end]
        for start, end in zip([0, *span_ends], [*span_starts, len(text)])
    ).decode()


def _make_scanner(items_df: DataFrame, window_words: int) -> BatchFunction:
    index_broadcast = items_df.sparkSession.sparkContext.broadcast(
        _index_windows(items_df.toArrow(), window_words)
    )
    window_index = None

    def scan(*columns: pa.Array):
        nonlocal window_index
        window_index = window_index or _WindowIndex(**index_broadcast.value)
        return window_index.scan(*columns)

    return scan


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    most_broadcast_bytes: int = MOST_BROADCAST_BYTES,
) -> DataFrame:
    """Flag the words in each ``text`` that match a window from a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. Adds
    ``n_words``, ``hit_words`` (zero-based positions), ``n_hit``, ``item_ids`` (sorted strings),
    ``contaminated``, and ``clean_text`` (the text with matched spans removed).

    A benchmark larger than ``most_broadcast_bytes`` is partitioned, with one broadcast and scan
    per partition. Null and empty texts have no words, a null ``item_id`` is reported as an empty
    string, and items are deduplicated. All rows are preserved, and output columns overwrite
    columns of the same name. Texts are never truncated. Empty input returns no rows.
    """
    items_df = benchmark.select(sanitize_text("item_id"), sanitize_text()).distinct()
    size_bytes = items_df.agg(
        F.sum(octet_length("item_id") + octet_length("text"))
    ).first()[0]
    n_partitions = math.ceil((size_bytes or 1) / most_broadcast_bytes)
    scanned_df = docs.withColumns(
        {
            "hit_words": array().cast("array<int>"),
            "item_ids": array().cast("array<string>"),
        }
    )
    inputs = [sanitize_text(), "hit_words", "item_ids"]
    state = scratch.IterationState("contamination")
    for partition_id in range(n_partitions):
        partition_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_partitions)) == partition_id
        )
        scanned_df = state.store(scanned_df) if partition_id else scanned_df
        scanned_df = with_batch_columns(
            scanned_df,
            inputs,
            _FINDINGS_SCHEMA,
            _make_scanner(partition_df, window_words),
        )
    n_hit = size("hit_words").cast("long")
    return scanned_df.withColumns(
        {
            "n_hit": n_hit,
            "contaminated": n_hit > 0,
            "clean_text": coalesce("clean_text", "text"),
        }
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, remove: str = "documents", **options: int
) -> DataFrame:
    """Remove contaminated "documents" or only the matched "spans", keeping the input columns.

    See :func:`find_contamination` for ``options`` and edge case handling.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"Cannot remove {remove!r}; choose 'documents' or 'spans'.")
    flagged_df = find_contamination(
        docs.select(packed(docs), "text"), benchmark, **options
    )
    if remove == "documents":
        return with_result_columns(flagged_df.filter(~col("contaminated")))
    cleaned_struct = col("carried").withField("text", col("clean_text"))
    return with_result_columns(flagged_df.withColumn("carried", cleaned_struct))
