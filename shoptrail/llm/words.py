"""Vectorized tokenization that represents words as buffer offsets instead of Python strings."""

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

from shoptrail.llm.arrays import (
    sizes_to_offsets,
    mix64,
    offsets_to_group_ids,
    to_utf8_buffers,
)

SPACE = 0x20
MAX_SHORT_WORD_LENGTH = 64
MOST_CACHED_WORDS = 400_000

# Latin-1 symbols, general punctuation, and CJK punctuation.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


NON_WHITESPACE = _build_translation_table(rb"[\x09-\x0D]")
LETTERS_AND_DIGITS = _build_translation_table(rb"[^0-9a-z\x80-\xFF]")
LETTERS = _build_translation_table(rb"[^a-z\x80-\xFF]")


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace Unicode punctuation with spaces, keeping code point offsets."""
    return pc.utf8_lower(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
    )


class TokenizedTexts:
    """A batch of texts tokenized into words using a byte translation table.

    ``data`` holds the translated texts, each followed by a space, at offsets ``text_starts``.
    Word i is ``data[starts[i]:ends[i]]``, and ``bounds`` holds each text's word offsets.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        data, offsets = to_utf8_buffers(texts)
        self.data = (
            np.insert(data, offsets[1:], SPACE).tobytes().translate(translation_table)
        )
        self.text_starts = offsets + np.arange(len(offsets))
        self.in_word = np.frombuffer(self.data, np.uint8) != SPACE
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes if given."""
        starts = self.starts
        sizes = (self.ends - self.starts).clip(0, max_bytes)
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[sizes.clip(max=8)])
        pending = np.arange(len(sizes))
        for offset in range(8, MAX_SHORT_WORD_LENGTH, 8):
            pending = pending[sizes[pending] > offset]
            mask = _LOW_BYTE_MASKS[(sizes[pending] - offset).clip(max=8)]
            hashes[pending] = mix64(
                hashes[pending] + (uint64_view[starts[pending] + offset] & mask)
            )
        for i in pending[sizes[pending] > MAX_SHORT_WORD_LENGTH]:
            hashes[i] = xxh3_64_intdigest(self.data[starts[i] : starts[i] + sizes[i]])
        return hashes

    def joined(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their offsets in it.

        Words i to j (exclusive), joined by spaces, are ``text[offsets[i]:offsets[j] - 1]``.
        """
        keep_mask = self.in_word.copy()
        keep_mask[self.ends] = True
        text = np.frombuffer(self.data, np.uint8)[keep_mask].tobytes()
        return text, sizes_to_offsets(self.ends - self.starts + 1)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start indices, lengths and per-text offsets of ``size``-word sliding windows.

        A text with at least one but fewer than ``size`` words yields a single shorter window.
        """
        word_counts = np.diff(self.bounds)
        window_offsets = sizes_to_offsets(
            np.maximum(word_counts - size + 1, word_counts > 0)
        )
        text_ids = offsets_to_group_ids(window_offsets)
        window_starts = (
            np.arange(window_offsets[-1]) + (self.bounds - window_offsets)[text_ids]
        )
        return window_starts, word_counts.clip(max=size)[text_ids], window_offsets


class WordCache:
    """A bounded, per-worker cache for the results of an expensive per-word function.

    The cache is broadcast as an empty dict. Each Python worker populates its own copy and reuses
    it across tasks. Results never depend on the cache contents.
    """

    def __init__(self, spark: SparkSession, result_type: pa.DataType):
        self._result_type = result_type
        self._known = spark.sparkContext.broadcast({})

    def apply(
        self, compute: Callable[[list[str]], Iterable], words: pa.Array
    ) -> pa.Array:
        """Return the result for each word, passing only distinct cache misses to ``compute``."""
        cache = self._known.value
        encoded = words.dictionary_encode()
        if len(cache) > MOST_CACHED_WORDS:
            cache.clear()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        cache_misses = [word for word in distinct_words if word not in cache]
        cache.update(zip(cache_misses, compute(cache_misses)))
        results = pa.array([cache[word] for word in distinct_words], self._result_type)
        for word in cache_misses:
            if len(word) > MAX_SHORT_WORD_LENGTH:
                del cache[word]
        return results.take(encoded.indices)
