"""Blocking keys for fuzzy matching of 64-bit fingerprints, using the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, and within distance 4 of
either that codeword alone or six codewords. Two words that differ in at most two bits share one of
these nearby codewords: the one that a word halfway between them decodes to.

A fingerprint is split into three segments. If two fingerprints differ in at most three bits, then

- one segment is identical and the next differs in at most two bits, so they share a key made of
  that segment and a codeword near the next; or
- each segment differs in exactly one bit, so they share a key made of three codewords.

This yields about 33 keys per fingerprint. Fewer than one in ten million unrelated pairs collide.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa

from shoptrail.llm.arrays import to_list_array, sizes_to_offsets

GUARANTEED_DISTANCE = 3
# The code's generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
# Bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

_MAX_NEARBY_CODEWORDS = 6
_TABLE_SHIFT = 3 * INDEX_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial (zero for a codeword)."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (GENERATOR << (bit - CHECK_BITS))
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to its error patterns of weight <= 4, lowest first, padded with -1."""
    error_positions = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions]
    )
    error_patterns = error_patterns[
        np.argsort(_compute_syndromes(error_patterns), kind="stable")
    ]
    syndromes = _compute_syndromes(error_patterns)
    table = np.full((1 << CHECK_BITS, _MAX_NEARBY_CODEWORDS), -1)
    table[
        syndromes,
        np.arange(len(error_patterns)) - np.searchsorted(syndromes, syndromes),
    ] = error_patterns
    return table


_CORRECTIONS = _build_correction_table()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of codewords within distance 4, nearest first, padded with -1."""
    error_patterns = _CORRECTIONS[_compute_syndromes(words)]
    return np.where(
        error_patterns < 0, -1, (words[:, None] ^ error_patterns) >> CHECK_BITS
    )


def _extend_keys(keys: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Append each index to each key in the same row. The result is negative if either is -1."""
    return ((keys[:, :, None] << INDEX_BITS) | indices[:, None, :]).reshape(
        len(keys), -1
    )


def compute_blocking_keys(fingerprints: np.ndarray) -> pa.ListArray:
    """Return keys for each signed fingerprint. Any two within Hamming distance 3 share a key."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in SEGMENTS
    ]
    nearby_codewords = [find_nearby_codewords(segment) for segment in segments]
    tables = [
        _extend_keys(segments[i - 1][:, None], nearby_codewords[i]) for i in range(3)
    ]
    tables = [keys | (table_id << _TABLE_SHIFT) for table_id, keys in enumerate(tables)]
    # When two segments differ by one bit, one side only needs to emit its nearest codeword, which
    # is also near the other. If this holds for every segment, all three parities differ: the first
    # decides which side emits all codewords, and their XORs match, so they are included in the key.
    parities = [np.bitwise_count(segment).astype(np.int64) & 1 for segment in segments]
    triple_keys = (4 | (parities[0] ^ parities[1]) << 1 | (parities[1] ^ parities[2]))[
        :, None
    ]
    for emit_all, indices in zip(
        (parities[0] == 1, parities[0] == 1, parities[0] == 0), nearby_codewords
    ):
        is_needed = emit_all[:, None] | (np.arange(_MAX_NEARBY_CODEWORDS) == 0)
        triple_keys = _extend_keys(triple_keys, np.where(is_needed, indices, -1))
    keys = np.hstack([*tables, triple_keys])
    return to_list_array(keys[keys >= 0], sizes_to_offsets((keys >= 0).sum(axis=1)))
