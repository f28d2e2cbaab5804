"""Vectorized operations on strings, lists and hashes.

Groups of consecutive elements are described by ``offsets``: group i runs from ``offsets[i]`` up to,
but not including, ``offsets[i + 1]``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to offsets."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists into their flattened values."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each group, returning zero for empty groups."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per group."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings, and their byte offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Invert :func:`to_utf8_buffers`. The bytes are not validated."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def split_at_bytes(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> pa.ListArray:
    """Split each string before the given byte positions. An empty string yields no segments."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        from_utf8_buffers(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def get_character_spans(segments: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each :func:`split_at_bytes` segment's start and end in its string, in code points."""
    char_offsets = sizes_to_offsets(pc.utf8_length(segments.flatten()).to_numpy())
    list_offsets = get_list_offsets(segments)
    text_starts = np.repeat(char_offsets[list_offsets[:-1]], np.diff(list_offsets))
    return char_offsets[:-1] - text_starts, char_offsets[1:] - text_starts


class HashSet:
    """A sorted set of 64-bit hashes, with a prefilter that rejects most misses in one lookup."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        prefix_bits = len(sorted_hashes).bit_length() + 3
        self._shift = 64 - prefix_bits
        self._flags = np.zeros(1 << prefix_bits, bool)
        self._flags[sorted_hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching ``hashes`` and the first position of each in the set."""
        candidates = np.flatnonzero(self._flags[(hashes >> self._shift).view(np.int64)])
        positions = np.searchsorted(self.hashes, hashes[candidates]).clip(
            max=len(self.hashes) - 1
        )
        is_member = self.hashes[positions] == hashes[candidates]
        return candidates[is_member], positions[is_member]
