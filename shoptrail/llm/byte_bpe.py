"""Executor-side byte-level BPE: encode, decode, and merge separately encoded chunks.

The pre-tokenizer splits text with a regex before BPE merges are applied, and it always splits where
whitespace follows non-whitespace. Text on one side of such a *hard boundary* cannot affect the
tokens on the other side. The same holds between a letter and a punctuation mark, so a word is
encoded once regardless of the punctuation that follows it.
"""

import json
from itertools import chain, pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shoptrail.llm.arrays import (
    to_list_array,
    from_utf8_buffers,
    sizes_to_offsets,
    split_at_bytes,
    get_list_offsets,
    is_utf8_start_byte,
    to_utf8_buffers,
)
from shoptrail.llm.words import WordCache

FIRST_REACH = 8
# Much larger batches double the tokenizer's time per word.
WORDS_PER_CALL = 500

_PRE_TOKENIZER_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
# Bytes that map to themselves in the vocabulary; the rest map to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPACES = [chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()]
_PUNCTUATION = b".,;:!?"
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
_MAY_END_SPACE = np.isin(np.arange(256), [space.encode()[-1] for space in _SPACES])


def _load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    config = json.loads(tokenizer.to_str())
    spans_whitespace = any(
        token["lstrip"]
        or token["rstrip"]
        or not set(token["content"]).isdisjoint(_SPACES)
        for token in config["added_tokens"]
    )
    is_supported_pre_tokenizer = (
        _PRE_TOKENIZER_CONFIG.items() <= (config["pre_tokenizer"] or {}).items()
    )
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or spans_whitespace
        or not is_supported_pre_tokenizer
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return tokenizer


def _get_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100)
    )
    added_tokens = {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return pa.array(
        added_tokens.get(token_id)
        or tokenizer.id_to_token(token_id).translate(unicode_to_byte).encode("latin-1")
        for token_id in range(tokenizer.get_vocab_size())
    )


def _build_punctuation_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the punctuation bytes that do not appear in any added token."""
    added_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return np.isin(np.arange(256), list(set(_PUNCTUATION) - set(added_chars.encode())))


def _find_word_ends(data: np.ndarray, is_punctuation: np.ndarray) -> np.ndarray:
    """Return offsets where whitespace follows non-whitespace or punctuation follows a letter."""
    positions = np.flatnonzero((_IS_ASCII_SPACE | is_punctuation).take(data))
    prev_bytes = data[positions - 1]
    return positions[
        np.where(
            is_punctuation[data[positions]],
            _IS_LETTER[prev_bytes],
            ~_MAY_END_SPACE[prev_bytes],
        )
    ]


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


class ByteBpe:
    """A tokenizer loaded from a ``tokenizers`` JSON file. Only the driver needs to read the file."""

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = _load_tokenizer(path)
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._tokens = _get_token_bytes(tokenizer)
        data, offsets = to_utf8_buffers(self._tokens)
        self._sizes = np.diff(offsets).astype(np.int32)
        self._first_bytes = data[offsets[:-1]]
        self._last_bytes = data[offsets[1:] - 1]
        self._id_type = np.min_scalar_type(len(self._tokens))
        self._is_mark = _build_punctuation_mask(tokenizer)
        self._cache = WordCache(spark, pa.binary())

    def _ids(self, parts: list[str]) -> list[int]:
        tokenizer = self._tokenizer.value
        return tokenizer.encode(
            parts, is_pretokenized=True, add_special_tokens=False
        ).ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        batches = (
            words[i : i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), self._id_type)
        word_offsets = sizes_to_offsets([len(word.encode()) for word in words])
        packed_offsets = (
            np.searchsorted(sizes_to_offsets(self._sizes[ids]), word_offsets)
            * ids.itemsize
        )
        packed_ids = ids.tobytes()
        return [
            packed_ids[start:end] for start, end in pairwise(packed_offsets.tolist())
        ]

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as token IDs, packed in the smallest dtype that fits the vocabulary."""
        data, text_offsets = to_utf8_buffers(texts)
        words = split_at_bytes(data, text_offsets, _find_word_ends(data, self._is_mark))
        packed_ids, packed_offsets = to_utf8_buffers(
            self._cache.apply(self._encode_words, words.flatten())
        )
        return from_utf8_buffers(
            packed_ids, packed_offsets[get_list_offsets(words)]
        ).view(pa.binary())

    def unpack(self, packed_ids: pa.Array) -> pa.ListArray:
        """Convert packed token IDs to lists of integers."""
        data, offsets = to_utf8_buffers(packed_ids)
        return to_list_array(
            data.view(self._id_type).astype(np.int32), offsets // self._id_type.itemsize
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list to text, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < len(self._tokens))
        data, offsets = to_utf8_buffers(self._tokens.take(ids[is_known]))
        offsets = offsets[sizes_to_offsets(is_known)[get_list_offsets(id_lists)]]
        return [
            str(data[start:end], "utf-8", "replace") for start, end in pairwise(offsets)
        ]

    def mend(self, chunks: list[bytes]) -> bytes:
        """Merge the packed token IDs of consecutive chunks into those of the full text.

        A window around each chunk boundary is re-encoded and doubled until the old and new tokens
        match up to a hard boundary on both sides. The tokens between the two are then exact.
        """
        packed_ids = np.frombuffer(b"".join(chunks), self._id_type)
        first_bytes = self._first_bytes[packed_ids]
        last_bytes = self._last_bytes[packed_ids]
        is_hard_boundary = (
            _IS_ASCII_SPACE[first_bytes[1:]] & ~_MAY_END_SPACE[last_bytes[:-1]]
        )
        hard_boundary_mask = b"\1" + is_hard_boundary.tobytes() + b"\1"
        char_boundary_mask = is_utf8_start_byte(first_bytes).tobytes() + b"\1"
        text, offsets = to_utf8_buffers(self._tokens.take(packed_ids))
        ids = packed_ids.tolist()
        merged_ids = []
        cursor = 0
        for boundary in (
            sizes_to_offsets([len(chunk) for chunk in chunks]) // packed_ids.itemsize
        ).tolist():
            radius = FIRST_REACH
            while cursor < boundary and not hard_boundary_mask[boundary]:
                start = char_boundary_mask.rfind(
                    1, cursor, max(boundary - radius, cursor) + 1
                )
                end = char_boundary_mask.find(1, min(boundary + radius, len(ids)))
                old_ids = ids[start:end]
                new_ids = self._ids([str(text[offsets[start] : offsets[end]], "utf-8")])
                left = hard_boundary_mask.rfind(
                    1,
                    start,
                    min(start + _common_prefix_length(old_ids, new_ids), boundary) + 1,
                )
                right = hard_boundary_mask.find(
                    1,
                    max(
                        end - _common_prefix_length(old_ids[::-1], new_ids[::-1]),
                        boundary,
                    ),
                    end + 1,
                )
                if left >= 0 and right >= 0:
                    merged_ids += (
                        ids[cursor:left]
                        + new_ids[left - start : len(new_ids) - (end - right)]
                    )
                    cursor = right
                radius *= 2
        return np.array(merged_ids + ids[cursor:], self._id_type).tobytes()
