"""Compute unigram tokenizer token counts without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary matches in each word, and a Viterbi forward pass
tracks the best score and its token count at each position. No lattice or backtracking is needed.
"""

import json
from collections.abc import Iterable, Sequence
from math import inf
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, left, lit, when
from sentencepiece import SentencePieceProcessor

from shoptrail.llm.arrays import (
    split_at_bytes,
    sum_by_group,
    get_list_offsets,
    to_utf8_buffers,
)
from shoptrail.llm.batches import with_batch_columns
from shoptrail.llm.columns import sanitize_text
from shoptrail.llm.words import SPACE, WordCache

WORD_BOUNDARY_MARKER = "▁"
# The tokenizer scores unknown characters as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0


class Vocabulary(NamedTuple):
    """Vocabulary pieces and their scores, ordered by piece ID."""

    pieces: Sequence[tuple[str, float]]
    unknown_id: int
    byte_fallback: bool


def load_vocabulary(path: str) -> Vocabulary:
    """Load scored pieces from a SentencePiece model or a ``tokenizers`` JSON unigram model."""
    if path.endswith(".json"):
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        if model["type"] != "Unigram":
            raise ValueError(f"The pieces of {path} have no scores.")
        pieces = [(piece, score) for piece, score in model["vocab"]]
        return Vocabulary(pieces, model["unk_id"], model.get("byte_fallback", False))
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [
        (model.id_to_piece(piece_id), model.get_score(piece_id)) for piece_id in ids
    ]
    return Vocabulary(pieces, model.unk_id(), any(map(model.is_byte, ids)))


def _build_automaton(vocabulary: Vocabulary) -> ahocorasick.Automaton:
    """Build an automaton over the pieces, with word boundary markers replaced by spaces.

    Matches that end at the same position are returned longest first.
    """
    automaton = ahocorasick.Automaton()
    for piece_id, (piece, score) in enumerate(vocabulary.pieces):
        if " " not in piece:
            payload = (len(piece), score, piece_id == vocabulary.unknown_id)
            automaton.add_word(piece.replace(WORD_BOUNDARY_MARKER, " "), payload)
    automaton.make_automaton()
    return automaton


def _count_viterbi_tokens(word: str, matches: Iterable, byte_fallback: bool) -> int:
    """Count the tokens on the Viterbi path. The strict comparison gives ties to the longer piece.

    Consecutive unknown pieces fuse into one token, or one token per byte with ``byte_fallback``.
    ``fused_counts`` holds the token count after fusing for each path that ends in unknown pieces.
    """
    scores = [0.0] + [-inf] * len(word)
    counts = [0] * (len(word) + 1)
    fused_counts = {}
    for last_index, (length, score, is_unknown) in matches:
        end = last_index + 1
        start = end - length
        score += scores[start]
        if score > scores[end]:
            scores[end], counts[end] = score, counts[start] + 1
            if is_unknown:
                n_added = (
                    len(word[start:end].encode())
                    if byte_fallback
                    else start not in fused_counts
                )
                fused_counts[end] = fused_counts.get(start, counts[start]) + n_added
                if length == 1 or start in fused_counts:
                    counts[end] = fused_counts[end]
            elif fused_counts:
                fused_counts.pop(end, None)
    return counts[-1]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or overwrite ``n_tokens``. All rows are preserved, including duplicates.

    Counts match the ``tokenizers`` library on ``text``, using a unigram model of this vocabulary,
    the Metaspace pre-tokenizer and no normalizer: each space starts a word, and a leading space is
    added if missing. Null and empty texts have zero tokens.
    Texts are never truncated, and empty input produces an empty result.
    """
    automaton_bc = docs.sparkSession.sparkContext.broadcast(
        _build_automaton(vocabulary)
    )
    alphabet = frozenset(
        p.replace(WORD_BOUNDARY_MARKER, " ")
        for p, _ in vocabulary.pieces
        if len(p) == 1
    )
    unk_payload = (
        1,
        min(score for _, score in vocabulary.pieces) - UNKNOWN_PENALTY,
        True,
    )
    byte_fallback = vocabulary.byte_fallback
    cache = WordCache(docs.sparkSession, pa.int64())

    def count_word_tokens(words: list[str]):
        find_matches = automaton_bc.value.iter
        for word in words:
            matches = find_matches(word)
            if not alphabet.issuperset(word):
                unknowns = [
                    (i, unk_payload)
                    for i, char in enumerate(word)
                    if char not in alphabet
                ]
                matches = sorted([*matches, *unknowns], key=lambda match: match[0])
            yield _count_viterbi_tokens(word, matches, byte_fallback)

    def count_text_tokens(texts: pa.Array):
        data, offsets = to_utf8_buffers(
            pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")
        )
        words = split_at_bytes(data, offsets, np.flatnonzero(data == SPACE))
        counts = cache.apply(count_word_tokens, words.flatten())
        return [sum_by_group(counts.to_numpy(), get_list_offsets(words))]

    text = sanitize_text()
    skip_prefix = left(text, lit(1)).isin("", " ", WORD_BOUNDARY_MARKER)
    prefixed_text = when(skip_prefix, text).otherwise(concat(lit(" "), text))
    return with_batch_columns(docs, [prefixed_text], "n_tokens long", count_text_tokens)
