"""Estimate password strength from the minimum-cost segmentation into common patterns.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Costs are in bits
(log2 of the number of guesses), so they are additive across consecutive segments.
"""

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import inf, log2
from typing import NamedTuple

import ahocorasick

# Penalty for each additional segment.
SEGMENT_BITS = 2.0
MAX_REPEAT_UNIT_LENGTH = 16
MIN_PATTERN_LENGTH = 3

# US keyboard rows as (unshifted keys, shifted keys, horizontal offset).
_KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1.75),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.25),
)
_KEY_POSITIONS = {
    key: (row, column + offset)
    for row, (unshifted, shifted, offset) in enumerate(_KEYBOARD)
    for keys in (unshifted, shifted)
    for column, key in enumerate(keys)
}
_NEIGHBOURS_PER_KEY = 6
_LOWER_CASE = {
    code_point: code_point + 32 for code_point in range(ord("A"), ord("Z") + 1)
}
_LEET_SUBSTITUTIONS = str.maketrans("0134578@$!", "oieastbasi")
_YEAR = r"(?:19|20)?\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
# Date formats as (regex, number of possible dates).
_DATE_PATTERNS = (
    (r"(?:19|20)\d\d", 200),
    (rf"{_YEAR}(?P<gap>[-/._]?){_MONTH}(?P=gap){_DAY}", 200 * 366),
    (rf"{_DAY}(?P<gap>[-/._]?){_MONTH}(?P=gap){_YEAR}", 200 * 366),
    (rf"{_MONTH}(?P<gap>[-/._]?){_DAY}(?P=gap){_YEAR}", 200 * 366),
)


class Segment(NamedTuple):
    """A span of a value, with its pattern type and guess cost in bits."""

    kind: str
    start: int
    end: int
    bits: float


def build_word_automaton(ranked_words: Sequence[str]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton from one or more lowercase words, given in guess order."""
    automaton = ahocorasick.Automaton()
    for rank, word in enumerate(dict.fromkeys(ranked_words), start=1):
        automaton.add_word(word, (len(word), log2(rank)))
    automaton.make_automaton()
    return automaton


def character_bits(character: str) -> float:
    """Return the brute-force cost by character class: digit, letter, symbol or non-ASCII."""
    if not character.isascii():
        return log2(100)
    return log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _match_words(value: str, automaton: ahocorasick.Automaton) -> Iterator[Segment]:
    """Yield dictionary matches, with extra bits for capitalization and leet substitutions."""
    lowercased = value.translate(_LOWER_CASE)
    for variant in dict.fromkeys(
        (lowercased, lowercased.translate(_LEET_SUBSTITUTIONS))
    ):
        for end_index, (length, bits) in automaton.iter(variant):
            span = slice(end_index + 1 - length, end_index + 1)
            uppercase_bits = (
                1 if value[span].isupper() else sum(map(str.isupper, value[span]))
            )
            leet_bits = sum(a != b for a, b in zip(lowercased[span], variant[span]))
            yield Segment(
                "word", span.start, span.stop, bits + uppercase_bits + leet_bits
            )


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, n_dates in _DATE_PATTERNS:
        for match in re.finditer(f"(?=({pattern}))", value, re.ASCII):
            yield Segment(
                "date", *match.span(1), log2(n_dates) + 2 * (not match[1].isdigit())
            )


def _match_repeats(value: str) -> Iterator[Segment]:
    """Yield maximal spans that repeat the preceding text, scored by unit length and span length."""
    for unit_length in range(1, MAX_REPEAT_UNIT_LENGTH + 1):
        is_repeat = bytes(
            prev == curr for prev, curr in zip(value, value[unit_length:])
        )
        for run in re.finditer(b"\1{%d,}" % max(unit_length, 2), is_repeat):
            yield Segment(
                "repeat",
                unit_length + run.start(),
                unit_length + run.end(),
                log2(unit_length * len(run[0])),
            )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield sequences of adjacent keys, scored by starting key, length and number of turns."""
    positions = [_KEY_POSITIONS.get(key, (inf, inf)) for key in value]
    start, turns, direction = 0, 0, None
    for i in range(1, len(value)):
        step = tuple(curr - prev for curr, prev in zip(positions[i], positions[i - 1]))
        if step == (0, 0) or not all(abs(distance) <= 1 for distance in step):
            start, turns, direction = i, 0, None
            continue
        turns = turns + (step != direction)
        direction = step
        if (length := i + 1 - start) >= MIN_PATTERN_LENGTH:
            bits = log2(len(_KEY_POSITIONS) * length) + turns * log2(
                _NEIGHBOURS_PER_KEY
            )
            yield Segment("walk", start, i + 1, bits)


def find_patterns(value: str, automaton: ahocorasick.Automaton) -> list[Segment]:
    """Return all word, date, repeat and keyboard walk matches in a value. Matches may overlap."""
    return [
        *_match_words(value, automaton),
        *_match_dates(value),
        *_match_repeats(value),
        *_match_keyboard_walks(value),
    ]


def find_min_cost_segmentation(
    value: str, automaton: ahocorasick.Automaton
) -> tuple[float, list[Segment]]:
    """Return a value's minimum guess cost and the segments that achieve it, in linear time.

    ``min_costs[i]`` is the minimum cost of the first i characters. The best segmentation ending in
    a brute-force span is tracked separately, since that span can grow without a segment penalty.
    """
    matches_by_end = defaultdict(list)
    for segment in find_patterns(value, automaton):
        matches_by_end[segment.end].append(segment)
    min_costs = array("d", [-SEGMENT_BITS])
    starts = array("q", [0])
    kinds = [""]
    brute_force = Segment("brute", 0, 0, 0.0)
    for i, character in enumerate(value):
        if min_costs[i] < min_costs[brute_force.start] + brute_force.bits:
            brute_force = Segment("brute", i, i, 0.0)
        brute_force = Segment(
            "brute",
            brute_force.start,
            i + 1,
            brute_force.bits + character_bits(character),
        )
        best_segment = min(
            [brute_force, *matches_by_end.pop(i + 1, [])],
            key=lambda s: min_costs[s.start] + s.bits,
        )
        min_costs.append(
            min_costs[best_segment.start] + best_segment.bits + SEGMENT_BITS
        )
        starts.append(best_segment.start)
        kinds.append(best_segment.kind)
    segments, end = [], len(value)
    while end:
        start = starts[end]
        segments.append(
            Segment(
                kinds[end], start, end, min_costs[end] - min_costs[start] - SEGMENT_BITS
            )
        )
        end = start
    return max(min_costs[-1], 0.0), segments[::-1]
