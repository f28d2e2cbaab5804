"""Detect and redact keys and passwords in documents.

Three base patterns match known secret formats. In addition, each value in a credential context is
scored by guess cost and classified as a placeholder, a weak password or a strong secret. Documents
are scanned within their partitions, so no shuffle is needed.
"""

import json
import re
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from shoptrail.llm.batches import with_batch_columns
from shoptrail.llm.columns import sanitize_text
from shoptrail.llm.guess_cost import (
    MIN_PATTERN_LENGTH,
    find_min_cost_segmentation,
    build_word_automaton,
)

# Guess cost thresholds: below PLACEHOLDER_BITS is a placeholder; STRONG_BITS or more is strong.
PLACEHOLDER_BITS = 13.0
STRONG_BITS = 48.0
MASK = "[SECRET]"

# Known secret formats, as (regex, minimum value length). The value is the last capture group.
BASE_PATTERNS = {
    "assign": (
        r"(?i:(password|passwd|secret|token|api_?key))"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = (*BASE_PATTERNS, "weak", "strong")
# Common passwords and placeholders, which an attacker would try first.
COMMON_PASSWORDS = """
    password 123456 12345678 qwerty admin secret changeme letmein welcome test example token key
    pass root guest default dummy sample placeholder redacted your here none null todo true false
    abc abcdef iloveyou monkey dragon master login sunshine princess football hunter
""".split()

_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]*[^\s"',;.]))"""
# Credential contexts: assignments, prose, command lines, URLs and HTTP headers.
_CONTEXT_PATTERNS = (
    r"(?:pass(?:word|wd|phrase|code)|[_-]pass|pwd|secret|token|credentials?"
    rf"""|(?:api|access|private|secret)[_-]?key)["']?\x20*[:=]\x20*{_VALUE_PATTERN}""",
    rf"pass(?:word|phrase|code) is:? +{_VALUE_PATTERN}",
    rf"--(?:password|token|secret) +{_VALUE_PATTERN}",
    r"://[^\s/:@]*:([^\s/@]+)@",
    r"authorization: *(?:basic|bearer) +([a-z0-9+/_.=~-]+)",
)
_CREDENTIAL_PATTERN = f"(?i:{'|'.join(_CONTEXT_PATTERNS)})"
_VARIABLE_PATTERN = r"\$[A-Z_]+|\$?\{.*\}|<.*>|%\w+%"
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _ in BASE_PATTERNS.values()), _CREDENTIAL_PATTERN]
)
_FINDINGS_SCHEMA = (
    "secrets array<struct<kind string, start int, end int, guess_bits double, spelling string,"
    "value_start int>>, redacted_text string"
)


def load_vocabulary_words(path: str) -> list[str]:
    """Load the whole words of a byte-level BPE vocabulary in ID order (most frequent first)."""
    token_ids = json.loads(Path(path).read_text(encoding="utf-8"))["model"]["vocab"]
    word_pattern = re.compile(f"Ġ[A-Za-z]{{{MIN_PATTERN_LENGTH},}}")
    return [
        t[1:].lower()
        for t in sorted(token_ids, key=token_ids.get)
        if word_pattern.fullmatch(t)
    ]


class _Secret(NamedTuple):
    kind: str
    start: int
    end: int
    guess_bits: float | None
    spelling: str | None
    value_start: int


def _iter_secrets(text: str, automaton: ahocorasick.Automaton) -> Iterator[_Secret]:
    """Yield secrets one pattern at a time, so that a stable sort by start breaks ties by kind."""
    for kind, (pattern, min_length) in BASE_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[match.lastindex]) >= min_length:
                yield _Secret(
                    kind, *match.span(), None, None, match.start(match.lastindex)
                )
    for match in re.finditer(_CREDENTIAL_PATTERN, text, re.ASCII):
        value, (start, end) = match[match.lastindex], match.span(match.lastindex)
        bits, segments = find_min_cost_segmentation(value, automaton)
        if bits >= PLACEHOLDER_BITS and not re.fullmatch(_VARIABLE_PATTERN, value):
            kind = "strong" if bits >= STRONG_BITS else "weak"
            segment_kinds = [s.kind for s in segments]
            yield _Secret(kind, start, end, bits, " ".join(segment_kinds), start)


def _redact_text(text: str, secrets: list[_Secret]) -> str:
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            parts += [text[cursor:start], MASK]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_secrets(docs: DataFrame, ranked_words: Sequence[str] = ()) -> DataFrame:
    """Add the ``secrets`` detected in ``text`` and a ``redacted_text`` with their values masked.

    Each secret has a ``kind`` and ``start``/``end`` offsets in code points (end exclusive). Secrets
    are sorted by start, then in ``KINDS`` order, and different kinds may overlap. "weak" and
    "strong" secrets also have ``guess_bits`` and ``spelling``, the segment kinds of the
    minimum-cost segmentation. An "assign" secret spans the whole assignment, but masking begins at
    ``value_start``, so the keyword stays readable.
    ``ranked_words`` is the guess cost dictionary (lowercase, most frequent first) and is broadcast.

    Null and empty texts have no secrets and are unchanged. All rows are preserved, including
    duplicates, and output columns overwrite existing columns of the same name.
    Texts are never truncated, and empty input produces an empty result.
    """
    automaton = build_word_automaton([*COMMON_PASSWORDS, *ranked_words])
    automaton_bc = docs.sparkSession.sparkContext.broadcast(automaton)

    def scan_batch(texts: pa.Array):
        secrets = [[]] * len(texts)
        redacted = [None] * len(texts)
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[i].as_py()
            secrets[i] = sorted(
                _iter_secrets(text, automaton_bc.value), key=lambda s: s.start
            )
            redacted[i] = _redact_text(text, secrets[i])
        return secrets, redacted

    scanned_df = with_batch_columns(
        docs, [sanitize_text()], _FINDINGS_SCHEMA, scan_batch
    )
    return scanned_df.withColumn("redacted_text", coalesce("redacted_text", "text"))
