"""Naive reference implementations of the corpus operators that process one document at a time."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable

from tokenizers import Tokenizer, models, pre_tokenizers
from xxhash import xxh64_intdigest

from shoptrail.llm.token_counts import Vocabulary

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BENCHMARK_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    rules = (
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    )
    secrets = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def build_benchmark_ngrams(
    items: Iterable[tuple], ngram_size: int = 10
) -> dict[tuple, set[str]]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = re.findall(BENCHMARK_WORD_PATTERN, lower(text))
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[tuple(words[start : start + ngram_size])].add(
                "" if item_id is None else str(item_id)
            )
    return ngram_index


def contamination(
    text: str | None, ngram_index: dict
) -> tuple[int, list[int], list[str]]:
    """Return the word count, contaminated word positions and matching benchmark item IDs."""
    words = re.findall(BENCHMARK_WORD_PATTERN, lower(text))
    hit_positions = set()
    item_ids = set()
    for ngram_size in set(map(len, ngram_index)):
        for start in range(len(words) - ngram_size + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + ngram_size])):
                hit_positions.update(range(start, start + ngram_size))
                item_ids.update(matched_ids)
    return len(words), sorted(hit_positions), sorted(item_ids)


def simhash(text: str | None, shingle_size: int = 3) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint of a text."""
    words = re.findall(WORD_PATTERN, lower(text))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        f"{xxh64_intdigest(' '.join(words[i : i + shingle_size]).encode(), 42):064b}"
        for i in starts
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def components(fingerprints: Iterable[int], max_distance: int = 3) -> dict[int, int]:
    """Map each fingerprint to its connected component's minimum, using all-pairs Hamming distance."""
    unvisited, component_ids = set(fingerprints), {}
    for root in sorted(unvisited):
        queue = [root] if root in unvisited else []
        unvisited.discard(root)
        for node in queue:
            component_ids[node] = root
            neighbours = {
                other
                for other in unvisited
                if ((other ^ node) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            queue += neighbours
    return component_ids


def quality_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_shared_lines(docs: list[tuple], min_documents: int = 3) -> list[tuple]:
    """Deduplicate lines across (doc_id, text) rows and return (doc_id, n_lines, n_dropped, text) rows."""

    def normalize_line(line: str) -> str:
        return lower(line.strip(" \t\n\v\f\r"))

    def get_rank(doc_id: int | None) -> float:
        return float("-inf") if doc_id is None else doc_id

    ranks_by_line = defaultdict(list)
    for doc_id, text in docs:
        for line_key in {normalize_line(line) for line in (text or "").split("\n")}:
            ranks_by_line[line_key].append(get_rank(doc_id))
    max_rank_by_line = {
        k: max(v)
        for k, v in ranks_by_line.items()
        if len(k) >= 20 and len(v) >= min_documents
    }
    results = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_rank_by_line.get(normalize_line(line), get_rank(doc_id))
            == get_rank(doc_id)
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return results


def build_unigram_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    tokenizer = Tokenizer(models.Unigram(list(vocabulary.pieces), *vocabulary[1:]))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer
