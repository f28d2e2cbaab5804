"""Tests that the word cache avoids recomputation, preserves results and stays bounded."""

import pyarrow as pa

from shoptrail.llm import words


def test_caches_words_within_length_and_capacity_limits(spark, monkeypatch):
    monkeypatch.setattr(words, "MOST_CACHED_WORDS", 3)
    cache = words.WordCache(spark, pa.int64())
    cache_misses = []
    long_word = "x" * (words.MAX_SHORT_WORD_LENGTH + 1)

    def compute_lengths(uncached_words: list[str]):
        cache_misses.append(uncached_words)
        return map(len, uncached_words)

    for batch in (
        ["a", "bb", "a", long_word],
        ["bb", long_word, "ccc", "d"],
        ["a"],
        [],
    ):
        actual = cache.apply(compute_lengths, pa.array(batch, pa.string()))
        assert actual.to_pylist() == [len(word) for word in batch]
    assert cache_misses == [["a", "bb", long_word], [long_word, "ccc", "d"], ["a"], []]
