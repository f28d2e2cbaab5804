"""Tests for line deduplication against a dictionary-based reference, and for its perfect hash."""

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, lit

from shoptrail.llm import line_dedup
from shoptrail.llm.line_dedup import build_line_index, drop_shared_lines
from shoptrail.llm.perfect_hash import PerfectHash
from tests.comparing import assert_rows, get_query_plan
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text
from tests.made_up import table

NAVIGATION_LINE = "Home | News | Contact us"


@pytest.mark.parametrize("size", [1, 2, 64, 50_000])
def test_hash_is_minimal_and_perfect(size):
    rng = np.random.default_rng(size)
    high = rng.integers(0, 3, size, np.uint64)
    low = rng.permutation(size).astype(np.uint64)
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.places(high, low)) == list(range(size))
    assert perfect_hash.places(high + 3, low).max() < size
    assert 64 * len(perfect_hash.words) <= 4 * size + 256


@pytest.mark.parametrize(
    "most_broadcast_lines", [10**6, -1], ids=["in_place", "at_shards"]
)
def test_deduplicated_text_matches_reference(
    spark, chance, monkeypatch, most_broadcast_lines
):
    monkeypatch.setattr(line_dedup, "PROBES_PER_GROUP", 40)
    lines = (
        [generate_text(chance, 5) for _ in range(300)]
        + [NAVIGATION_LINE] * 150
        + [f" {NAVIGATION_LINE.upper()}\r", ""] * 20
    )
    docs = [
        (doc_id, "\n".join(chance.choices(lines, k=chance.randrange(12))))
        for doc_id in range(-50, 100)
    ]
    docs += [
        *enumerate(EDGE_CASE_TEXTS * 3, start=200),
        *docs[:5],
        (None, NAVIGATION_LINE),
        (None, lines[0]),
    ]
    docs_df = table(spark, "doc_id BIGINT, text STRING", docs)
    index = build_line_index(docs_df, lines_per_shard=25)
    assert index.n_shards > 4
    for threshold in (2, 3):
        deduplicated_df = drop_shared_lines(
            docs_df, index, threshold, most_broadcast_lines
        )
        result_df = deduplicated_df.select(
            "doc_id", "n_lines", "n_dropped", coalesce("text", lit(""))
        )
        assert_rows(result_df, plain.remove_shared_lines(docs, threshold))


def test_deduplication_requires_20_characters_and_three_documents(spark):
    short_line = "é" * 19
    long_line = "é" * 20
    rare_line = "r" * 20
    texts = [
        f" {short_line} \n{long_line}\n{rare_line}\n{rare_line}",
        f"{short_line}\n{long_line}\n{long_line.upper()}\n{rare_line}",
    ]
    deduplicated_df = drop_shared_lines(
        documents(spark, [*texts, f"{long_line}\n{short_line}\n{long_line}", None])
    )
    expected = [
        f" {short_line} \n{rare_line}\n{rare_line}",
        f"{short_line}\n{long_line.upper()}\n{rare_line}",
    ]
    expected += [f"{long_line}\n{short_line}\n{long_line}", None]
    assert_rows(deduplicated_df.select("doc_id", "text"), list(enumerate(expected)))
    assert "Exchange" not in get_query_plan(deduplicated_df)
