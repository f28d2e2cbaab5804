"""Tests for benchmark decontamination against a brute-force n-gram search."""

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import decontamination
from shoptrail.llm.decontamination import decontaminate, find_contamination
from tests.comparing import assert_rows, get_query_plan
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text
from tests.made_up import table

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
QUESTION = "one two three four five six seven eight nine ten eleven"


@pytest.mark.parametrize(
    "most_bytes", [10**6, 300], ids=["one_broadcast", "several_broadcasts"]
)
def test_contamination_matches_reference(spark, chance, most_bytes):
    long_texts = [generate_text(chance, n_words) for n_words in (10, 11, 40, 40)]
    items = [
        *zip((2, 10, 3, 3), long_texts),
        (None, long_texts[0]),
        (2, long_texts[0]),
        (7, "BA, la!"),
        (8, "été"),
    ]
    items += [(5, None), (6, " ... "), (9, "x" * 3000)]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(chance, 300) for _ in range(20))]
    for item_text in long_texts:
        words = item_text.split()
        texts += [
            item_text.upper(),
            " ".join(words[:9]),
            " ".join(words[9:]),
            ",\n".join(words * 2),
        ]
    result_df = find_contamination(
        documents(spark, texts),
        table(spark, ITEMS_SCHEMA, items),
        most_broadcast_bytes=most_bytes,
    )
    ngram_index = plain.build_benchmark_ngrams(items)
    expected = [
        (doc_id, *plain.contamination(text, ngram_index))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        result_df.select("doc_id", "n_words", "hit_words", "item_ids"), expected
    )


def test_hash_collision_is_not_a_match(monkeypatch):
    def constant_hash(_, starts, lengths):
        return np.zeros(len(starts), np.uint64)

    monkeypatch.setattr(decontamination._RollingHash, "of", constant_hash)
    items = pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]})
    ngram_index = decontamination._WindowIndex(
        **decontamination._index_windows(items, 10)
    )
    empty_lists = pa.array([[]], pa.list_(pa.int32()))
    _, hit_words, item_ids, _ = ngram_index.scan(
        pa.array(["b a c d"]), empty_lists, empty_lists
    )
    assert (hit_words.to_pylist(), item_ids) == ([[2, 3]], [["2"]])


def test_removes_contaminated_documents_or_spans(spark):
    docs_df = documents(
        spark, [f"Début: {QUESTION.title()}. Fin {QUESTION}", "clean", None]
    )
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, QUESTION)])
    assert_rows(decontaminate(docs_df, benchmark_df), [(1, "clean"), (2, None)])
    cleaned_df = decontaminate(docs_df, benchmark_df, remove="spans")
    assert_rows(cleaned_df, [(0, "Début: . Fin "), (1, "clean"), (2, None)])
    assert "Exchange" not in get_query_plan(cleaned_df)
