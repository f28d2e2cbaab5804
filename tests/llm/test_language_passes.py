"""Tests that language ID predictions match whether per-row scores are materialized or recomputed."""

import pytest
from pyspark.sql.functions import col, substring, when

from shoptrail.llm import hosts, tables
from shoptrail.llm.language_id import identify_languages, train_language_model
from shoptrail.operators import skew
from tests.comparing import assert_rows, to_rows


@pytest.mark.parametrize(
    "most_broadcast_bytes", [10**6, -1], ids=["broadcast", "salted"]
)
def test_scoring_twice_gives_same_predictions(
    spark, small_corpus, monkeypatch, most_broadcast_bytes
):
    docs_df = tables.documents(spark, small_corpus)
    model = train_language_model(docs_df)
    # Truncate the text so that the priors determine the prediction.
    docs_df = docs_df.withColumn("text", substring("text", 1, 4))
    docs_df = docs_df.withColumn("source", when(col("doc_id") % 9 > 0, col("source")))
    options = {"address": "source", "declared": "lang", "carry": ["doc_id"]}
    expected = to_rows(identify_languages(docs_df, model, **options))
    monkeypatch.setattr(hosts, "MOST_BROADCAST_BYTES", most_broadcast_bytes)
    monkeypatch.setattr(skew, "MOST_ORDINARY_ROWS", 45)
    assert_rows(
        identify_languages(docs_df, model, score_twice=True, **options), expected
    )
