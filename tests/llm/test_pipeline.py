"""Tests for the pipeline on a synthetic corpus with one case targeting each stage."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from shoptrail import scratch
from shoptrail.llm import tables
from tests.comparing import assert_rows
from tests.llm.made_up import generate_text, write_corpus_folder

FOOTER = "bala bale bali balo balu laba"


@pytest.fixture
def corpus(chance) -> dict:
    clean_texts = [generate_text(chance, 600) for _ in range(8)]
    question = generate_text(chance, 15)
    texts = {
        1: f"{clean_texts[0]}\n{FOOTER}",
        2: f"{FOOTER}\n{clean_texts[1]}",
        3: f"{clean_texts[2]}\n{FOOTER}",
        4: clean_texts[3],
        5: clean_texts[3].upper().replace(" ", "  "),
        6: f"{clean_texts[4]} {question}",
        7: generate_text(chance, 600, "zz"),
        8: clean_texts[5],
        9: generate_text(chance, 200_000),
        10: None,
        11: "",
        12: "12 34",
        None: clean_texts[6],
    }
    labels = {7: "zz", 8: None}
    docs = [
        (doc_id, text, labels.get(doc_id, "aa"), doc_id and "s", None)
        for doc_id, text in texts.items()
    ]
    return {"documents": docs + docs[3:4], "benchmark": [(1, question), (None, None)]}


def test_each_stage_takes_effect_and_preserves_schema(
    spark, tmp_path, corpus, tokenizer
):
    data_dir = write_corpus_folder(tmp_path, **corpus)
    conflicting_columns = (
        "kept",
        "language",
        "document",
        "carried",
        "row_key",
        "n_dropped",
        "contaminated",
    )
    docs_df = tables.documents(spark, data_dir).withColumns(
        dict.fromkeys(conflicting_columns, lit("mine"))
    )
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = {}
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = scratch.materialize(stage(spark, docs_df, data_dir), name)
        doc_ids_by_stage[name] = sorted(
            row.doc_id or 0 for row in docs_df.select("doc_id").collect()
        )
        assert docs_df.dtypes == input_dtypes

    assert doc_ids_by_stage == {
        "language_id": [0, 1, 2, 3, 4, 4, 5, 6, 7, 8, 9],
        "line_dedup": [0, 1, 2, 3, 4, 4, 5, 6, 7, 8, 9],
        "simhash_near_dedup": [0, 1, 2, 3, 4, 6, 7, 8, 9],
        "benchmark_decontamination": [0, 1, 2, 3, 4, 7, 8, 9],
    }
    rows = docs_df.collect()
    assert [row.doc_id for row in rows if FOOTER in row.text] == [3]
    assert all(row.n_chars == len(row.text) for row in rows)
    assert all(row.lang == ("zz" if row.doc_id == 7 else "aa") for row in rows)
    assert {row[name] for row in rows for name in conflicting_columns} == {"mine"}
    encoded_df = encode(spark, docs_df, data_dir).select(
        "doc_id", "token_ids", "round_trip_ok"
    )
    assert_rows(
        encoded_df, [(row.doc_id, tokenizer.encode(row.text).ids, True) for row in rows]
    )


def test_retains_corpus_without_language_labels(spark, tmp_path, chance, caplog):
    rows = [(doc_id, generate_text(chance, 50), None, "s", None) for doc_id in range(5)]
    data_dir = write_corpus_folder(tmp_path, documents=rows)
    result_df = corpus_pipeline.keep_known_languages(
        spark, tables.documents(spark, data_dir), data_dir
    )
    assert_rows(result_df, rows)
    assert "No document names its language" in caplog.text


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus_folder(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        "round_trip_ok",
    ]
    assert result_df.isEmpty()


def test_retains_most_documents_without_duplicates(spark, small_corpus):
    doc_ids = corpus_pipeline.run(spark, small_corpus).select("doc_id").collect()
    assert 850 < len(set(doc_ids)) == len(doc_ids) < 950
