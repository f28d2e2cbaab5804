"""Tests for every operator on nulls, duplicates, very long text, column name conflicts and empty input."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from shoptrail.llm import (
    bpe,
    decontamination,
    language_id,
    licences,
    line_dedup,
    quality,
    secret_scan,
    simhash,
    tables,
    token_counts,
    toxicity,
)
from shoptrail.llm.byte_bpe import ByteBpe
from tests.comparing import assert_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, SCHEMAS, generate_text
from tests.made_up import table

# Intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "carried computed row_key key count host salt shard row_no own a.b".split()
)


def encode_and_decode(docs):
    codec = ByteBpe(docs.sparkSession, tables.get_vocabulary_path(tables.BYTE_BPE_FILE))
    return bpe.decode(bpe.encode(docs, codec), codec)


def count_tokens(docs):
    vocabulary = token_counts.load_vocabulary(
        tables.get_vocabulary_path(tables.SENTENCEPIECE_MODEL_FILE)
    )
    return token_counts.count_tokens(docs, vocabulary)


def identify_languages(docs):
    return language_id.identify_languages(
        docs, language_id.train_language_model(docs), "source"
    )


def scan_licences(docs):
    return licences.scan_licences(docs, licences.train_licence_model(docs))


def find_contamination(docs):
    return decontamination.find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    )


def score_toxicity(docs):
    labels_df = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    return toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels_df))


# Maps each operator to one of its output columns and the expected value for null or empty text.
OPERATORS = {
    secret_scan.find_secrets: ("secrets", []),
    identify_languages: ("language", "und"),
    scan_licences: ("notices", []),
    encode_and_decode: ("token_ids", []),
    find_contamination: ("hit_words", []),
    simhash.group_near_duplicates: ("fingerprint", 0),
    quality.judge_quality: ("kept", False),
    line_dedup.drop_shared_lines: ("n_lines", 1),
    count_tokens: ("n_tokens", 0),
    score_toxicity: ("score", 0.0),
}


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(2)
    long_text = "\n".join(generate_text(rng, 100) for _ in range(3000))
    rows = [
        (doc_id, text, "aa", "a.example", 1)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    return (
        rows
        + rows[:8]
        + [(None, text, None, None, None) for text in (None, generate_text(rng, 30))]
    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since one small job leaves most cores idle."""

    def run_operator(operator, size: str):
        docs = table(
            spark.newSession(),
            SCHEMAS["documents"],
            make_edge_case_rows() if size == "odd" else [],
        )
        conflicting_columns = [
            lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, OPERATORS[operator][0].upper())
        ]
        return operator(docs.select("*", *conflicting_columns)).toArrow()

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["operator"], item.callspec.params["size"])
        for item in items
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_operator, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("size", ["odd"])
@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_edge_case_rows_and_columns_and_populates_output(
    results, operator, size
):
    result_table, (output_column, empty_text_value) = (
        results[operator, size].result(),
        OPERATORS[operator],
    )
    expected = [
        (row[0], row[3], *["mine"] * len(CONFLICTING_COLUMN_NAMES))
        for row in make_edge_case_rows()
    ]
    assert_rows(
        result_table.select(["doc_id", "source", *CONFLICTING_COLUMN_NAMES]), expected
    )
    assert [name.lower() for name in result_table.column_names].count(
        output_column
    ) == 1
    assert result_table[output_column].null_count == 0
    empty_text_rows = [
        row for row in result_table.to_pylist() if row["doc_id"] in (0, 1)
    ]
    assert [row[output_column] for row in empty_text_rows] == [empty_text_value] * 4


@pytest.mark.parametrize("size", ["empty"])
@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_no_rows(results, operator, size):
    result_table = results[operator, size].result()
    assert (
        result_table.num_rows == 0
        and OPERATORS[operator][0] in result_table.column_names
    )
