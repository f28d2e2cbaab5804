"""End-to-end tests of the corpus queries against SQL or Python reference implementations."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.llm import queries, tables, token_counts
from shoptrail.llm.secret_scan import BASE_PATTERNS
from tests.comparing import assert_rows, to_rows
from tests.llm import plain


@pytest.fixture(scope="module")
def texts(small_corpus) -> dict[int, str]:
    columns = ["doc_id", "text"]
    return dict(
        to_rows(pq.read_table(f"{small_corpus}/documents.parquet", columns=columns))
    )


@pytest.mark.parametrize("name", ["benchmark_overlap", "shared_line_removal"])
def test_query_matches_duckdb_sql(spark, small_corpus, name):
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark"):
            connection.register(view, pq.read_table(f"{small_corpus}/{view}.parquet"))
        expected = pa.table(connection.sql(queries.get_duckdb_sql(name)))
    actual = getattr(queries, name)(spark, small_corpus).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, to_rows(expected))


def test_secret_spans(spark, small_corpus, texts):
    expected = []
    for doc_id, text in texts.items():
        secrets = plain.find_base_secrets(text)
        counts = [
            sum(secret[0] == kind for secret in secrets) for kind in BASE_PATTERNS
        ]
        spans = ",".join(":".join(map(str, secret)) for secret in secrets)
        expected.append((doc_id, *counts, plain.digest(spans)))
    assert_rows(queries.secret_spans(spark, small_corpus).drop("spans"), expected)


def test_languages_cover_all_documents_and_pages(spark, small_corpus, texts):
    actual = queries.languages(spark, small_corpus).toPandas()
    pages = actual.dropna(subset="page_id")
    assert sorted(actual["doc_id"].dropna()) == sorted(texts)
    assert len(pages) == tables.pages(spark, small_corpus).count()
    assert (pages["text_language"] == pages["declared_language"]).mean() >= 0.98


def test_licence_families(spark, small_corpus, texts):
    actual = dict(
        row[:2] for row in to_rows(queries.licence_families(spark, small_corpus))
    )
    assert actual.keys() == texts.keys()
    assert {
        actual[doc_id] for doc_id, text in texts.items() if "the MIT License" in text
    } == {"mit"}


def test_bpe_round_trip(spark, small_corpus, texts, tokenizer):
    token_ids_by_doc = {
        doc_id: tokenizer.encode(text).ids for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(token_ids),
            plain.digest(",".join(map(str, token_ids))),
            plain.digest(texts[doc_id]),
        )
        for doc_id, token_ids in token_ids_by_doc.items()
    ]
    assert_rows(queries.bpe_round_trip(spark, small_corpus), expected)


def test_near_duplicate_groups(spark, small_corpus, texts):
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in texts.items()}
    groups = plain.components(fingerprints.values())
    min_doc_ids = {
        groups[fingerprints[doc_id]]: doc_id for doc_id in sorted(texts, reverse=True)
    }
    expected = [
        (doc_id, f"{fp:016x}", min_doc_ids[groups[fp]])
        for doc_id, fp in fingerprints.items()
    ]
    assert_rows(queries.near_duplicate_groups(spark, small_corpus), expected)


def test_quality_verdicts_match_labels(spark, small_corpus, texts):
    actual = queries.quality_verdicts(spark, small_corpus).toArrow()
    expected = [
        (doc_id, *plain.quality_measures(text)) for doc_id, text in texts.items()
    ]
    assert_rows(actual.select(range(6)), expected)
    labelled = actual.to_pandas().merge(tables.labels(spark, small_corpus).toPandas())
    long_docs = labelled.query("n_words >= 20")
    assert (long_docs["kept"] == (long_docs["quality"] == 1)).mean() >= 0.98


def test_unigram_token_counts(spark, small_corpus, texts):
    vocabulary = token_counts.load_vocabulary(
        tables.get_vocabulary_path(tables.SENTENCEPIECE_MODEL_FILE)
    )
    tokenizer = plain.build_unigram_tokenizer(vocabulary)
    expected = [
        (doc_id, len(tokenizer.encode(text).ids)) for doc_id, text in texts.items()
    ]
    assert_rows(queries.unigram_token_counts(spark, small_corpus), expected)
