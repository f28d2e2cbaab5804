"""Tests for individual language identification signals and accuracy on held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import col, trim

from shoptrail.llm import hosts, language_id, tables
from shoptrail.llm.language_id import identify_languages, train_language_model
from tests.comparing import assert_rows, to_rows
from tests.llm.made_up import generate_text
from tests.made_up import table

COLUMNS = "name STRING, text STRING, url STRING, tag STRING"
# Two synthetic languages stand in for German and French. This word is equally frequent in both.
AMBIGUOUS_WORD = "moth"
GERMAN = "bala lobi bule"
FRENCH = "kryz sztr grzw"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"{GERMAN} {AMBIGUOUS_WORD} " * 2000, "de"),
        (f"{FRENCH} {AMBIGUOUS_WORD} " * 2000, "fr"),
        ("x", None),
    ]
    return train_language_model(table(spark, "text STRING, lang STRING", rows))


def identify_languages_by_name(spark, model, rows) -> dict:
    predictions_df = identify_languages(
        table(spark, COLUMNS, rows), model, address="url", declared="tag"
    )
    return {row.name: row for row in predictions_df.collect() if row.name}


def test_ambiguous_text_is_resolved_by_markup_tld_domain_and_host(spark, model):
    context_rows = [(None, FRENCH, "http://a.mixed.com/", None)] * 30
    context_rows += [(None, GERMAN, "http://b.mixed.com/", None)] * 30
    context_rows += [(None, FRENCH, "http://a.french.org/", None)] * 30
    context_rows += [(None, GERMAN, "http://a.german.org/", None)] * 30
    cases = {
        "markup de": (AMBIGUOUS_WORD, None, "de"),
        "markup fr": (AMBIGUOUS_WORD, None, "fr"),
        "suffix de": (AMBIGUOUS_WORD, "https://new.at/x", None),
        "suffix fr": (AMBIGUOUS_WORD, "https://new.fr/x", None),
        "domain de": (AMBIGUOUS_WORD, "new.german.org", None),
        "domain fr": (AMBIGUOUS_WORD, "new.french.org", None),
        "host de": (AMBIGUOUS_WORD, "b.mixed.com", None),
        "host fr": (AMBIGUOUS_WORD, "a.mixed.com", None),
        "clear text against all else de": (f"{GERMAN} " * 5, "a.french.org", "fr"),
    }
    predictions = identify_languages_by_name(
        spark, model, context_rows + [(name, *case) for name, case in cases.items()]
    )
    assert {name: row.language for name, row in predictions.items()} == {
        n: n[-2:] for n in cases
    }


def test_posterior_is_product_of_smoothed_evidence(spark, model):
    rows = [
        ("asked", AMBIGUOUS_WORD, "a.shop.fr", "fr"),
        ("host", GERMAN, "a.shop.fr", "de"),
    ]
    rows += [
        ("domain", GERMAN, "b.shop.fr", "fr"),
        ("suffix", FRENCH, "other.fr", None),
    ]
    likelihoods_df = language_id._with_text_likelihoods(
        table(spark, COLUMNS, rows), model
    )
    text_likelihoods = {
        row.name: np.array(row.by_text) for row in likelihoods_df.collect()
    }
    prior = 0.8 * np.array([0, 1, 0]) + 0.2 * (sum(text_likelihoods.values()) + 1) / 7
    for level in ("suffix", "domain", "host"):
        prior = (text_likelihoods[level] + 10 * prior) / 11
    french_tag_counts = text_likelihoods["asked"] + text_likelihoods["domain"]
    markup_likelihood = (french_tag_counts + np.array([0, 9, 0]) + 1 / 3) / (
        french_tag_counts + text_likelihoods["host"] + 10
    )
    posterior = text_likelihoods["asked"] * markup_likelihood * prior

    prediction = identify_languages_by_name(spark, model, rows)["asked"]

    assert prediction.confidence == pytest.approx(posterior.max() / posterior.sum())


def test_rejects_text_without_letters_or_in_unknown_script(spark, model):
    texts = {
        "null": None,
        "empty": "",
        "digits": "12 34 …",
        "script": "совсем другой язык " * 20,
    }
    predictions = identify_languages_by_name(
        spark, model, [(name, text, "a.fr", "fr") for name, text in texts.items()]
    )
    assert {(row.language, row.kept) for row in predictions.values()} == {
        ("und", False)
    }


def test_training_sample_is_capped_per_language(spark, chance):
    rows = [(generate_text(chance, 5), "aa") for _ in range(500)] + [("kry", "zz")]
    labelled_df = table(spark, "text STRING, lang STRING", rows)
    sampled_model, full_model = (
        train_language_model(labelled_df, examples_per_language=n) for n in (5, 500)
    )
    assert sampled_model.languages == ["aa", "zz", "und"]
    assert sampled_model.log_likelihoods[0].max() < full_model.log_likelihoods[0].max()
    np.testing.assert_array_equal(
        sampled_model.log_likelihoods[1], full_model.log_likelihoods[1]
    )


def test_held_out_documents_are_identified_and_kept(spark, small_corpus):
    docs_df = tables.documents(spark, small_corpus)
    model = train_language_model(docs_df.filter("doc_id % 2 = 0"))
    predictions_pdf = identify_languages(
        docs_df.filter("doc_id % 2 = 1"), model, address="source"
    ).toPandas()
    assert (predictions_pdf["language"] == predictions_pdf["lang"]).mean() >= 0.99
    assert predictions_pdf["kept"].mean() >= 0.99


def test_extracts_declared_language_and_visible_text_from_html(spark):
    pages = {
        '<html class="a" LANG="de-AT"><p>Wort</p>': ("de", "Wort"),
        '<meta http-equiv="Content-Language" content=fr>mot&nbsp;<!-- <p>no -->': (
            "fr",
            "mot",
        ),
        '<html><script>a="</p>"</script><p lang="es">word<style>p{}': (None, "word"),
        None: (None, None),
    }
    html = col("html")
    result_df = table(spark, "html STRING", [(page,) for page in pages]).select(
        language_id.declared_language(html), trim(language_id.strip_html(html))
    )
    assert to_rows(result_df) == list(pages.values())


def test_parses_urls_into_host_domain_and_tld(spark):
    expected_by_url = {
        "HTTPS://me@Shop.Example.co.uk:80/a.b?c": (
            "shop.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        "a.b.example.org./x": ("a.b.example.org", "example.org", "org"),
        "http://10.0.0.1/": ("10.0.0.1", "10.0.0.1", None),
        "crawl7": ("crawl7", "crawl7", None),
        " ": (None, None, None),
        "a" * 300: (None, None, None),
        None: (None, None, None),
    }
    host = hosts.extract_host(col("address"))
    urls_df = table(spark, "address STRING", [(url,) for url in expected_by_url])
    result_df = urls_df.select(
        host, hosts.extract_domain(host), hosts.extract_tld(host)
    )
    assert_rows(result_df, list(expected_by_url.values()))
