"""Tests for quality metrics against a reference implementation, and for domain verdicts."""

import numpy as np
import pytest

from shoptrail import scratch
from shoptrail.llm import hosts, quality
from shoptrail.operators import skew
from tests.comparing import assert_rows, get_query_plan
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text
from tests.made_up import table

COLUMNS = "text STRING, source STRING"


def make_numbered_words(first: int, last: int) -> str:
    return " ".join(f"w{i}" for i in range(first, last + 1))


def test_metrics_match_reference(spark, chance):
    parts = ["a ", "a ", "a ", "b ", "A\t", "\n", "\n", " \r\n", "#é ", "<|> "]
    texts = EDGE_CASE_TEXTS + [
        "".join(chance.choices(parts, k=size)) for size in range(0, 400, 4)
    ]
    texts += ["a " * num_words for num_words in (7, 8, 9, 10)] + [
        f"{make_numbered_words(1, 9)} x {make_numbered_words(1, 9)}"
    ]
    result_df = quality.judge_quality(
        table(spark, COLUMNS, [(text, "s") for text in texts])
    )
    expected = [(text, *plain.quality_measures(text)) for text in texts]
    assert_rows(result_df.select("text", *quality.METRIC_COLUMNS), expected)


def test_base_rules_fail_below_20_words_or_above_30_percent_repetition(spark):
    repeated_text = f"{make_numbered_words(1, 9)} x {make_numbered_words(1, 9)}"
    cases = {
        make_numbered_words(1, 19): True,
        make_numbered_words(1, 20): False,
        f"{repeated_text} {make_numbered_words(100, 140)}": False,
        f"{repeated_text} {make_numbered_words(100, 139)}": True,
    }
    result_df = quality.judge_quality(
        table(spark, COLUMNS, [(text, None) for text in cases])
    )
    expected = [(text, failed, not failed) for text, failed in cases.items()]
    assert_rows(result_df.select("text", "base_failed", "kept"), expected)


@pytest.mark.parametrize("most_bytes", [10**6, 0], ids=["broadcast", "salted"])
def test_domain_verdict_uses_smoothed_failure_rate(
    spark, chance, monkeypatch, most_bytes
):
    monkeypatch.setattr(hosts, "MOST_BROADCAST_BYTES", most_bytes)
    monkeypatch.setattr(skew, "MOST_ORDINARY_ROWS", 150)
    clean_text = generate_text(chance, 40)
    noisy_text = clean_text.replace(" ", " | ")
    counts_by_domain = {f"shop{i}.com": (100 - i, i) for i in range(5, 25)}
    counts_by_domain |= {
        "spam.com": (40, 160),
        "tiny.com": (1, 2),
        "careful.com": (1000, 1),
    }
    rows = [
        (text, f"https://host{i % 3}.{domain}/page")
        for domain, counts in counts_by_domain.items()
        for text, count in zip((clean_text, noisy_text), counts)
        for i in range(count)
    ]
    result_df = quality.judge_quality(table(spark, COLUMNS, rows)).filter(
        "domain NOT LIKE 'shop%'"
    )
    expected = [
        ("spam.com", "rejected", clean_text, False),
        ("spam.com", "rejected", noisy_text, False),
    ]
    expected += [
        ("tiny.com", "ordinary", clean_text, True),
        ("tiny.com", "ordinary", noisy_text, False),
    ]
    expected += [
        ("careful.com", "trusted", clean_text, True),
        ("careful.com", "trusted", noisy_text, True),
    ]
    counts_df = result_df.groupBy("domain", "domain_verdict", "text", "kept").count()
    assert_rows(
        counts_df,
        [(*row, counts_by_domain[row[0]][row[2] == noisy_text]) for row in expected],
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(3)
    doc_counts = rng.integers(1, 200, 20_000)
    failures = rng.binomial(doc_counts, rng.beta(6, 34, len(doc_counts)))
    domains_df = table(
        spark, "documents BIGINT, failures BIGINT", zip(doc_counts, failures)
    )
    assert quality.fit_beta_prior(domains_df) == pytest.approx((6, 34), rel=0.1)


def test_query_plan_has_no_python_udfs(spark, monkeypatch):
    monkeypatch.setattr(scratch, "materialize", lambda df, _: df)
    plan = get_query_plan(quality.judge_quality(table(spark, COLUMNS, [("a", "s")])))
    assert not any(marker in plan for marker in ("Python", "Pandas", "Arrow"))
