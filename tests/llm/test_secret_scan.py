"""Tests for secret scanning and guess cost estimation. All keys and passwords are fake."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import guess_cost, secret_scan, tables
from shoptrail.llm.secret_scan import BASE_PATTERNS, find_secrets
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, documents

WORD_FINDER = guess_cost.build_word_automaton(
    ["password", "summer", "horse", "battery"]
)
HEX = "9f2c4e71b08d35a6c1e4f7d2"
ACCESS = "AKIA" + "Q7" * 8


def collect_secret_results(spark, texts, words=()):
    return find_secrets(documents(spark, texts), words).orderBy("doc_id").collect()


@pytest.mark.parametrize(
    ("value", "spelling"),
    [
        ("", []),
        ("P@ssw0rd", [("word", "P@ssw0rd")]),
        ("Summer2019", [("word", "Summer"), ("date", "2019")]),
        ("horse24.12.1987", [("word", "horse"), ("date", "24.12.1987")]),
        ("1qaz2wsx", [("walk", "1qaz"), ("walk", "2wsx")]),
        ("horse" * 4, [("word", "horse"), ("repeat", "horse" * 3)]),
        (
            "xk7xk7xk7battery",
            [("brute", "xk7"), ("repeat", "xk7xk7"), ("word", "battery")],
        ),
        ("j8#Tq0é", [("brute", "j8#Tq0é")]),
    ],
)
def test_segments_value_into_patterns(value, spelling):
    _, segments = guess_cost.find_min_cost_segmentation(value, WORD_FINDER)
    assert [
        (segment.kind, value[segment.start : segment.end]) for segment in segments
    ] == spelling


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from(
            ["horse", "Summ3r", "1999", "0101", "qwer", "a", "aa", "7", "#"]
        )
    )
)
def test_segmentation_has_minimum_cost(parts):
    value = "".join(parts[:8])
    matches = guess_cost.find_patterns(value, WORD_FINDER)

    @cache
    def min_suffix_cost(start: int) -> float:
        ends = range(start + 1, len(value) + 1)
        candidates = [
            (end, sum(map(guess_cost.character_bits, value[start:end]))) for end in ends
        ]
        candidates += [
            (segment.end, segment.bits) for segment in matches if segment.start == start
        ]
        costs = (
            bits + guess_cost.SEGMENT_BITS + min_suffix_cost(end)
            for end, bits in candidates
        )
        return min(costs, default=-guess_cost.SEGMENT_BITS)

    bits, segments = guess_cost.find_min_cost_segmentation(value, WORD_FINDER)
    assert bits == pytest.approx(max(min_suffix_cost(0), 0))
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


def test_base_secrets_match_reference(spark, chance):
    parts = [
        "token",
        "API_KEY",
        "apikey",
        "Secret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "é😀",
        "abcde",
    ]
    parts += ["to\N{KELVIN SIGN}en", "f", HEX, HEX[1:], ACCESS, ACCESS[:-1]]
    texts = EDGE_CASE_TEXTS + ["".join(chance.choices(parts, k=30)) for _ in range(300)]
    rows = collect_secret_results(spark, texts)
    actual = [
        [secret[:3] for secret in row.secrets if secret.kind in BASE_PATTERNS]
        for row in rows
    ]
    assert actual == [plain.find_base_secrets(text) for text in texts]
    assert {kind for secrets in actual for kind, _, _ in secrets} == set(BASE_PATTERNS)


def test_guess_cost_distinguishes_placeholder_weak_and_strong_values(spark):
    cases = {
        "password = changeme": ["assign"],
        "api_key: xxxxxxxxxxxxxxxxxxxx": ["assign"],
        'pwd="${DATABASE_PWD}"': [],
        "the password is required.": [],
        "My password is Summer2019!": ["weak"],
        "DB_PASS='k#9 Lq!vz$2Wx'": ["strong"],
        "postgres://shop:Zr8!uq0Pv3mK@db.example.com/shop": ["strong"],
        f'é token = "{HEX}"': ["assign", "hex", "strong"],
        "a token of thanks, and no secret at all": [],
    }
    words = secret_scan.load_vocabulary_words(
        tables.get_vocabulary_path(tables.BYTE_BPE_FILE)
    )
    rows = collect_secret_results(spark, list(cases), words)
    assert {row.text: [secret.kind for secret in row.secrets] for row in rows} == cases


def test_overlapping_secrets_are_redacted_once(spark):
    rows = collect_secret_results(
        spark, [f'é token = "{HEX}" and {ACCESS}.', "nothing", None]
    )
    expected = ['é token = "[SECRET]" and [SECRET].', "nothing", None]
    assert [row.redacted_text for row in rows] == expected


def test_assignment_span_includes_keyword_but_only_value_is_redacted(spark):
    (row,) = collect_secret_results(
        spark, [f"😀 Token: '{HEX}', secret=abcde, API_KEY = abcdef"]
    )
    actual = [secret[:3] for secret in row.secrets if secret.kind in BASE_PATTERNS]
    assert actual == [("assign", 2, 34), ("hex", 10, 34), ("assign", 51, 67)]
    assert row.redacted_text.startswith("😀 Token: '[SECRET]', secret=")
    assert row.redacted_text.endswith(", API_KEY = [SECRET]")
