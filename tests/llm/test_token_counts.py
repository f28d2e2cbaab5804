"""Tests for token counts against the unigram tokenizer from the ``tokenizers`` library."""

import pytest

from shoptrail.llm import tables
from shoptrail.llm.token_counts import Vocabulary, count_tokens, load_vocabulary
from tests.comparing import assert_rows
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


def assert_counts_match(spark, vocabulary: Vocabulary, texts: list) -> None:
    tokenizer = plain.build_unigram_tokenizer(vocabulary)
    expected = [
        (doc_id, text, len(tokenizer.encode(text or "").ids))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(count_tokens(documents(spark, texts), vocabulary), expected)


def test_counts_with_byte_fallback(spark, chance):
    vocabulary = load_vocabulary(
        tables.get_vocabulary_path(tables.SENTENCEPIECE_MODEL_FILE)
    )
    parts = [
        " ",
        "  ",
        "\n",
        "▁",
        "<unk>",
        "<0x0A>",
        "the",
        "ing",
        "é",
        "\U000f0000",
        "漢",
        "7",
    ]
    random_texts = ["".join(chance.choices(parts, k=25)) for _ in range(300)]
    assert vocabulary.byte_fallback
    assert_counts_match(
        spark,
        vocabulary,
        [*EDGE_CASE_TEXTS, *random_texts, generate_text(chance, 5000)],
    )


@pytest.mark.parametrize("trial", range(3))
def test_counts_with_many_ties_and_unknown_characters(spark, chance, trial):
    chance.seed(trial)
    pieces = {
        "".join(chance.choices("▁aabbc", k=chance.randint(1, 4))) for _ in range(60)
    }
    scored_pieces = [
        (piece, -float(chance.randint(1, 4))) for piece in sorted(pieces - {"c"})
    ]
    texts = ["".join(chance.choices("aaabbbc? ", k=size)) for size in range(300)]
    assert_counts_match(
        spark, Vocabulary([("<unk>", 0.0), *scored_pieces], 0, False), texts
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces(spark, tmp_path):
    pieces = {
        "<unk>": 0.0,
        "▁": -1.0,
        "a": -1.0,
        "bc": -1.0,
        "▁ab": -2.0,
        "c": -1.0,
        "b": -9.0,
    }
    path = str(tmp_path / "unigram.json")
    plain.build_unigram_tokenizer(Vocabulary(list(pieces.items()), 0, False)).save(path)
    assert_rows(
        count_tokens(documents(spark, ["abc"]), load_vocabulary(path)), [(0, "abc", 3)]
    )
