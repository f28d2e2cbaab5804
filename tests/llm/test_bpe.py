"""Tests that BPE with chunk reuse matches the reference tokenizer for any chunk boundaries."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm import bpe, tables
from shoptrail.llm.byte_bpe import ByteBpe
from shoptrail.llm.chunking import split_into_chunks
from shoptrail.operators import skew
from tests.comparing import to_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
)
from tests.made_up import table

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\x85",
    "\x1c",
    "'",
    "'ll",
    "s",
    "the",
    "ing",
]
TEXT_FRAGMENTS += [
    "aaaaaaaaaaaa",
    "é",
    "漢字",
    "😀",
    "1000",
    "...",
    "<|endoftext|>",
    "<|",
    "international",
]
TEXT_FRAGMENTS += [",", "?!", '."', ":)", "'s."]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=60),
    st.lists(st.integers(0, 150)),
)
def test_merged_chunks_match_full_text_encoding(
    codec, tokenizer, fragments, split_offsets
):
    text = "".join(fragments)
    boundaries = [0, *sorted(split_offsets), None]
    chunks = pa.array(
        [text[start:end] for start, end in zip(boundaries, boundaries[1:])]
    )
    merged = codec.mend(codec.encode(chunks).to_pylist())
    assert codec.unpack(pa.array([merged])).to_pylist() == [tokenizer.encode(text).ids]


def test_chunk_boundaries_are_shift_resistant(chance):
    passage = generate_text(chance, 2000)
    texts = [passage, None, generate_text(chance, 33) + "é" + passage, passage]
    original, empty, shifted, duplicate = split_into_chunks(
        pa.array(texts).fill_null(""), 128
    ).to_pylist()
    assert "".join(original) == passage and original == duplicate and empty == []
    assert len(original) > 50 and len(set(original) - set(shifted)) <= 2


@pytest.mark.parametrize(
    "options",
    [{}, {"chunk_bytes": 8}, {"chunk_bytes": 32, "most_filter_words": 1}],
    ids=["usual", "tiny_chunks", "full_filter"],
)
def test_token_ids_match_reference_and_round_trip(
    spark, codec, tokenizer, chance, options
):
    passage = generate_text(chance, 1500)
    texts = (
        EDGE_CASE_TEXTS * 2
        + [make_near_duplicate(chance, passage, 3) for _ in range(5)]
        + [generate_text(chance, 300)]
    )
    texts += ["".join(chance.choices(TEXT_FRAGMENTS, k=400)) for _ in range(20)] * 2
    round_trip_df = bpe.decode(
        bpe.encode(documents(spark, texts), codec, **options), codec
    )
    rows = sorted(
        to_rows(round_trip_df.select("doc_id", "token_ids", "n_tokens", "decoded_text"))
    )
    expected_ids = [tokenizer.encode(text or "").ids for text in texts]
    assert rows == [
        (i, expected_ids[i], len(expected_ids[i]), text or "")
        for i, text in enumerate(texts)
    ]


def test_shared_passage_is_encoded_once_with_hot_keys(spark, chance, monkeypatch):
    monkeypatch.setattr(skew, "MOST_ORDINARY_ROWS", 10)
    encoded_bytes = spark.sparkContext.accumulator(0)
    codec = ByteBpe(spark, tables.get_vocabulary_path(tables.BYTE_BPE_FILE))
    unpatched_codec = ByteBpe(spark, tables.get_vocabulary_path(tables.BYTE_BPE_FILE))

    def encode_and_count_bytes(texts):
        encoded_bytes.add(sum(map(len, texts.to_pylist())))
        return unpatched_codec.encode(texts)

    codec.encode, passage = encode_and_count_bytes, generate_text(chance, 10_000)
    texts = [f"{i} {passage} {i}" for i in range(40)] + [generate_text(chance, 100)]
    rows = sorted(to_rows(bpe.encode(documents(spark, texts), codec, carry=["doc_id"])))
    assert [n_reused > 50 for _, n_reused, *_ in rows] == [True] * 40 + [False]
    assert encoded_bytes.value < 3 * len(passage)


def test_decoding_arbitrary_ids_matches_reference(spark, codec, tokenizer, chance):
    sequences = [[chance.randrange(300) for _ in range(20)] for _ in range(200)]
    sequences += [[], [50256, 60000, 13]]
    tokens_df = table(
        spark, "token_ids ARRAY<INT>", [(ids,) for ids in [*sequences, None]]
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences
    ] + [""]
    assert [text for _, text in to_rows(bpe.decode(tokens_df, codec))] == expected


def test_added_token_with_punctuation_is_not_split(spark, tmp_path, tokenizer):
    extended_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    path = str(tmp_path / "extended.json")
    extended_tokenizer.add_special_tokens(["<role:user>"])
    extended_tokenizer.save(path)
    codec = ByteBpe(spark, path)
    text = "Note: <role:user> asks, and waits."
    assert codec.unpack(codec.encode(pa.array([text]))).to_pylist() == [
        extended_tokenizer.encode(text).ids
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        ByteBpe(spark, tables.get_vocabulary_path("word_bpe_49k.json"))
