"""Tests for the toxicity model trained on document labels. All insults are invented words."""

import random
import zlib

import pyarrow.parquet as pq
import pytest

from shoptrail.llm import queries
from shoptrail.llm.sampling import bounded_sample
from shoptrail.llm.toxicity import score_toxicity, train_toxicity_model
from tests.comparing import assert_rows, to_rows
from tests.llm.made_up import documents, generate_text, write_corpus_folder
from tests.made_up import table

INSULTS = ("grôk", "snarfing", "twerg")
LABELS = "doc_id BIGINT, toxic INT"


def examples() -> list[str]:
    """Generate training texts, adding an insult to one sentence of every fourth text."""
    rng, texts = random.Random(5), []
    for doc_id in range(400):
        sentences = [generate_text(rng, 8) for _ in range(rng.randint(1, 20))]
        if doc_id % 4 == 0:
            sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)}"
        texts.append(". ".join(sentences))
    return texts


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
    ]
    return train_toxicity_model(
        documents(spark, examples()), table(spark, LABELS, labels)
    )


def collect_toxicity_scores(spark, model, texts):
    return score_toxicity(documents(spark, texts), model).orderBy("doc_id").collect()


def test_returns_toxic_sentence_spans(spark, model):
    text = "Bà lé😀. Bo GRÔK lu! Li ba\nla snarfingly\nbe."
    (row,) = collect_toxicity_scores(spark, model, [text])
    actual = [text[sentence.start : sentence.end] for sentence in row.toxic_sentences]
    assert actual == ["Bo GRÔK lu! ", "la snarfingly\n"]


def test_sentence_scores_combine_by_noisy_or(spark, model):
    toxic, benign, combined = collect_toxicity_scores(
        spark, model, ["ba twerg", "lo lu", "ba twerg. lo lu. ba twerg"]
    )
    assert 1 - combined.score == pytest.approx(
        (1 - toxic.score) ** 2 * (1 - benign.score)
    )


def test_prediction_is_robust_to_text_length(spark, model, chance):
    long_text = ". ".join(generate_text(chance, 10) for _ in range(1000))
    rows = collect_toxicity_scores(
        spark, model, [long_text, f"{long_text} twerg", None, "", "?! ..."]
    )
    assert [row.score >= 0.5 for row in rows] == [False, True, False, False, False]
    assert [row.score for row in rows[2:]] == [0, 0, 0]


@pytest.mark.parametrize(("label", "is_toxic"), [(0, False), (None, False), (1, True)])
def test_model_trained_on_single_class_predicts_that_class(spark, label, is_toxic):
    docs_df = documents(spark, [f"ba la {doc_id}" for doc_id in range(9)])
    model = train_toxicity_model(
        docs_df, table(spark, LABELS, [(n, label) for n in range(9)])
    )
    assert (
        collect_toxicity_scores(spark, model, ["lo bu"])[0].score >= 0.5
    ) == is_toxic


def test_duplicate_toxic_texts_do_not_inflate_benign_word_scores(spark):
    texts = examples() + ["harmless twerg"] * 100
    labels = [
        (doc_id, int(doc_id % 4 == 0 or doc_id >= 400)) for doc_id in range(len(texts))
    ]
    model = train_toxicity_model(documents(spark, texts), table(spark, LABELS, labels))
    assert collect_toxicity_scores(spark, model, ["harmless"])[0].score < 0.01


def test_bounded_sample_keeps_small_inputs_and_caps_large_inputs(spark):
    assert bounded_sample(spark.range(500), 500).count() == 500
    assert 450 <= bounded_sample(spark.range(50_000), 500).count() <= 500


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path):
    def score_corpus(name: str, held_out_label: int):
        is_held_out = [
            zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(400)
        ]
        labels = [
            (n, 1, held_out_label if is_held_out[n] else int(n % 4 == 0))
            for n in range(400)
        ]
        docs = [(doc_id, text, name, name, 1) for doc_id, text in enumerate(examples())]
        corpus_dir = write_corpus_folder(tmp_path / name, documents=docs, labels=labels)
        return queries.toxicity_scores(spark, corpus_dir)

    assert_rows(score_corpus("a", 0), to_rows(score_corpus("b", 1)))


def test_held_out_recall_and_false_positive_rate(spark, large_corpus):
    labels = pq.read_table(f"{large_corpus}/labels.parquet").to_pandas()
    scores = queries.toxicity_scores(spark, large_corpus).toPandas()
    held_out = scores[scores["held_out"]].merge(labels)
    assert scores["score"].between(0, 1).all()
    assert held_out.query("toxic == 1")["predicted"].mean() >= 0.85
    assert held_out.query("toxic == 0")["predicted"].mean() <= 0.01
