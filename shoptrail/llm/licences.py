"""Find licence notices with a trained paragraph classifier, and confirm them against templates.

The classifier is a multinomial logistic regression on sparse word unigrams and bigrams. Positive
examples are templates augmented with word dropout, either alone or appended to corpus paragraphs.
The unknown class is trained on corpus paragraphs and hard negatives. A holdout set is then used to
calibrate the temperature and the logit offset of the unknown class.
"""

import math
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exists,
    exp,
    explode,
    flatten,
    floor,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shoptrail import scratch
from shoptrail.llm import licence_templates
from shoptrail.llm.columns import bind, sanitize_text
from shoptrail.llm.sampling import hash_to_unit_interval
from shoptrail.operators.joins import lookup_join

UNKNOWN = "unknown"
LINE_BREAK, BLANK_LINE = "\n", r"\n[ \t\r]*\n"
MAX_PARAGRAPHS = 5_000
EXAMPLES_PER_FAMILY = 400
WORD_DROPOUT_RATE = 0.08
HOLDOUT_FRACTION = 0.2
L2_REG_PARAM = 1e-4
MIN_SIMILARITY = 0.75

_WORD = r"[0-9a-z\x{C0}-\x{1FFF}\x{2070}-\x{D7FF}]+"
_TEMPERATURES = np.geomspace(0.25, 4, 17)
_UNKNOWN_OFFSETS = np.linspace(-2, 2, 9)


class LicenceModel(NamedTuple):
    """A calibrated classifier and its confirmation templates. ``families[0]`` is ``UNKNOWN``."""

    families: list[str]
    vectorizer: CountVectorizerModel
    classifier: LogisticRegressionModel
    temperature: float
    unknown_offset: float
    templates: DataFrame


def _tokenize(text_col: str) -> Column:
    normalized = replace(lower(text_col), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(_WORD), 0)


def _extract_ngrams(words: Column) -> Column:
    def append_bigrams(unigrams: Column) -> Column:
        next_words = F.slice(unigrams, 2, size(unigrams))
        bigrams = transform(
            next_words, lambda word, i: concat(unigrams[i], lit(" "), word)
        )
        return concat(unigrams, bigrams)

    return bind(words, append_bigrams).alias("grams")


def _extract_vocabulary_ngrams(text_col: str, vocabulary: list[str]) -> Column:
    """Extract n-grams, skipping those with out-of-vocabulary words since they have no weight."""
    unigrams = [ngram for ngram in vocabulary if " " not in ngram]
    known_words = transform(
        _tokenize(text_col), lambda word: when(word.isin(unigrams), word)
    )
    return array_compact(_extract_ngrams(known_words)).alias("grams")


def _ngram_containment(template_ngrams: Column, ngrams: Column) -> Column:
    """Return the fraction of a template's distinct n-grams that appear in a paragraph."""
    return size(array_intersect(template_ngrams, ngrams)) / size(template_ngrams)


def _split_paragraphs(docs: DataFrame, separator: str) -> DataFrame:
    paragraphs = posexplode(split(sanitize_text(), separator)).alias(
        "paragraph_no", "paragraph"
    )
    return docs.select("doc_id", paragraphs)


def _build_templates_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    families, texts = zip(*templates)
    copy_counts = [
        math.ceil(EXAMPLES_PER_FAMILY / families.count(family)) for family in families
    ]
    table = pa.table({"family": families, "template": texts, "copies": copy_counts})
    ngrams = array_distinct(_extract_ngrams(_tokenize("template")))
    return spark.createDataFrame(table).withColumn("template_grams", ngrams)


def _sample_negative_paragraphs(
    docs: DataFrame, templates_df: DataFrame, separator: str, max_paragraphs: int
) -> DataFrame:
    """Sample and tokenize up to ``max_paragraphs`` paragraphs, excluding template matches."""
    sampled_docs = docs.filter(
        hash_to_unit_interval("doc_id") < max_paragraphs / max(docs.count(), 1)
    )
    sample_df = (
        _split_paragraphs(sampled_docs, separator)
        .orderBy(hash_to_unit_interval("doc_id", "paragraph"))
        .limit(max_paragraphs)
    )
    templates = collect_list("template_grams")
    sample_df = sample_df.select(
        _tokenize("paragraph").alias("words"),
        templates_df.agg(templates).scalar().alias("templates"),
        templates_df.agg(array_distinct(flatten(templates)))
        .scalar()
        .alias("vocabulary"),
    )

    def is_notice(ngrams: Column) -> Column:
        return exists(
            "templates",
            lambda template: _ngram_containment(template, ngrams) >= MIN_SIMILARITY,
        )

    known_ngrams = array_intersect("vocabulary", _extract_ngrams(col("words")))
    return sample_df.filter(~bind(known_ngrams, is_notice)).select("words")


def _build_training_examples(
    templates_df: DataFrame, negatives_df: DataFrame
) -> DataFrame:
    """Build labelled n-grams from negative paragraphs and templates with word dropout.

    Over half of the template examples are prefixed with a negative paragraph as context.
    """
    n_buckets = max(negatives_df.count(), 1)
    contexts_df = negatives_df.groupBy(
        floor(hash_to_unit_interval("words") * n_buckets).alias("slot")
    )
    contexts_df = contexts_df.agg(F.min("words").alias("context"))
    replicated_df = templates_df.withColumn("copy", explode(sequence(lit(1), "copies")))
    replicated_df = replicated_df.withColumn(
        "slot", floor(hash_to_unit_interval("template", "copy") * n_buckets)
    )
    retained_words = F.filter(
        _tokenize("template"),
        lambda _, i: hash_to_unit_interval("template", "copy", i) >= WORD_DROPOUT_RATE,
    )
    template_examples_df = replicated_df.join(
        broadcast(contexts_df), "slot", "left"
    ).select(
        "family",
        _extract_ngrams(concat(coalesce("context", array()), retained_words)),
        hash_to_unit_interval("copy", "template").alias("lot"),
    )
    negative_examples_df = negatives_df.select(
        lit(UNKNOWN),
        _extract_ngrams(col("words")),
        hash_to_unit_interval(lit(UNKNOWN), "words"),
    )
    return template_examples_df.union(negative_examples_df)


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid search for the temperature and unknown-class offset that minimize log loss."""

    def log_loss(params: tuple[float, float]) -> float:
        scaled = logits / params[0]
        scaled[:, 0] += params[1]
        scaled -= scaled.max(axis=1, keepdims=True)
        return np.mean(
            np.log(np.exp(scaled).sum(axis=1)) - scaled[np.arange(len(labels)), labels]
        )

    return min(product(_TEMPERATURES.tolist(), _UNKNOWN_OFFSETS.tolist()), key=log_loss)


def train_licence_model(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    separator: str = LINE_BREAK,
    max_paragraphs: int = MAX_PARAGRAPHS,
) -> LicenceModel:
    """Train the classifier on ``templates`` and up to ``max_paragraphs`` corpus paragraphs.

    ``templates`` holds (family, template text) pairs and defaults to common public licences.
    The corpus may be empty.
    """
    templates = templates or licence_templates.templates()
    families = [UNKNOWN, *sorted({family for family, _ in templates})]
    hard_negatives = [
        (UNKNOWN, sentence) for sentence in licence_templates.HARD_NEGATIVES
    ]
    templates_df = _build_templates_df(docs.sparkSession, [*templates, *hard_negatives])
    positives_df = templates_df.filter(col("family") != UNKNOWN)
    vocabulary = sorted(
        {ngram for row in templates_df.collect() for ngram in row.template_grams}
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    label = (array_position(lit(families), col("family")) - 1).alias("label")
    sample_df = _sample_negative_paragraphs(
        docs, positives_df, separator, max_paragraphs
    )
    with scratch.materialized(sample_df, "plain-paragraphs") as negatives_df:
        examples_df = vectorizer.transform(
            _build_training_examples(templates_df, negatives_df)
        ).select(label, "features", "lot")
        examples_df = scratch.materialize(examples_df, "licence-examples")
    estimator = LogisticRegression(
        family="multinomial", regParam=L2_REG_PARAM, standardization=False, maxIter=60
    )
    classifier = estimator.fit(
        examples_df.filter(col("lot") >= HOLDOUT_FRACTION).coalesce(1)
    )
    holdout_df = classifier.transform(examples_df.filter(col("lot") < HOLDOUT_FRACTION))
    logits, labels = zip(
        *holdout_df.select(vector_to_array("rawPrediction"), "label").collect()
    )
    calibration = _calibrate(np.array(logits), np.array(labels))
    family_templates = collect_list(struct("template", "template_grams")).alias(
        "templates"
    )
    return LicenceModel(
        families,
        vectorizer,
        classifier,
        *calibration,
        positives_df.groupBy("family").agg(family_templates),
    )


def find_licence_notices(
    docs: DataFrame,
    model: LicenceModel,
    separator: str = LINE_BREAK,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per paragraph of ``text`` that is classified as a licence family.

    The columns are ``doc_id``, ``paragraph_no`` (zero-based), ``family``, its calibrated
    ``probability``, the family's closest ``template``, its ``similarity``, and ``confirmed`` (true
    at ``min_similarity`` or above). ``separator`` is a regex; use ``BLANK_LINE`` for wrapped text.
    """

    def calibrate_logit(logit: Column, class_index: Column) -> Column:
        return logit / model.temperature + when(
            class_index == 0, model.unknown_offset
        ).otherwise(0)

    def find_closest_template(ngrams: Column) -> Column:
        def score_template(candidate: Column) -> Column:
            similarity = _ngram_containment(candidate.template_grams, ngrams).alias(
                "similarity"
            )
            return struct(
                similarity,
                size(candidate.template_grams),
                candidate.template.alias("template"),
            )

        return array_max(transform("templates", score_template))

    paragraphs_df = _split_paragraphs(docs, separator)
    ngrams = _extract_vocabulary_ngrams("paragraph", model.vectorizer.vocabulary)
    features_df = model.vectorizer.transform(paragraphs_df.select("*", ngrams))
    logits = transform(vector_to_array(col("rawPrediction")), calibrate_logit)
    # The explode blocks pushdown of the filter below, which would classify each paragraph again.
    exploded_logits = explode(array(logits)).alias("logits")
    scored_df = model.classifier.transform(features_df).select(
        *paragraphs_df.columns, exploded_logits
    )
    max_logit = array_max("logits")
    family = element_at(
        lit(model.families), array_position("logits", max_logit).cast("int")
    )
    probability = 1 / aggregate(
        "logits", lit(0.0), lambda acc, x: acc + exp(x - max_logit)
    )
    notices_df = scored_df.filter(max_logit > col("logits")[0]).withColumn(
        "family", family
    )
    joined_df = notices_df.join(broadcast(model.templates), "family")
    return joined_df.withColumn(
        "closest", bind(_extract_ngrams(_tokenize("paragraph")), find_closest_template)
    ).select(
        "doc_id",
        "paragraph_no",
        "family",
        probability.alias("probability"),
        "closest.template",
        "closest.similarity",
        (col("closest.similarity") >= min_similarity).alias("confirmed"),
    )


def scan_licences(
    docs: DataFrame, model: LicenceModel, **options: str | float
) -> DataFrame:
    """Add each document's ordered ``notices`` and its sorted, confirmed ``licences``.

    See :func:`find_licence_notices` for ``options`` and the notice fields. Null and empty texts get
    empty arrays, and a tie with the unknown class does not count as a notice. All rows are
    preserved; rows sharing a ``doc_id``, including null, are treated as one document.
    Added columns overwrite existing columns of the same name.
    Texts are never truncated, and empty input returns no rows.
    """
    notices_df = find_licence_notices(docs, model, **options)
    sorted_notices = sort_array(collect_set(struct(*notices_df.columns[1:]))).alias(
        "notices"
    )
    joined_df = lookup_join(
        docs.drop("notices"),
        notices_df.groupBy("doc_id").agg(sorted_notices),
        ["doc_id"],
        "left",
    )
    joined_df = joined_df.withColumn("notices", coalesce("notices", array()))
    confirmed_families = F.filter("notices", lambda notice: notice.confirmed).family
    return joined_df.withColumn(
        "licences", sort_array(array_distinct(confirmed_families))
    )
