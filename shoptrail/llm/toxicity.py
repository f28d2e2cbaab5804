"""Score document toxicity with multiple-instance learning and identify the toxic sentences.

A document is a bag of sentences and is toxic if any sentence is. Each sentence gets a logistic
score from its features, and the scores are combined by noisy-OR. Training uses only document-level
labels. Features ("cues") are words and word stems, selected by their counts in the training data.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    log,
    size,
    xxhash64,
    zeroifnull,
)

from shoptrail import scratch
from shoptrail.llm.arrays import (
    HashSet,
    to_list_array,
    get_character_spans,
    split_at_bytes,
    sum_by_group,
    get_list_offsets,
    mix64,
    offsets_to_group_ids,
    to_utf8_buffers,
)
from shoptrail.llm.batches import flat_map_batches, with_batch_columns
from shoptrail.llm.columns import sanitize_text
from shoptrail.llm.sampling import bounded_sample
from shoptrail.llm.words import (
    LETTERS_AND_DIGITS,
    SPACE,
    TokenizedTexts,
    normalize_texts,
)

MAX_EXAMPLES = 30_000
MAX_FEATURES = 20_000
# Minimum G-test statistic for a feature. About 1 in 20,000 words reaches it by chance.
MIN_SIGNIFICANCE = 15.0
# In large samples even small effects are significant, so also require a minimum odds ratio.
MIN_ODDS_RATIO = 4.0
STEM_BYTES = 6
L2_PENALTY = 0.1
# Prior log-odds for a sentence with no matching features.
PRIOR_BIAS = -8.0
NUM_ITERATIONS = 300
THRESHOLD = 0.5

_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))
_BAG_SCHEMA = "toxic boolean, plain_sentences long, cued_sentences array<array<int>>"


class ToxicityModel(NamedTuple):
    """Sentence-level logistic model: sorted feature hashes (``cues``), ``weights`` and ``bias``."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def _extract_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and of long words' stems, with the text index of each."""
    text_ids = offsets_to_group_ids(words.bounds)
    is_long = words.ends - words.starts > STEM_BYTES
    hashes = np.concatenate((words.hashes(), words.hashes(STEM_BYTES)[is_long]))
    return hashes, np.concatenate((text_ids, text_ids[is_long]))


class _Sentences:
    """A batch of texts split into sentences, with the distinct (sentence, feature) index pairs."""

    def __init__(self, texts: pa.Array, features: HashSet):
        data, offsets = to_utf8_buffers(normalize_texts(texts))
        whitespace = np.flatnonzero(data <= SPACE)
        ends = whitespace[
            (data[whitespace] == ord("\n")) | _ENDS_SENTENCE[data[whitespace - 1]]
        ]
        self.pieces = split_at_bytes(data, offsets, np.setdiff1d(ends, offsets) + 1)
        self.bounds = get_list_offsets(self.pieces)
        words = TokenizedTexts(self.pieces.flatten(), LETTERS_AND_DIGITS)
        self.has_words = np.diff(words.bounds) > 0
        hashes, sentence_ids = _extract_features(words)
        matches, feature_ids = features.find(hashes)
        pairs = np.unique(sentence_ids[matches] << 32 | feature_ids)
        self.sentence_of, self.cue_of = np.divmod(pairs, 1 << 32)


def _count_features(texts: pa.Array, toxic: pa.Array):
    """Return each feature's hash, document frequency and toxic document frequency."""
    hashes, text_ids = _extract_features(
        TokenizedTexts(normalize_texts(texts), LETTERS_AND_DIGITS)
    )
    _, unique_indices = np.unique(
        hashes + mix64(text_ids.view(np.uint64)), return_index=True
    )
    features, feature_ids = np.unique(hashes[unique_indices], return_inverse=True)
    toxic_feature_ids = feature_ids[
        toxic.to_numpy(zero_copy_only=False)[text_ids[unique_indices]]
    ]
    counts = (
        np.bincount(ids, minlength=len(features))
        for ids in (feature_ids, toxic_feature_ids)
    )
    return features.view(np.int64), *counts


def _select_features(
    examples_df: DataFrame, toxic_rate: float, min_significance: float
) -> np.ndarray:
    """Select features overrepresented in toxic documents, by odds ratio and G-test."""
    counts_df = flat_map_batches(
        examples_df, "cue long, seen long, toxic long", _count_features
    )
    counts_df = counts_df.groupBy("cue").agg(
        F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")
    )
    n_docs, n_toxic = col("seen"), col("toxic")
    cells = (
        (n_toxic, n_docs * toxic_rate),
        (n_docs - n_toxic, n_docs * (1 - toxic_rate)),
    )
    g_statistic = 2 * sum(
        zeroifnull(observed * log(observed / expected)) for observed, expected in cells
    )
    has_high_odds = (
        n_toxic * (1 - toxic_rate) > MIN_ODDS_RATIO * (n_docs - n_toxic) * toxic_rate
    )
    features = counts_df.filter(has_high_odds & (g_statistic >= min_significance))
    features = features.orderBy(g_statistic.desc(), "cue").limit(MAX_FEATURES).toArrow()
    return np.sort(features["cue"].to_numpy().view(np.uint64))


def _build_bags(examples_df: DataFrame, features: HashSet) -> DataFrame:
    """Encode each example as per-sentence feature IDs and a count of sentences without features."""

    def encode_batch(texts: pa.Array, toxic: pa.Array):
        sentences = _Sentences(texts, features)
        matched_ids, starts = np.unique(sentences.sentence_of, return_index=True)
        feature_lists = to_list_array(
            sentences.cue_of.astype(np.int32), np.append(starts, len(sentences.cue_of))
        )
        offsets = np.searchsorted(matched_ids, sentences.bounds)
        n_unmatched = sum_by_group(
            sentences.has_words.astype(np.int64), sentences.bounds
        ) - np.diff(offsets)
        return toxic, n_unmatched, to_list_array(feature_lists, offsets)

    bags_df = flat_map_batches(examples_df, _BAG_SCHEMA, encode_batch)
    return bags_df.filter(col("plain_sentences") + size("cued_sentences") > 0)


def _estimate_marginal_log_odds(
    toxic: np.ndarray, bag_ids: np.ndarray, feature_ids: np.ndarray, n_features: int
):
    """Estimate each feature's marginal log-odds of toxicity from the bags that contain it."""
    bag_ids, feature_ids = np.divmod(np.unique(bag_ids << 32 | feature_ids), 1 << 32)
    n_docs = np.bincount(feature_ids, minlength=n_features)
    n_toxic = np.bincount(feature_ids, toxic[bag_ids], n_features)
    return np.log(
        ((n_toxic - toxic.mean() * n_docs).clip(min=0) + 1) / (n_docs - n_toxic + 1)
    )


def _fit_noisy_or(bags: pa.Table, n_features: int) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by maximizing the L2-regularized likelihood with Rprop.

    A document is non-toxic with probability exp(-hazard), where hazard sums the softplus of each
    sentence's log-odds. Weights are non-negative, so benign words cannot offset toxic ones. Each
    weight is regularized towards the feature's marginal log-odds. Regularizing towards zero would
    let a few features that explain all the examples suppress co-occurring toxic features.
    """
    toxic = bags["toxic"].to_numpy()
    n_unmatched = bags["plain_sentences"].to_numpy()
    sentences = bags["cued_sentences"].combine_chunks()
    bag_offsets = get_list_offsets(sentences)
    sentence_offsets = get_list_offsets(sentences.flatten())
    feature_ids = sentences.flatten().flatten().to_numpy()
    bag_ids = offsets_to_group_ids(bag_offsets)
    sentence_ids = offsets_to_group_ids(sentence_offsets)
    marginal_log_odds = _estimate_marginal_log_odds(
        toxic, bag_ids[sentence_ids], feature_ids, n_features
    )
    prior = np.append(marginal_log_odds - PRIOR_BIAS, PRIOR_BIAS)
    params = prior.copy()
    step_sizes = np.full(len(params), 0.1)
    prev_signs = np.zeros(len(params))
    for _ in range(NUM_ITERATIONS):
        weights, bias = params[:-1], params[-1]
        sentence_hazards = np.logaddexp(
            0, bias + sum_by_group(weights[feature_ids], sentence_offsets)
        )
        hazards = n_unmatched * np.logaddexp(0, bias) + sum_by_group(
            sentence_hazards, bag_offsets
        )
        hazard_grad = np.where(toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        logit_grad = hazard_grad[bag_ids] * -np.expm1(-sentence_hazards)
        weight_grad = np.bincount(feature_ids, logit_grad[sentence_ids], n_features)
        bias_grad = logit_grad.sum() + (hazard_grad * n_unmatched).sum() / (
            1 + np.exp(-bias)
        )
        signs = np.sign(
            np.append(weight_grad, bias_grad) + L2_PENALTY * (params - prior)
        )
        step_sizes = (step_sizes * np.where(signs * prev_signs < 0, 0.5, 1.2)).clip(
            max=0.2
        )
        prev_signs = np.where(signs * prev_signs < 0, 0, signs)
        params -= prev_signs * step_sizes
        params[:-1] = params[:-1].clip(min=0)
    return params[:-1], float(params[-1])


def train_toxicity_model(
    docs: DataFrame,
    labels_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_significance: float = MIN_SIGNIFICANCE,
) -> ToxicityModel:
    """Train the model on the ``text`` of at most ``max_examples`` labelled documents.

    ``labels_df`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with nulls and texts without words are
    ignored, and examples are deduplicated. Features are counted and extracted on the executors, and
    only those are collected to the driver. With no toxic examples, every score is zero.
    """
    valid_df = labels_df.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sample_df = broadcast(bounded_sample(valid_df, max_examples))
    labelled_df = (
        docs.select("doc_id", sanitize_text())
        .join(sample_df, "doc_id")
        .select("text", "toxic")
    )
    with scratch.materialized(
        labelled_df.distinct(), "toxicity-examples"
    ) as examples_df:
        n_docs, n_toxic = examples_df.agg(count("*"), count_if("toxic")).first()
        features = _select_features(
            examples_df, (n_toxic + 1) / (n_docs + 2), min_significance
        )
        bags = _build_bags(examples_df, HashSet(features))
        bags = bags.orderBy(xxhash64(*bags.columns)).limit(max_examples).toArrow()
    if not bags["toxic"].to_numpy().any():
        return ToxicityModel(features[:0], np.zeros(0), -np.inf)
    weights, bias = _fit_noisy_or(bags, len(features))
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability of any toxic sentence in ``text``) and ``toxic_sentences``.

    ``toxic_sentences`` lists the sentences that reach ``threshold``, or the highest-scoring ones if
    only the document does. Each has ``start``, ``end`` (code points, end exclusive) and ``score``.
    Sentences end at a newline, or at a space after ``.``, ``!`` or ``?``. Texts without words,
    including nulls, score 0. All rows are preserved, and output columns overwrite existing columns
    of the same name. Texts are never truncated, and empty input produces an empty result.
    """
    features = HashSet(model.cues)
    weights = model.weights
    bias = model.bias

    def score_batch(texts: pa.Array):
        sentences = _Sentences(texts, features)
        weight_sums = np.bincount(
            sentences.sentence_of, weights[sentences.cue_of], len(sentences.has_words)
        )
        hazards = np.logaddexp(0, bias + weight_sums) * sentences.has_words
        sentence_scores = -np.expm1(-hazards)
        doc_scores = -np.expm1(-sum_by_group(hazards, sentences.bounds))
        text_ids = offsets_to_group_ids(sentences.bounds)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_ids, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, max_scores.clip(max=threshold), threshold
        )
        flagged = np.flatnonzero(sentence_scores >= cutoffs[text_ids])
        fields = [
            values[flagged]
            for values in (*get_character_spans(sentences.pieces), sentence_scores)
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        return doc_scores, to_list_array(
            spans, np.searchsorted(flagged, sentences.bounds)
        )

    output_schema = "score double, toxic_sentences array<struct<start long, end long, score double>>"
    return with_batch_columns(docs, [sanitize_text()], output_schema, score_batch)
