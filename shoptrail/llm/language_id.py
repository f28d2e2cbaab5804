"""Identify document languages with Bayes' rule, using the text, HTML language tag and URL.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

The text model is naive Bayes over hashed byte trigrams. The other two factors are estimated from
the input corpus by aggregating text-only predictions. Priors are smoothed hierarchically: host
towards domain, domain towards TLD, and TLD towards the corpus distribution and the TLD's country.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from shoptrail import scratch
from shoptrail.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    sum_by_group,
    offsets_to_group_ids,
)
from shoptrail.llm.batches import flat_map_batches, with_batch_columns
from shoptrail.llm.columns import bind, packed, with_result_columns, sanitize_text
from shoptrail.llm.hosts import (
    extract_domain,
    extract_host,
    extract_tld,
    join_host_attributes,
)
from shoptrail.llm.sampling import hash_to_unit_interval
from shoptrail.llm.words import LETTERS, TokenizedTexts, normalize_texts
from shoptrail.operators.joins import lookup_join, with_group_totals

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 10_000
MAX_LANGUAGES = 250
MIN_CONFIDENCE = 0.5
# Prior strength, as a document pseudo-count, for the host, domain, TLD and language tag estimates.
PRIOR_DOCUMENTS = 10.0
# Prior weights of the declared language and the country-code TLD, before observing the corpus.
MARKUP_TRUST = 0.9
COUNTRY_TRUST = 0.8
# Country-code TLDs, keyed by the main language of their web pages.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_BUCKET_BITS = 15
# Each letter appears in three trigrams, which naive Bayes would treat as independent evidence.
_OVERLAP = 3
_SMOOTHING = 0.1
_LANGUAGE_TAG_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\s+http-equiv=["']?content-language["']?\s+content=["']?([a-z]{2,3})(?![a-z])""",
)
_MARKUP = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*>)|&#?\w+;"
)


class LanguageModel(NamedTuple):
    """The log probability of each trigram bucket in each language.

    The last language is ``UNDETERMINED``, which has a uniform trigram distribution. It scores
    highest for scripts that are missing from the training data.
    """

    languages: list[str]
    log_likelihoods: np.ndarray


def declared_language(html: Column) -> Column:
    """Extract the lowercase primary language tag declared in the HTML, or null if absent."""
    tags = (
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in _LANGUAGE_TAG_PATTERNS
    )
    return lower(coalesce(*tags))


def strip_html(html: Column) -> Column:
    """Replace HTML tags, entities, comments, scripts and styles with spaces."""
    return regexp_replace(html, _MARKUP, " ")


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each word byte, and per-text offsets."""
    words = TokenizedTexts(normalize_texts(texts), LETTERS)
    byte_windows = np.ndarray(
        len(words.data), "<u4", b" " + words.data + b"  ", strides=(1,)
    )
    buckets = ((byte_windows & 0xFFFFFF) * 0x9E3779B1) >> (32 - _BUCKET_BITS)
    offsets = sizes_to_offsets(words.ends - words.starts)[words.bounds]
    return buckets.compress(words.in_word).astype(np.int64), offsets


def train_language_model(
    labelled_df: DataFrame,
    label_col: str = "lang",
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
) -> LanguageModel:
    """Train a trigram model on about ``examples_per_language`` texts per non-null label."""
    examples_df = labelled_df.select(
        col(label_col).cast("string").alias("language"), sanitize_text()
    )
    examples_df = examples_df.filter(col("language") != UNDETERMINED)
    doc_counts = dict(examples_df.groupBy("language").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label_col} names over {MAX_LANGUAGES} languages."
        )
    languages = [*sorted(doc_counts), UNDETERMINED]
    language_id = (array_position(lit(languages), col("language")) - 1).cast("int")
    fractions = lit(
        [examples_per_language / doc_counts.get(language, 1) for language in languages]
    )
    sample_df = examples_df.filter(
        hash_to_unit_interval("text") < get(fractions, language_id)
    ).select(language_id.alias("n"), "text")

    def count_trigrams(language_ids: pa.Array, texts: pa.Array):
        buckets, offsets = _hash_trigrams(texts)
        counts = np.bincount(
            (language_ids.to_numpy()[offsets_to_group_ids(offsets)] << _BUCKET_BITS)
            + buckets
        )
        return np.flatnonzero(counts), counts[counts > 0]

    sparse_counts = flat_map_batches(sample_df, "cell long, n long", count_trigrams)
    sparse_counts = sparse_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), 1 << _BUCKET_BITS), _SMOOTHING)
    counts.ravel()[sparse_counts["cell"].to_numpy()] += sparse_counts["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def _with_text_likelihoods(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``by_text``: normalized per-language likelihoods, or zeros if the text has no letters."""
    broadcast_tables = df.sparkSession.sparkContext.broadcast(model.log_likelihoods)

    def compute_likelihoods(texts: pa.Array):
        buckets, offsets = _hash_trigrams(texts)
        log_scores = np.stack(
            [
                sum_by_group(table.take(buckets), offsets)
                for table in broadcast_tables.value
            ],
            axis=1,
        )
        odds = np.exp((log_scores - log_scores.max(axis=1, keepdims=True)) / _OVERLAP)
        probs = odds / odds.sum(axis=1, keepdims=True) * (np.diff(offsets) > 0)[:, None]
        return [
            to_list_array(probs.ravel(), np.arange(len(texts) + 1) * probs.shape[1])
        ]

    return with_batch_columns(
        df, ["text"], "by_text array<double>", compute_likelihoods
    )


def _sum_elementwise(col_name: str, size: int) -> Column:
    return array(*(F.sum(col(col_name)[i]) for i in range(size)))


def _normalize_weights(weights: Column) -> Column:
    """Divide the weights by their sum, returning nulls if the sum is zero."""

    def normalize(values: Column) -> Column:
        def divide_by_total(total: Column) -> Column:
            return transform(values, lambda value: try_divide(value, total))

        return aggregate(values, lit(0.0), lambda acc, x: acc + x, divide_by_total)

    return bind(weights, normalize)


def _smooth_leave_one_out(
    group_col: str, member_col: str, prior: Column | str
) -> Column:
    """Return a group's smoothed language distribution, excluding one member.

    Leaving the member out keeps its own evidence from influencing its prior.
    """
    other_counts = zip_with(
        group_col, member_col, lambda total, member: greatest(total - member, lit(0.0))
    )
    return _normalize_weights(
        zip_with(
            other_counts, prior, lambda count, prob: count + PRIOR_DOCUMENTS * prob
        )
    )


def _compute_corpus_stats(
    evidence_df: DataFrame, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus prior and P(declared | language), whose last row is for missing tags."""
    counts = np.zeros((n_languages + 1, n_languages))
    for declared, sums in (
        evidence_df.groupBy("declared")
        .agg(_sum_elementwise("by_text", n_languages))
        .collect()
    ):
        counts[declared] = sums
    corpus_prior = (counts.sum(axis=0) + 1) / (counts.sum() + n_languages)
    expected = MARKUP_TRUST * np.eye(n_languages) + (1 - MARKUP_TRUST) / n_languages
    confusion = counts[:n_languages] + PRIOR_DOCUMENTS * expected
    return corpus_prior, np.vstack(
        [confusion / confusion.sum(axis=0), np.ones(n_languages)]
    )


def _build_country_prior(languages: list[str], corpus_prior: np.ndarray) -> Column:
    """Build the prior for ``suffix``: the corpus prior weighted towards its country's language."""
    country_priors = (
        COUNTRY_TRUST * np.eye(len(languages)) + (1 - COUNTRY_TRUST) * corpus_prior
    )
    prior = lit(corpus_prior)
    for language, country_prior in zip(languages, country_priors):
        if language in COUNTRY_SUFFIXES:
            matches_tld = col("suffix").isin(COUNTRY_SUFFIXES[language].split())
            prior = when(matches_tld, lit(country_prior)).otherwise(prior)
    return prior


def _compute_host_stats(
    evidence_df: DataFrame, n_languages: int, country_prior: Column
) -> DataFrame:
    """Return each ``host`` with its summed likelihoods (``in_host``) and its ``domain_prior``."""
    host = col("host")
    hosts_df = evidence_df.filter(host.isNotNull()).groupBy(host)
    hosts_df = hosts_df.agg(
        _sum_elementwise("by_text", n_languages).alias("in_host"),
        extract_domain(host).alias("domain"),
    )
    hosts_df = scratch.materialize(hosts_df, "host-languages")
    domains_df = hosts_df.groupBy("domain").agg(
        _sum_elementwise("in_host", n_languages).alias("in_domain")
    )
    domains_df = domains_df.withColumn("suffix", extract_tld(col("domain")))
    domains_df = with_group_totals(
        domains_df,
        ["suffix"],
        _sum_elementwise("in_domain", n_languages).alias("in_suffix"),
    )
    prior = _smooth_leave_one_out(
        "in_domain",
        "in_host",
        _smooth_leave_one_out("in_suffix", "in_domain", country_prior),
    )
    priors_df = lookup_join(hosts_df, domains_df, ["domain"]).select(
        host, "in_host", prior.alias("domain_prior")
    )
    return scratch.materialize(priors_df, "host-priors")


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    address: str | None = None,
    declared: str | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    carry: Sequence[str] | None = None,
    score_twice: bool = False,
) -> DataFrame:
    """Predict the language of ``text``, passing through the ``carry`` columns (default: all).

    ``address`` names a column of URLs or host names, and ``declared`` a column of language tags;
    nulls in either contribute no evidence. Adds ``language``, its posterior ``confidence``, the
    text-only prediction ``text_language``, and ``kept``, which is true for a known language with
    at least ``min_confidence``.

    Per-row likelihoods are materialized with the ``carry`` columns while the priors are computed.
    If those columns are large, set ``score_twice`` to materialize only per-host aggregates, at the
    cost of reading and scoring the texts again.

    A null text or one without letters is ``UNDETERMINED``, with confidence 0 and ``kept`` false.
    Ties are broken alphabetically by language. All rows are preserved, and duplicate rows each
    count towards their host. Added columns overwrite existing columns of the same name.
    Texts are never truncated, and empty input returns no rows.
    """
    languages = lit(model.languages)
    n_languages = len(model.languages)
    null_string = lit(None).cast("string")
    declared_position = array_position(
        languages, col(declared) if declared else null_string
    )
    input_df = docs.select(
        packed(docs, carry),
        sanitize_text(),
        extract_host(col(address) if address else null_string).alias("host"),
        coalesce(pmod(declared_position - 1, lit(n_languages)), lit(n_languages))
        .cast("int")
        .alias("declared"),
    )
    evidence_df = _with_text_likelihoods(input_df, model).drop("text")
    if score_twice:
        sums = _sum_elementwise("by_text", n_languages).alias("by_text")
        evidence_df = evidence_df.groupBy("host", "declared").agg(sums)
    evidence_df = scratch.materialize(evidence_df, "text-languages")
    corpus_prior, confusion = _compute_corpus_stats(evidence_df, n_languages)
    hosts_df = _compute_host_stats(
        evidence_df, n_languages, _build_country_prior(model.languages, corpus_prior)
    )
    host_prior = coalesce(
        _smooth_leave_one_out("in_host", "by_text", "domain_prior"), lit(corpus_prior)
    )
    tag_likelihood = array(*map(lit, confusion))[col("declared")]
    prior = zip_with(host_prior, tag_likelihood, lambda a, b: a * b)
    posterior = _normalize_weights(zip_with(prior, "by_text", lambda a, b: a * b))
    if score_twice:
        salt = xxhash64(col("carried").cast("string"))
        scored_df = _with_text_likelihoods(
            join_host_attributes(input_df, hosts_df, "host", salt), model
        )
    else:
        scored_df = join_host_attributes(evidence_df, hosts_df, "host")
    scored_df = scored_df.withColumn("posterior", explode(array(posterior)))

    def get_top_language(probs_col: str) -> Column:
        top_language = get(
            languages, (array_position(probs_col, array_max(probs_col)) - 1).cast("int")
        )
        return when(array_max(probs_col) > 0, top_language).otherwise(UNDETERMINED)

    confidence = coalesce(array_max("posterior"), lit(0.0))
    results = {
        "language": get_top_language("posterior"),
        "confidence": confidence,
        "text_language": get_top_language("by_text"),
        "kept": (get_top_language("posterior") != UNDETERMINED)
        & (confidence >= min_confidence),
    }
    return with_result_columns(scored_df.withColumns(results), *results)
