"""Document- and domain-level quality filtering using only native Spark expressions.

Metrics are computed per row. Failures are then aggregated by domain, and each failure rate is
smoothed towards the corpus mean with a beta prior fitted across all domains, so two failing pages
are not enough to reject a domain but two thousand are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    col,
    count_if,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_samp,
    when,
    xxhash64,
    zip_with,
)

from shoptrail import scratch
from shoptrail.llm.columns import bind, packed, with_result_columns, sanitize_text
from shoptrail.llm.hosts import extract_domain, extract_host, join_host_attributes

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_DUPLICATE_LINE_PERCENT = 40
MAX_SYMBOLS_PER_HUNDRED_WORDS = 20
MEAN_WORD_LENGTHS = (2, 15)
TRUST_THRESHOLD = 0.02
REJECT_THRESHOLD = 0.5
# Minimum and maximum prior strength (alpha + beta), as a pseudo-count of documents.
PRIOR_STRENGTH_BOUNDS = (10.0, 10_000.0)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once."""
    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)

    def has_duplicate_hashes(hashes: Column) -> Column:
        ngram_hashes = transform(
            starts, lambda i: xxhash64(F.slice(hashes, i, WINDOW_WORDS))
        )
        return size(array_distinct(ngram_hashes)) < size(starts)

    def build_ngram(start: Column) -> Column:
        text = array_join(F.slice(words, start, WINDOW_WORDS), " ")
        return struct(text.alias("text"), start.alias("start"))

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.text.isin(get(ngrams, i - 1).text, get(ngrams, i + 1).text)

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(positions: Column) -> Column:
        def get_span_length(start: Column, i: Column) -> Column:
            return least(get(positions, i + 1) - start, lit(WINDOW_WORDS))

        return aggregate(
            transform(positions, get_span_length), lit(0), lambda acc, x: acc + x
        )

    # A hash check rules out repeats in most texts; the rest are verified by sorting their n-grams.
    sorted_ngrams = sort_array(transform(starts, build_ngram))
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(
            ~bind(transform(words, lambda word: xxhash64(word)), has_duplicate_hashes),
            0,
        )
        .otherwise(bind(bind(sorted_ngrams, find_repeated_starts), count_covered_words))
    )


def _compute_metrics(text: Column) -> Column:
    def build_metrics_struct(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return inline(zip_with(array(words), array(lines), build_metrics_struct))


def _build_failure_conditions() -> tuple[dict[str, Column], dict[str, Column]]:
    """Return failure conditions for the base and soft rules. Trusted domains skip soft rules."""
    n_words, n_chars, n_symbols, n_dup_lines, n_repeats = (
        col(name) for name in METRIC_COLUMNS
    )
    min_length, max_length = MEAN_WORD_LENGTHS
    base_rules = {
        "too_short": n_words < MIN_WORDS,
        "repeated_words": 100 * n_repeats > MAX_REPEAT_PERCENT * n_words,
    }
    soft_rules = {
        "repeated_lines": 100 * n_dup_lines
        > MAX_DUPLICATE_LINE_PERCENT * col("n_lines"),
        "symbols": 100 * n_symbols > MAX_SYMBOLS_PER_HUNDRED_WORDS * n_words,
        "word_length": ~n_chars.between(min_length * n_words, max_length * n_words),
    }
    return base_rules, soft_rules


def fit_beta_prior(counts_df: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to per-domain ``documents`` and ``failures`` counts; return (alpha, beta).

    Uses the beta-binomial method of moments. Domains are weighted equally so that a large one
    cannot dominate, and the sampling variance of small domains is subtracted.
    """
    rate = col("failures") / col("documents")
    moments = counts_df.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    mean, variance, mean_inverse_size = (moment or 0.0 for moment in moments)
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if not 0 < mean < 1 or mean_inverse_size == 1:
        strength = min_strength
    else:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        strength = max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)
    return mean * strength, (1 - mean) * strength


def classify_domains(
    df: DataFrame,
    trust_below: float = TRUST_THRESHOLD,
    reject_above: float = REJECT_THRESHOLD,
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``domain`` into counts, a smoothed rate and a verdict."""
    by_domain = df.filter(col("domain").isNotNull()).groupBy("domain")
    counts_df = by_domain.agg(
        F.count("*").alias("documents"),
        count_if(size("failed_rules") > 0).alias("failures"),
    )
    counts_df = scratch.materialize(counts_df, "domain-failures")
    alpha, beta = fit_beta_prior(counts_df)
    rate = (col("failures") + alpha) / (col("documents") + alpha + beta)
    verdict = when(rate > reject_above, "rejected").when(rate < trust_below, "trusted")
    return counts_df.withColumns(
        {"domain_failure_rate": rate, "domain_verdict": verdict.otherwise("ordinary")}
    )


def judge_quality(
    docs: DataFrame,
    address: str = "source",
    trust_below: float = TRUST_THRESHOLD,
    reject_above: float = REJECT_THRESHOLD,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``carry`` columns (default: all) with quality metrics and a ``kept`` flag.

    Documents that are too short or too repetitive are marked ``base_failed`` and never kept. The
    rest depend on the verdict for the domain in ``address`` (a URL or hostname): rejected domains
    keep none, trusted domains keep all, and ordinary domains keep those without ``failed_rules``.

    Null and empty texts have no words and fail. Rows without an address have no domain and follow
    the rules for ordinary domains. All rows are preserved, and duplicates each count towards their
    domain's totals. Output columns overwrite existing columns of the same name.
    Texts are never truncated, and empty input produces an empty result.
    """
    domain = extract_domain(extract_host(col(address))).alias("domain")
    metrics_df = docs.select(packed(docs, carry), domain, sanitize_text())
    metrics_df = metrics_df.select("carried", "domain", _compute_metrics(col("text")))
    base_rules, soft_rules = _build_failure_conditions()
    failures = array(
        *(when(fails, name) for name, fails in (base_rules | soft_rules).items())
    )
    checked_df = scratch.materialize(metrics_df, "quality-measures").withColumns(
        {
            "base_failed": greatest(*base_rules.values()),
            "failed_rules": array_compact(failures),
        }
    )
    verdicts_df = classify_domains(checked_df, trust_below, reject_above)
    verdict = col("domain_verdict")
    should_keep = (
        when(col("base_failed") | (verdict == "rejected"), False)
        .when(verdict == "trusted", True)
        .otherwise(size("failed_rules") == 0)
    )
    checked_df = join_host_attributes(checked_df, verdicts_df, "domain").withColumn(
        "kept", should_keep
    )
    reason_columns = ("failed_rules", "domain", "domain_failure_rate", "domain_verdict")
    return with_result_columns(
        checked_df, *METRIC_COLUMNS, "base_failed", "kept", *reason_columns
    )
