"""Queries that run the corpus operators with default settings on a data directory's full tables.

Large outputs, such as texts and token ID lists, are returned as SHA-256 digests so that runs can
be compared cheaply. The underlying operators return the full values.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
)

from shoptrail.llm import (
    bpe,
    decontamination,
    language_id,
    licences,
    line_dedup,
    quality,
    secret_scan,
    simhash,
    tables,
    token_counts,
    toxicity,
)
from shoptrail.llm.byte_bpe import ByteBpe
from shoptrail.llm.columns import sanitize_text


def get_duckdb_sql(name: str) -> str:
    """Return the reference DuckDB SQL that tests use to cross-check a query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _hash_array(values: Column) -> Column:
    return sha2(array_join(values.cast("array<string>"), ","), 256)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and the match count for each base pattern."""
    words = secret_scan.load_vocabulary_words(
        tables.get_vocabulary_path(tables.BYTE_BPE_FILE)
    )
    scanned_df = secret_scan.find_secrets(tables.documents(spark, data_dir), words)

    def format_spans(*kinds: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret.kind.isin(*kinds))
        return transform(matches, lambda s: concat_ws(":", s.kind, s.start, s.end))

    base_kinds = list(secret_scan.BASE_PATTERNS)
    return scanned_df.select(
        "doc_id",
        *(
            size(format_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _hash_array(format_spans(*base_kinds)).alias("base_sha256"),
        array_join(format_spans(*secret_scan.KINDS), ",").alias("spans"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document (``doc_id``) and web page (``page_id``)."""
    docs = tables.documents(spark, data_dir)
    html = col("html")
    pages_df = tables.pages(spark, data_dir).select(
        "page_id",
        language_id.strip_html(html).alias("text"),
        col("url").alias("source"),
        language_id.declared_language(html).alias("declared_language"),
    )
    return language_id.identify_languages(
        docs.select("doc_id", "text", "source").unionByName(
            pages_df, allowMissingColumns=True
        ),
        language_id.train_language_model(docs),
        address="source",
        declared="declared_language",
        carry=["doc_id", "page_id", "declared_language"],
    )


def licence_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families (comma-separated) and notices (JSON)."""
    docs = tables.documents(spark, data_dir)
    return licences.scan_licences(docs, licences.train_licence_model(docs)).select(
        "doc_id",
        array_join("licences", ",").alias("licences"),
        size("notices").cast("long").alias("n_notices"),
        to_json("notices").alias("notices"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE, then decode it."""
    codec = ByteBpe(spark, tables.get_vocabulary_path(tables.BYTE_BPE_FILE))
    docs = tables.documents(spark, data_dir)
    return bpe.encode(docs, codec, carry=["doc_id"], with_decoded=True).select(
        "doc_id",
        "n_tokens",
        _hash_array(col("token_ids")).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and report the matching items."""
    docs = tables.documents(spark, data_dir)
    benchmark_df = tables.benchmark(spark, data_dir)
    return decontamination.find_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _hash_array(col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups_df = simhash.group_near_duplicates(
        tables.documents(spark, data_dir), carry=["doc_id"]
    )
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups_df.select("doc_id", fingerprint, "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, domain verdict and resulting ``kept`` flag."""
    quality_df = quality.judge_quality(
        tables.documents(spark, data_dir), carry=["doc_id"]
    )
    return quality_df.withColumn("failed_rules", array_join("failed_rules", ","))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared across documents; return line counts and a digest of the remaining text."""
    cleaned_df = line_dedup.drop_shared_lines(tables.documents(spark, data_dir))
    digest = sha2(sanitize_text(), 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens that a unigram tokenizer produces for each document."""
    vocabulary = token_counts.load_vocabulary(
        tables.get_vocabulary_path(tables.SENTENCEPIECE_MODEL_FILE)
    )
    counts_df = token_counts.count_tokens(tables.documents(spark, data_dir), vocabulary)
    return counts_df.select("doc_id", "n_tokens")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences, holding out 20% of the labels."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = tables.documents(spark, data_dir)
    labels_df = tables.labels(spark, data_dir)
    model = toxicity.train_toxicity_model(docs, labels_df.filter(~is_held_out))
    sentence_spans = transform(
        "toxic_sentences", lambda s: concat_ws(":", s.start, s.end)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_join(sentence_spans, ",").alias("toxic_sentences"),
    )
