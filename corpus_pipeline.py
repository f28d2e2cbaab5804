"""Five-stage pipeline that turns raw documents into token IDs for training.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its
output is checkpointed as Parquet on shared storage and read back by the next stage, so losing an
executor only recomputes part of one stage. Every stage except the last preserves its input
columns, including any extra ones, and all stages accept an empty DataFrame.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, struct

from shoptrail import scratch, session
from shoptrail.llm import bpe, decontamination, language_id, line_dedup, simhash, tables
from shoptrail.llm.byte_bpe import ByteBpe
from shoptrail.llm.columns import packed, with_result_columns, sanitize_text
from shoptrail.sinks.tables import replace_table

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with an unknown or low-confidence language, and set ``lang`` on the rest.

    The model is trained on rows that have a ``lang`` label. Texts without letters are dropped,
    including null and empty ones. Duplicate rows get the same prediction. If no row is labelled,
    log a warning and return the input unchanged.
    """
    model = language_id.train_language_model(docs)
    if model.languages == [language_id.UNDETERMINED]:
        log.warning(
            "No document names its language, so none is dropped for its language."
        )
        return docs
    inputs = docs.select(struct("*").alias("document"), "text", "source")
    predictions = language_id.identify_languages(
        inputs, model, address="source", carry=["document"], score_twice=True
    )
    labelled = col("document").withField("lang", col("language"))
    return with_result_columns(
        predictions.filter("kept").select(labelled.alias("carried"))
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents, and recompute ``n_chars``.

    All rows are retained, even if their text ends up empty. Null text stays null.
    """
    cleaned = line_dedup.drop_shared_lines(docs.select(packed(docs), "doc_id", "text"))
    updated = col("carried").withField("text", col("text"))
    updated = updated.withField("n_chars", length("text").cast("long"))
    return with_result_columns(cleaned.select(updated.alias("carried")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the lowest ID in each SimHash cluster.

    Duplicate rows fall into the same cluster, as do all texts without words.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return decontamination.decontaminate(
        docs, tables.benchmark(spark, sf_dir), remove="documents"
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ID, language, source, token IDs and a decode round-trip check.

    Null or empty text produces no tokens. All rows are retained, including duplicates.
    """
    tokenizer = ByteBpe(spark, tables.get_vocabulary_path(tables.BYTE_BPE_FILE))
    metadata_cols = ["doc_id", "lang", "source"]
    inputs = docs.select(
        *metadata_cols, "text", sha2(sanitize_text(), 256).alias("digest")
    )
    encoded = bpe.encode(
        inputs, tokenizer, carry=[*metadata_cols, "digest"], with_decoded=True
    )
    round_trip_ok = (sha2("decoded_text", 256) == col("digest")).alias("round_trip_ok")
    return encoded.select(*metadata_cols, "token_ids", "n_tokens", round_trip_ok)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding_and_decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return token IDs for the documents in a data directory that pass all stages."""
    docs = tables.documents(spark, sf_dir)
    state = scratch.IterationState("corpus")
    for _, stage in STAGES:
        docs = state.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on the cluster configured by ``spark-submit``, or locally by default."""
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of documents and benchmark tables"
    )
    parser.add_argument(
        "--output", required=True, help="Parquet table for the token ids"
    )
    args = parser.parse_args()
    with session.apply_recommended_settings(
        SparkSession.builder.appName("corpus pipeline").getOrCreate()
    ) as spark:
        print(
            f"{replace_table(run(spark, args.data), args.output).count()} documents encoded"
        )


if __name__ == "__main__":
    main()
