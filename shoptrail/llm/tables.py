"""Read corpus tables from a data directory and locate tokenizer vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read benchmark items that must be excluded from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, ``quality`` (0/1) and ``toxic`` (0/1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def get_vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {file_name}.")
    return os.path.join(directory, file_name)
