"""Builders for small test corpora. All text is synthetic."""

import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.made_up import table, write_parquet

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\n\n \t\r\n",
    "a",
    "A b",
    "\x00\x0b\x0c\x1c",
    "it's   I'LL don't\r\n\r\nwe've  ",
    "STRA\N{LATIN CAPITAL LETTER SHARP S}E İstanbul ÉTÉ été \N{KELVIN SIGN}",
    "a\N{NO-BREAK SPACE} \N{EM SPACE}\n b\x85 \N{LINE SEPARATOR} c",
    "漢字とかな、空白なしの文。" * 40,
    "😀" * 30 + " 👩\N{ZERO WIDTH JOINER}🔬",
    "<|endoftext|> x<|endoftext|>y <|endoftext",
    "x" * 3000,
    "1234567890" * 20 + " 3.14 ▁marked▁▁words <unk><unk> <s> <0x41>",
]

SYLLABLES = {
    "aa": "ba be bi bo bu la le li lo lu".split(),
    "zz": "kry szt grz wyk zdr tsk skr ryz".split(),
}


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate ``n_words`` random words in one of two distinct synthetic languages."""
    syllable_counts = [rng.randint(1, 4) for _ in range(n_words)]
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=count)) for count in syllable_counts
    )


def make_near_duplicate(rng: random.Random, text: str, n_edits: int = 1) -> str:
    """Create a near-duplicate of ``text`` by replacing randomly chosen words."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, "doc_id BIGINT, text STRING", enumerate(texts))


def write_corpus_folder(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all four corpus tables to ``data_dir``; omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        write_parquet(data_dir / f"{name}.parquet", rows, schema)
    return str(data_dir)
