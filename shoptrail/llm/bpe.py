"""Tokenize a corpus with byte-level BPE, encoding text shared between documents only once.

Texts are split into content-defined chunks, which are counted to find duplicates. Each shared chunk
is encoded once and joined back to its documents. The remaining text is encoded per document, and
tokens at chunk boundaries are repaired. Documents with no shared chunks skip the join and shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from shoptrail import scratch
from shoptrail.llm.arrays import (
    to_list_array,
    from_utf8_buffers,
    get_list_offsets,
    offsets_to_group_ids,
    to_utf8_buffers,
)
from shoptrail.llm.batches import with_batch_columns
from shoptrail.llm.byte_bpe import ByteBpe
from shoptrail.llm.chunking import (
    CHUNK_BYTES,
    MAX_FILTER_WORDS,
    split_into_chunks,
    may_be_shared,
    build_shared_chunk_filter,
)
from shoptrail.llm.columns import packed, with_result_columns, sanitize_text
from shoptrail.operators.skew import salted_lookup_join


def _split_on_shared_chunks(
    texts: pa.Array, chunk_bytes: int, bloom_filter: np.ndarray
):
    """Split each text into alternating unshared and shared parts, returned as two list arrays.

    A text is unshared[0] + shared[0] + ... + unshared[n]. Unshared parts may be empty.
    """
    chunks = split_into_chunks(texts, chunk_bytes)
    shared_indices = np.flatnonzero(may_be_shared(chunks, bloom_filter))
    (data, byte_offsets), list_offsets = to_utf8_buffers(
        chunks.flatten()
    ), get_list_offsets(chunks)
    parts = from_utf8_buffers(
        data,
        byte_offsets[
            np.sort(np.concatenate((list_offsets, shared_indices, shared_indices + 1)))
        ],
    )
    shared_offsets = np.searchsorted(shared_indices, list_offsets)
    is_shared = np.zeros(len(parts), bool)
    is_shared[
        2 * np.arange(len(shared_indices)) + offsets_to_group_ids(shared_offsets) + 1
    ] = True
    unshared = to_list_array(
        parts.filter(~is_shared), shared_offsets + np.arange(len(list_offsets))
    )
    return unshared, to_list_array(parts.filter(is_shared), shared_offsets)


def _assemble_token_ids(
    codec: ByteBpe, unshared_texts: pa.ListArray, shared_ids: pa.ListArray
) -> pa.ListArray:
    unshared_ids = to_list_array(
        codec.encode(unshared_texts.flatten()), get_list_offsets(unshared_texts)
    )
    documents = []
    for unshared_parts, shared_parts in zip(
        unshared_ids.to_pylist(), shared_ids.to_pylist()
    ):
        parts = unshared_parts + shared_parts
        parts[::2], parts[1::2] = unshared_parts, shared_parts
        documents.append(codec.mend(parts))
    return codec.unpack(pa.array(documents, pa.binary()))


def _with_shared_chunk_token_ids(chunked_df: DataFrame, codec: ByteBpe) -> DataFrame:
    """Encode each distinct chunk in ``shared`` once and join the token IDs back to each row."""
    exploded_df = chunked_df.select(
        "row_no", posexplode("shared").alias("place", "chunk")
    )
    join_key = unhex(sha2("chunk", 256)).alias("key")
    distinct_chunks_df = exploded_df.select("chunk").distinct()
    encoded_df = with_batch_columns(
        distinct_chunks_df, ["chunk"], "ids binary", lambda texts: [codec.encode(texts)]
    )
    encoded_df = scratch.materialize(
        encoded_df.select(join_key, "ids"), "encoded-chunks"
    )
    joined_df = salted_lookup_join(
        exploded_df.select("row_no", "place", join_key), encoded_df, ["key"]
    )
    ordered_ids = sort_array(collect_list(struct("place", "ids"))).ids.alias("reused")
    return chunked_df.drop("shared").join(
        joined_df.groupBy("row_no").agg(ordered_ids), "row_no"
    )


def encode(
    docs: DataFrame,
    codec: ByteBpe,
    chunk_bytes: int = CHUNK_BYTES,
    most_filter_words: int = MAX_FILTER_WORDS,
    carry: Sequence[str] | None = None,
    with_decoded: bool = False,
) -> DataFrame:
    """Return the ``carry`` columns (default: all) with ``token_ids`` and ``n_tokens`` added.

    The IDs exactly match tokenizing the whole ``text`` without added special tokens, truncation
    or padding. ``n_reused_chunks`` counts the chunks whose IDs came from the join.
    ``with_decoded`` adds the output of :func:`decode` without another round trip to Python.

    Shared chunks are detected by a broadcast Bloom filter capped at ``most_filter_words``. As it
    saturates, more unshared chunks go through the join, but no chunk is encoded twice.

    Null and empty texts have no tokens. All rows are preserved, including duplicates, and output
    columns overwrite columns of the same name. Texts are never truncated. Empty input returns
    no rows.
    """
    input_df = docs.select(packed(docs, carry), sanitize_text())
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        build_shared_chunk_filter(
            input_df.select("text"), chunk_bytes, most_filter_words
        )
    )

    def split_texts(texts: pa.Array):
        return _split_on_shared_chunks(texts, chunk_bytes, bloom_filter.value)

    output_types = {"n_reused_chunks": "int", "token_ids": "array<int>"}
    if with_decoded:
        output_types["decoded_text"] = "string"

    def build_outputs(n_reused: pa.Array, ids: pa.ListArray):
        return (n_reused, ids, codec.decode(ids)) if with_decoded else (n_reused, ids)

    def encode_unshared_texts(texts: pa.Array):
        shared_counts = split_texts(texts)[1].value_lengths()
        unshared = pc.if_else(pc.equal(shared_counts, 0), texts, "")
        return build_outputs(shared_counts, codec.unpack(codec.encode(unshared)))

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    unshared_df = with_batch_columns(input_df, ["text"], schema, encode_unshared_texts)
    chunked_df = with_batch_columns(
        input_df, ["text"], "own array<string>, shared array<string>", split_texts
    )
    chunked_df = chunked_df.filter(size("shared") > 0).drop("text")
    chunked_df = chunked_df.withColumn("row_no", monotonically_increasing_id())
    assembled_df = with_batch_columns(
        _with_shared_chunk_token_ids(
            scratch.materialize(chunked_df, "sharing-documents"), codec
        ),
        ["own", "reused"],
        schema,
        lambda unshared_texts, shared_ids: build_outputs(
            shared_ids.value_lengths(),
            _assemble_token_ids(codec, unshared_texts, shared_ids),
        ),
    )
    columns = ("carried", *output_types)
    encoded_df = (
        unshared_df.filter("n_reused_chunks = 0")
        .select(*columns)
        .union(assembled_df.select(*columns))
    )
    encoded_df = encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))
    return with_result_columns(encoded_df, *output_types, "n_tokens")


def decode(
    encoded_df: DataFrame, codec: ByteBpe, ids: Column | str = "token_ids"
) -> DataFrame:
    """Add ``decoded_text``, including special tokens. Null and empty lists decode to ``""``."""
    inputs = [coalesce(ids, array())]
    output_schema = "decoded_text string"
    return with_batch_columns(
        encoded_df, inputs, output_schema, lambda id_lists: [codec.decode(id_lists)]
    )
