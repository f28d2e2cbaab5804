"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing null with ``""`` and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def row_key() -> Column:
    """Return a compact, non-null join key that distinguishes rows even when ``doc_id`` does not.

    Its type is unchanged by materialization. Otherwise, joining to a materialized key would
    require a cast and another shuffle.
    """
    return struct("doc_id", xxhash64("text")).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is used inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def packed(df: DataFrame, carry: Sequence[str] | None = None) -> Column:
    """Pack the ``carry`` columns (default: all) into a struct to avoid column name collisions."""
    return struct(*(carry or [df["*"]])).alias("carried")


def with_result_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack ``carried`` and append ``result_cols``, which replace columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("carried")[name].alias(name) for name in passthrough_cols), *result_cols
    )
