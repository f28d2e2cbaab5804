"""Union labelled DataFrames, pivot from long to wide format, and add ratio columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union the DataFrames, appending a ``tag_col`` column with each row's source label."""
    return union_all(df.withColumn(tag_col, lit(label)) for label, df in dfs.items())


def pivot_cells(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    labels: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key, with a struct column of ``value`` and ``rows`` for each label.

    ``rows`` counts the source rows, so callers can detect missing and duplicate cells. Labels not
    in ``labels`` are ignored. This needs one shuffle, whereas ``GroupedData.pivot`` needs two.
    """
    cells = []
    for label in labels:
        has_label = col(pivot_col) == label
        cell = struct(
            F.max(when(has_label, col(value_col))).alias("value"),
            count_if(has_label).alias("rows"),
        )
        cells.append(cell.alias(label))
    return df.filter(col(pivot_col).isin(*labels)).groupBy(*keys).agg(*cells)


def pivot_wide(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    labels: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key and one column per label, with null for missing cells.

    The last column, ``repeated``, flags rows where any cell had multiple source rows. Such cells
    hold the maximum value.
    """
    pivoted_df = pivot_cells(df, keys, pivot_col, value_col, labels)
    max_cell_rows = array_max(array(*(pivoted_df[label]["rows"] for label in labels)))
    return pivoted_df.select(
        *keys,
        *(pivoted_df[label]["value"].alias(label) for label in labels),
        (max_cell_rows > 1).alias("repeated"),
    )


def with_ratios(df: DataFrame, ratios: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add each ``name: (dividend, divisor)`` ratio whose columns exist; null for a zero divisor."""
    columns = set(df.columns)
    return df.select(
        "*",
        *(
            try_divide(*pair).alias(name)
            for name, pair in ratios.items()
            if columns >= set(pair)
        ),
    )


def rounded(df: DataFrame, scale: int) -> DataFrame:
    """Round all floating-point columns to ``scale`` decimal places for display."""
    return df.withColumns(
        {
            name: F.round(name, scale)
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )
