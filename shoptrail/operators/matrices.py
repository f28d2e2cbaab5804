"""Sparse matrices in COO format (``row``, ``column``, ``value``). Missing entries are zero."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shoptrail import scratch

BLOCK_SIZE = 500


def invert(matrix: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Invert a diagonally dominant matrix using block Gauss-Jordan elimination.

    Labels are hashed into blocks of about ``block_size``, and each block is the pivot once. Each
    tile is updated in a separate task that reads at most three other tiles.
    """
    num_blocks = math.ceil(
        matrix.filter(col("row") == col("column")).count() / block_size
    )
    state = scratch.IterationState("inverse")
    for pivot in range(num_blocks):
        matrix = state.store(_eliminate_pivot_block(matrix, pivot, num_blocks))
    return matrix


def _eliminate_pivot_block(matrix: DataFrame, pivot: int, num_blocks: int) -> DataFrame:
    def explode_target_blocks(block_col: str) -> Column:
        all_blocks = sequence(lit(0), lit(num_blocks - 1))
        return explode(
            when(col(block_col) == pivot, all_blocks).otherwise(array(block_col))
        )

    def update_tile(key: tuple[int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        def get_tile(row_block: int, column_block: int) -> pd.DataFrame:
            entries = pdf[
                (pdf.row_block == row_block) & (pdf.column_block == column_block)
            ]
            return entries.pivot(index="row", columns="column", values="value").fillna(
                0.0
            )

        row_block, column_block = key
        pivot_tile = get_tile(pivot, pivot)
        if pivot_tile.empty:
            return pdf[["row", "column", "value"]]
        labels = pivot_tile.index
        result = pd.DataFrame(
            np.linalg.inv(pivot_tile[labels]), index=labels, columns=labels
        )
        if row_block != pivot:
            result = (
                -get_tile(row_block, pivot).reindex(columns=labels, fill_value=0.0)
                @ result
            )
        if column_block != pivot:
            result = result @ get_tile(pivot, column_block).reindex(
                index=labels, fill_value=0.0
            )
        if pivot not in key:
            result = result.add(
                get_tile(row_block, column_block), fill_value=0.0
            ).fillna(0.0)
        rows, columns = result.to_numpy().nonzero()
        values = result.to_numpy()[rows, columns]
        return pd.DataFrame(
            {
                "row": result.index[rows],
                "column": result.columns[columns],
                "value": values,
            }
        )

    return (
        matrix.withColumn("row_block", pmod(xxhash64("row"), num_blocks))
        .withColumn("column_block", pmod(xxhash64("column"), num_blocks))
        .withColumn("tile_row", explode_target_blocks("row_block"))
        .withColumn("tile_column", explode_target_blocks("column_block"))
        .groupBy("tile_row", "tile_column")
        .applyInPandas(update_tile, matrix.schema)
    )
