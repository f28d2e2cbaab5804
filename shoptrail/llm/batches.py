"""Run vectorized functions in Spark tasks, slicing Arrow batches to bound memory usage."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail import session
from shoptrail.llm.columns import unique_column_name

SLICE_BYTES = 1 << 20
# Spark's default Arrow batch size assumes short rows; documents are about 100 times longer.
TEXT_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)}

# Takes one Arrow array for each input, and returns one array or list for each output.
BatchFunction = Callable[..., Sequence]


def _split_batch(batch: pa.StructArray) -> Iterator[pa.StructArray]:
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch


def _make_batch_runner(
    df: DataFrame, output_schema: StructType, batch_fn: BatchFunction
) -> Callable:
    spark = df.sparkSession
    arrow_schema = to_arrow_schema(output_schema)
    for key, value in session.get_unset_settings(spark, TEXT_BATCH_CONF).items():
        spark.conf.set(key, value)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _split_batch(batch):
                columns = list(batch_fn(*batch_slice.flatten()))
                yield pa.record_batch(columns, schema=arrow_schema).to_struct_array()

    return run


def with_batch_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    output_ddl: str,
    batch_fn: BatchFunction,
) -> DataFrame:
    """Add the ``output_ddl`` columns computed by ``batch_fn``, replacing any with the same name.

    Only ``inputs`` are sent to Python; the other columns stay in the JVM and can be pruned.
    """
    schema = StructType.fromDDL(output_ddl)
    temp_column = unique_column_name(df, "computed")
    result = arrow_udf(_make_batch_runner(df, schema, batch_fn), schema)(
        struct(*inputs)
    )
    # The explode blocks predicate pushdown, so a filter on the outputs cannot run the UDF twice.
    result_df = df.select("*", explode(array(result)).alias(temp_column))
    return result_df.withColumns(
        {field: col(temp_column)[field] for field in schema.names}
    ).drop(temp_column)


def flat_map_batches(
    df: DataFrame, output_ddl: str, batch_fn: BatchFunction
) -> DataFrame:
    """Apply ``batch_fn`` to each batch slice of ``df``, producing any number of output rows."""
    schema = StructType.fromDDL(output_ddl)
    runner = _make_batch_runner(df, schema, batch_fn)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in runner(batch.to_struct_array() for batch in batches):
            yield pa.RecordBatch.from_struct_array(result)

    return df.mapInArrow(run, schema)
