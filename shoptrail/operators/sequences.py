"""Operators on the time-ordered rows of a key, such as a session, a user or a product.

Partitioning a window by key alone would send a hot key, such as a crawler or a best seller, to a
single task. These operators also partition by short time slices, then handle the slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count_if,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from shoptrail.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    add_seconds,
    time_bucket,
)
from shoptrail.operators.counting import count_by
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.skew import apply_with_skew_split

SLICE_SECONDS = 10 * MINUTE


def _build_lag_columns(source_cols: dict[str, str], window: WindowSpec) -> list[Column]:
    return [
        lag(source).over(window).alias(name) for name, source in source_cols.items()
    ]


def _with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    source_cols: dict[str, str],
    direction: Callable[[str], Column],
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        *map(direction, order_by)
    )
    # Lagging plain columns adds no columns to the shuffle, so both union branches can reuse it.
    sliced_df = df.withColumn(
        "_slice", time_bucket(order_by[0], SLICE_SECONDS)
    ).withColumns(
        {
            "_neighbour": struct(*_build_lag_columns(source_cols, slice_window)),
            "_opens": lag(lit(False), default=True).over(slice_window),
            "_closes": lead(lit(False), default=True).over(slice_window),
        }
    )
    # The key-wide window processes only the first and last row of each slice.
    key_window = Window.partitionBy(*keys).orderBy(direction("_slice"), "_closes")
    first_rows = (
        sliced_df.filter(col("_opens") | col("_closes"))
        .withColumn("_neighbour", struct(*_build_lag_columns(source_cols, key_window)))
        .filter("_opens")
    )
    remaining_rows = sliced_df.filter(~col("_opens"))
    return remaining_rows.unionByName(first_rows).select(*df.columns, "_neighbour.*")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sliced: bool = True,
    **source_cols: str
) -> DataFrame:
    """For each ``name=column``, add the column's value from the key's previous row, or null.

    ``order_by`` must start with a non-null timestamp column. Deduplicate on ``keys`` and
    ``order_by`` first, since time slicing cannot split up duplicates. If there are no hot keys,
    use ``sliced=False`` to process each key in one task with a single shuffle.
    """
    if not sliced:
        return df.select(
            "*",
            *_build_lag_columns(
                source_cols, Window.partitionBy(*keys).orderBy(*order_by)
            ),
        )
    return _with_neighbour(df, keys, order_by, source_cols, asc)


def with_next(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **source_cols: str
) -> DataFrame:
    """Like :func:`with_previous`, but add values from the key's next row."""
    return _with_neighbour(df, keys, order_by, source_cols, desc)


def count_transitions(
    df: DataFrame, keys: Sequence[str], time_col: str, state_col: str
) -> DataFrame:
    """Count ``src`` to ``dst`` state transitions between a key's consecutive rows as ``moves``.

    Rows are ordered by ``time_col`` and then ``state_col``; both must be non-null. A duplicate
    row counts as a self-transition, and a key's last row has a null ``dst``.
    """
    order_by = [time_col, "src"]

    def build_transitions(states: DataFrame) -> DataFrame:
        dst = lead("src").over(Window.partitionBy(*keys).orderBy(*order_by))
        return states.select("src", dst.alias("dst"), lit(1).alias("moves"))

    def build_sliced_transitions(states: DataFrame) -> DataFrame:
        self_transition = struct(
            col("src").alias("dst"), (col("copies") - 1).alias("moves")
        )
        next_transition = struct("dst", lit(1).alias("moves"))
        return (
            with_next(
                count_by(states, *keys, *order_by, name="copies"),
                keys,
                order_by,
                dst="src",
            )
            .select("src", inline(array(self_transition, next_transition)))
            .filter(col("moves") > 0)
        )

    states = df.select(*keys, time_col, col(state_col).alias("src"))
    transitions = apply_with_skew_split(
        states, keys, ordinary=build_transitions, hot=build_sliced_transitions
    )
    return transitions.groupBy("src", "dst").agg(F.sum("moves").alias("moves"))


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    seconds: int,
    amounts: Mapping[str, str],
    include_now: bool = True,
) -> DataFrame:
    """For each ``name: amount``, add its rolling sum over the last ``seconds``, start exclusive.

    Aggregate duplicate rows first. Rows near the end of a time slice are replicated into the next
    slice, so each slice can be computed independently.
    """
    slice_seconds = max(SLICE_SECONDS, 20 * seconds)
    row_slice = time_bucket(time_col, slice_seconds)
    last_slice = time_bucket(add_seconds(time_col, seconds), slice_seconds)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_micros")
    # Two expanding frames cost O(1) per row, whereas a sliding frame is recomputed for every row.
    running = slice_window.rangeBetween(
        Window.unboundedPreceding, 0 if include_now else -1
    )
    expired = slice_window.rangeBetween(
        Window.unboundedPreceding, -seconds * MICROS_PER_SECOND
    )
    trailing_sums = {
        name: zeroifnull(F.sum(amount).over(running))
        - zeroifnull(F.sum(amount).over(expired))
        for name, amount in amounts.items()
    }
    return (
        df.withColumn("_slice", explode(sequence(row_slice, last_slice)))
        .withColumn("_micros", unix_micros(time_col))
        .withColumns(trailing_sums)
        .filter(col("_slice") == row_slice)
        .drop("_slice", "_micros")
    )


def with_first_match(
    df: DataFrame,
    matches: DataFrame,
    keys: Sequence[str],
    time_col: str,
    seconds: int,
    output_col: str,
) -> DataFrame:
    """Add the earliest timestamp in ``matches`` from 0 to ``seconds`` after each row, or null.

    This is a forward as-of join; both DataFrames must have ``keys`` and ``time_col``. Their
    distinct timestamps are unioned and scanned in descending order, which avoids a range join
    of each row to every candidate match.
    """
    row_slice = time_bucket(time_col, seconds)
    probe_times = df.select(
        *keys, time_col, row_slice.alias("_slice"), lit(True).alias("_asks")
    )
    candidate_times = matches.select(
        *keys,
        time_col,
        explode(array(row_slice - 1, row_slice)).alias("_slice"),
        lit(False).alias("_asks"),
    )
    lookahead = Window.partitionBy(*keys, "_slice").orderBy(desc(time_col))
    first_matches = (
        probe_times.unionByName(candidate_times)
        .distinct()
        .withColumn(
            output_col, F.min(when(~col("_asks"), col(time_col))).over(lookahead)
        )
        .filter(
            col("_asks")
            & (micros_between(time_col, output_col) <= seconds * MICROS_PER_SECOND)
        )
        .select(*keys, time_col, output_col)
    )
    return lookup_join(df, first_matches, [*keys, time_col], "left")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge a key's spans (``started_at``, ``ended_at``) that are at most ``gap_seconds`` apart.

    Spans may overlap. Merged spans are numbered from 1 in ``span_no`` and their ``sum_cols`` are
    summed. Each key is processed in one task, so pre-aggregate events to one span per time slice.
    """
    key_window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_prior_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        micros_between(max_prior_end, "started_at") > gap_seconds * MICROS_PER_SECOND
    )
    return (
        spans.withColumn("_after_gap", exceeds_gap)
        .withColumn("span_no", 1 + count_if("_after_gap").over(key_window))
        .groupBy(*keys, "span_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
