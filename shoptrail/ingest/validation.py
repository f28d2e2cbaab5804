"""Audit export files, and load them with strict validation and a quarantine for invalid lines.

Both jobs take a table of ``file_name``, ``line_no`` and ``line_text``. A file's header is found by
aggregation and joined to its lines, so even a huge file is never sorted or collected.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    min_by,
    size,
    struct,
    when,
)

from shoptrail import scratch
from shoptrail.functions.clock import parse_utc_time
from shoptrail.functions.csv_lines import (
    field_text,
    is_blank,
    split_fields,
    strict_decimal,
    strict_integer,
)
from shoptrail.functions.events import FUNNEL_STAGES, is_type
from shoptrail.operators.counting import count_by
from shoptrail.operators.joins import lookup_join
from shoptrail.schema import EVENT_COLUMNS
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.exports import HEADER

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
QUARANTINE_COLUMNS = ("file_name", "line_no", "line_text", "verdict")

_NUMBER_PARSERS = {
    "product_id": strict_integer,
    "category_id": strict_integer,
    "price": strict_decimal,
    "user_id": strict_integer,
}


def _inspect_headers(lines: DataFrame) -> DataFrame:
    """Return the header line number, header validity and data line count of each non-blank file."""
    return (
        lines.filter(~is_blank(col("line_text")))
        .groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_no"),
            min_by(col("line_text") == HEADER, "line_no").alias("header_ok"),
            (count("*") - 1).alias("data_lines"),
        )
    )


def _is_data_line() -> Column:
    return ~is_blank(col("line_text")) & (col("line_no") > col("header_no"))


def audit_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header validity, anomalous line counts and time range."""
    with_headers = lookup_join(lines, _inspect_headers(lines), ["file_name"], "left")
    group_keys = (
        "file_name",
        "header_ok",
        _is_data_line().alias("is_data"),
        "line_text",
    )
    line_counts = count_by(with_headers, *group_keys, name="copies")
    line_counts = line_counts.withColumn("fields", split_fields(col("line_text")))
    is_data = col("is_data")
    occurrences = col("copies")
    field_count = size("fields")
    event_time = when(is_data, parse_utc_time(field_text(col("fields"), 0)))

    def count_lines_where(condition: Column, weight: Column = occurrences) -> Column:
        return F.sum(when(condition, weight).otherwise(0))

    return line_counts.groupBy("file_name").agg(
        coalesce(bool_or("header_ok"), lit(False)).alias("header_ok"),
        count_lines_where(is_blank(col("line_text"))).alias("blank_lines"),
        count_lines_where(is_data).alias("data_lines"),
        count_lines_where(is_data & (field_count < len(EVENT_COLUMNS))).alias(
            "short_lines"
        ),
        count_lines_where(is_data & (field_count > len(EVENT_COLUMNS))).alias(
            "long_lines"
        ),
        count_lines_where(is_data, occurrences - 1).alias("repeated_lines"),
        F.min(event_time).alias("first_time"),
        F.max(event_time).alias("last_time"),
    )


def _with_verdicts(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse data lines, recording the first failed check as ``verdict`` and the text if invalid."""
    raw_columns = [
        field_text(col("fields"), index).alias(name)
        for index, name in enumerate(EVENT_COLUMNS)
    ]
    raw_fields = col("text")
    typed_columns = {name: raw_fields[name] for name in EVENT_COLUMNS}
    typed_columns["event_time"] = parse_utc_time(raw_fields["event_time"])
    typed_columns.update(
        {name: parse(raw_fields[name]) for name, parse in _NUMBER_PARSERS.items()}
    )
    has_invalid_number = greatest(
        *(raw_fields[name].isNotNull() & isnull(name) for name in _NUMBER_PARSERS)
    )
    verdict = (
        when(~col("header_ok"), "bad_header")
        .when(size("fields") != len(EVENT_COLUMNS), "field_count")
        .when(isnull("event_time"), "bad_time")
        .when(has_invalid_number, "bad_number")
        .when(is_type(*FUNNEL_STAGES), ACCEPTED)
        .otherwise("unknown_type")
    )
    return (
        lookup_join(lines, headers, ["file_name"])
        .filter(_is_data_line())
        .withColumn("fields", split_fields(col("line_text")))
        .withColumn("text", struct(*raw_columns))
        .withColumns(typed_columns)
        .withColumn("verdict", verdict)
        .withColumn("line_text", when(col("verdict") != ACCEPTED, col("line_text")))
        .select(*QUARANTINE_COLUMNS, *EVENT_COLUMNS)
    )


def load_with_quarantine(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write valid lines to ``table`` as typed events, and invalid lines to ``quarantine``.

    A line is quarantined for ``bad_header``, ``field_count``, ``bad_time``, ``bad_number`` or
    ``unknown_type``. A rerun overwrites both outputs, and the job fails unless their row counts
    sum to the number of data lines read. Returns every data line's ``file_name``, ``line_no`` and
    ``verdict``.
    """
    headers = scratch.materialize(_inspect_headers(lines), "headers")
    checked_df = scratch.materialize(_with_verdicts(lines, headers), "checked-lines")
    is_valid = col("verdict") == ACCEPTED
    valid_df = checked_df.filter(is_valid).select(*EVENT_COLUMNS)
    invalid_df = checked_df.filter(~is_valid).select(*QUARANTINE_COLUMNS)

    accepted_count = replace_table(valid_df, table).count()
    quarantined_count = replace_table(invalid_df, quarantine).count()
    input_count = headers.agg(F.sum("data_lines")).first()[0] or 0
    if accepted_count + quarantined_count != input_count:
        raise RuntimeError(
            f"Read {input_count} lines but stored {accepted_count} and set aside {quarantined_count}."
        )
    log.info(
        "Stored %d events in %s and set aside %d lines",
        accepted_count,
        table,
        quarantined_count,
    )
    return checked_df.select("file_name", "line_no", "verdict")
