"""Expressions for parsing raw CSV lines, for jobs that check line structure as well as values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED = r'(?s)^"(.*)"\z'
_INTEGER = r"^-?\d+\z"
_DECIMAL = r"^-?\d+(\.\d+)?\z"


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return trim(line) == ""


def _unquote(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, _QUOTED, "$1"), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Commas inside quotes are not delimiters."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def field_text(fields: Column, index: int) -> Column:
    """Return the field at the zero-based ``index``, or null if it is missing or empty."""
    return nullif(get(fields, index), lit(""))


def strict_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a long; null if malformed or out of range."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def strict_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and fraction as a double; null if malformed."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))
