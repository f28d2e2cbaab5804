"""Extract URL components for grouping documents, and join group attributes back to the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    struct,
    to_json,
    trim,
    when,
)

from shoptrail.operators.joins import lookup_join
from shoptrail.operators.skew import salted_lookup_join, hash_row_location

MAX_HOST_LENGTH = 253
MOST_BROADCAST_BYTES = 32 << 20

_HOST = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*[^/?#:.])?"
# Matches an IPv4 address, or one label plus the suffix. Under a country-code TLD, the suffix may
# include a generic second-level label, as in co.uk.
_DOMAIN = (
    r"(^[\d.]+|(?<![^.])[^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?)$"
)


def _extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def extract_host(address: Column) -> Column:
    """Return the lowercase host of a URL or bare hostname, or null if it is blank or too long."""
    host = _extract_or_null(lower(trim(address)), _HOST)
    return when(length(host) <= MAX_HOST_LENGTH, host)


def extract_domain(host: Column) -> Column:
    """The registered domain, such as ``example.co.uk`` for ``shop.example.co.uk``."""
    return _extract_or_null(host, _DOMAIN)


def extract_tld(host: Column) -> Column:
    """Return the top-level domain, or null for an IP address or a hostname without a dot."""
    return _extract_or_null(host, r"\.([a-z][a-z0-9-]*)$")


def join_host_attributes(
    df: DataFrame, attributes_df: DataFrame, key: str, spread: Column | None = None
) -> DataFrame:
    """Left join host or domain attributes to ``df`` on ``key``.

    The attributes are broadcast if they are small enough. Otherwise, skewed keys are salted by
    ``spread``. It defaults to a hash of the row's location, which requires a materialized ``df``.
    """
    size_bytes = (
        attributes_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if size_bytes <= MOST_BROADCAST_BYTES:
        return lookup_join(df, broadcast(attributes_df), [key], "left")
    return salted_lookup_join(
        df,
        attributes_df,
        [key],
        "left",
        hash_row_location() if spread is None else spread,
    )
