"""String expressions for brand names and dot-separated category codes."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    pandas_udf,
    split,
    substring_index,
    trim,
    when,
)


def normalize_brand(brand: Column) -> Column:
    """Trim, lowercase and NFC-normalize a brand name, returning null if it is empty."""

    # Spark has no built-in Unicode normalization. The UDF is defined locally so that it is
    # serialized by value and the executors do not need this package installed.
    @pandas_udf("string")
    def normalize_unicode(names: pd.Series) -> pd.Series:
        return names.str.lower().str.normalize("NFC")

    name = nullif(trim(brand), lit(""))
    is_ascii = length(name) == octet_length(name)
    return when(is_ascii, lower(name)).otherwise(
        normalize_unicode(when(~is_ascii, name))
    )


def category_levels(code: Column) -> Column:
    """Split a category code into its non-empty levels: ``a..b.`` yields ``a`` and ``b``."""
    return array_remove(split(code, r"\."), "")


def department(code: Column) -> Column:
    """Return the part of a category code before the first dot, or null if it is empty."""
    return nullif(substring_index(code, ".", 1), lit(""))
