"""Readers for CSV files with headers, such as reports and timings, and labelled source lookup."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail import filesystem

log = logging.getLogger(__name__)

# A sentinel that never occurs in the data, so an empty field is null but "" stays an empty string.
_NULL_MARKER = "\uffffnull\uffff"


def read_csv(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Read a CSV file or directory, failing if a header does not match ``columns`` in order."""
    return spark.read.csv(
        path,
        schema=columns,
        header=True,
        enforceSchema=False,
        escape='"',
        charToEscapeQuoteEscaping='"',
        multiLine=True,
        nullValue=_NULL_MARKER,
    )


def find_existing_sources(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, str]:
    """Return the existing paths by label. Log each missing path and raise if none exist."""
    existing_paths = {}
    for label, path in paths.items():
        if filesystem.exists(spark, path):
            existing_paths[label] = path
        else:
            log.warning("Source %s is left out: there is nothing at %s", label, path)
    if not existing_paths:
        raise FileNotFoundError(
            f"None of the sources has been delivered: {dict(paths)}"
        )
    return existing_paths
