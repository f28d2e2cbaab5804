"""Run the five analyses and publish their results and timings as CSV files."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, map_from_arrays

from shoptrail.plans.analyses import dataframe_reports, union_reports
from shoptrail.plans.statements import sql_reports
from shoptrail.sinks.csv_files import write_csv_file
from shoptrail.sources.csv_files import read_csv

log = logging.getLogger(__name__)

REPORT_IMPLEMENTATIONS = {"dataframe": dataframe_reports, "sql": sql_reports}


def get_timings_path(results_dir: str) -> str:
    """Return the timings file path, ``<results_dir>_timings.csv``, next to the results folder."""
    return f"{results_dir.rstrip('/')}_timings.csv"


def publish_reports(
    events: DataFrame, results_dir: str, form: str = "dataframe"
) -> DataFrame:
    """Write one sorted CSV file per analysis to ``results_dir`` and record runtimes in seconds.

    ``form`` selects the implementation: ``"dataframe"`` or ``"sql"``. Reruns overwrite the files.
    Returns the union of the published reports, read back from the files.
    """
    spark = events.sparkSession
    published, timings = {}, {}
    for analysis, report in REPORT_IMPLEMENTATIONS[form](events).items():
        path = f"{results_dir}/{analysis.file_name}"
        start_time = time.monotonic()
        write_csv_file(report, path, analysis.order())
        timings[analysis.label] = time.monotonic() - start_time
        log.info("Published %s in %.3f s", path, timings[analysis.label])
        published[analysis] = read_csv(spark, path, report.schema)
    write_csv_file(
        _build_timings_df(spark, timings), get_timings_path(results_dir), ["analysis"]
    )
    return union_reports(published)


def _build_timings_df(spark: SparkSession, timings: dict[str, float]) -> DataFrame:
    entries = map_from_arrays(lit(list(timings)), lit(list(timings.values())))
    return spark.tvf.explode(entries).toDF("analysis", "seconds")
