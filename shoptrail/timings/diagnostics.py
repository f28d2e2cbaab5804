"""Find invalid measurements and summarise timing ratios across all runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, exp, log, when

from shoptrail import scratch
from shoptrail.functions.events import is_positive_finite, all_not_null
from shoptrail.operators.ranking import exact_medians
from shoptrail.operators.reshaping import pivot_cells, with_ratios
from shoptrail.timings.comparison import IMPLEMENTATIONS, RATIOS, ROW_KEY


def _pivot_timings(timings: DataFrame) -> DataFrame:
    return pivot_cells(timings, ROW_KEY, "implementation", "seconds", IMPLEMENTATIONS)


def _valid_seconds(cell: str) -> Column:
    """Return the cell's seconds if measured exactly once, finite and positive; otherwise null."""
    is_valid = (col(f"{cell}.rows") == 1) & is_positive_finite(f"{cell}.value")
    return when(is_valid, col(f"{cell}.value"))


def find_invalid_measurements(timings: DataFrame) -> DataFrame:
    """Return one row per expected measurement that is ``missing``, ``repeated`` or ``unusable``."""
    row_count = col("cell.rows")
    issue = (
        when(row_count == 0, "missing")
        .when(row_count > 1, "repeated")
        .otherwise("unusable")
    )
    return (
        _pivot_timings(timings)
        .unpivot(list(ROW_KEY), list(IMPLEMENTATIONS), "implementation", "cell")
        .filter(_valid_seconds("cell").isNull())
        .select(
            *ROW_KEY,
            "implementation",
            issue.alias("problem"),
            row_count.alias("row_count"),
        )
    )


def summarize_speedups(timings: DataFrame) -> DataFrame:
    """Compute each ratio's geometric mean and exact median per analysis from valid measurements."""
    valid_df = _pivot_timings(timings).select(
        "analysis", *(_valid_seconds(label).alias(label) for label in IMPLEMENTATIONS)
    )
    long_df = with_ratios(valid_df, RATIOS).unpivot(
        "analysis", list(RATIOS), "ratio_name", "ratio"
    )
    ratios = scratch.materialize(long_df.filter(all_not_null("ratio")), "ratios")
    keys = ["analysis", "ratio_name"]
    summary = ratios.groupBy(*keys).agg(
        count("*").alias("run_count"),
        count_if(col("ratio") > 1).alias("runs_above_one"),
        exp(avg(log("ratio"))).alias("geometric_mean"),
    )
    return summary.join(exact_medians(ratios, keys, "ratio", "median_ratio"), keys)
