"""Tests for comparing timing files across implementations. All timings are synthetic."""

import pytest

from shoptrail.timings import comparison
from tests.comparing import assert_rows, read_csv_rows


def write_sources(source_dir, header: str, **sources: list[str]) -> dict[str, str]:
    for label, lines in sources.items():
        (source_dir / f"{label}.csv").write_text("\n".join([header, *lines]) + "\n")
    return {
        label: str(source_dir / f"{label}.csv") for label in comparison.IMPLEMENTATIONS
    }


def read_published_rows(output_dir) -> list[list[str]]:
    return [
        row
        for part in sorted(output_dir.glob("part-*"))
        for row in read_csv_rows(part)[1:]
    ]


def test_skips_missing_sources_with_warning(spark, tmp_path, caplog):
    paths = write_sources(
        tmp_path, "run_id,analysis,seconds", local_df=['1," a, b",', "1,c,2.5"]
    )
    timings_df = comparison.load_sources(spark, paths)
    assert_rows(timings_df, [(1, " a, b", None, "local_df"), (1, "c", 2.5, "local_df")])
    assert [record.args[0] for record in caplog.records] == [
        "hosted_df",
        "hosted_sql",
        "local_sql",
    ]


def test_raises_when_all_sources_are_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="None of the sources"):
        comparison.load_sources(
            spark, write_sources(tmp_path, "run_id,analysis,seconds")
        )


def test_raises_when_column_order_differs_from_schema(spark, tmp_path):
    paths = write_sources(tmp_path, "seconds,analysis,run_id", local_df=["2,a,1"])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        comparison.load_sources(spark, paths).collect()


def test_comparison_is_sorted_and_reports_rejected_runs(spark, tmp_path):
    paths = write_sources(
        tmp_path,
        "run_id,analysis,seconds",
        local_df=["10,a,3.0", "2,b,1.0", "2,a,1.0", "3,a,1.0", "3,a,1.0", "3,b,1.0"],
        hosted_df=["10,a,2.0", "2,a,0.0", "3,b,1.0"],
    )
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "part-stale.csv").write_text("run_id\n99\n")

    comparison_df = comparison.publish_comparison(spark, paths, str(tmp_path / "table"))

    assert comparison_df.columns[2:] == [
        "hosted_df",
        "local_df",
        "speedup_local_to_hosted_df",
    ]
    assert read_published_rows(tmp_path / "table") == [
        ["2", "a", "0.0", "1.0", ""],
        ["2", "b", "", "1.0", ""],
        ["10", "a", "2.0", "3.0", "1.5"],
    ]
    assert read_published_rows(tmp_path / "table_rejected_runs") == [["3"]]


def test_single_run_writes_one_csv_file(spark, tmp_path):
    paths = write_sources(
        tmp_path, "analysis,seconds", local_df=["b,1", "a,3"], local_sql=["a,4"]
    )
    comparison.publish_single_run(spark, paths, str(tmp_path / "table.csv"))
    assert read_csv_rows(tmp_path / "table.csv") == [
        ["analysis", "local_df", "local_sql", "ratio_local_df_to_sql"],
        ["a", "3.0", "4.0", "0.75"],
        ["b", "1.0", "", ""],
    ]


def test_single_run_rejects_duplicate_timings(spark, tmp_path):
    paths = write_sources(tmp_path, "analysis,seconds", local_df=["a,1", "a,1"])
    with pytest.raises(ValueError, match="more than once"):
        comparison.publish_single_run(spark, paths, str(tmp_path / "table.csv"))
