"""Test the five standard reports: row order, query plans, published files and reconciliation."""

import re

import pytest
from pyspark.sql.functions import lit

from shoptrail import catalog
from shoptrail.plans import analyses
from shoptrail.plans.analyses import ANALYSES
from shoptrail.plans.publishing import REPORT_IMPLEMENTATIONS, publish_reports
from shoptrail.plans.reconciliation import compare_implementations
from shoptrail.sources.tables import read_events, shop_events
from tests.comparing import query_duckdb, read_csv_rows, get_query_plan, to_rows
from tests.made_up import make_event, make_dataframe, table

# Maps each report to the columns its scan should read and the filter that should be pushed down.
EXPECTED_SCANS = {
    "activity_distribution": ("event_type", None),
    "top_purchased_products": ("event_type,product_id", "EqualTo(event_type,purchase)"),
    "top_categories": ("category_code", "IsNotNull(category_code)"),
    "top_brands": ("brand", "IsNotNull(brand)"),
    "daily_purchase_trend": ("event_time,event_type", "EqualTo(event_type,purchase)"),
}


@pytest.mark.parametrize("suffix", ["", "_sql"])
@pytest.mark.parametrize("name", EXPECTED_SCANS)
def test_row_order_matches_reference_sql(spark, awkward_shop, name, suffix):
    expected = query_duckdb(awkward_shop, catalog.get_duckdb_statements()[name])
    assert to_rows(catalog.queries()[name + suffix](spark, awkward_shop)) == to_rows(
        expected
    )


@pytest.mark.parametrize("suffix", ["", "_sql"])
@pytest.mark.parametrize("name", EXPECTED_SCANS)
def test_plan_uses_column_pruning_pushdown_and_partial_aggregation(
    spark, small_shop, name, suffix
):
    plan = get_query_plan(catalog.queries()[name + suffix](spark, small_shop))
    columns, pushed_filter = EXPECTED_SCANS[name]
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.sub(r":\w+", "", read_schema) == columns
    assert pushed_filter in plan if pushed_filter else "Filter" not in plan
    assert "partial_count" in plan
    assert plan.count("hashpartitioning") == 1


def test_report_totals_reconcile(spark, small_shop):
    events = shop_events(spark, small_shop)
    counts_by_type = dict(to_rows(analyses.activity_distribution(events)))
    purchases_by_day = dict(to_rows(analyses.daily_purchase_trend(events)))
    assert sum(counts_by_type.values()) == events.count()
    assert sum(purchases_by_day.values()) == counts_by_type["purchase"]


@pytest.mark.parametrize("form", REPORT_IMPLEMENTATIONS)
def test_publishing_writes_sorted_files_and_overwrites_stale_output(
    spark, tmp_path, form
):
    output_dir = tmp_path / "results"
    output_dir.mkdir()
    (output_dir / "04_top_brands.csv").write_text(
        "brand,interaction_count\n" + "stale,9\n" * 50
    )
    events = [
        make_event("2023-10-02 00:00:00", "purchase", brand=' a, "b" '),
        make_event("2023-10-01 23:59:59", "purchase", brand="z"),
        make_event(None, "purchase", brand="z"),
    ]

    publish_reports(make_dataframe(spark, events), str(output_dir), form)

    assert sorted(path.name for path in output_dir.iterdir()) == [
        "01_activity_distribution.csv",
        "02_top_10_purchased_products.csv",
        "03_top_categories.csv",
        "04_top_brands.csv",
        "05_daily_purchase_trend.csv",
    ]
    brand_rows, daily_rows = (
        read_csv_rows(path) for path in sorted(output_dir.glob("0[45]*"))
    )
    assert brand_rows == [["brand", "interaction_count"], ["z", "2"], [' a, "b" ', "1"]]
    assert [day for day, _ in daily_rows] == [
        "event_date",
        "",
        "2023-10-01",
        "2023-10-02",
    ]
    header, *timings = read_csv_rows(tmp_path / "results_timings.csv")
    assert header == ["analysis", "seconds"]
    assert [label for label, _ in timings] == [analysis.label for analysis in ANALYSES]
    assert all(float(seconds) > 0 for _, seconds in timings)


def test_parity_counts_differences_in_both_directions(spark):
    schema_ddl = "brand STRING, interaction_count BIGINT"
    api_df = table(spark, schema_ddl, [("a", 5), ("b", 3), (None, 1)])
    sql_df = table(spark, schema_ddl, [("a", 5), ("b", 4), (None, 1), ("c", 1)])
    assert to_rows(compare_implementations(analyses.top_brands, api_df, sql_df)) == [
        (3, 4, 9, 11, 3)
    ]


def test_read_events_rejects_table_with_missing_columns(spark, tmp_path):
    make_dataframe(spark, [make_event()]).drop("brand").write.parquet(
        str(tmp_path / "events")
    )
    with pytest.raises(ValueError, match="lacks the columns brand"):
        read_events(spark, str(tmp_path / "events"))


def test_timestamp_ntz_is_read_as_utc(spark, tmp_path):
    late_evening = lit("2023-10-01 23:30:00").cast("timestamp_ntz")
    events = make_dataframe(spark, [make_event(kind="purchase")]).withColumn(
        "event_time", late_evening
    )
    events.write.parquet(str(tmp_path / "events"))
    trend = analyses.daily_purchase_trend(read_events(spark, str(tmp_path / "events")))
    assert to_rows(trend) == [("2023-10-01", 1)]
