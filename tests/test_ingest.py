"""Tests for raw export ingestion, using synthetic exports with deliberately malformed lines."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail import catalog, filesystem, schema
from shoptrail.ingest import conversion, new_files, validation
from shoptrail.sinks.exports import restore_exports
from shoptrail.sources import exports
from shoptrail.sources.exports import HEADER, read_export_lines, read_raw_events
from shoptrail.sources.tables import export_lines, read_events
from tests.comparing import assert_matches_sql, assert_rows, to_rows
from tests.interruptions import get_parquet_mtimes, stopping
from tests.made_up import (
    make_event,
    make_export_line,
    make_dataframe,
    write_data_folder,
    write_export,
)

DEFAULT_EVENT = make_event("2023-09-14 08:30:00")


def stored(**overrides) -> tuple:
    return tuple((DEFAULT_EVENT | overrides).values())


@pytest.fixture(params=["parsed_while_read", "parsed_after_spreading"])
def any_export_size(request, monkeypatch):
    if request.param == "parsed_after_spreading":
        monkeypatch.setattr(exports, "export_bytes", lambda *_: (2**20, 2**30))


def test_conversion_keeps_all_data_lines_and_nulls_only_unparseable_fields(
    spark, tmp_path, any_export_size
):
    cases = {
        make_export_line(): stored(),
        make_export_line("yesterday"): stored(event_time=None),
        make_export_line(product_id="sku-12", price="n/a"): stored(
            product_id=None, price=None
        ),
        make_export_line(category_id=str(2**60 + 1)): stored(category_id=2**60 + 1),
        make_export_line(brand='"a, b"', category_code='""'): stored(
            brand="a, b", category_code=None
        ),
        make_export_line(brand=" Жу\uffff "): stored(brand=" Жу\uffff "),
        make_export_line() + ",surplus": stored(),
        make_export_line() + "," * 30_000: stored(),
        ",".join(f'"{field}"' for field in make_export_line().split(",")): stored(),
        "# export paused": (None,) * 9,
        '""': (None,) * 9,
        "2023-09-14 08:30:00 UTC,view": stored()[:2] + (None,) * 7,
    }
    raw_path = write_export(
        tmp_path / "raw.csv.gz", ["", HEADER, *cases, "  ", make_export_line()]
    )
    assert (
        conversion.convert_exports(spark, raw_path, str(tmp_path / "events"), 2)
        == len(cases) + 1
    )
    assert_rows(
        read_events(spark, str(tmp_path / "events")), [*cases.values(), stored()]
    )


@pytest.mark.parametrize("shop", ["awkward_shop", "small_shop"])
def test_parsing_before_or_after_repartition_yields_same_events(
    request, spark, shop, any_export_size
):
    data_dir = request.getfixturevalue(shop)
    result = catalog.queries()["ingest_events"](spark, data_dir)
    assert_matches_sql(
        result, data_dir, catalog.get_duckdb_statements()["ingest_events"]
    )


def test_output_files_are_balanced_and_overwritten_on_rerun(
    spark, tmp_path, any_export_size
):
    raw_path = tmp_path / "raw"
    events_path = tmp_path / "events"
    write_export(raw_path / "large.csv.gz", [HEADER] + [make_export_line()] * 1598)
    write_export(raw_path / "small.csv.gz", [HEADER] + [make_export_line()] * 2)
    for num_files, expected_files in ((None, 16), (4, 4)):
        assert (
            conversion.convert_exports(
                spark, str(raw_path), str(events_path), num_files
            )
            == 1600
        )
        row_counts = [
            pq.read_metadata(path).num_rows for path in events_path.glob("*.parquet")
        ]
        assert len(row_counts) == expected_files
        assert max(row_counts) - min(row_counts) <= 2


def test_chunked_repartitioning_roughly_balances_output_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(conversion, "HANDS_PER_FILE", 10)
    monkeypatch.setattr(exports, "export_bytes", lambda *_: (1600 * 40, 1600 * 40))
    lines = [make_export_line(user_id=user_id) for user_id in range(1600)]
    raw_path = write_export(tmp_path / "raw.csv.gz", [HEADER, *lines])
    conversion.convert_exports(spark, raw_path, str(tmp_path / "events"))
    user_ids_per_file = [
        pq.read_table(path)["user_id"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert sorted(sum(user_ids_per_file, [])) == list(range(1600))
    assert all(85 <= len(user_ids) <= 115 for user_ids in user_ids_per_file)
    assert any({0, 1, 2} <= set(user_ids) for user_ids in user_ids_per_file)


def test_file_count_scales_with_input_size_only_when_requested():
    assert conversion.compute_file_count(2**40) == 16
    assert (
        conversion.compute_file_count(
            2**30, raw_bytes_per_file=conversion.RAW_BYTES_PER_FILE
        )
        == 16
    )
    assert (
        conversion.compute_file_count(
            2**40, raw_bytes_per_file=conversion.RAW_BYTES_PER_FILE
        )
        == 4096
    )


def test_conversion_refuses_to_overwrite_exports_inside_output_path(spark, tmp_path):
    raw_path = write_export(tmp_path / "raw" / "a.csv.gz", [HEADER, make_export_line()])
    with pytest.raises(ValueError, match="would destroy"):
        conversion.convert_exports(spark, raw_path, str(tmp_path))
    assert Path(raw_path).exists()


def test_restored_exports_preserve_line_order(spark, awkward_shop, tmp_path):
    lines = export_lines(spark, awkward_shop)
    restore_exports(lines, str(tmp_path / "raw"))
    expected_contents = {}
    for name, _, text in sorted(to_rows(lines)):
        expected_contents[name] = expected_contents.get(name, "") + text + "\n"
    restored = [
        gzip.decompress(path.read_bytes()).decode() for path in tmp_path.rglob("*.gz")
    ]
    assert sorted(restored) == sorted(expected_contents.values())


def test_multipart_export_yields_same_events_as_single_file(
    spark, awkward_shop, tmp_path
):
    lines = export_lines(spark, awkward_shop)
    restore_exports(lines, str(tmp_path / "whole"))
    restore_exports(lines, str(tmp_path / "volumes"), lines_per_volume=3)
    expected = to_rows(read_raw_events(spark, str(tmp_path / "whole")))
    assert_rows(read_raw_events(spark, str(tmp_path / "volumes")), expected)


def test_export_is_restored_as_single_file_by_default(spark, tmp_path):
    lines = [
        {"file_name": "a", "line_no": n, "line_text": HEADER} for n in (1, 5_000_000)
    ]
    restore_exports(make_dataframe(spark, lines, schema.EXPORT_LINES), str(tmp_path))
    assert len(list(tmp_path.rglob("*.gz"))) == 1


def test_ingest_supports_long_non_ascii_file_names(spark, tmp_path):
    name = "выгрузка_" * 14 + ".csv.gz"
    numbered_lines = enumerate([HEADER, make_export_line()], start=1)
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]
    data_dir = write_data_folder(tmp_path, export_lines=lines)
    queries = catalog.queries()
    assert_rows(queries["ingest_events"](spark, data_dir), [stored()])
    assert_rows(queries["ingest_new_files"](spark, data_dir), [(name, 1, 0, 0)])
    assert ("4_top_brands", 1, "acme", 1) in to_rows(
        queries["raw_files_to_reports"](spark, data_dir)
    )


@pytest.mark.parametrize("pattern", ["", "/*"], ids=["folder", "glob"])
def test_all_loaders_read_every_line_of_nested_files_with_same_name(
    spark, tmp_path, pattern
):
    row_counts = {
        "events.csv.gz": 1,
        "day 1/events.csv.gz": 2,
        "day=2/late/events.csv.gz": 3,
    }
    for name, count in row_counts.items():
        write_export(tmp_path / "raw" / name, [HEADER] + [make_export_line()] * count)
    raw_path = f"{tmp_path}/raw{pattern}"
    full_load_path, incremental_path, validated_path, quarantine_path = (
        str(tmp_path / name) for name in "abcd"
    )
    lines = read_export_lines(spark, raw_path)

    assert conversion.convert_exports(spark, raw_path, full_load_path, files=1) == 6
    assert new_files.load_new_exports(spark, raw_path, incremental_path) == 3
    loaded_df = new_files.count_rows_per_export(spark, incremental_path).select(
        "file_name", "stored_rows"
    )
    assert_rows(loaded_df, list(row_counts.items()))
    audit_df = validation.audit_files(lines).select("file_name", "data_lines")
    assert_rows(audit_df, list(row_counts.items()))
    expected = [
        (name, 2 + offset, "accepted")
        for name, count in row_counts.items()
        for offset in range(count)
    ]
    assert_rows(
        validation.load_with_quarantine(lines, validated_path, quarantine_path),
        expected,
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 120)]
    (tmp_path / "plain +1.csv").write_text("\n".join(lines) + "\n")
    write_export(tmp_path / "packed.csv.gz", lines)
    names = ("plain +1.csv", "packed.csv.gz")
    expected = [(name, *line) for name in names for line in enumerate(lines, start=1)]
    assert_rows(read_export_lines(session, str(tmp_path)), expected)


def test_restart_reruns_incomplete_ingest_and_reuses_completed_ingest(spark, tmp_path):
    raw_path = write_export(
        tmp_path / "raw.csv.gz", [HEADER, make_export_line(kind="purchase")]
    )
    paths = (raw_path, str(tmp_path / "events"), str(tmp_path / "results"))
    with stopping(filesystem, "touch"):
        conversion.convert_and_publish_reports(spark, *paths, files=1)
    incomplete_mtimes = get_parquet_mtimes(tmp_path / "events")
    with stopping(conversion, "publish_reports"):
        conversion.convert_and_publish_reports(spark, *paths, files=1)
    completed_mtimes = get_parquet_mtimes(tmp_path / "events")

    reports = conversion.convert_and_publish_reports(spark, *paths, files=1)

    assert (
        incomplete_mtimes != completed_mtimes == get_parquet_mtimes(tmp_path / "events")
    )
    assert ("5_daily_purchase_trend", 1, "2023-09-14", 1) in to_rows(reports)


def test_new_exports_invalidate_completed_ingest(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(conversion, "publish_reports", lambda events, _: events)
    paths = [str(tmp_path / name) for name in ("raw", "events", "results")]
    for export_count in (1, 2):
        write_export(
            tmp_path / "raw" / f"{export_count}.csv.gz", [HEADER, make_export_line()]
        )
        assert (
            conversion.convert_and_publish_reports(spark, *paths, files=1).count()
            == export_count
        )


def test_modified_export_of_same_size_is_reingested(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(conversion, "publish_reports", lambda events, _: events)
    paths = [str(tmp_path / name) for name in ("raw.csv", "events", "results")]
    for product_id in (111, 222):
        Path(paths[0]).write_text(
            f"{HEADER}\n{make_export_line(product_id=product_id)}\n"
        )
        events = conversion.convert_and_publish_reports(spark, *paths, files=1)
        assert_rows(events, [stored(product_id=product_id)])


def test_quarantine_stores_each_invalid_line_with_its_first_error(spark, tmp_path):
    errors_by_line = {
        make_export_line("never") + ",": "field_count",
        make_export_line("never", product_id="x"): "bad_time",
        make_export_line(kind="View", price="1e3"): "bad_number",
        make_export_line(kind=""): "unknown_type",
    }
    write_export(
        tmp_path / "raw" / "a.csv.gz",
        [HEADER, make_export_line(price=""), *errors_by_line],
    )
    write_export(tmp_path / "raw" / "b.csv.gz", [HEADER.upper(), make_export_line()])
    lines = read_export_lines(spark, str(tmp_path / "raw"))
    events_path = str(tmp_path / "events")
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        validation.load_with_quarantine(lines, events_path, quarantine_path)

    assert_rows(read_events(spark, events_path), [stored(price=None)])
    expected = [
        ("a.csv.gz", line_no, *entry)
        for line_no, entry in enumerate(errors_by_line.items(), start=3)
    ]
    expected.append(("b.csv.gz", 2, make_export_line(), "bad_header"))
    assert_rows(spark.read.parquet(quarantine_path), expected)


def test_each_export_is_loaded_once(spark, tmp_path):
    landing_path = tmp_path / "landing"
    events_path = tmp_path / "events"
    lines = [HEADER, make_export_line(kind="purchase"), make_export_line("?")]
    write_export(landing_path / "a[1].csv.gz", lines)
    assert new_files.load_new_exports(spark, str(landing_path), str(events_path)) == 1

    initial_mtimes = get_parquet_mtimes(events_path)
    write_export(landing_path / "a[1].csv.gz", lines)
    write_export(landing_path / "again" / "a[1].csv.gz", lines)
    assert new_files.load_new_exports(spark, str(landing_path), str(events_path)) == 0
    assert get_parquet_mtimes(events_path) == initial_mtimes

    write_export(landing_path / "b.csv.gz", [HEADER])
    write_export(landing_path / "c.csv.gz", [HEADER, make_export_line()])
    write_export(landing_path / "again" / "c.csv.gz", [HEADER, make_export_line()])
    assert (
        new_files.load_new_exports(
            spark, str(landing_path), str(events_path), exports_per_load=1
        )
        == 2
    )
    expected = [("a[1].csv.gz", 2, 1, 1), ("b.csv.gz", 0, 0, 0), ("c.csv.gz", 1, 0, 0)]
    assert_rows(new_files.count_rows_per_export(spark, str(events_path)), expected)


def test_load_raises_when_previously_loaded_export_changes(spark, tmp_path):
    landing_path = tmp_path / "landing"
    events_path = str(tmp_path / "events")
    write_export(landing_path / "a.csv.gz", [HEADER, make_export_line(product_id=111)])
    new_files.load_new_exports(spark, str(landing_path), events_path)
    write_export(landing_path / "a.csv.gz", [HEADER, make_export_line(product_id=222)])
    with pytest.raises(ValueError, match="a.csv.gz has changed"):
        new_files.load_new_exports(spark, str(landing_path), events_path)


def test_interrupted_load_does_not_lose_or_duplicate_rows(spark, tmp_path):
    landing_path = str(tmp_path / "landing")
    events_path = str(tmp_path / "events")
    write_export(tmp_path / "landing" / "a.csv.gz", [HEADER, make_export_line()])
    with stopping(filesystem, "touch"):
        new_files.load_new_exports(spark, landing_path, events_path)
    assert new_files.read_loaded_events(spark, events_path).count() == 0

    write_export(tmp_path / "landing" / "b.csv.gz", [HEADER, make_export_line()])
    assert new_files.load_new_exports(spark, landing_path, events_path) == 2
    assert_rows(read_events(spark, events_path), [stored(), stored()])
