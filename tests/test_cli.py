"""End-to-end CLI tests, from synthetic exports and deliveries to output files."""

import pytest

from shoptrail import catalog, cli, schema
from shoptrail.sources.exports import HEADER
from tests.comparing import assert_rows, read_csv_rows
from tests.made_up import (
    make_delivery,
    make_event,
    make_export_line,
    write_export,
    write_parquet,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``~`` to ``tmp_path``."""

    def run_command(command: str) -> None:
        argv = [arg.replace("~", str(tmp_path)) for arg in command.split()]
        args = cli.build_parser().parse_args(argv)
        args.run(spark, args)

    return run_command


def test_ingest_report_and_compare(run, tmp_path, capsys):
    write_export(
        tmp_path / "raw.csv.gz",
        [HEADER, make_export_line(), make_export_line(kind="purchase")],
    )
    run("ingest --input ~/raw.csv.gz --output ~/events --files 2")
    run("report --input ~/events --results ~/by_sql --form sql")
    run(
        "ingest-and-report --input ~/raw.csv.gz --table ~/again --results ~/by_api --files 1"
    )
    run(
        "compare local_df=~/by_api_timings.csv local_sql=~/by_sql_timings.csv --output ~/table.csv"
    )

    assert "2 events stored" in capsys.readouterr().out
    for report in (tmp_path / "by_sql").glob("*.csv"):
        assert report.read_text() == (tmp_path / "by_api" / report.name).read_text()
    header, *rows = read_csv_rows(tmp_path / "table.csv")
    assert header == ["analysis", "local_df", "local_sql", "ratio_local_df_to_sql"]
    assert len(rows) == 5


def test_validated_and_incremental_loads(spark, run, tmp_path):
    write_export(
        tmp_path / "raw" / "a.csv.gz",
        [HEADER, make_export_line(), make_export_line("never")],
    )
    run("audit --input ~/raw --output ~/audit")
    run("ingest-strict --input ~/raw --output ~/strict --quarantine ~/faulty")
    run("ingest-new --input ~/raw --output ~/all")
    for table_name, expected_count in {
        "audit": 1,
        "strict": 1,
        "faulty": 1,
        "all": 2,
    }.items():
        assert spark.read.parquet(str(tmp_path / table_name)).count() == expected_count


def test_batch_and_streaming_commands_apply_deliveries(spark, run, tmp_path):
    price_drop = make_delivery(1, "2023-10-01 13:00:00", price=4.0)
    write_parquet(tmp_path / "events" / "a.parquet", [make_event()], schema.EVENTS)
    write_parquet(tmp_path / "feed" / "a.parquet", [price_drop], schema.RAW_DELIVERIES)
    run("build daily-counts --input ~/events --table ~/counts")
    run("apply daily-counts --input ~/feed --table ~/counts")
    run("apply daily-counts --input ~/feed/ --table ~/counts")
    run("stream deliveries --input ~/feed --output ~/typed --progress ~/progress")
    run(
        "watch-prices --history ~/events --input ~/feed --output ~/alerts --progress ~/watched"
    )
    run("snapshot daily-counts --table ~/counts --output ~/counts_now")
    run("snapshot price-alerts --table ~/alerts --output ~/alerts_now")

    def read_column(table_name: str, column_name: str):
        return spark.read.parquet(str(tmp_path / table_name)).select(column_name)

    assert_rows(read_column("counts_now", "event_count"), [(2,)])
    assert_rows(read_column("typed", "delivery_id"), [(1,)])
    assert_rows(read_column("alerts_now", "previous_low"), [(10.0,)])

    write_parquet(tmp_path / "feed" / "b.parquet", [price_drop], schema.RAW_DELIVERIES)
    with pytest.raises(ValueError, match="with other rows"):
        run("apply daily-counts --input ~/feed --table ~/counts")


def test_compact_then_erase_inactive_users(spark, run, tmp_path, capsys):
    for user_id, day in enumerate(("2023-10-01", "2023-10-03")):
        write_parquet(
            tmp_path / "a" / f"{day}.parquet",
            [make_event(day, user_id=user_id)],
            schema.EVENTS,
        )
    run("compact --input ~/a --output ~/b --files 1")
    run("erase-inactive --input ~/b --output ~/c --days 1")
    assert (
        "2 events copied from 2 files into 1\n1 users and 1 sessions"
        in capsys.readouterr().out
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "c")).select("user_id"), [(None,), (1,)]
    )


def test_query_command_accepts_options(spark, run, tmp_path):
    write_parquet(tmp_path / "shop_events.parquet", [make_event()], schema.EVENTS)
    run(
        "query forecast_category_activity --data ~ --option cutoff=2023-10-02 --output ~/forecast"
    )
    dates_df = spark.read.parquet(str(tmp_path / "forecast")).select("event_date")
    assert_rows(dates_df, [(f"2023-10-0{day}",) for day in range(2, 9)])


def test_list_command_describes_every_query(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in catalog.queries().items()
    }
