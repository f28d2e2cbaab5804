"""Ingest, report on and maintain a shop's clickstream with Apache Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from shoptrail import catalog, filesystem, schema, session
from shoptrail.ingest import conversion, new_files, validation
from shoptrail.maintenance import event_tables, rewrites, summaries
from shoptrail.operators.reshaping import rounded
from shoptrail.plans import publishing
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.exports import read_export_lines
from shoptrail.sources.feed import stream_deliveries
from shoptrail.sources.tables import read_events, read_table, with_parsed_time
from shoptrail.streaming import alerts, counters, events, journeys, rankings
from shoptrail.timings import comparison

MAX_DISPLAY_ROWS = 100

MAINTAINED_TABLES = {
    "merged-events": event_tables.DeduplicatedEventTable,
    "day-folders": event_tables.DatePartitionedEventTable,
    "daily-counts": summaries.DailyCounts,
    "product-catalog": summaries.ProductCatalog,
}

STREAMS = {
    "deliveries": events.TypedDeliveries,
    "distinct-events": events.DistinctEvents,
    "hourly-activity": counters.HourlyActivity,
    "purchase-trend": counters.DailyPurchaseTrend,
    "leaderboards": rankings.Leaderboards,
    "trending-products": rankings.TrendingProducts,
    "visits": journeys.UserVisits,
    "cart-conversions": journeys.CartConversions,
}

# Reading a stream's output requires neither its checkpoint nor its inputs.
SNAPSHOT_SOURCES = {
    **MAINTAINED_TABLES,
    **{kind: partial(job_class, progress=None) for kind, job_class in STREAMS.items()},
    "price-alerts": partial(alerts.RecordLowPrices, progress=None, history=None),
}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert raw CSV exports to a Parquet event table."""
    layout = (args.files, args.bytes_per_file)
    event_count = conversion.convert_exports(spark, args.input, args.output, *layout)
    print(f"{event_count} events stored in {args.output}")


def _ingest_new(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally append new exports from a landing folder to the event table."""
    print(
        f"{new_files.load_new_exports(spark, args.input, args.output)} new exports loaded"
    )


def _ingest_strict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load valid export lines and quarantine invalid ones with a rejection reason."""
    lines = read_export_lines(spark, args.input)
    validation.load_with_quarantine(lines, args.output, args.quarantine)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write an audit table of each export's header, malformed lines and time range."""
    audit = validation.audit_files(read_export_lines(spark, args.input))
    replace_table(audit, args.output).orderBy("file_name").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the five standard reports for an event table, along with their timings."""
    events_df = read_events(spark, args.input)
    # The count also warms up the executors, keeping startup out of the first report's timing.
    print(f"Reporting on {events_df.count()} events")
    publishing.publish_reports(events_df, args.results, args.form)


def _ingest_and_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest raw exports and publish the five reports; a restart reuses a completed ingest."""
    layout = (args.files, args.bytes_per_file)
    conversion.convert_and_publish_reports(
        spark, args.input, args.table, args.results, *layout
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the timing files of several implementations and report their runtime ratios."""
    publish = (
        comparison.publish_comparison
        if args.many_runs
        else comparison.publish_single_run
    )
    table = publish(spark, dict(args.source), args.output)
    sorted_table = table.orderBy(
        *(key for key in comparison.ROW_KEY if key in table.columns)
    )
    rounded(sorted_table, comparison.DISPLAY_DECIMALS).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a maintained table from the stored events."""
    MAINTAINED_TABLES[args.kind](spark, args.table).build(
        read_events(spark, args.input)
    )


def _apply(spark: SparkSession, args: argparse.Namespace) -> None:
    """Idempotently apply a batch of deliveries to a maintained table."""
    deliveries = with_parsed_time(read_table(spark, args.input, schema.RAW_DELIVERIES))
    table = MAINTAINED_TABLES[args.kind](spark, args.table)
    if isinstance(table, summaries.IncrementalSummary):
        table.apply(deliveries, batch=args.batch or args.input.rstrip("/"))
    else:
        table.add(deliveries)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a compacted copy of an event table in evenly sized files sorted by product and time."""
    stats = rewrites.compact(spark, args.input, args.output, args.files)
    print(
        f"{stats.rows} events copied from {stats.files_before} files into {stats.files_after}"
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy an event table, erasing the IDs and session tokens of long-inactive users."""
    stats = rewrites.erase_inactive_users(spark, args.input, args.output, args.days)
    print(
        f"{stats.users} users and {stats.sessions} sessions erased from {stats.rows} events"
    )
    print(f"{args.input} still holds them until you drop it")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from deliveries in a landing folder."""
    job = STREAMS[args.kind](spark, args.output, args.progress)
    job.run(
        stream_deliveries(spark, args.input, args.files_per_batch),
        args.every,
        args.partitions,
    )


def _watch_prices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream alerts to a table when incoming prices fall below their historical minimum."""
    history = read_events(spark, args.history)
    job = alerts.RecordLowPrices(spark, args.output, args.progress, history)
    job.run(
        stream_deliveries(spark, args.input, args.files_per_batch),
        args.every,
        args.partitions,
    )


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a plain Parquet snapshot of a maintained table or a stream's output."""
    if filesystem.is_within(spark, args.table, args.output):
        raise ValueError(
            f"Replacing {args.output} would destroy the table at {args.table}."
        )
    replace_table(SNAPSHOT_SOURCES[args.kind](spark, args.table).read(), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a data folder, and store or show its result."""
    result = catalog.queries()[args.name](spark, args.data, **dict(args.option))
    if args.output:
        replace_table(result, args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Parsed arguments expose the subcommand's handler as ``run``."""
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, **path_flags: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for flag, help_text in path_flags.items():
            command_parser.add_argument(
                f"--{flag}", required=True, metavar="PATH", help=help_text
            )
        return command_parser

    exports_help = "export file, folder or glob"
    events_help = "Parquet event table"
    results_help = "folder for the reports' CSV files"
    for ingest_parser in (
        add_command("ingest", _ingest, input=exports_help, output=events_help),
        add_command(
            "ingest-and-report",
            _ingest_and_report,
            input=exports_help,
            table=events_help,
            results=results_help,
        ),
    ):
        ingest_parser.add_argument("--files", type=int, help="Parquet files (16)")
        ingest_parser.add_argument(
            "--bytes-per-file", type=int, help="of the input; adds files"
        )
    add_command("ingest-new", _ingest_new, input="landing folder", output=events_help)
    add_command(
        "ingest-strict",
        _ingest_strict,
        input=exports_help,
        output=events_help,
        quarantine="faulty lines",
    )
    add_command(
        "audit", _audit, input=exports_help, output="Parquet table of the findings"
    )

    report_parser = add_command(
        "report", _report, input=events_help, results=results_help
    )
    report_parser.add_argument(
        "--form", choices=publishing.REPORT_IMPLEMENTATIONS, default="dataframe"
    )

    compare_parser = add_command(
        "compare", _compare, output="CSV file, or CSV folder for many runs"
    )
    compare_parser.add_argument(
        "source", type=_parse_key_value, nargs="+", metavar="LABEL=PATH"
    )
    compare_parser.add_argument(
        "--many-runs", action="store_true", help="the files begin with run_id"
    )

    build_table_parser = add_command(
        "build", _build, input=events_help, table="maintained table"
    )
    apply_parser = add_command(
        "apply", _apply, input="Parquet batch of deliveries", table="maintained table"
    )
    apply_parser.add_argument(
        "--batch", help="name by which a repeat is recognised (the input path)"
    )
    for maintenance_parser in (build_table_parser, apply_parser):
        maintenance_parser.add_argument("kind", choices=MAINTAINED_TABLES)

    compact_parser = add_command(
        "compact", _compact, input=events_help, output="its new version"
    )
    compact_parser.add_argument(
        "--files", type=int, default=rewrites.COMPACT_FILES, help="at most (16)"
    )
    erase_parser = add_command(
        "erase-inactive", _erase, input=events_help, output="its new version"
    )
    erase_parser.add_argument(
        "--days", type=float, default=rewrites.RETENTION_DAYS, help="retention (14)"
    )

    stream_flags = {
        "input": "landing folder",
        "output": "result table",
        "progress": "restart state",
    }
    stream_parser = add_command("stream", _stream, **stream_flags)
    stream_parser.add_argument("kind", choices=STREAMS)
    for job_parser in (
        stream_parser,
        add_command("watch-prices", _watch_prices, history=events_help, **stream_flags),
    ):
        job_parser.add_argument(
            "--every", help='such as "1 minute"; else stop after the backlog'
        )
        job_parser.add_argument("--files-per-batch", type=int)
        job_parser.add_argument(
            "--partitions", type=int, help="of the state; fixed at first start"
        )

    snapshot_parser = add_command(
        "snapshot", _snapshot, table="table or stream output", output="its copy"
    )
    snapshot_parser.add_argument("kind", choices=SNAPSHOT_SOURCES)

    query_parser = add_command(
        "query", _query, data="folder that holds <table>.parquet"
    )
    query_parser.add_argument(
        "name", choices=catalog.queries(), metavar="NAME", help="see 'list'"
    )
    query_parser.add_argument(
        "--output", metavar="PATH", help="Parquet table for the whole result"
    )
    query_parser.add_argument(
        "--option", type=_parse_key_value, action="append", default=[], metavar="K=V"
    )

    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command on the cluster configured by ``spark-submit``, or locally by default."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:<31}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    spark = session.apply_recommended_settings(
        SparkSession.builder.appName(f"shoptrail {args.command}").getOrCreate()
    )
    try:
        args.run(spark, args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"shoptrail: {error}") from error
    finally:
        spark.stop()
