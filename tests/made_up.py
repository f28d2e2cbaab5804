"""Builders for small test datasets. All values are synthetic."""

import gzip
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail import schema
from shoptrail.sources.exports import HEADER

SCHEMAS = {
    "shop_events": schema.EVENTS,
    "app_events": schema.EVENTS,
    "event_feed": schema.RAW_DELIVERIES,
    "export_lines": schema.EXPORT_LINES,
    "run_timings": schema.TAGGED_TIMINGS,
}

NAN, INFINITY = float("nan"), float("inf")
UTC = timezone.utc


def at(text: str) -> datetime:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_event(
    timestamp: str | datetime | None = "2023-10-01 12:00:00", kind="view", **overrides
) -> dict:
    """Build an event from default values and the given field overrides."""
    defaults = {
        "event_time": at(timestamp) if isinstance(timestamp, str) else timestamp,
        "event_type": kind,
        "product_id": 1,
        "category_id": 1,
        "category_code": "garden.hoses",
        "brand": "acme",
        "price": 10.0,
        "user_id": 1,
        "user_session": "s",
    }
    return defaults | overrides


def make_delivery(
    delivery_id: int, timestamp: str, kind="view", delay: float = 1, **overrides
) -> dict:
    """Build a raw collector delivery, received ``delay`` seconds after its event time."""
    metadata = {
        "delivery_id": delivery_id,
        "received_at": at(timestamp) + timedelta(seconds=delay),
    }
    return (
        metadata
        | make_event(timestamp, kind)
        | {"event_time": f"{timestamp} UTC"}
        | overrides
    )


def _to_arrow_table(rows: list[dict], table_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(table_schema))


def make_dataframe(
    spark: SparkSession, rows: list[dict], table_schema: StructType = schema.EVENTS
) -> DataFrame:
    """Create a DataFrame from dictionaries, using the events schema by default."""
    return spark.createDataFrame(_to_arrow_table(rows, table_schema))


def table(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    table_schema = StructType.fromDDL(schema_ddl)
    return make_dataframe(
        spark, [dict(zip(table_schema.names, row)) for row in rows], table_schema
    )


def write_parquet(path: Path, rows: list[dict], table_schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, table_schema), path)


def write_export(path: Path, lines: list[str]) -> str:
    """Write the lines to a gzip file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    return str(path)


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write all five tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name, table_schema in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), table_schema)
    return str(data_dir)


EVENT_TYPES = (
    ["view"] * 8 + ["cart"] * 4 + ["purchase"] * 3 + ["Purchase", " view", "", None]
)
PRODUCT_IDS = [*range(1, 26), 7, 7, 7, 7, 100, -3, 2**63 - 1, None]
CATEGORY_CODES = [
    "a",
    "a.b",
    "a..b.",
    "a.b.c",
    "A.b",
    " a",
    "b.x",
    "b.y",
    ".c",
    "...",
    "",
    "é",
    "😀",
    "～",
]
BRAND_VARIANTS = ["acme", "Acme", " acme ", "café", "cafe\u0301", "CAFÉ"]
BRANDS = [*BRAND_VARIANTS, "a,b", 'q"q', "b\\", " ", "", "жу"]
PRICES = [
    5.0,
    5.0,
    7.5,
    7.5,
    9.99,
    0.125,
    1.005,
    0.004,
    2e9,
    0.0,
    -0.0,
    -4.0,
    NAN,
    INFINITY,
    None,
]
# Gaps between events in seconds, at and around the thresholds the jobs use.
EVENT_GAPS_SECONDS = [
    0,
    0,
    0,
    1e-6,
    1,
    3,
    30,
    59.999999,
    60,
    600,
    1800,
    1800.000001,
    3600,
    3601,
    86400,
]


def make_edge_case_events(
    rng: random.Random, start_date: str, num_days: int, num_sessions: int
) -> list[dict]:
    """Generate events with timestamp ties, duplicates, nulls and edge-case values.

    The data is skewed: one hot session key holds about a third of the events.
    """
    rows = []
    for session_index in range(num_sessions):
        event_time = at(start_date) + timedelta(
            rng.randrange(num_days), minutes=rng.choice([0, 1410])
        )
        user_id, session_id = (
            (1, "hot")
            if session_index % 3 == 0
            else (rng.randrange(2, 30), f"s{session_index}")
        )
        product_id, category_code = 1, "a"
        for _ in range(rng.randrange(1, 16)):
            event_time += timedelta(seconds=rng.choice(EVENT_GAPS_SECONDS))
            if rng.random() < 0.5:
                product_id = rng.choice(PRODUCT_IDS)
                category_code = rng.choice([*CATEGORY_CODES, "a", "a", None])
            row = make_event(
                event_time if rng.random() < 0.97 else None,
                rng.choice(EVENT_TYPES),
                product_id=product_id,
                category_id=rng.choice([2**60, 2**60 + 1, 3, None]),
                category_code=category_code,
                brand=rng.choice([*BRANDS, None, None]),
                price=rng.choice(PRICES),
                user_id=rng.choice([user_id] * 60 + [user_id + 1, None, None]),
                user_session=rng.choice(
                    [session_id] * 60 + [f"{session_id} ", None, None]
                ),
            )
            rows += [row] * rng.choice([1] * 9 + [3])
    rng.shuffle(rows)
    return rows


def make_edge_case_feed(rng: random.Random, stored_events: list[dict]) -> list[dict]:
    """Generate a feed of new and replayed events.

    Includes early, late and duplicate deliveries, and some malformed timestamps.
    """
    invalid_times = (
        "2023-02-30 10:00:00",
        "2023-11-02 24:00:00",
        "2023-11-02 1:00:00",
        "soon",
    )
    invalid_raw_times = [f"{timestamp} UTC" for timestamp in invalid_times]
    events = make_edge_case_events(rng, "2023-10-31", 8, 60) + rng.sample(
        stored_events, 40
    )
    rows = []
    for delivery_id, row in enumerate(events):
        event_time = (row["event_time"] or at("2023-11-03")).replace(microsecond=0)
        raw_time = f"{event_time:%Y-%m-%d %H:%M:%S} UTC" if row["event_time"] else None
        delay = rng.choice([-0.001, 0, 2.5, 59.999, 60, 3600, 3600.001, 86400, 500000])
        metadata = {
            "delivery_id": delivery_id,
            "received_at": event_time + timedelta(seconds=delay),
        }
        rows.append(
            row
            | metadata
            | {"event_time": rng.choice([raw_time] * 99 + invalid_raw_times)}
        )
    return rows


def make_export_line(
    timestamp="2023-09-14 08:30:00 UTC", kind="view", **overrides
) -> str:
    """Build a CSV export line from default values and the given field overrides."""
    return ",".join(
        map(
            str,
            (make_event(None, kind, **overrides) | {"event_time": timestamp}).values(),
        )
    )


def make_edge_case_export_lines(rng: random.Random) -> list[dict]:
    """Generate export lines with corrupt records, irregular headers and unusual file names."""
    lines = [
        *(
            make_export_line(kind=kind, product_id=n)
            for kind in ("view", "purchase")
            for n in (9, 10)
        ),
        make_export_line("2023-09-15 23:59:59 UTC", "purchase", brand='"a, b"'),
        make_export_line("2023-09-31 08:30:00 UTC", "purchase"),
        make_export_line("2023-09-14 08:30:00 CET"),
        make_export_line(" 2023-09-14 08:30:00 UTC"),
        make_export_line(kind="View", brand=" жу "),
        make_export_line(kind=""),
        make_export_line(brand='""', price="", user_id=""),
        make_export_line(product_id="12.0"),
        make_export_line(product_id="-9223372036854775808", category_id="007"),
        make_export_line(user_id="9223372036854775808"),
        make_export_line(price='"4,5"'),
        make_export_line(price="1e3"),
        make_export_line() + ",",
        make_export_line() + ",x,y",
        ",".join(f'"{field}"' for field in make_export_line().split(",")),
        "2023-09-16 00:00:00 UTC,cart",
        "# export paused",
        ",,,,,,,,",
        HEADER,
        "",
        "   ",
    ]
    files = {
        "a.csv.gz": [HEADER, *lines, *rng.choices(lines, k=40)],
        "late header.csv.gz": ["", "  ", HEADER, *lines],
        "_odd/näme+50%[1]": [make_export_line("2020-01-01 00:00:00 UTC"), *lines],
        "swapped.csv.gz": [
            HEADER.replace("category_code,brand", "brand,category_code"),
            *lines,
        ],
        "only_header.csv.gz": [HEADER],
        "only_blanks.csv.gz": ["", " "],
    }
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]
    rng.shuffle(rows)
    return rows


def make_edge_case_timings(rng: random.Random) -> list[dict]:
    """Generate runs with missing, duplicate and invalid timings, and CSV edge-case labels."""
    labels = [
        "trend",
        " Trend, by hour ",
        'say "hi"\\',
        "two\nlines",
        "",
        "#1",
        "größe",
    ]
    invalid_durations = [None, 0.0, -1.0, NAN, INFINITY]
    return [
        {
            "run_id": run_id,
            "implementation": implementation,
            "analysis": analysis,
            "seconds": rng.choice([rng.uniform(0.1, 9)] * 20 + invalid_durations),
        }
        for run_id in range(14)
        for implementation in (
            "local_df",
            "local_sql",
            "hosted_df",
            "hosted_sql",
            "Local_df",
        )
        for analysis in labels
        for _ in range(rng.choice([1] * 70 + [0] * 8 + [2]))
    ]


def write_edge_case_folder(data_dir: Path, seed: int = 1) -> str:
    """Write edge-case data for all five tables to ``data_dir`` and return its path."""
    rng = random.Random(seed)
    stored_events = make_edge_case_events(rng, "2023-09-25", 35, 150)
    return write_data_folder(
        data_dir,
        shop_events=stored_events,
        event_feed=make_edge_case_feed(rng, stored_events),
        export_lines=make_edge_case_export_lines(rng),
        run_timings=make_edge_case_timings(rng),
        app_events=make_edge_case_events(rng, "2023-10-01", 30, 200),
    )
