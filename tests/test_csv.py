"""CSV round-trip and parsing tests, using synthetic strings of special characters."""

from itertools import product

from shoptrail.sinks.csv_files import write_csv_folder
from shoptrail.sources import exports
from shoptrail.sources.csv_files import read_csv
from tests.comparing import assert_rows, to_rows
from tests.made_up import table, write_export

CHARACTERS = ["", "a", " ", ",", '"', "\\", "\t", "\0", "#", "\ufeff", "\uffff", "😀"]


def make_three_char_strings(characters: list[str]) -> list[str]:
    return sorted({"".join(chars) for chars in product(characters, repeat=3)})


def test_round_trip_preserves_text_and_nulls(spark, tmp_path):
    rows = list(enumerate([None, *make_three_char_strings([*CHARACTERS, "\n", "\r"])]))
    source_df = table(spark, "number BIGINT, text STRING", rows)
    write_csv_folder(source_df, str(tmp_path))
    assert_rows(read_csv(spark, str(tmp_path), source_df.schema), rows)


def test_parse_data_lines_matches_read_raw_events(spark, tmp_path):
    lines = [f"{text},{text},7" for text in make_three_char_strings(CHARACTERS)]
    export_path = write_export(tmp_path / "raw.csv.gz", [exports.HEADER, *lines])
    parsed_df = exports.parse_data_lines(exports.read_data_lines(spark, export_path))
    assert to_rows(parsed_df) == to_rows(exports.read_raw_events(spark, export_path))
