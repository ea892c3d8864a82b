"""Tests for column expressions on synthetic and malformed values, with ANSI mode on and off."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridelog.functions.cells import cell_count, parse_header_names
from ridelog.functions.dates import (
    parse_day_key,
    day_key,
    truncate_to_hour,
    ride_minutes,
    parse_ride_time,
    seconds_between,
)
from ridelog.functions.numbers import parse_distance, rounded_mean, repair_distance
from ridelog.functions.text import normalize_label, extract_place_type
from ridelog.session import settings
from ridelog.sources.literals import create_literal_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Yield a helper asserting that an expression on the ``text`` column maps each dictionary key to its value."""

    def assert_maps(expression, expected: dict) -> None:
        input_df = create_literal_df(
            spark, [(text,) for text in expected], "text string"
        )
        assert dict(input_df.select("text", expression).collect()) == expected

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_maps


def test_day_key_is_extracted_by_position(check):
    expected = {
        "03-09-2024 17:05": "2024-03-09",
        "03-09-2024 17": "2024-03-09",
        "02-30-2024": "2024-02-30",
        "2-5-2024 1:43": "24 1-2---2",
        "abc": "-ab-",
        "": "--",
        None: None,
    }
    check(day_key("text"), expected)


def test_parse_ride_time_accepts_only_supported_formats(check):
    valid = {
        "02-29-2024 23:59": datetime(2024, 2, 29, 23, 59),
        "03-09-2024 07": datetime(2024, 3, 9, 7),
        "03-10-2024 02:30": datetime(2024, 3, 10, 2, 30),
    }
    out_of_range = [
        "02-29-2023 10:00",
        "13-01-2024 10:00",
        "03-09-2024 24:00",
        "03-09-2024 10:60",
        "01-01-0000 10:00",
    ]
    malformed = [
        "03-09-2024",
        "3-9-2024 10:00",
        "03/09/2024 10:00",
        "03-09-2024 10:00 ",
        "03-09-2024 10\n",
        "",
        None,
    ]
    check(parse_ride_time("text"), valid | dict.fromkeys(out_of_range + malformed))


def test_parse_day_key_requires_valid_zero_padded_date(check):
    invalid = ["2023-02-29", "2024-2-9", "0000-00-00", "2024-02-09 ", "--"]
    check(
        parse_day_key("text"),
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_durations_ignore_daylight_saving(check):
    start = parse_ride_time(F.lit("03-10-2024 01:30"))
    expected = {
        "03-10-2024 03:30": 120,
        "03-11-2024 01:30": 1440,
        "03-11-2024 01:31": None,
        "03-10-2024 01:30": None,
    }
    check(ride_minutes(start, parse_ride_time("text")), expected)


def test_timestamps_are_floored(check):
    timestamp = F.col("text").cast("timestamp_ntz")
    expected = {
        "2024-03-10 02:00:01.9": (1, datetime(2024, 3, 10, 2)),
        "2024-03-10 01:59:59.9": (-1, datetime(2024, 3, 10, 1)),
    }
    check(
        F.struct(
            seconds_between(parse_ride_time(F.lit("03-10-2024 02")), timestamp),
            truncate_to_hour(timestamp),
        ),
        expected,
    )


def test_parse_distance(check):
    valid = {
        " 7 ": "7",
        "+4": "4",
        ".5": "0.5",
        "5.": "5",
        "-1.5E1": "-15",
        "007": "7",
        "0.0000005": "0.000001",
    }
    rounds_to_zero = {"1e-999999999": "0", "0e50": "0"}
    invalid = [
        "1,5",
        "NaN",
        "Infinity",
        "",
        "-",
        "3.1.4",
        "1d",
        "1e15",
        "1e2147483647",
        "9" * 20,
        None,
    ]
    expected = {
        text: Decimal(value) for text, value in (valid | rounds_to_zero).items()
    }
    check(parse_distance("text"), expected | dict.fromkeys(invalid))


def test_repair_distance_strips_one_unit_suffix(check):
    expected = {
        " 4,3 Km ": Decimal("4.3"),
        "7km": Decimal(7),
        "7 kmkm": None,
        "km 7": None,
        "1,000,5": None,
    }
    check(parse_distance(repair_distance("text")), expected)


def test_mean_is_rounded_once_half_away_from_zero(check):
    total = F.split("text", "/")[0].cast("decimal(31,6)")
    count = F.split("text", "/")[1].cast("long")
    expected = {
        "2.01/2": Decimal("1.01"),
        "-2.01/2": Decimal("-1.01"),
        "1004999.999999/1000000": Decimal("1.00"),
        "999999999999999.99/1": Decimal("999999999999999.99"),
        "-0.004999/1": Decimal("0.00"),
        "-1999999999999999.97/2": Decimal("-999999999999999.99"),
        "99999999999999998.5/100": Decimal("999999999999999.99"),
        "0/0": None,
    }
    check(rounded_mean(total, count), expected)


def test_normalize_label(check):
    expected = {
        " NEGÓCIO ": "negocio",
        "Reunião": "reuniao",
        "Almoço": "almoco",
        "Nǚ ø": "nu ø",
        " ": "",
        None: None,
    }
    check(normalize_label("text"), expected)


def test_extract_place_type(check):
    check(
        extract_place_type("text"),
        {"GALPÃO Sul - Norte": "galpão", " Vila; fundos": "vila", "42": "", None: None},
    )


def test_fields_are_split_on_unquoted_delimiters(check):
    expected = {
        'A;"B;c";': (3, ["a", "b;c", ""]),
        '"";" É ";"x""y"': (3, ["", " é ", 'x"y']),
        "a,b": (1, ["a,b"]),
        '"' + "n;" * 20_000 + '"': (1, ["n;" * 20_000]),
    }
    check(F.struct(cell_count("text"), parse_header_names("text")), expected)
