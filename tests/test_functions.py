"""Tests for column expressions. The malformed strings are synthetic test data."""

import json
from datetime import datetime
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

from depthline.functions import clock, display, parsing
from depthline.sources.schemas import MESSAGE_SCHEMA


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to `values` and return a mapping from each input to its result."""
    df = spark.createDataFrame(pa.table({"value": list(values)}), f"value {data_type}")
    return dict(
        zip(
            *df.select("value", column_fn(F.col("value")).alias("result"))
            .toArrow()
            .to_pydict()
            .values()
        )
    )


def test_finite_number_parses_only_finite_decimal_strings(spark):
    valid_cases = {
        "12.50": 12.5,
        " 7 ": 7.0,
        "+.5": 0.5,
        "5.": 5.0,
        "-2.5e-3": -0.0025,
        "1E2": 100.0,
        "0.000": 0.0,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "e5",
        "1e",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "1,5",
        "1_0",
        "1d",
        "2F",
        "0x1p3",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, parsing.finite_number, expected) == expected


def test_message_time_requires_fractional_seconds_and_valid_date(session):
    valid_cases = {
        "2024-02-29T23:59:59.999999Z": datetime(2024, 2, 29, 23, 59, 59, 999_999),
        "2024-03-05T00:00:00.5Z": datetime(2024, 3, 5, 0, 0, 0, 500_000),
    }
    invalid_inputs = [
        "2024-03-05T00:00:00Z",
        "2024-03-05T00:00:00.1234567Z",
        "2024-03-05T00:00:00.5",
        "2024-03-05T00:00:00.5+01:00",
        "2023-02-29T00:00:00.5Z",
        "2024-03-05T24:00:00.0Z",
        "2024-03-05T23:59:60.0Z",
        "2024-03-05T00:00:00.5Z\n",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(session, parsing.message_time, expected) == expected


def test_record_time_requires_whole_second_format(session):
    invalid_inputs = [
        "2024-03-05",
        "2024-03-05T01:02:03",
        "2024-03-05 01:02:03.5",
        "2024-3-5 1:2:3",
        "2024-04-31 01:02:03",
    ]
    expected = {"2024-03-05 01:02:03": datetime(2024, 3, 5, 1, 2, 3)} | dict.fromkeys(
        invalid_inputs
    )
    assert evaluate(session, parsing.record_time, expected) == expected


def test_bytes_must_be_valid_utf8(spark):
    expected = {
        "ÖL".encode(): "ÖL",
        b"": "",
        b"\xc3": None,
        b"\xc0\x80": None,
        b"\xed\xa0\x80": None,
    }
    assert evaluate(spark, parsing.utf8_text, expected, "binary") == expected


def is_json_object(text):
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_json_object_validation_matches_strict_parser(spark):
    payload = '{"type": "l2update", "more": {"n": [1.5, true]}, "changes": [["buy", "1", "2"], null], "time": null}'
    random = Random(0)
    inputs = {
        payload,
        f" {payload}\n",
        f"{payload},{payload}",
        f"{payload}]",
        f"[{payload}]",
        "null",
        '{"more": NaN}',
        "{'a': 1}",
    }
    inputs |= {
        f'{payload},{{"_end_of_text":{sentinel}}}]}} junk'
        for sentinel in ("true", '"true"', '""')
    }
    inputs |= {
        f'{{"_end_of_text": {value}, "_damaged_text": {value}}}'
        for value in ('"x"', "true", "[1]", "{}")
    }
    inputs |= {payload[:end] for end in range(len(payload))}
    for _ in range(3000):
        start = random.randrange(len(payload) + 1)
        inputs.add(
            payload[:start]
            + random.choice(["", *'{}[]",:\\ x0\t'])
            + payload[start + random.randrange(3) :]
        )
    df = spark.createDataFrame(pa.table({"text": list(inputs)}))
    parsed = parsing.with_json_object(
        df, "fields", F.col("text"), MESSAGE_SCHEMA
    ).collect()
    assert [
        text for text, fields in parsed if (fields is not None) != is_json_object(text)
    ] == []


def test_timestamps_floor_to_period_start(session):
    expected = {
        datetime(2024, 3, 5, 0, 14, 59, 999_999): datetime(2024, 3, 5),
        datetime(2024, 3, 5, 0, 15): datetime(2024, 3, 5, 0, 15),
        datetime(1969, 12, 31, 23, 59, 59, 500_000): datetime(1969, 12, 31, 23, 45),
        datetime(1986, 1, 1, 0, 5): datetime(1986, 1, 1),
        datetime(1, 1, 1, 0, 0, 1): datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59): datetime(9999, 12, 31, 23, 45),
        None: None,
    }

    def floor_to_quarter_hour(time):
        return clock.from_epoch_second(
            clock.floor_to_period(clock.epoch_second(time), clock.QUARTER_HOUR)
        )

    assert (
        evaluate(session, floor_to_quarter_hour, expected, "timestamp_ntz") == expected
    )


def test_prices_are_rounded_from_their_exact_binary_value(spark):
    cases = [
        (1234.5, 2, "$1,234.50"),
        (0.125, 2, "$0.12"),
        (0.375, 2, "$0.38"),
        (2.675, 2, "$2.67"),
        (0.0005, 3, "$0.001"),
        (2.5, 0, "$2"),
        (-1000.0, 1, "$-1,000.0"),
        (123456789012.1, 8, "$123,456,789,012.10000610"),
        (None, 2, None),
        (1.0, None, None),
    ]
    prices_df = spark.createDataFrame(
        cases, "price double, decimals int, expected string"
    ).coalesce(2)
    formatted_rows = prices_df.select(display.price_text("price", "decimals")).collect()
    assert [text for (text,) in formatted_rows] == [text for *_, text in cases]


def test_formatted_sizes_round_trip(spark):
    cases = {
        12345.678: "12,345.678",
        1e-7: "0.0000001",
        0.1 + 0.2: "0.30000000000000004",
        -2e3: "-2,000.0",
    }
    expected = cases | {None: None}
    assert evaluate(spark, display.size_text, expected, "double") == expected
