"""End-to-end tests from seven feed messages to the dashboard outputs, with hand-calculated expected values."""

import json

import pytest
from pyspark.errors import PySparkException

from depthline.book import current, depth, quotes
from depthline.ingest import feed
from tests.support import timestamp_at, make_df, get_sorted_rows


def make_message(message_type, product_id, second, **fields):
    return json.dumps(
        {
            "type": message_type,
            "product_id": product_id,
            "time": f"2024-03-05T00:00:0{second}Z",
            **fields,
        }
    )


# The markets and messages are synthetic test data.
PAYLOADS = [
    '{"type":"subscriptions","channels":[]}',
    make_message(
        "snapshot",
        "ORE-USD",
        0.1,
        bids=[["100.00", "1.0"], ["99.00", "2.0"], ["98.50", "4.0"], ["95.00", "8.0"]],
        asks=[
            ["101.00", "1.5"],
            ["101.40", "2.5"],
            ["102.00", "3.0"],
            ["111.00", "9.0"],
        ],
    ),
    make_message("snapshot", "TIN-USD", 0.2, bids=[["10.00", "5"]], asks=[]),
    make_message(
        "l2update",
        "ORE-USD",
        1.2,
        changes=[["buy", "100.00", "0"], ["sell", "101.00", "0.5"]],
    ),
    make_message("l2update", "ORE-USD", 1.9, changes=[["buy", "99.50", "3.0"]]),
    make_message(
        "l2update",
        "WAX-USD",
        2.0,
        changes=[["sell", "0.061000", "1000"], ["sell", "0.062000", "500"]],
    ),
    "not json",
]


@pytest.fixture(scope="module")
def messages(spark):
    return make_df(
        spark,
        "feed_messages",
        [
            (index, 1, timestamp_at(3), payload)
            for index, payload in enumerate(PAYLOADS)
        ],
    )


@pytest.fixture(scope="module")
def book(messages):
    return current.build_book_from_topic(
        feed.to_topic_records(feed.extract_level_rows(messages))
    )


@pytest.fixture(scope="module")
def markets(spark):
    return make_df(
        spark, "markets", [("ORE-USD", "ORE", "USD", 2), ("WAX-USD", "WAX", "USD", 6)]
    )


def test_converts_messages_to_keyed_records_with_asks_first(messages):
    columns = "message_id", "entry_no", "record_key", "record_value"
    records = get_sorted_rows(
        feed.to_topic_records(feed.extract_level_rows(messages)), *columns
    )
    *_, key, value = records[0]
    assert len(records) == 14
    assert key == b"ORE-USD-sell-101.00"
    assert json.loads(value) == {
        "message_type": "snapshot",
        "message_key": "ORE-USD-sell-101.00",
        "product_id": "ORE-USD",
        "side": "sell",
        "price": "101.00",
        "size": "1.5",
        "message_created_at_utc": "2024-03-05 00:00:00",
    }


def test_large_message_ids_produce_same_book(messages, book):
    records_df = feed.to_topic_records(
        feed.extract_level_rows(
            messages.withColumn("message_id", messages.message_id + 2**62)
        )
    )
    assert get_sorted_rows(
        current.build_book_from_topic(records_df), "message_key", "size"
    ) == get_sorted_rows(book, "message_key", "size")


def test_build_book_raises_without_offset_or_message_id(messages):
    with pytest.raises(PySparkException, match="without an offset"):
        current.build_book_from_topic(
            feed.to_topic_records(feed.extract_level_rows(messages)).drop("message_id")
        ).collect()


def test_reports_invalid_messages_with_reason(messages):
    invalid_rows = get_sorted_rows(
        feed.find_invalid_messages(messages), "message_id", "reason"
    )
    assert invalid_rows == [(0, "unexpected_type"), (6, "unreadable")]


def test_book_keeps_latest_size_and_removes_zero_size_levels(book):
    notional_by_key = dict(get_sorted_rows(book, "message_key", "notional_size"))
    assert len(notional_by_key) == 11
    assert "ORE-USD-buy-100.00" not in notional_by_key
    assert notional_by_key["ORE-USD-sell-101.00"] == 50.5


def test_best_bid_and_offer(book):
    assert get_sorted_rows(quotes.nbbo(quotes.get_best_levels(book))) == [
        (
            "ORE-USD",
            99.5,
            3.0,
            298.5,
            timestamp_at(1),
            101.0,
            0.5,
            50.5,
            timestamp_at(1),
            100.25,
            1.5,
        ),
        (
            "TIN-USD",
            10.0,
            5.0,
            50.0,
            timestamp_at(0),
            None,
            None,
            None,
            None,
            None,
            None,
        ),
        (
            "WAX-USD",
            None,
            None,
            None,
            None,
            0.061,
            1000.0,
            61.0,
            timestamp_at(2),
            None,
            None,
        ),
    ]


@pytest.mark.parametrize(
    ("settings", "bids"),
    [
        ({}, [(95, 17), (99, 9), (100, 3)]),
        ({"ties_to_even": True}, [(95, 17), (98, 9), (99, 5), (100, 3)]),
        ({"width": 5.0}, [(95, 17), (100, 9)]),
    ],
)
def test_cumulative_size(book, settings, bids):
    bid_bins_df = depth.cumulative_size(book, **settings).where(
        "product_id = 'ORE-USD' AND side = 'buy'"
    )
    assert get_sorted_rows(bid_bins_df, "rounded_price", "cumulative_size") == bids
