"""Generate small input tables with a high density of edge cases and invalid values.

All markets, messages and malformed strings in this module are synthetic test data.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from itertools import groupby
from pathlib import Path
from random import Random

from tests.support import timestamp_at, make_level, write_table

# The market graph has two triangles, an inverse pair, a chain, and a disconnected component with no path to USD.
MARKETS = [
    ("ORE-USD", "ORE", "USD", 2),
    ("TIN-USD", "TIN", "USD", 0),
    ("USD-TIN", "USD", "TIN", 6),
    ("ORE-TIN", "ORE", "TIN", 8),
    ("ÖL-ORE", "ÖL", "ORE", 1),
    ("ÖL-TIN", "ÖL", "TIN", None),
    ("WAX-ÖL", "WAX", "ÖL", 3),
    ("FIG-NUT", "FIG", "NUT", 2),
    ("IDLE-USD", "IDLE", "USD", 2),
]

_FIRST_SECOND, _LAST_SECOND = -2400, 2400
_ACTIVITY_WEIGHTS = {
    "ORE-USD": 8,
    "TIN-USD": 4,
    "ÖL-ORE": 3,
    "ORE-TIN": 3,
    "NEW-USD": 1,
}
_SIZES = (0.25, 0.5, 1.0, 1.0, 1.5, 2.0, 3.0, 64.0)

_EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -2.5)
_EDGE_CASE_MARKETS = (None, "", "ore-usd", "ORE-USD ", "O\N{COMBINING DIAERESIS}L-ORE")
_EDGE_CASE_SIDES = (None, "", "BUY", "ask")
_EDGE_CASE_TYPES = (None, "snapshot", "snapshot", "L2UPDATE", "heartbeat")
_EDGE_CASE_TIMESTAMPS = (
    None,
    datetime(1969, 12, 31, 23, 59, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2099, 1, 1),
)
_EDGE_CASE_NUMBER_STRINGS = (
    None,
    "",
    "NaN",
    "-Infinity",
    "n/a",
    "1,5",
    "1d",
    "1e999",
    " 2.5 ",
    "+.5",
    "25e-1",
    "-0.0",
    "-3",
)
_EDGE_CASE_TIMESTAMP_STRINGS = (
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-03-05",
    "2024-03-05T00:00:01Z",
    "2024-13-05T00:00:01.5Z",
)
_INVALID_PAYLOADS = (
    "",
    " ",
    "null",
    "17",
    '"text"',
    "[]",
    "[{}]",
    "{}{}",
    "{'type':'snapshot'}",
    "not json",
)


def _generate_level_changes(random: Random) -> Iterator[tuple]:
    """Yield level changes around mid prices that mostly share a trend, with some delayed or duplicate deletes."""
    books = {market: {} for market in _ACTIVITY_WEIGHTS}
    trend = 0
    for second in range(_FIRST_SECOND, _LAST_SECOND):
        trend = (
            max(-5, min(5, trend + random.choice((-1, 1))))
            if second % 30 == 0
            else trend
        )
        if random.random() < 0.8:
            continue
        (market,) = random.choices(
            list(_ACTIVITY_WEIGHTS), list(_ACTIVITY_WEIGHTS.values())
        )
        book = books[market]
        mid = 400 + (-trend if market == "ORE-TIN" else trend)
        for (side, tick), size in book.items():
            crosses_mid = tick >= mid if side == "buy" else tick <= mid
            if random.random() < (0.9 if crosses_mid else 0.05) * (1 if size else 0.4):
                book[side, tick] = 0
                yield make_level(side, tick / 4, 0, market, second)
        for side in random.choices(("buy", "sell"), k=random.randint(1, 3)):
            tick = mid + random.randint(1, 9) * (-1 if side == "buy" else 1)
            book[side, tick] = random.choice(_SIZES)
            yield make_level(side, tick / 4, book[side, tick], market, second)
        if random.random() < 0.4:
            yield make_level(
                "buy", 98.5, random.choice((0, 0, 1, 2)), "ORE-USD", second
            )


def _corrupt_row(
    random: Random,
    row: Sequence[object],
    edge_cases: Sequence[Sequence[object]],
    rate: float,
) -> tuple:
    """Replace each value with one of its column's edge cases, with probability `rate`."""
    pairs = zip(row, edge_cases, strict=True)
    return tuple(
        random.choice(choices) if choices and random.random() < rate else value
        for value, choices in pairs
    )


def _corrupt_level(
    random: Random, row: tuple, edge_case_keys: Sequence[str | None]
) -> tuple:
    late_timestamps = [
        row[-1] - timedelta(seconds=seconds)
        for seconds in (1, 5, 6, 30, 900, 3600, 3601)
    ]
    edge_cases = (
        edge_case_keys,
        _EDGE_CASE_TYPES,
        _EDGE_CASE_MARKETS,
        _EDGE_CASE_SIDES,
        _EDGE_CASE_NUMBERS,
        _EDGE_CASE_NUMBERS,
        (*_EDGE_CASE_TIMESTAMPS, *late_timestamps),
    )
    return _corrupt_row(random, row, edge_cases, 0.02)


def _corrupt_json(random: Random, fields: dict[str, object]) -> str | None:
    sampled_fields = [
        (name, value) for name, value in fields.items() if random.random() > 0.01
    ]
    if random.random() < 0.1:
        sampled_fields = [
            ("extra", {"size": [1, None, "}"]}),
            *reversed(sampled_fields),
        ]
    text = json.dumps(
        dict(sampled_fields),
        ensure_ascii=random.random() < 0.5,
        indent=random.choice((None, None, 1)),
    )
    invalid_payloads = (
        None,
        text[:-1],
        text[: len(text) // 2],
        text + "x",
        f"[{text}]",
        random.choice(_INVALID_PAYLOADS),
    )
    return random.choice(invalid_payloads) if random.random() < 0.08 else text


def _shuffle_with_duplicates(random: Random, rows: list[tuple]) -> list[tuple]:
    """Shuffle the rows after duplicating a sample and repeating one row many times to create skew."""
    rows = [
        *rows,
        *random.sample(rows, len(rows) // 20),
        *[rows[len(rows) // 2]] * (len(rows) // 8),
    ]
    return random.sample(rows, len(rows))


def level_changes(random: Random) -> list[tuple]:
    corrupted_rows = [
        _corrupt_level(random, row, (None, row[0] + "0"))
        for row in _generate_level_changes(random)
    ]
    return _shuffle_with_duplicates(
        random, [(3 * index - 50, *row) for index, row in enumerate(corrupted_rows)]
    )


def book_levels(random: Random) -> list[tuple]:
    def make_book(
        market: str, bid: float, ask: float, step: float, depth: int
    ) -> list[tuple]:
        prices = [
            *(("buy", bid - step * n) for n in range(depth)),
            *(("sell", ask + step * n) for n in range(depth)),
        ]
        return [
            make_level(
                side, price, random.choice(_SIZES), market, -random.randrange(7200)
            )
            for side, price in prices
        ]

    rows = make_book("ORE-USD", 1000, 1000.5, 0.25, 1200)
    for index, (market, *_) in enumerate(MARKETS[1:-1]):
        rows += make_book(market, 200 / 4**index, 201 / 4**index, 0.5 / 4**index, 30)
    rows += make_book("CROSSED-USD", 102, 99, 0.5, 12) + make_book(
        "LOCKED-USD", 50, 50, 0.125, 12
    )
    rows += make_book("WIDE-USD", 10, 20, 0.0625, 12) + make_book(
        "NEGATIVE-USD", -100, -120, 1, 25
    )
    rows += (
        make_book("BIDS-USD", 3, 4, 0.01, 5)[:5]
        + make_book("ASKS-USD", 3, 4, 0.01, 5)[5:]
    )
    alternate_key_rows = [
        (key + "0", *rest, random.choice(_SIZES), time)
        for key, *rest, _, time in rows[::6]
    ]
    return random.sample(
        [_corrupt_level(random, row, ()) for row in rows + alternate_key_rows],
        len(rows + alternate_key_rows),
    )


def _format_level_fields(random: Random, side: str, price: float, size: float) -> tuple:
    fields = side, f"{price:.{random.choice((2, 2, 2, 4))}f}", str(size)
    return _corrupt_row(
        random,
        fields,
        (_EDGE_CASE_SIDES, _EDGE_CASE_NUMBER_STRINGS, _EDGE_CASE_NUMBER_STRINGS),
        0.03,
    )


def level_topic(random: Random) -> list[tuple]:
    records = []
    for index, (_, message_type, market, *entry, time) in enumerate(
        _generate_level_changes(random)
    ):
        side, price, size = _format_level_fields(random, *entry)
        key = f"{market}-{side}-{price}"
        header_edge_cases = (
            _EDGE_CASE_TYPES,
            (None, "shared"),
            _EDGE_CASE_MARKETS,
            _EDGE_CASE_TIMESTAMP_STRINGS,
        )
        header = _corrupt_row(
            random, (message_type, key, market, str(time)), header_edge_cases, 0.06
        )
        fields = dict(
            zip(
                ("message_type", "message_key", "product_id", "message_created_at_utc"),
                header,
            )
        )
        text = _corrupt_json(
            random, {**fields, "side": side, "price": price, "size": size}
        )
        value = None if text is None else text.encode()
        record = (
            2 * index,
            key.encode(),
            value,
            time + timedelta(seconds=random.random()),
        )
        value_edge_cases = (None, b"\xff\xfe", (value or b"").replace(b"-", b"\xc3", 1))
        records.append(
            _corrupt_row(
                random,
                record,
                ((), (None, b"", b"\x80"), value_edge_cases, (timestamp_at(-3000),)),
                0.02,
            )
        )
    return random.sample(records, len(records))


def _make_message(
    random: Random, market: str, time: datetime, entries: list[list]
) -> dict[str, object]:
    def corrupt_entries(items: list[list]) -> list | None:
        corrupted = [
            (
                random.choice((None, [], item[:-1], [*item, "x"]))
                if random.random() < 0.03
                else item
            )
            for item in items
        ]
        return None if random.random() < 0.02 else corrupted

    sent_at = f"{time.isoformat()}.{random.randrange(10 ** random.randint(1, 6))}Z"
    header = _corrupt_row(
        random,
        ("l2update", market, sent_at),
        (_EDGE_CASE_TYPES, _EDGE_CASE_MARKETS, _EDGE_CASE_TIMESTAMP_STRINGS),
        0.05,
    )
    asks, bids = (
        [rest for side, *rest in entries if side == target_side]
        for target_side in ("sell", "buy")
    )
    arrays = {
        "asks": corrupt_entries(asks),
        "bids": corrupt_entries(bids),
        "changes": corrupt_entries(entries[-4:]),
    }
    return dict(zip(("type", "product_id", "time"), header)) | arrays


def feed_messages(random: Random) -> list[tuple]:
    messages = []
    entries_by_market = {market: [] for market in _ACTIVITY_WEIGHTS}
    for (market, time), rows in groupby(
        _generate_level_changes(random), key=lambda row: (row[2], row[-1])
    ):
        entries_by_market[market] += [
            list(_format_level_fields(random, *row[3:6])) for row in rows
        ]
        payload = _corrupt_json(
            random, _make_message(random, market, time, entries_by_market[market][-25:])
        )
        if payload and random.random() < 0.3:
            payload = payload.replace("snapshot", rf"\u{ord('s'):04x}napshot")
        for _ in range(2 if random.random() < 0.03 else 1):
            received_at = time + timedelta(seconds=random.uniform(-0.5, 3))
            messages.append(
                (5 * len(messages), len(messages).bit_length(), received_at, payload)
            )
    return random.sample(messages, len(messages))


def view_requests(random: Random) -> list[tuple]:
    markets = ["ORE-USD"] * 8 + [
        *_ACTIVITY_WEIGHTS,
        "WIDE-USD",
        "NEGATIVE-USD",
        "ASKS-USD",
        "CROSSED-USD",
    ]
    edge_cases = (
        (),
        (None,),
        _EDGE_CASE_TIMESTAMPS,
        _EDGE_CASE_MARKETS,
        (None, 0, 15, 1010, -10),
        (None, 0, 16, 2**31 - 1),
    )
    requests = []
    for index in range(400):
        time = timestamp_at(
            random.randrange(_FIRST_SECOND - 60, _LAST_SECOND + 60)
            + random.choice((0, 0.25, 0.999999))
        )
        request = (
            7 * index,
            index % 9,
            time,
            random.choice(markets),
            10 * random.randint(1, 100),
            random.randint(1, 15),
        )
        requests.append(_corrupt_row(random, request, edge_cases, 0.05))
    return _shuffle_with_duplicates(random, requests)


def trades(random: Random) -> list[tuple]:
    """Generate trades at the prices and near the timestamps of sampled level changes."""
    edge_cases = (
        (),
        _EDGE_CASE_MARKETS,
        _EDGE_CASE_TIMESTAMPS,
        _EDGE_CASE_NUMBERS,
        _EDGE_CASE_NUMBERS,
        _EDGE_CASE_SIDES,
    )
    rows = []
    for *_, market, side, price, _, time in random.choices(
        list(_generate_level_changes(random)), k=1200
    ):
        traded_at = time + timedelta(
            seconds=random.choice((-0.000001, 0, 0.5, 0.999999, 1))
        )
        trade = (
            3 * len(rows),
            market,
            traded_at,
            price,
            random.choice(_SIZES),
            "sell" if side == "buy" else "buy",
        )
        rows.append(_corrupt_row(random, trade, edge_cases, 0.03))
    return _shuffle_with_duplicates(random, rows)


def write_input_tables(data_dir: Path, seed: int) -> str:
    """Write all seven input tables to a data directory and return its path."""
    for generate_rows in (
        level_changes,
        book_levels,
        level_topic,
        feed_messages,
        view_requests,
        trades,
    ):
        write_table(data_dir, generate_rows.__name__, generate_rows(Random(seed)))
    write_table(data_dir, "markets", MARKETS)
    return str(data_dir)
