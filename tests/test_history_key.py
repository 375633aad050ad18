"""Tests for the history key uniqueness check on edge cases and on data skewed toward a single second."""

import math

import pytest

from depthline.book import quality
from tests.support import timestamp_at, make_df, get_sorted_rows


def make_change(seq, key, size, time=timestamp_at(0)):
    return seq, key, "l2update", "ORE-USD", "buy", 1.0, size, time


# All changes, including the invalid ones, are synthetic test data.
EDGE_CASE_CHANGES = [
    *[make_change(1, "copies", 1.0)] * 3,
    *(make_change(seq, "no sizes", None) for seq in (2, 3, 3)),
    *(make_change(seq, "zeros", size) for seq, size in [(4, 0.0), (5, -0.0), (6, 0.0)]),
    *(
        make_change(seq, "mixed", size)
        for seq, size in enumerate([math.nan, 2.0, None, math.inf, -math.nan, 2.0], 7)
    ),
    *(
        make_change(seq, "odd seq", size)
        for seq, size in [(None, 1.0), (None, 1.0), (13, 1.0), (13, 2.0)]
    ),
    *(make_change(seq, None, 1.0) for seq in (14, 15)),
    *(make_change(seq, "no time", 1.0, None) for seq in (16, 17)),
    *(make_change(seq, "apart", 1.0, timestamp_at(seq)) for seq in (18, 19)),
    *(
        make_change(seq, key, 1.0)
        for seq, key in enumerate(["case", "Case", "case "], 20)
    ),
]
EXPECTED_EDGE_CASE_FAILURES = [
    ("mixed", timestamp_at(0), 6, 3, 7, 12),
    ("no sizes", timestamp_at(0), 2, 0, 2, 3),
    ("odd seq", timestamp_at(0), 3, 2, 13, 13),
    ("zeros", timestamp_at(0), 3, 1, 4, 6),
]


@pytest.mark.parametrize("copies", [0, 1, 20])
def test_deduplicates_rows_and_compares_sizes_numerically(session, copies):
    actual_df = quality.find_timestamp_collisions(
        make_df(session, "level_changes", EDGE_CASE_CHANGES * copies)
    )
    assert get_sorted_rows(actual_df) == (EXPECTED_EDGE_CASE_FAILURES if copies else [])


def test_hot_key_is_not_sorted_in_single_task(crowded, monkeypatch):
    sorted_keys = set()
    original_shared_seconds = quality._shared_seconds

    def spy_shared_seconds(df):
        sorted_keys.update(key for (key,) in get_sorted_rows(df, "message_key"))
        return original_shared_seconds(df)

    monkeypatch.setattr(quality, "_shared_seconds", spy_shared_seconds)
    hot_rows = [
        make_change(seq, "hot", [1.0, 0.0, -0.0, math.nan, None][seq % 5])
        for seq in range(100, 300)
    ]
    actual_df = quality.find_timestamp_collisions(
        make_df(crowded, "level_changes", EDGE_CASE_CHANGES + hot_rows + hot_rows[:50])
    )
    assert get_sorted_rows(actual_df) == [
        ("hot", timestamp_at(0), 200, 3, 100, 299),
        *EXPECTED_EDGE_CASE_FAILURES,
    ]
    assert "mixed" in sorted_keys and "hot" not in sorted_keys
