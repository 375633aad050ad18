"""Compare order book replay against a dict-based reference implementation that applies one change at a time."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from depthline.history import levels, replay, sweep
from tests.support import (
    BASE_TIME,
    timestamp_at,
    make_df,
    make_level,
    make_level_changes,
    get_sorted_rows,
)

EPOCH = BASE_TIME.replace(year=1970, month=1, day=1)


def make_changes():
    rng = Random(0)
    markets = ["ORE-USD"] * 60 + ["TIN-USD", "WAX-USD"]
    return make_level_changes(
        make_level(
            rng.choice(("buy", "sell")),
            rng.choice((1, 2, 3, 4, 5, 6, 6, 6, 6)),
            rng.choice((0, 0, 1, 2)),
            rng.choice(markets),
            rng.randrange(600),
        )
        for _ in range(700)
    )


CHANGES = make_changes()


def get_tick(change, order):
    epoch_seconds = int((change[-1] - EPOCH).total_seconds())
    return {
        "seq": change[0],
        "second": epoch_seconds,
        "minute": epoch_seconds - epoch_seconds % 60,
    }[order[0]]


def get_book_levels(market, side, tick, order):
    """Return the `(price, size)` levels for one side of a market at the end of a tick, best price first."""
    ordered_changes = (
        CHANGES
        if order == replay.BY_ARRIVAL
        else sorted(CHANGES, key=lambda change: (change[-1], change[0]))
    )
    size_by_price = dict(
        change[5:7]
        for change in ordered_changes
        if change[3:5] == (market, side) and get_tick(change, order) <= tick
    )
    return sorted(
        ((price, size) for price, size in size_by_price.items() if size),
        reverse=side == "buy",
    )


def get_best_quote(market, tick, order):
    best_levels = [
        next(iter(get_book_levels(market, side, tick, order)), (None, None))
        for side in ("buy", "sell")
    ]
    return *best_levels[0], *best_levels[1]


def get_active_ticks(order):
    return sorted({(change[3], get_tick(change, order)) for change in CHANGES})


def make_replayable_df(session):
    return replay.filter_replayable_changes(
        make_df(session, "level_changes", CHANGES + CHANGES[::9])
    )


def get_expected_quotes(ticks, order, lookback):
    return [
        (
            *market_tick,
            *get_best_quote(*market_tick, order),
            *get_best_quote(market_tick[0], market_tick[1] - lookback, order),
        )
        for market_tick in ticks
    ]


@pytest.mark.parametrize(
    "order", [replay.BY_ARRIVAL, replay.BY_SECOND], ids=lambda order: order[0]
)
def test_quotes_match_reference_at_every_active_tick(session, order):
    assert get_sorted_rows(
        replay.compute_quotes_at_ticks(make_replayable_df(session), order)
    ) == get_expected_quotes(get_active_ticks(order), order, 1)


def test_quotes_at_requested_ticks_look_back_across_slices(session):
    start = int((BASE_TIME - EPOCH).total_seconds())
    requested_ticks = [
        (market, start + second)
        for market in ("NEW-USD", "ORE-USD", "TIN-USD")
        for second in range(-50, 800, 85)
    ]
    ticks_df = session.createDataFrame(requested_ticks, "product_id string, tick long")
    quotes_df = replay.compute_quotes_at_ticks(
        make_replayable_df(session), replay.BY_SECOND, ticks_df, lookback=200
    )
    assert get_sorted_rows(quotes_df) == get_expected_quotes(
        requested_ticks, replay.BY_SECOND, 200
    )


def test_ladders_match_reference(session):
    expected = [
        (market, tick, side, level_no, *level)
        for market, tick in get_active_ticks(replay.BY_MINUTE)
        for side in ("buy", "sell")
        for level_no, level in enumerate(
            get_book_levels(market, side, tick, replay.BY_MINUTE)[:3], 1
        )
    ]
    assert (
        get_sorted_rows(
            replay.compute_ladders_at_ticks(
                make_replayable_df(session), replay.BY_MINUTE, 3
            )
        )
        == expected
    )


def test_level_versions_and_diffs_reconstruct_as_of_book(spark):
    changes_df = make_df(spark, "level_changes", CHANGES)
    start_time = str(timestamp_at(100))
    end_time = str(timestamp_at(400))

    def collect_sizes(book_df, column="size"):
        return {
            row[:3]: row[3]
            for row in get_sorted_rows(book_df, "product_id", "side", "price", column)
        }

    expected = collect_sizes(levels.get_book_as_of(changes_df, end_time))
    patched_sizes = collect_sizes(
        levels.get_book_as_of(changes_df, start_time)
    ) | collect_sizes(
        levels.compute_book_diff(changes_df, start_time, end_time), "new_size"
    )
    assert {key: size for key, size in patched_sizes.items() if size} == expected
    assert (
        collect_sizes(
            levels.get_book_from_versions(
                levels.build_level_versions(changes_df), end_time
            )
        )
        == expected
    )


def test_task_retries_do_not_change_results(crowded):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    changes_df = make_replayable_df(crowded)
    quotes_df = replay.compute_quotes_at_ticks(
        changes_df.mapInArrow(fail_first_attempt, changes_df.schema), replay.BY_SECOND
    )
    assert get_sorted_rows(quotes_df) == get_expected_quotes(
        get_active_ticks(replay.BY_SECOND), replay.BY_SECOND, 1
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(-8, 20), st.integers(1, 30)),
        max_size=25,
    ),
    st.integers(1, 4),
)
def test_top_runs_match_brute_force_ranking(spans, depth):
    group_ids, starts, lengths = np.array(spans, dtype=np.int64).reshape(-1, 3).T
    ranks = np.arange(len(spans))
    runs = zip(*sweep.find_top_runs(group_ids, ranks, starts, starts + lengths, depth))
    actual = [
        (tick, span, position)
        for span, position, start, end in runs
        for tick in range(start, end)
    ]
    expected = [
        (tick, span, position)
        for tick in range(-8, 50)
        for group_id in range(3)
        for position, span in enumerate(
            ranks[
                (group_ids == group_id) & (starts <= tick) & (tick < starts + lengths)
            ][:depth],
            1,
        )
    ]
    assert sorted(actual) == sorted(expected)
