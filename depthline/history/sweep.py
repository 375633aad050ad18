"""Vectorized routines that run inside Spark tasks to find the top levels on each side of the book over time.

A span is a level's price and size over the tick interval `since <= tick < until`. The global top spans
are always among the top spans of each partition, so Spark can apply this step like a partial
aggregation: first within each partition, then again on the combined results.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TICK = 2**63 - 1

_CHUNK_ROWS = 500_000

Runs = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _find_first_covering_range(
    starts: np.ndarray, ends: np.ndarray, num_cells: int
) -> np.ndarray:
    """Return the index of the first range covering each cell, or `len(starts)` for uncovered cells.

    Uses a reverse sparse table: each range is the union of two blocks of power-of-two length, and each block
    propagates its minimum range index to its halves, from the longest blocks down to single cells.
    """
    powers = np.frexp(ends - starts)[1] - 1
    first_range = np.full(num_cells, len(starts))
    for power in range(int(powers.max()), -1, -1):
        width = 1 << power
        first_range[width:] = np.minimum(first_range[width:], first_range[:-width])
        range_idx = np.flatnonzero(powers == power)
        np.minimum.at(first_range, starts[range_idx], range_idx)
        np.minimum.at(first_range, ends[range_idx] - width, range_idx)
    return first_range


def find_top_runs(
    group_ids: np.ndarray,
    sort_key: np.ndarray,
    since: np.ndarray,
    until: np.ndarray,
    depth: int,
) -> Runs:
    """Find the intervals (runs) in which a span is among its group's top `depth`, by ascending `sort_key`.

    Returns the span index, 1-based rank, `since` and `until` of each run.
    """
    span_idx = np.argsort(sort_key)
    ticks, tick_idx = np.unique(
        np.concatenate([since[span_idx], until[span_idx]]), return_inverse=True
    )
    # Offset the groups onto a single axis so that all of them are processed in one pass.
    boundaries, boundary_idx = np.unique(
        np.tile(group_ids[span_idx], 2) * len(ticks) + tick_idx, return_inverse=True
    )
    starts, ends = np.split(boundary_idx, 2)
    runs = [np.empty((4, 0), dtype=np.int64)]
    for rank in range(1, depth + 1):
        if not len(span_idx):
            break
        first_range = _find_first_covering_range(starts, ends, len(boundaries))
        change_points = np.flatnonzero(np.diff(first_range, prepend=-1))
        is_covered = first_range[change_points[:-1]] < len(span_idx)
        run_starts = change_points[:-1][is_covered]
        run_ends = change_points[1:][is_covered]
        top_ranges = first_range[run_starts]
        runs.append(
            np.stack(
                [
                    span_idx[top_ranges],
                    np.full(len(top_ranges), rank),
                    run_starts,
                    run_ends,
                ]
            )
        )
        if rank < depth:
            remaining_idx, starts, ends = _subtract_intervals(
                starts, ends, top_ranges, run_starts, run_ends, len(boundaries)
            )
            span_idx = span_idx[remaining_idx]
    run_span_idx, ranks, run_starts, run_ends = np.concatenate(runs, axis=1)
    boundary_ticks = ticks[boundaries % max(len(ticks), 1)]
    return run_span_idx, ranks, boundary_ticks[run_starts], boundary_ticks[run_ends]


def _subtract_intervals(
    starts: np.ndarray,
    ends: np.ndarray,
    range_idx: np.ndarray,
    cut_starts: np.ndarray,
    cut_ends: np.ndarray,
    num_cells: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subtract intervals from the ranges at `range_idx`.

    Returns the range index, start and end of each remaining segment, in range order.
    """
    offsets = np.concatenate([np.arange(len(starts)), range_idx]) * num_cells
    segment_starts = np.sort(offsets + np.concatenate([starts, cut_ends]))
    segment_ends = np.sort(offsets + np.concatenate([ends, cut_starts]))
    non_empty = segment_starts < segment_ends
    return (
        segment_starts[non_empty] // num_cells,
        segment_starts[non_empty] % num_cells,
        segment_ends[non_empty] % num_cells,
    )


def _spans_to_runs(spans: pa.Table, depth: int) -> Runs:
    is_buy = spans["is_buy"].to_numpy().astype(bool)
    price = spans["price"].to_numpy()
    market_idx = (
        spans["product_id"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    since = spans["since"].to_numpy()
    until = spans["until"].to_numpy()
    return find_top_runs(
        2 * market_idx + is_buy, np.where(is_buy, -price, price), since, until, depth
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        row_count += batch.num_rows
        if row_count >= _CHUNK_ROWS:
            yield pa.Table.from_batches(pending)
            pending, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(pending)


def prune_to_top_spans(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Trim a partition's spans to the intervals in which they could be among the top `depth` levels."""
    for spans in _iter_chunks(batches):
        span_idx, _, since, until = _spans_to_runs(spans, depth)
        top_spans = spans.take(span_idx)
        for name, ticks in (("since", since), ("until", until)):
            top_spans = top_spans.set_column(
                top_spans.schema.get_field_index(name), name, pa.array(ticks)
            )
        yield from top_spans.to_batches()


def _to_spans(changes: pa.Table, tie_breakers: Sequence[str]) -> pa.Table:
    """Convert changes to spans that last `until` the level's next change, keeping those with positive size and duration."""
    keys = [
        changes[name].to_numpy() for name in ("is_buy", "price", "since", *tie_breakers)
    ]
    sort_idx = np.lexsort(keys[::-1])
    is_buy, price, since = (key[sort_idx] for key in keys[:3])
    until = np.full(len(since), MAX_TICK)
    until[:-1] = np.where(
        (is_buy[1:] == is_buy[:-1]) & (price[1:] == price[:-1]), since[1:], MAX_TICK
    )
    is_resting = (changes["size"].to_numpy()[sort_idx] > 0) & (since < until)
    return changes.take(sort_idx[is_resting]).append_column(
        "until", pa.array(until[is_resting])
    )


def _split_spans_and_ticks(
    events: pa.Table, tie_breakers: Sequence[str]
) -> tuple[pa.Table, np.ndarray]:
    """Split a group's events into spans and requested ticks. Level rows must be either all spans or all changes."""
    ticks = np.unique(events["since"].filter(events["asked"]).to_numpy())
    levels = events.filter(events["price"].is_valid())
    if "until" in levels.column_names and levels["until"].null_count == 0:
        return levels, ticks
    changes = levels.select(
        ["product_id", "is_buy", "price", "size", "since", *tie_breakers]
    )
    return _to_spans(changes, tie_breakers), ticks


def compute_market_ladders(
    events: pa.Table, tie_breakers: Sequence[str], depth: int
) -> pa.Table:
    """Return one market's top `depth` levels per side at each requested tick."""
    spans, ticks = _split_spans_and_ticks(events, tie_breakers)
    span_idx, ranks, since, until = _spans_to_runs(spans, depth)
    start_idx = np.searchsorted(ticks, since)
    end_idx = np.searchsorted(ticks, until)
    run_idx = np.repeat(np.arange(len(span_idx)), end_idx - start_idx)
    tick_idx = (
        np.arange(len(run_idx)) + (end_idx - np.cumsum(end_idx - start_idx))[run_idx]
    )
    levels = spans.select(["product_id", "is_buy", "price", "size"]).take(
        span_idx[run_idx]
    )
    return levels.append_column("tick", pa.array(ticks[tick_idx])).append_column(
        "level_no", pa.array(ranks[run_idx], pa.int32())
    )


def _find_covering_spans(
    span_idx: np.ndarray, since: np.ndarray, until: np.ndarray, ticks: np.ndarray
) -> pa.Array:
    """Return the span index of the run covering each tick, or null. Runs must be sorted and non-overlapping."""
    num_started = np.searchsorted(since, ticks, "right")
    num_ended = np.searchsorted(until, ticks, "right")
    return pa.array(span_idx).take(pa.array(num_ended, mask=num_started == num_ended))


def compute_market_quotes(
    events: pa.Table, tie_breakers: Sequence[str], lookback: int
) -> pa.Table:
    """Return one market's best bid and ask at each requested tick and `lookback` ticks earlier."""
    spans, ticks = _split_spans_and_ticks(events, tie_breakers)
    span_idx, _, since, until = _spans_to_runs(spans, 1)
    is_buy = spans["is_buy"].to_numpy().astype(bool)[span_idx]
    columns = {
        "product_id": pa.repeat(events["product_id"][0], len(ticks)),
        "tick": ticks,
    }
    for prefix, lookup_ticks in (("", ticks), ("prior_", ticks - lookback)):
        for name, side_mask in (("bid", is_buy), ("ask", ~is_buy)):
            best_idx = _find_covering_spans(
                span_idx[side_mask], since[side_mask], until[side_mask], lookup_ticks
            )
            columns[f"{prefix}{name}"] = spans["price"].take(best_idx)
            columns[f"{prefix}{name}_size"] = spans["size"].take(best_idx)
    return pa.table(columns)
