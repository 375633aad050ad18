"""Build a bin-packing plan from a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort the large lengths, split them into groups of equal cardinality and round each up to its group's maximum.
2. Solve a linear program over the few remaining sizes to choose how often to use each sequence configuration.
3. Replace the rounded lengths with the actual ones, which frees some capacity.
4. Use best fit to place the small pieces and the few large ones left over from rounding the solution to integers.

Sequences with identical layouts are handled as one run, so the cost scales with capacity, not the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
_OPTIMALITY_GAP = 1e-4
_MAX_STEPS_PER_SIZE = 100


class Placement(NamedTuple):
    """An assignment of equal-length `pieces`, from `first_rank` on, to consecutive sequences, `per_sequence` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def build_linear_groups(histogram: Mapping[int, int], num_groups: int) -> list[Counter]:
    """Split `histogram` into at most `num_groups` groups, longest first. All but the last have equal cardinality."""
    cardinality = -(-sum(histogram.values()) // num_groups)
    groups, free_slots = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                groups.append(Counter())
                free_slots = cardinality
            groups[-1][length] = assigned = min(count, free_slots)
            count = count - assigned
            free_slots = free_slots - assigned
    return groups


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve a knapsack to find the highest-value configuration containing each size, as one row of counts per size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for low in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(low, min(low + sizes.min(), capacity + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, best_value[remaining.clip(0)] + prices, 0.0
        )
        best_value[capacities] = candidate_values.max(axis=1).clip(0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    counts = np.eye(len(sizes))
    capacities = capacity - sizes
    while (unfilled := np.flatnonzero(last_item[capacities] >= 0)).size:
        added = last_item[capacities[unfilled]]
        counts[unfilled, added] += 1
        capacities[unfilled] -= sizes[added]
    return counts


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations and fractional usage counts that meet `demand` with the fewest sequences.

    Each configuration is a row of counts per size. Uses the simplex method with column generation
    (Gilmore and Gomory, 1961).
    """
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / basis.diagonal())
    # Perturb the demands slightly, since equal values would cause ties between pivots and stall the solver.
    usage = inverse @ (
        demand / demand.max() * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    )
    candidates = basis.copy()
    # Every basis is feasible, so hitting the iteration limit may waste some capacity but never drops a piece.
    for _ in range(_MAX_STEPS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        if (candidates @ prices).max() <= 1 + _OPTIMALITY_GAP:
            candidates = _solve_pricing_knapsack(sizes, prices, capacity)
        entering = candidates[(candidates @ prices).argmax()]
        if entering @ prices <= 1 + _OPTIMALITY_GAP:
            break
        direction = inverse @ entering
        ratios = np.divide(
            usage,
            direction,
            out=np.full(len(sizes), np.inf),
            where=direction > _TOLERANCE,
        )
        leaving = ratios.argmin()
        pivot = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot)
        usage = (usage - ratios[leaving] * direction).clip(0)
        basis[leaving], inverse[leaving], usage[leaving] = (
            entering,
            pivot,
            ratios[leaving],
        )
    return basis.astype(np.int64), (inverse @ demand).clip(0)


class _SequenceRun(NamedTuple):
    """A range of consecutive sequences with the same used capacity."""

    first: int
    sequences: int
    used: int


class _PackingLayout:
    """Track the placements made so far and index sequence runs by remaining capacity."""

    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._opened = 0
        self._placed: Counter = Counter()
        self._runs: dict[int, deque[_SequenceRun]] = {}
        self._rooms: list[int] = []

    def fill(self, num_sequences: int, slots: list[Counter]) -> None:
        """Open `num_sequences` sequences and assign each one piece per slot, until that slot's pieces run out."""
        runs = [self._open(num_sequences)]
        for unplaced in slots:
            pending, runs = deque(runs), []
            while pending and unplaced:
                run, length = pending.popleft(), max(unplaced)
                updated_run, remaining_run = self._place(
                    run, length, min(run.sequences, unplaced[length]), 1
                )
                unplaced -= Counter({length: updated_run.sequences})
                runs.append(updated_run)
                if remaining_run.sequences:
                    pending.appendleft(remaining_run)
            runs.extend(pending)
        for run in runs:
            self._shelve(run)

    def best_fit(self, length: int, num_pieces: int) -> None:
        """Place each piece in the fullest sequence that fits it, opening a new sequence if none does."""
        while num_pieces:
            run = self._tightest(length) or self._open(
                -(-num_pieces // (self._capacity // length))
            )
            per_sequence = min(num_pieces, (self._capacity - run.used) // length)
            updated_run, remaining_run = self._place(
                run,
                length,
                min(run.sequences, num_pieces // per_sequence),
                per_sequence,
            )
            num_pieces -= updated_run.sequences * per_sequence
            self._shelve(updated_run)
            self._shelve(remaining_run)

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._opened += num_sequences
        return _SequenceRun(self._opened - num_sequences, num_sequences, 0)

    def _place(
        self, run: _SequenceRun, length: int, num_sequences: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Add pieces to the first `num_sequences` sequences of `run` and return its updated and remaining parts."""
        num_pieces = num_sequences * per_sequence
        self.placements.append(
            Placement(
                length,
                self._placed[length],
                num_pieces,
                run.first,
                per_sequence,
                run.used,
            )
        )
        self._placed[length] += num_pieces
        updated_run = _SequenceRun(
            run.first, num_sequences, run.used + length * per_sequence
        )
        return updated_run, _SequenceRun(
            run.first + num_sequences, run.sequences - num_sequences, run.used
        )

    def _shelve(self, run: _SequenceRun) -> None:
        free_capacity = self._capacity - run.used
        if run.sequences and free_capacity:
            if free_capacity not in self._runs:
                insort(self._rooms, free_capacity)
            self._runs.setdefault(free_capacity, deque()).append(run)

    def _tightest(self, length: int) -> _SequenceRun | None:
        index = bisect_left(self._rooms, length)
        if index == len(self._rooms):
            return None
        runs = self._runs[self._rooms[index]]
        if len(runs) == 1:
            del self._runs[self._rooms.pop(index)]
        return runs.popleft()


def plan_packing(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_share: float
) -> list[Placement]:
    """Return placements for all pieces in `histogram`. Lengths up to `small_share * capacity` count as small."""
    layout = _PackingLayout(capacity)
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_share * capacity < length < capacity
    }
    rounded_groups: dict[int, Counter] = {}
    for group in build_linear_groups(large_counts, num_groups):
        rounded_groups.setdefault(max(group), Counter()).update(group)
    if rounded_groups:
        groups = list(rounded_groups.values())
        demand = np.array([group.total() for group in groups], float)
        for counts, usage in zip(
            *solve_configuration_lp(np.array(list(rounded_groups)), demand, capacity)
        ):
            slots = [
                groups[index] for index in np.repeat(np.arange(len(groups)), counts)
            ]
            if num_sequences := min(int(usage + _TOLERANCE), slots[0].total()):
                layout.fill(num_sequences, slots)
    other_counts = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_counts
        }
    )
    for length, count in sorted(
        sum(rounded_groups.values(), other_counts).items(), reverse=True
    ):
        layout.best_fit(length, count)
    return layout.placements
