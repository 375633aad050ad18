"""The pigeonring filter for Hamming distance on 64-bit fingerprints (Qin and Xiao, 2018).

The bits are partitioned into a ring of m segments. If two fingerprints differ in at most d bits, there is a starting
segment from which every chain of l consecutive segments differs in at most l * d / m bits. With m = d + 3, such a
chain starts with a matching segment, followed closely by two more. These three segments form a bucket key. Candidate
pairs in a bucket must satisfy the threshold for every chain prefix before their full Hamming distance is computed.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np

_EQUAL_SEGMENTS = 3


class Ring:
    """The segment layout for a distance threshold, with bucket `masks` and the chain `starts` for each mask.

    Bits set in `known_equal_mask` are excluded from the ring.
    """

    def __init__(self, max_distance: int, known_equal_mask: int = 0):
        num_segments = max_distance + _EQUAL_SEGMENTS
        bits = [
            1 << position
            for position in range(64)
            if not known_equal_mask >> position & 1
        ]
        offsets = [
            len(bits) * index // num_segments for index in range(num_segments + 1)
        ]
        self.max_distance = max_distance
        self.segments = [sum(bits[low:high]) for low, high in zip(offsets, offsets[1:])]
        self.budgets = [
            length * max_distance // num_segments
            for length in range(1, num_segments + 1)
        ]
        starts_by_mask = defaultdict(list)
        for equal_steps in filter(
            self._can_open_a_chain, combinations(range(num_segments), _EQUAL_SEGMENTS)
        ):
            for start in range(num_segments):
                starts_by_mask[
                    sum(
                        self.segments[(start + step) % num_segments]
                        for step in equal_steps
                    )
                ].append(start)
        self.masks = list(starts_by_mask)
        self.starts = list(starts_by_mask.values())

    def _can_open_a_chain(self, equal_steps: tuple[int, ...]) -> bool:
        """Check if `equal_steps` can be a chain's first matching segments. Skipped segments differ by at least 1 bit."""
        min_distances = np.cumsum(
            [step not in equal_steps for step in range(equal_steps[-1] + 1)]
        )
        return bool((min_distances <= self.budgets[: len(min_distances)]).all())

    def finer_masks(self, probe: int) -> list[int]:
        """Return masks that split a bucket of `masks[probe]` so that every matching pair shares a sub-bucket."""
        return [
            self.masks[probe] | extra_mask
            for extra_mask in Ring(self.max_distance, self.masks[probe]).masks
        ]

    def chain_holds(self, differences: np.ndarray, start: int) -> np.ndarray:
        """Return the indices of pairs, given as XOR values, whose chain from `start` meets every prefix threshold."""
        candidates = np.arange(len(differences))
        distances = np.zeros(len(differences), np.uint8)
        for step, budget in enumerate(self.budgets[:-1]):
            distances += np.bitwise_count(
                differences
                & np.uint64(self.segments[(start + step) % len(self.segments)])
            )
            if not (in_budget := distances <= budget).all():
                candidates = candidates[in_budget]
                distances = distances[in_budget]
                differences = differences[in_budget]
        return candidates

    def linked(self, differences: np.ndarray, probe: int) -> np.ndarray:
        """Return the indices of pairs in a `masks[probe]` bucket that pass a chain filter and the full distance check."""
        passed = np.zeros(len(differences), bool)
        for start in self.starts[probe]:
            passed[self.chain_holds(differences, start)] = True
        candidates = np.flatnonzero(passed)
        return candidates[
            np.bitwise_count(differences[candidates]) <= self.max_distance
        ]
