"""Simple-8b word-aligned encoding of unsigned integers (Anh and Moffat, 2010), in independent blocks.

Each 64-bit word has a 4-bit selector in its high bits and a 60-bit payload, with the first value in the lowest bits.
The selector determines how many equal-width values the payload holds. Token ids have no long runs of zeros, so the
selector normally used for 240 zeros is an escape code here: two escape words hold the low and high halves of a value
wider than 60 bits. Every word therefore has a selector, which allows vectorized decoding.
"""

from __future__ import annotations

import numpy as np

from depthline.llm.arrays import lengths_to_offsets

# Values per word and bits per value, indexed by selector. Selector 0 is the escape code.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([32, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 0
WORD = np.dtype("<u8")

_PAYLOAD_BITS = np.uint64(60)
_HALF_BITS = np.uint64(32)
_LOW_HALF = np.uint64(0xFFFFFFFF)


def _choose_densest_selectors(values: np.ndarray, block_size: int) -> np.ndarray:
    """Return the selector that packs the most values from each position without crossing a block boundary."""
    selectors = np.full(len(values), ESCAPE, np.uint8)
    for selector in range(len(COUNTS) - 1, ESCAPE, -1):
        count = int(COUNTS[selector])
        fits = values <= min(2 ** int(WIDTHS[selector]) - 1, np.iinfo(values.dtype).max)
        window_size = 1
        while window_size < count:
            step = min(window_size, count - window_size)
            fits = fits[:-step] & fits[step:]
            window_size = window_size + step
        fits &= np.resize(np.arange(block_size) + count <= block_size, len(fits))
        if not fits.any():
            break
        np.putmask(selectors[: len(fits)], fits, selector)
    return selectors


def _find_word_starts(selectors: np.ndarray, block_size: int) -> np.ndarray:
    """Return the index of each word's first value. Each iteration advances all blocks by one word."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), block_size)
    block_ends = np.minimum(positions + block_size, len(selectors))
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        has_remaining = positions < block_ends
        positions = positions[has_remaining]
        block_ends = block_ends[has_remaining]
    return np.flatnonzero(is_start)


def encode(values: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned `values` in blocks of `block_size`. Return the words and the block offsets, in words."""
    densest_selectors = _choose_densest_selectors(values, block_size)
    starts = _find_word_starts(densest_selectors, block_size)
    starts = np.repeat(starts, 1 + (densest_selectors[starts] == ESCAPE))
    selectors = densest_selectors[starts]
    words = selectors.astype(WORD) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        offsets = starts[word_indices]
        payload = np.zeros(len(word_indices), WORD)
        for slot in range(COUNTS[selector]):
            payload |= values[offsets + slot].astype(WORD) << np.uint64(
                slot * WIDTHS[selector]
            )
        if selector == ESCAPE:
            payload[0::2] &= _LOW_HALF
            payload[1::2] >>= _HALF_BITS
        words[word_indices] |= payload
    return words, np.append(
        np.searchsorted(starts, np.arange(0, len(values), block_size)), len(words)
    )


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the words of any number of complete blocks."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = COUNTS[selectors]
    escape_indices = np.flatnonzero(selectors == ESCAPE)
    counts[escape_indices[1::2]] = 0
    starts = lengths_to_offsets(counts)
    values = np.empty(starts[-1], WORD)
    values[starts[escape_indices[0::2]]] = words[escape_indices[0::2]] | (
        words[escape_indices[1::2]] << _HALF_BITS
    )
    for selector in np.setdiff1d(np.flatnonzero(np.bincount(selectors)), ESCAPE):
        word_indices = np.flatnonzero(selectors == selector)
        offsets = starts[word_indices]
        payload = words[word_indices]
        mask = np.uint64(2 ** int(WIDTHS[selector]) - 1)
        for slot in range(COUNTS[selector]):
            values[offsets + slot] = (
                payload >> np.uint64(slot * WIDTHS[selector])
            ) & mask
    return values
