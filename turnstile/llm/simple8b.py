"""Simple-8b coding of whole numbers into 64-bit words.

The upper four bits of a word select how many numbers it holds and how wide
they are; the other 60 bits hold the numbers, the first lowest. A number of
more than 60 bits is preceded by an escape word with its upper bits.
"""

from __future__ import annotations

import numpy as np

#: Selector: (numbers in the word, bits of each). Selector 0 is unused.
LAYOUTS = {1: (60, 1), 2: (30, 2), 3: (20, 3), 4: (15, 4), 5: (12, 5), 6: (10, 6), 7: (8, 7), 8: (7, 8), 9: (6, 10),
           10: (5, 12), 11: (4, 15), 12: (3, 20), 13: (2, 30), 14: (1, 60)}
ESCAPE = 15
PAYLOAD = 60
COUNTS = np.array([LAYOUTS.get(s, (0, 0))[0] for s in range(16)])


def encode(values: np.ndarray) -> np.ndarray:
    """Words that hold the values, each with as many as fit."""
    values = values.astype(np.uint64)
    n = len(values)
    low, high = values & np.uint64((1 << PAYLOAD) - 1), values >> np.uint64(PAYLOAD)
    chosen = np.full(n, 14, np.uint8)
    places = np.arange(n)
    for selector in range(13, 0, -1):
        count, width = LAYOUTS[selector]
        too_wide = np.where(values >> np.uint64(width) != 0, places, n)
        next_wide = np.minimum.accumulate(too_wide[::-1])[::-1]
        fits = (next_wide - places >= count) & (places + count <= n)
        if not fits.any():
            break  # narrower numbers, more of them, fit nowhere either
        chosen[fits] = selector
    jumps, starts, at = COUNTS[chosen].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += jumps[at]
    starts = np.array(starts, np.int64)
    selectors = chosen[starts]
    words = selectors.astype(np.uint64) << np.uint64(PAYLOAD)
    for selector in np.unique(selectors):
        count, width = LAYOUTS[int(selector)]
        mine = np.flatnonzero(selectors == selector)
        for k in range(count):
            words[mine] |= low[starts[mine] + k] << np.uint64(k * width)
    escaped = np.flatnonzero(high[starts])
    return np.insert(words, escaped, high[starts[escaped]] | np.uint64(ESCAPE << PAYLOAD))


def decode(words: np.ndarray) -> np.ndarray:
    """The values that ``encode`` was given."""
    selectors = (words >> np.uint64(PAYLOAD)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    starts = ends - COUNTS[selectors]
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors[selectors != ESCAPE]):
        count, width = LAYOUTS[int(selector)]
        mine = np.flatnonzero(selectors == selector)
        for k in range(count):
            out[starts[mine] + k] = words[mine] >> np.uint64(k * width) & np.uint64((1 << width) - 1)
    escapes = np.flatnonzero(selectors == ESCAPE)
    out[starts[escapes]] |= words[escapes] << np.uint64(PAYLOAD)
    return out
