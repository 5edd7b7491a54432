"""Sort the suffixes of many strings at once, column by column.

All strings of a collection are aligned and read from right to left. Each round
inserts one symbol per string: the symbols before the suffixes sorted so far are
the collection's Burrows-Wheeler column, and a stable sort by that column gives
the order of the suffixes that are one symbol longer. The common prefix of two
neighbours grows by one if both got the same symbol, from the least common
prefix between their old places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Stands where a string has no symbol; it is equal to nothing, itself included.
NO_SYMBOL = 256


def columns(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each column of ``symbols`` (strings x columns, NO_SYMBOL as filler), from the last to the first:
    the column, the strings in the order of their suffixes from there, and the
    common prefix of each suffix with the one before it."""
    order = np.arange(len(symbols))
    common = np.zeros(len(symbols), np.int32)
    for column in range(symbols.shape[1] - 1, -1, -1):
        inserted = symbols[order, column]
        moved = np.argsort(inserted, kind="stable")
        grown = np.zeros_like(common)
        ends = np.append(np.flatnonzero(np.diff(inserted[moved])) + 1, len(moved))
        start = 0
        for end in ends:
            places = moved[start:end]
            if len(places) > 1 and inserted[places[0]] != NO_SYMBOL:
                between = common[: places[-1] + 1]
                grown[start + 1 : end] = np.minimum.reduceat(between, places[:-1] + 1) + 1
            start = end
        order, common = order[moved], grown
        yield column, order, common
