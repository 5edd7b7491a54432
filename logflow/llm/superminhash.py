"""SuperMinHash signatures of word-shingle sets, vectorised over one set at a time.

Every element ranks all slots of the signature by a random permutation of its
own. In round j each element offers its j-th slot a value between j and j + 1,
and a slot keeps the least offer. Because an element's offers for the slots are
spread over the rounds, they are negatively correlated and estimate similarity
with less variance than independent hashes. Once every slot holds a value below
j + 1, later rounds cannot change any, so large sets end after a few rounds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

SHINGLE_WORDS = 5
EMPTY_SLOT = np.uint64(2**64 - 1)

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xD6E8FEB86659FD93)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (a bijection)."""
    x = (x ^ (x >> _HALF)) * _ODD
    x = (x ^ (x >> _HALF)) * _ODD
    return x ^ (x >> _HALF)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles of a text, A-Z taken as a-z.

    A text of fewer words has its whole sequence as one; one without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(SHINGLE_WORDS, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        rolled = mixed(rolled + hashes[k : len(hashes) - width + 1 + k])
    return np.unique(rolled)


def signature(elements: np.ndarray, slots: int) -> np.ndarray:
    """The SuperMinHash of a set of 64-bit hashes: ``slots`` values, round in the high half."""
    least = np.full(slots, EMPTY_SLOT)
    rows = np.arange(len(elements))
    ranking = np.tile(np.arange(slots, dtype=np.int16), (len(elements), 1))
    for j in range(slots if len(elements) else 0):
        drawn = mixed(elements + np.uint64(j + 1) * _GOLDEN)
        other = j + ((drawn & _LOW) % np.uint64(slots - j)).astype(np.int64)
        slot = ranking[rows, other]
        ranking[rows, other] = ranking[:, j]
        np.minimum.at(least, slot, np.uint64(j << 32) | (drawn >> _HALF))
        if least.max() < (j + 1) << 32:
            break
    return least


def band_keys(values: np.ndarray, band_rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``band_rows`` neighbouring slots."""
    bands = values.reshape(-1, band_rows)
    keys = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        keys = mixed(keys + column)
    return keys
