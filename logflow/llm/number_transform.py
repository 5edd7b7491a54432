"""Exact integer convolution: sums of squared differences by a number-theoretic transform.

The transform is a Fourier transform over the integers modulo a prime, so nothing
is rounded. Rows of a matrix are transformed side by side.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# A prime with roots of unity for every power of two up to 2**23, and a generator of its units.
PRIME, GENERATOR = 998_244_353, 3
MAX_SIZE = 2**23


def powers(base: int, n: int, modulus: int = PRIME) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo ``modulus``."""
    found = np.ones(1, np.int64)
    while len(found) < n:
        found = np.concatenate([found, found * pow(base, len(found), modulus) % modulus])
    return found[:n]


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    return powers(pow(root, -1, PRIME) if inverse else root, half)


def transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, whose length is a power of two. Places are in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % PRIME, (a - b) * _roots(half, False) % PRIME], axis=2)
        half //= 2
    return rows.reshape(len(rows), -1)


def inverse(rows: np.ndarray) -> np.ndarray:
    """The rows whose ``transform`` is given."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % PRIME
        rows = np.stack([(a + b) % PRIME, (a - b) % PRIME], axis=2)
        half *= 2
    return rows.reshape(len(rows), -1) * pow(size, -1, PRIME) % PRIME


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each row, the sum of squared differences between the block and every stretch
    of its window that is as long, modulo ``PRIME``.

    It is 0 where a stretch equals the block; a chance 0 elsewhere has odds of one in ``PRIME``.
    """
    length, width = blocks.shape[1], windows.shape[1]
    size = 1 << (width - 1).bit_length()
    padded = np.zeros((2, len(blocks), size), np.int64)
    padded[0, :, :length], padded[1, :, :width] = blocks[:, ::-1], windows
    products = inverse(transform(padded[0]) * transform(padded[1]) % PRIME)[:, length - 1 : width]
    sums = np.cumsum(np.pad(windows * windows % PRIME, ((0, 0), (1, 0))), axis=1)
    own = (blocks * blocks % PRIME).sum(axis=1, keepdims=True)
    return (own + sums[:, length:] - sums[:, :-length] - 2 * products) % PRIME
