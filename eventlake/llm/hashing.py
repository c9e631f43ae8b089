"""Vectorized hashes of byte ranges."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


def range_hashes(codes: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """64-bit hashes of codes[start:end] for many ranges; equal bytes give equal hashes."""
    up, down = powers(1 << max(16, int(len(codes)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[:len(codes)], dtype=np.uint64)])
    return mixed((sums[end] - sums[start]) * down[:len(sums)][start])
