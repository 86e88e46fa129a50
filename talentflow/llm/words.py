"""Hashes of all words in a batch of texts, computed over the bytes at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_random = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
#: A number for each byte; capitals A-Z count as small letters in the second table.
EXACT = _random
FOLDED = _random.copy()
FOLDED[65:91] = _random[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=12)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    one = np.ones(1, np.uint64)
    return tuple(np.concatenate([one, np.cumprod(np.full(size, b, np.uint64))]) for b in (BASE, INVERSE))


def mix(key: np.ndarray) -> np.ndarray:
    """Spread a key over all 64 bits."""
    key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def spans_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = EXACT) -> np.ndarray:
    """Hashes of ``data[start:end]`` for many spans; equal bytes hash alike anywhere."""
    up, down = powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: list[str], table: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, text)``: one entry per word, split at ASCII white space."""
    parts = [t.encode() for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    bounds = 1 + np.cumsum([len(p) + 1 for p in parts])
    return spans_hash(data, starts, ends, table), np.searchsorted(bounds, starts, "right")
