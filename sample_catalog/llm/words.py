"""Words of many texts at once, as positions and hashes over one flat byte array."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

# Bytes of words: ASCII letters and digits, and every byte of other characters.
WORD_BYTES = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
# Bytes between words when only white space parts them.
SPACE_BYTES = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2^64; the longest array so far is kept."""
    if base not in _powers or len(_powers[base]) < count:
        steps = np.full(max(count, 1 << 21), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans(inside: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``inside``; no run crosses one of ``cuts``."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    fresh = np.ones(len(inside), bool)
    fresh[1:] = ~inside[:-1]
    fresh[cuts[cuts < len(inside)]] = True
    last = np.ones(len(inside), bool)
    last[:-1] = fresh[1:] & inside[1:] | ~inside[1:]
    return np.flatnonzero(inside & fresh), np.flatnonzero(inside & last) + 1


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span lies."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(INVERSE, len(data) + 1)[starts])
