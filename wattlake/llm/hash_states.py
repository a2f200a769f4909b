"""SHA-256 over many short messages at once, with states that can be kept.

A hash object of the standard library can be copied but not stored.  Here a
state is eight numbers, so it fits in a table column and another task can go
on from it.  The messages are digests written as hexadecimal text: each fills
one 64-byte block, so a state between two digests is complete.  Arrays hold one
message per column.
"""

from __future__ import annotations

from math import isqrt

import numpy as np

BLOCK = 64
_PRIMES = [n for n in range(2, 312) if all(n % d for d in range(2, isqrt(n) + 1))]
# The algorithm's constants: fractional parts of the roots of the first primes.
_START = np.array([isqrt(p << 64) & 0xFFFFFFFF for p in _PRIMES[:8]], np.uint32)[:, None]
_ROUND = np.array([int(np.cbrt(np.float64(p)) * 2.0**32) & 0xFFFFFFFF for p in _PRIMES], np.uint32)
# The four hexadecimal digits of every 16-bit number, as one 32-bit number.
_DIGITS = np.frombuffer("".join(f"{n:04x}" for n in range(1 << 16)).encode(), ">u4").astype(np.uint32)


def start(count: int) -> np.ndarray:
    """The state before any input, for ``count`` messages."""
    return np.repeat(_START, count, axis=1)


def _turn(x: np.ndarray, n: int) -> np.ndarray:
    return (x >> np.uint32(n)) | (x << np.uint32(32 - n))


def _absorb(states: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    words = list(words)
    a, b, c, d, e, f, g, h = states
    for t in range(64):
        if t >= 16:
            x, y = words[t - 15], words[t - 2]
            words.append(
                words[t - 16] + words[t - 7]
                + (_turn(x, 7) ^ _turn(x, 18) ^ (x >> np.uint32(3))) + (_turn(y, 17) ^ _turn(y, 19) ^ (y >> np.uint32(10)))
            )
        new = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + (g ^ (e & (f ^ g))) + _ROUND[t] + words[t]
        old = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = new + old, a, b, c, d + new, e, f, g
    return states + np.stack((a, b, c, d, e, f, g, h))


def absorb_digest(states: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """The states after one more digest each, taken as hexadecimal text."""
    halves = (half for word in digests for half in (word >> np.uint32(16), word & np.uint32(0xFFFF)))
    return _absorb(states, [_DIGITS[half] for half in halves])


def finish(states: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """The digests of messages that end here, after ``size`` bytes."""
    count = states.shape[1]
    last = np.zeros((16, count), np.uint32)
    last[0] = 1 << 31
    last[15] = np.asarray(size) * 8
    return _absorb(states, list(last))


def to_bytes(states: np.ndarray) -> np.ndarray:
    """States or digests as rows of 32 bytes."""
    return np.ascontiguousarray(states.T).astype(">u4").view(np.uint8).reshape(-1, 32)


def from_bytes(data: bytes | np.ndarray) -> np.ndarray:
    """Columns of eight numbers from 32 bytes each."""
    return np.ascontiguousarray(np.frombuffer(data, ">u4").astype(np.uint32).reshape(-1, 8).T)
