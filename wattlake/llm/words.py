"""Words, word hashes and word shingles of whole texts, on numpy arrays.

Texts are handled as UTF-8 bytes, so offsets here are byte offsets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_FACTOR = np.array([0x9E3779B97F4A7C15], np.uint64)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_S30, _S27, _S31 = np.uint64(30), np.uint64(27), np.uint64(31)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_LONG = 64

# Which bytes belong to a word, for the two kinds of words in use.
NOT_SPACE = bytes(b != 32 and not 9 <= b <= 13 for b in range(256))
ALPHANUMERIC = bytes(b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 for b in range(256))


class Words(NamedTuple):
    """The words of one text: where each starts and ends, and its hash."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> _S30)) * _M1
    x = (x ^ (x >> _S27)) * _M2
    return x ^ (x >> _S31)


def lower_bytes(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z in lower case; null gives none."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER) if text else b""


def find_words(data: bytes, kind: bytes = NOT_SPACE) -> Words:
    """Every maximal run of word bytes, hashed eight bytes at a time."""
    padded = np.frombuffer(data + bytes(9), np.uint8)
    inside = np.frombuffer(data.translate(kind) + bytes(9), np.bool_)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    eights = np.ndarray((len(padded) - 7,), np.uint64, buffer=padded, strides=(1,))
    sizes = ends - starts
    hashes = mix((eights[starts] & _KEEP[np.minimum(sizes, 8)]) + sizes.astype(np.uint64) * _FACTOR)
    more, done = np.flatnonzero((sizes > 8) & (sizes <= _LONG)), 8
    while len(more):
        part = eights[starts[more] + done] & _KEEP[np.minimum(sizes[more] - done, 8)]
        hashes[more] = mix(hashes[more] * _FACTOR + part)
        done += 8
        more = more[sizes[more] > done]
    for i in np.flatnonzero(sizes > _LONG):
        hashes[i] = xxh3_64_intdigest(data[starts[i]:ends[i]])
    return Words(starts, ends, hashes)


def shingle_sequence(hashes: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of ``width`` words, in order; a shorter, non-empty
    text is one shingle."""
    n = len(hashes)
    if n == 0:
        return hashes
    take = min(width, n)
    total = np.full(n - take + 1, take, np.uint64)
    factor = _FACTOR
    for k in range(take):
        total += hashes[k:n - take + 1 + k] * factor
        factor = factor * _FACTOR
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct shingle hashes of a whole text."""
    return distinct(shingle_sequence(find_words(lower_bytes(text)).hashes, width))


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit key that equal sets share."""
    total = mix(shingles + _FACTOR).sum(dtype=np.uint64) if len(shingles) else 0
    return int(mix(np.array([total], np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def common(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted distinct arrays share."""
    if not len(a) or not len(b):
        return 0
    both = np.sort(np.concatenate((a, b)), kind="stable")
    return int((both[1:] == both[:-1]).sum())
