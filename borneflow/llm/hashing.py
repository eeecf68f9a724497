"""Vectorised hashes of the words and byte windows of many texts at once.

Texts are laid end to end in one byte array. Sums of powers of an odd number,
modulo 2**64, give the hash of any stretch from two running sums.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (the finaliser
    of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all whitespace-separated words, and the number of words of
    each text."""
    raw = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[raw].view(np.int8)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    sums = np.cumsum(_BYTE[raw] * _powers(_BASE, len(raw)), dtype=np.uint64)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * _powers(_INVERSE, len(raw))[starts])
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, begins))


def shingle_hashes(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, text by text, and how many each
    text has. A shorter text with words is one shingle."""
    words, sizes = word_hashes(texts)
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)
    left = ends[owner] - np.arange(len(words))
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        total = mix(total + np.where(k < left, padded[k : k + len(words)], np.uint64(k + 1)))
    first = np.arange(len(words)) == (ends - sizes)[owner]
    keep = (left >= width) | first
    return total[keep], np.bincount(owner[keep], minlength=len(sizes))


def window_hashes(raw: np.ndarray, width: int) -> np.ndarray:
    """Hash of every stretch of ``width`` bytes, by its start."""
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[raw] * _powers(_BASE, len(raw)), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * _powers(_INVERSE, len(raw))[: len(raw) - width + 1])
