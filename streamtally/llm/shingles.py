"""Hashed word shingles of many texts at once.

Words are lower-cased in A-Z and split at ASCII white space, so whole batches
of texts are handled as one array of bytes.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
_BATCH = 1 << 22  # bytes of text hashed at a time; a longer text is hashed alone

_draw = np.random.default_rng(20210)
_BYTE = _draw.integers(0, 2**63, 256, dtype=_U) * _U(2) + _U(1)
_PLACE = _draw.integers(0, 2**63, 16, dtype=_U) * _U(2) + _U(1)  # of a word in its shingle
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 2**64)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    x = (x ^ x >> _U(32)) * _U(0xD6E8FEB86659FD93)
    x = (x ^ x >> _U(32)) * _U(0xD6E8FEB86659FD93)
    return x ^ x >> _U(32)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, _U)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _hashed(texts: list[bytes], size: int) -> list[np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(texts).lower() + b" ", np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is a polynomial of its bytes, taken from running sums and
    # shifted back to the word's own start.
    sums = np.cumsum(np.append(_U(0), _BYTE[data] * _powers(_BASE, len(data))))
    words = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts] + (ends - starts).astype(_U))
    first = np.searchsorted(starts, 1 + np.cumsum([0, *(len(t) + 1 for t in texts)]))
    n = max(len(words) - size + 1, 0)
    runs = np.zeros(n, _U)
    for k in range(size):
        runs += words[k:k + n] * _PLACE[k]
    runs, found = mix(runs), []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            found.append(runs[a:b - size + 1])
        elif b > a:  # fewer words than a shingle has: all of them are one
            found.append(mix((words[a:b] * _PLACE[:b - a]).sum(keepdims=True) + _U(b - a)))
        else:
            found.append(runs[:0])
    return found


def shingles(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The hashes of each text's runs of ``size`` words, in order and with
    repeats; of a shorter text, one for all its words, if it has any."""
    found, held, n = [], [], 0
    for text in texts:
        if held and n + len(text) > _BATCH:
            found += _hashed(held, size)
            held, n = [], 0
        held.append(text)
        n += len(text)
    return found + (_hashed(held, size) if held else [])
