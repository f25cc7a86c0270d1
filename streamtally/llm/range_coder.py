"""Adaptive context-mixing range coder for token ids.

Ids are cut into blocks that start from the same fresh state and carry a
checksum, so damage to one block leaves the others readable.  Only the table of
how often each id occurs is shared; a bundle is lost with it.  The blocks of a
bundle are coded side by side: every step codes the next id of all blocks.

Three predictions are mixed into one probability for each id.  The order-2 and
order-1 predictions name the id that last followed the same two ids, or the
same one, and weigh as much as such predictions have proved right in the block;
order 0 spreads the rest by how often each id occurs in the bundle, which a
table behind the blocks tells.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
TOTAL = 28                              # bits of a probability
_MIXED = (1 << TOTAL) - (1 << TOTAL - 3)  # most that orders 1 and 2 may claim
_SHARES = 1 << 20                       # what order 0 divides among the ids
_CONTEXTS = 8                           # bits of a context's slot

# Hashing of contexts to slots, modulo 2^32.
_SPREAD, _SECOND, _SLOT_SHIFT = np.uint32(0x9E3779B1), np.uint32(0x3D4D51CB), np.uint32(32 - _CONTEXTS)

_U = np.uint64
_WORD = _U(32)
_LOW_WORD = _U(2**32 - 1)


class _Model:
    """The mixed distribution of the next id of every block.

    Row 0 of the arrays belongs to order 1, row 1 to order 2.  A context's slot
    holds the id that last followed it and its run of hits (0 to 3), which
    tells how far to trust it."""

    def __init__(self, blocks: int, shares: np.ndarray):
        self._below = np.append(0, np.cumsum(shares, dtype=np.int64))
        self._shares = shares.astype(np.int64)
        self._whole = int(self._below[-1])
        each = np.arange(2 * blocks).reshape(2, blocks)
        # Slots of the same context lie together: frequent ones stay in the processor's cache.
        self._slots = np.zeros(2 * blocks << _CONTEXTS, np.uint32)
        self._first_slot, self._row = each, 2 * blocks
        self._hit_rate = np.full(2 * blocks * 4, 1 << 12, np.int64)     # of 2^16
        self._first_rate = each * 4
        self._context = np.zeros((2, blocks), np.uint32)

    def predict(self) -> None:
        self._at = (self._context * _SPREAD >> _SLOT_SHIFT) * self._row + self._first_slot
        slot = self._slots[self._at].astype(np.int64)
        self._run = slot & 3
        self._ids = slot >> 2
        self._rate_at = self._first_rate + self._run
        self._rate = self._hit_rate[self._rate_at]
        mass2 = self._rate[1] * _MIXED >> 16
        mass1 = self._rate[0] * (_MIXED - mass2) >> 16
        self._mass = mass1, mass2
        self._unit = ((1 << TOTAL) - mass1 - mass2) // self._whole

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each id's probability starts, and its size."""
        below, size = self._unit * self._below[ids], self._unit * self._shares[ids]
        self._hit = self._ids == ids
        for named, hit, mass in zip(self._ids, self._hit, self._mass):
            below += mass * (named < ids)
            size += mass * hit
        return below, size

    def index(self) -> None:
        """Prepares ``find``: the id that each share of order 0 belongs to."""
        self._owner = np.repeat(np.arange(len(self._shares), dtype=np.int32), self._shares)

    def find(self, value: np.ndarray) -> np.ndarray:
        """The id whose interval holds each value; of damaged codes, any id."""
        (id1, id2), (mass1, mass2) = self._ids, self._mass
        # Taking out what orders 2 and 1 add to their ids leaves order 0.
        start1, start2 = self._unit * self._below[self._ids]
        value = value - np.minimum(np.maximum(value - start2 - mass1 * (id1 < id2), 0), mass2)
        value -= np.minimum(np.maximum(value - start1, 0), mass1)
        return self._owner[np.minimum(value / self._unit, self._whole - 1).astype(np.int64)].astype(np.int64)

    def learn(self, ids: np.ndarray) -> None:
        """Takes in the ids last given to ``interval``."""
        self._hit_rate[self._rate_at] = self._rate + ((self._hit * 65000 + 64 - self._rate) >> 4)
        self._slots[self._at] = ids << 2 | np.minimum(self._run + 1, 3) * self._hit
        last = ids.astype(np.uint32)
        self._context[1] = self._context[0] * _SECOND + last
        self._context[0] = last


class _Interval:
    """The coder's interval of every block.  Below 2^32 its first word is
    settled, after cutting it at a word's border if need be, and moves out."""

    def __init__(self, blocks: int):
        self.low = np.zeros(blocks, _U)
        self.size = np.full(blocks, 2**64 - 1, _U)

    def narrow(self, below: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Narrow to the given share; returns the blocks whose first word is due."""
        part = self.size >> _U(TOTAL)
        self.low += part * below.view(_U)
        self.size = part * size.view(_U)
        due = np.flatnonzero(self.size <= _LOW_WORD)
        low, left = self.low[due], self.size[due]
        crosses = (low ^ (low + left - _U(1))) > _LOW_WORD
        self.size[due] = np.where(crosses, (~low + _U(1)) & _LOW_WORD, left)
        return due

    def shift(self, due: np.ndarray) -> None:
        self.low[due] <<= _WORD
        self.size[due] <<= _WORD


def _shares(ids: np.ndarray, vocabulary: int) -> np.ndarray:
    """Each id's share of order 0: at least 1 if it occurs, else 0."""
    counts = np.bincount(ids, minlength=vocabulary)
    return np.where(counts, 1 + counts * _SHARES // len(ids), 0).astype("<u4")


def _checksums(ids: np.ndarray) -> list[int]:
    stored = ids.astype("<u4")
    return [zlib.crc32(stored[at:at + BLOCK_IDS]) for at in range(0, len(ids), BLOCK_IDS)]


def encode(ids: np.ndarray, vocabulary: int) -> tuple[bytes, list[int], list[int]]:
    """Codes ids below ``vocabulary``: the blocks' bytes in a row and the table
    of shares, the number of 32-bit words of each block, and the checksum of
    each block's ids."""
    if not len(ids):
        return b"", [], []
    steps, blocks = min(len(ids), BLOCK_IDS), -(-len(ids) // BLOCK_IDS)
    rows = np.zeros(blocks * steps, np.uint32)  # the last block is filled up with zeros
    rows[:len(ids)] = ids
    rows = np.ascontiguousarray(rows.reshape(blocks, steps).T)
    shares = _shares(rows.ravel(), vocabulary)
    model, interval = _Model(blocks, shares), _Interval(blocks)
    words, used = np.zeros((blocks, steps + 2), "<u4"), np.zeros(blocks, np.int64)
    for row in rows:
        row = row.astype(np.int64)
        model.predict()
        due = interval.narrow(*model.interval(row))
        words[due, used[due]] = interval.low[due] >> _WORD
        used[due] += 1
        interval.shift(due)
        model.learn(row)
    every = np.arange(blocks)
    words[every, used], words[every, used + 1] = interval.low >> _WORD, interval.low & _LOW_WORD
    sizes = (used + 2).tolist()
    coded = [words[i, :n].tobytes() for i, n in enumerate(sizes)]
    return b"".join([*coded, zlib.compress(shares.tobytes())]), sizes, _checksums(ids)


def decode(code: bytes, sizes: list[int], checksums: list[int], n_ids: int,
           vocabulary: int) -> tuple[np.ndarray, list[int]]:
    """The ids of ``encode``, and the damaged blocks: those whose ids differ
    from their checksum."""
    if not n_ids:
        return np.zeros(0, np.uint32), []
    steps, blocks = min(n_ids, BLOCK_IDS), len(sizes)
    words, at = np.zeros((blocks, steps + 2), "<u4"), 0
    stored = np.frombuffer(code, "<u4", sum(sizes))
    try:
        shares = np.frombuffer(zlib.decompress(code[stored.nbytes:]), "<u4", vocabulary)
    except zlib.error as error:
        raise ValueError("damaged table of shares") from error
    for i, size in enumerate(sizes):
        words[i, :size] = stored[at:at + size]
        at += size
    model, interval = _Model(blocks, shares), _Interval(blocks)
    model.index()
    value, used = words[:, 0].astype(_U) << _WORD | words[:, 1], np.full(blocks, 2)
    rows = np.zeros((steps, blocks), np.uint32)
    for row in rows:
        model.predict()
        ids = model.find(((value - interval.low) // (interval.size >> _U(TOTAL))).astype(np.int64))
        due = interval.narrow(*model.interval(ids))
        value[due] = value[due] << _WORD | words[due, np.minimum(used[due], steps + 1)]
        used[due] += 1
        interval.shift(due)
        model.learn(ids)
        row[:] = ids
    ids = rows.T.ravel()[:n_ids]
    return ids, [i for i, (a, b) in enumerate(zip(_checksums(ids), checksums, strict=True)) if a != b]
