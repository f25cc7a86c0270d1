"""Packing documents into training sequences with certified bin counts.

Each group of documents is packed by best-fit decreasing and compared with a
lower bound from dual-feasible functions (Fekete and Schepers, 2001).  A group
at its bound keeps its sequences but for the one with most room; a group above
it keeps the full ones only.  The documents let go meet in new groups and are
packed again, until one group holds what is left or most of them could not be
placed any better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.staging import staged
from streamtally.llm.token_files import checksum
from streamtally.llm.token_ids import encoder

GROUP_PIECES = 50_000   # pieces that one task packs, about
# Another round only pays if the one before placed this share of its pieces for good.
LEAST_PLACED = 0.5
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PIECE_NAMES = [c.split()[0] for c in _PIECE.split(", ")]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
_PLACED = f"{_PIECE}, sequence_id long, offset long, done boolean"


def bin_bound(lengths: np.ndarray, capacity: int) -> int:
    """Bins that pieces of these lengths need at least: the best of the bounds
    that dual-feasible functions give."""
    x = lengths[lengths > 0].astype(np.int64)
    if not len(x):
        return 0
    counts = np.bincount(x, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int(x.sum()) // capacity)
    # Sizes over capacity - e fill a bin, those under e weigh nothing.
    n, total = np.cumsum(counts), np.cumsum(counts * size)
    e = np.arange(1, capacity // 2 + 1)
    weight = (n[-1] - n[capacity - e]) * capacity + total[capacity - e] - total[e - 1]
    best = max(best, int((-(-weight // capacity)).max(initial=0)))
    # Sizes round down to a k-th of a bin, unless they are a (k+1)-th multiple.
    for k in range(1, 33):
        parts, rest = np.divmod(size * (k + 1), capacity)
        weight = np.where(rest == 0, size * k, parts * capacity)
        best = max(best, -(-int((counts * weight).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Each piece's bin and offset there, longest pieces first, each into the
    fullest bin that takes it; and the room left in every bin."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            r = length + (fitting & -fitting).bit_length() - 1
            own = with_room[r].pop()
            if not with_room[r]:
                rooms ^= 1 << r
        else:
            r, own = capacity, len(room)
            room.append(capacity)
        bins[i], offsets[i], room[own] = own, capacity - r, r - length
        with_room[r - length].append(own)
        rooms |= 1 << r - length
    return bins, offsets, room


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Every row gets a place, repeated rows too.  No pieces, no sequences.
    """
    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        round_no, group = int(key[0]), int(key[1])
        lengths = rows["length"].to_numpy(np.int64)
        bins, offsets, room = best_fit_decreasing(lengths, capacity)
        room = np.array(room)
        certified = len(room) == bin_bound(lengths, capacity)
        done = np.arange(len(room)) != room.argmax() if certified else room == 0
        return rows[columns].assign(sequence_id=(round_no << 56) + (group << 24) + bins, offset=offsets,
                                    done=done[bins] | bool(key[2]))

    columns = _PIECE_NAMES
    left, packed, round_no, n = pieces.select(*columns), [], 0, None
    while True:
        before, n = n, left.count()
        groups = -(-n // GROUP_PIECES) or 1
        last = groups == 1 or before is not None and n > (1 - LEAST_PLACED) * before
        keyed = left.withColumns({"round_no": F.lit(round_no), "last": F.lit(last),
                                  "group": F.pmod(F.xxhash64(*columns, F.lit(round_no)), F.lit(groups))})
        placed = staged(keyed.groupBy("round_no", "group", "last").applyInPandas(place, _PLACED), "packing")
        packed.append(placed.where("done").drop("done"))
        if last:
            break
        left, round_no = placed.where("not done").select(*columns), round_no + 1
    result = packed[0]
    for more in packed[1:]:
        result = result.unionByName(more)
    return result


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The token ids of every whole text with ``end_id`` behind them, cut into
    pieces of ``capacity`` where they are longer; a null text is empty."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer, keeps_space=False), np.array([end_id], np.uint32)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.encode_all(batch["text"])):
                ids = np.append(ids, end)
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(own), checksum(own)))
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), _PIECE_TYPES)], _PIECE_NAMES)

    return documents.select("doc_id", "text").mapInArrow(cut, _PIECE)


def packed_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """All documents' pieces, each with its sequence and its place there."""
    return pack(staged(token_pieces(documents, tokenizer, end_id, capacity), "pieces"), capacity)
