"""SentencePiece ids of whole texts in one pass, and their inverse.

An automaton over all pieces (Aho and Corasick, 1975) reads a word once and names,
at each position, the pieces that end there.  One of them ends the best
segmentation up to that position, found from the best ones before it.

The pieces' scores are ranks: the vocabulary was made by joining neighbours, the
best rank first, and texts must be cut the same way.  The best segmentation thus
isn't the one with the highest sum.  It is the only one in which no two
neighbours would have been joined across their border before they were complete.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from streamtally.llm.token_ids import WordTable

SPACE = "▁"  # how pieces write a space
_ROWS = 500   # whose ids a worker holds at a time
# No piece goes on after a word's end, so words don't affect each other.
_WORDS = re.compile(" *[^ ]+| +")


class SubwordModel(WordTable):
    """A vocabulary file with byte fallback, for encoding and decoding."""

    def __init__(self, path: str):
        super().__init__(_WORDS, path)
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        with open(path, "rb") as file:
            pieces = ModelProto.FromString(file.read()).pieces
        kinds = ModelProto.SentencePiece
        self._bytes, self._byte_ids = [b""] * len(pieces), [0] * 256
        self._rank: dict[str, float] = {}
        for i, piece in enumerate(pieces):
            if piece.type == kinds.BYTE:
                value = int(piece.piece[1:-1], 16)
                self._byte_ids[value], self._bytes[i] = i, bytes([value])
            elif piece.type == kinds.NORMAL:
                self._bytes[i] = piece.piece.replace(SPACE, " ").encode()
                self._rank[piece.piece] = -piece.score
        self._halves = {p: self._last_join(p) for p in self._rank}
        self._pieces = ahocorasick.Automaton()
        for i, piece in enumerate(pieces):
            if self._halves.get(piece.piece) is not None:
                self._pieces.add_word(piece.piece, (i, piece.piece))
        self._pieces.make_automaton()
        self._apart = lru_cache(1 << 18)(self._stay_apart)

    def _last_join(self, piece: str) -> tuple[str, ...] | None:
        """The two parts that a piece is joined from last; none for a character.
        Null if joining its characters by rank ends in several parts."""
        parts, halves = list(piece), ()
        while len(parts) > 1:
            rank, at = min((self._rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == np.inf:
                return None
            halves = parts[at], parts[at + 1]
            parts[at:at + 2] = ["".join(halves)]
        return halves

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two neighbours are never joined across their border.

        Takes both apart again, the latest join first.  Parts that met at the
        border were joined if that came before what became of them instead; of
        equal ranks the one further left comes first."""
        before = (np.inf, 0)
        while True:
            if (self._rank.get(left + right, np.inf), 1) < before:
                return False
            a, b = self._halves[left], self._halves[right]
            joins = [(self._rank[left], 0)] * bool(a) + [(self._rank[right], 2)] * bool(b)
            if not joins:
                return True
            before = max(joins)
            if before[1] == 0:
                left = a[1]
            else:
                right = b[0]

    def _encode_word(self, word: str) -> bytes:
        """Ids of one word with the spaces before it.  Characters without a
        piece go to their bytes, and so does the mark for spaces where the text
        itself has it: the library would make it a space."""
        marked = word.replace(SPACE, "\0").replace(" ", SPACE)
        # For each position the piece that ends the best segmentation up to it.
        best: list[tuple[int, str] | None] = [None] * (len(marked) + 1)
        for end, (i, piece) in self._pieces.iter(marked):
            if best[end + 1] is None:
                last = best[end + 1 - len(piece)]
                if last is None and self._covers(marked, end - len(piece)) or last and self._apart(last[1], piece):
                    best[end + 1] = i, piece
        ids, at = [], len(marked)
        while at:
            if best[at]:
                ids.append(best[at][0])
                at -= len(best[at][1])
            else:
                at -= 1
                ids += [self._byte_ids[b] for b in reversed(word[at].encode())]
        return array("I", reversed(ids)).tobytes()

    def _covers(self, marked: str, at: int) -> bool:
        """Whether a segmentation can start behind a position: at the word's
        start or after a character without a piece."""
        return at < 0 or self._halves.get(marked[at]) is None

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one whole text with a space put before it; a null or
        empty text has none."""
        return super().encode(" " + text if text else text)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space put before its first word."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist()))[1:].decode(errors="replace")


_models: dict[str, SubwordModel] = {}


def model(path: str) -> SubwordModel:
    """The worker's model of a vocabulary file, loaded once per process."""
    if path not in _models:
        _models[path] = SubwordModel(path)
    return _models[path]


def encoded(documents: DataFrame, vocabulary: str) -> DataFrame:
    """The ids of every whole text, and the CRC-32 of the text decoded from
    them next to that of the text itself.  A null text has no ids.  Rows that
    repeat an id are texts of their own, and an empty table gives no rows."""
    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = model(vocabulary)
        for batch in (b[k:k + _ROWS] for b in batches for k in range(0, len(b), _ROWS)):
            ids = [pieces.encode(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "ids": [i.astype(np.int32) for i in ids],
                "n_ids": [len(i) for i in ids],
                "decoded_crc32": [zlib.crc32(pieces.decode(i).encode()) for i in ids],
                "text_crc32": [zlib.crc32((t or "").encode()) for t in batch["text"]]})

    return documents.select("doc_id", "text").mapInPandas(
        code, "doc_id long, ids array<int>, n_ids long, decoded_crc32 long, text_crc32 long")
