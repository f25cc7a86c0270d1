"""Token ids of whole texts, encoded once per distinct word.

The tokenizers split a text at white space before they merge anything, so the
ids of a text are the ids of its words in order.  Encoding each distinct word
once and looking the rest up is exact and several times faster than encoding
every text from scratch.  The lookup tables have a bound, so memory stays flat
however many words a corpus has.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_TYPE = np.dtype(np.uint32)

_BYTES = np.arange(256)
_IS_LETTER = (_BYTES | 32 >= ord("a")) & (_BYTES | 32 <= ord("z"))
_IS_MARK = np.isin(_BYTES, list(b'!"#$%&()*+,-./:;<=>?@[]^_`{|}~'))
# Bytes that surely begin a word when they follow a space.  White space beyond
# ASCII begins with one of the four left out.
_BEGINS_WORD = (_BYTES > 32) & ~np.isin(_BYTES, [0x7F, 0xC2, 0xE1, 0xE2, 0xE3])
_LETTER, _MARK, _BEGIN = 1, 2, 4
_KINDS = (_IS_LETTER * _LETTER + _IS_MARK * _MARK + _BEGINS_WORD * _BEGIN).astype(np.uint8).tobytes()

# Latin letters need no normalizing or splitting.
_PLAIN_WORD = "^ ?[A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff]+$"

# Byte-level vocabularies write printable bytes as themselves and number the
# others from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
# A line feed stays one, to part words.
_BYTE_LETTERS = "".join(chr(b if b in _PRINTABLE or b == 10 else 256 + _OTHERS.index(b)) for b in range(256))

# Words kept per worker; a ``WordTable`` has a recent and an older table of this many each.
MAX_KNOWN_WORDS = 500_000
MAX_KNOWN_CHARS = 64
# Text encoded at a time, which bounds the arrays beside it.
SLICE_BYTES = 16_000_000


class WordTable(dict):
    """Ids of texts by their words.  Subclasses say how a text splits into
    words that do not affect each other's ids, and encode one word."""

    def __init__(self, words: re.Pattern, *made_from):
        """``made_from`` are the arguments of the subclass."""
        super().__init__()
        self._words, self._made_from = words, made_from
        self._older: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        """Another process reads the file itself."""
        return type(self), self._made_from

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one whole text as unsigned 32-bit integers; none for a null or empty text."""
        if len(self) > MAX_KNOWN_WORDS:
            self._older = dict(self)
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, self._words.findall(text or ""))), ID_TYPE)

    def __missing__(self, word: str) -> bytes:
        """Encodes a new word; words met again move to the recent table."""
        ids = self._older.get(word) or self._encode_word(word)
        if len(word) <= MAX_KNOWN_CHARS:
            self[word] = ids
        return ids

    def _encode_word(self, word: str) -> bytes:
        raise NotImplementedError


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cuts texts before the spaces that begin a word and between letters and
    marks.  Returns the words of all texts in a row, and where each text begins
    and the last one ends there."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first, size = int(bounds[0]), int(bounds[-1] - bounds[0])
    if not size:
        return pa.array([], pa.large_string()).dictionary_encode(), np.zeros(len(texts) + 1, np.int64)
    bounds, text = bounds - first, np.frombuffer(data, np.uint8, size, first)
    kinds = np.frombuffer(text.tobytes().translate(_KINDS), np.uint8)
    begins = text == 32
    begins[:-1] &= kinds[1:] & _BEGIN != 0
    begins[bounds[1:] - 1] = False  # what follows is another text
    letter, mark = kinds & _LETTER != 0, kinds & _MARK != 0
    begins[1:] |= mark[:-1] & letter[1:]
    letter[1:] |= (text[:-1] == 0xC3) & (text[1:] != 0x97) & (text[1:] != 0xB7)  # U+00C0 to U+00FF
    begins[1:] |= letter[:-1] & mark[1:]
    begins[bounds[bounds < size]] = True
    starts = np.append(np.flatnonzero(begins), size)
    words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(text)])
    return words.dictionary_encode(), np.searchsorted(starts, bounds)


class WordwiseEncoder:
    """Encodes texts with a ``tokenizers`` file; special-token strings in a
    text are ordinary text, so no text can end a document."""

    def __init__(self, path: str, keeps_space: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._keeps_space = keeps_space
        # The same merges for words that are split and written in byte letters already.
        self._merges = Tokenizer(self._tokenizer.model)
        self._merges.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        suffix = self._tokenizer.model.end_of_word_suffix or ""
        vocabulary = self._tokenizer.get_vocab()
        self._n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self._n_bytes[i] = len(token.removesuffix(suffix))

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one whole text as unsigned 32-bit integers; none for a null or empty text."""
        return next(self.encode_all(pa.array([text], pa.large_string())))

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, as ``encode`` gives them."""
        sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        at = 0
        while at < len(texts):
            done = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
            yield from self._encode_slice(texts[at:end])
            at = end

    def _encode_slice(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words, bounds = _words(texts)
        ids, sizes = self._encode_words(words.dictionary)
        word = words.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[word]))
        ids = _take_runs(ids, (np.cumsum(sizes) - sizes)[word], sizes[word])
        bounds = ends[bounds].tolist()
        return (ids[a:b] for a, b in zip(bounds, bounds[1:]))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        plain = pc.match_substring_regex(words, _PLAIN_WORD)
        others = self._tokenizer.encode_batch_fast(words.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)
        others = [encoding.ids for encoding in others]
        ids, plain_sizes = self._merge(words.filter(plain))
        plain = plain.to_numpy(zero_copy_only=False)
        sizes = np.empty(len(words), np.int64)
        sizes[plain], sizes[~plain] = plain_sizes, [*map(len, others)]
        starts = np.empty(len(words), np.int64)
        starts[plain], starts[~plain] = np.cumsum(sizes[plain]), len(ids) + np.cumsum(sizes[~plain])
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(others), ID_TYPE)])
        return _take_runs(ids, starts - sizes, sizes), sizes

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for plain words, by the merges alone.  As tokens stand for
        all bytes in order, their lengths tell where each word ends."""
        if not self._keeps_space:
            words = pc.utf8_lower(pc.utf8_ltrim(words, " "))
        lines = "\n".join(words.to_numpy(zero_copy_only=False)).encode()
        letters = codecs.charmap_decode(lines, "strict", _BYTE_LETTERS)[0]
        ids = np.array(self._merges.encode_batch_fast([letters], add_special_tokens=False)[0].ids, ID_TYPE)
        ends = np.cumsum(pc.binary_length(words).to_numpy(), dtype=np.int64)
        return ids, np.diff(np.searchsorted(np.cumsum(self._n_bytes[ids]), ends) + 1, prepend=0)


def _take_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``starts``, in a row."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]


_encoders: dict[tuple[str, bool], WordwiseEncoder] = {}


def encoder(path: str, keeps_space: bool) -> WordwiseEncoder:
    """The worker's encoder for a tokenizer file, loaded once per process."""
    key = (path, keeps_space)
    if key not in _encoders:
        _encoders[key] = WordwiseEncoder(path, keeps_space)
    return _encoders[key]
