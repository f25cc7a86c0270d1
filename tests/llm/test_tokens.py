"""Token ids, coded files, packing and subwords against plain versions."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from streamtally.llm import packing, range_coder, subwords, token_files, token_ids
from streamtally.llm.token_ids import WordwiseEncoder, encoder

# Made up for the test: odd white space, marks, scripts and special-token text.
TEXTS = [None, "", " ", "\n", " a  b\n\n c\t\td  ", "don't  I'll \x1c a\x85b x", "Σας ΟΔΟΣ. é ﬁ",
         "a<|endoftext|> b", "你好 世界", "x" * 100 + " y.", "The cat. The ▁ cat, the cat!", "naïve café? "]
SCHEMA = "doc_id long, text string"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_ids_by_word_equal_ids_of_whole_texts(name, keeps_space):
    library = Tokenizer.from_file(path(name))
    library.encode_special_tokens = True
    for text in TEXTS:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert encoder(path(name), keeps_space).encode(text).tolist() == want, text


@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_words_of_many_texts_are_encoded_together(name, keeps_space, monkeypatch):
    library, words, calls = Tokenizer.from_file(path(name)), WordwiseEncoder(path(name), keeps_space), []
    library.encode_special_tokens = True

    class Counted:
        def __init__(self, tokenizer):
            self._tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return self._tokenizer.encode_batch_fast(texts, **options)

    words._tokenizer, words._merges = Counted(words._tokenizer), Counted(words._merges)
    # Made up for the test: marks and white space at the texts' borders and inside.
    draw, parts = np.random.default_rng(5), [" ", "  ", "\n", "\xa0", "a", "Été", "É", "'s", "...", "-", "12", "你", "the"]
    texts = [None, *("".join(draw.choice(parts, draw.integers(0, 12))) for _ in range(2000)), ""]
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in words.encode_all(pa.array(texts))] == want
    assert len(calls) == 2
    monkeypatch.setattr(token_ids, "SLICE_BYTES", 100)
    assert [ids.tolist() for ids in words.encode_all(pa.array(texts)[1:])] == want[1:]


@pytest.mark.parametrize("n", [0, 1, 2047, 2048, 2049, 9000])
def test_range_coder_round_trip(n):
    draw = np.random.default_rng(n)
    for ids in (draw.integers(0, 50257, n), np.full(n, 50256), np.arange(n) % 7 * 1000, draw.zipf(1.3, n) % 50257):
        coded = range_coder.encode(ids, 50257)
        decoded, damaged = range_coder.decode(*coded, n, 50257)
        assert (decoded == ids).all() and not damaged


def test_repetition_codes_smaller_and_damage_stays_in_its_block():
    code, sizes, checksums = range_coder.encode(np.arange(4096) % 50, 50257)
    assert len(code) < 4096 / 2
    broken = bytes([code[0] ^ 1]) + code[1:]
    ids, damaged = range_coder.decode(broken, sizes, checksums, 4096, 50257)
    assert damaged == [0] and (ids[2048:] == np.arange(2048, 4096) % 50).all()


def test_documents_beside_a_damaged_block_are_read(spark, scratch):
    texts, file = [(i, "cat " * 999) for i in range(10)], path("byte_bpe_50k.json")
    token_files.write_token_ids(spark.createDataFrame(texts, SCHEMA), f"{scratch}/ids", file, 0, 50257)
    stored = spark.read.parquet(f"{scratch}/ids")
    worst = stored.withColumn("block_crc32", F.transform("block_crc32", lambda crc, i: F.when(i == 0, 1 - crc).otherwise(crc)))
    worst.write.parquet(f"{scratch}/damaged")
    with pytest.raises(Exception, match="damaged blocks"):
        token_files.read_token_ids(spark, f"{scratch}/damaged", len, "n", "int").collect()
    got = {r.doc_id: r.n for r in token_files.read_token_ids(spark, f"{scratch}/damaged", len, "n", "int", True).collect()}
    lost = set()
    for part in stored.collect():
        ends = np.cumsum(part.n_ids)
        lost |= {d for d, start in zip(part.doc_ids, ends - part.n_ids) if start < range_coder.BLOCK_IDS}
    assert 0 < len(lost) < 10
    assert got == {i: None if i in lost else 1001 for i in range(10)}


def test_token_files_hold_every_document_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BUNDLE_IDS", 20)
    rows = [(10 - i, t) for i, t in enumerate(TEXTS)] + [(10, None)]
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = token_files.round_trip(spark.createDataFrame(rows, SCHEMA), path("byte_bpe_50k.json"))
    assert sorted(map(tuple, got.collect())) == want
    assert token_files.round_trip(spark.createDataFrame([], SCHEMA), path("byte_bpe_50k.json")).count() == 0


def test_bound_never_exceeds_a_packing():
    draw = np.random.default_rng(1)
    for _ in range(30):
        lengths = draw.integers(1, 101, draw.integers(1, 60))
        bins, offsets, room = packing.best_fit_decreasing(lengths, 100)
        assert packing.bin_bound(lengths, 100) <= len(room)
        assert (np.bincount(bins, lengths) + room == 100).all()
    assert packing.bin_bound(np.array([51] * 7), 100) == 7
    assert packing.bin_bound(np.array([34] * 6), 100) == 3


def test_packing_places_every_piece_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 40)
    draw = np.random.default_rng(2)
    rows = [(i, 0, 0, int(n), 7) for i, n in enumerate(draw.integers(1, 70, 400))] * 2
    pieces = spark.createDataFrame(rows, packing._PIECE)
    got = packing.pack(pieces, 100).toPandas()
    assert sorted(got["doc_id"]) == sorted(r[0] for r in rows)
    ends = {}
    for row in got.sort_values(["sequence_id", "offset"]).itertuples():
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 100
    assert len(ends) <= 1.05 * packing.bin_bound(got["length"].to_numpy(), 100)


def test_pieces_that_fit_badly_do_not_meet_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 1000)
    draw = np.random.default_rng(4)
    rows = [(i, 0, 0, int(n), 7) for i, n in enumerate(draw.integers(820, 1366, 8000))]
    got = packing.pack(spark.createDataFrame(rows, packing._PIECE), 4096).toPandas()
    assert sorted(got["doc_id"]) == list(range(8000))
    assert got.groupby(got["sequence_id"] // 2**24).size().max() < 1200
    assert got.groupby("sequence_id")["length"].sum().max() <= 4096


def test_long_documents_are_cut_and_null_texts_kept(spark):
    docs = spark.createDataFrame([(1, "a " * 10), (2, None), (None, "b")], SCHEMA)
    got = packing.packed_documents(docs, path("word_bpe_49k.json"), capacity=4).toPandas()
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    ids = np.array([*library.encode("a " * 10, add_special_tokens=False).ids, 1], "<u4")
    assert sorted(map(tuple, got[got.doc_id == 1][["start", "ids_crc32"]].values.tolist())) == [
        (at, zlib.crc32(ids[at:at + 4].tobytes())) for at in (0, 4, 8)]
    assert sorted(got[got.doc_id == 1]["length"]) == [3, 4, 4]
    assert got[got.doc_id == 2]["length"].tolist() == [1] and got["doc_id"].isna().sum() == 1
    assert packing.packed_documents(docs.limit(0), path("word_bpe_49k.json")).count() == 0


def test_subwords_equal_those_of_the_library_and_decode_exactly(sf001):
    model, library = subwords.model(path("piece_bpe_32k.model")), SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    assert [library.id_to_piece(i) for i in model.encode("The").tolist()] == ["▁The"]
    pieces = [library.id_to_piece(i) for i in range(300, 32_000)]
    assert not any(subwords.SPACE in piece.lstrip(subwords.SPACE) for piece in pieces)
    draw = np.random.default_rng(6)
    mixed = ["".join(draw.choice(pieces, 30)).replace(subwords.SPACE, " ") for _ in range(3000)] + ["a" * 99, " " * 77 + "aaaa"]
    documents = pq.read_table(f"{sf001}/documents.parquet", columns=["text"])["text"].to_pylist()[:2000]
    for text in TEXTS + mixed + documents:
        ids = model.encode(text)
        assert model.decode(ids) == (text or "")
        if subwords.SPACE not in (text or ""):
            assert ids.tolist() == library.encode(text or ""), text
    # The library takes the mark for a space; here it stays apart.
    assert [library.id_to_piece(i) for i in model.encode("a▁b \U0010fffe").tolist()] == [
        "▁a", "<0xE2>", "<0x96>", "<0x81>", "b", "▁", "<0xF4>", "<0x8F>", "<0xBF>", "<0xBE>"]
    assert model.decode(model.encode("a▁b \U0010fffe")) == "a▁b \U0010fffe"


def test_subwords_of_all_rows(spark):
    rows = list(enumerate(TEXTS)) + [(0, "again"), (None, "no id")]
    got = subwords.encoded(spark.createDataFrame(rows, SCHEMA), path("piece_bpe_32k.model")).collect()
    assert subwords.encoded(spark.createDataFrame([], SCHEMA), path("piece_bpe_32k.model")).count() == 0
    assert len(got) == len(rows) and all(r.decoded_crc32 == r.text_crc32 and r.n_ids == len(r.ids) for r in got)
