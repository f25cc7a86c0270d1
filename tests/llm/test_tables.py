"""Sharding, vector search and archives against plain versions."""

import hashlib
import math
from collections import defaultdict

import pytest

from streamtally.llm import sharding, vector_search, warc


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = [(i, "x" * (i % 5)) for i in range(3000)] + [(5, "again"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as shard", "2 as `slot`")
    got = sharding.shard_rows(frame, "doc_id", 24).toPandas()
    grown = sharding.shard_rows(frame, "doc_id", 25).toPandas()
    assert len(got) == len(rows) and list(got.columns) == ["doc_id", "text", "shard", "slot", "grown_shard"]
    by_id = dict(zip(grown["doc_id"], grown["shard"]))
    moved = 0
    for row in got.dropna(subset=["doc_id"]).itertuples():
        assert row.grown_shard == by_id[row.doc_id] and row.grown_shard in (row.shard, 24)
        moved += row.grown_shard == 24
    assert moved == pytest.approx(len(rows) / 25, rel=0.3)
    for _, own in got.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
        assert len(own) == pytest.approx(len(rows) / 24, rel=0.4)
    assert sharding.shard_rows(frame.limit(0), "doc_id", 24).count() == 0


def plain_top_k(exact: dict, every: int, k: int) -> list:
    found = []
    for q in (i for i in exact if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(exact[q], v)), i) for i, v in exact.items() if i != q)
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [8192, 7])
@pytest.mark.parametrize("size", [1, 40, 3e6])  # cells of one value, of many, and scores that doubles round
def test_top_k_equals_all_products(spark, monkeypatch, block, size):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", block)
    vectors = {i: [size * math.sin(i * j + 1) for j in range(6)] for i in range(60)}
    vectors |= {60 + i: vectors[i] for i in range(5)}          # ties
    vectors |= {i: vectors[10] for i in range(70, 100)}        # a large group of copies
    vectors |= {i: [0.0] * 6 for i in (100, 105, 110)}         # every score is 0
    odd = [(200, None), (250, [None] * 6), (300, [math.nan] * 6), (350, [math.inf] * 6)]
    rows = [*vectors.items(), *odd, (10, vectors[10])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as score", "2 as length")
    exact = {r.vec_id: r.vector for r in vector_search.integer_vectors(frame).collect()}
    assert exact.keys() == vectors.keys()
    assert sorted(map(tuple, vector_search.nearest_embeddings(frame, 10, 5).collect())) == plain_top_k(exact, 10, 5)


def test_top_k_of_few_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, []), (50, [1.0]), (1, [2.0, 9.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    # Id 1 names two vectors, of which the smaller counts; no other vector has 50's length.
    assert [tuple(r) for r in vector_search.nearest_embeddings(frame).collect()] == [(0, 1, 1, 256 * 256 * 20)]
    assert vector_search.nearest_embeddings(frame.limit(0)).count() == 0


def made_up_pages():
    """Invented pages, some with text that looks like records of an archive."""
    inner = "\r\n".join(["WARC/1.1", "WARC-Type: response", "WARC-Record-ID: <urn:page:666>", "Content-Length: 4", "", "abcd", "", ""])
    pages = [(i, f"http://a/{i}", f"<p>{i}</p>" * (i * 13 % 60 + 1)) for i in range(80)]
    pages += [(100, None, None), (101, "http://b\r\nX: y", ""), (102, "c", "WARC/1.1\r\n"), (103, "d", "WARC/1.1\r\n" * 40),
              (104, "e", inner * 9), (105, "f", "tail\r\n\r\n" + inner), (106, "é", "é世" * 70)]
    return pages + [(200 + i, "copy", "same page " * 12) for i in range(5)] + [(300 + i, "short", "same") for i in range(3)]


@pytest.mark.parametrize("split_bytes", ["128m", "500b"])
def test_archives_return_every_page(spark, split_bytes):
    pages = made_up_pages()
    first, want = defaultdict(list), {}
    for i, _, html in pages:
        first[html or ""].append(i)
    for i, _, html in pages:
        payload = (html or "").encode()
        revisit = len(payload) >= 100 and min(first[html or ""]) != i
        want[i] = (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response",
                   min(first[html or ""]) if revisit else None)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        frame = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2)
        got = warc.archived_pages(frame).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(pages) and {r[0]: tuple(r)[1:] for r in got} == want


def test_archives_of_no_pages_and_broken_ones(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archived_pages(none).count() == 0
    cut = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 900\r\n\r\nHTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nab"
    spark.createDataFrame([(cut,)], "value string").coalesce(1).write.text(f"{scratch}/cut")
    with pytest.raises(Exception, match="breaks off"):
        warc.read_archives(spark, f"{scratch}/cut")
