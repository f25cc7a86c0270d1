"""Near duplicates, fingerprints, languages, quality and the pipeline."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtally.llm import fingerprints, language, near_duplicates, quality
from streamtally.llm.components import components
from streamtally.llm.shingles import shingles

SCHEMA = "doc_id long, text string"


def word_sets(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def smallest_linked(rows):
    """Each id's smallest reachable one, by comparing all pairs."""
    sets = {i: word_sets(t) for i, t in rows if i is not None}
    first = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    first[a] = first[b] = min(first[a], first[b])
    return first


def made_up_copies():
    """Invented texts: families of edited copies, exact copies and odd rows."""
    draw = np.random.default_rng(5)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "two words"), (904, "Two  WORDS"), (905, "two wordS É")]
    for family in range(6):
        base = [f"w{draw.integers(5000)}" for _ in range(60)]
        for copy in range(8):
            words = list(base)
            for at in draw.integers(0, 60, draw.integers(0, 4)):
                words[at] = f"edit{draw.integers(9999)}"
            rows.append((family * 10 + copy, " ".join(words)))
    return rows


@pytest.mark.parametrize("small_node", [4096, 5])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, small_node):
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", small_node)
    rows = made_up_copies()
    frame = spark.createDataFrame([*rows, (None, rows[-1][1])], SCHEMA)
    got = near_duplicates.near_duplicates(frame).collect()
    want = smallest_linked(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert {r.doc_id: r.n_shingles for r in got if r.doc_id is not None} == {i: len(word_sets(t)) for i, t in rows}
    assert [r.kept for r in got if r.doc_id is None] == [True]
    assert near_duplicates.near_duplicates(frame.limit(0)).count() == 0


def test_pairs_at_the_threshold_meet_after_all_branchings(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 1)
    # Made up for the test: 60 of a pair's 80 shingles are in both texts.
    rows = []
    for i in range(0, 8000, 2):
        shared = " ".join(f"w{i}x{k}" for k in range(64))
        rows += [(i + j, shared + "".join(f" v{i + j}x{k}" for k in range(10))) for j in (0, 1)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.doc_id for r in got if r.component_id != r.doc_id - r.doc_id % 2] == []


def test_components_of_chains_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (70, 70)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == {**{i: 0 for i in range(1, 41)}, 60: 50}


def test_fingerprints_follow_the_next_document(spark):
    # Made up for the test, with repeated texts, a null and an empty one.
    texts = ["one two three four five six", None, "", "one two three four five six", "éèê x", "z" * 10, "a b c d e f g h i"]
    rows = [(i * 7 % 31, t) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in fingerprints.compared_with_next(spark.createDataFrame(rows, SCHEMA)).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(got) == len(rows)
    for (i, text), (j, following) in zip(order, order[1:] + order[:1]):
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].edited_fingerprint == fingerprints.fingerprints([edited.encode()])[0].tobytes().hex()
        if text == following:
            assert got[i].fingerprint == got[j].fingerprint and got[i].near_next == 1
    assert fingerprints.compared_with_next(spark.createDataFrame([(1, "a b")], SCHEMA)).count() == 1
    assert fingerprints.compared_with_next(spark.createDataFrame([], SCHEMA)).count() == 0


def test_block_tables_find_every_pair_in_the_radius(spark):
    draw = np.random.default_rng(3)
    base = draw.integers(0, 256, (6, 16), dtype=np.uint8)
    marks = []
    for i in range(60):
        bits = np.unpackbits(base[i % 6])
        bits[draw.choice(128, draw.integers(0, 5), replace=False)] ^= 1
        marks.append(np.packbits(bits))
    marks += marks[:9]  # repeated fingerprints
    names = [m.tobytes().hex() for m in marks]
    frame = spark.createDataFrame([*enumerate(names), (99, None)], "doc_id long, fingerprint string")
    close = [[int(np.bitwise_count(a ^ b).sum()) <= 3 for b in marks] for a in marks]
    got = {(r.query, r.fingerprint) for r in fingerprints.within_radius(frame.where("doc_id < 20"), frame, 3).collect()}
    assert got == {(names[a], names[b]) for a in range(20) for b in range(69) if close[a][b]}
    counted = fingerprints.with_close_documents(frame, F.col("doc_id") < 20, 3).collect()
    assert {r.doc_id: r.n_close for r in counted} == {
        i: sum(close[i]) - 1 if i < 20 else None for i in [*range(69), 99]}


def test_fingerprints_are_votes_of_all_terms():
    text = b"the cat the cat sat on the mat " * 40_000
    for own in (b"a b", b"one two three two three", text):
        terms = [int(t) for t in shingles([own], 2)[0]]
        votes = [0] * 64
        for term, times in Counter(terms).items():
            for bit in range(64):
                votes[bit] += times if term >> bit & 1 else -times
        # A term's first eight bytes are its hash, lowest byte first.
        want = bytes(sum(1 << 7 - i for i in range(8) if votes[8 * byte + 7 - i] > 0) for byte in range(8))
        assert fingerprints.fingerprints([own])[0].tobytes()[:8] == want


def test_gradients_equal_differences(monkeypatch):
    monkeypatch.setattr(language, "_HALF", np.float64(0.5))
    network = language.ByteNetwork.fresh(["a", "b", "c"])
    network.weights = {k: w.astype(float) for k, w in network.weights.items()}
    draw = np.random.default_rng(0)
    rows, target = draw.integers(0, 255, (5, 12), dtype=np.uint8), np.array([0, 1, 2, 1, 0])
    _, found = network.gradients(rows, target)
    for name, weights in network.weights.items():
        at = (rows[0, 3], 2) if name == "traits" else tuple(draw.integers(0, n) for n in weights.shape)
        losses = []
        for change in (1e-4, -2e-4):
            weights[at] += change
            losses.append(network.gradients(rows, target)[0])
        weights[at] += 1e-4
        assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(found[name][at], abs=1e-6)


def test_languages_of_documents_never_learned_from(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(7001, None), (7002, ""), (7003, "12 !?")], SCHEMA)
    got = language.identified(documents.unionByName(odd, allowMissingColumns=True)).toPandas()
    truth = documents.select("doc_id", "lang").toPandas()
    checked = got[got["held_out"]].merge(truth, on="doc_id")
    assert len(checked) > 200 and (checked["lang_pred"] == checked["lang"]).mean() > 0.95
    assert (got["held_out"] == [zlib.crc32(str(i).encode()) % 4 == 2 for i in got["doc_id"]]).all()
    assert got[got["doc_id"] > 7000][["lang_pred", "score"]].drop_duplicates().values.tolist() == [["und", 0.0]]
    assert {r.lang_pred for r in language.identified(odd.selectExpr("*", "cast(null as string) lang")).collect()} == {"und"}


def test_quality_of_documents_never_learned_from(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    odd = spark.createDataFrame([(7001, None), (7002, "")], SCHEMA)
    got = quality.scored(documents.unionByName(odd, allowMissingColumns=True), labels).toPandas()
    checked = got[got["held_out"]].merge(labels.toPandas(), on="doc_id")
    assert len(checked) > 80 and (checked["predicted"] == checked["quality"]).mean() > 0.93
    assert (got["held_out"] == [zlib.crc32(str(i).encode()) % 3 == 1 for i in got["doc_id"]]).all()
    assert got[got["doc_id"] > 7000]["score"].tolist() == [0, 0]
    assert {r.score for r in quality.scored(documents.limit(3), labels.limit(0)).collect()} == {1.0}


def test_pipeline_keeps_one_of_each_group(spark, odd):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert corpus_pipeline.run(spark, odd).select("doc_id").distinct().count() > 700
    copies = (docs.where("doc_id = 3").selectExpr("*", "explode(array(0, 1, 2)) as slot")
              .selectExpr("doc_id + 100000 * slot as doc_id", *docs.columns[1:], "slot"))
    kept = corpus_pipeline.keep_first_of_near_duplicates(spark, copies, odd)
    assert kept.columns == copies.columns and [r.doc_id for r in kept.collect()] == [3]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd).count() == 0
