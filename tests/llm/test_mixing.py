"""Mixes of sources against targets worked out step by step."""

import pytest
from pyspark.sql import functions as F

from streamtally.llm import mixing


def plain_targets(sizes, share, epochs, weights):
    """Share by weight, cap what is too much, and share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, targets, open_ones = share * sum(sizes.values()), {}, set(names)
    while open_ones:
        level = budget / sum(weight[s] for s in open_ones)
        above = {s for s in open_ones if level * weight[s] > epochs * sizes[s]}
        if not above:
            return targets | {s: level * weight[s] for s in open_ones}
        targets |= {s: epochs * sizes[s] for s in above}
        budget -= sum(epochs * sizes[s] for s in above)
        open_ones -= above
    return targets


@pytest.fixture(scope="module")
def documents(spark):
    """Invented texts; source b holds most of them."""
    rows = [(i, "w " * (i * 7 % 40), "b" if i % 3 else f"s{i % 5}") for i in range(3000)]
    rows += [(1, "w", "b"), (1, "w", "b"), (5000, None, None), (5001, " one\ttwo ", None), (None, "x y", "é"), (6, "long " * 50_000, "a")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit("clash"))


@pytest.fixture(scope="module")
def quality(spark):
    return spark.createDataFrame([(i, 8.0 if i % 2 else 0.25) for i in range(3000)], "doc_id long, weight double")


@pytest.mark.parametrize("piece_rows", [100_000, 50])
def test_sources_meet_their_targets(documents, quality, monkeypatch, piece_rows):
    monkeypatch.setattr(mixing, "PIECE_ROWS", piece_rows)
    got = mixing.mixed(documents, quality).toPandas()
    assert len(got) == documents.count()
    assert sorted(got["size"])[-2:] == [39, 50_000]
    assert ((got["taken"] >= 0) & (got["taken"] <= 2 * got["size"])).all()
    by_source = {None if s != s else s: own for s, own in got.groupby("source", dropna=False)}
    targets = plain_targets({s: own["size"].sum() for s, own in by_source.items()}, 1.5, 2, (5, 2, 1))
    for source, own in by_source.items():
        assert own["target"].iloc[0] == pytest.approx(targets[source])
        assert own["taken"].sum() == pytest.approx(targets[source], abs=0.51)
        # Whole epochs come before the sample.
        assert (own["taken"] >= int(targets[source] / own["size"].sum() + 1e-9) * own["size"]).all()


def test_good_documents_are_drawn_more_often(documents, quality):
    got = mixing.mixed(documents.where("source = 'b' or source = 'a'"), quality, share=0.2).toPandas()
    own = got[(got["source"] == "b") & (got["size"] > 0) & (got["doc_id"] < 3000)]
    drawn = (own["taken"] > 0).groupby(own["doc_id"] % 2).mean()
    assert drawn[1] > 2 * drawn[0]


def test_reruns_agree_and_empty_tables_stay_empty(documents, quality):
    rows = [sorted(map(str, mixing.mixed(d, quality).select("doc_id", "size", "taken").collect()))
            for d in (documents, documents.repartition(7))]
    assert rows[0] == rows[1]
    assert mixing.mixed(documents.limit(0), quality).count() == 0
