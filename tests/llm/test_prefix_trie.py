"""The trie of conversation prefixes against one built turn by turn."""

import hashlib
import random

import pytest

from streamtally.llm import prefix_trie

KIND = "conv_id long, turns array<struct<role: string, text: string>>, depth int"


def plain_trie(conversations):
    nodes = {}
    for conv_id, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(path) + 1):
            nodes.setdefault(path[:depth], []).append((conv_id, len(path)))
    rows = []
    for path, members in nodes.items():
        below = {p: m for p, m in nodes.items() if p[:len(path)] == path}
        ends = ",".join(map(str, sorted(c for c, n in members if n == len(path))))
        rows.append((min(members)[0], len(path), min(nodes[path[:-1]])[0] if path else None, len(members),
                     sum(len(p) == len(path) + 1 for p in below),
                     sum(not any(q[:-1] == p and q for q in below) for p in below),
                     sum((len(m) - 1) * len(p[-1][1].encode()) for p, m in below.items() if p),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("cells", [1 << 22, 64, 1])
def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch, cells):
    # Too few cells for the prefixes only send more of them through the exact grouping.
    monkeypatch.setattr(prefix_trie, "SKETCH_CELLS", cells)
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 7)
    rng = random.Random(3)
    # Invented turns of few different texts, so that many conversations start alike.
    rows = [(i, [(rng.choice("ua"), rng.choice(["é", "no", "", None])) for _ in range(rng.randrange(7))], 9) for i in range(150)]
    rows += [(1000 + i, [("u", "hot")] * 3, 9) for i in range(60)] + [(2000, None, 9), (2001, [("u", f"x{i}") for i in range(300)], 9)]
    frame = spark.createDataFrame([*rows, (None, [("u", "lost")], 9)], KIND).repartition(5)
    got = [tuple(r) for r in prefix_trie.prefix_trie(frame).collect()]
    key = lambda r: (r[0], r[1])
    assert sorted(got, key=key) == sorted(plain_trie([r[:2] for r in rows]), key=key)
    assert prefix_trie.prefix_trie(frame.limit(0)).count() == 0
