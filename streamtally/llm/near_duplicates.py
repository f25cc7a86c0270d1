"""Near-duplicate documents by a chosen-path set similarity join.

After Christiani and Pagh (2017): several independent trees send each document
down paths of minwise tokens, which similar sets are likely to share.  A node
that few documents reach compares all of them; a larger one branches by further
tokens.  A node first compares minwise tokens, which are short, and only for
documents that agree in enough of them the full sets; only those links count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.components import components
from streamtally.llm.id_filter import likely_in
from streamtally.llm.shingles import mix, shingles
from streamtally.llm.staging import staged

WORDS = 5              # of a shingle
LEAST_PERCENT = 75     # similarity that links two documents
# A pair at the threshold misses one tree with probability 1/4, and 0.325 if its
# nodes branch three times; so all of them with 0.325 ** 10, about 1 in 76,000.
TREES = 10
TOKENS = 24            # minwise tokens to compare before the full sets
# Tokens in which two documents of a node must agree for their full sets to be
# compared.  A pair at the threshold falls short with probability 1 in 300,000.
AGREEING = 8
SMALL_NODE = 4096      # documents that one task compares with each other
BRANCHES = 2           # tokens that a larger node branches by
DEPTH = 3              # branchings; nodes still larger are compared part by part
_COLUMNS = 2048        # shingles compared at a time

# Every branch of every tree goes by a minwise token of its own, so that what one
# path misses says nothing about the others.
_STEPS = sum(BRANCHES ** depth for depth in range(1, DEPTH + 1))
_SEEDS = mix(np.arange(1, TOKENS + TREES * _STEPS + 1, dtype=np.uint64))
_ORDER = np.uint64(0xD6E8FEB86659FD93)


def _set_key(own: np.ndarray) -> bytes:
    return b"".join(int(mix(own ^ _SEEDS[k]).sum()).to_bytes(8, "big") for k in (0, 1))


def _tokens(own: np.ndarray) -> np.ndarray:
    """For each of several orders of all shingles, the first one of the set."""
    if not len(own):
        return np.zeros(0, np.int64)
    parts = (own[k:k + _COLUMNS] for k in range(0, len(own), _COLUMNS))
    return np.min([((part ^ _SEEDS[:, None]) * _ORDER).min(1) for part in parts], 0).view(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Set size, a key that only equal sets share, the minwise tokens that start
    the trees, and one byte of each other token: marks to compare, steps to branch by."""
    for batch in batches:
        sets = [np.unique(s) for s in shingles([(t or "").encode() for t in batch["text"]], WORDS)]
        tokens = [_tokens(s) for s in sets]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "set_key": [_set_key(s) for s in sets],
            "tokens": [t[:TREES] for t in tokens], "marks": [t[:TOKENS].astype(np.uint8).tobytes() for t in tokens],
            "steps": [t[TOKENS:].astype(np.uint8).tobytes() for t in tokens]})


def _nodes(sketches: DataFrame) -> DataFrame:
    """``doc_id`` and ``node`` for every node whose documents are to be compared."""
    # Places in a tree are numbered from its root, 0, level by level.
    reached = sketches.select("doc_id", F.posexplode("tokens").alias("tree", "token")).select(
        "doc_id", "tree", F.lit(0).alias("place"), F.xxhash64("tree", "token").alias("node"))
    chosen = None
    for depth in range(DEPTH + 1):
        # A node with the same documents as another one would only repeat it.
        same = F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("same")
        sizes = staged(reached.groupBy("node").agg(F.count("*").alias("n"), same).where("n > 1"), "nodes")
        small = (sizes.where(F.col("n") <= SMALL_NODE).groupBy("n", "same").agg(F.min("node").alias("node")))
        own = reached.join(small.select("node"), "node").select("doc_id", "node")
        chosen = own if chosen is None else chosen.unionByName(own)
        large = sizes.where(F.col("n") > SMALL_NODE).select("node", "n")
        if large.isEmpty():
            return chosen
        reached = reached.join(large, "node")
        if depth < DEPTH:
            branch = F.explode(F.sequence(F.lit(1), F.lit(BRANCHES))).alias("branch")
            reached = reached.select("doc_id", "tree", "node", "place", branch).join(
                sketches.select("doc_id", "steps"), "doc_id")
            place = F.col("place") * BRANCHES + F.col("branch")
            step = F.substring("steps", F.col("tree") * _STEPS + place, F.lit(1))
            reached = staged(reached.select("doc_id", "tree", place.alias("place"),
                                            F.xxhash64("node", place, step).alias("node")), "paths")
    parts = F.ceil(F.col("n") * 2 / SMALL_NODE).cast("int") + 1
    split = reached.withColumn("own", F.pmod(F.xxhash64("doc_id"), parts))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    return chosen.unionByName(split.select("doc_id", F.xxhash64(
        "node", F.least("own", "other"), F.greatest("own", "other")).alias("node")))


def linked(sets: list[np.ndarray], least_percent: int = LEAST_PERCENT) -> np.ndarray:
    """Which pairs of sets have 100 * shared >= least_percent * all elements."""
    sizes = np.array([len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    # An element of one set only is shared with none.
    kept = uses[column] > 1
    column, owner = (np.cumsum(uses > 1) - 1)[column[kept]], owner[kept]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [low, low + _COLUMNS])
        has = np.zeros((len(sets), min(_COLUMNS, int(column[-1]) + 1 - low)), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        shared += has @ has.T
    np.fill_diagonal(shared, sizes)
    return 100 * shared >= least_percent * (sizes[:, None] + sizes - shared)


def _first_reached(links: np.ndarray) -> np.ndarray:
    """For each row of a matrix of links the first row that it reaches."""
    first, before = np.arange(len(links)), None
    while before is None or (first != before).any():
        before = first
        first = np.where(links, first, len(links)).min(1)
    return first


def _alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Groups of each node's documents over pairs that agree in enough marks.
    A group found in several nodes has the same number in all."""
    for batch in batches:
        found_ids, found_groups = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for ids, marks in zip(batch["ids"], batch["marks"]):
            marks = np.frombuffer(b"".join(marks), np.uint8).reshape(len(ids), TOKENS)
            agreeing = np.zeros((len(ids), len(ids)), np.uint8)
            for mark in marks.T:
                agreeing += mark[:, None] == mark
            first = _first_reached(agreeing >= AGREEING)
            members, group = np.bincount(first, minlength=len(ids)), np.zeros(len(ids), np.uint64)
            np.add.at(group, first, mix(ids.astype(np.uint64)))
            several = members[first] > 1
            found_ids.append(ids[several])
            found_groups.append(group[first[several]].view(np.int64))
        yield pd.DataFrame({"doc_id": np.concatenate(found_ids), "alike": np.concatenate(found_groups)})


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links every document of a group to the smallest one it reaches there."""
    rows = rows.sort_values("doc_id", ignore_index=True)
    first = _first_reached(linked([np.unique(s) for s in shingles([t.encode() for t in rows["text"]], WORDS)]))
    ids = rows["doc_id"].to_numpy()
    moved = first != np.arange(len(rows))
    return pd.DataFrame({"a": ids[moved], "b": ids[first[moved]]})


def near_duplicates(documents: DataFrame) -> DataFrame:
    """For every row: ``doc_id``, ``n_shingles`` (distinct five-word shingles;
    all words if there are fewer), ``component_id`` (the smallest id reachable
    over links, its own included) and ``kept`` (whether that is its own).

    Texts without words, null ones too, link with nothing.  Equal sets are
    compared once.  A null id is kept and has no component.  Ids should be
    unique: what links with one of several texts under an id links with all of
    them.  An empty table gives an empty result.
    """
    documents = documents.select("doc_id", "text")
    sketches = staged(documents.mapInPandas(
        _sketch, "doc_id long, n_shingles long, set_key binary, tokens array<long>, marks binary, steps binary"),
        "sketches")
    worded = sketches.where("n_shingles > 0 and doc_id is not null")
    # Of equal sets the smallest id stands for all; their tokens are equal too.
    sets = staged(worded.groupBy("set_key").agg(F.min_by("tokens", "doc_id").alias("tokens"),
                                                F.min("marks").alias("marks"), F.min("steps").alias("steps"),
                                                F.min("doc_id").alias("doc_id")), "sets")
    nodes = (_nodes(sets).join(sets.select("doc_id", "marks"), "doc_id").groupBy("node")
             .agg(F.collect_list("doc_id").alias("ids"), F.collect_list("marks").alias("marks")))
    alike = nodes.mapInPandas(_alike, "doc_id long, alike long")
    met = staged(alike.groupBy("doc_id").agg(F.collect_set("alike").alias("groups")), "compared")
    # Most texts have nothing to be compared with and stay where they are.
    texts = (likely_in(documents.where("text is not null"), met, "doc_id").join(met, "doc_id")
             .select("doc_id", "text", F.explode("groups").alias("alike")))
    links = texts.groupBy("alike").applyInPandas(_compare, "a long, b long")
    found = components(links)
    named = (sets.select("set_key", "doc_id").join(found, sets["doc_id"] == found["id"], "left")
             .select("set_key", F.coalesce("component", "doc_id").alias("component_id")))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (sketches.join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
