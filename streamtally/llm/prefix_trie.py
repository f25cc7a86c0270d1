"""Trie of the prefixes that conversations share.

Every prefix gets a digest that chains its turns.  A count-min sketch of all
digests, small enough for every task, tells which prefixes occur once for sure:
its counts are never too low.  Nodes below the first such prefix of a
conversation belong to it alone and are written where it is read.  Only
prefixes that may be shared, and the first that is not, are shuffled and grouped
exactly.  A sketch that is too full says "may be shared" more often, which costs
time and changes no result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from streamtally.llm.staging import staged

# Cells of each of the sketch's rows, a byte each: what tasks hold and send.
SKETCH_CELLS, SKETCH_ROWS = 1 << 22, 2
# Ids that are joined to one text at a time; as ids are unique, no piece has more.
PIECE_IDS = 1 << 16

_PATHS = "conv_id long, nodes array<binary>, bytes array<int>"
_ENTRIES = ("conv_id long, depth int, node binary, parent binary, bytes int, ends boolean, below int")
_ROOT = hashlib.blake2b(digest_size=16).digest()


def _cells(nodes: np.ndarray) -> np.ndarray:
    """The sketch cells of 16-byte digests, a row of the sketch each."""
    return (nodes.view("<u4").reshape(-1, 4)[:, :SKETCH_ROWS] % SKETCH_CELLS).T


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        nodes, sizes = [], []
        for turns in batch["turns"]:
            path, lengths, at = [], [], _ROOT
            for turn in turns if turns is not None else ():
                role, text = ((turn[k] or "").encode() for k in ("role", "text"))
                at = hashlib.blake2b(at + len(role).to_bytes(8, "little") + role + text, digest_size=16).digest()
                path.append(at)
                lengths.append(len(text))
            nodes.append(path)
            sizes.append(lengths)
        yield pd.DataFrame({"conv_id": batch["conv_id"], "nodes": nodes, "bytes": sizes})


def sketch(paths: DataFrame) -> np.ndarray:
    """How often each cell was met, up to 2.  The tasks' sketches are added up
    in steps, so the last one gets a few of fixed size."""
    def of_task(rows) -> Iterator[bytes]:
        counts = np.zeros((SKETCH_ROWS, SKETCH_CELLS), np.uint8)
        for row in rows:
            if row.nodes:
                for own, cells in zip(counts, _cells(np.frombuffer(b"".join(row.nodes), np.uint8))):
                    met, times = np.unique(cells, return_counts=True)
                    own[met] = np.minimum(own[met] + times, 2)
        yield zlib.compress(counts.tobytes(), 1)

    def merge(a: bytes, b: bytes) -> bytes:
        both = np.frombuffer(zlib.decompress(a), np.uint8) + np.frombuffer(zlib.decompress(b), np.uint8)
        return zlib.compress(np.minimum(both, 2).tobytes(), 1)

    merged = paths.select("nodes").rdd.mapPartitions(of_task).treeReduce(merge, 4)
    return np.frombuffer(zlib.decompress(merged), np.uint8).reshape(SKETCH_ROWS, SKETCH_CELLS)


def _entries(paths: DataFrame) -> DataFrame:
    """The prefixes of each conversation up to the first that occurs once.
    ``below`` counts the turns after that."""
    counts = paths.sparkSession.sparkContext.broadcast(sketch(paths))

    def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, nodes, sizes in batch.itertuples(index=False):
                nodes, last = list(nodes), len(nodes)
                if nodes:
                    cells = _cells(np.frombuffer(b"".join(nodes), np.uint8))
                    once = np.flatnonzero(np.min([own[c] for own, c in zip(counts.value, cells)], axis=0) < 2)
                    last = int(once[0]) + 1 if len(once) else last
                path = [None, _ROOT, *nodes]
                rows += [(conv_id, d, path[d + 1], path[d], int(sizes[d - 1]) if d else 0, d == len(nodes),
                          len(nodes) - last if d == last else 0) for d in range(last + 1)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _ENTRIES.split(", ")])

    return paths.mapInPandas(screen, _ENTRIES)


def _ends(entries: DataFrame) -> DataFrame:
    """``node, ends_sha256`` of the conversations that end at each node.

    Ids are first joined in pieces of a range of ids, so the task that hashes a
    hot node reads few rows, one after the other."""
    pieces = (entries.where("ends").groupBy("node", F.floor(F.col("conv_id") / PIECE_IDS).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, sha = None, hashlib.sha256()
        for batch in batches:
            done = []
            for at, ids in zip(batch["node"], batch["ids"]):
                if at != node:
                    done += [(node, sha.hexdigest())] if node is not None else []
                    node, sha = at, hashlib.sha256(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, sha.hexdigest())], columns=["node", "ends_sha256"])

    return (pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
            .mapInPandas(digest, "node binary, ends_sha256 string"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``conversations`` has one row for each: ``conv_id`` and ``turns``, an array of
    structs with ``role`` and ``text``.  Null roles and texts are empty, null
    turns are none, and other columns are dropped.  Ids must be unique; rows
    without one take no part.  An empty table gives no rows.

    A node is named by ``depth`` and ``conv_id``, its smallest conversation.
    ``parent_conv_id`` names its parent, ``n_convs`` counts the conversations
    that start with it and ``n_children`` the nodes one turn longer.  Over the
    node and all below it, ``n_leaves`` counts those without children, and
    ``saved_tokens`` adds up the bytes of each last text times the conversations
    that need not store it again.  ``ends_sha256`` is the SHA-256 of the ids that
    end at the node, ascending, joined by commas.
    """
    paths = staged(conversations.where("conv_id is not null").select("conv_id", "turns")
                   .mapInPandas(_digests, _PATHS), "conversation-paths")
    entries = staged(_entries(paths), "shared-prefixes")
    nodes = staged(entries.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"), F.max("below").alias("below")), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("k"))
    counted = nodes.join(children, "node", "left").withColumn(
        "n_children", F.coalesce("k", F.lit(0)) + (F.col("below") > 0).cast("long"))

    # A conversation that names a node names all below it on its own path.  What
    # it names adds up to its own total.  A node's subtree is then the totals of
    # all its conversations, without what the one naming it has further up.
    own = counted.withColumn("leaf", (F.col("n_children") == 0).cast("long")).withColumn(
        "saved", (F.col("n_convs") - 1) * F.col("bytes"))
    above = W.partitionBy("conv_id").orderBy("depth").rowsBetween(W.unboundedPreceding, -1)
    own = own.withColumns({f"{c}_above": F.coalesce(F.sum(c).over(above), F.lit(0)) for c in ("leaf", "saved")})
    totals = own.groupBy("conv_id").agg(F.sum(F.col("leaf") + (F.col("below") > 0).cast("long")).alias("leaves"),
                                        F.sum("saved").alias("saved_all"))
    subtrees = entries.select("conv_id", "node").join(totals, "conv_id").groupBy("node").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved_all").alias("saved_all"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    shared = (own.join(subtrees, "node").join(_ends(entries), "node", "left").join(parents, "parent", "left")
              .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                      (F.col("leaves") - F.col("leaf_above")).alias("n_leaves"),
                      (F.col("saved_all") - F.col("saved_above")).alias("saved_tokens"),
                      F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

    # Nodes of one conversation only, below those above.
    rest = entries.where("below > 0").select("conv_id", "depth", "below", F.explode(
        F.sequence(F.lit(1), F.col("below"))).alias("further"))
    last = F.col("further") == F.col("below")
    alone = rest.select(
        "conv_id", (F.col("depth") + F.col("further")).alias("depth"), F.col("conv_id").alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"), F.when(last, 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.sha2(F.when(last, F.col("conv_id").cast("string")).otherwise(""), 256).alias("ends_sha256"))
    return shared.unionByName(alone).withColumn("depth", F.col("depth").cast("long"))
