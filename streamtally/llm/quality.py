"""Text quality by votes of the nearest labelled documents.

Texts become latent-semantic vectors (Deerwester et al., 1990): weighted counts
of hashed byte triples, projected on the main directions of a labelled sample.
The sample's vectors go to every task, which compares each document with all
of them and lets the most similar ones vote by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRIPLES = 4096         # counters that byte triples are hashed to
LEVELS = 16            # counters of how much of a text its frequent triples make up
FEATURES = TRIPLES + LEVELS
DIRECTIONS = 64        # of the latent space
EXAMPLES = 1000        # labelled documents of each label, at most
NEIGHBOURS = 15        # that vote
_ROWS = 256            # texts compared at a time
_BYTES = 1 << 22       # bytes of text counted at a time


def _counts(texts: list[bytes]) -> np.ndarray:
    """How often each counter's byte triples occur in each text, then how many
    bytes fall to triples that hold a half, a quarter, an eighth ... of it: a
    text that repeats itself resembles others that do, whatever the words."""
    counts = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(counts, texts):
        for at in range(0, len(text), _BYTES):
            b = np.frombuffer(text[at:at + _BYTES + 2], np.uint8).astype(np.uint32)
            b = np.pad(b, (0, max(0, 3 - len(b))))
            mixed = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA6B)
                     ^ b[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
            row[:TRIPLES] += np.bincount(mixed >> np.uint32(20), minlength=TRIPLES)
        own = row[:TRIPLES][row[:TRIPLES] > 0]
        level = np.minimum(-np.log2(own / max(own.sum(), 1)), LEVELS - 2).astype(np.int64)
        level[own < 4] = LEVELS - 1  # rare in the text, however short this is
        row[TRIPLES:] = np.bincount(level, own, LEVELS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourVote:
    """The labelled vectors and the projection to their space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, share: float = 0.5) -> NeighbourVote:
        """``share``: how many of all labelled documents have label 1, which
        the votes are weighted to, as the sample may hold more or fewer."""
        weight = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
        weighted = _unit(np.sqrt(counts) * weight)
        values, left = np.linalg.eigh(weighted @ weighted.T)
        main = np.argsort(-values)[:DIRECTIONS]
        main = main[values[main] > 1e-6]
        directions = weighted.T @ (left[:, main] / np.sqrt(values[main]))
        return cls((weight[:, None] * directions).astype(np.float32),
                   _unit(weighted @ directions).astype(np.float32), labels.astype(np.float32),
                   np.where(labels == 1, share / max(labels.mean(), 1e-9), (1 - share) / max(1 - labels.mean(), 1e-9)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The share of label 1 in the votes for each text; 0 for an empty one."""
        scores = np.zeros(len(texts))
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(texts), _ROWS):
            counts = _counts(texts[at:at + _ROWS])
            cosine = _unit(np.sqrt(counts) @ self.projection) @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(cosine, near, 1), 1e-6) ** 4 * self.weights[near]
            share = (votes * self.labels[near]).sum(1) / votes.sum(1)
            scores[at:at + _ROWS] = np.where(counts.any(1), share, 0)
        return np.clip(scores, 0, 1)


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def train(documents: DataFrame, labels: DataFrame) -> NeighbourVote:
    """Fit on at most ``EXAMPLES`` labelled documents of each label, chosen by
    a hash of their ids; the held-out third is never among them.  Without any
    labelled text every document scores 1: nothing speaks against it."""
    known = (labels.select("doc_id", F.col("quality").cast("int").alias("label"))
             .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out("doc_id", 3, 1)))
    examples = None
    for label in (0, 1):
        some = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
        examples = some if examples is None else examples.unionByName(some)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = _counts([t.encode() for t in batch["text"]]).astype("<f4")
            yield pd.DataFrame({"label": batch["label"], "counts": [c.tobytes() for c in counts]})

    rows = (documents.select("doc_id", "text").where(F.length("text") > 0)
            .join(F.broadcast(examples), "doc_id").select("text", "label")
            .mapInPandas(count, "label int, counts binary").toPandas())
    if not len(rows):
        return NeighbourVote(np.zeros((FEATURES, 1), np.float32), np.zeros((1, 1), np.float32), np.ones(1), np.ones(1))
    counts = np.frombuffer(b"".join(rows["counts"]), "<f4").reshape(len(rows), FEATURES)
    return NeighbourVote.fit(counts, rows["label"].to_numpy(), known.agg(F.avg("label")).first()[0])


def quality_score(model: NeighbourVote, text: str = "text") -> Column:
    """The quality of each whole text, from 0 to 1; null and empty texts get 0."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score([(t or "").encode() for t in texts]))

    return score(F.col(text))


def scored(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's quality and whether it was kept out of training."""
    model = train(documents, labels)
    return (documents.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
