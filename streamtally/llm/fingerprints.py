"""SimHash fingerprints and exact search within a Hamming radius.

Every run of two words votes with its hash on each bit of the fingerprint
(Charikar, 2002), once for each time it occurs, so texts that share most of
their wording differ in few bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.id_filter import likely_in
from streamtally.llm.shingles import mix, shingles

WORDS = 2              # of a term
BITS = 128
RADIUS = 3             # bits that close fingerprints differ in at most
_VOTES = 1 << 16       # terms that vote at a time
_SECOND_HALF = np.uint64(0xA24BAED4963EE407)


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """A row of 16 bytes for each text; all zero for a text without words."""
    found = np.zeros((len(texts), BITS // 8), np.uint8)
    for row, terms in zip(found, shingles(texts, WORDS)):
        set_bits = np.zeros(BITS, np.int64)
        for at in range(0, len(terms), _VOTES):
            own = terms[at:at + _VOTES]
            halves = np.stack([own, mix(own ^ _SECOND_HALF)], axis=1)
            set_bits += np.unpackbits(halves.view(np.uint8), axis=1).sum(0, dtype=np.int64)
        row[:] = np.packbits(2 * set_bits > len(terms))
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine that the share of equal bits stands for; 0 if it is below."""
    different = np.bitwise_count(a ^ b).sum(1)
    return np.maximum(np.cos(np.pi * different / BITS), 0.0)


def _edited(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the following one."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


_COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each row against the row after it; the last of a stretch is not its own."""
    held = None
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        held = batch.iloc[-1:]
        if len(batch) < 2:
            continue
        texts = batch["text"].tolist()
        own = np.flatnonzero(~batch["borrowed"].to_numpy(bool)[:-1])
        edited = [_edited(texts[i], texts[i + 1]).encode() for i in own]
        marks, edited_marks = fingerprints([t.encode() for t in texts]), fingerprints(edited)
        yield pd.DataFrame({
            "doc_id": batch["doc_id"].astype("Int64").iloc[own].reset_index(drop=True),
            "n_chars": [len(texts[i]) for i in own],
            "edited_sha256": [hashlib.sha256(t).hexdigest() for t in edited],
            "fingerprint": [m.tobytes().hex() for m in marks[own]],
            "edited_fingerprint": [m.tobytes().hex() for m in edited_marks],
            "near_edited": likeness(marks[own], edited_marks), "near_next": likeness(marks[own], marks[own + 1])})


def compared_with_next(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint, that of its edited text, whose last third is
    the beginning of the next document by descending id (of the first, after
    the last), and how alike it is to both.

    A null text is empty.  Rows that repeat an id are in order of their texts,
    rows without an id come last, and a single row follows itself.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Ids are cut into stretches, more than there are partitions to even out
    # their sizes.  A stretch also borrows the first row of the one after it.
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = F.coalesce(F.col("doc_id"), F.lit(-2**63))
    cuts = np.unique(rows.select(at.cast("double").alias("at")).approxQuantile("at", [i / n for i in range(1, n)], 0.1 / n))
    stretch = F.pandas_udf(lambda ids: pd.Series(-np.searchsorted(cuts, ids.to_numpy(np.float64), "right")), "int")
    heads = (rows.select(at.alias("at")).withColumn("stretch", stretch("at"))
             .groupBy("stretch").agg(F.max("at").alias("at")).orderBy("stretch").collect())
    borrower = {row.at: heads[i - 1].stretch for i, row in enumerate(heads)}

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        """Twice the stretch of a row, and that of its borrower plus one."""
        own = -np.searchsorted(cuts, ids.to_numpy(np.float64), "right")
        return pd.Series([[2 * s, 2 * borrower[i] + 1] if i in borrower else [2 * s]
                          for s, i in zip(own.tolist(), ids.tolist())])

    placed = rows.withColumn("at", at).withColumn("place", F.explode(places("at")))
    placed = placed.withColumns({"stretch": F.shiftright("place", 1), "borrowed": F.col("place") % 2 != 0})
    return (placed.repartition("stretch").sortWithinPartitions("stretch", "borrowed", F.desc("at"), "text")
            .select("doc_id", "text", "borrowed").mapInPandas(_compare, _COMPARED))


def within_radius(queries: DataFrame, marks: DataFrame, radius: int = RADIUS, blocks: int | None = None) -> DataFrame:
    """All pairs of different or equal fingerprints, one of each side, that
    differ in at most ``radius`` bits: ``query``, ``fingerprint``, ``distance``.

    Both sides have hexadecimal ``fingerprint``s, of which equal ones are
    searched once; null ones take no part.  Join the pairs with the documents
    that have them.

    Two fingerprints that close agree on all but ``radius`` of any blocks they
    are cut into.  One table for each choice of the other blocks, permuted to
    the front, finds every such pair by equality (Manku and others, 2007).
    """
    blocks = blocks or radius + 2
    digits = BITS // 4
    cuts = [round(i * digits / blocks) for i in range(blocks + 1)]

    def tables(df: DataFrame) -> DataFrame:
        parts = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(cuts, cuts[1:])]
        keys = [F.xxhash64(F.lit(i), *(parts[k] for k in kept))
                for i, kept in enumerate(combinations(range(blocks), blocks - radius))]
        return (df.select("fingerprint").where("fingerprint is not null").distinct()
                .select("fingerprint", F.explode(F.array(*keys)).alias("key")))

    def half(side: str, start: int) -> F.Column:
        return F.conv(F.substring(f"{side}.fingerprint", start, 8), 16, 10).cast("long")

    distance = sum((F.bit_count(half("q", s).bitwiseXOR(half("m", s))) for s in range(1, digits, 8)), F.lit(0))
    asked = tables(queries)
    return (asked.alias("q").join(likely_in(tables(marks), asked, "key").alias("m"), "key")
            .select(F.col("q.fingerprint").alias("query"), "m.fingerprint", distance.alias("distance"))
            .where(F.col("distance") <= radius).distinct())


def with_close_documents(found: DataFrame, asked: Column, radius: int = RADIUS) -> DataFrame:
    """Add ``n_close`` to rows with a ``fingerprint``: for those that ``asked``
    holds for, how many other rows have one within the radius; else null."""
    queries = found.where(asked)
    sizes = found.groupBy("fingerprint").agg(F.count("*").alias("n"))
    near = (within_radius(queries, found, radius).join(sizes, "fingerprint")
            .groupBy(F.col("query").alias("fingerprint")).agg((F.sum("n") - 1).alias("n_close")))
    others = found.where(~F.coalesce(asked, F.lit(False))).withColumn("n_close", F.lit(None).cast("long"))
    return others.unionByName(queries.join(near, "fingerprint", "left").select(others.columns))
