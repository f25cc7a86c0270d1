"""WARC archives written and read by Spark tasks.

Records are written with Spark's text writer, so a retried task never leaves
half a file.  A reader may start anywhere in a file, and pages may contain the
words that open a record; the chain of record lengths from the file's start
tells real records from such text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.staging import staged
from streamtally.session import job_dir

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
SMALLEST_REVISIT = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
# A record candidate, placed by the start of its split and the bytes after it.
_CANDIDATE = f"file string, split long, at long, span long, length long, {_RECORD}"
_KEPT = f"file string, split long, at long, record long, whole boolean, {_RECORD}"


def write_archives(pages: DataFrame, path: str) -> None:
    """One record for each row of ``page_id``, ``url``, ``html``.

    Of rows with equal payloads of at least 100 bytes, the smallest page id
    holds the payload (response) and the others refer to it (revisit).  A null
    html is an empty payload, a null url leaves out its header.  Rows that
    repeat a page id each get a record; the repeats of a response are
    responses too.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    rows = rows.withColumn("size", F.octet_length("html"))
    # Staged, so that the planner sees how few repeated payloads there are and
    # moves the pages only if these are many.
    repeated = staged(rows.where(F.col("size") >= SMALLEST_REVISIT).groupBy("digest")
                      .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                      .where("n > 1").select("digest", "first"), "warc-repeats")
    rows = rows.join(repeated, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    def name(page: str) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">\r\n"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    # A header ends at a line break, so breaks inside an address are escaped.
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(f"{MAGIC}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name("page_id"),
        F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), url, F.lit("\r\n")), F.lit("")),
        F.lit("WARC-Payload-Digest: sha256:"), "digest", F.lit("\r\n"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), name("first"))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(END), block)
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def parse_record(raw: bytes) -> tuple[int, tuple | None] | None:
    """Of the bytes after a record's first line: the record's length from
    there, and its fields if all of it is there; None if no headers follow."""
    head, mark, rest = raw.partition(END.encode())
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n") if b": " in line)
    if not mark or not fields.get(b"Content-Length", b"").isdigit():
        return None
    size = int(fields[b"Content-Length"])
    length = len(head) + len(mark) + size + len(END)
    http, _, payload = rest[:size].partition(END.encode())
    stated = re.search(rb"\r\nContent-Length: (\d+)", http)
    if length > len(raw) or not stated:
        return length, None
    digest = fields.get(b"WARC-Payload-Digest", b"").removeprefix(b"sha256:").decode("latin-1")
    kind = fields.get(b"WARC-Type", b"").decode("latin-1")
    ids = [re.fullmatch(rb"<urn:page:(-?\d+)>", fields.get(h, b"")) for h in (b"WARC-Record-ID", b"WARC-Refers-To")]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        digest = None  # reported as damage if the record turns out to be real
    return length, (*(int(i[1]) if i else None for i in ids[:1]), int(stated[1]), digest, kind,
                    int(ids[1][1]) if ids[1] else None)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """What follows each record opening, up to the next one, in file order."""
    return (spark.read.option("lineSep", MAGIC).text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                    F.col("value").cast("binary").alias("raw")))


def _placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds ``at``, the bytes of the same split before each segment."""
    here, at = None, 0
    for batch in batches:
        places = []
        for file, split, raw in zip(batch["file"], batch["split"], batch["raw"]):
            if (file, split) != here:
                here, at = (file, split), 0
            places.append(at)
            at += len(raw) + len(MAGIC)
        yield batch.assign(at=places)


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _placed(batches):
        rows = []
        for file, split, raw, at in zip(batch["file"], batch["split"], batch["raw"], batch["at"]):
            length, record = parse_record(raw) or (None, None)
            rows.append((file, split, at, len(raw) + len(MAGIC), length, *(record or [None] * 5)))
        yield _frame(rows, _CANDIDATE)


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    frame = pd.DataFrame(rows, columns=list(names), dtype=object)
    return frame.astype({n: "Int64" for n, kind in zip(names, kinds) if kind == "long"})


def reachable(start: np.ndarray, successor: np.ndarray) -> np.ndarray:
    """Which of the ascending ``start`` offsets a chain from the first visits.

    Pointer jumping: each round adds what the visited offsets point to and
    doubles every pointer, so the rounds are logarithmic in the chain's length.
    """
    n = len(start)
    slot = np.minimum(np.searchsorted(start, successor), n - 1)
    jump = np.append(np.where(start[slot] == successor, slot, n), n)
    seen = np.zeros(n + 1, bool)
    seen[0] = True
    while not seen[jump[seen]].all():
        seen[jump[seen]] = True
        jump = jump[jump]
    return seen[:n]


def _keep_real(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one file's candidates, those on the chain from its start, and the
    text segments inside records whose payload holds record openings."""
    rows = rows.sort_values(["split", "at"], ignore_index=True)
    span = rows["span"].to_numpy(np.int64)
    start = np.cumsum(span) - span          # of each segment; its record opens one magic earlier
    length = rows["length"].fillna(-1).to_numpy(np.int64)
    successor = start + np.where(length < 0, -1, length + len(MAGIC))
    # The first segment is the empty text before the first record.
    real = np.append(False, reachable(start[1:], successor[1:])) if len(rows) > 1 else np.zeros(len(rows), bool)
    last = np.flatnonzero(real)
    end = start[-1] + span[-1]
    if span[0] != len(MAGIC) or not len(last) or successor[last[-1]] != end:
        raise ValueError(f"{rows['file'][0]}: the chain of records breaks off")
    owner = np.maximum.accumulate(np.where(real, np.arange(len(rows)), 0))
    whole = np.bincount(owner, minlength=len(rows))[owner] == 1
    if rows["payload_digest"][real & whole].isna().any():
        raise ValueError(f"{rows['file'][0]}: a payload differs from its digest")
    rows["record"], rows["whole"] = start[owner], whole
    return rows[(real | ~whole) & (owner > 0)][[c.split()[0] for c in _KEPT.split(", ")]]


def _rebuilt(parts: pd.DataFrame) -> pd.DataFrame:
    """One record from its segments."""
    raw = MAGIC.encode().join(parts.sort_values(["split", "at"])["raw"])
    record = parse_record(raw)
    if record is None or record[1] is None or record[1][2] is None:
        raise ValueError(f"{parts['file'].iloc[0]}: a payload differs from its digest")
    return _frame([record[1]], _RECORD)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder: page id, size and SHA-256 of
    the full payload, record type, and for revisits the page referred to.

    Splits are read in parallel; only offsets and record fields meet by file.
    A broken chain or a payload that differs from its digest raises.
    """
    found = _segments(spark, path).mapInPandas(_candidates, _CANDIDATE)
    kept = staged(found.groupBy("file").applyInPandas(_keep_real, _KEPT), "warc-records")
    fields = [c.split()[0] for c in _RECORD.split(", ")]
    records = kept.where("whole").select(*fields)
    parts = kept.where("not whole").select("file", "split", "at", "record")
    if parts.isEmpty():
        return records
    texts = _segments(spark, path).mapInPandas(_placed, "file string, split long, raw binary, at long")
    return records.unionByName(texts.join(parts, ["file", "split", "at"])
                               .groupBy("file", "record").applyInPandas(_rebuilt, _RECORD))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write the pages to archives in the shared folder and read these back."""
    path = job_dir(pages.sparkSession, "warc")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)
