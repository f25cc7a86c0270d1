"""A resumable range source for Structured Streaming.

Each range request (``request_id, lo, hi, stop_points``) is read over
successive runs that share one checkpoint.  Run ``i`` may read values up to
``min(hi, stop_points[i])`` and never reads a value again, so it emits the
values above every earlier stop point; a null or empty list means one run
reading to ``hi``.

The committed offset is the number of finished runs.  Every request's read
position follows from it and the request's own stop points, so the driver
plans a run without holding per-request positions, and a run restarted after
a failure re-plans exactly the same values.  A run has one input partition
per row group of the request table (the driver lists footers only); each
task reads its row group and emits the run's range of every request as
pieces of at most ``piece`` values.  ``run_values`` spreads the pieces over
tasks and expands them in the JVM, so one huge request never sits in one
task.
"""

from __future__ import annotations

import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SOURCE_NAME = "range_runs"
SCHEMA = "request_id long, piece_lo long, piece_hi long, run_no int"
PIECE = 1 << 20


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    """The filesystem and inner path of a full URI; the source runs in Python
    processes without a session, which name S3 by its plain scheme."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme in ("s3a", "s3n") else path)


class RunSlice(InputPartition):
    """One run's values for the requests of one row group of the request table."""

    def __init__(self, run_no: int, path: str, row_group: int):
        self.run_no, self.path, self.row_group = run_no, path, row_group


def run_bounds(lo: int, hi: int, stops, run_no: int):
    """Inclusive bounds of the values run ``run_no`` (1-based) emits, or None."""
    if hi < lo:
        return None
    if not stops:
        return (lo, hi) if run_no == 1 else None
    if run_no > len(stops):
        return None
    upper = stops[run_no - 1]
    if upper is None:
        return None
    earlier = [s for s in stops[:run_no - 1] if s is not None]
    start = lo if not earlier else max(lo, max(earlier) + 1)
    end = min(hi, upper)
    return (start, end) if start <= end else None


class RangeRunReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.run_no = int(options.get("run_no", "1"))
        self.piece = int(options.get("piece", str(PIECE)))

    def initialOffset(self) -> dict:
        return {"runs": 0}

    def latestOffset(self) -> dict:
        return {"runs": self.run_no}

    def _row_groups(self) -> list[tuple[str, int]]:
        filesystem, inner = resolve(self.path)
        dataset = ds.dataset(inner, filesystem=filesystem, format="parquet")
        return [(frag.path, rg.id) for frag in dataset.get_fragments() for rg in frag.row_groups]

    def partitions(self, start: dict, end: dict):
        runs = range(int(start["runs"]) + 1, int(end["runs"]) + 1)
        if not runs:
            return []
        groups = self._row_groups()
        return [RunSlice(r, path, rg) for r in runs for path, rg in groups]

    def commit(self, end: dict) -> None:
        pass

    def read(self, partition: RunSlice):
        filesystem, _ = resolve(self.path)
        with filesystem.open_input_file(partition.path) as f:
            table = pq.ParquetFile(f).read_row_group(
                partition.row_group, columns=["request_id", "lo", "hi", "stop_points"])
        for rid, lo, hi, stops in zip(*[table.column(c).to_pylist() for c in
                                         ("request_id", "lo", "hi", "stop_points")]):
            bounds = run_bounds(lo, hi, stops, partition.run_no)
            if bounds is None:
                continue
            for start in range(bounds[0], bounds[1] + 1, self.piece):
                yield (rid, start, min(bounds[1], start + self.piece - 1), partition.run_no)


class RangeRunSource(DataSource):
    """``spark.readStream.format("range_runs").option("path", ...).option("run_no", i)``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return RangeRunReader(self.options)



def run_values(pieces):
    """Expand the pieces of a run stream into ``request_id, value, run_no`` rows."""
    spread = pieces.repartition("request_id", "piece_lo")
    return spread.select("request_id", F.explode(F.sequence("piece_lo", "piece_hi")).alias("value"), "run_no")
