"""A small keyed table that every micro-batch replaces as a whole.

Each version is a folder of its own and counts once its marker is written, so
readers never see half a table.  A replayed batch reads the versions before its
own and writes the same one again.  A version costs one row per key, however
many rows the stream has brought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.streaming import fsio


class Snapshots:
    def __init__(self, folder: str, schema: str):
        self.folder, self.schema = folder, schema
        self._written: list[int] = []

    def _path(self, version: int) -> str:
        return f"{self.folder}/v={version:012d}"

    def newest(self, before: int | None = None) -> int | None:
        """The newest finished version, or the newest before a given one."""
        done = [int(n[:-5]) for n in fsio.list_names(f"{self.folder}/_done") if n.endswith(".json")]
        return max((v for v in done if before is None or v < before), default=None)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest finished version; no rows if there is none."""
        version = self.newest(before)
        if version is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self._path(version))

    def write(self, table: DataFrame, version: int) -> None:
        """Finish a version.  Of those that this object wrote, the newest two
        stay: a replay of the last batch starts from the one before."""
        table.write.mode("overwrite").parquet(self._path(version))
        fsio.write_text(f"{self.folder}/_done/{version:012d}.json", "{}")
        self._written.append(version)
        while len(self._written) > 2:
            old = self._written.pop(0)
            fsio.remove(f"{self.folder}/_done/{old:012d}.json")
            fsio.remove(self._path(old))
