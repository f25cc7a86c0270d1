"""Small file operations of the driver on the shared folder.

Spark writes the data; these helpers only write and list markers and counters.
They use the session's own Hadoop filesystems, so a path means the same here
as in ``spark.read``: without a scheme it lies on the default filesystem, and
every store that Spark reads (``s3a``, ``hdfs``, ``dbfs``, ...) works.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _open(path: str):
    """The JVM, the filesystem of a path and the qualified path."""
    spark = SparkSession.active()
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return jvm, filesystem, filesystem.makeQualified(hadoop_path)


def qualified(path: str) -> str:
    """The path with its scheme, for readers outside the session."""
    return _open(path)[2].toString()


def exists(path: str) -> bool:
    _, filesystem, where = _open(path)
    return filesystem.exists(where)


def is_dir(path: str) -> bool:
    _, filesystem, where = _open(path)
    return filesystem.exists(where) and filesystem.getFileStatus(where).isDirectory()


def write_text(path: str, text: str) -> None:
    """Write a small file under a temporary name, then move it into place, so
    that readers see all of it or nothing; a replay replaces it."""
    jvm, filesystem, where = _open(path)
    part = where.suffix(".tmp")
    out = filesystem.create(part, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(where.toUri(), filesystem.getConf())
    options = SparkSession.active().sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(part, where, options)


def list_names(path: str) -> list[str]:
    """Base names of the entries of a folder; empty if it does not exist."""
    _, filesystem, where = _open(path)
    if not filesystem.exists(where):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(where))


def remove(path: str) -> None:
    """Delete a file or folder that the caller wrote in this run."""
    _, filesystem, where = _open(path)
    filesystem.delete(where, True)


def read_json(path: str) -> dict:
    """One small JSON document."""
    jvm, filesystem, where = _open(path)
    stream = filesystem.open(where)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
    finally:
        stream.close()
