"""The line source: newline-delimited text files read as an unbounded stream.

Every file landing in the folder is cut at each line terminator (LF, CR LF or
a lone CR) and each physical line becomes one row with a ``value`` column, as
a socket line source delivers them, but replayable from a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of the text files in ``folder``; new files are picked up."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
