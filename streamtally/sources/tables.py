"""Bounded sources: tables read against a declared schema, as batch or stream.

A table lives at ``{tables_dir}/{name}.parquet``, either one Parquet file or a
folder of them.  Reads check the stored schema first (footer metadata only),
so a missing column or a changed type fails the job instead of silently
turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from streamtally.schemas import BY_NAME
from streamtally.streaming import fsio


class SchemaMismatch(ValueError):
    """The stored table does not carry a declared column with its declared type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    fields = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in fields:
            problems.append(f"missing column {f.name}")
        elif fields[f.name] != f.dataType:
            problems.append(f"column {f.name} is {fields[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a table as a batch DataFrame with exactly the declared columns."""
    declared = schema or BY_NAME[name]
    path = table_path(tables_dir, name)
    stored = spark.read.parquet(path)
    check_schema(stored.schema, declared, path)
    return stored.select(*[f.name for f in declared.fields])


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      schema: T.StructType | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of Parquet files with the declared schema.

    A folder table is streamed as is; a single-file table is streamed from its
    parent folder with a file-name filter, since the file source watches
    folders.  New files landing in the folder are picked up by later runs.
    """
    declared = schema or BY_NAME[name]
    path = table_path(tables_dir, name)
    check_schema(spark.read.parquet(path).schema, declared, path)
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fsio.is_dir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def read_folder_stream(spark: SparkSession, folder: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing folder, subfolders included, with a declared schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
