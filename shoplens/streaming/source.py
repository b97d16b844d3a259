"""Streaming reads of retail tables stored as Parquet files or folders."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.schema import schema_of
from shoplens.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over one retail table, files taken oldest first.

    A table stored as one file is streamed from its folder with a file-name
    filter, since the file source watches folders.
    """
    path = table_path(root, table)
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(schema_of(table)).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split(":")[-1])
    if single:
        return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    return reader.parquet(path)
