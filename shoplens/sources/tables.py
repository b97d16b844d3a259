"""Loading the retail tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from shoplens.session import session_memo
from shoplens.sources.schema import RETAIL_TABLES, schema_of


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column names and types."""


def _shape(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_path(root: str, table: str) -> str:
    """Location of ``table`` below ``root``: a Parquet file or folder named ``<table>.parquet``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def stored_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``; None if nothing was written there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one retail table and verify it against its declared schema.

    Column names, order and types must match exactly; nothing is coerced.
    Only file footers are read for the check. Like Spark's table cache, the
    checked reader is kept for the session; call :func:`refresh_tables`
    after the stored files change.
    """
    memo = session_memo(spark)
    key = ("table", table_path(root, table))
    if key not in memo:
        declared = schema_of(table)
        df = spark.read.parquet(table_path(root, table))
        if _shape(df.schema) != _shape(declared):
            raise SchemaMismatch(
                f"{table}: stored columns {_shape(df.schema)} differ from declared {_shape(declared)}"
            )
        memo[key] = df
    return memo[key]


def check_part_files(spark: SparkSession, root: str, table: str) -> None:
    """Raise :class:`SchemaMismatch` if any part file of a table differs from the declaration.

    Spark samples one file for a table's columns and fills those that another file lacks
    with NULL. Here the executors read the footer of every file, with PyArrow, which must
    be able to open the store. A table of one file needs no more than Spark's own check.
    """
    files = read_table(spark, root, table).inputFiles()
    if len(files) < 2:
        return
    declared = str(_shape(schema_of(table)))

    def differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url in batch.column(0).to_pylist():
                store, path = FileSystem.from_uri(url)
                stored = str(_shape(from_arrow_schema(pq.read_schema(path, filesystem=store), prefer_timestamp_ntz=True)))
                if stored != declared:
                    yield pa.RecordBatch.from_pydict({"file": [url], "columns": [stored]})

    names = spark.createDataFrame([(file,) for file in files], "file string")
    wrong = names.mapInArrow(differing, "file string, columns string").first()
    if wrong:
        raise SchemaMismatch(f"{table}: {wrong.file} has columns {wrong.columns}, declared are {declared}")


def refresh_tables(spark: SparkSession) -> None:
    """Forget the session's checked readers and size checks, so files are listed again."""
    session_memo(spark).clear()


class RetailTables:
    """Lazily loaded retail tables below one folder, one attribute per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RETAIL_TABLES:
            df = read_table(self.spark, self.root, name)
            setattr(self, name, df)
            return df
        raise AttributeError(name)

    @cached_property
    def all(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RETAIL_TABLES}

    def register(self) -> None:
        """Make every table queryable in SQL under its own name."""
        for name, df in self.all.items():
            df.createOrReplaceTempView(name)
