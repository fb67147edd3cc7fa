"""Readers for the source tables.

``SourceTables`` reads each table from a folder of Parquet tables with its declared
schema. The stored schema is compared with the declared one first (a footer read, no data
scan), so a drifted source fails loudly instead of being silently cast. Spark takes that
schema from one file; ``SourceTables.check_files`` compares all files of a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.sources.schemas import SOURCE_DDL, struct_of


class SchemaMismatch(ValueError):
    """A source's stored columns or types differ from its declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless names, order and types agree (nullability aside)."""
    if _shape(actual) != _shape(declared):
        raise SchemaMismatch(
            f"{name}: stored schema {_shape(actual)} differs from declared {_shape(declared)}"
        )


def read_declared(spark: SparkSession, path: str, ddl: str, name: str) -> DataFrame:
    """Read a Parquet table at ``path`` with the schema ``ddl``, refusing mismatches."""
    declared = struct_of(ddl)
    stored = spark.read.parquet(path).schema
    check_schema(stored, declared, name)
    return spark.read.schema(declared).parquet(path)


def file_shapes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Columns and types in the footer of each Parquet file named in column ``file``."""
    from pyarrow import parquet
    from pyarrow.fs import FileSystem

    for rows in batches:
        shapes = []
        for uri in rows["file"]:
            files, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            with files.open_input_file(path) as source:
                columns = parquet.ParquetFile(source).schema
                shapes.append(", ".join(f"{c.path} {c.physical_type} {c.logical_type}" for c in columns))
        yield rows.assign(shape=shapes)


def check_equal_files(table: DataFrame, name: str) -> None:
    """Raise SchemaMismatch unless all Parquet files behind ``table`` have the same columns
    and types. Executors read the footers; the driver gets at most two of the shapes."""
    spark, files = table.sparkSession, table.inputFiles()
    if len(files) < 2:
        return
    listed = spark.createDataFrame([(f,) for f in files], "file STRING")
    shapes = listed.repartition(min(len(files), 1000)).mapInPandas(file_shapes, "file STRING, shape STRING")
    found = shapes.groupBy("shape").agg(F.min("file").alias("file")).take(2)
    if len(found) > 1:
        raise SchemaMismatch(f"{name}: files differ: " + "; ".join(f"{r.file} has {r['shape']}" for r in found))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | T.StructType | None = None,
    null_value: str | None = None,
    header: bool = True,
) -> DataFrame:
    """Read CSV files with a header.

    Pass ``schema`` to skip the inference pass and fix the types; pass ``null_value``
    (for example ``\\N``) so that the missing-value marker does not turn numeric
    columns into text. Without a schema the types are inferred in an extra pass.
    """
    reader = spark.read.option("header", header).option("mode", "FAILFAST")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


class SourceTables:
    """The source tables stored as ``<root>/<name>.parquet``.

    Every accessor returns a lazy DataFrame; Catalyst prunes columns and pushes filters
    down to the Parquet scan, so a job reads only what it uses.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_declared(self.spark, self.path(name), SOURCE_DDL[name], name)

    def check_files(self, name: str) -> None:
        """Refuse a table of which any file differs from the declared schema."""
        check_equal_files(self.read(name), name)

    @property
    def results(self) -> DataFrame:
        return self.read("results")

    @property
    def races(self) -> DataFrame:
        return self.read("races")

    @property
    def drivers(self) -> DataFrame:
        return self.read("drivers")

    @property
    def constructors(self) -> DataFrame:
        return self.read("constructors")

    @property
    def qualifying(self) -> DataFrame:
        return self.read("qualifying")

    @property
    def model_runs(self) -> DataFrame:
        return self.read("model_runs")

    @property
    def race_predictions(self) -> DataFrame:
        return self.read("race_predictions")
