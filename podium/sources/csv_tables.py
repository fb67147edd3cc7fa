r"""Source tables as CSV files with header lines.

Text comes back exactly as it was written: commas, quotes, line breaks, outer spaces,
backslashes and empty strings included. NULL is the field ``\N`` (or nothing at all
between two commas). So that the text ``\N`` stays apart from it, ``write_csv`` puts one
more backslash before text that begins with one, and the reader takes it away again.

Columns are found by their names in the header. Only columns that a job uses are checked
and converted: a missing one, or a value that is not of the declared type, fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.sources.schemas import SOURCE_DDL, struct_of
from podium.sources.tables import SourceTables

NULL_FIELD = "\\N"
_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "nullValue": NULL_FIELD, "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
_WHOLE = r"^[+-]?\d+$"
#: How values of each type are written; whatever else a cast would accept is refused.
_PATTERNS = {
    "int": _WHOLE,
    "bigint": _WHOLE,
    "double": r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)$",
    "date": r"^\d{4}-\d{2}-\d{2}$",
    "timestamp_ntz": r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write all rows and columns of ``df`` (plain types only) as CSV files at ``path``."""

    def field(name: str) -> Column:
        text = F.col(f"`{name}`").cast("string")
        marked = F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text)
        return F.coalesce(marked, F.lit(NULL_FIELD)).alias(name)

    df.select(*map(field, df.columns)).write.options(**_FORMAT, quoteAll=True).csv(path)


def _typed(field: T.StructField, table: str) -> Column:
    """The column's value in its declared type; anything else raises an error."""
    raw = F.col(f"`{field.name}`")
    kind = field.dataType.simpleString()
    if kind == "string":
        return F.when(raw.startswith("\\\\"), F.substring(raw, 2, 2**31 - 1)).otherwise(raw).alias(field.name)
    value = F.when(raw.rlike(_PATTERNS[kind]), raw.try_cast(field.dataType))
    wrong = F.raise_error(F.concat(F.lit(f"{table}.{field.name}: not a value of type {kind}: "), raw))
    return (
        F.when(raw.isNull(), F.lit(None)).when(value.isNull(), wrong).otherwise(value)
        .cast(field.dataType).alias(field.name)
    )


def read_declared_csv(spark: SparkSession, path: str, ddl: str, name: str) -> DataFrame:
    """Read the CSV files at ``path`` as the columns of ``ddl`` that their header names.

    All files of a table must have the same header. Columns that ``ddl`` does not name
    are ignored; one that the header lacks is missing from the result, so a job that uses
    it fails.
    """
    header = spark.read.options(**_FORMAT).csv(path).schema
    texts = (
        spark.read.options(**_FORMAT, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .schema(header).csv(path)
    )
    return texts.select(*[_typed(f, name) for f in struct_of(ddl).fields if f.name in header.names])


class CsvTables(SourceTables):
    """The source tables stored as ``<root>/<name>.csv``, for every job that takes
    ``SourceTables``."""

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.csv"

    def read(self, name: str) -> DataFrame:
        return read_declared_csv(self.spark, self.path(name), SOURCE_DDL[name], name)

    def check_files(self, name: str) -> None:
        """Nothing to do ahead: reading compares the header of every file."""
