"""A folder of Parquet tables registered in the session catalog.

Every table lives in a folder of its own below ``<root>`` and is registered as
``<database>.<name>`` so it can be read back by name. Four write patterns cover the jobs:

- ``replace``: create or replace a whole table from a DataFrame or an empty typed frame;
- ``append``: add rows;
- ``replace_partitions``: dynamic partition overwrite, so that rewriting one run's rows
  (tables partitioned by ``run_id``) leaves every other run's rows alone and a rerun
  replaces instead of duplicating;
- ``upsert``: keyed tables partitioned by a hash bucket of the key. A batch rewrites only
  the buckets its keys fall in, keeping per key the row that ranks highest by a version
  column. Replaying a batch, or feeding batches in any order, gives the same table.

A replaced table moves to a new folder and its earlier files stay, so a store never
deletes what it finds below its root, and readers of the earlier version can finish.

A lasting store also keeps its tables' definitions below the root, so that a later session
finds the tables even if it has another catalog.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.operators.dedup import latest_per_key

BUCKET_COLUMN = "_bucket"
BUCKET_PROPERTY = "podium.buckets"
#: What follows a table's name in its CREATE TABLE statement; the latest one counts.
DEFINITION_DDL = "name STRING, definition STRING, kept_at TIMESTAMP_NTZ"

# Inserts into catalog tables take the partition overwrite mode from the session, not
# from a write option, so the store sets it around each insert; the lock keeps two
# threads of one process from interleaving those settings.
_OVERWRITE_MODE_LOCK = threading.RLock()


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str):
    """Run a block with ``spark.sql.sources.partitionOverwriteMode`` set to ``mode``."""
    key = "spark.sql.sources.partitionOverwriteMode"
    with _OVERWRITE_MODE_LOCK:
        previous = spark.conf.get(key)
        spark.conf.set(key, mode)
        try:
            yield
        finally:
            spark.conf.set(key, previous)


def conform(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Select the schema's columns in its order, cast to its types.

    Under ANSI mode a value that does not fit (an id above the INT range cast to INT)
    fails the job instead of wrapping around.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def bucket_of(key: str | Column, buckets: int) -> Column:
    """Stable hash bucket of a key column, independent of partitioning."""
    key_col = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(key_col), F.lit(buckets)).cast("int")


class TableStore:
    """Parquet tables under ``root``, registered in the catalog database ``database``.

    A database created here gets its location under ``root`` too, so a store writes
    nothing outside its own folder. Open a store as ``lasting`` in every session to find
    the tables of earlier ones; one session at a time may write to it.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "podium", lasting: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.lasting = lasting
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_catalog'"
        )
        if lasting:
            self._register_found_tables()

    def _register_found_tables(self) -> None:
        """Register the tables whose definitions earlier sessions kept below the root."""
        try:
            kept = self.spark.read.schema(DEFINITION_DDL).parquet(f"{self.root}/_definitions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return  # a new store
        found = kept.groupBy("name").agg(F.max_by("definition", "kept_at").alias("definition")).collect()
        for table in found:
            if not self.exists(table["name"]):
                self.spark.sql(f"CREATE TABLE {self.qualified(table['name'])} {table['definition']}")
                if "PARTITIONED BY" in table["definition"]:
                    self.spark.sql(f"ALTER TABLE {self.qualified(table['name'])} RECOVER PARTITIONS")

    def _keep_definition(self, name: str) -> None:
        if self.lasting:
            created = self.spark.sql(f"SHOW CREATE TABLE {self.qualified(name)}").first()[0]
            row = [(name, created[created.index("(") :], datetime.now(timezone.utc).replace(tzinfo=None))]
            definition = self.spark.createDataFrame(row, DEFINITION_DDL).coalesce(1)
            definition.write.mode("append").parquet(f"{self.root}/_definitions")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def schema(self, name: str) -> T.StructType:
        return self.read(name).schema

    def list_tables(self) -> DataFrame:
        return self.spark.sql(f"SHOW TABLES IN `{self.database}`")

    def create_or_replace(
        self, name: str, schema: T.StructType | str, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty typed table, replacing any table of that name."""
        if isinstance(schema, str):
            schema = T.StructType.fromDDL(schema)
        empty = self.spark.createDataFrame([], schema)
        self.replace(name, empty, partition_by)

    def replace(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Replace the table's rows and schema with ``df``.

        ``df`` must not read this table itself; use ``replace_partitions`` or cut the
        lineage first.
        """
        folder = f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("overwrite").format("parquet").option("path", folder)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(name))
        self._keep_definition(name)

    def _insert(self, name: str, df: DataFrame, overwrite: bool) -> None:
        table_schema = self.schema(name)
        rows = conform(df, table_schema)
        with overwrite_mode(self.spark, "dynamic"):
            rows.write.insertInto(self.qualified(name), overwrite=overwrite)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, matched to the table's columns by name and cast to its types."""
        self._insert(name, df, overwrite=False)

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Overwrite only the partitions that ``df`` has rows for."""
        self._insert(name, df, overwrite=True)

    # Keyed tables -----------------------------------------------------------------

    def create_keyed(self, name: str, schema: T.StructType | str, buckets: int | None = None) -> None:
        """Create an empty keyed table partitioned by a hash bucket of the key.

        The number of buckets (the session's shuffle partitions by default) is stored
        with the table, so later merges use it whatever their session is set to.
        """
        if isinstance(schema, str):
            schema = T.StructType.fromDDL(schema)
        count = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        bucketed = T.StructType(list(schema.fields) + [T.StructField(BUCKET_COLUMN, T.IntegerType())])
        self.create_or_replace(name, bucketed, partition_by=(BUCKET_COLUMN,))
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ('{BUCKET_PROPERTY}' = '{count}')")
        self._keep_definition(name)

    def bucket_count(self, name: str) -> int:
        """The number of buckets a keyed table was created with."""
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").where(F.col("key") == BUCKET_PROPERTY).first()
        if found is None:
            raise ValueError(f"{name} is not a keyed table")
        return int(found["value"])

    def read_keyed(self, name: str) -> DataFrame:
        return self.read(name).drop(BUCKET_COLUMN)

    def upsert(self, name: str, batch: DataFrame, key: str, version: Sequence[str]) -> list[int]:
        """Merge ``batch`` into a keyed table, keeping per key the highest ``version``.

        Only the buckets that the batch's keys fall in are read and rewritten, one file
        each; their numbers (at most one per bucket) come from a scan of the batch's key
        column and are returned. The batch is reduced per key, so a key repeated many
        times in one batch is combined map-side before any shuffle.
        """
        buckets = self.bucket_count(name)
        columns = [f.name for f in self.schema(name).fields if f.name != BUCKET_COLUMN]
        incoming = latest_per_key(batch.select(*columns), key, version)
        incoming = incoming.withColumn(BUCKET_COLUMN, bucket_of(key, buckets))
        touched = [r[0] for r in batch.select(bucket_of(key, buckets)).distinct().collect()]
        current = self.read(name).where(F.col(BUCKET_COLUMN).isin(touched))
        merged = latest_per_key(current.unionByName(incoming), [key, BUCKET_COLUMN], version)
        self.replace_partitions(name, merged.repartition(BUCKET_COLUMN))
        return touched
