"""Typed copies of the source tables, and the keyed latest-results table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.plans.features import LATEST_RESULTS_SQL
from podium.sources.schemas import SOURCE_DDL, SOURCE_TABLES, column_names
from podium.sources.store import TableStore
from podium.sources.tables import SourceTables


def ingest_source_tables(t: SourceTables, store: TableStore) -> DataFrame:
    """Read every source with its declared schema, write a typed copy, report shapes.

    A source whose stored columns or types differ in any file fails before anything is
    written.
    Text is copied as stored (``\\N`` stays two characters). Rerunning replaces the
    copies. Returns one row per table: name, rows, declared column count.
    """
    sources = {name: t.read(name) for name in SOURCE_TABLES}
    for name in sources:
        t.check_files(name)
    for name, df in sources.items():
        store.replace(name, df)
    report = None
    for name in SOURCE_TABLES:
        width = len(column_names(SOURCE_DDL[name]))
        shape = store.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(width).alias("column_count"),
        )
        report = shape if report is None else report.unionByName(shape)
    return report


def latest_results_upsert(t: SourceTables, store: TableStore, buckets: int | None = None) -> DataFrame:
    """Merge the results feed into ``latest_results`` keyed by resultId; read it back.

    The table is partitioned by a hash bucket of resultId; a merge rewrites only the
    buckets its keys fall in and keeps the latest ``loaded_at`` per key, so replaying
    the same input, or feeding it in batches of any size and order, changes nothing.
    """
    if not store.exists("latest_results"):
        store.create_keyed("latest_results", SOURCE_DDL["results"], buckets)
    store.upsert("latest_results", t.results, "resultId", ["loaded_at"])
    return store.read_keyed("latest_results")


# Reference SQL (DuckDB dialect).
LATEST_RESULTS_UPSERT_SQL = LATEST_RESULTS_SQL
INGEST_SOURCE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count, "
    f"{len(column_names(SOURCE_DDL[name]))} AS column_count FROM {name}"
    for name in SOURCE_TABLES
)
