"""Points streaks from a stream with late, repeated and moved results."""

import os
from datetime import date, datetime

import duckdb
from helpers import result, write_sources

from podium.sources.schemas import source_schema
from podium.sources.store import TableStore
from podium.sources.tables import SourceTables
from podium.streaming import streaks


def _write(spark, feed, name, rows):
    schema = source_schema("results")
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{feed}/{name}")


def test_late_and_moved_results_change_streaks(spark, scratch):
    races = [dict(raceId=i, year=2000 + i // 3, round=1, circuitId=1, name="r", date=date(2000 + i // 3, 1 + i % 3, 1)) for i in range(1, 7)]
    write_sources(spark, scratch, {"races": races})
    t, feed = SourceTables(spark, scratch), f"{scratch}/feed"
    store = TableStore(spark, f"{scratch}/store", database="streaks_test")

    def entry(i, driver, points, day=1, race=None):
        return result(i, race or i, driver, 5, 1, 1, datetime(2005, 1, day), points=points)

    def shown():
        out = streaks.stream_points_streaks(spark, f"{feed}/*", t, store, files_per_batch=1, buckets=3)
        return {r.driverId: tuple(r)[1:4] for r in out.collect()}

    _write(spark, feed, "a", [entry(i, 7, 1.0) for i in (1, 2, 4, 5)] + [entry(9, None, 1.0, race=1), entry(10, 8, 1.0, race=99)])
    assert shown() == {7: (4, 4, 4)}
    _write(spark, feed, "b", [entry(3, 7, 0.0)])  # late: splits the streak
    assert shown() == {7: (5, 2, 2)}
    _write(spark, feed, "c", [entry(3, 8, 0.0, 2), entry(6, 7, 0.0)])  # moved to driver 8: joins it again
    assert shown() == {7: (5, 0, 4), 8: (1, 0, 0)}
    _write(spark, feed, "d", [entry(3, 7, 0.0, 1), entry(3, 7, 2.0, 3)])  # an old version, then one that moves it back
    assert shown() == {7: (6, 0, 5)}
    assert shown() == {7: (6, 0, 5)}  # nothing new
    again = TableStore(spark, f"{scratch}/again", database="streaks_again_test")  # all files in one batch
    out = streaks.stream_points_streaks(spark, f"{feed}/*", t, again, buckets=3)
    assert {r.driverId: tuple(r)[1:4] for r in out.collect()} == {7: (6, 0, 5)}


def test_streaks_equal_reference_sql(spark, scratch, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for name in ("results", "races"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    want = {tuple(r) for r in con.execute(streaks.STREAM_POINTS_STREAKS_SQL).fetchall()}
    store = TableStore(spark, f"{scratch}/store", database="streaks_sql_test")
    out = streaks.stream_points_streaks(spark, f"{folder}/results.parquet*", SourceTables(spark, folder), store, buckets=3)
    assert {tuple(r) for r in out.collect()} == want
