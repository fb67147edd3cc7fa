"""Points streaks per driver, kept up to date as results arrive in any order.

A late result can join two streaks or split one, and a correction can move a result to
another driver. So each batch first notes whom it concerns: the drivers of its rows and
those who held the same results before. Their streaks are then computed anew from the latest
versions. The note is written before anything else changes, so a batch that is replayed
after a failure still knows the earlier holders.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.plans.features import LATEST_RESULTS_SQL
from podium.session import checkpointed
from podium.sources.store import TableStore
from podium.sources.tables import SourceTables
from podium.streaming.feeds import RESULTS_KEY, RESULTS_VERSION, checkpoint_path, read_feed, run_batches

ENTRIES_DDL = "resultId BIGINT, driverId BIGINT, raceId BIGINT, points DOUBLE, loaded_at TIMESTAMP_NTZ"
STREAKS_DDL = (
    "driverId BIGINT, entries BIGINT, current_streak BIGINT, longest_streak BIGINT, last_race_date DATE, computed_at BIGINT"
)


def _joined(a: Column, b: Column) -> Column:
    """Summary of two stretches of entries, the second one later: how many entries, how many
    at the start and at the end in unbroken succession score, and the most anywhere."""
    return F.struct(
        (a["entries"] + b["entries"]).alias("entries"),
        F.when(a["first"] == a["entries"], a["entries"] + b["first"]).otherwise(a["first"]).alias("first"),
        F.when(b["last"] == b["entries"], b["entries"] + a["last"]).otherwise(b["last"]).alias("last"),
        F.greatest(a["longest"], b["longest"], a["last"] + b["first"]).alias("longest"),
    )


def _summary(stretches: str) -> Column:
    """Summary of an array of stretches in order of time."""
    nothing = F.struct(*[F.lit(0).cast("long").alias(c) for c in ("entries", "first", "last", "longest")])
    ordered = F.transform(F.array_sort(stretches), lambda s: s["part"])
    return F.aggregate(ordered, nothing, _joined)


def points_streaks(entries: DataFrame, races: DataFrame) -> DataFrame:
    """Per driver: ``entries``, ``current_streak``, ``longest_streak`` and ``last_race_date``.

    ``entries`` are latest versions. Each season is summed up first, then the seasons, so no
    list is longer than a season or a career in years.
    """
    hit = F.when(F.col("points") > 0, 1).otherwise(0).cast("long")
    part = F.struct(F.lit(1).cast("long").alias("entries"), hit.alias("first"), hit.alias("last"), hit.alias("longest"))
    dated = entries.where(F.col("driverId").isNotNull()).join(races.select("raceId", "date"), "raceId")
    seasons = (
        dated.select("driverId", "date", F.struct("date", "raceId", "resultId", part.alias("part")).alias("stretch"))
        .groupBy("driverId", F.year("date").alias("year"))
        .agg(F.collect_list("stretch").alias("stretches"), F.max("date").alias("last_date"))
        .select("driverId", "last_date", F.struct("year", _summary("stretches").alias("part")).alias("stretch"))
    )
    careers = seasons.groupBy("driverId").agg(F.collect_list("stretch").alias("stretches"), F.max("last_date").alias("last_race_date"))
    return careers.withColumn("_s", _summary("stretches")).select(
        "driverId", "_s.entries", F.col("_s.last").alias("current_streak"), F.col("_s.longest").alias("longest_streak"), "last_race_date"
    )


def stream_points_streaks(
    spark: SparkSession, feed_path: str, t: SourceTables, store: TableStore,
    files_per_batch: int | None = None, buckets: int | None = None,
) -> DataFrame:
    """Current and longest run of races in the points, per driver with an entry."""
    if not store.exists("points_streaks"):
        store.create_keyed("driver_entries", ENTRIES_DDL, buckets)
        store.create_or_replace("concerned_drivers", "driverId BIGINT, batch BIGINT", partition_by=("batch",))
        store.create_keyed("points_streaks", STREAKS_DDL, buckets)
    races = t.races

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("resultId", "driverId", "raceId", "points", "loaded_at")
        before = store.read("driver_entries").join(rows.select("resultId").distinct(), "resultId", "left_semi")
        noted = store.read("concerned_drivers").where(F.col("batch") == batch_id)
        drivers = rows.select("driverId").union(before.select("driverId")).union(noted.select("driverId"))
        concerned = checkpointed(drivers.where("driverId IS NOT NULL").distinct())
        store.replace_partitions("concerned_drivers", concerned.withColumn("batch", F.lit(batch_id)))
        store.upsert("driver_entries", rows, RESULTS_KEY, RESULTS_VERSION)
        theirs = store.read_keyed("driver_entries").join(concerned, "driverId", "left_semi")
        # A driver who lost the last entry keeps a row without entries, which is not shown.
        found = concerned.join(points_streaks(theirs, races), "driverId", "left").withColumn("computed_at", F.lit(time.time_ns()))
        store.upsert("points_streaks", found, "driverId", ["computed_at"])

    run_batches(read_feed(spark, feed_path, "results", files_per_batch), update, checkpoint_path(store, "points_streaks"))
    return store.read_keyed("points_streaks").where("entries > 0").drop("computed_at")


# Reference SQL (DuckDB dialect) for the final state: entries between two misses are a streak.
STREAM_POINTS_STREAKS_SQL = f"""
WITH e AS (SELECT l.driverId, l.points > 0 AS hit, r.date,
                  COUNT(*) FILTER (WHERE NOT l.points > 0) OVER (
                    PARTITION BY l.driverId ORDER BY r.date, l.raceId, l.resultId ROWS UNBOUNDED PRECEDING) AS misses
           FROM ({LATEST_RESULTS_SQL}) l JOIN races r ON l.raceId = r.raceId WHERE l.driverId IS NOT NULL),
s AS (SELECT driverId, misses, COUNT(*) AS n, COUNT(*) FILTER (WHERE hit) AS streak, MAX(date) AS last_date
      FROM e GROUP BY ALL)
SELECT driverId, CAST(SUM(n) AS BIGINT) AS entries, arg_max(streak, misses) AS current_streak,
       MAX(streak) AS longest_streak, MAX(last_date) AS last_race_date
FROM s GROUP BY driverId"""
