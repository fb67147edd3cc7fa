"""Reports on drivers and cars over whole careers: strength and reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.ranking import fit_strengths
from podium.plans.features import LATEST_RESULTS_SQL, latest_results
from podium.sources.tables import SourceTables

RETIRED = "R"
#: positionText of entries that never raced: failed to qualify, withdrawn.
NEVER_RACED = ("F", "W")


def driver_strengths(t: SourceTables) -> DataFrame:
    """One strength per driver from all finishing orders and the opponents met.

    Retired entries count at the place they were given. A driver twice as strong as another
    finishes ahead of them two times out of three.
    """
    entries = latest_results(t.results, ["raceId", "driverId", "positionOrder"])
    placed = entries.where(F.col("driverId").isNotNull() & F.col("positionOrder").isNotNull())
    return fit_strengths(placed, "raceId", "driverId", "positionOrder")


def retirement_by_lap(t: SourceTables) -> DataFrame:
    """Chance that a constructor's car is still running after each lap with a retirement.

    Cars that finished or were stopped early count as running up to their last lap only
    (Kaplan-Meier estimate). Entries are counted per lap first, so that the windows hold one
    row per lap, however many entries a constructor has.
    """
    entries = latest_results(t.results, ["constructorId", "positionText", "laps"])
    raced = entries.where(F.col("constructorId").isNotNull() & ~F.coalesce(F.col("positionText").isin(*NEVER_RACED), F.lit(False)))
    laps = raced.groupBy("constructorId", F.col("laps").alias("lap")).agg(
        F.count("*").alias("ended"), F.count_if(F.col("positionText") == RETIRED).alias("retired")
    )
    onwards = Window.partitionBy("constructorId").orderBy("lap").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy("constructorId").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    counted = laps.withColumn("running", F.sum("ended").over(onwards))
    kept = F.product((F.col("running") - F.col("retired")) / F.col("running")).over(so_far)
    return counted.withColumn("still_running", kept).where("retired > 0").select(
        "constructorId", "lap", "running", "retired", "still_running"
    )


# Reference SQL (DuckDB dialect).
RETIREMENT_BY_LAP_SQL = f"""
WITH laps AS (
  SELECT constructorId, laps AS lap, COUNT(*) AS ended, COUNT(*) FILTER (WHERE positionText = 'R') AS retired
  FROM ({LATEST_RESULTS_SQL})
  WHERE constructorId IS NOT NULL AND (positionText IS NULL OR positionText NOT IN ('F', 'W')) GROUP BY ALL),
counted AS (
  SELECT a.constructorId, a.lap, a.retired, SUM(b.ended) AS running
  FROM laps a JOIN laps b ON a.constructorId = b.constructorId AND b.lap >= a.lap GROUP BY ALL)
SELECT a.constructorId, a.lap, CAST(a.running AS BIGINT) AS running, a.retired,
       PRODUCT(1 - b.retired / b.running) AS still_running
FROM counted a JOIN counted b ON a.constructorId = b.constructorId AND b.lap <= a.lap
WHERE a.retired > 0 GROUP BY ALL"""
