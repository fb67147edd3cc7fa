"""Form before a race: what each driver and constructor had achieved by then.

Results are corrected after the fact, so a feature for a race may only use what had been
delivered before its day. Each delivered version of a result is therefore valid for a
stretch of days: from the day after it landed (and after its own race) until the day the
next version replaces it. A version adds its starts, wins and points on the first of these
days and takes them back after the last; the record before a race is the running sum of
these changes. They are summed per driver (or constructor) and day first, so a running sum
covers at most one row per calendar day, however many results one constructor has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.numeric import flag
from podium.operators.joins import enrich
from podium.plans.features import ENTRY_ROWS_SQL, entry_rows
from podium.session import checkpointed
from podium.sources.tables import SourceTables

MEASURES = ("starts", "wins", "points")


def result_changes(results: DataFrame, races: DataFrame) -> DataFrame:
    """``driverId, constructorId, day, starts, wins, points``: what each delivered version
    changes in the known results, and from which day on.

    Copies of a delivery are valid for no day, except the last of them. Points are summed
    as decimals, so that what is taken back cancels exactly.
    """
    versions = Window.partitionBy("resultId").orderBy("loaded_at")
    own = results.select(
        "resultId", "raceId", "driverId", "constructorId", "positionOrder", "points", "loaded_at",
        F.lead("loaded_at").over(versions).alias("replaced_at"),
    )
    own = enrich(own, races, "raceId", {"date": "race_day"}, how="inner")
    first = F.date_add(F.greatest(F.to_date("loaded_at"), F.col("race_day")), 1)
    after = F.date_add(F.to_date("replaced_at"), 1)
    valid = own.select(
        "driverId", "constructorId", first.alias("first"), after.alias("after"),
        flag(F.col("positionOrder") == 1).alias("wins"),
        F.coalesce(F.col("points").cast("decimal(28,9)"), F.lit(0)).alias("points"),
    ).where(F.col("after").isNull() | (F.col("first") < F.col("after")))
    steps = F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.col("after").alias("day"), F.lit(-1).alias("sign")),
    )
    return (
        valid.select("*", F.explode(steps).alias("step")).where("step.day IS NOT NULL")
        .select(
            "driverId", "constructorId", "step.day", F.col("step.sign").alias("starts"),
            (F.col("wins") * F.col("step.sign")).alias("wins"), (F.col("points") * F.col("step.sign")).alias("points"),
        )
    )


def record_before(changes: DataFrame, entries: DataFrame, who: str, prefix: str) -> DataFrame:
    """One row per distinct (``who``, ``day``) of ``entries`` with the running sums of
    ``changes`` up to that day, as ``<prefix>_starts``, ``_wins`` and ``_points``."""
    asked = entries.select(who, "day", *[F.lit(0).alias(m) for m in MEASURES], F.lit(1).alias("asked"))
    known = changes.where(F.col(who).isNotNull()).select(who, "day", *MEASURES, F.lit(0).alias("asked"))
    days = known.unionByName(asked).groupBy(who, "day").agg(
        *[F.sum(m).alias(m) for m in MEASURES], F.max("asked").alias("asked")
    )
    until = Window.partitionBy(who).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [
        F.sum(m).over(until).cast("double" if m == "points" else "long").alias(f"{prefix}_{m}") for m in MEASURES
    ]
    return days.select(who, "day", "asked", *sums).where("asked = 1").drop("asked")


def pre_race_form(t: SourceTables) -> DataFrame:
    """One row per feature row: ``resultId`` and the record of its driver and of its
    constructor before the day of its race (0 without known results)."""
    entries = entry_rows(t).select("resultId", "raceId", "driverId", "constructorId")
    entries = checkpointed(enrich(entries, t.races, "raceId", {"date": "day"}))
    changes = checkpointed(
        result_changes(t.results, t.races).groupBy("driverId", "constructorId", "day").agg(
            *[F.sum(m).alias(m) for m in MEASURES]
        )
    )
    for who, prefix in (("driverId", "driver"), ("constructorId", "constructor")):
        record = record_before(changes, entries, who, prefix)
        entries = enrich(entries, record, [who, "day"], [f"{prefix}_{m}" for m in MEASURES])
    return entries.drop("raceId", "driverId", "constructorId", "day")


def _record_sql(who: str, prefix: str) -> str:
    return f"""
SELECT e.resultId, COUNT(v.resultId) AS {prefix}_starts,
       COUNT(*) FILTER (WHERE v.positionOrder = 1) AS {prefix}_wins,
       COALESCE(SUM(v.points), 0) AS {prefix}_points
FROM days e LEFT JOIN versions v
  ON v.{who} = e.{who} AND v.race_day < e.day AND v.loaded_at < e.day
 AND (v.replaced_at IS NULL OR v.replaced_at >= e.day)
GROUP BY e.resultId"""


# The same record, found by comparing every entry with all results of its driver and
# constructor.
PRE_RACE_FORM_SQL = f"""
WITH entries AS ({ENTRY_ROWS_SQL}),
days AS (SELECT e.*, r.date AS day FROM entries e JOIN races r USING (raceId)),
deliveries AS (SELECT DISTINCT resultId, raceId, driverId, constructorId, positionOrder, points, loaded_at
               FROM results),
versions AS (SELECT d.*, r.date AS race_day,
                    LEAD(loaded_at) OVER (PARTITION BY resultId ORDER BY loaded_at) AS replaced_at
             FROM deliveries d LEFT JOIN races r USING (raceId)),
drivers_ AS ({_record_sql("driverId", "driver")}),
constructors_ AS ({_record_sql("constructorId", "constructor")})
SELECT resultId, driver_starts, driver_wins, driver_points,
       constructor_starts, constructor_wins, constructor_points
FROM drivers_ JOIN constructors_ USING (resultId)
"""
