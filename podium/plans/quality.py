"""Data-quality checks on the result feeds and their dimensions.

Feeds repeat deliveries, re-deliver corrected versions, arrive late, refer to missing
dimension rows and carry malformed text. Each check is an aggregation or an anti/left
join, so it scales with the feed and never gathers a group into one task.
``validate_results`` routes every latest version to clean or quarantine with the first
rule it breaks; its clean rows are exactly the rows the feature build keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.dates import parse_iso_date
from podium.functions.text import normal_form
from podium.operators.dedup import repeated_rows
from podium.operators.joins import enrich
from podium.plans.features import DOB_DATE_SQL, LATEST_RESULTS_SQL, latest_results
from podium.session import checkpointed
from podium.sources.store import TableStore
from podium.sources.tables import SourceTables

LATE_AFTER_DAYS = 7
MICROS_PER_DAY = 86_400 * 1_000_000

# Quarantine rules, in the order they are checked.
QUARANTINE_RULES = ("unknown_race", "unknown_driver", "null_constructor", "bad_grid", "bad_dob")


def duplicate_result_rows(t: SourceTables) -> DataFrame:
    """Deliveries that arrived more than once, identical in every column."""
    return repeated_rows(t.results).select("resultId", "loaded_at", "copies")


REFERENCES = (("race", "raceId"), ("driver", "driverId"), ("constructor", "constructorId"))


def orphan_result_references(t: SourceTables) -> DataFrame:
    """Latest versions whose race, driver or constructor id is NULL or dangling.

    One pass over the latest versions: each dimension contributes a found-marker by a
    left join, one aggregation counts all three references, and the nine counts are
    unpivoted into three rows.
    """
    rows = latest_results(t.results, ["raceId", "driverId", "constructorId"])
    dims = {"race": t.races, "driver": t.drivers, "constructor": t.constructors}
    for name, key in REFERENCES:
        ids = dims[name].select(key).distinct().withColumn(f"_{name}_found", F.lit(True))
        rows = enrich(rows, ids, key, [f"_{name}_found"])
    aggs = []
    for name, key in REFERENCES:
        missing = F.col(key).isNotNull() & F.col(f"_{name}_found").isNull()
        aggs += [
            F.count_if(F.col(key).isNull()).alias(f"{name}_null"),
            F.count_if(missing).alias(f"{name}_missing"),
            F.countDistinct(F.when(missing, F.col(key))).alias(f"{name}_distinct"),
        ]
    counts = rows.agg(*aggs)
    triples = ", ".join(
        f"'{name}', {name}_null, {name}_missing, {name}_distinct" for name, _ in REFERENCES
    )
    return counts.select(
        F.expr(
            f"stack(3, {triples}) AS (reference, null_refs, missing_refs, distinct_missing_ids)"
        )
    )


def late_result_rows(t: SourceTables, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Deliveries landing more than ``after_days`` days after their race day's midnight."""
    deliveries = t.results.select("resultId", "loaded_at", "raceId").distinct()
    races = t.races.select("raceId", F.col("date").alias("race_date"))
    joined = deliveries.join(races, "raceId", "inner")
    micros = F.expr("timestampdiff(MICROSECOND, CAST(race_date AS TIMESTAMP_NTZ), loaded_at)")
    late = joined.withColumn("_micros", micros).where(
        F.col("_micros") > F.lit(after_days * MICROS_PER_DAY)
    )
    return late.select(
        "resultId", "loaded_at", "raceId", "race_date",
        F.floor(F.col("_micros") / F.lit(MICROS_PER_DAY)).cast("int").alias("days_late"),
    )


def revised_results(t: SourceTables) -> DataFrame:
    """Entries delivered in two or more versions, with the first and last values."""
    out = t.results.groupBy("resultId").agg(
        F.countDistinct("loaded_at").alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("points", "loaded_at").alias("points_first"),
        F.max_by("points", "loaded_at").alias("points_last"),
        F.min_by("grid", "loaded_at").alias("grid_first"),
        F.max_by("grid", "loaded_at").alias("grid_last"),
        F.min_by("positionText", "loaded_at").alias("position_text_first"),
        F.max_by("positionText", "loaded_at").alias("position_text_last"),
    )
    return out.where(F.col("versions") >= 2)


def duplicate_race_driver_entries(t: SourceTables) -> DataFrame:
    """(raceId, driverId) pairs carried by two or more distinct results."""
    latest = latest_results(t.results, ["raceId", "driverId"]).where(F.col("driverId").isNotNull())
    out = latest.groupBy("raceId", "driverId").agg(
        F.countDistinct("resultId").alias("entries"),
        F.min("resultId").alias("first_result_id"),
        F.max("resultId").alias("last_result_id"),
    )
    return out.where(F.col("entries") >= 2)


def unparseable_birth_dates(t: SourceTables) -> DataFrame:
    """Drivers whose birth date text does not parse, with the entries they affect."""
    bad = t.drivers.where(parse_iso_date(F.col("dob")).isNull()).select("driverId", "dob")
    entries = (
        t.results.where(F.col("driverId").isNotNull())
        .join(bad.select("driverId"), "driverId", "left_semi")
        .groupBy("driverId")
        .agg(F.countDistinct("resultId").alias("entries"))
    )
    return bad.join(entries, "driverId", "left").select(
        "driverId", "dob", F.coalesce(F.col("entries"), F.lit(0)).alias("entries")
    )


def qualifying_multi_entries(t: SourceTables) -> DataFrame:
    """(raceId, driverId) pairs with two or more qualifying records."""
    q = t.qualifying.where(F.col("raceId").isNotNull() & F.col("driverId").isNotNull())
    out = q.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("position").cast("int").alias("best"),
        F.max("position").cast("int").alias("worst"),
    )
    return out.where(F.col("records") >= 2)


def nationality_text_variants(t: SourceTables) -> DataFrame:
    """Stored nationality values that share a normal form with another stored value.

    Values are counted first, so the normal form (a vectorised UDF) runs once per
    distinct value, not per row.
    """
    def values(df: DataFrame, kind: str) -> DataFrame:
        return (
            df.where(F.col("nationality").isNotNull())
            .groupBy("nationality")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("kind", F.lit(kind))
        )

    distinct = values(t.drivers, "driver").unionByName(values(t.constructors, "constructor"))
    normal = distinct.withColumn("normal_form", normal_form(F.col("nationality")))
    spellings = normal.groupBy("kind", "normal_form").agg(F.count(F.lit(1)).alias("_spellings"))
    shared = spellings.where(F.col("_spellings") > 1).drop("_spellings")
    return normal.join(shared, ["kind", "normal_form"], "inner").select(
        "kind", "nationality", "normal_form", "rows"
    )


def assess_versions(versions: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Add ``reason``: the first quarantine rule each results version breaks, or NULL.

    Works on any set of versions (a whole table or one streamed batch); the rules only
    look at the row itself and the race and driver tables.
    """
    race_ids = races.select("raceId").withColumn("_race_found", F.lit(True))
    people = drivers.select("driverId", "dob").withColumn("_driver_found", F.lit(True))
    rows = enrich(versions, race_ids, "raceId", ["_race_found"])
    rows = enrich(rows, people, "driverId", {"dob": "_dob", "_driver_found": "_driver_found"})
    reason = (
        F.when(F.col("_race_found").isNull(), F.lit("unknown_race"))
        .when(F.col("_driver_found").isNull(), F.lit("unknown_driver"))
        .when(F.col("constructorId").isNull(), F.lit("null_constructor"))
        .when(F.col("grid").isNull() | (F.col("grid") <= 0), F.lit("bad_grid"))
        .when(parse_iso_date(F.col("_dob")).isNull(), F.lit("bad_dob"))
    )
    return rows.withColumn("reason", reason).drop("_race_found", "_driver_found", "_dob")


def validate_results(t: SourceTables) -> DataFrame:
    """Every latest results version with its quarantine ``reason`` (NULL when clean)."""
    return assess_versions(latest_results(t.results), t.races, t.drivers)


def quarantine_invalid_results(t: SourceTables, store: TableStore) -> DataFrame:
    """Write ``clean_results`` and ``quarantined_results``; return the quarantine rows.

    The assessed versions feed both tables, so they are materialised once.
    """
    assessed = checkpointed(validate_results(t))
    store.replace("clean_results", assessed.where(F.col("reason").isNull()).drop("reason"))
    store.replace(
        "quarantined_results",
        assessed.where(F.col("reason").isNotNull()).select(
            "resultId", "raceId", "driverId", "loaded_at", "reason"
        ),
    )
    return store.read("quarantined_results")


# Reference SQL (DuckDB dialect).
DUPLICATE_RESULT_ROWS_SQL = """
SELECT resultId, loaded_at, COUNT(*) AS copies FROM results
GROUP BY ALL HAVING COUNT(*) > 1"""

ORPHAN_RESULT_REFERENCES_SQL = f"""
WITH l AS ({LATEST_RESULTS_SQL})
SELECT 'race' AS reference, COUNT(*) FILTER (WHERE l.raceId IS NULL) AS null_refs,
       COUNT(*) FILTER (WHERE l.raceId IS NOT NULL AND r.raceId IS NULL) AS missing_refs,
       COUNT(DISTINCT CASE WHEN l.raceId IS NOT NULL AND r.raceId IS NULL THEN l.raceId END)
         AS distinct_missing_ids
FROM l LEFT JOIN races r ON l.raceId = r.raceId
UNION ALL
SELECT 'driver', COUNT(*) FILTER (WHERE l.driverId IS NULL),
       COUNT(*) FILTER (WHERE l.driverId IS NOT NULL AND d.driverId IS NULL),
       COUNT(DISTINCT CASE WHEN l.driverId IS NOT NULL AND d.driverId IS NULL THEN l.driverId END)
FROM l LEFT JOIN drivers d ON l.driverId = d.driverId
UNION ALL
SELECT 'constructor', COUNT(*) FILTER (WHERE l.constructorId IS NULL),
       COUNT(*) FILTER (WHERE l.constructorId IS NOT NULL AND c.constructorId IS NULL),
       COUNT(DISTINCT CASE WHEN l.constructorId IS NOT NULL AND c.constructorId IS NULL
                      THEN l.constructorId END)
FROM l LEFT JOIN constructors c ON l.constructorId = c.constructorId"""

LATE_RESULT_ROWS_SQL = """
SELECT d.resultId, d.loaded_at, d.raceId, r.date AS race_date,
       CAST(FLOOR(date_diff('microsecond', CAST(r.date AS TIMESTAMP), d.loaded_at) / 86400000000.0)
            AS INTEGER) AS days_late
FROM (SELECT DISTINCT resultId, loaded_at, raceId FROM results) d
JOIN races r ON d.raceId = r.raceId
WHERE date_diff('microsecond', CAST(r.date AS TIMESTAMP), d.loaded_at) > 7 * 86400000000"""

REVISED_RESULTS_SQL = """
WITH v AS (SELECT DISTINCT resultId, loaded_at, points, grid, positionText FROM results),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY resultId ORDER BY loaded_at) AS up,
             ROW_NUMBER() OVER (PARTITION BY resultId ORDER BY loaded_at DESC) AS down,
             COUNT(*) OVER (PARTITION BY resultId) AS versions FROM v)
SELECT f.resultId, f.versions, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at,
       f.points AS points_first, l.points AS points_last, f.grid AS grid_first, l.grid AS grid_last,
       f.positionText AS position_text_first, l.positionText AS position_text_last
FROM r f JOIN r l ON f.resultId = l.resultId AND f.up = 1 AND l.down = 1
WHERE f.versions >= 2"""

DUPLICATE_RACE_DRIVER_ENTRIES_SQL = f"""
SELECT raceId, driverId, COUNT(DISTINCT resultId) AS entries,
       MIN(resultId) AS first_result_id, MAX(resultId) AS last_result_id
FROM ({LATEST_RESULTS_SQL}) WHERE driverId IS NOT NULL
GROUP BY raceId, driverId HAVING COUNT(DISTINCT resultId) >= 2"""

UNPARSEABLE_BIRTH_DATES_SQL = f"""
SELECT d.driverId, d.dob, COALESCE(e.entries, 0) AS entries
FROM drivers d
LEFT JOIN (SELECT driverId, COUNT(DISTINCT resultId) AS entries FROM results
           WHERE driverId IS NOT NULL GROUP BY driverId) e ON d.driverId = e.driverId
WHERE ({DOB_DATE_SQL}) IS NULL"""

QUALIFYING_MULTI_ENTRIES_SQL = """
SELECT raceId, driverId, COUNT(*) AS records, CAST(MIN(position) AS INTEGER) AS best,
       CAST(MAX(position) AS INTEGER) AS worst
FROM qualifying WHERE raceId IS NOT NULL AND driverId IS NOT NULL
GROUP BY raceId, driverId HAVING COUNT(*) >= 2"""

NATIONALITY_TEXT_VARIANTS_SQL = """
WITH v AS (
  SELECT 'driver' AS kind, nationality, COUNT(*) AS rows FROM drivers
  WHERE nationality IS NOT NULL GROUP BY nationality
  UNION ALL
  SELECT 'constructor', nationality, COUNT(*) FROM constructors
  WHERE nationality IS NOT NULL GROUP BY nationality),
n AS (SELECT *, lower(nfc_normalize(trim(nationality, E' \\t\\n\\r\\f\\v'))) AS normal_form FROM v)
SELECT kind, nationality, normal_form, rows FROM n
WHERE (kind, normal_form) IN (SELECT kind, normal_form FROM n GROUP BY ALL HAVING COUNT(*) > 1)"""

QUARANTINE_INVALID_RESULTS_SQL = f"""
SELECT l.resultId, l.raceId, l.driverId, l.loaded_at,
       CASE WHEN r.raceId IS NULL THEN 'unknown_race'
            WHEN d.driverId IS NULL THEN 'unknown_driver'
            WHEN l.constructorId IS NULL THEN 'null_constructor'
            WHEN l.grid IS NULL OR l.grid <= 0 THEN 'bad_grid'
            WHEN ({DOB_DATE_SQL}) IS NULL THEN 'bad_dob' END AS reason
FROM ({LATEST_RESULTS_SQL}) l
LEFT JOIN races r ON l.raceId = r.raceId
LEFT JOIN drivers d ON l.driverId = d.driverId
WHERE r.raceId IS NULL OR d.driverId IS NULL OR l.constructorId IS NULL
   OR l.grid IS NULL OR l.grid <= 0 OR ({DOB_DATE_SQL}) IS NULL"""
