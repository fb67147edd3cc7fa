"""From result feeds to model-ready feature rows.

Steps, each a lazy DataFrame that Catalyst plans as one job:

1. keep each entry's latest delivered version (``latest_results``);
2. drop entries with no usable grid slot or no constructor (filters on the fact, before
   any join, so they reach the shuffle early);
3. left-join race (year, round, circuit), driver (birth date, nationality), constructor
   (nationality) and the best qualifying position per race and driver;
4. derive the age in calendar years from a strictly parsed birth date, drop rows
   without one (this also drops unknown races and drivers), fill a missing qualifying
   position with the sentinel 99 and label winners (finishing order 1);
5. encode the two nationalities with sorted dictionaries fitted on the kept rows.

The planner and adaptive execution choose how to join by the tables' sizes in bytes: the
constructor list is small and fixed, while races, drivers and qualifying grow with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.dates import age_in_years, parse_iso_date
from podium.functions.numeric import flag
from podium.operators.codes import apply_codes, fit_codes
from podium.operators.dedup import latest_per_key
from podium.operators.joins import enrich
from podium.session import checkpointed, written
from podium.sources.schemas import FEATURE_COLUMNS
from podium.sources.tables import SourceTables

NO_QUALIFYING = 99
# The results columns the feature build reads.
ENTRY_COLUMNS = ("resultId", "raceId", "driverId", "constructorId", "grid", "positionOrder")
# Values of the winner label.
LABELS = (0, 1)
FEATURE_ROW_COLUMNS = (
    "resultId", "raceId", "driverId", "constructorId", "grid", "qual_position",
    "circuitId", "year", "round", "driver_age", "driver_nat_code",
    "constructor_nat_code", "winner",
)


def latest_results(results: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per resultId: its latest delivered version, columns unchanged.

    Pass ``columns`` to keep only those (plus resultId and loaded_at): the projection
    happens before the aggregation, so the scan reads only them.
    """
    if columns is not None:
        keep = ["resultId", *[c for c in columns if c not in ("resultId", "loaded_at")], "loaded_at"]
        results = results.select(*keep)
    return latest_per_key(results, "resultId", "loaded_at")


def best_qualifying(qualifying: DataFrame) -> DataFrame:
    """Per (raceId, driverId): the lowest non-NULL position and the record count.

    Records with a NULL raceId or driverId are ignored; a pair whose positions are all
    NULL keeps a NULL best position.
    """
    return (
        qualifying.where(F.col("raceId").isNotNull() & F.col("driverId").isNotNull())
        .groupBy("raceId", "driverId")
        .agg(
            F.min("position").cast("int").alias("qual_position"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def enriched_results(t: SourceTables) -> DataFrame:
    """Latest versions with race, driver and constructor attributes, names not clashing.

    Every latest version is kept; attributes of a missing dimension row are NULL.
    """
    latest = latest_results(t.results, list(ENTRY_COLUMNS)).select(*ENTRY_COLUMNS)
    out = enrich(latest, t.races, "raceId", ["year", "round", "circuitId"])
    out = enrich(out, t.drivers, "driverId", {"dob": "dob", "nationality": "driver_nationality"})
    out = enrich(
        out, t.constructors, "constructorId",
        {"nationality": "constructor_nationality"},
    )
    return out


def entry_rows(t: SourceTables) -> DataFrame:
    """Feature rows before category coding, with both nationalities as text and
    ``has_qualifying`` (a real qualifying position exists, not the sentinel)."""
    return entry_rows_of(latest_results(t.results, list(ENTRY_COLUMNS)), t)


def entry_rows_of(versions: DataFrame, t: SourceTables) -> DataFrame:
    """``entry_rows`` for a given set of results versions (one per resultId), such as
    one streamed batch reduced to its latest versions."""
    latest = versions.select(*ENTRY_COLUMNS)
    usable = latest.where((F.col("grid") > 0) & F.col("constructorId").isNotNull())
    out = enrich(usable, t.races, "raceId", ["year", "round", "circuitId"])
    out = enrich(out, t.drivers, "driverId", {"dob": "dob", "nationality": "driver_nationality"})
    out = enrich(
        out, t.constructors, "constructorId",
        {"nationality": "constructor_nationality"},
    )
    qual = best_qualifying(t.qualifying).select("raceId", "driverId", "qual_position")
    out = enrich(out, qual, ["raceId", "driverId"], {"qual_position": "_best_position"})
    out = out.withColumn("driver_age", age_in_years(F.col("year"), parse_iso_date(F.col("dob"))))
    return out.where(F.col("driver_age").isNotNull()).select(
        "resultId", "raceId", "driverId", "constructorId", "grid",
        F.coalesce(F.col("_best_position"), F.lit(NO_QUALIFYING)).cast("int").alias("qual_position"),
        "circuitId", "year", "round", "driver_age",
        "driver_nationality", "constructor_nationality",
        flag(F.col("positionOrder") == 1).alias("winner"),
        F.col("_best_position").isNotNull().alias("has_qualifying"),
    )


def nationality_dictionaries(rows: DataFrame) -> DataFrame:
    """The two dictionaries ``(kind, nationality, code)``, kind 'driver' or 'constructor'.

    Both kinds come from one pass over the rows; the distinct values (a small table)
    are materialised before they are ranked, so the rows are read once.
    """
    pairs = F.array(
        F.struct(F.lit("driver").alias("kind"), F.col("driver_nationality").alias("nationality")),
        F.struct(F.lit("constructor").alias("kind"), F.col("constructor_nationality").alias("nationality")),
    )
    values = (
        rows.select(F.explode(pairs).alias("_v"))
        .select("_v.kind", "_v.nationality")
        .where(F.col("nationality").isNotNull())
        .distinct()
    )
    return fit_codes(checkpointed(values), "nationality", by=["kind"])


def encode_nationalities(rows: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Apply the dictionaries; NULL or unknown nationalities code as -1.

    Dictionaries read from files have a known size in bytes: the planner broadcasts small
    ones, so that the feature rows are not shuffled by nationality (a few hold most rows),
    and joins larger ones with adaptive skew splitting.
    """
    for kind in ("driver", "constructor"):
        table = dictionaries.where(F.col("kind") == kind).select("nationality", "code")
        rows = apply_codes(
            rows, table, f"{kind}_nationality", f"{kind}_nat_code", dictionary_value="nationality"
        )
    return rows.select(*FEATURE_ROW_COLUMNS)


def race_features(t: SourceTables, dictionaries: DataFrame | None = None) -> DataFrame:
    """One feature row per kept resultId: ids, nine features and the winner label.

    Without ``dictionaries`` the codes are fitted on the kept rows; with saved
    dictionaries (deployment) they are only applied.
    """
    rows = checkpointed(entry_rows(t))
    if dictionaries is None:
        dictionaries = written(nationality_dictionaries(rows), "dictionaries")
    return encode_nationalities(rows, dictionaries)


def feature_matrix(features: DataFrame) -> DataFrame:
    """``resultId``, the nine features as ``ARRAY<DOUBLE>`` in model order, ``winner``."""
    array = F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS])
    guarded = F.when(
        F.exists(array, lambda v: v.isNull()),
        F.raise_error(F.lit("a feature is NULL")),
    ).otherwise(array)
    return features.select("resultId", guarded.alias("features"), "winner")


# Reference SQL (DuckDB dialect) stating what the feature rows are; the tests compare
# the Spark plans above with it. Each entry's latest version first:
LATEST_RESULTS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY resultId ORDER BY loaded_at DESC) AS _rn
  FROM results) WHERE _rn = 1
"""

# A birth date parses only as exactly YYYY-MM-DD naming a real date.
DOB_DATE_SQL = (
    "CASE WHEN regexp_full_match(d.dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(TRY_STRPTIME(d.dob, '%Y-%m-%d') AS DATE) END"
)

ENTRY_ROWS_SQL = f"""
SELECT l.resultId, l.raceId, l.driverId, l.constructorId, l.grid,
       CAST(COALESCE(q.qual_position, 99) AS INTEGER) AS qual_position,
       r.circuitId, r.year, r.round,
       CAST(r.year - YEAR({DOB_DATE_SQL}) AS INTEGER) AS driver_age,
       d.nationality AS driver_nationality, c.nationality AS constructor_nationality,
       CASE WHEN l.positionOrder = 1 THEN 1 ELSE 0 END AS winner,
       q.qual_position IS NOT NULL AS has_qualifying
FROM ({LATEST_RESULTS_SQL}) l
LEFT JOIN races r ON l.raceId = r.raceId
LEFT JOIN drivers d ON l.driverId = d.driverId
LEFT JOIN constructors c ON l.constructorId = c.constructorId
LEFT JOIN (SELECT raceId, driverId, MIN(position) AS qual_position FROM qualifying
           WHERE raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY raceId, driverId) q
  ON l.raceId = q.raceId AND l.driverId = q.driverId
WHERE l.grid > 0 AND l.constructorId IS NOT NULL
  AND r.year - YEAR({DOB_DATE_SQL}) IS NOT NULL
"""

RACE_FEATURES_SQL = f"""
WITH entries AS ({ENTRY_ROWS_SQL}),
dn AS (SELECT nationality, CAST(ROW_NUMBER() OVER (ORDER BY nationality) - 1 AS INTEGER) AS code
       FROM (SELECT DISTINCT driver_nationality AS nationality FROM entries
             WHERE driver_nationality IS NOT NULL)),
cn AS (SELECT nationality, CAST(ROW_NUMBER() OVER (ORDER BY nationality) - 1 AS INTEGER) AS code
       FROM (SELECT DISTINCT constructor_nationality AS nationality FROM entries
             WHERE constructor_nationality IS NOT NULL))
SELECT e.resultId, e.raceId, e.driverId, e.constructorId, e.grid, e.qual_position,
       e.circuitId, e.year, e.round, e.driver_age,
       CAST(COALESCE(dn.code, -1) AS INTEGER) AS driver_nat_code,
       CAST(COALESCE(cn.code, -1) AS INTEGER) AS constructor_nat_code,
       CAST(e.winner AS INTEGER) AS winner
FROM entries e
LEFT JOIN dn ON e.driver_nationality = dn.nationality
LEFT JOIN cn ON e.constructor_nationality = cn.nationality
"""

NATIONALITY_CODES_SQL = f"""
WITH entries AS ({ENTRY_ROWS_SQL})
SELECT kind, nationality,
       CAST(ROW_NUMBER() OVER (PARTITION BY kind ORDER BY nationality) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT 'driver' AS kind, driver_nationality AS nationality FROM entries
      WHERE driver_nationality IS NOT NULL
      UNION
      SELECT DISTINCT 'constructor', constructor_nationality FROM entries
      WHERE constructor_nationality IS NOT NULL)
"""

BEST_QUALIFYING_SQL = """
SELECT raceId, driverId, CAST(MIN(position) AS INTEGER) AS qual_position,
       COUNT(*) AS records
FROM qualifying WHERE raceId IS NOT NULL AND driverId IS NOT NULL
GROUP BY raceId, driverId
"""

RESULTS_ENRICHED_SQL = f"""
SELECT l.resultId, l.raceId, l.driverId, l.constructorId, l.grid, l.positionOrder,
       r.year, r.round, r.circuitId, d.dob, d.nationality AS driver_nationality,
       c.nationality AS constructor_nationality
FROM ({LATEST_RESULTS_SQL}) l
LEFT JOIN races r ON l.raceId = r.raceId
LEFT JOIN drivers d ON l.driverId = d.driverId
LEFT JOIN constructors c ON l.constructorId = c.constructorId
"""

DRIVER_AGE_AT_RACE_SQL = f"""
SELECT l.resultId, r.year, {DOB_DATE_SQL} AS dob_date,
       CAST(r.year - YEAR({DOB_DATE_SQL}) AS INTEGER) AS driver_age
FROM ({LATEST_RESULTS_SQL}) l
JOIN races r ON l.raceId = r.raceId
JOIN drivers d ON l.driverId = d.driverId
"""

FEATURE_VECTORS_SQL = f"""
SELECT resultId,
       [CAST(grid AS DOUBLE), CAST(qual_position AS DOUBLE), CAST(constructorId AS DOUBLE),
        CAST(circuitId AS DOUBLE), CAST(year AS DOUBLE), CAST(round AS DOUBLE),
        CAST(driver_age AS DOUBLE), CAST(driver_nat_code AS DOUBLE),
        CAST(constructor_nat_code AS DOUBLE)] AS features,
       winner
FROM ({RACE_FEATURES_SQL})"""
