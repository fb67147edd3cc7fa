"""Declared schemas of the source and output tables.

Sources are read with these schemas and never with type inference: a file whose
columns or types differ fails the job instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven source tables: result feeds, their dimensions, qualifying records, and
# the stored outputs of earlier model runs. Column names keep the feeds' camelCase.
SOURCE_DDL = {
    "results": (
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
        "number INT, grid INT, position STRING, positionText STRING, positionOrder INT, "
        "points DOUBLE, laps INT, time STRING, milliseconds BIGINT, fastestLap INT, "
        "rank INT, fastestLapTime STRING, fastestLapSpeed STRING, statusId INT, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    "races": (
        "raceId BIGINT, year INT, round INT, circuitId INT, name STRING, date DATE, "
        "time STRING"
    ),
    "drivers": (
        "driverId BIGINT, driverRef STRING, number STRING, code STRING, forename STRING, "
        "surname STRING, dob STRING, nationality STRING"
    ),
    "constructors": (
        "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING"
    ),
    "qualifying": (
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
        "number INT, position INT, q1 STRING, q2 STRING, q3 STRING"
    ),
    "model_runs": (
        "run_id STRING, experiment_name STRING, run_name STRING, model_name STRING, "
        "status STRING, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, "
        "params ARRAY<STRUCT<key: STRING, value: STRING>>, note STRING"
    ),
    "race_predictions": (
        "raceId BIGINT, driverId BIGINT, constructorId BIGINT, actual_winner INT, "
        "predicted_winner INT, predicted_proba DOUBLE, model_name STRING, run_id STRING"
    ),
}

SOURCE_TABLES = tuple(SOURCE_DDL)

# One table per model holds that model's prediction rows.
PREDICTION_DDL = SOURCE_DDL["race_predictions"]

# The nine model features, in the order the models see them.
FEATURE_COLUMNS = (
    "grid",
    "qual_position",
    "constructorId",
    "circuitId",
    "year",
    "round",
    "driver_age",
    "driver_nat_code",
    "constructor_nat_code",
)



def column_names(ddl: str) -> tuple[str, ...]:
    """Top-level column names of a DDL column list (commas inside ``<...>`` skipped)."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ")[0])
            start = i + 1
    return tuple(names)


# Results columns in their source order; the upsert and stream jobs keep all of them.
RESULTS_COLUMNS = column_names(SOURCE_DDL["results"])


def struct_of(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType."""
    return T.StructType.fromDDL(ddl)


def source_schema(name: str) -> T.StructType:
    return struct_of(SOURCE_DDL[name])
