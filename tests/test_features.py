"""Feature build on a hand-made edge case, strict dates, codes and text variants."""

from datetime import date, datetime

from pyspark.sql import functions as F

from podium.functions.dates import parse_iso_date
from podium.plans import features, quality
from podium.sources.tables import SchemaMismatch, SourceTables

from helpers import result, write_sources

# Race entries, drivers and constructors made up for this test. Each results row
# exercises one rule; the expected rows were worked out by hand.
EDGE = {
    "results": [
        result(1, 1, 1, 10, 1, 1),        # winner, born 31 December: age is year - year
        result(2, 1, 2, 20, 2, 2),        # qualified 10 and 2: the minimum is numeric
        result(3, 1, 3, 10, 0, 3),        # grid 0: dropped, so its nationality gets no code
        result(4, 1, 4, 20, 4, 4),        # malformed dob: dropped
        result(5, 2, 1, 10, 3, 2),        # qualifying position NULL: 99
        result(6, 2, 2, 99, 1, 1),        # unknown constructor: kept, code -1
        result(7, 2, 5, 20, 2, None),     # NULL finish: label 0; NULL nationality: -1
        result(8, 9, 1, 10, 1, 1),        # unknown race: dropped
        result(9, 2, 77, 10, 5, 3),       # unknown driver: dropped
        result(10, 2, 6, 20, None, 4),    # NULL grid: dropped
        result(11, 2, 6, None, 3, 5),     # NULL constructor: dropped
    ],
    "races": [
        dict(raceId=1, year=2020, round=1, circuitId=7, name="A", date=date(2020, 3, 1)),
        dict(raceId=2, year=2021, round=5, circuitId=8, name="B", date=date(2021, 5, 2)),
    ],
    "drivers": [
        dict(driverId=1, driverRef="a", forename="A", surname="A", dob="1985-12-31", nationality="British"),
        dict(driverId=2, driverRef="b", forename="B", surname="B", dob="1997-01-01", nationality="Dutch"),
        dict(driverId=3, driverRef="c", forename="C", surname="C", dob="1990-06-01", nationality="Austrian"),
        dict(driverId=4, driverRef="d", forename="D", surname="D", dob="not a date", nationality="Finnish"),
        dict(driverId=5, driverRef="e", forename="E", surname="E", dob="2000-02-29", nationality=None),
        dict(driverId=6, driverRef="f", forename="F", surname="F", dob="1994-03-03", nationality="Danish"),
    ],
    "constructors": [
        dict(constructorId=10, constructorRef="x", name="X", nationality="German"),
        dict(constructorId=20, constructorRef="y", name="Y", nationality="Austrian"),
    ],
    "qualifying": [
        dict(qualifyId=1, raceId=1, driverId=1, number=1, position=1),
        dict(qualifyId=2, raceId=1, driverId=2, number=2, position=10),
        dict(qualifyId=3, raceId=1, driverId=2, number=2, position=2),
        dict(qualifyId=4, raceId=2, driverId=1, number=1, position=None),
        dict(qualifyId=5, raceId=2, driverId=5, number=5, position=4),
    ],
}

EXPECTED = {
    1: (1, 1, 10, 7, 2020, 1, 35, 0, 1, 1),
    2: (2, 2, 20, 7, 2020, 1, 23, 1, 0, 0),
    5: (3, 99, 10, 8, 2021, 5, 36, 0, 1, 0),
    6: (1, 99, 99, 8, 2021, 5, 24, 1, -1, 1),
    7: (2, 4, 20, 8, 2021, 5, 21, -1, 0, 0),
}


def test_edge_case_feature_rows(spark, scratch):
    t = SourceTables(spark, write_sources(spark, scratch, EDGE))
    got = {
        r.resultId: (r.grid, r.qual_position, r.constructorId, r.circuitId, r.year, r.round,
                     r.driver_age, r.driver_nat_code, r.constructor_nat_code, r.winner)
        for r in features.race_features(t).collect()
    }
    assert got == EXPECTED
    codes = {(r.kind, r.nationality): r.code for r in features.nationality_dictionaries(features.entry_rows(t)).collect()}
    assert codes == {("driver", "British"): 0, ("driver", "Dutch"): 1,
                     ("constructor", "Austrian"): 0, ("constructor", "German"): 1}
    clean = {r.resultId for r in quality.validate_results(t).where("reason IS NULL").collect()}
    assert clean == set(EXPECTED)


def test_latest_version_wins_and_copies_count_once(spark, scratch):
    later = datetime(2024, 6, 1)
    tables = dict(EDGE)
    tables["results"] = EDGE["results"] + [
        result(1, 1, 1, 10, 1, 1),                          # an identical second delivery
        result(3, 1, 3, 10, 5, 3, loaded_at=later),          # corrected grid: now kept
        result(6, 2, 2, 99, 0, 1, loaded_at=later),          # corrected to a pit-lane start
    ]
    t = SourceTables(spark, write_sources(spark, scratch, tables))
    rows = {r.resultId: r for r in features.race_features(t).collect()}
    assert set(rows) == {1, 2, 3, 5, 7}
    assert rows[3].grid == 5 and rows[3].driver_age == 30
    assert rows[3].driver_nat_code == 0 and rows[1].driver_nat_code == 1
    copies = {(r.resultId, r.copies) for r in quality.duplicate_result_rows(t).collect()}
    assert copies == {(1, 2)}
    revised = {r.resultId: (r.grid_first, r.grid_last) for r in quality.revised_results(t).collect()}
    assert revised == {3: (0, 5), 6: (1, 0)}


def test_strict_birth_dates(spark):
    values = ["1985-01-07", "1917-02-30", "1985", "1985/01/07", " 1985-01-07", "07/01/1985", "", None,
              "unknown", "2000-02-29"]
    df = spark.createDataFrame([(v,) for v in values], "dob STRING")
    got = [r.d for r in df.select(parse_iso_date(F.col("dob")).alias("d")).collect()]
    assert got == [date(1985, 1, 7), None, None, None, None, None, None, None, None, date(2000, 2, 29)]


def test_nationality_variants(spark, scratch):
    composed, decomposed = "Mon\u00e9gasque", "Mone\u0301gasque"
    tables = dict(EDGE)
    tables["drivers"] = [
        dict(driverId=i, driverRef="r", forename="f", surname="s", dob="1990-01-01", nationality=n)
        for i, n in enumerate(["German", "german", "German ", composed, decomposed, "Dutch", None])
    ]
    t = SourceTables(spark, write_sources(spark, scratch, tables))
    got = {(r.kind, r.nationality, r.normal_form) for r in quality.nationality_text_variants(t).collect()}
    assert got == {
        ("driver", "German", "german"), ("driver", "german", "german"), ("driver", "German ", "german"),
        ("driver", composed, composed.lower()), ("driver", decomposed, composed.lower()),
    }


def test_schema_mismatch_is_refused(spark, scratch):
    spark.createDataFrame([(1, "x")], "raceId INT, name STRING").write.parquet(f"{scratch}/races.parquet")
    try:
        SourceTables(spark, scratch).races
    except SchemaMismatch:
        return
    raise AssertionError("a drifted schema was accepted")
