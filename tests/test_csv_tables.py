"""Tables written as CSV come back exactly; wrong files are refused."""

import os
from datetime import date, datetime

import pytest
from helpers import result, write_sources

from podium.plans.features import race_features
from podium.sources.csv_tables import CsvTables, read_declared_csv, write_csv
from podium.sources.tables import SourceTables

TYPES = "id BIGINT, text STRING, points DOUBLE, day DATE, loaded TIMESTAMP_NTZ"
# Made-up texts that CSV readers tend to change.
TEXTS = [
    None, "", " ", "\\N", "\\\\N", "\\", "a,b", '"', 'say ""hi""', "two\nlines", "cr\r\nlf", "\r", " 1990-01-01",
    "trailing\t", "é", "é", "null", "#", "\\\"", "x" * 50_000,
]


def test_round_trip(spark, scratch):
    rows = [
        (i, text, None if i % 5 == 0 else i / 7, None if i % 4 == 0 else date(1950, 1, 1 + i),
         None if i % 3 == 0 else datetime(2024, 1, 1, 0, 0, 0, i * 37))
        for i, text in enumerate(TEXTS)
    ]
    write_csv(spark.createDataFrame(rows, TYPES), f"{scratch}/t.csv")
    back = read_declared_csv(spark, f"{scratch}/t.csv", TYPES, "t")
    assert back.dtypes == spark.createDataFrame([], TYPES).dtypes
    assert sorted(map(tuple, back.collect())) == rows


def _file(folder, content):
    path = os.path.join(folder, "t.csv")
    with open(path, "w", newline="") as handle:
        handle.write(content)
    return path


def test_columns_are_found_by_name_and_empty_fields_are_null(spark, scratch):
    path = _file(scratch, 'other,text,id\r\n1,"",7\r\n2,,8\r\n')
    rows = read_declared_csv(spark, path, TYPES, "t").orderBy("id").collect()
    assert [(r.id, r.text) for r in rows] == [(7, ""), (8, None)]


@pytest.mark.parametrize("value", ["1.5", "x", " 1", "9999999999999999999999"])
def test_a_value_of_another_type_fails(spark, scratch, value):
    table = read_declared_csv(spark, _file(scratch, f"id,text\n1,a\n{value},b\n"), TYPES, "t")
    assert table.select("text").count() == 2  # the column is not used here
    with pytest.raises(Exception, match="t.id"):
        table.select("id").collect()


def test_features_from_csv_equal_those_from_parquet(spark, scratch):
    write_sources(spark, scratch, {
        "results": [
            result(1, 10, 20, 30, 1, 1), result(2, 10, 21, 30, 2, 2),
            result(2, 10, 21, 30, 5, 2, loaded_at=datetime(2024, 1, 1, 12, 0, 0, 1)),  # one microsecond later
        ],
        "races": [dict(raceId=10, year=2000, round=1, circuitId=3, name="a, \"b\"", date=date(2000, 5, 1))],
        "drivers": [dict(driverId=20, dob="1970-01-01", nationality="X"), dict(driverId=21, dob="1971-01-01", nationality=" X")],
        "constructors": [dict(constructorId=30, name="c", nationality=None)],
    })
    tables = SourceTables(spark, scratch)
    for name in ("results", "races", "drivers", "constructors", "qualifying"):
        write_csv(tables.read(name), f"{scratch}/{name}.csv")
    expected = sorted(map(tuple, race_features(tables).collect()))
    assert [r[4] for r in expected] == [1, 5]
    assert sorted(map(tuple, race_features(CsvTables(spark, scratch)).collect())) == expected
    write_csv(tables.results.drop("grid"), f"{scratch}/short/results.csv")
    with pytest.raises(Exception, match="grid"):
        CsvTables(spark, f"{scratch}/short").results.select("grid")
