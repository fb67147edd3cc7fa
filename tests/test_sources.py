"""CSV reading with and without a missing-value marker, and typed table replacement."""

import os

import pytest
from pyspark.sql import functions as F

from podium.sources.store import TableStore, conform
from podium.sources.tables import read_csv

# A made-up feed file: `\N` marks a missing position, as raw exports do.
CSV = "id,position,dob,pts\n1,10,1985-01-07,1.5\n1,2,1990-12-31,2\n2,\\N,1970-01-01,\n"


def _write(folder):
    path = os.path.join(folder, "feed.csv")
    with open(path, "w") as handle:
        handle.write(CSV)
    return path


def test_marker_turns_inferred_numbers_into_text(spark, scratch):
    inferred = read_csv(spark, _write(scratch))
    assert dict(inferred.dtypes)["position"] == "string"
    best = inferred.where("id = 1").agg(F.min("position")).first()[0]
    assert best == "10"


def test_null_value_and_schema_keep_numbers(spark, scratch):
    path = _write(scratch)
    marked = read_csv(spark, path, null_value="\\N")
    assert dict(marked.dtypes)["position"] == "int"
    assert marked.where("id = 1").agg(F.min("position")).first()[0] == 2
    declared = read_csv(spark, path, schema="id INT, position INT, dob DATE, pts DOUBLE", null_value="\\N")
    rows = declared.orderBy("id", "position").collect()
    assert [r.position for r in rows] == [2, 10, None]
    assert rows[2].pts is None


def test_replace_lists_and_conforms(spark, scratch):
    store = TableStore(spark, f"{scratch}/t", database="sources_test")
    store.create_or_replace("preds_a", "raceId BIGINT, model_name STRING")
    store.create_or_replace("preds_b", "raceId BIGINT, model_name STRING")
    names = {r.tableName for r in store.list_tables().collect()}
    assert {"preds_a", "preds_b"} <= names
    store.append("preds_a", spark.createDataFrame([("M", 5)], "model_name STRING, raceId INT"))
    store.append("preds_a", spark.createDataFrame([("M", 6)], "model_name STRING, raceId INT"))
    assert sorted(r.raceId for r in store.read("preds_a").collect()) == [5, 6]
    store.create_or_replace("preds_a", "raceId BIGINT, model_name STRING")
    assert store.read("preds_a").count() == 0
    too_big = spark.createDataFrame([(2**40,)], "raceId BIGINT")
    with pytest.raises(Exception):
        conform(too_big, "raceId INT").collect()
