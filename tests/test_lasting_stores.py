"""Stores that outlive a session, scoring with a saved model, and drifted source files."""

import os
from datetime import date

import pytest
from helpers import result, write_sources
from pyspark.sql import functions as F

from podium import jobs
from podium.__main__ import main
from podium.plans import ingest
from podium.sources.store import TableStore
from podium.sources.tables import SchemaMismatch, SourceTables


@pytest.fixture()
def settings(spark):
    """Session settings that end with the test."""
    names = [f"podium.{n}" for n in ("store", "database", "model", "format")]
    yield spark.conf
    for name in names:
        spark.conf.unset(name)


def _seasons(spark, folder):
    """Made-up races in which the first on the grid always wins."""
    days = [date(2000 + y, m, 1) for y in range(8) for m in (3, 6, 9)]
    return write_sources(spark, folder, {
        "races": [dict(raceId=i, year=d.year, round=1, circuitId=1, name="r", date=d) for i, d in enumerate(days, 1)],
        "drivers": [dict(driverId=g, dob="1970-01-01", nationality="X") for g in range(1, 7)],
        "results": [result(100 * i + g, i, g, 1, g, g) for i in range(1, len(days) + 1) for g in range(1, 7)],
    })


def test_a_later_session_finds_keyed_and_replaced_tables(spark, scratch):
    first = TableStore(spark, scratch, "lasting_one", lasting=True)
    first.create_keyed("k", "id INT, v INT", buckets=3)
    first.upsert("k", spark.range(10).select("id", F.lit(1).alias("v")), "id", ["v"])
    first.replace("r", spark.range(3))
    first.replace("r", spark.range(5).withColumn("x", F.lit("new")))
    again = TableStore(spark, scratch, "lasting_two", lasting=True)  # a catalog without these tables
    assert again.bucket_count("k") == 3 and again.read("r").where("x = 'new'").count() == 5
    again.upsert("k", spark.range(5, 12).select("id", F.lit(2).alias("v")), "id", ["v"])
    assert sorted(map(tuple, again.read_keyed("k").collect())) == [(i, 1 + (i >= 5)) for i in range(12)]


def test_saved_model_scores_in_batch_and_in_a_stream(spark, scratch, settings):
    source = _seasons(spark, f"{scratch}/in")
    store = f"{scratch}/store"
    assert main(["train_logistic_regression_run", source, "--store", store, "--database", "scoring_one", "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == 36  # a quarter of 24 winners and of 120 others
    found = TableStore(spark, f"{store}/tables", "scoring_two", lasting=True)
    settings.set("podium.database", "scoring_two")
    settings.set("podium.model", found.read("runs").first()["model_path"])
    columns = ["resultId", "predicted_proba", "run_id"]
    batch = sorted(map(tuple, jobs.score_with_saved_model(spark, source).select(columns).collect()))
    streamed = sorted(map(tuple, jobs.stream_score_results(spark, source).select(columns).collect()))
    assert len(batch) == 144 and batch == streamed
    assert found.read("runs").count() == 1  # nothing was trained again


@pytest.mark.parametrize("drift", [lambda df: df.drop("number"), lambda df: df.withColumn("number", F.lit("7")),
                                   lambda df: df.withColumn("more", F.lit(1))])
def test_one_drifted_file_is_refused(spark, scratch, drift):
    t = SourceTables(spark, _seasons(spark, f"{scratch}/in"))
    t.results.coalesce(1).write.mode("append").parquet(t.path("results"))
    t.check_files("results")  # equal files
    drift(t.results.limit(1)).coalesce(1).write.mode("append").parquet(t.path("results"))
    store = TableStore(spark, f"{scratch}/store", "drift_test")
    with pytest.raises(SchemaMismatch):
        ingest.ingest_source_tables(t, store)
    assert store.list_tables().count() == 0
