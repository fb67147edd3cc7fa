"""Keyed tables and stored predictions: fixed buckets, pruning, exact names, order of writes."""

import os

import pytest
from helpers import LOADED, result, write_sources
from pyspark.sql import functions as F

from podium.operators import evaluate
from podium.plans import predictions
from podium.sources.store import TableStore
from podium.sources.tables import SourceTables
from podium.streaming import feeds


def _keys(spark, n, version=1):
    return spark.range(n).select("id", F.lit(version).alias("v"))


def test_replay_under_other_shuffle_partitions_changes_nothing(spark, scratch):
    store = TableStore(spark, f"{scratch}/store", database="keyed_replay")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    store.create_keyed("t", "id BIGINT, v INT")
    store.upsert("t", _keys(spark, 100), "id", ["v"])
    try:
        spark.conf.set("spark.sql.shuffle.partitions", int(before) + 4)
        store.upsert("t", _keys(spark, 100), "id", ["v"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(r.id for r in store.read_keyed("t").collect()) == list(range(100))


def test_merge_rewrites_one_file_in_each_touched_bucket(spark, scratch):
    store = TableStore(spark, f"{scratch}/store", database="keyed_files")
    store.create_keyed("t", "id BIGINT, v INT", buckets=8)
    store.upsert("t", _keys(spark, 1000), "id", ["v"])
    files = {r.f for r in store.read("t").select(F.input_file_name().alias("f")).collect()}
    assert len(files) == 8
    touched = store.upsert("t", _keys(spark, 1, version=2), "id", ["v"])
    now = {r.f for r in store.read("t").select(F.input_file_name().alias("f")).collect()}
    assert len(touched) == 1 and len(files & now) == 7


def test_an_entry_that_moves_to_another_season_is_counted_there(spark, scratch):
    later = LOADED.replace(year=2025)
    races = [dict(raceId=i, year=y, round=1, circuitId=1, name="r") for i, y in ((1, 2001), (2, 2002))]
    moved = [result(1, 2, 1, 1, 1, 1, loaded_at=later)]
    first = write_sources(spark, f"{scratch}/a", {"races": races, "results": [result(1, 1, 1, 1, 1, 1), result(2, 1, 2, 1, 2, 2)]})
    second = write_sources(spark, f"{scratch}/b", {"races": races, "results": moved})
    store, feed = TableStore(spark, f"{scratch}/store", database="season_move"), f"{scratch}/feed"
    os.makedirs(feed)
    for i, folder in enumerate((first, second)):
        for name in os.listdir(f"{folder}/results.parquet"):
            if name.endswith(".parquet"):
                os.link(f"{folder}/results.parquet/{name}", f"{feed}/{i}-{name}")
        out = feeds.stream_win_rate_by_season(spark, feed, SourceTables(spark, first), store)
    assert {tuple(r) for r in out.collect()} == {(2001, 1, 0, 0.0), (2002, 1, 1, 1.0)}


def test_predictions_are_verified_under_their_exact_model_names(spark, scratch):
    names = ["RandomForest"] * 3 + ["random_forest"] * 2 + ["my model"]
    rows = [dict(raceId=i, driverId=i, actual_winner=0, predicted_winner=0, predicted_proba=0.1, model_name=n, run_id="r")
            for i, n in enumerate(names)]
    t = SourceTables(spark, write_sources(spark, f"{scratch}/s", {"race_predictions": rows}))
    store = TableStore(spark, f"{scratch}/store", database="exact_names")
    out = predictions.verify_prediction_tables(store, predictions.stage_predictions_by_model(t, store))
    assert {(r.model_name, r.row_count) for r in out.collect()} == {("RandomForest", 3), ("random_forest", 2), ("my model", 1)}
    assert len({predictions.prediction_table_name(n) for n in ("Random_Forest", "random_forest", "random forest")}) == 3


@pytest.mark.parametrize("positives", [1, 50])
def test_reduced_curve_keeps_the_area_of_rare_classes_and_ties(spark, positives):
    rows = [(1, 0.9)] * positives + [(0, 0.9)] * 20 + [(0, i / 20000) for i in range(10_000)]
    df = spark.createDataFrame(rows, "label INT, score DOUBLE")
    exact = evaluate.roc_auc(df, "label", "score").first().roc_auc
    points = sorted(evaluate.roc_curve(df, "label", "score", drop_intermediate=False, max_points=1000).collect(), key=lambda r: r.point)
    area = sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(points, points[1:]))
    assert len(points) <= 1001 and abs(area - exact) <= 0.005


def test_approximate_auc_of_odd_groups(spark):
    rows = [("one class", 1, 0.2), ("one class", 1, 0.7), ("one score", 1, 0.5), ("one score", 0, 0.5)]
    df = spark.createDataFrame(rows, "g STRING, label INT, score DOUBLE")
    got = evaluate.approx_roc_auc(df, "label", "score", by=["g"]).collect()
    assert [(r.g, r.roc_auc) for r in got] == [("one score", 0.5)]
    assert evaluate.approx_roc_auc(df.where("g = 'one score'"), "label", "score", by=["g"]).count() == 1
    assert evaluate.approx_roc_auc(df.limit(0), "label", "score", by=["g"]).count() == 0
