"""Table store round trips, keyed upserts, and streaming restarts over real feed rows."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from podium.plans import features
from podium.sources.schemas import PREDICTION_DDL, SOURCE_DDL
from podium.sources.store import TableStore
from podium.sources.tables import SourceTables
from podium.streaming import feeds


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_partition_replace_keeps_other_runs(spark, scratch):
    store = TableStore(spark, f"{scratch}/t", database="store_test_runs")
    store.create_or_replace("preds", PREDICTION_DDL, partition_by=("run_id",))
    def row(run, p):
        return (1, 2, None, 1, 1, p, "LogisticRegression", run)

    first = spark.createDataFrame([row("a", 0.9), row("b", 0.1)], PREDICTION_DDL)
    store.append("preds", first)
    store.replace_partitions("preds", spark.createDataFrame([row("a", 0.7)], PREDICTION_DDL))
    assert {(r.run_id, r.predicted_proba) for r in store.read("preds").collect()} == {("a", 0.7), ("b", 0.1)}
    store.append("preds", spark.createDataFrame([row("b", 0.1)], PREDICTION_DDL))
    assert store.read("preds").count() == 3


def test_upsert_is_order_free_and_idempotent(spark, scratch, data_dir):
    results = SourceTables(spark, os.path.join(data_dir, "sf0.001")).results
    halves = results.randomSplit([0.5, 0.5], seed=3)
    expected = _sorted(features.latest_results(results))
    outcomes = []
    for name, batches in (("forward", halves), ("backward", halves[::-1]), ("replayed", halves + halves)):
        store = TableStore(spark, f"{scratch}/{name}", database=f"store_test_{name}")
        store.create_keyed("latest", SOURCE_DDL["results"], buckets=4)
        for batch in batches:
            store.upsert("latest", batch, "resultId", ["loaded_at"])
        outcomes.append(_sorted(store.read_keyed("latest")))
    assert outcomes[0] == expected
    assert outcomes[1] == expected
    assert outcomes[2] == expected


def _split_feed(spark, data_dir, folder, parts=3):
    """Write the results table as several files, newest deliveries first, so that older
    versions arrive after newer ones."""
    results = SourceTables(spark, os.path.join(data_dir, "sf0.001")).results
    newest_first = Window.orderBy(F.col("loaded_at").desc(), "resultId")
    ordered = results.withColumn("_part", F.ntile(parts).over(newest_first))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part-{i}.parquet"
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return results, paths


def test_stream_restart_gives_the_batch_result(spark, scratch, data_dir):
    results, paths = _split_feed(spark, data_dir, f"{scratch}/parts")
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    store = TableStore(spark, f"{scratch}/store", database="stream_test_latest")
    for i, path in enumerate(paths):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(feed, f"batch-{i}-{name}"))
        out = feeds.stream_latest_results(spark, feed, store, files_per_batch=1, buckets=4)
    assert _sorted(out) == _sorted(features.latest_results(results))
    again = feeds.stream_latest_results(spark, feed, store, files_per_batch=1, buckets=4)
    assert _sorted(again) == _sorted(features.latest_results(results))


def test_streamed_quarantine_matches_batch(spark, scratch, data_dir):
    from podium.plans import quality

    results, paths = _split_feed(spark, data_dir, f"{scratch}/parts")
    t = SourceTables(spark, os.path.join(data_dir, "sf0.001"))
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    for i, path in enumerate(paths):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(feed, f"batch-{i}-{name}"))
    store = TableStore(spark, f"{scratch}/store", database="stream_test_quarantine")
    out = feeds.stream_quarantine_results(spark, feed, t, store, files_per_batch=1, buckets=4)
    batch = quality.validate_results(t).where("reason IS NOT NULL").select(
        "resultId", "raceId", "driverId", "loaded_at", "reason"
    )
    assert _sorted(out) == _sorted(batch)
    clean = {r.resultId for r in store.read("clean_results").collect()}
    assert clean.isdisjoint({r.resultId for r in out.collect()})
    assert clean == {r.resultId for r in features.race_features(t).collect()}


def test_streamed_season_rates_match_batch(spark, scratch, data_dir):
    results, paths = _split_feed(spark, data_dir, f"{scratch}/parts")
    t = SourceTables(spark, os.path.join(data_dir, "sf0.001"))
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    store = TableStore(spark, f"{scratch}/store", database="stream_test_seasons")
    for i, path in enumerate(paths):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(feed, f"batch-{i}-{name}"))
        out = feeds.stream_win_rate_by_season(spark, feed, t, store, files_per_batch=1, buckets=4)
    latest = features.latest_results(results, ["raceId", "positionOrder"]).join(
        t.races.select("raceId", "year"), "raceId"
    )
    expected = latest.groupBy("year").agg(
        F.countDistinct("resultId").alias("entries"),
        F.count_if(F.col("positionOrder") == 1).alias("wins"),
    )
    got = {(r.year, r.entries, r.wins) for r in out.collect()}
    assert got == {(r.year, r.entries, r.wins) for r in expected.collect()}
