"""Structured Streaming jobs over the results feed and the prediction feed.

Result deliveries arrive as Parquet files in any order and batch size; lateness is
unbounded, so nothing is dropped by a watermark. Instead each micro-batch is merged
into keyed tables (``TableStore.upsert``) where a newer ``loaded_at`` wins. A merge is
idempotent: replaying a batch after a failure, or restarting from the checkpointed
progress, gives the same tables as an uninterrupted run.

- ``stream_latest_results``: the latest version of every entry;
- ``stream_quarantine_results``: the verdict on every entry's latest version, published
  as a clean view and a quarantine view of one keyed table, so an entry can never be
  in both;
- ``stream_win_rate_by_season``: latest versions plus, for each bucket of them, counts
  per season; a batch rewrites and counts only the buckets it touches, so an entry that
  moves to another race or season is counted once;
- ``stream_score_results``: scores from a saved model, replaced when a newer version
  lands (a version that no longer yields a feature row removes the score);
- ``stream_prediction_counts``: running counts of appended prediction rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.numeric import ratio, round_half_even
from podium.operators.dedup import latest_per_key
from podium.operators.models import score
from podium.plans.features import ENTRY_COLUMNS, encode_nationalities, entry_rows_of, latest_results
from podium.plans.quality import assess_versions
from podium.sources.schemas import SOURCE_DDL, source_schema
from podium.sources.store import BUCKET_COLUMN, TableStore
from podium.sources.tables import SourceTables

RESULTS_KEY, RESULTS_VERSION = "resultId", ["loaded_at"]


def read_feed(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path`` with a declared schema."""
    reader = spark.readStream.schema(source_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_batches(stream: DataFrame, handler, checkpoint: str, mode: str = "update") -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"stream stopped: {failure}")


def checkpoint_path(store: TableStore, name: str) -> str:
    return f"{store.root}/_checkpoints/{name}"


def stream_latest_results(
    spark: SparkSession, feed_path: str, store: TableStore,
    files_per_batch: int | None = None, buckets: int | None = None,
) -> DataFrame:
    """Keep ``latest_results`` keyed by resultId as deliveries arrive; returns it."""
    if not store.exists("latest_results"):
        store.create_keyed("latest_results", SOURCE_DDL["results"], buckets)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        store.upsert("latest_results", batch, RESULTS_KEY, RESULTS_VERSION)

    run_batches(read_feed(spark, feed_path, "results", files_per_batch), merge,
         checkpoint_path(store, "latest_results"))
    return store.read_keyed("latest_results")


VERDICT_DDL = SOURCE_DDL["results"] + ", reason STRING"


def stream_quarantine_results(
    spark: SparkSession, feed_path: str, t: SourceTables, store: TableStore,
    files_per_batch: int | None = None, buckets: int | None = None,
) -> DataFrame:
    """Assess each entry's latest version as deliveries arrive; returns the quarantine.

    One keyed table holds every entry's latest version and its verdict; the views
    ``clean_results`` and ``quarantined_results`` split it by verdict.
    """
    races, drivers = t.races, t.drivers
    if not store.exists("result_verdicts"):
        store.create_keyed("result_verdicts", VERDICT_DDL, buckets)
    verdicts = store.qualified("result_verdicts")
    spark.sql(
        f"CREATE OR REPLACE VIEW {store.qualified('clean_results')} AS "
        f"SELECT * EXCEPT (reason, _bucket) FROM {verdicts} WHERE reason IS NULL"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {store.qualified('quarantined_results')} AS "
        f"SELECT resultId, raceId, driverId, loaded_at, reason FROM {verdicts} "
        f"WHERE reason IS NOT NULL"
    )

    def assess(batch: DataFrame, _batch_id: int) -> None:
        latest = latest_per_key(batch, RESULTS_KEY, RESULTS_VERSION)
        store.upsert("result_verdicts", assess_versions(latest, races, drivers),
                     RESULTS_KEY, RESULTS_VERSION)

    run_batches(read_feed(spark, feed_path, "results", files_per_batch), assess,
         checkpoint_path(store, "result_verdicts"))
    return store.read("quarantined_results")


def stream_win_rate_by_season(
    spark: SparkSession, feed_path: str, t: SourceTables, store: TableStore,
    files_per_batch: int | None = None, buckets: int | None = None,
) -> DataFrame:
    """Entries, wins and win rate per season, corrected as revised versions arrive."""
    slim = "resultId BIGINT, raceId BIGINT, positionOrder INT, loaded_at TIMESTAMP_NTZ, year INT"
    if not store.exists("season_latest"):
        store.create_keyed("season_latest", slim, buckets)
        store.create_or_replace(
            "season_counts", f"year INT, entries BIGINT, wins BIGINT, {BUCKET_COLUMN} INT",
            partition_by=(BUCKET_COLUMN,),
        )
    years = t.races.select("raceId", "year")

    def update(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.select("resultId", "raceId", "positionOrder", "loaded_at").join(
            years, "raceId", "left"
        )
        touched = store.upsert("season_latest", rows, RESULTS_KEY, RESULTS_VERSION)
        latest = store.read("season_latest").where(F.col(BUCKET_COLUMN).isin(touched))
        store.replace_partitions(
            "season_counts",
            latest.groupBy(BUCKET_COLUMN, "year").agg(
                F.count(F.lit(1)).alias("entries"), F.count_if(F.col("positionOrder") == 1).alias("wins")
            ),
        )

    run_batches(read_feed(spark, feed_path, "results", files_per_batch), update,
         checkpoint_path(store, "season_win_rates"))
    seasons = store.read("season_counts").where(F.col("year").isNotNull()).groupBy("year").agg(
        F.sum("entries").alias("entries"), F.sum("wins").alias("wins")
    )
    return seasons.withColumn("win_rate", round_half_even(ratio(F.col("wins"), F.col("entries"))))


def stream_score_results(
    spark: SparkSession, feed_path: str, t: SourceTables, store: TableStore, model_path: str,
    files_per_batch: int | None = None, buckets: int | None = None,
) -> DataFrame:
    """Score entries with a saved model as deliveries arrive; returns current scores."""
    from podium.plans.runs import load_run

    model, codes, _model_name, run_id = load_run(spark, model_path)
    if not store.exists("stream_scores"):
        store.create_keyed(
            "stream_scores",
            "resultId BIGINT, raceId BIGINT, driverId BIGINT, predicted_proba DOUBLE, "
            "predicted_winner INT, run_id STRING, loaded_at TIMESTAMP_NTZ",
            buckets,
        )

    def rescore(batch: DataFrame, _batch_id: int) -> None:
        latest = latest_results(batch, list(ENTRY_COLUMNS))
        features = encode_nationalities(entry_rows_of(latest, t), codes)
        scores = score(model, features).select("resultId", "predicted_proba", "predicted_winner")
        versions = latest.select("resultId", "raceId", "driverId", "loaded_at")
        rows = versions.join(scores, "resultId", "left").withColumn("run_id", F.lit(run_id))
        store.upsert("stream_scores", rows, RESULTS_KEY, RESULTS_VERSION)

    run_batches(read_feed(spark, feed_path, "results", files_per_batch), rescore,
         checkpoint_path(store, "stream_scores"))
    return store.read_keyed("stream_scores").where(F.col("predicted_proba").isNotNull()).select(
        "resultId", "raceId", "driverId", "predicted_proba", "predicted_winner", "run_id"
    )


def stream_prediction_counts(
    spark: SparkSession, feed_path: str, store: TableStore, files_per_batch: int | None = None
) -> DataFrame:
    """Running counts of appended prediction rows per model and predicted class.

    The counts live in the stream's state; every batch writes the complete (small)
    result, so the table always equals the rows read so far.
    """
    counts = read_feed(spark, feed_path, "race_predictions", files_per_batch).groupBy(
        "model_name", "predicted_winner"
    ).agg(F.count(F.lit(1)).alias("cnt"))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        store.replace("prediction_counts", batch)

    run_batches(counts, publish, checkpoint_path(store, "prediction_counts"), mode="complete")
    return store.read("prediction_counts").select("model_name", "predicted_winner", "cnt")



# Reference SQL (DuckDB dialect) for the final state of the streaming monitors.
STREAM_WIN_RATE_BY_SEASON_SQL = """
WITH l AS (SELECT * EXCLUDE (_rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY resultId ORDER BY loaded_at DESC) AS _rn
  FROM results) WHERE _rn = 1)
SELECT r.year, COUNT(DISTINCT l.resultId) AS entries,
       COUNT(*) FILTER (WHERE l.positionOrder = 1) AS wins,
       ROUND_EVEN(CAST(COUNT(*) FILTER (WHERE l.positionOrder = 1) AS DOUBLE)
                  / CAST(COUNT(DISTINCT l.resultId) AS DOUBLE), 4) AS win_rate
FROM l JOIN races r ON l.raceId = r.raceId GROUP BY r.year"""

STREAM_PREDICTION_COUNTS_SQL = """
SELECT model_name, predicted_winner, COUNT(*) AS cnt FROM race_predictions GROUP BY ALL"""
