"""Reports over stored prediction rows and recorded runs.

Earlier runs appended their test predictions to ``race_predictions``; one run's rows
were appended twice, and unfinished runs left partial sets. Evaluations count each
identical row once (``distinct_predictions``); row-count reports count rows as stored.
Every report groups by run (and race, season, circuit or constructor) in one pass, so
all runs are evaluated together and a run holding most rows is combined map-side.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.numeric import flag, round_half_even
from podium.operators.evaluate import approx_roc_auc as evaluate_approx_roc_auc
from podium.operators.evaluate import (
    METRIC_NAMES,
    binary_metrics,
    compare_models,
    confusion_cells,
    metrics_long,
    roc_auc,
    roc_curve,
)
from podium.operators.isotonic import isotonic_fit
from podium.operators.joins import join_null_safe
from podium.operators.paired_auc import auc_differences
from podium.plans.features import LATEST_RESULTS_SQL, latest_results
from podium.plans.metric_sql import binary_metrics_sql, roc_points_sql
from podium.session import checkpointed, written
from podium.sources.schemas import PREDICTION_DDL
from podium.sources.store import TableStore
from podium.sources.tables import SourceTables

LABEL, PREDICTED, SCORE = "actual_winner", "predicted_winner", "predicted_proba"
PREDICTION_COLUMNS = (
    "raceId", "driverId", "constructorId", "actual_winner", "predicted_winner",
    "predicted_proba", "model_name", "run_id",
)
FINISHED = "FINISHED"
MODEL_TABLES = {
    "LogisticRegression": "predictions_logistic_regression",
    "RandomForest": "predictions_random_forest",
}


def prediction_table_name(model_name: str) -> str:
    """The prediction table that holds a model's rows; different names never share one."""
    if model_name in MODEL_TABLES:
        return MODEL_TABLES[model_name]
    readable = "".join(c if c.isascii() and c.isalnum() else "_" for c in model_name.lower())[:40]
    return f"predictions_{readable}_{hashlib.md5(model_name.encode()).hexdigest()[:12]}"


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    """Stored rows with exact repeats removed (NULL equals NULL)."""
    return predictions.select(*PREDICTION_COLUMNS).distinct()


def run_binary_metrics(t: SourceTables) -> DataFrame:
    """Accuracy, precision, recall, f1 and exact roc_auc of every stored run."""
    rows = distinct_predictions(t.race_predictions)
    metrics = binary_metrics(rows, LABEL, PREDICTED, SCORE, by=["run_id"], carry=["model_name"])
    return metrics.select("run_id", "model_name", "rows", "positives", *METRIC_NAMES)


def calibrated_win_probabilities(t: SourceTables) -> DataFrame:
    """Per run and stored score: rows, winners and the calibrated chance of winning, the
    best fit to the outcomes that never decreases with the score."""
    fitted = isotonic_fit(distinct_predictions(t.race_predictions), LABEL, SCORE, "run_id", "calibrated_proba")
    return fitted.withColumnRenamed("positives", "winners")


def run_confusion_matrix(t: SourceTables) -> DataFrame:
    """All four confusion cells of every stored run."""
    rows = distinct_predictions(t.race_predictions)
    cells = confusion_cells(
        rows, LABEL, PREDICTED, by=["run_id"], carry=[F.min("model_name").alias("model_name")]
    )
    return cells.select("run_id", "model_name", "actual", "predicted", "cnt")


def run_roc_curve(t: SourceTables, drop_intermediate: bool = True) -> DataFrame:
    """ROC curve of every stored run; collinear intermediate points dropped by default."""
    rows = distinct_predictions(t.race_predictions)
    return roc_curve(rows, LABEL, SCORE, by=["run_id"], drop_intermediate=drop_intermediate)


def run_roc_points_all(t: SourceTables) -> DataFrame:
    """Full ROC curve of every stored run, one point per distinct score."""
    return run_roc_curve(t, drop_intermediate=False)


def approx_roc_curve(t: SourceTables, max_points: int = 1000) -> DataFrame:
    """ROC curve of every run reduced to at most ``max_points + 1`` exact points."""
    rows = distinct_predictions(t.race_predictions)
    return roc_curve(rows, LABEL, SCORE, by=["run_id"], drop_intermediate=False, max_points=max_points)


def approx_roc_auc(t: SourceTables, relative_error: float = 0.005) -> DataFrame:
    """ROC AUC of every run within ``relative_error`` of the exact value, from
    per-bin counts instead of a sort of every distinct score; ``rows`` is exact."""
    rows = distinct_predictions(t.race_predictions)
    auc = evaluate_approx_roc_auc(rows, LABEL, SCORE, by=["run_id"], relative_error=relative_error)
    return auc.select("run_id", "rows", "roc_auc")


def calibration_by_run(t: SourceTables, bins: int = 10) -> DataFrame:
    """Reliability table per run: stored probabilities in ``bins`` equal-width bins,
    with rows, the mean predicted probability and the observed win rate of each bin.

    A well-calibrated model has mean_predicted close to observed_rate in every bin;
    class-weighted training shifts probabilities upward, which this makes visible.
    Identical rows count once. Probabilities are summed as exact decimals, so the means
    do not depend on row order or partitioning; both rates are rounded half to even to
    six places.
    """
    rows = distinct_predictions(t.race_predictions)
    index = F.least(F.floor(F.col(SCORE) * bins), F.lit(bins - 1)).cast("int")
    binned = rows.withColumn("bin", index)
    out = binned.groupBy("run_id", "bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(SCORE).cast("decimal(38,18)")).alias("_sum"),
        F.count_if(F.col(LABEL) == 1).alias("_wins"),
    ).select(
        "run_id", "bin", "rows",
        round_half_even(F.col("_sum").cast("double") / F.col("rows").cast("double"), 6).alias("mean_predicted"),
        round_half_even(F.col("_wins").cast("double") / F.col("rows").cast("double"), 6).alias("observed_rate"),
    )
    return out.select(
        "run_id", "bin",
        (F.col("bin") / F.lit(float(bins))).alias("lower"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
        "rows", "mean_predicted", "observed_rate",
    )


def _with_race(t: SourceTables, column: str) -> DataFrame:
    rows = distinct_predictions(t.race_predictions)
    return rows.join(t.races.select("raceId", column), "raceId", "inner")


def metrics_by_season(t: SourceTables) -> DataFrame:
    """Every run's stored predictions evaluated per race season."""
    metrics = binary_metrics(_with_race(t, "year"), LABEL, PREDICTED, SCORE, by=["run_id", "year"])
    return metrics.select("run_id", "year", "rows", "positives", "precision", "recall", "f1", "roc_auc")


def roc_auc_by_constructor(t: SourceTables) -> DataFrame:
    """Exact roc_auc per run and constructor; NULL constructors form one group."""
    rows = distinct_predictions(t.race_predictions)
    return roc_auc(rows, LABEL, SCORE, by=["run_id", "constructorId"])


def roc_auc_by_circuit(t: SourceTables) -> DataFrame:
    """Exact roc_auc per run and circuit, with the races behind each."""
    rows = checkpointed(_with_race(t, "circuitId").select("run_id", "circuitId", "raceId", LABEL, SCORE))
    auc = roc_auc(rows, LABEL, SCORE, by=["run_id", "circuitId"])
    races = rows.groupBy("run_id", "circuitId").agg(F.countDistinct("raceId").alias("races"))
    return join_null_safe(auc, races, ["run_id", "circuitId"], "left").select(
        "run_id", "circuitId", "races", "rows", "positives", "roc_auc"
    )


def predicted_winners_per_race(t: SourceTables) -> DataFrame:
    """Per run and race: entries, predicted and actual winners, and whether one hit."""
    rows = distinct_predictions(t.race_predictions)
    pred, actual = F.col(PREDICTED) == 1, F.col(LABEL) == 1
    return rows.groupBy("run_id", "raceId").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(pred).alias("predicted_winners"),
        F.count_if(actual).alias("actual_winners"),
        F.max(flag(pred & actual)).alias("hit"),
    )


def race_top_pick_accuracy(t: SourceTables) -> DataFrame:
    """Per run, how often the race's highest-probability entry is the winner.

    Tied top rows share the credit. Two aggregations and no window: rows are first
    reduced per (run, race, probability), then each race keeps its top probability's
    counts, so a very large race is combined map-side.
    """
    rows = distinct_predictions(t.race_predictions)
    per_score = rows.groupBy("run_id", "raceId", SCORE).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(LABEL) == 1).alias("_wins")
    )
    per_race = per_score.groupBy("run_id", "raceId").agg(
        F.max_by(F.struct("_n", "_wins"), SCORE).alias("_top")
    )
    return per_race.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.avg(F.col("_top._wins") / F.col("_top._n")).alias("top_pick_accuracy"),
    )


def duplicate_prediction_rows(t: SourceTables) -> DataFrame:
    """Runs whose prediction rows were appended more than once."""
    counted = t.race_predictions.groupBy(*PREDICTION_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_run = counted.groupBy("run_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_run.select(
        "run_id", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")
    ).where(F.col("repeated_rows") > 0)


def runs_without_predictions(t: SourceTables) -> DataFrame:
    """Recorded runs that stored no prediction rows."""
    stored = t.race_predictions.select("run_id").distinct()  # a few runs hold most rows
    return t.model_runs.join(stored, "run_id", "left_anti").select(
        "run_id", "model_name", "status", "start_time", "end_time"
    )


def prediction_label_mismatch(t: SourceTables) -> DataFrame:
    """Per run: stored rows with no matching latest entry, and rows whose label disagrees."""
    rows = distinct_predictions(t.race_predictions)
    truth = (
        latest_results(t.results, ["raceId", "driverId", "positionOrder"])
        .where(F.col("driverId").isNotNull())
        .groupBy("raceId", "driverId")
        .agg(F.max(flag(F.col("positionOrder") == 1)).alias("_truth"))
    )
    joined = rows.join(truth, ["raceId", "driverId"], "left")
    stored = flag(F.col(LABEL) == 1)
    return joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_truth").isNull()).alias("unmatched"),
        F.count_if(F.col("_truth").isNotNull() & (F.col("_truth") != stored)).alias("mismatched"),
    )


def prediction_distribution(t: SourceTables) -> DataFrame:
    """Stored predicted_winner values per run, rows counted as stored."""
    counts = t.race_predictions.groupBy("run_id", PREDICTED).agg(
        F.count(F.lit(1)).alias("cnt"), F.min("model_name").alias("_model")
    )
    per_run = Window.partitionBy("run_id")
    return counts.select(
        "run_id", F.min("_model").over(per_run).alias("model_name"), PREDICTED, "cnt"
    ).orderBy("run_id", PREDICTED)


def preview_predictions(t: SourceTables, rows_per_model: int = 5) -> DataFrame:
    """The first rows of each model's stored predictions in a fixed order.

    A top-k per group: Spark applies the row limit per partition before the shuffle.
    """
    order = Window.partitionBy("model_name").orderBy(
        "raceId", "driverId", "run_id", SCORE,
        F.col("constructorId").asc_nulls_first(), LABEL, PREDICTED,
    )
    ranked = t.race_predictions.withColumn("_k", F.row_number().over(order))
    return ranked.where(F.col("_k") <= rows_per_model).select(*PREDICTION_COLUMNS)


def experiment_run_summary(t: SourceTables) -> DataFrame:
    """Runs per experiment, model and status, with the prediction rows they stored."""
    stored = t.race_predictions.groupBy("run_id").agg(F.count(F.lit(1)).alias("_stored"))
    runs = t.model_runs.join(stored, "run_id", "left")
    return runs.groupBy("experiment_name", "model_name", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.coalesce(F.sum("_stored"), F.lit(0)).cast("long").alias("stored_rows"),
    )


def run_params_flat(t: SourceTables) -> DataFrame:
    """One row per logged hyperparameter of each run, in logged order."""
    return t.model_runs.select("run_id", F.posexplode("params").alias("_pos", "_param")).select(
        "run_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_param.key").alias("name"),
        F.col("_param.value").alias("value"),
    )


def latest_finished_runs(t: SourceTables) -> DataFrame:
    """Per model_name: the FINISHED run with stored rows and the latest start_time
    (ties to the greatest run_id)."""
    with_rows = t.model_runs.join(
        t.race_predictions.select("run_id").distinct(), "run_id", "left_semi"
    ).where(F.col("status") == FINISHED)
    return with_rows.groupBy("model_name").agg(
        F.max_by("run_id", F.struct("start_time", "run_id")).alias("run_id")
    )


def compare_latest_runs(t: SourceTables) -> DataFrame:
    """Compare the latest finished logistic-regression and random-forest runs."""
    chosen = latest_finished_runs(t).where(F.col("model_name").isin(*MODEL_TABLES))
    rows = distinct_predictions(t.race_predictions).join(chosen.select("run_id"), "run_id", "left_semi")
    metrics = binary_metrics(rows, LABEL, PREDICTED, SCORE, by=["run_id"])
    by_model = metrics.join(chosen, "run_id", "inner")
    return compare_models(by_model, "LogisticRegression", "RandomForest")


def best_run_per_model(t: SourceTables) -> DataFrame:
    """Per model, the finished run whose stored predictions have the highest roc_auc."""
    rows = distinct_predictions(t.race_predictions)
    auc = roc_auc(rows, LABEL, SCORE, by=["run_id"])
    finished = t.model_runs.where(F.col("status") == FINISHED).select("run_id", "model_name", "start_time")
    candidates = finished.join(auc, "run_id", "inner")
    rank = F.struct(F.col("roc_auc").isNotNull(), "roc_auc", "start_time", "run_id")
    best = candidates.groupBy("model_name").agg(
        F.max_by(F.struct("run_id", "start_time", "rows", "roc_auc"), rank).alias("_best")
    )
    return best.select(
        "model_name", "_best.run_id", "_best.start_time", "_best.rows", "_best.roc_auc"
    )


def run_auc_differences(t: SourceTables) -> DataFrame:
    """For every two finished runs: is the gap between their ROC AUCs more than chance?

    Runs are compared on the entries that both scored with the same label. An entry that a
    run stored with different scores or labels counts as not scored by it.
    """
    finished = t.model_runs.where(F.col("status") == FINISHED).select("run_id")
    rows = t.race_predictions.select("run_id", "raceId", "driverId", (F.col(LABEL) == 1).cast("int").alias("label"), SCORE)
    entries = rows.groupBy("run_id", "raceId", "driverId").agg(
        F.min("label").alias("label"), F.max("label").alias("_label"), F.min(SCORE).alias("score"), F.max(SCORE).alias("_score")
    ).where("label = _label AND score = _score").join(finished, "run_id", "left_semi")
    entries = written(entries.select("run_id", "raceId", "driverId", "label", "score"), "scored-entries")
    a = entries.withColumnsRenamed({"run_id": "run_a", "score": "score_a"})
    b = entries.withColumnsRenamed({"run_id": "run_b", "score": "score_b"})
    shared = a.join(b, ["raceId", "driverId", "label"]).where("run_a < run_b")
    return auc_differences(shared, "label", ("score_a", "score_b"), ["run_a", "run_b"])


def run_metrics_long(t: SourceTables) -> DataFrame:
    """Five (run_id, name, value, run_status) rows per run with stored rows."""
    rows = distinct_predictions(t.race_predictions)
    metrics = binary_metrics(rows, LABEL, PREDICTED, SCORE, by=["run_id"])
    long = metrics_long(metrics, ["run_id"])
    status = t.model_runs.select("run_id", F.col("status").alias("run_status"))
    return long.join(status, "run_id", "left").select("run_id", "name", "value", "run_status")


def record_run_metrics(t: SourceTables, store: TableStore) -> DataFrame:
    """Write the long-form run-metrics table (partitioned by run) and read it back.

    A rerun overwrites only the partitions of the runs it computes.
    """
    if not store.exists("run_metrics"):
        store.create_or_replace(
            "run_metrics", "name STRING, value DOUBLE, run_status STRING, run_id STRING",
            partition_by=("run_id",),
        )
    store.replace_partitions("run_metrics", run_metrics_long(t))
    return store.read("run_metrics").select("run_id", "name", "value", "run_status")


def publish_run_predictions(t: SourceTables, store: TableStore) -> DataFrame:
    """Copy the latest finished run of each model with a prediction table into that table.

    Tables are partitioned by run_id, so a rerun replaces that run's rows and leaves
    other runs' rows alone. Rows go by the model of their run. Returns both tables read
    back, after counting that they hold every row of the chosen runs.
    """
    published = latest_finished_runs(t).where(F.col("model_name").isin(*MODEL_TABLES))
    chosen = published.select("run_id", F.col("model_name").alias("_model"))
    rows = checkpointed(distinct_predictions(t.race_predictions).join(chosen, "run_id"))
    out = None
    for model_name in MODEL_TABLES:
        table = prediction_table_name(model_name)
        if not store.exists(table):
            store.create_or_replace(table, PREDICTION_DDL, partition_by=("run_id",))
        store.replace_partitions(table, rows.where(F.col("_model") == model_name))
        back = store.read(table).select(*PREDICTION_COLUMNS)
        out = back if out is None else out.unionByName(back)
    expected, stored = rows.count(), out.join(chosen, "run_id", "left_semi").count()
    if stored != expected:
        raise RuntimeError(f"published {stored} of {expected} prediction rows")
    return out


def verify_prediction_tables(store: TableStore, tables: list[str]) -> DataFrame:
    """Row count and predicted_winner distribution of stored prediction tables, read
    back by name; rows counted as stored."""
    out = None
    for table in tables:
        rows = store.read(table)
        out = rows if out is None else out.unionByName(rows)
    counts = out.groupBy("model_name", PREDICTED).agg(F.count(F.lit(1)).alias("cnt"))
    per_model = Window.partitionBy("model_name")
    return counts.select(
        "model_name", PREDICTED, "cnt", F.sum("cnt").over(per_model).alias("row_count")
    ).orderBy("model_name", PREDICTED)


def stage_predictions_by_model(t: SourceTables, store: TableStore) -> list[str]:
    """Store the stored prediction rows as written, in one table partitioned by the exact
    model name."""
    store.replace("stored_predictions", t.race_predictions, partition_by=("model_name",))
    return ["stored_predictions"]


def resume_interrupted_runs(t: SourceTables, store: TableStore | None = None) -> DataFrame:
    """Runs that never finished, with the stored rows they left.

    With a ``store``, its ``race_predictions`` table (partitioned by run_id) gets the stored
    rows without those of the listed runs, in one write, and each listed run is marked in
    ``rerun_requests``.
    """
    stored = t.race_predictions.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("stored_rows"), F.min("model_name").alias("_stored_model")
    )
    runs = t.model_runs.select("run_id", "model_name", "status", "start_time")
    both = runs.join(stored, "run_id", "full")
    listed = both.where(
        F.col("status").isNull() | (F.col("status") != FINISHED)
    ).select(
        "run_id",
        F.coalesce(F.col("model_name"), F.col("_stored_model")).alias("model_name"),
        "status",
        "start_time",
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long").alias("stored_rows"),
    )
    if store is not None:
        listed = written(listed, "interrupted-runs")
        gone = listed.select(F.col("run_id").alias("_gone"))
        kept = t.race_predictions.join(gone, F.col("run_id").eqNullSafe(F.col("_gone")), "left_anti")
        store.replace("race_predictions", kept, partition_by=("run_id",))
        requests = listed.select("run_id", "model_name", F.current_timestamp().alias("requested_at"))
        if not store.exists("rerun_requests"):
            store.create_or_replace(
                "rerun_requests", "model_name STRING, requested_at TIMESTAMP, run_id STRING",
                partition_by=("run_id",),
            )
        store.replace_partitions("rerun_requests", requests)
    return listed


# Reference SQL (DuckDB dialect).
DISTINCT_PREDICTIONS_SQL = "SELECT DISTINCT * FROM race_predictions"
RUN_BINARY_METRICS_SQL = f"""
SELECT m.run_id, n.model_name, m.rows, m.positives, m.accuracy, m.precision, m.recall, m.f1,
       m.roc_auc
FROM ({binary_metrics_sql(DISTINCT_PREDICTIONS_SQL, LABEL, PREDICTED, SCORE, ['run_id'])}) m
JOIN (SELECT run_id, MIN(model_name) AS model_name FROM race_predictions GROUP BY run_id) n
  ON m.run_id = n.run_id"""
RUN_CONFUSION_MATRIX_SQL = """
WITH d AS (SELECT DISTINCT * FROM race_predictions),
c AS (SELECT run_id, MIN(model_name) AS model_name,
        COUNT(*) FILTER (WHERE actual_winner IS DISTINCT FROM 1 AND predicted_winner IS DISTINCT FROM 1) AS c00,
        COUNT(*) FILTER (WHERE actual_winner IS DISTINCT FROM 1 AND predicted_winner = 1) AS c01,
        COUNT(*) FILTER (WHERE actual_winner = 1 AND predicted_winner IS DISTINCT FROM 1) AS c10,
        COUNT(*) FILTER (WHERE actual_winner = 1 AND predicted_winner = 1) AS c11
      FROM d GROUP BY run_id)
SELECT run_id, model_name, 0 AS actual, 0 AS predicted, c00 AS cnt FROM c
UNION ALL SELECT run_id, model_name, 0, 1, c01 FROM c
UNION ALL SELECT run_id, model_name, 1, 0, c10 FROM c
UNION ALL SELECT run_id, model_name, 1, 1, c11 FROM c"""
RUN_ROC_CURVE_SQL = roc_points_sql(DISTINCT_PREDICTIONS_SQL, LABEL, SCORE, ["run_id"])
RUN_ROC_POINTS_ALL_SQL = roc_points_sql(
    DISTINCT_PREDICTIONS_SQL, LABEL, SCORE, ["run_id"], drop_intermediate=False
)
METRICS_BY_SEASON_SQL = f"""
SELECT run_id, year, rows, positives, precision, recall, f1, roc_auc FROM ({binary_metrics_sql(
    "SELECT p.*, r.year FROM (SELECT DISTINCT * FROM race_predictions) p "
    "JOIN races r ON p.raceId = r.raceId", LABEL, PREDICTED, SCORE, ['run_id', 'year'])})"""
ROC_AUC_BY_CONSTRUCTOR_SQL = f"""
SELECT run_id, constructorId, rows, positives, roc_auc FROM ({binary_metrics_sql(
    DISTINCT_PREDICTIONS_SQL, LABEL, PREDICTED, SCORE, ['run_id', 'constructorId'])})"""
ROC_AUC_BY_CIRCUIT_SQL = f"""
WITH j AS (SELECT p.*, r.circuitId FROM (SELECT DISTINCT * FROM race_predictions) p
           JOIN races r ON p.raceId = r.raceId)
SELECT m.run_id, m.circuitId, x.races, m.rows, m.positives, m.roc_auc
FROM ({binary_metrics_sql("SELECT * FROM j", LABEL, PREDICTED, SCORE, ['run_id', 'circuitId'])}) m
JOIN (SELECT run_id, circuitId, COUNT(DISTINCT raceId) AS races FROM j GROUP BY ALL) x
  ON m.run_id = x.run_id AND m.circuitId = x.circuitId"""
PREDICTED_WINNERS_PER_RACE_SQL = """
SELECT run_id, raceId, COUNT(*) AS entries,
       COUNT(*) FILTER (WHERE predicted_winner = 1) AS predicted_winners,
       COUNT(*) FILTER (WHERE actual_winner = 1) AS actual_winners,
       CAST(MAX(CASE WHEN predicted_winner = 1 AND actual_winner = 1 THEN 1 ELSE 0 END) AS INTEGER) AS hit
FROM (SELECT DISTINCT * FROM race_predictions) GROUP BY run_id, raceId"""
RACE_TOP_PICK_ACCURACY_SQL = """
WITH d AS (SELECT DISTINCT * FROM race_predictions),
t AS (SELECT run_id, raceId, MAX(predicted_proba) AS top FROM d GROUP BY ALL),
s AS (SELECT d.run_id, d.raceId,
             COUNT(*) FILTER (WHERE d.actual_winner = 1)::DOUBLE / COUNT(*) AS score
      FROM d JOIN t ON d.run_id = t.run_id AND d.raceId = t.raceId AND d.predicted_proba = t.top
      GROUP BY ALL)
SELECT run_id, COUNT(*) AS races, AVG(score) AS top_pick_accuracy FROM s GROUP BY run_id"""
DUPLICATE_PREDICTION_ROWS_SQL = """
SELECT run_id, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS repeated_rows
FROM (SELECT *, COUNT(*) AS n FROM race_predictions GROUP BY ALL)
GROUP BY run_id HAVING SUM(n) > COUNT(*)"""
RUNS_WITHOUT_PREDICTIONS_SQL = """
SELECT run_id, model_name, status, start_time, end_time FROM model_runs
WHERE run_id NOT IN (SELECT run_id FROM race_predictions WHERE run_id IS NOT NULL)"""
PREDICTION_LABEL_MISMATCH_SQL = f"""
WITH truth AS (SELECT raceId, driverId, MAX(CASE WHEN positionOrder = 1 THEN 1 ELSE 0 END) AS t
               FROM ({LATEST_RESULTS_SQL}) WHERE driverId IS NOT NULL GROUP BY ALL)
SELECT p.run_id, COUNT(*) AS rows, COUNT(*) FILTER (WHERE truth.t IS NULL) AS unmatched,
       COUNT(*) FILTER (WHERE truth.t IS NOT NULL
                        AND truth.t <> CASE WHEN p.actual_winner = 1 THEN 1 ELSE 0 END) AS mismatched
FROM (SELECT DISTINCT * FROM race_predictions) p
LEFT JOIN truth ON p.raceId = truth.raceId AND p.driverId = truth.driverId
GROUP BY p.run_id"""
PREDICTION_DISTRIBUTION_SQL = """
SELECT c.run_id, n.model_name, c.predicted_winner, c.cnt
FROM (SELECT run_id, predicted_winner, COUNT(*) AS cnt FROM race_predictions GROUP BY ALL) c
JOIN (SELECT run_id, MIN(model_name) AS model_name FROM race_predictions GROUP BY run_id) n
  ON c.run_id = n.run_id"""
PREVIEW_PREDICTIONS_SQL = """
SELECT raceId, driverId, constructorId, actual_winner, predicted_winner, predicted_proba,
       model_name, run_id FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY model_name ORDER BY raceId, driverId, run_id,
         predicted_proba, constructorId NULLS FIRST, actual_winner, predicted_winner) AS k
  FROM race_predictions) WHERE k <= 5"""
EXPERIMENT_RUN_SUMMARY_SQL = """
SELECT m.experiment_name, m.model_name, m.status, COUNT(*) AS runs,
       MIN(m.start_time) AS first_start, MAX(m.start_time) AS last_start,
       CAST(COALESCE(SUM(s.n), 0) AS BIGINT) AS stored_rows
FROM model_runs m
LEFT JOIN (SELECT run_id, COUNT(*) AS n FROM race_predictions GROUP BY run_id) s
  ON m.run_id = s.run_id
GROUP BY ALL"""
RUN_PARAMS_FLAT_SQL = """
SELECT run_id, CAST(pos AS INTEGER) AS position, p.key AS name, p.value AS value FROM (
  SELECT run_id, UNNEST(params) AS p, generate_subscripts(params, 1) AS pos FROM model_runs)"""
LATEST_FINISHED_RUNS_SQL = """
SELECT model_name, arg_max(run_id, (start_time, run_id)) AS run_id
FROM model_runs WHERE status = 'FINISHED'
  AND run_id IN (SELECT run_id FROM race_predictions WHERE run_id IS NOT NULL)
GROUP BY model_name"""
RUN_METRICS_SQL = binary_metrics_sql(DISTINCT_PREDICTIONS_SQL, LABEL, PREDICTED, SCORE, ["run_id"])
COMPARE_LATEST_RUNS_SQL = f"""
WITH chosen AS ({LATEST_FINISHED_RUNS_SQL}),
m AS (SELECT c.model_name, x.* FROM chosen c JOIN ({RUN_METRICS_SQL}) x ON c.run_id = x.run_id),
l AS (UNPIVOT m ON accuracy, precision, recall, f1, roc_auc INTO NAME Metric VALUE v),
w AS (SELECT Metric,
             MAX(v) FILTER (WHERE model_name = 'LogisticRegression') AS lr,
             MAX(v) FILTER (WHERE model_name = 'RandomForest') AS rf
      FROM l GROUP BY Metric),
names AS (SELECT * FROM (VALUES ('accuracy'), ('precision'), ('recall'), ('f1'), ('roc_auc')) t(Metric))
SELECT names.Metric, ROUND_EVEN(w.lr, 4) AS LogisticRegression, ROUND_EVEN(w.rf, 4) AS RandomForest,
       CASE WHEN w.rf IS NULL AND w.lr IS NOT NULL THEN 'LogisticRegression'
            WHEN w.lr IS NULL THEN 'RandomForest'
            WHEN w.rf >= w.lr THEN 'RandomForest' ELSE 'LogisticRegression' END AS Winner
FROM names LEFT JOIN w ON names.Metric = w.Metric"""
BEST_RUN_PER_MODEL_SQL = f"""
WITH m AS ({RUN_METRICS_SQL}),
c AS (SELECT r.model_name, r.run_id, r.start_time, m.rows, m.roc_auc FROM model_runs r
      JOIN m ON r.run_id = m.run_id WHERE r.status = 'FINISHED')
SELECT model_name, arg_max(run_id, (roc_auc IS NOT NULL, roc_auc, start_time, run_id)) AS run_id,
       arg_max(start_time, (roc_auc IS NOT NULL, roc_auc, start_time, run_id)) AS start_time,
       arg_max(rows, (roc_auc IS NOT NULL, roc_auc, start_time, run_id)) AS rows,
       arg_max(roc_auc, (roc_auc IS NOT NULL, roc_auc, start_time, run_id)) AS roc_auc
FROM c GROUP BY model_name"""
RECORD_RUN_METRICS_SQL = f"""
WITH m AS ({RUN_METRICS_SQL}),
l AS (SELECT run_id, 'accuracy' AS name, accuracy AS value FROM m
      UNION ALL SELECT run_id, 'precision', precision FROM m
      UNION ALL SELECT run_id, 'recall', recall FROM m
      UNION ALL SELECT run_id, 'f1', f1 FROM m
      UNION ALL SELECT run_id, 'roc_auc', roc_auc FROM m)
SELECT l.run_id, l.name, CAST(l.value AS DOUBLE) AS value, r.status AS run_status
FROM l LEFT JOIN model_runs r ON l.run_id = r.run_id"""
PUBLISH_RUN_PREDICTIONS_SQL = f"""
SELECT DISTINCT p.* FROM race_predictions p
JOIN ({LATEST_FINISHED_RUNS_SQL}) c ON p.run_id = c.run_id AND p.model_name = c.model_name
WHERE p.model_name IN ('LogisticRegression', 'RandomForest')"""
VERIFY_PREDICTION_TABLES_SQL = """
SELECT model_name, predicted_winner, COUNT(*) AS cnt,
       SUM(COUNT(*)) OVER (PARTITION BY model_name) AS row_count
FROM race_predictions GROUP BY model_name, predicted_winner"""
RESUME_INTERRUPTED_RUNS_SQL = """
WITH s AS (SELECT run_id, COUNT(*) AS n, MIN(model_name) AS m FROM race_predictions GROUP BY run_id)
SELECT COALESCE(r.run_id, s.run_id) AS run_id, COALESCE(r.model_name, s.m) AS model_name,
       r.status, r.start_time, CAST(COALESCE(s.n, 0) AS BIGINT) AS stored_rows
FROM model_runs r FULL JOIN s ON r.run_id = s.run_id
WHERE r.status IS NULL OR r.status <> 'FINISHED'"""
CALIBRATION_BY_RUN_SQL = """
SELECT run_id, bin, bin / 10.0 AS lower, (bin + 1) / 10.0 AS upper, COUNT(*) AS rows,
       ROUND_EVEN(CAST(SUM(CAST(predicted_proba AS DECIMAL(38, 18))) AS DOUBLE)
                  / CAST(COUNT(*) AS DOUBLE), 6) AS mean_predicted,
       ROUND_EVEN(CAST(COUNT(*) FILTER (WHERE actual_winner = 1) AS DOUBLE)
                  / CAST(COUNT(*) AS DOUBLE), 6) AS observed_rate
FROM (SELECT *, CAST(LEAST(FLOOR(predicted_proba * 10), 9) AS INTEGER) AS bin
      FROM (SELECT DISTINCT * FROM race_predictions))
GROUP BY run_id, bin"""
