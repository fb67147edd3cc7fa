"""Runnable jobs: one function per report or pipeline, each ``(spark, source_dir)``.

``source_dir`` is a folder holding the source tables as ``<name>.parquet``. Jobs that
write tables, models or stream progress get a fresh workspace (a table store and a
model folder) under the session's shared checkpoint folder, so runs never collide.
Every job returns a lazy DataFrame; nothing is collected.

Session settings change where jobs read and write:

- ``podium.store``: folder of a lasting store (tables and models) that jobs write to
  instead, and where they find what earlier runs left; ``podium.database`` names its
  catalog database;
- ``podium.model``: folder of a saved model for the scoring jobs, which otherwise train one;
- ``podium.format``: ``csv`` reads ``<name>.csv`` with header lines (streams need Parquet).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from podium.plans import (
    baselines,
    embeddings,
    features,
    form,
    ingest,
    monitoring,
    predictions,
    quality,
    race_chances,
    ratings,
    runs,
    splits,
    tuning,
)
from podium.session import scratch_dir
from podium.sources.csv_tables import CsvTables
from podium.sources.store import TableStore
from podium.sources.tables import SourceTables
from podium.streaming import feeds, streaks


def _tables(spark: SparkSession, source_dir: str) -> SourceTables:
    kind = spark.conf.get("podium.format", "parquet")
    return {"parquet": SourceTables, "csv": CsvTables}[kind](spark, source_dir)


def workspace(spark: SparkSession, purpose: str) -> tuple[TableStore, str]:
    """The session's lasting store and its model folder; without one, a new table store
    (own catalog database) and model folder for this run."""
    named = spark.conf.get("podium.store", None)
    if named:
        root, database = named.rstrip("/"), spark.conf.get("podium.database", "podium")
        return TableStore(spark, f"{root}/tables", database, lasting=True), f"{root}/models"
    root = scratch_dir(spark, purpose)
    store = TableStore(spark, f"{root}/tables", database=f"podium_{uuid.uuid4().hex[:10]}")
    return store, f"{root}/models"


def _saved_model(spark: SparkSession, t: SourceTables, store: TableStore, models: str) -> str:
    """Folder of the session's saved model, or of a logistic-regression run trained now."""
    named = spark.conf.get("podium.model", None)
    if named:
        return named
    return runs.train_run(t, store, models, "LogisticRegression", runs.logistic_fitter(), runs.LOGISTIC_PARAMS).model_path


# Feature build -------------------------------------------------------------------

def build_race_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """One feature row per kept race entry: ids, nine features, winner label."""
    return features.race_features(_tables(spark, source_dir))


def feature_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine features of each feature row as one ordered numeric vector."""
    return features.feature_matrix(features.race_features(_tables(spark, source_dir)))


def nationality_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the two nationality dictionaries on the kept feature rows, store them as the
    ``nationality_codes`` table and read them back."""
    store, _ = workspace(spark, "codes")
    t = _tables(spark, source_dir)
    store.replace("nationality_codes", features.nationality_dictionaries(features.entry_rows(t)))
    return store.read("nationality_codes")


def best_qualifying_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best qualifying position and record count per race and driver."""
    return features.best_qualifying(_tables(spark, source_dir).qualifying)


def results_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest results versions with race, driver and constructor attributes."""
    return features.enriched_results(_tables(spark, source_dir))


def driver_age_at_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict birth-date parse and age in calendar years per entry."""
    from pyspark.sql import functions as F

    from podium.functions.dates import age_in_years, parse_iso_date

    t = _tables(spark, source_dir)
    latest = features.latest_results(t.results, ["raceId", "driverId"])
    joined = latest.join(t.races.select("raceId", "year"), "raceId", "inner").join(
        t.drivers.select("driverId", "dob"), "driverId", "inner"
    )
    dob_date = parse_iso_date(F.col("dob"))
    return joined.select(
        "resultId", "year", dob_date.alias("dob_date"),
        age_in_years(F.col("year"), dob_date).alias("driver_age"),
    )


def feature_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in, rows surviving each filter, class balance and sentinel use."""
    t = _tables(spark, source_dir)
    return baselines.feature_table_profile(t, features.race_features(t))


def pre_race_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Starts, wins and points of each entry's driver and constructor before its race."""
    return form.pre_race_form(_tables(spark, source_dir))


# Baselines and class balance -------------------------------------------------------

def pole_wins_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact metrics of 'the driver starting first wins'."""
    return baselines.pole_wins_baseline(_tables(spark, source_dir))


def qualifying_baseline_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact metrics of 'the best qualifier wins'."""
    return baselines.qualifying_baseline_metrics(_tables(spark, source_dir))


def grid_score_roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC curve of the score 1/grid."""
    return baselines.grid_score_roc_curve(_tables(spark, source_dir))


def grid_baseline_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pole-position baseline per season."""
    return baselines.grid_baseline_by_season(_tables(spark, source_dir))


def win_rate_by_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Win rate per starting position."""
    return baselines.win_rate_by_grid(_tables(spark, source_dir))


def win_rate_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class balance per season."""
    return baselines.win_rate_by_season(_tables(spark, source_dir))


def constructor_win_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries, wins and win rate per constructor."""
    return baselines.constructor_win_rates(_tables(spark, source_dir))


def class_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature rows per winner class."""
    return baselines.class_counts(_tables(spark, source_dir))


def qualifying_coverage_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of feature rows with a real qualifying position, per season."""
    return baselines.qualifying_coverage_by_season(_tables(spark, source_dir))


def driver_strengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strength of every driver from whole finishing orders."""
    return ratings.driver_strengths(_tables(spark, source_dir))


def retirement_by_lap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that each constructor's cars are still running after each lap."""
    return ratings.retirement_by_lap(_tables(spark, source_dir))


# Split and weights -------------------------------------------------------------------

def stratified_train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact, reproducible stratified 75/25 split of the feature rows."""
    return splits.stratified_train_test_split(_tables(spark, source_dir))


def approx_stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shuffle-free approximate stratified split."""
    return splits.approx_stratified_split(_tables(spark, source_dir))


def win_rate_by_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive rate overall and on each side of the split."""
    return splits.win_rate_by_split(_tables(spark, source_dir))


def class_balanced_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced class weights from the training rows."""
    return splits.class_balanced_weights(_tables(spark, source_dir))


# Data quality -------------------------------------------------------------------------

def duplicate_result_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries that arrived more than once, identical in every column."""
    return quality.duplicate_result_rows(_tables(spark, source_dir))


def orphan_result_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest versions whose race, driver or constructor reference is NULL or dangling."""
    return quality.orphan_result_references(_tables(spark, source_dir))


def late_result_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries that landed more than a week after their race day."""
    return quality.late_result_rows(_tables(spark, source_dir))


def revised_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries delivered in several versions, with the first and last values."""
    return quality.revised_results(_tables(spark, source_dir))


def duplicate_race_driver_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Race and driver pairs carried by more than one result."""
    return quality.duplicate_race_driver_entries(_tables(spark, source_dir))


def unparseable_birth_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers whose birth date does not parse, with the entries affected."""
    return quality.unparseable_birth_dates(_tables(spark, source_dir))


def qualifying_multi_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Race and driver pairs with several qualifying records, best and worst."""
    return quality.qualifying_multi_entries(_tables(spark, source_dir))


def nationality_text_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nationality spellings differing only by case, spaces or Unicode form."""
    return quality.nationality_text_variants(_tables(spark, source_dir))


def quarantine_invalid_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route latest versions to clean or quarantine tables; return the quarantine."""
    store, _ = workspace(spark, "quarantine")
    return quality.quarantine_invalid_results(_tables(spark, source_dir), store)


# Stored predictions and runs ------------------------------------------------------------

def run_binary_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy, precision, recall, f1 and exact ROC AUC of every stored run."""
    return predictions.run_binary_metrics(_tables(spark, source_dir))


def run_confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """All four confusion cells of every stored run."""
    return predictions.run_confusion_matrix(_tables(spark, source_dir))


def run_roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC curve of every stored run, collinear points dropped."""
    return predictions.run_roc_curve(_tables(spark, source_dir))


def run_roc_points_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full ROC curve of every stored run, one point per distinct score."""
    return predictions.run_roc_points_all(_tables(spark, source_dir))


def approx_roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC curve of every run reduced to at most 1,001 exact points."""
    return predictions.approx_roc_curve(_tables(spark, source_dir))


def approx_roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC AUC of every run from its reduced curve, within a bounded error."""
    return predictions.approx_roc_auc(_tables(spark, source_dir))


def calibration_by_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reliability table of every run's stored probabilities."""
    return predictions.calibration_by_run(_tables(spark, source_dir))


def calibrated_win_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chances of winning behind every run's stored scores, in the scores' order."""
    return predictions.calibrated_win_probabilities(_tables(spark, source_dir))


def metrics_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every run's stored predictions evaluated per race season."""
    return predictions.metrics_by_season(_tables(spark, source_dir))


def roc_auc_by_constructor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC AUC per run and constructor."""
    return predictions.roc_auc_by_constructor(_tables(spark, source_dir))


def roc_auc_by_circuit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact ROC AUC per run and circuit."""
    return predictions.roc_auc_by_circuit(_tables(spark, source_dir))


def predicted_winners_per_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted and actual winners per run and race."""
    return predictions.predicted_winners_per_race(_tables(spark, source_dir))


def race_top_pick_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each run's top-probability entry wins its race."""
    return predictions.race_top_pick_accuracy(_tables(spark, source_dir))


def duplicate_prediction_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs whose prediction rows were appended more than once."""
    return predictions.duplicate_prediction_rows(_tables(spark, source_dir))


def runs_without_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recorded runs that stored no prediction rows."""
    return predictions.runs_without_predictions(_tables(spark, source_dir))


def prediction_label_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored labels checked against the latest results, per run."""
    return predictions.prediction_label_mismatch(_tables(spark, source_dir))


def prediction_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored predicted_winner counts per run."""
    return predictions.prediction_distribution(_tables(spark, source_dir))


def preview_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five stored rows of each model in a fixed order."""
    return predictions.preview_predictions(_tables(spark, source_dir))


def experiment_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs per experiment, model and status, with stored rows."""
    return predictions.experiment_run_summary(_tables(spark, source_dir))


def run_params_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each run's logged hyperparameters, one row per parameter."""
    return predictions.run_params_flat(_tables(spark, source_dir))


def compare_latest_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metric-by-metric comparison of the latest finished runs of both models."""
    return predictions.compare_latest_runs(_tables(spark, source_dir))


def best_run_per_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The finished run with the highest ROC AUC per model."""
    return predictions.best_run_per_model(_tables(spark, source_dir))


def run_auc_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the ROC AUCs of two finished runs differ by more than chance."""
    return predictions.run_auc_differences(_tables(spark, source_dir))


def record_run_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the long-form run-metrics table and read it back."""
    store, _ = workspace(spark, "run-metrics")
    return predictions.record_run_metrics(_tables(spark, source_dir), store)


def publish_run_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy each model's latest finished run into its prediction table."""
    store, _ = workspace(spark, "publish")
    return predictions.publish_run_predictions(_tables(spark, source_dir), store)


def verify_prediction_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the stored rows as one table per model, then verify them read back by name."""
    store, _ = workspace(spark, "verify")
    t = _tables(spark, source_dir)
    names = predictions.stage_predictions_by_model(t, store)
    return predictions.verify_prediction_tables(store, names)


def resume_interrupted_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """List unfinished runs, clear their rows from a run-partitioned copy of the stored
    predictions and mark them for rerun."""
    store, _ = workspace(spark, "resume")
    return predictions.resume_interrupted_runs(_tables(spark, source_dir), store)


# Training, deployment and scoring -----------------------------------------------------------

def train_logistic_regression_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit, score and record a class-weighted logistic regression run."""
    store, models = workspace(spark, "train-lr")
    return runs.train_logistic_regression_run(_tables(spark, source_dir), store, models)


def train_random_forest_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit, score and record a class-weighted 300-tree random forest run."""
    store, models = workspace(spark, "train-rf")
    return runs.train_random_forest_run(_tables(spark, source_dir), store, models)


def tune_forest_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Choose the forest's depth on validation rows, refit, and test it once."""
    store, models = workspace(spark, "tune-rf")
    return tuning.tune_forest_depth(_tables(spark, source_dir), store, models)


def choose_win_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Choose the probability from which a row is called a winner, and test it once."""
    store, models = workspace(spark, "threshold")
    return tuning.choose_win_threshold(_tables(spark, source_dir), store, models)


def race_win_chances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Win chances that sum to 1 within each race of the latest seasons."""
    store, models = workspace(spark, "race-chances")
    return race_chances.race_win_chances(_tables(spark, source_dir), store, models)


def winner_model_deployment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full job: features, one split, both classifiers, recorded runs, verified tables."""
    store, models = workspace(spark, "deployment")
    return runs.winner_model_deployment(_tables(spark, source_dir), store, models)


def logistic_regression_full_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refit the logistic regression on all feature rows; its coefficients."""
    _, models = workspace(spark, "full-fit")
    return runs.logistic_regression_full_fit(_tables(spark, source_dir), models)


def score_with_saved_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch-score every feature row with a saved model and its dictionaries."""
    store, models = workspace(spark, "score")
    t = _tables(spark, source_dir)
    return runs.score_with_saved_model(t, _saved_model(spark, t, store, models), store)


def feature_reliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and save a logistic-regression run, then measure what the saved model loses
    on the run's test rows when one feature at a time is shuffled."""
    store, models = workspace(spark, "reliance")
    t = _tables(spark, source_dir)
    data = runs.prepare(t)
    run = runs.train_run(t, store, models, "LogisticRegression", runs.logistic_fitter(), runs.LOGISTIC_PARAMS, data)
    return monitoring.feature_reliance(run.model_path, data.test)


def prediction_explanations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and save a logistic-regression run, then explain its test predictions with the
    saved model, feature by feature."""
    store, models = workspace(spark, "explanations")
    t = _tables(spark, source_dir)
    data = runs.prepare(t)
    run = runs.train_run(t, store, models, "LogisticRegression", runs.logistic_fitter(), runs.LOGISTIC_PARAMS, data)
    return monitoring.prediction_explanations(run.model_path, data.train, data.test)


def model_drift_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranking and calibration of a saved model in new seasons and in its training ones."""
    _, models = workspace(spark, "drift")
    return monitoring.model_drift_by_season(_tables(spark, source_dir), models)


def retrain_and_promote(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a challenger to the model deployed in the store and deploy the one that ranks the
    latest seasons better. A store without a deployed model gets a first one before."""
    store, models = workspace(spark, "promotion")
    t = _tables(spark, source_dir)
    if monitoring.deployed_model(store) is None:
        monitoring.deploy_first_model(t, store, models)
    return monitoring.retrain_and_promote(t, store, models)


def embeddings_label_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """The recorded classifier run on the embeddings table."""
    store, models = workspace(spark, "embeddings")
    return embeddings.embeddings_label_classifier(spark, source_dir, store, models)


def ingest_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed copies of the seven sources with their shapes."""
    store, _ = workspace(spark, "ingest")
    return ingest.ingest_source_tables(_tables(spark, source_dir), store)


def latest_results_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the results feed into a table of latest versions keyed by resultId."""
    store, _ = workspace(spark, "upsert")
    return ingest.latest_results_upsert(_tables(spark, source_dir), store)


# Streaming ---------------------------------------------------------------------------------

def _feed(source_dir: str, name: str) -> str:
    """A glob naming the feed's files: a single ``<name>.parquet`` file or a folder of
    that name (a streaming source needs a glob or a folder, not a file path)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet*"


def stream_latest_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming upsert of each entry's latest version."""
    store, _ = workspace(spark, "stream-latest")
    return feeds.stream_latest_results(spark, _feed(source_dir, "results"), store)


def stream_quarantine_invalid_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming clean/quarantine routing of latest versions."""
    store, _ = workspace(spark, "stream-quarantine")
    t = _tables(spark, source_dir)
    return feeds.stream_quarantine_results(spark, _feed(source_dir, "results"), t, store)


def stream_win_rate_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming entries, wins and win rate per season."""
    store, _ = workspace(spark, "stream-seasons")
    t = _tables(spark, source_dir)
    return feeds.stream_win_rate_by_season(spark, _feed(source_dir, "results"), t, store)


def stream_prediction_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming counts of stored prediction rows per model and class."""
    store, _ = workspace(spark, "stream-counts")
    return feeds.stream_prediction_counts(spark, _feed(source_dir, "race_predictions"), store)


def stream_score_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the results feed with a saved model."""
    store, models = workspace(spark, "stream-score")
    t = _tables(spark, source_dir)
    model = _saved_model(spark, t, store, models)
    return feeds.stream_score_results(spark, _feed(source_dir, "results"), t, store, model)


def stream_points_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming form guide: each driver's current and longest run of races in the points."""
    store, _ = workspace(spark, "stream-streaks")
    return streaks.stream_points_streaks(spark, _feed(source_dir, "results"), _tables(spark, source_dir), store)


JOBS = {
    name: fn
    for name, fn in dict(globals()).items()
    if callable(fn) and not name.startswith("_") and name not in {"workspace", "scratch_dir"}
    and getattr(fn, "__module__", None) == __name__
}
