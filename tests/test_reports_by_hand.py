"""Reports over a few made-up races and runs, against rows worked out by hand."""

from datetime import date, datetime

import pytest
from helpers import result, write_sources

from podium.plans import predictions, quality
from podium.sources.store import TableStore
from podium.sources.tables import SourceTables

START = {run: datetime(2025, 1, day) for day, run in enumerate("abcd", 1)}


def _run(run, model, status):
    return dict(run_id=run, experiment_name="e", run_name=run, model_name=model, status=status, start_time=START[run], params=[])


def _prediction(run, race, driver, proba, actual, predicted, model="LogisticRegression"):
    return dict(raceId=race, driverId=driver, constructorId=5, actual_winner=actual, predicted_winner=predicted,
                predicted_proba=proba, model_name=model, run_id=run)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return SourceTables(spark, write_sources(spark, str(tmp_path_factory.mktemp("reports")), {
        "races": [dict(raceId=i, year=2000, round=i, circuitId=1, name="r", date=date(2000, 5, d)) for i, d in ((1, 1), (2, 8))],
        "drivers": [dict(driverId=d, dob="1970-01-01") for d in (1, 2)],
        "constructors": [dict(constructorId=5, name="c")],
        "results": [
            result(1, 1, 1, 5, 1, 1, datetime(2000, 5, 8)),  # seven days to the microsecond
            result(2, 1, 2, 5, 2, 2, datetime(2000, 5, 8, 0, 0, 0, 1)),
            result(3, 2, 1, 9, 1, 2, datetime(2000, 5, 20, 12)),
            result(4, 2, 2, None, 2, 1, datetime(2000, 5, 9)),
            result(5, 7, 8, 9, 1, 1, datetime(2000, 5, 9)),
        ],
        "model_runs": [
            _run("a", "LogisticRegression", "FINISHED"), _run("b", "LogisticRegression", "FINISHED"),
            _run("c", "RandomForest", "RUNNING"), _run("d", "RandomForest", "KILLED"),
        ],
        "race_predictions": [
            _prediction("a", 1, 1, 0.9, 1, 1), _prediction("a", 1, 1, 0.9, 1, 1),  # stored twice
            _prediction("a", 1, 2, 0.9, 0, 1), _prediction("a", 2, 1, 0.3, 0, 0), _prediction("a", 2, 2, 0.2, 1, 0),
            _prediction("b", 1, 1, 0.75, 1, 1), _prediction("b", 1, 2, 0.15, 1, 0),  # driver 2 did not win
            _prediction("b", 2, 3, 0.05, 0, 0),  # driver 3 has no entry
            _prediction("c", 1, 1, 0.5, 1, 0, "RandomForest"),
        ],
    }))


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_deliveries_count_as_late_after_a_week(tables):
    late = quality.late_result_rows(tables).select("resultId", "days_late")
    assert _rows(late) == {(2, 7), (3, 12)}


def test_dangling_references(tables):
    assert _rows(quality.orphan_result_references(tables)) == {("race", 0, 1, 1), ("driver", 0, 1, 1), ("constructor", 1, 2, 1)}


def test_tied_top_picks_share_the_credit(tables):
    assert _rows(predictions.race_top_pick_accuracy(tables)) == {("a", 2, 0.25), ("b", 2, 0.5), ("c", 1, 1.0)}


def test_stored_labels_against_results(tables):
    assert _rows(predictions.prediction_label_mismatch(tables)) == {("a", 4, 0, 0), ("b", 3, 1, 1), ("c", 1, 0, 0)}


def test_runs_per_experiment(tables):
    assert _rows(predictions.experiment_run_summary(tables)) == {
        ("e", "LogisticRegression", "FINISHED", 2, START["a"], START["b"], 8),
        ("e", "RandomForest", "RUNNING", 1, START["c"], START["c"], 1),
        ("e", "RandomForest", "KILLED", 1, START["d"], START["d"], 0),
    }


def test_only_finished_runs_can_be_best(tables):
    # Run a ranks 1.5 of its 4 pairs right, run b both of its 2.
    assert _rows(predictions.best_run_per_model(tables)) == {("LogisticRegression", "b", START["b"], 3, 1.0)}


def test_reliability_bins(tables):
    bins = predictions.calibration_by_run(tables).select("run_id", "bin", "rows", "mean_predicted", "observed_rate")
    assert _rows(bins) == {
        ("a", 9, 2, 0.9, 0.5), ("a", 3, 1, 0.3, 0.0), ("a", 2, 1, 0.2, 1.0),
        ("b", 7, 1, 0.75, 1.0), ("b", 1, 1, 0.15, 1.0), ("b", 0, 1, 0.05, 0.0), ("c", 5, 1, 0.5, 1.0),
    }


def test_interrupted_runs_are_cleared_and_marked(spark, scratch):
    # A made-up run id holding a quote must still name only its own rows.
    rows = [_prediction(run, 1, 1, 0.5, 1, 0) for run in ("a", "c", "o'k", "o'k")]
    folder = write_sources(spark, scratch, {
        "model_runs": [_run("a", "LogisticRegression", "FINISHED"), _run("b", "RandomForest", "KILLED"), _run("c", "RandomForest", "RUNNING")],
        "race_predictions": rows,
    })
    store = TableStore(spark, f"{scratch}/store", database="resume_test")
    listed = predictions.resume_interrupted_runs(SourceTables(spark, folder), store)
    assert {(r.run_id, r.stored_rows) for r in listed.collect()} == {("b", 0), ("c", 1), ("o'k", 2)}
    assert [r.run_id for r in store.read("race_predictions").collect()] == ["a"]
    assert {r.run_id for r in store.read("rerun_requests").collect()} == {"b", "c", "o'k"}


def test_other_models_do_not_stop_publishing(spark, scratch):
    models = {"a": "LogisticRegression", "b": "RandomForest", "c": "RaceChoice"}
    folder = write_sources(spark, scratch, {
        "model_runs": [_run(run, model, "FINISHED") for run, model in models.items()],
        "race_predictions": [_prediction(run, 1, 1, 0.5, 1, 0, model) for run, model in models.items()],
    })
    store = TableStore(spark, f"{scratch}/store", database="publish_test")
    published = predictions.publish_run_predictions(SourceTables(spark, folder), store)
    assert {r.run_id for r in published.collect()} == {"a", "b"}
