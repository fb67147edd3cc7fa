"""Winner prediction for whole races: chances that sum to 1 and one predicted winner."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.choice import fit_choice, with_chances
from podium.plans import runs
from podium.plans.features import encode_nationalities, entry_rows, nationality_dictionaries
from podium.plans.monitoring import latest_seasons
from podium.session import checkpointed, written
from podium.sources.schemas import FEATURE_COLUMNS
from podium.sources.store import TableStore
from podium.sources.tables import SourceTables

MODEL_NAME = "RaceChoice"
PARAMS = {"penalty": 1.0, "group": "raceId"}


def race_win_chances(t: SourceTables, store: TableStore, model_root: str) -> DataFrame:
    """One row per entry of the latest quarter of the seasons: its chance to win its race.

    A conditional logit model is fitted on the earlier seasons, so entries are compared
    with their own race's field only. The weights are saved with the nationality
    dictionaries of the training rows, and the run is recorded. Fails if no training row is
    a winner.
    """
    started, run_id = runs.now(), uuid.uuid4().hex
    rows = checkpointed(entry_rows(t))
    first_test = latest_seasons(rows)
    training = rows.where(F.col("year") < first_test)
    codes = written(nationality_dictionaries(training), "dictionaries")
    weights = fit_choice(encode_nationalities(training, codes), "raceId", FEATURE_COLUMNS, runs.LABEL)
    test = encode_nationalities(rows.where(F.col("year") >= first_test), codes)
    scored = written(_scored(test, weights, run_id), "race-chances")
    learned = t.spark.createDataFrame(
        [(f, float(w)) for f, w in zip(FEATURE_COLUMNS, weights)], "feature STRING, weight DOUBLE"
    )
    runs.RunLog(store, model_root).record(
        run_id, f"{MODEL_NAME}_run", MODEL_NAME, None, PARAMS, scored, "actual_winner", "predicted_winner", "win_chance",
        started, artifacts={"codes": codes, "weights": learned},
    )
    return scored


def _scored(rows: DataFrame, weights: Sequence[float], run_id: str) -> DataFrame:
    chances = with_chances(rows, "raceId", FEATURE_COLUMNS, weights, "win_chance", "predicted_winner", F.col("resultId"))
    return chances.select(
        "resultId", "raceId", "driverId", F.col(runs.LABEL).cast("int").alias("actual_winner"), "win_chance",
        "predicted_winner", F.lit(run_id).alias("run_id"),
    )
