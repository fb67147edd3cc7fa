"""Race chances, chosen thresholds and explained predictions, against plain versions."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.operators.choice import fit_choice, with_chances
from podium.operators.evaluate import best_f1_threshold
from podium.plans import race_chances
from podium.sources.schemas import FEATURE_COLUMNS
from podium.sources.store import TableStore
from podium.sources.tables import SourceTables


@pytest.fixture()
def tables(spark, data_dir):
    return SourceTables(spark, os.path.join(data_dir, "sf0.001"))


def test_weights_minimise_the_penalised_loss(spark):
    rng = random.Random(3)
    rows = []
    for race in range(80):
        field = [(rng.gauss(0, 1), rng.randrange(1000, 2000)) for _ in range(rng.randrange(1, 7))]
        value = [x + 0.002 * y + rng.gauss(0, 1) for x, y in field]
        # Some races have no winner, one has two.
        rows += [(race, x, y, race, int(v == max(value) and race % 9 > 0 or race == 10)) for (x, y), v in zip(field, value)]
    table = spark.createDataFrame(rows, "race INT, x DOUBLE, y INT, season INT, won INT")
    weights = fit_choice(table, "race", ["x", "y", "season"], "won")
    slope = weights.copy()
    for race in range(80):
        x = np.array([r[1:4] for r in rows if r[0] == race], float)
        won = np.array([r[4] for r in rows if r[0] == race])
        part = np.exp(x @ weights - (x @ weights).max())
        slope += won.sum() * (part / part.sum()) @ x - won @ x
    assert np.abs(slope).max() < 1e-6 and weights[2] == pytest.approx(0, abs=1e-9)
    scored = with_chances(table, "race", ["x", "y", "season"], weights, "chance", "pick", F.col("x"))
    by_race = scored.groupBy("race").agg(F.sum("chance").alias("all"), F.sum("pick").alias("picks"), F.count("*").alias("n"))
    assert all(r["all"] == pytest.approx(1) and r.picks == 1 for r in by_race.collect())
    with pytest.raises(ValueError, match="no group"):
        fit_choice(table.where("won = 0"), "race", ["x"], "won")


def test_race_chances_are_recorded_with_their_weights(spark, scratch, tables):
    store = TableStore(spark, f"{scratch}/store", database="race_chances_test")
    rows = race_chances.race_win_chances(tables, store, f"{scratch}/models")
    run_id = rows.first().run_id
    per_race = rows.groupBy("raceId").agg(F.sum("win_chance").alias("all"), F.sum("predicted_winner").alias("picks"))
    assert all(r["all"] == pytest.approx(1) and r.picks == 1 for r in per_race.collect())
    assert spark.read.parquet(f"{scratch}/models/{run_id}/weights").count() == len(FEATURE_COLUMNS)
    assert spark.read.parquet(f"{scratch}/models/{run_id}/codes").count() > 0
    assert store.read("runs").where(F.col("run_id") == run_id).count() == 1
    assert store.read("run_metrics").where("name = 'roc_auc'").first()["value"] > 0.8


def test_best_threshold_equals_trying_all(spark):
    rng = random.Random(1)
    rows = [(round(rng.random(), 1), int(rng.random() < 0.3)) for _ in range(200)]

    def f1(cut):
        called = [y for s, y in rows if s >= cut]
        return 2 * sum(called) / (len(called) + sum(y for _, y in rows))

    best = max(sorted({s for s, _ in rows}, reverse=True), key=f1)
    found = best_f1_threshold(spark.createDataFrame(rows, "s DOUBLE, y INT"), "y", "s")
    assert found == (best, pytest.approx(f1(best)))
