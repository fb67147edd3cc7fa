"""Driver strengths, retirements by lap and differences between runs, against plain versions."""

import math
import os
import random
from datetime import datetime
from itertools import combinations

import duckdb
import pytest
from helpers import result, write_sources

from podium.operators.ranking import fit_strengths
from podium.plans import predictions, ratings
from podium.sources.tables import SourceTables


def _slopes(orders, strength):
    """Gradient of the penalised likelihood for {race: [(place, driver)]}."""
    slope = {d: -math.log(w) for d, w in strength.items()}
    for field in orders.values():
        for place, driver in field:
            behind = [d for p, d in field if p >= place]
            total = sum(strength[d] for d in behind)
            slope[driver] += 1
            for d in behind:
                slope[d] -= strength[d] / total
    return slope


def test_strengths_maximise_the_likelihood(spark):
    rng = random.Random(2)
    skill = {d: rng.gauss(0, 1) for d in range(25)}
    orders = {}
    for race in range(60):
        field = rng.sample(sorted(skill), 8)
        field.sort(key=lambda d: -skill[d] - rng.gauss(0, 1))
        orders[race] = [(10 * (i - (i == 3)), d) for i, d in enumerate(field)]  # two share a place, steps of ten
    orders[99] = [(5, 1000)]  # never met anyone
    rows = [(race, driver, place) for race, field in orders.items() for place, driver in field]
    found = fit_strengths(spark.createDataFrame(rows, "race LONG, driver LONG, place INT"), "race", "driver", "place").collect()
    strength = {r.driver: r.strength for r in found}
    assert max(map(abs, _slopes(orders, strength).values())) < 1e-6
    assert sum(map(math.log, strength.values())) == pytest.approx(0, abs=1e-6)
    assert strength[1000] == pytest.approx(1)
    assert {r.driver: r.entries for r in found} == {d: sum(d == x for _, x, _ in rows) for d in strength}


def test_strengths_do_not_depend_on_how_events_are_divided(spark):
    rng = random.Random(4)
    orders = {race: [(rng.randrange(6), f"d{d}") for d in rng.sample(range(40), rng.randint(1, 9))] for race in [None, *range(80)]}
    rows = [(race, driver, place) for race, field in orders.items() for place, driver in field]
    entries = spark.createDataFrame([*rows, (3, None, 0)], "race LONG, driver STRING, place INT")
    whole, divided = (
        {r.driver: r.strength for r in fit_strengths(entries, "race", "driver", "place", block_entries=size).collect()}
        for size in (1000, 50)
    )
    assert max(map(abs, _slopes(orders, divided).values())) < 1e-6
    assert divided == pytest.approx(whole, rel=1e-7)


def test_strengths_of_nobody(spark):
    none = spark.createDataFrame([], "race LONG, driver LONG, place INT")
    assert fit_strengths(none, "race", "driver", "place").count() == 0


def test_only_ranked_drivers_are_rated(spark, scratch):
    write_sources(spark, scratch, {"results": [
        result(1, 1, 7, 5, 1, 1, datetime(2000, 1, 1)), result(1, 1, 7, 5, 1, 2, datetime(2000, 1, 2)),  # corrected
        result(2, 1, 8, 5, 2, 1), result(3, 1, None, 5, 3, 3), result(4, 1, 9, 5, 4, None),
    ]})
    found = {r.driverId: r.strength for r in ratings.driver_strengths(SourceTables(spark, scratch)).collect()}
    assert set(found) == {7, 8} and found[8] > 1 > found[7] and found[7] * found[8] == pytest.approx(1)


def test_cars_that_finish_early_count_until_their_last_lap(spark, scratch):
    def car(i, laps, text, constructor=5):
        return result(i, 1, i, constructor, 1, i, laps=laps, positionText=text)

    write_sources(spark, scratch, {"results": [
        car(1, 10, "R"), car(2, 10, "1"), car(3, 20, "R"), car(4, 20, "R"), car(5, 50, None), car(6, 0, "W"), car(7, 0, "F"),
        car(8, 3, "R", 6), car(9, 4, "R", 6), car(10, 9, "2", 7), car(11, 5, "R", None),
    ]})
    found = {tuple(r)[:4]: r.still_running for r in ratings.retirement_by_lap(SourceTables(spark, scratch)).collect()}
    assert found == {
        (5, 10, 5, 1): pytest.approx(0.8), (5, 20, 3, 2): pytest.approx(0.8 / 3), (6, 3, 2, 1): 0.5, (6, 4, 1, 1): 0.0,
    }


def test_retirements_equal_reference_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW results AS SELECT * FROM '{folder}/results.parquet'")
    want = {tuple(r)[:4]: r[4] for r in con.execute(ratings.RETIREMENT_BY_LAP_SQL).fetchall()}
    got = {tuple(r)[:4]: r[4] for r in ratings.retirement_by_lap(SourceTables(spark, folder)).collect()}
    assert set(got) == set(want) and all(got[k] == pytest.approx(want[k]) for k in want)


def _auc_difference(a, b):
    """(rows, positives, auc_a, auc_b, error) of {entry: (label, score)} of two runs."""
    shared = [e for e in a if e in b and a[e][0] == b[e][0]]

    def share(run, e):
        label, score = run[e]
        others = [run[o][1] for o in shared if run[o][0] != label]
        right = sum((s < score) if label else (s > score) for s in others) + sum(s == score for s in others) / 2
        return right / len(others) if others else None

    sides = {x: [e for e in shared if a[e][0] == x] for x in (0, 1)}
    means = [sum(share(r, e) for e in sides[1]) / len(sides[1]) if sides[0] and sides[1] else None for r in (a, b)]
    error = None
    if min(map(len, sides.values())) > 1:
        parts = []
        for side in sides.values():
            d = [share(a, e) - share(b, e) for e in side]
            mean = sum(d) / len(d)
            parts.append(sum((x - mean) ** 2 for x in d) / (len(d) - 1) / len(d))
        error = sum(parts) ** 0.5
    return len(shared), len(sides[1]), *means, error


def test_differences_between_runs_equal_brute_force(spark, scratch):
    rng = random.Random(5)
    runs, rows = {}, []
    for run, size in {"a": 60, "b": 60, "c": 25, "same": 60, "few": 2, "open": 60}.items():
        runs[run] = {}
        for entry in range(size):
            label = int(entry % 5 == 0)
            score = runs["a"][entry][1] if run == "same" else round(rng.random() * 0.6 + 0.3 * label, 1)
            runs[run][entry] = (label, score)
            rows += [(run, entry, label, score)] * (1 + (entry == 3))  # stored twice
    rows.append(("b", 7, 0, 0.123))  # run b has two scores for this entry
    del runs["b"][7]
    runs.pop("open")
    write_sources(spark, scratch, {
        "race_predictions": [dict(run_id=r, raceId=e, driverId=e, actual_winner=y, predicted_proba=s) for r, e, y, s in rows],
        "model_runs": [dict(run_id=r, status="RUNNING" if r == "open" else "FINISHED") for r in [*runs, "open"]],
    })
    found = {(r.run_a, r.run_b): r for r in predictions.run_auc_differences(SourceTables(spark, scratch)).collect()}
    assert set(found) == set(combinations(sorted(runs), 2))
    for (a, b), r in found.items():
        *want, error = _auc_difference(runs[a], runs[b])
        assert [r["rows"], r.positives, r.auc_a, r.auc_b] == [x if x is None else pytest.approx(x) for x in want]
        if error is None or {a, b} == {"a", "same"}:
            assert r.p_value is None and r.standard_error == error
        else:
            assert r.standard_error == pytest.approx(error)
            assert r.p_value == pytest.approx(math.erfc(abs(r.auc_a - r.auc_b) / error / 2**0.5))
