"""Records before a race, calibrated chances, shuffled features and model promotion."""

import random
from datetime import date, datetime
from itertools import groupby

import pytest
from helpers import result, write_sources
from pyspark.sql import functions as F

from podium.operators.isotonic import isotonic_fit
from podium.plans import form, monitoring
from podium.sources.store import TableStore
from podium.sources.tables import SourceTables


def _races(*days):
    return [dict(raceId=i, year=d.year, round=1, circuitId=1, name="r", date=d) for i, d in enumerate(days, 1)]


def test_record_before_a_race_uses_only_what_was_delivered(spark, scratch):
    may = [date(2000, 5, d) for d in (1, 8, 15, 22)]
    loaded = [datetime(2000, 5, d, 18) for d in (1, 8, 15, 22)]
    write_sources(spark, scratch, {
        "races": _races(*may),
        "drivers": [dict(driverId=d, dob="1970-01-01") for d in (1, 2)],
        "results": [
            result(11, 1, 1, 5, 1, 1, loaded[0], points=10.0),
            result(11, 1, 1, 5, 1, 1, loaded[0], points=10.0),  # a copy
            # Corrected on the eve of the fourth race: driver 2 gets the win.
            result(11, 1, 2, 5, 1, 1, datetime(2000, 5, 21), points=9.5),
            result(12, 2, 1, 5, 2, 2, loaded[1], points=6.1),
            result(13, 3, 1, 5, 1, 1, datetime(2000, 5, 22), points=10.0),  # lands at the start of the fourth day
            result(14, 4, 1, 5, 1, None, loaded[3]),
            result(15, 4, 2, 6, 1, 3, loaded[3]),
        ],
    })
    found = {r.resultId: tuple(r)[1:] for r in form.pre_race_form(SourceTables(spark, scratch)).collect()}
    assert found == {
        # Entries show their latest version, so the first one is driver 2's.
        11: (0, 0, 0.0, 0, 0, 0.0),
        12: (1, 1, 10.0, 1, 1, 10.0),
        13: (2, 1, 16.1, 2, 1, 16.1),
        14: (1, 0, 6.1, 2, 1, 15.6),
        15: (1, 1, 9.5, 0, 0, 0.0),
    }


def _least_squares(counts):
    """Never-decreasing fit by its max-min formula, for ascending (rows, positives)."""
    def share(i, j):
        part = counts[i:j + 1]
        return sum(p for _, p in part) / sum(n for n, _ in part)

    last = len(counts)
    return [max(min(share(i, j) for j in range(k, last)) for i in range(k + 1)) for k in range(last)]


@pytest.mark.parametrize("rows_per_bucket", [5, 1000])
def test_isotonic_fit_equals_the_formula(spark, rows_per_bucket):
    draw = random.Random(3)
    rows = [(g, draw.randint(0, 40) / 40) for g in ("a", "b", None) for _ in range(150)]
    rows = [(g, s, int(draw.random() < s * (g != "b"))) for g, s in rows] + [("one", 0.5, 1)]
    df = spark.createDataFrame(rows, "g STRING, s DOUBLE, y INT")
    got = sorted(map(tuple, isotonic_fit(df, "y", "s", "g", rows_per_bucket=rows_per_bucket).collect()), key=str)
    expected = []
    for g in ("a", "b", None, "one"):
        scores = sorted((s, y) for h, s, y in rows if h == g)
        counts = [(s, [y for _, y in part]) for s, part in groupby(scores, lambda r: r[0])]
        fits = _least_squares([(len(ys), sum(ys)) for _, ys in counts])
        expected += [(g, s, len(ys), sum(ys), fit) for (s, ys), fit in zip(counts, fits)]
    expected.sort(key=str)
    assert [r[:4] for r in got] == [r[:4] for r in expected]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in expected], abs=1e-12)


def test_one_feature_at_a_time_is_shuffled(spark):
    rows = spark.range(500).select("id", (F.col("id") * 2).alias("a"), (F.col("id") % 7).alias("b"), F.lit(4).alias("c"))
    both = monitoring.shuffled_by_feature(rows, ["a", "b", "c"], "id")
    original = {r.id: (r.a, r.b, r.c) for r in rows.collect()}
    again = monitoring.shuffled_by_feature(rows.repartition(7), ["a", "b", "c"], "id")
    assert sorted(map(str, both.collect())) == sorted(map(str, again.select(both.columns).collect()))
    for i, name in enumerate("abc"):
        part = {r.id: (r.a, r.b, r.c) for r in both.where(F.col("feature") == name).collect()}
        assert part.keys() == original.keys()
        for j in range(3):
            same = [part[k][j] == original[k][j] for k in original]
            if j != i or name == "c":
                assert all(same)
            else:
                assert sum(same) < 150
                assert sorted(v[j] for v in part.values()) == sorted(v[j] for v in original.values())


def _seasons(spark, folder, winners_until):
    """Eight seasons of made-up races in which the first on the grid wins; from
    ``winners_until`` on nobody does."""
    days = [date(2000 + y, m, 1) for y in range(8) for m in (3, 6, 9)]
    results = [
        result(100 * i + g, i, g, 1, g, g if d.year < winners_until else g + 1)
        for i, d in enumerate(days, 1) for g in range(1, 7)
    ]
    drivers = [dict(driverId=g, dob="1970-01-01", nationality="X") for g in range(1, 7)]
    return SourceTables(spark, write_sources(spark, folder, {"races": _races(*days), "drivers": drivers, "results": results}))


def test_promotion_finds_the_first_model_and_a_failed_run_keeps_it(spark, scratch):
    t = _seasons(spark, f"{scratch}/good", 3000)
    store = TableStore(spark, f"{scratch}/store", database="promotion_test")
    with pytest.raises(ValueError, match="no model"):
        monitoring.retrain_and_promote(t, store, f"{scratch}/models")
    champion = monitoring.deploy_first_model(t, store, f"{scratch}/models")
    broken = _seasons(spark, f"{scratch}/bad", 2006)
    with pytest.raises(ValueError, match="single class"):
        monitoring.retrain_and_promote(broken, store, f"{scratch}/models")
    assert monitoring.deployed_model(store)[0] == champion
    rows = monitoring.retrain_and_promote(t, TableStore(spark, store.root, store.database), f"{scratch}/models").collect()
    assert {r.resultId // 100 for r in rows} == set(range(19, 25))  # the last two of eight seasons
    runs = {r.role: r.run_id for r in rows}
    assert runs["champion"] == champion
    assert {r.role for r in rows if r.deployed} == {"challenger"}  # both rank perfectly
    assert monitoring.deployed_model(store)[0] == runs["challenger"]
    assert store.read("runs").count() == 2


def test_drift_compares_seasons_with_the_training_ones(spark, scratch):
    rows = monitoring.model_drift_by_season(_seasons(spark, scratch, 2007), f"{scratch}/models").collect()
    assert {r.year: r.period for r in rows} == {2000 + y: "training" if y < 6 else "new" for y in range(8)}
    last = next(r for r in rows if r.year == 2007)
    assert (last.rows, last.winners, last.win_rate, last.roc_auc, last.auc_change) == (18, 0, 0.0, None, None)
    assert last.calibration_gap == last.mean_proba
    assert all(r.roc_auc == 1.0 and r.auc_change == 0.0 for r in rows if r.year < 2007)
