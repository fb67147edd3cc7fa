"""Exact evaluation: hand-computed cases, brute force on random rows, many buckets."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from podium.operators import evaluate, running

# Scored rows made up for this test as (label, score); the prediction is score > 0.5,
# so both rows at exactly 0.5 are negative.
CASE = [(1, 0.9), (1, 0.8), (0, 0.8), (0, 0.7), (1, 0.5), (0, 0.5), (0, 0.3), (0, 0.2), (0, 0.1)]


def _frame(spark, rows, groups=None):
    data = [
        (groups[i] if groups else "g", label, score, 1 if score > 0.5 else 0)
        for i, (label, score) in enumerate(rows)
    ]
    return spark.createDataFrame(data, "g STRING, label INT, score DOUBLE, pred INT")


def test_metrics_of_the_hand_computed_case(spark):
    row = evaluate.binary_metrics(_frame(spark, CASE), "label", "pred", "score").first()
    assert (row.tn, row.fp, row.fn, row.tp) == (4, 2, 1, 2)
    assert row.accuracy == pytest.approx(6 / 9)
    assert row.precision == pytest.approx(2 / 4)
    assert row.recall == pytest.approx(2 / 3)
    assert row.f1 == pytest.approx(4 / 7)
    assert row.roc_auc == pytest.approx(15 / 18)


def test_roc_points_full_and_dropped(spark):
    df = _frame(spark, CASE)
    full = evaluate.roc_curve(df, "label", "score", drop_intermediate=False).orderBy("point").collect()
    expected = [(None, 0, 0), (0.9, 0, 1), (0.8, 1, 2), (0.7, 2, 2), (0.5, 3, 3),
                (0.3, 4, 3), (0.2, 5, 3), (0.1, 6, 3)]
    assert [(r.threshold, r.fpr, r.tpr) for r in full] == [
        (t, fp / 6, tp / 3) for t, fp, tp in expected
    ]
    assert [r.point for r in full] == list(range(8))
    kept = evaluate.roc_curve(df, "label", "score").orderBy("point").collect()
    assert [r.threshold for r in kept] == [None, 0.9, 0.8, 0.7, 0.5, 0.1]
    assert [r.point for r in kept] == list(range(6))


def test_all_scores_tied(spark):
    rows = [(label, 0.1) for label, _ in CASE]
    row = evaluate.binary_metrics(_frame(spark, rows), "label", "pred", "score").first()
    assert (row.precision, row.recall, row.f1) == (0.0, 0.0, 0.0)
    assert row.roc_auc == 0.5
    cells = evaluate.confusion_cells(_frame(spark, rows), "label", "pred").collect()
    assert len(cells) == 4 and sum(c.cnt for c in cells) == 9


def test_one_class_gives_null_auc_and_no_curve(spark):
    rows = [(0, 0.4), (0, 0.6), (0, 0.6)]
    row = evaluate.binary_metrics(_frame(spark, rows), "label", "pred", "score").first()
    assert row.roc_auc is None and row.precision == 0.0
    assert evaluate.roc_curve(_frame(spark, rows), "label", "score").count() == 0


def test_null_label_and_prediction_count_as_zero(spark):
    df = spark.createDataFrame(
        [(None, 0.9, None), (1, 0.8, 1), (2, 0.1, 2)], "label INT, score DOUBLE, pred INT"
    )
    row = evaluate.binary_metrics(df, "label", "pred", "score").first()
    assert (row.positives, row.tp, row.fp, row.tn) == (1, 1, 0, 2)


def _brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y != 1]
    if not pos or not neg:
        return None
    wins = sum(Fraction(1) if p > n else Fraction(1, 2) if p == n else 0 for p in pos for n in neg)
    return float(wins / (len(pos) * len(neg)))


def _brute_roc(pairs):
    scores = sorted({s for _, s in pairs}, reverse=True)
    p = sum(1 for y, _ in pairs if y == 1)
    n = len(pairs) - p
    return [
        (s, sum(1 for y, x in pairs if y != 1 and x >= s) / n, sum(1 for y, x in pairs if y == 1 and x >= s) / p)
        for s in scores
    ]


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 7])
def test_grouped_metrics_match_brute_force(spark, monkeypatch, rows_per_bucket):
    def bucketed(df, key, out, descending=True):
        return running.with_quantile_bucket(df, key, out, descending, rows_per_bucket=rows_per_bucket)

    monkeypatch.setattr(evaluate, "with_quantile_bucket", bucketed)
    rnd = random.Random(7)
    rows, groups = [], []
    for g in ("a", "b", None):
        for _ in range(60):
            rows.append((int(rnd.random() < 0.2), round(rnd.random(), 1)))
            groups.append(g)
    rows.append((1, 0.5))
    groups.append("only-positive")
    df = _frame(spark, rows, groups)
    got = {r.g: r for r in evaluate.binary_metrics(df, "label", "pred", "score", by=["g"]).collect()}
    for g in ("a", "b", None, "only-positive"):
        pairs = [rows[i] for i in range(len(rows)) if groups[i] == g]
        assert got[g].rows == len(pairs)
        expected = _brute_auc(pairs)
        assert got[g].roc_auc == (None if expected is None else pytest.approx(expected, abs=1e-12))
    curve = evaluate.roc_curve(df, "label", "score", by=["g"], drop_intermediate=False).collect()
    for g in ("a", "b", None):
        pairs = [rows[i] for i in range(len(rows)) if groups[i] == g]
        mine = sorted(((r.threshold, r.fpr, r.tpr) for r in curve if r.g == g and r.point > 0), reverse=True)
        expected = _brute_roc(pairs)
        assert len(mine) == len(expected)
        for got_point, want_point in zip(mine, expected):
            assert got_point == pytest.approx(want_point)
        points = sorted(r.point for r in curve if r.g == g)
        assert points == list(range(len(points)))


def test_reduced_curve_is_exact_and_small(spark):
    rnd = random.Random(3)
    rows = [(int(rnd.random() < 0.1), rnd.random()) for _ in range(3000)]
    df = _frame(spark, rows)
    curve = evaluate.roc_curve(df, "label", "score", drop_intermediate=False, max_points=100).collect()
    assert len(curve) <= 101
    exact = {round(s, 12): (fpr, tpr) for s, fpr, tpr in _brute_roc(rows)}
    for r in curve:
        if r.threshold is not None:
            assert (r.fpr, r.tpr) == pytest.approx(exact[round(r.threshold, 12)])
    assert max(r.fpr for r in curve) == 1.0 and max(r.tpr for r in curve) == 1.0


def test_compare_models_rules(spark):
    def metrics(a, b):
        names = evaluate.METRIC_NAMES
        return spark.createDataFrame(
            [("LogisticRegression", *[a] * 5), ("RandomForest", *[b] * 5)],
            "model_name STRING, " + ", ".join(f"{m} DOUBLE" for m in names),
        )

    tie = evaluate.compare_models(metrics(0.75, 0.75), "LogisticRegression", "RandomForest").collect()
    assert {r.Winner for r in tie} == {"RandomForest"}
    close = evaluate.compare_models(metrics(0.75004, 0.75001), "LogisticRegression", "RandomForest").collect()
    assert {r.Winner for r in close} == {"LogisticRegression"}
    assert close[0].LogisticRegression == 0.75 and close[0].RandomForest == 0.75
    missing = evaluate.compare_models(
        metrics(0.5, 0.5).where(F.col("model_name") == "LogisticRegression"),
        "LogisticRegression", "RandomForest",
    ).collect()
    assert {r.Winner for r in missing} == {"LogisticRegression"}
    assert [r.Metric for r in missing] == list(evaluate.METRIC_NAMES)


def test_round_half_even(spark):
    from podium.functions.numeric import round_half_even

    row = spark.range(1).select(round_half_even(F.lit(0.03125)).alias("v")).first()
    assert row.v == 0.0312


@pytest.mark.parametrize("bins", [1024, 3])
def test_approximate_auc_meets_its_bound(spark, bins):
    rnd = random.Random(5)
    rows, groups = [], []
    for g in ("a", "b"):
        for _ in range(400):
            rows.append((int(rnd.random() < 0.15), round(rnd.random(), 3)))
            groups.append(g)
    df = _frame(spark, rows, groups)
    got = {r.g: r for r in evaluate.approx_roc_auc(df, "label", "score", by=["g"], bins=bins).collect()}
    for g in ("a", "b"):
        pairs = [rows[i] for i in range(len(rows)) if groups[i] == g]
        exact = _brute_auc(pairs)
        assert got[g].rows == len(pairs)
        assert abs(got[g].roc_auc - exact) <= 0.005 * exact + 1e-12
