"""Exact stratified split, quotas, weights and bucketed running totals."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from podium.operators import running
from podium.operators.split import (
    approximate_split,
    balanced_weights,
    class_quotas,
    stratified_split,
)


def _rows(spark, n0, n1):
    data = [(i, 0) for i in range(n0)] + [(10_000 + i, 1) for i in range(n1)]
    return spark.createDataFrame(data, "id BIGINT, label INT")


@pytest.mark.parametrize("counts, test", [((95, 5), (24, 1)), ((7, 3), (2, 1))])
def test_quotas_follow_largest_remainder(spark, counts, test):
    quotas = {r.label: r.test_c for r in class_quotas(_rows(spark, *counts), "label").collect()}
    assert (quotas[0], quotas[1]) == test
    split = stratified_split(_rows(spark, *counts), "label", "id")
    got = {(r.label, r.split): r["count"] for r in split.groupBy("label", "split").count().collect()}
    assert (got[(0, "test")], got[(1, "test")]) == test


def test_a_class_with_one_row_fails(spark):
    with pytest.raises(Exception, match="at least two rows"):
        stratified_split(_rows(spark, 9, 1), "label", "id").collect()


@pytest.mark.parametrize("rows", [(100, 0), (0, 100)])
def test_an_expected_class_without_rows_fails(spark, rows):
    with pytest.raises(Exception, match="at least two rows"):
        stratified_split(_rows(spark, *rows), "label", "id", classes=(0, 1)).collect()


def test_weights_are_balanced_on_training_rows(spark):
    split = stratified_split(_rows(spark, 95, 5), "label", "id")
    weights = {r.label: (r.train_rows, r.weight) for r in balanced_weights(split, "label").collect()}
    assert weights[0] == (71, pytest.approx(75 / 142))
    assert weights[1] == (4, pytest.approx(75 / 8))


def test_membership_ignores_partitioning_and_order(spark):
    df = _rows(spark, 400, 30)
    first = {r.id: r.split for r in stratified_split(df, "label", "id").collect()}
    shuffled = df.repartition(7).orderBy(F.rand(5))
    again = {r.id: r.split for r in stratified_split(shuffled, "label", "id").collect()}
    assert first == again


def test_approximate_split_is_close_and_stable(spark):
    df = _rows(spark, 4000, 200)
    split = approximate_split(df, "id")
    tests = {r.label: r["count"] for r in split.where("split = 'test'").groupBy("label").count().collect()}
    assert abs(tests[0] - 1000) <= 4 * 4000 ** 0.5 + 1
    assert abs(tests[1] - 50) <= 4 * 200 ** 0.5 + 1
    first = {r.id: r.split for r in split.collect()}
    again = {r.id: r.split for r in approximate_split(df.repartition(3), "id").collect()}
    assert first == again


def test_running_totals_equal_a_plain_window(spark):
    data = [(g, i, (i * 37) % 11) for g in ("x", "y") for i in range(200)]
    df = spark.createDataFrame(data, "g STRING, k INT, v INT").withColumn(
        "b", (F.col("k") / 17).cast("int")
    )
    got = running.running_totals(df, ["g"], [F.col("k")], "b", sums=["v"], ordinal="n")
    plain = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select("g", "k", F.sum("v").over(plain).alias("cum_v"), F.count("*").over(plain).alias("n"))
    assert sorted(got.select("g", "k", "cum_v", "n").collect()) == sorted(expected.collect())
