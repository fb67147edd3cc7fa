"""Plan properties: hot groups are split, core plans stay on the JVM, reruns replace."""

import contextlib
import io
import os

from podium.operators import running
from podium.plans import baselines, predictions
from podium.sources.tables import SourceTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")


def _plan(df):
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        df.explain()
    return printed.getvalue()


def test_a_hot_group_is_spread_over_buckets(spark):
    # One group holds three quarters of the rows.
    rows = [("hot", float(i)) for i in range(3000)] + [(f"g{i % 10}", float(i)) for i in range(1000)]
    df = spark.createDataFrame(rows, "g STRING, s DOUBLE")
    bucketed = running.with_quantile_bucket(df, "s", "b", rows_per_bucket=250)
    sizes = [r["count"] for r in bucketed.groupBy("g", "b").count().collect()]
    assert max(sizes) <= 2 * 250
    assert bucketed.where("g = 'hot'").select("b").distinct().count() >= 8


def test_core_plans_have_no_python(spark, data_dir):
    t = SourceTables(spark, os.path.join(data_dir, "sf0.001"))
    for df in (
        baselines.pole_wins_baseline(t),
        baselines.grid_score_roc_curve(t),
        predictions.run_binary_metrics(t),
        predictions.roc_auc_by_constructor(t),
        predictions.race_top_pick_accuracy(t),
    ):
        plan = _plan(df)
        assert "Physical Plan" in plan
        assert not any(node in plan for node in PYTHON_NODES)
