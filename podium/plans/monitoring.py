"""Watching a deployed winner model, and replacing it when a new fit ranks as well.

Seasons are cut by year: the latest quarter of them stands for what the model has not
seen. ``model_drift_by_season`` compares those seasons with the ones it was trained on,
``retrain_and_promote`` fits a challenger on newer seasons and deploys the better of the
two, and ``feature_reliance`` shows what ranking quality is lost without a feature.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.evaluate import roc_auc
from podium.operators.joins import join_null_safe
from podium.operators.models import chances, score
from podium.operators.running import hex_prefix_bucket, running_totals
from podium.operators.split import split_hash
from podium.plans import runs
from podium.plans.features import encode_nationalities, entry_rows
from podium.session import checkpointed
from podium.sources.schemas import FEATURE_COLUMNS
from podium.sources.store import TableStore
from podium.sources.tables import SourceTables

LABEL, PROBA = runs.LABEL, "predicted_proba"
MODEL_NAME = "LogisticRegression"
#: One row per deployment; the latest is the model in use.
DEPLOYMENTS = "deployments"
DEPLOYMENTS_DDL = "run_id STRING, model_path STRING, deployed_at TIMESTAMP_NTZ"


def latest_seasons(rows: DataFrame, quarters: int = 1) -> int:
    """First year of the latest ``quarters`` quarters of the distinct seasons (a quarter is
    rounded up). There are at most some hundred seasons."""
    years = sorted(r["year"] for r in rows.select("year").distinct().collect())
    held_back = quarters * -(-len(years) // 4)
    if not 0 < held_back < len(years):
        raise ValueError(f"{len(years)} seasons are too few to hold back {quarters} quarters of them")
    return years[-held_back]


def _scored(model: PipelineModel, codes: DataFrame, rows: DataFrame) -> DataFrame:
    return score(model, encode_nationalities(rows, codes))


# Drift -----------------------------------------------------------------------------------

def model_drift_by_season(t: SourceTables, model_root: str) -> DataFrame:
    """Ranking and calibration of a saved model per season, next to its training seasons.

    The model is fitted on all seasons but the latest quarter, saved and loaded again.
    ``auc_change`` and ``gap_change`` compare a season with all training rows together.
    """
    rows = checkpointed(entry_rows(t))
    first_new = latest_seasons(rows)
    model, codes = runs.fit_all(rows.where(F.col("year") < first_new))
    run_id = uuid.uuid4().hex
    path = f"{model_root.rstrip('/')}/{run_id}"
    runs.save_model(t.spark, path, model, run_id, MODEL_NAME, {"codes": codes})
    model, codes, *_ = runs.load_run(t.spark, path)
    period = F.when(F.col("year") < first_new, "training").otherwise("new").alias("period")
    scored = checkpointed(_scored(model, codes, rows).select("year", period, LABEL, PROBA))

    def figures(by: Sequence[str]) -> DataFrame:
        means = scored.groupBy(*by).agg(F.avg(PROBA).alias("mean_proba"))
        win_rate = F.col("positives") / F.col("rows")
        return join_null_safe(roc_auc(scored, LABEL, PROBA, by), means, by).select(
            *by, "rows", F.col("positives").alias("winners"), win_rate.alias("win_rate"), "mean_proba",
            (F.col("mean_proba") - win_rate).alias("calibration_gap"), "roc_auc",
        )

    usual = figures(["period"]).where("period = 'training'").first()
    return figures(["year", "period"]).select(
        "year", "period", "rows", "winners", "win_rate", "mean_proba", "calibration_gap", "roc_auc",
        (F.col("roc_auc") - usual["roc_auc"]).alias("auc_change"),
        (F.col("calibration_gap") - usual["calibration_gap"]).alias("gap_change"),
    )


# Reliance on features -----------------------------------------------------------------------

def shuffled_by_feature(rows: DataFrame, features: Sequence[str], key: str, seed: int = 42) -> DataFrame:
    """All ``rows`` once per feature, named in column ``feature``, with that feature's
    values in random order over the rows.

    Each feature's values are numbered in the order of a hash of (seed, feature, key), and
    the rows in the order of another one; equal numbers meet. The order depends on nothing
    else, and no task numbers more than a hash bucket.
    """
    def numbered(df: DataFrame, order, by: Sequence[str]) -> DataFrame:
        hashed = df.withColumn("_hash", order).withColumn("_bucket", hex_prefix_bucket(F.col("_hash"), 3))
        return running_totals(hashed, by, [F.col("_hash"), F.col(key)], "_bucket", ordinal="_place").drop("_hash", "_bucket")

    pairs = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("_value")) for f in features
    ])
    values = rows.select(key, F.explode(pairs).alias("_pair")).select(key, "_pair.*")
    order = F.md5(F.concat_ws(":", F.lit(str(seed)), "feature", F.col(key).cast("string")))
    values = numbered(values, order, ["feature"]).drop(key)
    swapped = {f: F.when(F.col("feature") == f, F.col("_value")).otherwise(F.col(f)) for f in features}
    return numbered(rows, split_hash(key, seed), []).join(values, "_place").withColumns(swapped).drop("_place", "_value")


def feature_reliance(model_path: str, test: DataFrame, seed: int = 42) -> DataFrame:
    """Per feature: the ROC AUC of a saved model on ``test`` (coded feature rows), the one
    with this feature's values shuffled, and the loss. The model is not refitted."""
    model, _, model_name, run_id = runs.load_run(test.sparkSession, model_path)
    rows = checkpointed(test.select("resultId", LABEL, *FEATURE_COLUMNS))
    whole = roc_auc(score(model, rows), LABEL, PROBA).first()["roc_auc"]
    shuffled = score(model, shuffled_by_feature(rows, FEATURE_COLUMNS, "resultId", seed))
    return roc_auc(shuffled, LABEL, PROBA, ["feature"]).select(
        "feature", F.lit(whole).alias("roc_auc"), F.col("roc_auc").alias("shuffled_roc_auc"),
        (F.lit(whole) - F.col("roc_auc")).alias("auc_loss"),
        F.lit(model_name).alias("model_name"), F.lit(run_id).alias("run_id"),
    )


# Explanations -----------------------------------------------------------------------------------

EXPLANATIONS_DDL = (
    "resultId BIGINT, feature STRING, value DOUBLE, average_value DOUBLE, contribution DOUBLE, "
    "average_proba DOUBLE, predicted_proba DOUBLE"
)


def prediction_explanations(model_path: str, training: DataFrame, test: DataFrame) -> DataFrame:
    """What each feature adds to every test row's chance of winning (Shapley values).

    The row is compared with the average training row. A feature's contribution is the
    change in probability when its value replaces the average, over all orders in which the
    features can be replaced. Every mix of average and own values is scored once with the
    saved model, 512 for nine features, and summed up where the row is: no mix is ever a row.
    """
    model, _, _, run_id = runs.load_run(test.sparkSession, model_path)
    n = len(FEATURE_COLUMNS)
    means = training.agg(*[F.avg(c).alias(c) for c in FEATURE_COLUMNS]).first()
    average = [float(means[c]) for c in FEATURE_COLUMNS]
    chance = chances(model)
    # Share of all orders in which exactly the given other features come first.
    share = np.array([1 / (n * math.comb(n - 1, mix.bit_count())) for mix in range(2 ** (n - 1))])

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken = [np.arange(2**n) >> i & 1 == 1 for i in range(n)]
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                own = [c.to_numpy() for c in part.columns[1:]]
                probas = chance([np.where(t, o[:, None], a).ravel() for t, o, a in zip(taken, own, average)]).reshape(-1, 2**n)
                steps = []
                for i in range(n):
                    pairs = probas.reshape(len(probas), -1, 2, 2**i)
                    steps.append((pairs[:, :, 1] - pairs[:, :, 0]).reshape(len(probas), -1) @ share)
                rows = len(probas)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(part.column(0).to_numpy(), n)), pa.array(list(FEATURE_COLUMNS) * rows),
                        pa.array(np.stack(own, 1).ravel()), pa.array(np.tile(average, rows)), pa.array(np.stack(steps, 1).ravel()),
                        pa.array(np.repeat(probas[:, 0], n)), pa.array(np.repeat(probas[:, -1], n)),
                    ],
                    ["resultId", "feature", "value", "average_value", "contribution", "average_proba", PROBA],
                )

    rows = test.select("resultId", *[F.col(c).cast("double") for c in FEATURE_COLUMNS])
    return rows.mapInArrow(explain, EXPLANATIONS_DDL).withColumn("run_id", F.lit(run_id))


# Retraining -----------------------------------------------------------------------------------

def deployed_model(store: TableStore) -> tuple[str, str] | None:
    """(run id, folder) of the model in use, or None before the first deployment."""
    if not store.exists(DEPLOYMENTS):
        return None
    last = store.read(DEPLOYMENTS).orderBy(F.col("deployed_at").desc()).first()
    return (last["run_id"], last["model_path"]) if last else None


def deploy(store: TableStore, run_id: str, model_path: str) -> None:
    if not store.exists(DEPLOYMENTS):
        store.create_or_replace(DEPLOYMENTS, DEPLOYMENTS_DDL)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    store.append(DEPLOYMENTS, store.spark.createDataFrame([(run_id, model_path, now)], DEPLOYMENTS_DDL))


def _fit_and_record(
    rows: DataFrame, first_test: int, before: int | None, store: TableStore, model_root: str
) -> tuple[str, str, DataFrame]:
    """Fit on the seasons before ``first_test``, score those from it up to ``before``, and
    record the run. Returns run id, model folder and scored rows."""
    started = datetime.now(timezone.utc).replace(tzinfo=None)
    run_id = uuid.uuid4().hex
    model, codes = runs.fit_all(rows.where(F.col("year") < first_test))
    test = rows.where(F.col("year") >= first_test)
    if before is not None:
        test = test.where(F.col("year") < before)
    scored = checkpointed(_scored(model, codes, test).select("resultId", LABEL, PROBA, "predicted_winner"))
    if scored.select(LABEL).distinct().count() < 2:
        raise ValueError("test rows hold a single class; models cannot be compared on them")
    path = runs.RunLog(store, model_root).record(
        run_id, f"{MODEL_NAME}_before_{first_test}", MODEL_NAME, model, runs.LOGISTIC_PARAMS, scored,
        LABEL, "predicted_winner", PROBA, started, artifacts={"codes": codes},
    )
    return run_id, path, scored


def deploy_first_model(t: SourceTables, store: TableStore, model_root: str) -> str:
    """Fit, record and deploy a model that has not seen the latest two quarters of the
    seasons; it is tested on the older of the two. Returns its run id."""
    rows = checkpointed(entry_rows(t))
    run_id, path, _ = _fit_and_record(rows, latest_seasons(rows, 2), latest_seasons(rows), store, model_root)
    deploy(store, run_id, path)
    return run_id


def retrain_and_promote(t: SourceTables, store: TableStore, model_root: str) -> DataFrame:
    """Fit a challenger to the model deployed in ``store`` and deploy it if it ranks the
    latest quarter of the seasons at least as well.

    One row per entry of those seasons and role. The deployment is the last step, so a
    run that fails leaves the champion in use.
    """
    found = deployed_model(store)
    if found is None:
        raise ValueError("no model is deployed in this store yet")
    champion, champion_path = found
    rows = checkpointed(entry_rows(t))
    first_test = latest_seasons(rows)
    challenger, challenger_path, new = _fit_and_record(rows, first_test, None, store, model_root)
    model, codes, *_ = runs.load_run(t.spark, champion_path)
    old = _scored(model, codes, rows.where(F.col("year") >= first_test))

    def role(scored: DataFrame, name: str, run_id: str) -> DataFrame:
        return scored.select(
            "resultId", F.lit(name).alias("role"), F.lit(run_id).alias("run_id"),
            F.col(LABEL).cast("int").alias("actual_winner"), PROBA,
        )

    both = checkpointed(role(old, "champion", champion).unionByName(role(new, "challenger", challenger)))
    ranking = {r["role"]: r["roc_auc"] for r in roc_auc(both, "actual_winner", PROBA, ["role"]).collect()}
    better = "challenger" if ranking["challenger"] >= ranking["champion"] else "champion"
    if better == "challenger":
        deploy(store, challenger, challenger_path)
    return both.withColumn("deployed", F.col("role") == better)
