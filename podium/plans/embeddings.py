"""The recorded classifier run on a second data shape: vectors with a class label.

Shows the operators are not tied to racing columns: the same exact split, balanced
weights, class-weighted logistic regression, exact metrics and run records work on
``embeddings(vec_id, embedding ARRAY<FLOAT>, label)`` with one label as the positive
class.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.numeric import flag
from podium.operators.models import fit_logistic, score
from podium.operators.split import balanced_weights, stratified_split, with_weights
from podium.plans.runs import LOGISTIC_PARAMS, RunLog
from podium.session import checkpointed
from podium.sources.store import TableStore
from podium.sources.tables import read_declared

EMBEDDINGS_DDL = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def usable_vectors(embeddings: DataFrame, positive_label: int = 0) -> DataFrame:
    """Rows with a complete vector of the reference length, as ``vec_id, actual, vector``.

    The reference length is that of the first complete vector by vec_id; vectors that
    are NULL or empty, hold a NULL element or have another length are left out.
    """
    complete = embeddings.where(
        (F.size("embedding") > 0) & ~F.exists("embedding", lambda v: v.isNull())
    )
    length = complete.agg(F.min_by(F.size("embedding"), "vec_id")).first()[0]
    return complete.where(F.size("embedding") == F.lit(length)).select(
        "vec_id",
        flag(F.col("label") == positive_label).alias("actual"),
        array_to_vector(F.col("embedding").cast("array<double>")).alias("vector"),
    )


def embeddings_label_classifier(
    spark: SparkSession, source_dir: str, store: TableStore, model_root: str,
    positive_label: int = 0, test_fraction: float = 0.25, seed: int = 42,
) -> DataFrame:
    """Split, fit, score and record a logistic-regression run on the embeddings table."""
    embeddings = read_declared(
        spark, f"{source_dir.rstrip('/')}/embeddings.parquet", EMBEDDINGS_DDL, "embeddings"
    )
    rows = usable_vectors(embeddings, positive_label)
    split = checkpointed(stratified_split(rows, "actual", "vec_id", test_fraction, seed, classes=(0, 1)))
    weights = balanced_weights(split, "actual")
    train = with_weights(split.where(F.col("split") == "train"), weights, "actual", "weight")
    test = split.where(F.col("split") == "test")
    run_id = uuid.uuid4().hex
    started = datetime.now(timezone.utc).replace(tzinfo=None)
    model = fit_logistic(train, ["vector"], "actual", "weight", C=1.0, max_iter=1000)
    scored = checkpointed(
        score(model, test, proba="predicted_proba", predicted="predicted")
        .select("vec_id", "actual", "predicted_proba", "predicted", F.lit(run_id).alias("run_id"))
    )
    RunLog(store, model_root, experiment="embedding_label_classifier").record(
        run_id, "embeddings_logistic_regression", "LogisticRegression", model,
        {**LOGISTIC_PARAMS, "positive_label": positive_label}, scored,
        "actual", "predicted", "predicted_proba", started,
    )
    if not store.exists("embedding_predictions"):
        store.create_or_replace(
            "embedding_predictions",
            "vec_id BIGINT, actual INT, predicted_proba DOUBLE, predicted INT, run_id STRING",
            partition_by=("run_id",),
        )
    store.replace_partitions("embedding_predictions", scored)
    return store.read("embedding_predictions").where(F.col("run_id") == run_id).select(
        "vec_id", "actual", "predicted_proba", "predicted", "run_id"
    )
