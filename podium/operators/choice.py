"""Which member of a group is chosen: a conditional logit model.

Within each group the chance of a member grows with ``exp(weights . features)``, and the
chances of a group sum to 1. The weights maximise the likelihood of the observed choices
with a quadratic penalty. Groups are packed into a row each, once; every Newton step then
reads them where they are and adds up a gradient and a curvature of fixed size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.totals import vector_total
from podium.session import written

MAX_STEPS = 100


def _slopes(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    """Loss, gradient and curvature of the groups in ``batch`` (``x``, ``chosen``)."""
    k = len(weights)
    x = batch.column(0).flatten().flatten().to_numpy().reshape(-1, k)
    chosen = batch.column(1).flatten().to_numpy().astype(float)
    sizes = batch.column(1).value_lengths().to_numpy()
    first = np.cumsum(sizes) - sizes
    x = x - np.repeat(np.add.reduceat(x, first) / sizes[:, None], sizes, axis=0)  # chances stay the same
    value = x @ weights
    value -= np.repeat(np.maximum.reduceat(value, first), sizes)
    part = np.exp(value)
    whole = np.add.reduceat(part, first)
    choices = np.add.reduceat(chosen, first)
    chance = part / np.repeat(whole, sizes)
    mean = np.add.reduceat(x * chance[:, None], first)
    loss = choices @ np.log(whole) - chosen @ value
    weight = chance * np.repeat(choices, sizes)
    gradient = weight @ x - chosen @ x
    curvature = (x * weight[:, None]).T @ x - (mean * choices[:, None]).T @ mean
    return np.concatenate([[loss], gradient, curvature.ravel()])


def fit_choice(df: DataFrame, group: str, features: Sequence[str], chosen: str) -> np.ndarray:
    """Weights that minimise half their squared sum plus the summed ``-ln(chance)`` of all
    rows with ``chosen`` = 1. A group's members must fit in a row. Fails without a choice."""
    k = len(features)
    x = F.array(*[F.col(c).cast("double") for c in features])
    groups = df.groupBy(group).agg(F.collect_list(x).alias("x"), F.collect_list(F.col(chosen).cast("int")).alias("chosen"))
    groups = written(groups.where(F.array_contains("chosen", 1)).select("x", "chosen"), "choices")
    if groups.isEmpty():
        raise ValueError("no group has a chosen member")

    def measured(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        total = vector_total(groups, lambda batch: _slopes(batch, weights), 1 + k + k * k)
        curvature = total[1 + k :].reshape(k, k) + np.eye(k)
        return total[0] + weights @ weights / 2, total[1 : 1 + k] + weights, curvature

    weights = np.zeros(k)
    loss, gradient, curvature = measured(weights)
    for _ in range(MAX_STEPS):
        step = np.linalg.solve(curvature, gradient)
        expected = gradient @ step
        if expected <= 1e-18 * max(1.0, loss):
            break
        rate = 1.0
        while True:
            found = measured(weights - rate * step)
            if found[0] <= loss - 1e-4 * rate * expected or rate < 1e-6 or expected < 1e-12 * max(1.0, loss):
                break
            rate /= 2
        weights = weights - rate * step
        loss, gradient, curvature = found
    return weights


def with_chances(df: DataFrame, group: str, features: Sequence[str], weights: Sequence[float], out: str,
                 pick: str, ties: Column) -> DataFrame:
    """Add ``out``, each row's chance within its group, and ``pick``: 1 on the row with the
    group's highest chance (of equal ones the first by ``ties``), else 0."""
    value = sum((F.col(c).cast("double") * F.lit(float(w)) for c, w in zip(features, weights)), F.lit(0.0))
    members = Window.partitionBy(group)
    part = df.withColumn("_value", value).withColumn("_part", F.exp(F.col("_value") - F.max("_value").over(members)))
    best = Window.partitionBy(group).orderBy(F.desc("_value"), ties)
    return part.select(
        *df.columns, (F.col("_part") / F.sum("_part").over(members)).alias(out),
        F.when(F.row_number().over(best) == 1, 1).otherwise(0).alias(pick),
    )
