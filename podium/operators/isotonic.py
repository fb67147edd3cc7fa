"""Exact isotonic regression of a 0/1 outcome on a score, per group.

The fitted value never decreases with the score and has the least squared error. It is
found by pooling neighbours that are in the wrong order. Pooling can be done in parts:
pools found within stretches of the scores are pooled again across them, with the same
result. So scores are cut into quantile buckets that are pooled in parallel. What is left
of a bucket of ``n`` rows is at most about ``n ** (2/3)`` pools, as their shares of
positives all differ, and these few are pooled per group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.evaluate import SCORE, score_counts
from podium.operators.joins import join_null_safe
from podium.operators.running import with_quantile_bucket
from podium.session import checkpointed

ROWS_PER_BUCKET = 500_000


def pools(positives: Sequence[int], rows: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """For entries in ascending order of score: the place where each one's pool begins,
    and the pool's share of positives. Shares are compared exactly, as integers."""
    kept: list[tuple[int, int, int]] = []
    for start, (p, n) in enumerate(zip(map(int, positives), map(int, rows))):
        while kept and kept[-1][0] * n >= p * kept[-1][1]:
            before_p, before_n, start = kept.pop()
            p, n = p + before_p, n + before_n
        kept.append((p, n, start))
    starts = np.array([k[2] for k in kept], np.int64)
    sizes = np.diff(np.append(starts, len(positives)))
    return np.repeat(starts, sizes), np.repeat(np.array([p / n for p, n, _ in kept]), sizes)


def isotonic_fit(
    df: DataFrame, label: str, score: str, by: str, out: str = "calibrated", rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """One row per (``by``, distinct ``score``): ``rows``, ``positives`` (label 1) and
    ``out``, the fitted share of positives."""
    counts = checkpointed(
        score_counts(df, label, score, [by]).select(
            by, SCORE, (F.col("pos") + F.col("neg")).alias("rows"), F.col("pos").alias("positives")
        )
    )
    bucketed = with_quantile_bucket(counts, SCORE, "_bucket", descending=False, rows_per_bucket=rows_per_bucket)

    def pool_bucket(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(SCORE)
        return part.assign(_pool=pools(part["positives"], part["rows"])[0])

    def pool_group(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["_bucket", "_pool"])
        part[out] = pools(part["positives"], part["rows"])[1]
        return part[[by, "_bucket", "_pool", out]]

    kind = df.schema[by].dataType.simpleString()
    pooled = checkpointed(
        bucketed.groupBy(by, "_bucket").applyInPandas(
            pool_bucket, f"{by} {kind}, {SCORE} double, rows long, positives long, _bucket int, _pool long"
        )
    )
    keys = [by, "_bucket", "_pool"]
    fitted = (
        pooled.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
        .groupBy(by).applyInPandas(pool_group, f"{by} {kind}, _bucket int, _pool long, {out} double")
    )
    return join_null_safe(pooled, fitted, keys).select(by, F.col(SCORE).alias(score), "rows", "positives", out)
