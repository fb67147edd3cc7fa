"""Is one score's ROC AUC really higher than another's on the same rows? (DeLong's test)

Each row has a rank share for either score: the share of rows with the opposite label that
the score ranks correctly against it, ties counting half. An AUC is the mean share of the
positives, and the variance of the shares' differences tells how much of the gap between
two AUCs may be chance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from podium.operators.evaluate import SCORE, score_counts
from podium.operators.running import running_totals, with_quantile_bucket
from podium.session import written

#: Standard errors below this are rounding noise and count as zero.
NO_ERROR = 1e-9


@F.pandas_udf(DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """Chance that a standard normal value lies at least ``z`` from 0."""
    return z.map(lambda x: None if pd.isna(x) else math.erfc(x / math.sqrt(2))).astype(float)


def auc_differences(df: DataFrame, label: str, scores: tuple[str, str], by: Sequence[str]) -> DataFrame:
    """Per group: ``rows``, ``positives``, ``auc_a`` and ``auc_b`` of the two score columns,
    ``standard_error`` of their difference and ``p_value``.

    AUCs are NULL where a class is missing, errors where one has fewer than two rows, and the
    p-value also where the error is zero. Ranks are running counts within score buckets, so
    no task holds a whole group.
    """
    by = list(by)
    rows = written(df.select(*by, (F.col(label) == 1).alias("_positive"), *[F.col(s).alias(f"_{i}") for i, s in enumerate(scores)]), "paired-scores")
    sides = F.explode(F.array(*[F.struct(F.lit(i).alias("side"), F.col(f"_{i}").alias("score")) for i in (0, 1)])).alias("s")
    long = rows.select(*by, F.col("_positive").cast("int").alias("_label"), sides).select(*by, "_label", "s.*")
    group = [*by, "side"]
    counts = written(score_counts(long, "_label", "score", group), "score-counts")
    bucketed = with_quantile_bucket(counts, SCORE, "_bucket", descending=False)
    ranked = running_totals(bucketed, group, [F.col(SCORE)], "_bucket", sums=["pos", "neg"])
    totals = counts.where("side = 0").groupBy(*by).agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    shares = written(
        ranked.join(totals, by).select(
            *by, "side", F.col(SCORE).alias("score"),
            F.when(F.col("n") > 0, (F.col("cum_neg") - F.col("neg") / 2) / F.col("n")).alias("of_positive"),
            F.when(F.col("p") > 0, (F.col("p") - F.col("cum_pos") + F.col("pos") / 2) / F.col("p")).alias("of_negative"),
        ),
        "rank-shares",
    )
    for side in (0, 1):
        own = shares.where(F.col("side") == side).select(*by, F.col("score").alias(f"_{side}"), "of_positive", "of_negative")
        rows = rows.join(own, [*by, f"_{side}"]).withColumn(
            f"share_{side}", F.when(F.col("_positive"), F.col("of_positive")).otherwise(F.col("of_negative"))
        ).drop("of_positive", "of_negative")
    positive, difference = F.col("_positive"), F.col("share_0") - F.col("share_1")
    summed = rows.groupBy(*by).agg(
        F.count("*").alias("rows"), F.count_if(positive).alias("positives"),
        *[F.avg(F.when(positive, F.col(f"share_{i}"))).alias(f"auc_{name}") for i, name in enumerate("ab")],
        F.var_samp(F.when(positive, difference)).alias("_of_positives"), F.var_samp(F.when(~positive, difference)).alias("_of_negatives"),
    )
    negatives = F.col("rows") - F.col("positives")
    error = F.when(
        (F.col("positives") > 1) & (negatives > 1),
        F.sqrt(F.col("_of_positives") / F.col("positives") + F.col("_of_negatives") / negatives),
    )
    out = summed.withColumn("standard_error", F.when(error < NO_ERROR, 0.0).otherwise(error))
    gap = F.when(F.col("standard_error") > 0, F.abs(F.col("auc_a") - F.col("auc_b")) / F.col("standard_error"))
    return out.withColumn("p_value", two_sided_p(gap)).select(
        *by, "rows", "positives", "auc_a", "auc_b", "standard_error", "p_value"
    )
