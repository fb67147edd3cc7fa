"""Exact evaluation of binary classifiers, per group.

All operators take a DataFrame of scored rows and optional group columns, so one pass
evaluates every run, season or constructor at once. Definitions, for the positive
class (label 1):

- confusion cells tp, fp, fn, tn from the stored 0/1 prediction;
- accuracy = (tp + tn) / rows; precision = tp / (tp + fp); recall = tp / (tp + fn);
  f1 = 2tp / (2tp + fp + fn); each ratio is 0 when its denominator is 0;
- roc_auc = sum over negatives of (positives scoring higher + half the positives
  scoring equal) / (positives x negatives); NULL when a class is absent. Tied scores
  count half, so row order never matters;
- the ROC curve has one point per distinct score, from high to low, with the shares of
  negatives (fpr) and positives (tpr) scoring at least it, after a start point (0, 0).

The work is aggregations plus bucketed running totals (``podium.operators.running``):
rows are first reduced to one row per (group, score), which is also what combines a
heavily tied score map-side, then cumulated by score bucket. Integer sums are exact;
each ratio is one division of exact integers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.numeric import flag, ratio, round_half_even
from podium.operators.joins import join_null_safe
from podium.operators.running import running_totals, with_quantile_bucket
from podium.session import checkpointed

METRIC_NAMES = ("accuracy", "precision", "recall", "f1", "roc_auc")
SCORE = "_score"
BUCKET = "_bucket"


def _as_label(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return flag(col == 1)


def score_counts(
    df: DataFrame,
    label: str | Column,
    score: str | Column,
    by: Sequence[str] = (),
    prediction: str | Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per (group, distinct score): ``pos``, ``neg`` and, with a prediction
    column, the confusion cells ``tp, fp, fn, tn`` of those rows; of each ``carry`` column
    the least value. Labels and predictions other than 1 (NULL included) count as 0."""
    lab = _as_label(label)
    score_col = F.col(score) if isinstance(score, str) else score
    base = df.select(*by, *carry, score_col.cast("double").alias(SCORE), lab.alias("_lab"),
                     (_as_label(prediction) if prediction is not None else F.lit(0)).alias("_pred"))
    aggs = [
        F.sum("_lab").cast("long").alias("pos"),
        F.sum(1 - F.col("_lab")).cast("long").alias("neg"),
        *[F.min(c).alias(c) for c in carry],
    ]
    if prediction is not None:
        aggs += [
            F.sum(F.col("_lab") * F.col("_pred")).cast("long").alias("tp"),
            F.sum((1 - F.col("_lab")) * F.col("_pred")).cast("long").alias("fp"),
            F.sum(F.col("_lab") * (1 - F.col("_pred"))).cast("long").alias("fn"),
            F.sum((1 - F.col("_lab")) * (1 - F.col("_pred"))).cast("long").alias("tn"),
        ]
    return base.groupBy(*by, SCORE).agg(*aggs)


def _bucketed(counts: DataFrame) -> DataFrame:
    return with_quantile_bucket(checkpointed(counts), SCORE, BUCKET, descending=True)


def bucketed_score_counts(
    df: DataFrame,
    label: str | Column,
    prediction: str | Column,
    score: str | Column,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """The materialised, bucketed per-score table that ``binary_metrics`` and
    ``roc_curve`` start from; pass it as ``counts`` to both to compute it once."""
    return _bucketed(score_counts(df, label, score, by, prediction, carry))


def _cumulated(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return running_totals(
        counts, by, [F.col(SCORE).desc()], BUCKET, sums=["pos", "neg"], ordinal="_i"
    )


def _group_sums(
    counts: DataFrame, by: Sequence[str], cells: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Per group: ``pos``, ``neg`` and ``cells`` summed, and ``_auc2``, twice the AUC
    numerator: the sum of neg x (2 x positives above + pos), exactly.

    Positives above a score are counted within its bucket. Those of higher buckets count
    for all negatives of a bucket alike, so they are added on the small per-bucket table.
    """
    big = "decimal(38,0)"
    first = Window.unboundedPreceding
    above = Window.partitionBy(*by, BUCKET).orderBy(F.col(SCORE).desc()).rowsBetween(first, -1)
    term = F.col("neg").cast(big) * (2 * F.coalesce(F.sum("pos").over(above), F.lit(0)) + F.col("pos")).cast(big)
    sums = [F.sum(c).alias(c) for c in ("pos", "neg", *cells)] + [F.min(c).alias(c) for c in carry]
    per_bucket = counts.withColumn("_auc2", term).groupBy(*by, BUCKET).agg(*sums, F.sum("_auc2").alias("_auc2"))
    higher = F.sum("pos").over(Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(first, -1))
    outside = 2 * F.col("neg").cast(big) * F.coalesce(higher, F.lit(0)).cast(big)
    return per_bucket.withColumn("_outside", outside).groupBy(*by).agg(
        *sums, (F.sum("_auc2") + F.sum("_outside")).alias("_auc2")
    )


def _auc_expr(p: Column, n: Column, twice_numerator: Column) -> Column:
    denominator = (2 * p.cast("decimal(38,0)") * n.cast("decimal(38,0)")).cast("double")
    return F.when((p > 0) & (n > 0), twice_numerator.cast("double") / denominator)


def binary_metrics(
    df: DataFrame,
    label: str | Column,
    prediction: str | Column,
    score: str | Column,
    by: Sequence[str] = (),
    counts: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Per group: the least value of each ``carry`` column, rows, positives, tp, fp, fn,
    tn, accuracy, precision, recall, f1, roc_auc. Unrounded; see the module notes for
    definitions."""
    by = list(by)
    if counts is None:
        counts = bucketed_score_counts(df, label, prediction, score, by, carry)
    summed = _group_sums(counts, by, ("tp", "fp", "fn", "tn"), carry)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    rows = F.col("pos") + F.col("neg")
    return summed.select(
        *by,
        *carry,
        rows.cast("long").alias("rows"),
        F.col("pos").alias("positives"),
        tp, fp, fn, tn,
        ratio(tp + tn, rows).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        _auc_expr(F.col("pos"), F.col("neg"), F.col("_auc2")).alias("roc_auc"),
    )


def roc_auc(
    df: DataFrame, label: str | Column, score: str | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Per group: rows, positives and the exact roc_auc (NULL when a class is absent)."""
    by = list(by)
    return _exact_auc_from_counts(_bucketed(score_counts(df, label, score, by)), by)


def approx_roc_auc(
    df: DataFrame,
    label: str | Column,
    score: str | Column,
    by: Sequence[str] = (),
    relative_error: float = 0.005,
    bins: int = 1024,
) -> DataFrame:
    """Per group: rows, positives and a ROC AUC within ``relative_error`` of the exact.

    Scores are placed in ``bins`` approximate-quantile bins and only per-(group, bin)
    counts are kept: no sort of the distinct scores. Pairs of different scores in one
    bin are counted as ties, so the error is at most ``sum(neg_b * pos_b) / (2 P N)``,
    which the same counts give exactly. Groups whose bound exceeds the allowance are
    computed exactly instead, so every returned value meets it. Groups lacking a class
    are omitted.
    """
    by = list(by)
    counts = checkpointed(score_counts(df, label, score, by))
    binned = with_quantile_bucket(counts, SCORE, "_bin", rows_per_bucket=1, max_buckets=bins)
    per_bin = binned.groupBy(*by, "_bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    above = Window.partitionBy(*by).orderBy("_bin").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_bin = per_bin.withColumn("_pos_above", F.coalesce(F.sum("pos").over(above), F.lit(0)))
    big = "decimal(38,0)"
    summed = per_bin.groupBy(*by).agg(
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        F.sum(F.col("neg").cast(big) * (2 * F.col("_pos_above") + F.col("pos")).cast(big)).alias("_auc2"),
        F.sum(F.col("neg").cast(big) * F.col("pos").cast(big)).alias("_slack"),
    ).where((F.col("pos") > 0) & (F.col("neg") > 0))
    estimate = _auc_expr(F.col("pos"), F.col("neg"), F.col("_auc2"))
    bound = _auc_expr(F.col("pos"), F.col("neg"), F.col("_slack"))
    estimated = checkpointed(
        summed.select(*by, "pos", "neg", estimate.alias("roc_auc"), bound.alias("_bound"))
    )
    ok = estimated.where(
        F.col("roc_auc").isNull() | (F.col("_bound") <= F.lit(relative_error) * F.col("roc_auc"))
    )
    approximate = ok.select(
        *by, (F.col("pos") + F.col("neg")).cast("long").alias("rows"),
        F.col("pos").alias("positives"), "roc_auc",
    )
    redo = estimated.where(
        F.col("roc_auc").isNotNull() & (F.col("_bound") > F.lit(relative_error) * F.col("roc_auc"))
    ).select(*by)
    if redo.limit(1).count() == 0:
        return approximate
    rest = join_null_safe(counts, redo, by, "inner") if by else counts
    exact = _exact_auc_from_counts(_bucketed(rest), by)
    return approximate.unionByName(exact)


def _exact_auc_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    summed = _group_sums(counts, by)
    return summed.select(
        *by,
        (F.col("pos") + F.col("neg")).cast("long").alias("rows"),
        F.col("pos").alias("positives"),
        _auc_expr(F.col("pos"), F.col("neg"), F.col("_auc2")).alias("roc_auc"),
    )


def _attach_totals(rows: DataFrame, totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join per-group totals; without groups the single total row becomes literals."""
    if by:
        return join_null_safe(rows, totals, by, "inner")
    total = totals.first()
    if total is None:
        return rows.where(F.lit(False)).withColumn("_P", F.lit(0).cast("long")).withColumn(
            "_N", F.lit(0).cast("long")
        )
    return rows.withColumn("_P", F.lit(total["_P"]).cast("long")).withColumn(
        "_N", F.lit(total["_N"]).cast("long")
    )


def roc_curve(
    df: DataFrame,
    label: str | Column,
    score: str | Column,
    by: Sequence[str] = (),
    drop_intermediate: bool = True,
    max_points: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """ROC points per group: ``*by, point, threshold, fpr, tpr``.

    Point 0 is the start (threshold NULL, 0, 0); points 1, 2, ... follow the distinct
    scores from high to low. With ``drop_intermediate`` a point is kept only if it is
    the first or the last, or if its step from the previous point (new negatives, new
    positives) differs from its step to the next. With ``max_points`` the curve keeps
    only the points where fpr or tpr crosses a multiple of 2/max_points, so at most
    max_points + 1 rows remain, each exact, and the area under the curve changes by at
    most 2/max_points. Groups lacking a class are omitted.
    """
    by = list(by)
    if counts is None:
        counts = _bucketed(score_counts(df, label, score, by))
    totals = (
        counts.groupBy(*by)
        .agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
        .where((F.col("_P") > 0) & (F.col("_N") > 0))
    )
    cum = _cumulated(counts, by)
    if drop_intermediate:
        cum = _with_next_step(cum, counts, by)
    if drop_intermediate:
        keep = (
            (F.col("_i") == 1)
            | F.col("_next_neg").isNull()
            | (F.col("neg") != F.col("_next_neg"))
            | (F.col("pos") != F.col("_next_pos"))
        )
        cum = cum.where(keep)
    cum = _attach_totals(cum, totals, by)
    if max_points:
        steps = max(1, max_points // 2)

        def crosses(so_far: str, new: str, total: str) -> Column:
            before = F.col(so_far) - F.col(new)
            return F.floor(F.col(so_far) * steps / F.col(total)) > F.floor(before * steps / F.col(total))

        cum = cum.where(crosses("cum_pos", "pos", "_P") | crosses("cum_neg", "neg", "_N"))
    if drop_intermediate or max_points:
        cum = running_totals(
            cum.select(*by, SCORE, BUCKET, "cum_pos", "cum_neg", "_P", "_N"),
            by, [F.col(SCORE).desc()], BUCKET, ordinal="point",
        )
    else:
        cum = cum.withColumnRenamed("_i", "point")
    points = cum.select(
        *by,
        F.col("point").cast("int").alias("point"),
        F.col(SCORE).alias("threshold"),
        ratio(F.col("cum_neg"), F.col("_N")).alias("fpr"),
        ratio(F.col("cum_pos"), F.col("_P")).alias("tpr"),
    )
    start = totals.select(
        *by,
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return start.unionByName(points)


def best_f1_threshold(df: DataFrame, label: str | Column, score: str | Column) -> tuple[float, float]:
    """The score from which on rows should be called positive to get the highest f1 (of
    equal ones the highest score), and that f1. Fails without rows."""
    counts = _bucketed(score_counts(df, label, score))
    positives = counts.agg(F.sum("pos")).first()[0]
    if positives is None:
        raise ValueError("no rows to choose a threshold on")
    f1 = ratio(2 * F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg") + F.lit(positives))
    best = _cumulated(counts, []).agg(F.max(F.struct(f1.alias("f1"), F.col(SCORE).alias("threshold"))).alias("best")).first()
    return best["best"]["threshold"], best["best"]["f1"]


def _with_next_step(cum: DataFrame, counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the next lower score's (neg, pos) as ``_next_neg`` and ``_next_pos``.

    Inside a bucket this is a ``lead``; the last row of a bucket takes the first row
    of the next non-empty bucket from a per-bucket table.
    """
    inside = Window.partitionBy(*by, BUCKET).orderBy(F.col(SCORE).desc())
    firsts = counts.groupBy(*by, BUCKET).agg(
        F.max_by(F.struct("neg", "pos"), SCORE).alias("_first")
    )
    following = Window.partitionBy(*by).orderBy(BUCKET)
    firsts = firsts.select(*by, BUCKET, F.lead("_first").over(following).alias("_next_first"))
    with_lead = cum.select(
        "*",
        F.lead("neg").over(inside).alias("_lead_neg"),
        F.lead("pos").over(inside).alias("_lead_pos"),
    )
    joined = join_null_safe(with_lead, firsts, [*by, BUCKET], "left")
    return joined.select(
        *cum.columns,
        F.coalesce(F.col("_lead_neg"), F.col("_next_first.neg")).alias("_next_neg"),
        F.coalesce(F.col("_lead_pos"), F.col("_next_first.pos")).alias("_next_pos"),
    )


def confusion_cells(
    df: DataFrame,
    label: str | Column,
    prediction: str | Column,
    by: Sequence[str] = (),
    carry: Sequence[Column] = (),
) -> DataFrame:
    """All four cells per group, zeros included: ``*by, actual, predicted, cnt``.

    ``carry`` adds further named aggregates of each group (for example the group's
    model name), computed in the same pass and repeated on its four rows.
    """
    lab, pred = _as_label(label), _as_label(prediction)
    counts = df.groupBy(*by).agg(
        F.sum(lab * pred).cast("long").alias("tp"),
        F.sum((1 - lab) * pred).cast("long").alias("fp"),
        F.sum(lab * (1 - pred)).cast("long").alias("fn"),
        F.sum((1 - lab) * (1 - pred)).cast("long").alias("tn"),
        *carry,
    )
    carried = [c for c in counts.columns if c not in (*by, "tp", "fp", "fn", "tn")]
    return counts.select(
        *by,
        *carried,
        F.expr(
            "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, cnt)"
        ),
    ).select(*by, *carried, F.col("actual").cast("int"), F.col("predicted").cast("int"), "cnt")


def metrics_long(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot the five metric columns into ``*by, name, value`` rows."""
    pairs = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in METRIC_NAMES)
    return metrics.select(
        *by, F.expr(f"stack({len(METRIC_NAMES)}, {pairs}) AS (name, value)")
    )


def compare_models(
    metrics_by_model: DataFrame,
    first: str,
    second: str,
    model_col: str = "model_name",
) -> DataFrame:
    """Metric-by-metric comparison of two models.

    ``metrics_by_model`` has one row per model with the five metric columns. Returns
    ``Metric, <first>, <second>, Winner`` with values rounded half to even to 4 places.
    The second model wins ties and values are compared before rounding; a NULL loses
    to a number and two NULLs go to the second model.
    """
    long = metrics_long(metrics_by_model, [model_col])
    metric_rows = long.sparkSession.createDataFrame(
        [(m, i) for i, m in enumerate(METRIC_NAMES)], "Metric string, _ord int"
    )
    wide = (
        long.where(F.col(model_col).isin(first, second))
        .groupBy(F.col("name").alias("Metric"))
        .pivot(model_col, [first, second])
        .agg(F.first("value"))
    )
    full = metric_rows.join(wide, "Metric", "left")
    a, b = F.col(f"`{first}`"), F.col(f"`{second}`")
    winner = (
        F.when(b.isNull() & a.isNotNull(), F.lit(first))
        .when(a.isNull(), F.lit(second))
        .when(b >= a, F.lit(second))
        .otherwise(F.lit(first))
    )
    return full.orderBy("_ord").select(
        "Metric",
        round_half_even(a).alias(first),
        round_half_even(b).alias(second),
        winner.alias("Winner"),
    )
