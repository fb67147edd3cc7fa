"""Reference SQL (DuckDB dialect) for the evaluation definitions.

These builders produce the plain, single-machine statement of a metric over any row
source; the test suite compares the distributed operators in
``podium.operators.evaluate`` with them. Integer sums are exact and every ratio is one
division of two exact integers, as in the operators.
"""

from __future__ import annotations

from collections.abc import Sequence


def _cols(by: Sequence[str], prefix: str = "") -> str:
    return "".join(f"{prefix}{c}, " for c in by)


def _partition(by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(by)} " if by else ""


def _group(by: Sequence[str], extra: str = "") -> str:
    keys = list(by) + ([extra] if extra else [])
    return f"GROUP BY {', '.join(keys)}" if keys else ""


def ratio_sql(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


def auc_sql(p: str = "P", n: str = "N", twice: str = "auc2") -> str:
    return (
        f"CASE WHEN {p} > 0 AND {n} > 0 THEN CAST({twice} AS DOUBLE) / "
        f"CAST(2 * CAST({p} AS HUGEINT) * CAST({n} AS HUGEINT) AS DOUBLE) END"
    )


def score_counts_sql(source: str, label: str, prediction: str, score: str, by: Sequence[str]) -> str:
    """Per (group, score): pos, neg, tp, fp, fn, tn and the running positive count."""
    return f"""
    src AS (SELECT {_cols(by)}CAST({score} AS DOUBLE) AS score,
                   CASE WHEN {label} = 1 THEN 1 ELSE 0 END AS lab,
                   CASE WHEN {prediction} = 1 THEN 1 ELSE 0 END AS prd
            FROM ({source}) AS _source),
    sc AS (SELECT {_cols(by)}score, SUM(lab) AS pos, SUM(1 - lab) AS neg,
                  SUM(lab * prd) AS tp, SUM((1 - lab) * prd) AS fp,
                  SUM(lab * (1 - prd)) AS fn, SUM((1 - lab) * (1 - prd)) AS tn
           FROM src {_group(by, 'score')}),
    cu AS (SELECT *, SUM(pos) OVER ({_partition(by)}ORDER BY score DESC
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
                  SUM(neg) OVER ({_partition(by)}ORDER BY score DESC
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg,
                  ROW_NUMBER() OVER ({_partition(by)}ORDER BY score DESC) AS i
           FROM sc)"""


def binary_metrics_sql(
    source: str, label: str, prediction: str, score: str, by: Sequence[str] = ()
) -> str:
    """Per group: rows, positives, tp, fp, fn, tn, accuracy, precision, recall, f1, roc_auc."""
    return f"""
WITH {score_counts_sql(source, label, prediction, score, by)},
    g AS (SELECT {_cols(by)}SUM(pos) AS P, SUM(neg) AS N, SUM(tp) AS tp, SUM(fp) AS fp,
                 SUM(fn) AS fn, SUM(tn) AS tn,
                 SUM(CAST(neg AS HUGEINT) * (2 * (cum_pos - pos) + pos)) AS auc2
          FROM cu {_group(by)})
SELECT {_cols(by)}CAST(P + N AS BIGINT) AS rows, CAST(P AS BIGINT) AS positives,
       CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
       {ratio_sql('tp + tn', 'P + N')} AS accuracy,
       {ratio_sql('tp', 'tp + fp')} AS precision,
       {ratio_sql('tp', 'tp + fn')} AS recall,
       {ratio_sql('2 * tp', '2 * tp + fp + fn')} AS f1,
       {auc_sql()} AS roc_auc
FROM g"""


def roc_points_sql(
    source: str, label: str, score: str, by: Sequence[str] = (), drop_intermediate: bool = True
) -> str:
    """ROC points per group: point, threshold, fpr, tpr, with the start point 0."""
    keep = "TRUE"
    if drop_intermediate:
        keep = ("i = 1 OR nxt_neg IS NULL OR neg <> nxt_neg OR pos <> nxt_pos")
    return f"""
WITH {score_counts_sql(source, label, '0', score, by)},
    tot AS (SELECT {_cols(by)}SUM(pos) AS P, SUM(neg) AS N FROM sc {_group(by)}),
    nx AS (SELECT *, LEAD(neg) OVER ({_partition(by)}ORDER BY score DESC) AS nxt_neg,
                  LEAD(pos) OVER ({_partition(by)}ORDER BY score DESC) AS nxt_pos FROM cu),
    kept AS (SELECT *, ROW_NUMBER() OVER ({_partition(by)}ORDER BY score DESC) AS point
             FROM nx WHERE {keep}),
    pts AS (SELECT {_cols(by, 'k.')}CAST(k.point AS INTEGER) AS point, k.score AS threshold,
                   CAST(k.cum_neg AS DOUBLE) / CAST(t.N AS DOUBLE) AS fpr,
                   CAST(k.cum_pos AS DOUBLE) / CAST(t.P AS DOUBLE) AS tpr
            FROM kept k JOIN tot t ON {' AND '.join(f'k.{c} IS NOT DISTINCT FROM t.{c}' for c in by) or 'TRUE'}
            WHERE t.P > 0 AND t.N > 0)
SELECT * FROM pts
UNION ALL
SELECT {_cols(by)}0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
FROM tot WHERE P > 0 AND N > 0"""
