"""Train/test split reports over the feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.numeric import ratio, round_half_even
from podium.operators.split import approximate_split, balanced_weights, stratified_split
from podium.plans.features import ENTRY_ROWS_SQL, LABELS, entry_rows
from podium.sources.tables import SourceTables

TEST_FRACTION = 0.25
SEED = 42


def stratified_train_test_split(t: SourceTables) -> DataFrame:
    """Every feature row assigned to 'train' or 'test' with exact per-class sizes."""
    rows = entry_rows(t).select("resultId", "winner")
    return stratified_split(rows, "winner", "resultId", TEST_FRACTION, SEED, classes=LABELS)


def approx_stratified_split(t: SourceTables) -> DataFrame:
    """A shuffle-free split whose per-class test sizes are close to the exact ones."""
    rows = entry_rows(t).select("resultId", "winner")
    return approximate_split(rows, "resultId", TEST_FRACTION, SEED)


def win_rate_by_split(t: SourceTables) -> DataFrame:
    """Rows, winners and win rate overall and on each side of the exact split.

    One rollup aggregation gives both sides and the grand total ('all').
    """
    split = stratified_train_test_split(t)
    rolled = split.rollup("split").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("winner").cast("long").alias("winners")
    )
    return rolled.select(
        F.coalesce(F.col("split"), F.lit("all")).alias("split"),
        "rows",
        "winners",
        round_half_even(ratio(F.col("winners"), F.col("rows"))).alias("win_rate"),
    )


def class_balanced_weights(t: SourceTables) -> DataFrame:
    """Per class: training rows and the balanced weight."""
    return balanced_weights(stratified_train_test_split(t), "winner")


# Reference SQL (DuckDB dialect) for the exact split rule.
STRATIFIED_TRAIN_TEST_SPLIT_SQL = f"""
WITH f AS (SELECT resultId, winner FROM ({ENTRY_ROWS_SQL})),
c AS (SELECT winner, COUNT(*) AS n_c FROM f GROUP BY winner),
t AS (SELECT SUM(n_c) AS n, CAST(CEIL(0.25 * SUM(n_c)) AS BIGINT) AS n_test FROM c),
q AS (SELECT c.winner, c.n_c, t.n - t.n_test AS n_train,
             ((t.n - t.n_test) * c.n_c) // t.n AS base, ((t.n - t.n_test) * c.n_c) % t.n AS rem
      FROM c, t),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY rem DESC, winner) AS turn,
             n_train - SUM(base) OVER () AS leftover FROM q),
quota AS (SELECT winner, n_c - (base + CASE WHEN turn <= leftover THEN 1 ELSE 0 END) AS test_c FROM r),
o AS (SELECT resultId, winner, ROW_NUMBER() OVER (PARTITION BY winner
             ORDER BY md5('42:' || CAST(resultId AS VARCHAR)), resultId) AS pos FROM f)
SELECT o.resultId, o.winner, CASE WHEN o.pos <= quota.test_c THEN 'test' ELSE 'train' END AS split
FROM o JOIN quota ON o.winner = quota.winner"""

WIN_RATE_BY_SPLIT_SQL = f"""
WITH s AS ({STRATIFIED_TRAIN_TEST_SPLIT_SQL}),
g AS (SELECT 'all' AS split, COUNT(*) AS rows, CAST(SUM(winner) AS BIGINT) AS winners FROM s
      UNION ALL
      SELECT split, COUNT(*), CAST(SUM(winner) AS BIGINT) FROM s GROUP BY split)
SELECT split, rows, winners, ROUND_EVEN(CAST(winners AS DOUBLE) / CAST(rows AS DOUBLE), 4) AS win_rate
FROM g"""

CLASS_BALANCED_WEIGHTS_SQL = f"""
WITH s AS ({STRATIFIED_TRAIN_TEST_SPLIT_SQL}),
c AS (SELECT winner, COUNT(*) AS train_rows FROM s WHERE split = 'train' GROUP BY winner)
SELECT winner, train_rows,
       CAST(SUM(train_rows) OVER () AS DOUBLE) / CAST(COUNT(*) OVER () * train_rows AS DOUBLE) AS weight
FROM c"""
