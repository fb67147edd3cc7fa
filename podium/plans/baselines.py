"""Baselines and class-balance reports over the feature rows.

Two one-line "models" set the bar any classifier must clear: the driver starting first
wins (score ``1 / grid``) and the best qualifier wins (score ``1 / qual_position``).
Their metrics and ROC curves are exact. The win-rate reports show the class balance
(about one winner per twenty entries) by grid slot, season and constructor.

None of these needs the nationality codes, so they start from ``entry_rows`` and skip
the dictionary fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.numeric import flag, ratio, round_half_even
from podium.operators.evaluate import binary_metrics, roc_curve
from podium.plans.features import ENTRY_ROWS_SQL, LATEST_RESULTS_SQL, entry_rows
from podium.plans.metric_sql import binary_metrics_sql, ratio_sql, roc_points_sql
from podium.sources.tables import SourceTables

METRIC_COLUMNS = ("rows", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "roc_auc")


def _grid_score(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        (F.lit(1.0) / F.col("grid")).alias("score"),
        flag(F.col("grid") == 1).alias("predicted"),
    )


def pole_wins_baseline(t: SourceTables) -> DataFrame:
    """Exact metrics of 'the driver starting first wins' over all feature rows."""
    scored = _grid_score(entry_rows(t))
    return binary_metrics(scored, "winner", "predicted", "score").select(*METRIC_COLUMNS)


def qualifying_baseline_metrics(t: SourceTables) -> DataFrame:
    """Exact metrics of 'the best qualifier wins' (entries without qualifying score 1/99)."""
    rows = entry_rows(t)
    scored = rows.select(
        "*",
        (F.lit(1.0) / F.col("qual_position")).alias("score"),
        flag(F.col("qual_position") == 1).alias("predicted"),
    )
    return binary_metrics(scored, "winner", "predicted", "score").select(*METRIC_COLUMNS)


def grid_score_roc_curve(t: SourceTables) -> DataFrame:
    """The exact ROC curve of the score 1/grid, collinear points dropped."""
    return roc_curve(_grid_score(entry_rows(t)), "winner", "score", drop_intermediate=True)


def grid_baseline_by_season(t: SourceTables) -> DataFrame:
    """The pole-position baseline evaluated separately for every season."""
    metrics = binary_metrics(_grid_score(entry_rows(t)), "winner", "predicted", "score", by=["year"])
    return metrics.select(
        "year", "rows", F.col("positives").alias("winners"), "precision", "recall", "f1", "roc_auc"
    )


def _win_rates(rows: DataFrame, key: str, with_races: bool) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("entries"),
        F.sum("winner").cast("long").alias("wins"),
    ]
    if with_races:
        aggs.append(F.countDistinct("raceId").alias("races"))
    out = rows.groupBy(key).agg(*aggs)
    return out.withColumn("win_rate", round_half_even(ratio(F.col("wins"), F.col("entries"))))


def win_rate_by_grid(t: SourceTables) -> DataFrame:
    """Entries, wins and win rate per starting position."""
    return _win_rates(entry_rows(t), "grid", with_races=False)


def win_rate_by_season(t: SourceTables) -> DataFrame:
    """Entries, wins, distinct races and win rate per race year."""
    return _win_rates(entry_rows(t), "year", with_races=True).select(
        "year", "entries", "wins", "races", "win_rate"
    )


def constructor_win_rates(t: SourceTables) -> DataFrame:
    """Entries, wins, races and win rate per constructor, with its name when known.

    One constructor holds a large share of entries; the aggregation combines it
    map-side, and the name lookup joins the small per-constructor result only.
    """
    rates = _win_rates(entry_rows(t), "constructorId", with_races=True)
    names = t.constructors.select("constructorId", "name")
    return rates.join(names, "constructorId", "left").select(
        "constructorId", "name", "entries", "wins", "races", "win_rate"
    )


def class_counts(t: SourceTables) -> DataFrame:
    """Feature rows per winner class."""
    return entry_rows(t).groupBy("winner").agg(F.count(F.lit(1)).alias("cnt"))


def qualifying_coverage_by_season(t: SourceTables) -> DataFrame:
    """Per season, the share of feature rows with a real qualifying position."""
    out = entry_rows(t).groupBy("year").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("has_qualifying")).alias("with_qualifying"),
    )
    return out.withColumn(
        "coverage", round_half_even(ratio(F.col("with_qualifying"), F.col("entries")))
    )


PROFILE_COUNTS = (
    "results_rows", "distinct_results", "grid_ok", "feature_rows", "winners",
    "qual_missing", "driver_nat_missing", "constructor_nat_missing",
)


def _long(df: DataFrame) -> DataFrame:
    pairs = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in df.columns)
    return df.select(F.expr(f"stack({len(df.columns)}, {pairs}) AS (name, value)"))


def feature_table_profile(t: SourceTables, features: DataFrame) -> DataFrame:
    """One row profiling the feature build: rows in, rows after each filter, class
    balance and how often the sentinel codes are used.

    One aggregation per entry gives the delivery count, the distinct entries and the
    latest grid; its single-row summary and the feature rows' are unioned as (name,
    value) rows and pivoted back into one row.
    """
    per_entry = t.results.groupBy("resultId").agg(
        F.count(F.lit(1)).alias("_deliveries"),
        F.max(F.struct("loaded_at", "grid")).alias("_latest"),
    )
    raw = per_entry.agg(
        F.sum("_deliveries").cast("long").alias("results_rows"),
        F.count(F.lit(1)).alias("distinct_results"),
        F.count_if(F.col("_latest.grid") > 0).alias("grid_ok"),
    )
    feats = features.agg(
        F.count(F.lit(1)).alias("feature_rows"),
        F.coalesce(F.sum("winner"), F.lit(0)).cast("long").alias("winners"),
        F.count_if(F.col("qual_position") == 99).alias("qual_missing"),
        F.count_if(F.col("driver_nat_code") == -1).alias("driver_nat_missing"),
        F.count_if(F.col("constructor_nat_code") == -1).alias("constructor_nat_missing"),
    )
    long = _long(raw).unionByName(_long(feats))
    wide = long.groupBy().pivot("name", list(PROFILE_COUNTS)).agg(F.first("value"))
    return wide.select(
        *[F.col(c).cast("long").alias(c) for c in PROFILE_COUNTS[:5]],
        round_half_even(ratio(F.col("winners"), F.col("feature_rows"))).alias("win_rate"),
        *[F.col(c).cast("long").alias(c) for c in PROFILE_COUNTS[5:]],
        F.lit(9).alias("feature_columns"),
    )


# Reference SQL for the reports above (DuckDB dialect).
GRID_SCORED_SQL = (
    f"SELECT *, 1.0::DOUBLE / grid AS score, CASE WHEN grid = 1 THEN 1 ELSE 0 END AS predicted "
    f"FROM ({ENTRY_ROWS_SQL})"
)
QUALIFYING_SCORED_SQL = (
    f"SELECT *, 1.0::DOUBLE / qual_position AS score, "
    f"CASE WHEN qual_position = 1 THEN 1 ELSE 0 END AS predicted FROM ({ENTRY_ROWS_SQL})"
)
POLE_WINS_BASELINE_SQL = (
    f"SELECT rows, tp, fp, fn, tn, accuracy, precision, recall, f1, roc_auc FROM ("
    f"{binary_metrics_sql(GRID_SCORED_SQL, 'winner', 'predicted', 'score')})"
)
QUALIFYING_BASELINE_METRICS_SQL = (
    f"SELECT rows, tp, fp, fn, tn, accuracy, precision, recall, f1, roc_auc FROM ("
    f"{binary_metrics_sql(QUALIFYING_SCORED_SQL, 'winner', 'predicted', 'score')})"
)
GRID_SCORE_ROC_CURVE_SQL = roc_points_sql(GRID_SCORED_SQL, "winner", "score")
GRID_BASELINE_BY_SEASON_SQL = (
    f"SELECT year, rows, positives AS winners, precision, recall, f1, roc_auc FROM ("
    f"{binary_metrics_sql(GRID_SCORED_SQL, 'winner', 'predicted', 'score', ['year'])})"
)
WIN_RATE_BY_GRID_SQL = f"""
SELECT grid, COUNT(*) AS entries, CAST(SUM(winner) AS BIGINT) AS wins,
       ROUND_EVEN({ratio_sql('SUM(winner)', 'COUNT(*)')}, 4) AS win_rate
FROM ({ENTRY_ROWS_SQL}) GROUP BY grid"""
WIN_RATE_BY_SEASON_SQL = f"""
SELECT year, COUNT(*) AS entries, CAST(SUM(winner) AS BIGINT) AS wins,
       COUNT(DISTINCT raceId) AS races,
       ROUND_EVEN({ratio_sql('SUM(winner)', 'COUNT(*)')}, 4) AS win_rate
FROM ({ENTRY_ROWS_SQL}) GROUP BY year"""
CONSTRUCTOR_WIN_RATES_SQL = f"""
SELECT e.constructorId, c.name, e.entries, e.wins, e.races, e.win_rate FROM (
  SELECT constructorId, COUNT(*) AS entries, CAST(SUM(winner) AS BIGINT) AS wins,
         COUNT(DISTINCT raceId) AS races,
         ROUND_EVEN({ratio_sql('SUM(winner)', 'COUNT(*)')}, 4) AS win_rate
  FROM ({ENTRY_ROWS_SQL}) GROUP BY constructorId) e
LEFT JOIN constructors c ON e.constructorId = c.constructorId"""
CLASS_COUNTS_SQL = f"SELECT winner, COUNT(*) AS cnt FROM ({ENTRY_ROWS_SQL}) GROUP BY winner"
QUALIFYING_COVERAGE_BY_SEASON_SQL = f"""
SELECT year, COUNT(*) AS entries, COUNT(*) FILTER (WHERE has_qualifying) AS with_qualifying,
       ROUND_EVEN({ratio_sql('COUNT(*) FILTER (WHERE has_qualifying)', 'COUNT(*)')}, 4) AS coverage
FROM ({ENTRY_ROWS_SQL}) GROUP BY year"""
FEATURE_TABLE_PROFILE_SQL = f"""
WITH f AS ({ENTRY_ROWS_SQL}),
dn AS (SELECT DISTINCT driver_nationality AS n FROM f WHERE driver_nationality IS NOT NULL),
cn AS (SELECT DISTINCT constructor_nationality AS n FROM f WHERE constructor_nationality IS NOT NULL)
SELECT (SELECT COUNT(*) FROM results) AS results_rows,
       (SELECT COUNT(DISTINCT resultId) FROM results) AS distinct_results,
       (SELECT COUNT(*) FROM ({LATEST_RESULTS_SQL}) WHERE grid > 0) AS grid_ok,
       (SELECT COUNT(*) FROM f) AS feature_rows,
       (SELECT CAST(COALESCE(SUM(winner), 0) AS BIGINT) FROM f) AS winners,
       (SELECT ROUND_EVEN({ratio_sql('SUM(winner)', 'COUNT(*)')}, 4) FROM f) AS win_rate,
       (SELECT COUNT(*) FROM f WHERE qual_position = 99) AS qual_missing,
       (SELECT COUNT(*) FROM f WHERE driver_nationality IS NULL) AS driver_nat_missing,
       (SELECT COUNT(*) FROM f WHERE constructor_nationality IS NULL) AS constructor_nat_missing,
       9 AS feature_columns"""
