"""De-duplication of re-delivered rows.

Feeds deliver some rows twice and re-deliver corrected versions later. These operators
are plain aggregations, so Spark combines rows map-side before the shuffle: a key that
holds a large share of all rows is reduced on each task instead of being gathered into
one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], version: str | Sequence[str]
) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (then greatest values).

    The maximum is taken over a struct that starts with the version columns followed by
    every other column, so the pick is deterministic even if two different rows share
    a version. Column names, order and types are kept.
    """
    keys = _names(key)
    versions = _names(version)
    rest = [c for c in df.columns if c not in keys and c not in versions]
    packed = F.max(F.struct(*[F.col(c) for c in versions + rest])).alias("_latest")
    reduced = df.groupBy(*keys).agg(packed)
    unpacked = reduced.select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in versions + rest]
    )
    return unpacked.select(*df.columns)


def repeated_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Row values that occur more than once, with ``copies``; NULL equals NULL."""
    cols = list(columns) if columns else df.columns
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
