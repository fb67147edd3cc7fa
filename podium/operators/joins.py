"""Joins of a fact table to its dimensions.

No side is forced to be broadcast. The planner does so when a table's files are small
enough in bytes; beyond that, adaptive execution can still convert a join at run time or
split its skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    columns: Mapping[str, str] | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``dim``'s ``columns`` onto ``fact`` by ``on``.

    ``columns`` maps dimension column names to output names, so joined names never
    clash (a plain list keeps the names). Keys match with ``=`` by default: a NULL key
    matches nothing. ``null_safe=True`` matches NULL to NULL instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    mapping = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    right = dim.select(
        *[F.col(k).alias(f"_dim_{k}") for k in keys],
        *[F.col(src).alias(dst) for src, dst in mapping.items()],
    )
    cond = None
    for k in keys:
        left_k, right_k = fact[k], right[f"_dim_{k}"]
        term = left_k.eqNullSafe(right_k) if null_safe else left_k == right_k
        cond = term if cond is None else cond & term
    joined = fact.join(right, cond, how)
    return joined.drop(*[f"_dim_{k}" for k in keys])


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps one copy of each key."""
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
