"""Ratios, rounding and 0/1 flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column, undefined: float | None = 0.0) -> Column:
    """``numerator / denominator`` as a double; ``undefined`` when the denominator is 0.

    ``try_divide`` keeps ANSI mode from raising on 0/0.
    """
    value = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    if undefined is None:
        return value
    return F.coalesce(value, F.lit(float(undefined)))


def round_half_even(value: Column, places: int = 4) -> Column:
    """Round half to even (0.03125 gives 0.0312), as reports of these metrics do."""
    return F.bround(value, places)


def flag(predicate: Column) -> Column:
    """1 where ``predicate`` is true, 0 where it is false or NULL."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0)).cast("int")
