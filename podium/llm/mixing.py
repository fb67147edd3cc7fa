"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words. A document's expected number of copies is
its source's target divided by the source's size. Within a source these expected copies
are summed up document by document, from the shortest text to the longest; after adding
one random offset, a document is taken once for every integer that its step crosses.
Neighbours in that order have similar sizes, so the words taken stay within about one
document of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.text import SPACED_WORD, free_name
from podium.session import written

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Most copies of a document, and so the most a source can grow.
MAX_COPIES = 3
#: Rows of one source and size that are ordered together in a task.
ROWS_PER_SLOT = 100_000


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to ``totals`` (``source``, ``source_size``: one row per source).

    Targets share the summed sizes by weight and stop at ``most`` times the source's
    size; what is above is shared among the others until none is above. The sources
    that stop are those with the least room per unit of weight, so running sums in that
    order give the final share directly.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights))
    room = totals.withColumn("weight", weight).withColumn("room", most * F.col("source_size").cast("double"))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    heavy = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    share = room.withColumn("share", left / heavy).withColumn(
        # The first source that has room for its share sets it for all that follow; the
        # shares after it would only be lower.
        "level",
        F.max(F.when(F.col("share") * F.col("weight") <= F.col("room"), F.col("share"))).over(everything),
    )
    return share.select(
        "source", "source_size", F.least("room", F.coalesce(F.col("level") * F.col("weight"), "room")).alias("target")
    )


def plan_mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
             weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES, seed: int = 7) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``size`` (words), ``source``,
    ``source_size``, ``target`` and ``copies`` (how often the mix takes it).

    NULL and empty texts have size 0 and change nothing wherever they are taken. A NULL
    source is a source of its own. The seed fixes the mix; rows with equal keys, sizes
    and sources are interchangeable.
    """
    sized = written(
        docs.select(
            F.col(key).alias("key"), F.col(source).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(SPACED_WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), F.col(key)).alias("order"),
        ),
        "sized",
    )
    cells = written(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "cells")
    totals = cells.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("source_rows")
    )
    targets = written(source_targets(totals.select("source", "source_size"), weights, most), "targets")
    # Many texts of one size are split into slots, so that no task orders them all.
    slots = cells.select("source", "size", F.ceil(F.col("n") / ROWS_PER_SLOT).alias("slots"))
    many = written(slots.where("slots > 1"), "slots")
    slotted = _joined(sized, many, "source", "size").withColumn(
        "slot", F.pmod("order", F.coalesce("slots", F.lit(1)))
    )
    counts = slotted.groupBy("source", "size", "slot").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source").orderBy("size", "slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("source", "size", "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    offsets = written(_joined(offsets, targets, "source"), "offsets")
    inside = Window.partitionBy("source", "size", "slot").orderBy("order", "key")
    ranked = slotted.drop("slots").withColumn("rank", F.row_number().over(inside))
    placed = _joined(ranked, offsets, "source", "size", "slot")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 20)
    last = F.col("before") + F.col("rank")
    copies = F.floor(rate * last + start) - F.floor(rate * (last - 1) + start)
    return placed.select(
        F.col("key").alias(key), "size", "source", "source_size", "target",
        F.least(copies, F.ceil(rate)).cast("long").alias("copies"),
    )


def _joined(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join in which NULL keys match; ``right`` adds its other columns."""
    named = right.select(*[F.col(c).alias(f"_{c}") if c in keys else c for c in right.columns])
    same: Column = F.lit(True)
    for k in keys:
        same = same & left[k].eqNullSafe(named[f"_{k}"])
    return left.join(named, same, "left").drop(*[f"_{k}" for k in keys])


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
                weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES, seed: int = 7) -> DataFrame:
    """The mixed rows: each row of ``docs`` as often as the plan takes it. ``key`` must
    identify rows; of rows with one key, each is taken as often as the first."""
    plan = plan_mix(docs, text, source, key, weights, most, seed)
    taken = plan.groupBy(F.col(key).alias("_key")).agg(F.min("copies").alias("copies")).where("copies > 0")
    turn = free_name(docs, "copy")
    mixed = docs.join(taken, docs[key].eqNullSafe(taken["_key"]))
    return mixed.select(
        *[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), taken["copies"].cast("int"))).alias(turn)
    ).drop(turn)
